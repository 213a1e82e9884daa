"""What campaigns contribute together: whom they reach twice, and what would be lost
without each of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.functions.dates import utc_date
from funnelmart.operators.journeys import opened_accounts
from funnelmart.schemas import CLICK, IMPRESSION, LEAD

# Ends of a path besides campaigns.
START, ACCOUNT, NONE = "start", "account", "none"
# A person's days are dealt over this many groups.
DAY_PARTS = 16


def campaign_overlap(marketing: DataFrame) -> DataFrame:
    """People reached by impressions of both campaigns of each pair, beside the reach of each.

    People are first counted by the set of campaigns that reached them. There are far fewer
    sets than people, and only sets are taken apart into pairs."""
    reached = marketing.where(F.col("event_type") == IMPRESSION).select("customer_id", "campaign_id").distinct()
    sets = (reached.groupBy("customer_id").agg(F.array_sort(F.collect_list("campaign_id")).alias("campaigns"))
            .groupBy("campaigns").agg(F.count(F.lit(1)).alias("people")))
    first = sets.select("people", "campaigns", F.posexplode("campaigns").alias("at", "campaign_a"))
    pairs = (first.select("people", "campaign_a", F.explode(F.slice("campaigns", F.col("at") + 2, F.size("campaigns"))).alias("campaign_b"))
             .groupBy("campaign_a", "campaign_b").agg(F.sum("people").alias("shared_reach")))
    reach = first.groupBy("campaign_a").agg(F.sum("people").alias("reach_a"))
    return (pairs.join(reach, "campaign_a").join(reach.toDF("campaign_b", "reach_b"), "campaign_b")
            .select("campaign_a", "campaign_b", "reach_a", "reach_b", "shared_reach"))


def campaign_steps(customers: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """(kind, from_campaign, to_campaign, n): how often paths go from one campaign to
    another (``step``), begin with one (``start``), and end with one in an account
    (``account``) or not (``none``).

    A path holds a person's touches in order of time, those of an account up to its opening.
    Steps from a campaign to itself are left out: they change no path's chances, and so
    repeated rows change nothing. Neighbours are looked for within days and then between
    days. A person's days are dealt over groups that each hold the account's opening too, so
    that a profile shared by very many interactions isn't one task's work."""
    opened = opened_accounts(customers, products).select("customer_id", F.col("opened_ts").alias("event_ts"), F.lit(True).alias("opening"))
    touches = (marketing.where(F.col("event_type").isin(IMPRESSION, CLICK, LEAD))
               .select("customer_id", "event_ts", "campaign_id", utc_date("event_ts").alias("day"), F.lit(False).alias("opening"))
               .withColumn("part", F.pmod(F.unix_date("day"), F.lit(DAY_PARTS))))
    dealt = touches.unionByName(opened.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(DAY_PARTS - 1)))), allowMissingColumns=True)
    in_part = Window.partitionBy("customer_id", "part").orderBy("event_ts", "opening", "campaign_id")

    def other_day(neighbour):
        return F.coalesce(neighbour("day").over(in_part) != F.col("day"), F.lit(True))

    touches = dealt.select("customer_id", "event_ts", "campaign_id", "opening", F.lag("campaign_id").over(in_part).alias("before"), other_day(F.lag).alias("begins"),
                           other_day(F.lead).alias("ends"), F.max("opening").over(in_part).alias("too_late")).where("NOT too_late")
    within = touches.where("NOT begins").select(F.lit("step").alias("kind"), F.col("before").alias("from_campaign"), F.col("campaign_id").alias("to_campaign"))

    # Between days only the first and last touch of each count.
    by_time = Window.partitionBy("customer_id").orderBy("event_ts", "opening", "campaign_id", F.desc("begins"))
    edges = (touches.where("begins OR ends").select("customer_id", "event_ts", "campaign_id", "opening", "begins").unionByName(opened, allowMissingColumns=True)
             .select("campaign_id", "opening", "begins", F.lag("campaign_id").over(by_time).alias("before"), F.lead("opening").over(by_time).isNull().alias("is_last")))
    between = edges.selectExpr(f"""inline(array(
        CASE WHEN begins THEN struct(if(before IS NULL, '{START}', 'step') AS kind, before AS from_campaign, campaign_id AS to_campaign)
             WHEN opening AND before IS NOT NULL THEN struct('{ACCOUNT}' AS kind, before AS from_campaign, NULL AS to_campaign) END,
        CASE WHEN is_last AND NOT opening THEN struct('{NONE}' AS kind, campaign_id AS from_campaign, NULL AS to_campaign) END))""").where("kind IS NOT NULL")
    return (within.unionByName(between).where("from_campaign IS NULL OR to_campaign IS NULL OR from_campaign <> to_campaign")
            .groupBy("kind", "from_campaign", "to_campaign").agg(F.count(F.lit(1)).alias("n")))


def removal_effects(steps: list[tuple[str, str | None, str | None, int]]) -> list[tuple[str, float | None, float]]:
    """Each campaign's removal effect and its share of the accounts, from :func:`campaign_steps` rows.

    A walk that may not enter a campaign loses the chance that it ever gets there, times
    the chance of an account from there on. One matrix of expected visits gives both."""
    names = sorted({c for _, a, b, _ in steps for c in (a, b) if c is not None})
    at = {name: k for k, name in enumerate(names)}
    moves, start, won = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    left = np.zeros(len(names))
    for kind, a, b, n in steps:
        if kind == START:
            start[at[b]] = n
            continue
        left[at[a]] += n
        if kind == ACCOUNT:
            won[at[a]] = n
        elif kind != NONE:
            moves[at[a], at[b]] = n
    if not won.any():
        return [(name, None, 0.0) for name in names]
    visits = np.linalg.inv(np.eye(len(names)) - moves / left[:, None])
    chance = visits @ (won / left)
    start /= start.sum()
    reached = start @ visits / visits.diagonal()
    effects = reached * chance / (start @ chance)
    return [(name, float(e), float(won.sum() * e / effects.sum())) for name, e in zip(names, effects, strict=True)]


def markov_attribution(customers: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Accounts credited to campaigns by how many would be lost without each.

    The driver gets a row for each pair of campaigns that follow each other, however many
    people and touches there are."""
    steps = [tuple(r) for r in campaign_steps(customers, marketing, products).collect()]
    return customers.sparkSession.createDataFrame(removal_effects(steps), "campaign_id string, removal_effect double, accounts double")


# Equivalent SQL (DuckDB).
CAMPAIGN_OVERLAP_SQL = """
WITH reached AS (SELECT DISTINCT customer_id, campaign_id FROM marketing_touches WHERE event_type = 'impression'),
reach AS (SELECT campaign_id, count(*) AS n FROM reached GROUP BY 1)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, x.n AS reach_a, y.n AS reach_b, count(*) AS shared_reach
FROM reached a JOIN reached b ON a.customer_id = b.customer_id AND a.campaign_id < b.campaign_id
JOIN reach x ON x.campaign_id = a.campaign_id JOIN reach y ON y.campaign_id = b.campaign_id GROUP BY ALL
"""
