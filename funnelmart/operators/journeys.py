"""What happened to customers between their first touch and their products: the
routes they took, the credit each touch deserves, and the money lent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.functions.dates import utc_date
from funnelmart.functions.keys import channel_key
from funnelmart.functions.rates import ratio
from funnelmart.operators.facts import FIRST_TOUCH_SQL, FUNNEL_CTE_SQL, PRODUCT_MILESTONES_SQL, first_touch_base, milestones_base
from funnelmart.schemas import CLICK, IMPRESSION, LEAD, MONEY, STAGES

# A customer's touches are dealt over this many groups, so that a profile shared by
# very many interactions isn't one task's work.
TOUCH_PARTS = 32


def funnel_paths(funnel: DataFrame) -> DataFrame:
    """Customers per route through the funnel.

    ``funnel`` holds ``fact_funnel_customer`` rows. A route names the stages reached by
    ascending day, stages of one day in funnel order: ``lead > account_opened``. Rows
    that reached nothing have the empty text."""
    dates = [("lead", "lead_date_id"), *[(s.name, s.date_column) for s in STAGES]]
    stages = F.array(*[F.struct(F.col(day).alias("day"), F.lit(k).alias("place"), F.lit(name).alias("name"))
                       for k, (name, day) in enumerate(dates)])
    reached = F.array_sort(F.filter(stages, lambda s: s["day"].isNotNull()))
    path = F.array_join(F.transform(reached, lambda s: s["name"]), " > ")
    return funnel.select(path.alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("customers"))


def segment_at_lead(versions: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Funnel volumes by the segment that each customer had on the day of the first lead.

    ``versions`` holds record versions with the days they were valid. Leads of people
    without a version on that day, prospects among them, have segment NULL."""
    leads = first_touch_base(marketing).select("customer_id", utc_date("lead_ts").alias("lead_day"))
    valid = versions.select(F.col("customer_id").alias("known_id"), "valid_from", "valid_to", "segment")
    then = ((F.col("customer_id") == F.col("known_id")) & (F.col("valid_from") <= F.col("lead_day"))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("lead_day"))))
    return (leads.join(valid, then, "left").join(milestones_base(products), "customer_id", "left")
            .groupBy("segment").agg(F.count(F.lit(1)).alias("leads"), *[F.count(f"{s.name}_ts").alias(s.volume) for s in STAGES])
            .withColumn("lead_to_account_rate", ratio("accounts_opened", "leads")))


def lending_by_campaign(customers: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Loan and mortgage applications and approvals, with their amounts, of the customers
    that each campaign won.

    Each customer counts once, with the earliest application and the earliest approval of
    each family; of rows at one instant the largest amount counts."""
    earliest = {
        step: F.min(F.when(F.col("event_type") == step, F.struct(
            "event_ts", F.col("amount").isNull().alias("unknown"), (-F.col("amount")).alias("owed")))).alias(step)
        for step in ("applied", "approved")}
    lending = (products.where(F.col("product_family").isin("loan", "mortgage") & F.col("event_type").isin(*earliest))
               .groupBy("customer_id", "product_family").agg(*earliest.values()))
    won = first_touch_base(marketing).select("customer_id", F.col("first_campaign_id").alias("campaign_id"))

    def amount(step: str):
        return F.coalesce(F.sum(-F.col(f"{step}.owed")), F.lit(0)).cast(MONEY)

    return (lending.join(customers.select("customer_id"), "customer_id", "left_semi").join(won, "customer_id", "left")
            .groupBy("campaign_id", "product_family")
            .agg(F.count("applied").alias("applications"), F.count("approved").alias("approvals"),
                 amount("applied").alias("applied_amount"), amount("approved").alias("approved_amount")))


def opened_accounts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, opened_ts) of each customer with an account: its earliest opening."""
    return (products.where((F.col("product_family") == "account") & (F.col("event_type") == "opened"))
            .groupBy("customer_id").agg(F.min("event_ts").alias("opened_ts"))
            .join(customers.select("customer_id"), "customer_id", "left_semi"))


def multi_touch_attribution(customers: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Credit for each opened account by campaign and channel, shared out in three ways:
    all to the first lead, all to the last touch before the opening, and in equal shares
    to all touches before it. Accounts without a lead or a touch credit the NULL row."""
    accounts = opened_accounts(customers, products)
    part = F.pmod(F.xxhash64("event_ts", "campaign_id", "channel"), F.lit(TOUCH_PARTS)).cast("int")
    touches = (marketing.where(F.col("event_type").isin(IMPRESSION, CLICK, LEAD))
               .select("customer_id", "event_ts", "campaign_id", "channel", part.alias("part")))
    dealt = accounts.select("*", F.explode(F.sequence(F.lit(0), F.lit(TOUCH_PARTS - 1))).alias("part"))
    before = (touches.join(dealt, ["customer_id", "part"]).where(F.col("event_ts") <= F.col("opened_ts"))
              .groupBy("customer_id", "part", "campaign_id", "channel")
              .agg(F.count(F.lit(1)).alias("n"), F.max("event_ts").alias("last_ts"))
              .groupBy("customer_id", "campaign_id", "channel")
              .agg(F.sum("n").alias("n"), F.max("last_ts").alias("last_ts")))
    # From here on a customer has at most one row for each campaign and channel.
    person = Window.partitionBy("customer_id")
    latest = person.orderBy(F.desc("last_ts"), "campaign_id", "channel")
    touched = (accounts.select("customer_id").join(before, "customer_id", "left")
               .select("campaign_id", channel_key("channel").alias("channel_id"), F.lit(0).alias("first"),
                       (F.row_number().over(latest) == 1).cast("int").alias("last"),
                       F.coalesce(F.col("n") / F.sum("n").over(person), F.lit(1.0)).alias("share")))
    won = (accounts.select("customer_id").join(first_touch_base(marketing), "customer_id", "left")
           .select(F.col("first_campaign_id").alias("campaign_id"), F.col("first_channel_id").alias("channel_id"),
                   F.lit(1).alias("first"), F.lit(0).alias("last"), F.lit(0.0).alias("share")))
    return touched.unionByName(won).groupBy("campaign_id", "channel_id").agg(
        F.sum("first").alias("first_lead_accounts"), F.sum("last").alias("last_touch_accounts"),
        F.sum("share").alias("linear_accounts"))


# Equivalent SQL (DuckDB) over the raw tables.
FUNNEL_PATHS_SQL = f"""
WITH {FUNNEL_CTE_SQL},
numbered AS (SELECT row_number() OVER () AS id, * FROM funnel),
steps AS (
  SELECT id, 1 AS place, 'lead' AS stage, lead_date_id AS day FROM numbered
  {"".join(f"UNION ALL SELECT id, {k}, '{s.name}', {s.date_column} FROM numbered " for k, s in enumerate(STAGES, 2))}),
paths AS (SELECT id, string_agg(stage, ' > ' ORDER BY day, place) FILTER (WHERE day IS NOT NULL) AS path
          FROM steps GROUP BY id)
SELECT coalesce(path, '') AS path, count(*) AS customers FROM paths GROUP BY 1
"""

LENDING_BY_CAMPAIGN_SQL = f"""
WITH first_touch AS ({FIRST_TOUCH_SQL}),
ranked AS (
  SELECT customer_id, product_family, event_type, amount,
         row_number() OVER (PARTITION BY customer_id, product_family, event_type
                            ORDER BY event_ts, amount DESC NULLS LAST) AS place
  FROM product_lifecycle
  WHERE product_family IN ('loan', 'mortgage') AND event_type IN ('applied', 'approved')
    AND customer_id IN (SELECT customer_id FROM bank_customers))
SELECT t.first_campaign_id AS campaign_id, r.product_family,
       count(*) FILTER (WHERE event_type = 'applied') AS applications,
       count(*) FILTER (WHERE event_type = 'approved') AS approvals,
       coalesce(sum(amount) FILTER (WHERE event_type = 'applied'), 0)::DECIMAL(38,9) AS applied_amount,
       coalesce(sum(amount) FILTER (WHERE event_type = 'approved'), 0)::DECIMAL(38,9) AS approved_amount
FROM ranked r LEFT JOIN first_touch t USING (customer_id) WHERE place = 1 GROUP BY 1, 2
"""

MULTI_TOUCH_ATTRIBUTION_SQL = f"""
WITH first_touch AS ({FIRST_TOUCH_SQL}),
accounts AS (
  SELECT customer_id, min(event_ts) AS opened_ts FROM product_lifecycle
  WHERE product_family = 'account' AND event_type = 'opened'
    AND customer_id IN (SELECT customer_id FROM bank_customers) GROUP BY 1),
touches AS (
  SELECT customer_id, campaign_id, 'ch_' || channel AS channel_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY m.event_ts DESC, campaign_id, channel) AS place,
         count(*) OVER (PARTITION BY customer_id) AS n
  FROM accounts a LEFT JOIN (
    SELECT * FROM marketing_touches WHERE event_type IN ('impression', 'click', 'lead')) m
    USING (customer_id) WHERE m.event_ts <= a.opened_ts),
credits AS (
  SELECT campaign_id, channel_id, 0 AS first, (place = 1)::INT AS last, 1.0::DOUBLE / n AS share FROM touches
  UNION ALL SELECT NULL, NULL, 0, 1, 1.0 FROM accounts WHERE customer_id NOT IN (SELECT customer_id FROM touches)
  UNION ALL SELECT first_campaign_id, first_channel_id, 1, 0, 0.0 FROM accounts LEFT JOIN first_touch USING (customer_id))
SELECT campaign_id, channel_id, sum(first)::BIGINT AS first_lead_accounts, sum(last)::BIGINT AS last_touch_accounts,
       sum(share) AS linear_accounts
FROM credits GROUP BY 1, 2
"""
