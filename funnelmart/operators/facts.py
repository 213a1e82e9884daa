"""Facts of the mart: daily marketing volumes, first-lead attribution, product
milestones, the per-customer funnel and its daily cohort roll-up.

Shape of the plan. Every per-customer input is aggregated to one row per
customer *before* it is joined, which keeps joins one-to-one and stops the
fan-out a join of raw events would cause. The aggregations run with a partial
(map-side) step, so a customer holding a large share of all events, such as a
shared branch kiosk profile, is folded to one row per task before the shuffle.
The three per-customer inputs are all hash-partitioned on ``customer_id``,
so the two left joins of the funnel reuse that partitioning instead of
shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.dates import date_key, utc_date
from funnelmart.functions.keys import channel_key
from funnelmart.schemas import CLICK, IMPRESSION, LEAD, MONEY, STAGES

CUSTOMER_ATTRIBUTES = ("age_band", "residency", "segment", "created_date")

FUNNEL_COLUMNS = (
    ["customer_id", "lead_date_id"]
    + [s.date_column for s in STAGES]
    + ["first_campaign_id", "first_channel_id"]
)


def _zero_money():
    return F.lit(0).cast(MONEY)


def marketing_daily_base(marketing: DataFrame) -> DataFrame:
    """Volumes and cost per (UTC day, campaign, raw channel), before the keys are
    formatted. Grouping on the ``date`` keeps the hash aggregate on fixed-width
    keys; the text key is made once per output row."""
    et = F.col("event_type")
    return (
        marketing.groupBy(utc_date("event_ts").alias("event_date"), "campaign_id", "channel")
        .agg(
            F.count_if(et == IMPRESSION).alias("impressions"),
            F.count_if(et == CLICK).alias("clicks"),
            F.count_if(et == LEAD).alias("leads"),
            F.sum("cost").alias("cost"),
        )
    )


def marketing_summary(marketing: DataFrame) -> DataFrame:
    """Volumes and cost per (UTC day, campaign, source, channel): one scan of the
    events that the daily fact and the campaign, channel and date dimensions can
    all be derived from. Its size follows days x campaigns x channels, not the
    event count."""
    et = F.col("event_type")
    return (
        marketing.groupBy(utc_date("event_ts").alias("event_date"), "campaign_id", "source", "channel")
        .agg(
            F.count_if(et == IMPRESSION).alias("impressions"),
            F.count_if(et == CLICK).alias("clicks"),
            F.count_if(et == LEAD).alias("leads"),
            F.sum("cost").alias("cost"),
        )
    )


def fact_marketing_daily_from_summary(summary: DataFrame) -> DataFrame:
    """:func:`fact_marketing_daily` computed from :func:`marketing_summary` rows."""
    base = summary.groupBy("event_date", "campaign_id", "channel").agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "leads", "cost")])
    return _daily_keys(base)


def product_summary(products: DataFrame) -> DataFrame:
    """Distinct (UTC day, product family) of the product events: the product and
    date dimensions' share of one scan."""
    return products.select(utc_date("event_ts").alias("event_date"), "product_family").distinct()


def _daily_keys(base: DataFrame) -> DataFrame:
    return base.select(
        date_key("event_date").alias("date_id"),
        "campaign_id",
        channel_key("channel").alias("channel_id"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("leads").cast("bigint").alias("leads"),
        F.coalesce("cost", _zero_money()).alias("cost"),
    )


def fact_marketing_daily(marketing: DataFrame) -> DataFrame:
    """Impressions, clicks, lead events and cost per event day, campaign and channel.

    Only the exact spellings count as a type; every row adds its cost, NULL as 0."""
    return _daily_keys(marketing_daily_base(marketing))


def lead_rows(marketing: DataFrame) -> DataFrame:
    """Marketing rows whose type is exactly ``lead`` (pushed into the scan)."""
    return marketing.where(F.col("event_type") == LEAD)


def first_lead(marketing: DataFrame) -> DataFrame:
    """Earliest lead instant per customer or prospect."""
    return lead_rows(marketing).groupBy("customer_id").agg(F.min("event_ts").alias("first_lead_ts"))


def first_touch_base(marketing: DataFrame) -> DataFrame:
    """The attributed lead of each customer: the lead row with the smallest
    (event_ts, campaign_id, channel). Clicks or impressions at the same instant
    never compete, because only lead rows enter.

    One ``min`` over a struct replaces a self-join of the events to their
    per-customer minimum: one scan, and ties are broken deterministically."""
    best = F.min(F.struct("event_ts", "campaign_id", "channel")).alias("first")
    return (
        lead_rows(marketing)
        .select("customer_id", "event_ts", "campaign_id", "channel")
        .groupBy("customer_id")
        .agg(best)
        .select(
            "customer_id",
            F.col("first.event_ts").alias("lead_ts"),
            F.col("first.campaign_id").alias("first_campaign_id"),
            channel_key("first.channel").alias("first_channel_id"),
        )
    )


def first_touch(marketing: DataFrame) -> DataFrame:
    """Campaign, channel key and date key of each customer's first lead."""
    return first_touch_base(marketing).select(
        "customer_id",
        date_key(utc_date("lead_ts")).alias("lead_date_id"),
        "first_campaign_id",
        "first_channel_id",
    )


def milestones_base(products: DataFrame) -> DataFrame:
    """Earliest instant of each product stage per customer (NULL if never reached).

    The six conditional minimums are over timestamps, so the aggregation stays a
    hash aggregate with a partial step; keys are formatted afterwards."""
    fam, typ = F.col("product_family"), F.col("event_type")
    firsts = [
        F.min(F.when((fam == s.product_family) & (typ == s.event_type), F.col("event_ts")))
        .alias(f"{s.name}_ts")
        for s in STAGES
    ]
    return products.groupBy("customer_id").agg(*firsts)


def product_milestones(products: DataFrame) -> DataFrame:
    """First day key of each of the six stages per customer in the product events."""
    base = milestones_base(products)
    return base.select(
        "customer_id",
        *[date_key(utc_date(f"{s.name}_ts")).alias(s.date_column) for s in STAGES],
    )


def funnel_base(customers: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """One row per customer record with its attributes, first lead and stage instants.

    Customers drive the funnel: events of people without a record drop out here,
    and a customer sent twice gives two rows."""
    people = customers.select("customer_id", *[c for c in CUSTOMER_ATTRIBUTES if c in customers.columns])
    return (
        people.join(first_touch_base(marketing), "customer_id", "left")
        .join(milestones_base(products), "customer_id", "left")
    )


def funnel_keys(base: DataFrame) -> DataFrame:
    """Adds the mart's text keys to :func:`funnel_base` rows."""
    return base.select(
        "*",
        date_key(utc_date("lead_ts")).alias("lead_date_id"),
        *[date_key(utc_date(f"{s.name}_ts")).alias(s.date_column) for s in STAGES],
    )


def fact_funnel_customer(customers: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Per-customer funnel: attribution and the first day of each product stage."""
    return funnel_keys(funnel_base(customers, marketing, products)).select(*FUNNEL_COLUMNS)


def kpis_from_funnel(funnel: DataFrame) -> DataFrame:
    """Daily cohort roll-up of funnel rows: customers reaching each stage, grouped
    by the day, campaign and channel of their first lead. Rows with no lead form
    one all-NULL group; partial aggregation shrinks it before the shuffle."""
    counts = [F.count("lead_date_id").alias("leads")] + [
        F.count(s.date_column).alias(s.volume) for s in STAGES
    ]
    return (
        funnel.groupBy(
            F.col("lead_date_id").alias("date_id"),
            F.col("first_campaign_id").alias("campaign_id"),
            F.col("first_channel_id").alias("channel_id"),
        ).agg(*counts)
    )


def kpis_from_base(base: DataFrame) -> DataFrame:
    """The daily cohort roll-up computed from :func:`funnel_base` rows.

    Same groups and counts as :func:`kpis_from_funnel`, but it groups on the lead
    ``date`` and counts the stage instants, so the text keys are formatted once
    per group instead of seven times per customer."""
    counts = [F.count("lead_ts").alias("leads")] + [
        F.count(f"{s.name}_ts").alias(s.volume) for s in STAGES
    ]
    grouped = base.groupBy(
        utc_date("lead_ts").alias("lead_date"), "first_campaign_id", "first_channel_id"
    ).agg(*counts)
    return grouped.select(
        date_key("lead_date").alias("date_id"),
        F.col("first_campaign_id").alias("campaign_id"),
        F.col("first_channel_id").alias("channel_id"),
        "leads",
        *[s.volume for s in STAGES],
    )


def funnel_kpis_daily(customers: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Customers reaching each funnel stage by first-lead day, campaign and channel."""
    people = customers.select("customer_id")
    return kpis_from_base(funnel_base(people, marketing, products))


# Equivalent SQL (DuckDB) over the raw tables. The attribution is written with
# row_number rather than an aggregate, so the two forms check each other.
FACT_MARKETING_DAILY_SQL = """
SELECT strftime(CAST(event_ts AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS date_id,
       campaign_id, 'ch_' || channel AS channel_id,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'lead') AS leads,
       coalesce(sum(cost), 0)::DECIMAL(38,9) AS cost
FROM marketing_touches GROUP BY ALL
"""

FIRST_LEAD_SQL = """
SELECT customer_id, min(event_ts) AS first_lead_ts
FROM marketing_touches WHERE event_type = 'lead' GROUP BY customer_id
"""

FIRST_TOUCH_SQL = """
WITH ranked AS (
  SELECT customer_id, event_ts, campaign_id, channel,
         row_number() OVER (PARTITION BY customer_id ORDER BY event_ts, campaign_id, channel) AS rn
  FROM marketing_touches WHERE event_type = 'lead'
)
SELECT customer_id, strftime(CAST(event_ts AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS lead_date_id,
       campaign_id AS first_campaign_id, 'ch_' || channel AS first_channel_id
FROM ranked WHERE rn = 1
"""

PRODUCT_MILESTONES_SQL = """
SELECT customer_id,
  strftime(CAST(min(event_ts) FILTER (WHERE product_family = 'account' AND event_type = 'opened') AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS account_opened_date_id,
  strftime(CAST(min(event_ts) FILTER (WHERE product_family = 'card' AND event_type = 'opened') AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS card_opened_date_id,
  strftime(CAST(min(event_ts) FILTER (WHERE product_family = 'loan' AND event_type = 'applied') AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS loan_applied_date_id,
  strftime(CAST(min(event_ts) FILTER (WHERE product_family = 'loan' AND event_type = 'approved') AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS loan_approved_date_id,
  strftime(CAST(min(event_ts) FILTER (WHERE product_family = 'mortgage' AND event_type = 'applied') AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS mortgage_applied_date_id,
  strftime(CAST(min(event_ts) FILTER (WHERE product_family = 'mortgage' AND event_type = 'approved') AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS mortgage_approved_date_id
FROM product_lifecycle GROUP BY customer_id
"""

# The per-customer funnel as a CTE chain that the roll-up and the KPI SQL reuse.
FUNNEL_CTE_SQL = f"""
first_touch AS ({FIRST_TOUCH_SQL}),
milestones AS ({PRODUCT_MILESTONES_SQL}),
funnel AS (
  SELECT c.customer_id, c.age_band, c.residency, c.segment, c.created_date,
         t.lead_date_id, m.account_opened_date_id, m.card_opened_date_id,
         m.loan_applied_date_id, m.loan_approved_date_id,
         m.mortgage_applied_date_id, m.mortgage_approved_date_id,
         t.first_campaign_id, t.first_channel_id
  FROM bank_customers c
  LEFT JOIN first_touch t ON c.customer_id = t.customer_id
  LEFT JOIN milestones m ON c.customer_id = m.customer_id
)"""

FACT_FUNNEL_CUSTOMER_SQL = f"""
WITH {FUNNEL_CTE_SQL}
SELECT customer_id, lead_date_id, account_opened_date_id, card_opened_date_id,
       loan_applied_date_id, loan_approved_date_id, mortgage_applied_date_id,
       mortgage_approved_date_id, first_campaign_id, first_channel_id
FROM funnel
"""

FUNNEL_KPIS_CTE_SQL = f"""{FUNNEL_CTE_SQL},
kpis AS (
  SELECT lead_date_id AS date_id, first_campaign_id AS campaign_id, first_channel_id AS channel_id,
         count(lead_date_id) AS leads, count(account_opened_date_id) AS accounts_opened,
         count(card_opened_date_id) AS cards_opened, count(loan_applied_date_id) AS loans_applied,
         count(loan_approved_date_id) AS loans_approved,
         count(mortgage_applied_date_id) AS mortgages_applied,
         count(mortgage_approved_date_id) AS mortgages_approved
  FROM funnel GROUP BY 1, 2, 3
)"""

FUNNEL_KPIS_DAILY_SQL = f"""
WITH {FUNNEL_KPIS_CTE_SQL}
SELECT * FROM kpis
"""
