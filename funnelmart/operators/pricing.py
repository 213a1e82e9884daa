"""Pricing of marketing interactions from a cost rate card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.dates import date_key, utc_date
from funnelmart.functions.keys import channel_key
from funnelmart.schemas import MONEY

PRICED_COLUMNS = ["event_ts", "customer_id", "campaign_id", "source", "channel", "device",
                  "event_type", "cost"]


def apply_rate_card(marketing: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Every interaction with ``priced_cost``: the unit cost of the rate-card row
    with the same source and event type, compared exactly; NULL when none
    matches (unpaid sources, ``open``, variant spellings). The recorded cost is
    kept as it is.

    The card has one row per (source, event type); it is deduplicated defensively
    and small enough for Spark to broadcast, so the event table is not shuffled."""
    card = rate_card.select("source", "event_type", F.col("unit_cost").cast(MONEY).alias("priced_cost"))
    card = card.dropDuplicates(["source", "event_type"])
    return marketing.select(*PRICED_COLUMNS).join(
        card, ["source", "event_type"], "left"
    ).select(*PRICED_COLUMNS, "priced_cost")


def repriced_marketing_daily(marketing: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Recorded cost beside rate-card cost per event day, campaign and channel."""
    priced = apply_rate_card(marketing, rate_card)
    zero = F.lit(0).cast(MONEY)
    daily = priced.groupBy(utc_date("event_ts").alias("event_date"), "campaign_id", "channel").agg(
        F.coalesce(F.sum("cost"), zero).alias("recorded_cost"),
        F.coalesce(F.sum("priced_cost"), zero).alias("priced_cost"),
    )
    return daily.select(
        date_key("event_date").alias("date_id"),
        "campaign_id",
        channel_key("channel").alias("channel_id"),
        "recorded_cost",
        "priced_cost",
        (F.col("recorded_cost") - F.col("priced_cost")).cast(MONEY).alias("difference"),
    )


APPLY_RATE_CARD_SQL = """
SELECT m.event_ts, m.customer_id, m.campaign_id, m.source, m.channel, m.device, m.event_type, m.cost,
       r.unit_cost AS priced_cost
FROM marketing_touches m
LEFT JOIN (SELECT DISTINCT source, event_type, unit_cost FROM rate_card) r
  ON m.source = r.source AND m.event_type = r.event_type
"""

REPRICED_MARKETING_DAILY_SQL = f"""
WITH priced AS ({APPLY_RATE_CARD_SQL})
SELECT strftime(CAST(event_ts AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS date_id,
       campaign_id, 'ch_' || channel AS channel_id,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(38,9)) AS recorded_cost,
       CAST(coalesce(sum(priced_cost), 0) AS DECIMAL(38,9)) AS priced_cost,
       CAST(coalesce(sum(cost), 0) - coalesce(sum(priced_cost), 0) AS DECIMAL(38,9)) AS difference
FROM priced GROUP BY ALL
"""
