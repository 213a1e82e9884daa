"""Dimensions of the star schema: customer, campaign, channel, product and date.

All but the customer dimension are small: their row counts follow the number of
distinct campaigns, channels, product families and days, not the event volume.
Each is one aggregation with a map-side partial step, so the event tables are
reduced before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.dates import date_key, date_parts, utc_date
from funnelmart.functions.keys import channel_key, product_key


def dim_customer(customers: DataFrame) -> DataFrame:
    """Every raw customer record, repeated and conflicting ones included."""
    return customers.select("customer_id", "age_band", "residency", "segment", "created_date")


def dim_campaign(marketing: DataFrame) -> DataFrame:
    """One row per campaign with the smallest source (code-point order) seen for
    it, so the choice is deterministic if a campaign names several sources.

    Distinct (campaign, source) pairs come first: that is a hash aggregation
    with a map-side step, and the text minimum then runs over a handful of
    pairs instead of every event. Any input with ``campaign_id`` and ``source``
    works, such as :func:`funnelmart.operators.facts.marketing_summary`."""
    pairs = marketing.select("campaign_id", "source").distinct()
    return pairs.groupBy("campaign_id").agg(F.min("source").alias("source"))


def dim_channel(marketing: DataFrame) -> DataFrame:
    """One row per channel value, keyed ``ch_<channel>``; spellings are kept apart."""
    channels = marketing.select("channel").distinct()
    return channels.select(channel_key("channel").alias("channel_id"), "channel")


def dim_product(products: DataFrame) -> DataFrame:
    """One row per product family value, keyed ``p_<family>``."""
    families = products.select("product_family").distinct()
    return families.select(product_key("product_family").alias("product_id"), "product_family")


def observed_dates(customers: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct UTC days seen in any raw table, as a ``date`` column.

    Each input is reduced to its distinct days before the union, so only a few
    hundred rows per task reach the final distinct."""
    days = (
        marketing.select(utc_date("event_ts").alias("date")).distinct()
        .unionByName(products.select(utc_date("event_ts").alias("date")).distinct())
        .unionByName(customers.select(F.col("created_date").alias("date")).distinct())
    )
    return days.distinct().where(F.col("date").isNotNull())


def dim_date(customers: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Every observed day with its key, month, year and Sunday week; gaps stay."""
    return date_rows(observed_dates(customers, marketing, products))


def dim_date_from_days(*days: DataFrame) -> DataFrame:
    """:func:`dim_date` from frames that each have one ``date`` column of observed days."""
    out = days[0]
    for d in days[1:]:
        out = out.unionByName(d)
    return date_rows(out.distinct().where(F.col("date").isNotNull()))


def date_rows(days: DataFrame) -> DataFrame:
    """Key, date, month, year and Sunday week of each distinct day."""
    parts = date_parts("date")
    return days.select(
        date_key("date").alias("date_id"),
        "date",
        parts["month"].alias("month"),
        parts["year"].alias("year"),
        parts["week"].alias("week"),
    )


# Equivalent SQL (DuckDB) over the raw tables, used by the tests as an
# independent statement of each dimension.
DIM_CUSTOMER_SQL = """
SELECT customer_id, age_band, residency, segment, created_date FROM bank_customers
"""

DIM_CAMPAIGN_SQL = """
SELECT campaign_id, min(source) AS source FROM marketing_touches GROUP BY campaign_id
"""

DIM_CHANNEL_SQL = """
SELECT DISTINCT 'ch_' || channel AS channel_id, channel FROM marketing_touches
"""

DIM_PRODUCT_SQL = """
SELECT DISTINCT 'p_' || product_family AS product_id, product_family FROM product_lifecycle
"""

DIM_DATE_SQL = """
WITH days AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS d FROM marketing_touches
  UNION
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) FROM product_lifecycle
  UNION
  SELECT created_date FROM bank_customers
)
SELECT strftime(d, '%Y%m%d') AS date_id, d AS date,
       CAST(month(d) AS BIGINT) AS month, CAST(year(d) AS BIGINT) AS year,
       CAST(strftime(d, '%U') AS BIGINT) AS week
FROM days WHERE d IS NOT NULL
"""
