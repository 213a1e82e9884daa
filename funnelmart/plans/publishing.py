"""Publishing a mart only once it has passed the funnel quality checks.

Each build goes to a folder of its own, and an index names the builds that were
published. Readers open the newest one in the index, so they never see a build that is
half written or that failed a check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.operators import facts, quality
from funnelmart.plans import mart
from funnelmart.schemas import STAGES
from funnelmart.sources import store
from funnelmart.sources.tables import RawTables

HELD_BACK = "customers_held_back"
INDEX_SCHEMA = "build long"

# Checks that name customers; those are held back until their missing rows arrive.
CUSTOMER_CHECKS = {
    "approvals_without_application": quality.approvals_without_application,
    "cards_without_account": quality.cards_without_account,
    "stage_order_violations": quality.stage_order_violations,
}


class FailedChecksError(RuntimeError):
    """A new mart fails quality checks; the mart published before it stays in place."""


def failing_customers(funnel: DataFrame) -> DataFrame:
    """(customer_id, failed_check) for each check that a customer of the funnel fails."""
    return reduce(DataFrame.union, [
        check(funnel).select("customer_id", F.lit(name).alias("failed_check")).distinct() for name, check in CUSTOMER_CHECKS.items()])


def _with_instants(funnel: DataFrame) -> DataFrame:
    """A stored funnel with the start of each stage's day, which the checks read."""
    days = {"lead_ts": "lead_date_id", **{f"{s.name}_ts": s.date_column for s in STAGES}}
    return funnel.withColumns({ts: F.timestamp_seconds(F.unix_date(F.to_date(day, "yyyyMMdd")) * 86400) for ts, day in days.items()})


def failed_checks(tables: dict[str, DataFrame]) -> list[str]:
    """Names of the checks that find something in a stored mart."""
    failing = failing_customers(_with_instants(tables["fact_funnel_customer"])).select("failed_check").distinct()
    rates = quality.rates_above_one(tables["funnel_kpis_daily"]).select(F.lit("rates_above_one")).distinct()
    return sorted(r[0] for r in failing.union(rates).collect())  # a row for each check


def publish_mart(spark: SparkSession, raw: RawTables, root: str) -> dict[str, DataFrame]:
    """Build the mart without the customers who fail a check, check it and publish it.

    The funnel tables leave these customers out; the others hold all rows, so no cost is
    lost. Who was held back, and why, is stored beside the mart."""
    root = root.rstrip("/")
    spark.createDataFrame([], INDEX_SCHEMA).write.mode("ignore").parquet(f"{root}/published")
    build = (_newest(spark, root) or 0) + 1
    path = f"{root}/builds/{build}"
    held = failing_customers(facts.funnel_base(raw.customers, raw.marketing, raw.products))
    store.replace_table(held, f"{path}/{HELD_BACK}")
    held = store.stored(held, f"{path}/{HELD_BACK}")
    tables = mart.build_mart(spark, raw, path, funnel_customers=raw.customers.join(held, "customer_id", "left_anti"))
    if failed := failed_checks(tables):
        raise FailedChecksError(f"build {build} was not published: {', '.join(failed)}")
    spark.createDataFrame([(build,)], INDEX_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return open_published(spark, root)


def _newest(spark: SparkSession, root: str) -> int | None:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/published").agg(F.max("build")).first()[0]


def open_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the mart published last, and the customers held back from it."""
    path = f"{root.rstrip('/')}/builds/{_newest(spark, root.rstrip('/'))}"
    return mart.open_mart(spark, path) | {HELD_BACK: store.read_parquet(spark, f"{path}/{HELD_BACK}")}


# Equivalent SQL (DuckDB): the published roll-up.
PUBLISHED_KPIS_SQL = facts.FUNNEL_KPIS_DAILY_SQL.replace("FROM bank_customers c", f"""FROM (
  SELECT * FROM bank_customers WHERE customer_id NOT IN (
    SELECT customer_id FROM ({quality.APPROVALS_WITHOUT_APPLICATION_SQL})
    UNION ALL SELECT customer_id FROM ({quality.CARDS_WITHOUT_ACCOUNT_SQL})
    UNION ALL SELECT customer_id FROM ({quality.STAGE_ORDER_VIOLATIONS_SQL}))) c""")
