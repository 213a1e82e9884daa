"""Writing and reading stored tables: day-partitioned event stores, replaced
mart tables and CSV exports.

Every write goes through Spark's file commit protocol, so a lost executor only
re-runs its tasks and a rerun after a stopped job overwrites the partial
output rather than adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelmart.functions.dates import utc_date
from funnelmart.schemas import RAW_SCHEMAS

EVENT_DATE = "event_date"

# How each raw event table is clustered inside a day.
MARKETING_CLUSTER = ("campaign_id", "channel", "event_type")
PRODUCT_CLUSTER = ("product_family", "event_type")

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def with_event_date(events: DataFrame) -> DataFrame:
    """Adds ``event_date``, the UTC calendar day of ``event_ts``."""
    return events.withColumn(EVENT_DATE, utc_date("event_ts"))


def store_by_day(events: DataFrame, path: str, cluster_by: Sequence[str]) -> None:
    """Store events in one folder per UTC day, rows inside a day ordered by
    ``cluster_by``; overwrite replaces the previous store.

    The rebalance hint shuffles rows by day but lets adaptive execution split a
    day that is much larger than the others into several tasks and merge small
    days, so one busy day neither becomes one huge task nor many tiny files.
    The in-day sort makes Parquet row-group statistics selective for lookups
    by the cluster columns."""
    dated = with_event_date(events)
    (
        dated.hint("rebalance", EVENT_DATE)
        .sortWithinPartitions(EVENT_DATE, *cluster_by)
        .write.mode("overwrite")
        .partitionBy(EVENT_DATE)
        .parquet(path)
    )


def read_by_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned store with its schema (``event_date`` as a date).
    A filter on ``event_date`` prunes folders before any file is opened."""
    full = T.StructType([*schema.fields, T.StructField(EVENT_DATE, T.DateType(), True)])
    return spark.read.schema(full).parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table. With ``schema`` (that of the DataFrame written
    there) no schema-inference job runs."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """The table that ``df`` was written to at ``path``, read back with its schema."""
    return read_parquet(df.sparkSession, path, df.schema)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with one header row per file, an
    empty field for NULL and ISO dates."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the schema it was written from."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each table, one lazily counted row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Equivalent SQL (DuckDB): what a day store holds, for the tests.
STORE_MARKETING_BY_DAY_SQL = """
SELECT event_ts, customer_id, campaign_id, source, channel, device, event_type, cost,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM marketing_touches
"""

STORE_PRODUCT_BY_DAY_SQL = """
SELECT event_ts, customer_id, product_family, event_type, amount,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM product_lifecycle
"""


def create_raw_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Declare the three typed raw tables under ``root``, replacing any that
    exist with empty ones: event tables partitioned by UTC day, customers as one
    table. Returns the path of each table by kind."""
    paths = {}
    for kind, schema in RAW_SCHEMAS.items():
        path = f"{root.rstrip('/')}/{kind}"
        empty = spark.createDataFrame([], schema)
        if "event_ts" in schema.fieldNames():
            with_event_date(empty).write.mode("overwrite").partitionBy(EVENT_DATE).parquet(path)
        else:
            empty.write.mode("overwrite").parquet(path)
        paths[kind] = path
    return paths
