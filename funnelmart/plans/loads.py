"""Loading landing files into the raw layer.

One pass parses the kind's lines and writes the parsed data lines to the shared
work folder, so the typed table and the quarantine are written from the same
parse and a lost executor costs none of it. Both writes replace
their previous output, so a rerun after a stop gives the same tables, never
doubled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelmart.schemas import RAW_SCHEMAS
from funnelmart.session import new_work_dir
from funnelmart.sources import landing, store

# In-day clustering of the stored event tables, by kind.
CLUSTER_BY = {
    "marketing_events": store.MARKETING_CLUSTER,
    "product_events": store.PRODUCT_CLUSTER,
}

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])


@dataclass(frozen=True)
class LoadedTable:
    """A loaded raw table and its quarantine, read back from storage."""

    table: DataFrame
    quarantine: DataFrame


def is_event_kind(kind: str) -> bool:
    return kind in CLUSTER_BY


def write_raw(accepted: DataFrame, kind: str, table_path: str) -> None:
    """Store accepted rows: event kinds by UTC day and clustered, customers as one table."""
    if is_event_kind(kind):
        store.store_by_day(accepted, table_path, CLUSTER_BY[kind])
    else:
        store.replace_table(accepted, table_path)


def read_raw(spark: SparkSession, kind: str, table_path: str) -> DataFrame:
    """A stored raw table with exactly the raw schema's columns."""
    schema = RAW_SCHEMAS[kind]
    if is_event_kind(kind):
        return store.read_by_day(spark, table_path, schema).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(table_path)


def load_csv(spark: SparkSession, lines: DataFrame, kind: str, table_path: str,
             quarantine_path: str) -> LoadedTable:
    """Parse the kind's landing files, write the typed raw table and the
    quarantine, and return both read back."""
    parsed = landing.parse_landing(lines, kind).where(F.col("role") == landing.DATA)
    return store_load(parsed, kind, table_path, quarantine_path)


def store_load(parsed: DataFrame, kind: str, table_path: str, quarantine_path: str) -> LoadedTable:
    """Write parsed data lines as the typed raw table and the quarantine."""
    spark = parsed.sparkSession
    work = new_work_dir(spark, "parsed-lines")
    store.replace_table(parsed, work)
    result = landing.split_load(store.stored(parsed, work), kind)
    write_raw(result.accepted, kind, table_path)
    store.replace_table(result.quarantine, quarantine_path)
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
    return LoadedTable(read_raw(spark, kind, table_path), quarantine)


def load_files(spark: SparkSession, path: str, kind: str, table_path: str, quarantine_path: str) -> LoadedTable:
    """:func:`load_csv` for the CSV files of one kind under ``path``, whatever their names."""
    parsed = landing.parse_files(spark, path, kind).where(F.col("role") == landing.DATA)
    return store_load(parsed, kind, table_path, quarantine_path)
