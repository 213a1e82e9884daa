"""Loading landing CSV files as they arrive, each file exactly once.

The file source's checkpoint remembers every file it has handed to a
micro-batch, so a file is never loaded twice, and a restart resumes with the
next file. Each micro-batch is parsed with the batch loader's rules
(:mod:`funnelmart.sources.landing`) and appended to the raw table. Appends are
written as partitions ``(event_date, load_batch)`` with dynamic overwrite, so a
micro-batch replayed after a failure replaces its own earlier output instead
of adding to it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from funnelmart.plans.loads import CLUSTER_BY, QUARANTINE_SCHEMA
from funnelmart.schemas import RAW_SCHEMAS
from funnelmart.sources import landing, store
from funnelmart.streaming.rollups import AVAILABLE_NOW

LOAD_BATCH = "load_batch"


def _partitions(kind: str) -> list[str]:
    """Event kinds are stored by UTC day, then load batch; customers by load batch."""
    return [store.EVENT_DATE, LOAD_BATCH] if kind in CLUSTER_BY else [LOAD_BATCH]


def table_schema(kind: str) -> T.StructType:
    base = RAW_SCHEMAS[kind]
    extra = [T.StructField(store.EVENT_DATE, T.DateType())] if kind in CLUSTER_BY else []
    return T.StructType([*base.fields, *extra, T.StructField(LOAD_BATCH, T.LongType())])


def quarantine_schema() -> T.StructType:
    return T.StructType([*QUARANTINE_SCHEMA.fields, T.StructField(LOAD_BATCH, T.LongType())])


def load_batch(files: DataFrame, batch_id: int, kind: str, table_path: str, quarantine_path: str,
               cluster_by: tuple[str, ...]) -> None:
    """Parse one micro-batch of files and append accepted rows and quarantine. The parsed
    lines are kept for the two writes, and parsed again where an executor is lost."""
    parsed = landing.parse_landing(landing.lines_of_files(files), kind).where(F.col("role") == landing.DATA)
    parsed = parsed.persist(StorageLevel.DISK_ONLY)
    try:
        result = landing.split_load(parsed, kind)
        accepted = result.accepted
        if kind in CLUSTER_BY:
            accepted = store.with_event_date(accepted).sortWithinPartitions(store.EVENT_DATE, *cluster_by)
        for rows, path, parts in ((accepted, table_path, _partitions(kind)),
                                  (result.quarantine, quarantine_path, [LOAD_BATCH])):
            (rows.withColumn(LOAD_BATCH, F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))
    finally:
        parsed.unpersist()


def start_csv_load(files: DataFrame, kind: str, table_path: str, quarantine_path: str,
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start loading the kind's landing files from a whole-file stream
    (:func:`funnelmart.streaming.sources.landing_file_stream`)."""
    spark = files.sparkSession
    if kind not in RAW_SCHEMAS:
        raise ValueError(f"unknown kind {kind!r}")
    cluster_by = tuple(CLUSTER_BY.get(kind, ()))
    for path, schema, parts in ((table_path, table_schema(kind), _partitions(kind)),
                                (quarantine_path, quarantine_schema(), [LOAD_BATCH])):
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch, batch_id, kind, table_path, quarantine_path, cluster_by)

    writer = (files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .queryName(f"load_{kind}"))
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_loaded(spark: SparkSession, kind: str, table_path: str) -> DataFrame:
    """The loaded raw table with exactly the raw schema's columns."""
    return spark.read.schema(table_schema(kind)).parquet(table_path).select(
        *RAW_SCHEMAS[kind].fieldNames())
