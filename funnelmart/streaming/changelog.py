"""Per-key result tables kept as an append-only change log with snapshots.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
absolute value of every key the batch changed. Each batch's rows go to their
own log partition (``batch=<id>``), so a micro-batch writes only what it
changed, however large the table has grown. A replayed batch overwrites only
its own partition with the same rows: the log is idempotent, and the stream's
checkpoint makes the whole pipeline exactly-once.

The current table holds, per key, the row of the newest batch that changed
it, or the sum of all its rows where batches hold changes (``summed``). Readers compute that with one aggregation on the key (``max_by`` on the
batch id, folded per task before the shuffle). So that reads do not grow with
the number of batches, ``compact`` folds the log up to a batch into a
snapshot; readers start from the newest snapshot and read only the log
partitions after it. A snapshot is listed in a small index only after it has
been written completely, so a reader never starts from a half-written one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
UPTO = "upto"

INDEX_SCHEMA = T.StructType([T.StructField(UPTO, T.LongType())])


def _log(path: str) -> str:
    return f"{path.rstrip('/')}/log"


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}/snapshot"


def _index(path: str) -> str:
    return f"{path.rstrip('/')}/snapshot_index"


def _with(schema: T.StructType, column: str) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(column, T.LongType())])


def ensure_log(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty log and snapshot index at ``path`` unless they exist
    (``ignore`` mode never touches existing data)."""
    spark.createDataFrame([], _with(schema, BATCH)).write.mode("ignore").partitionBy(BATCH).parquet(_log(path))
    spark.createDataFrame([], INDEX_SCHEMA).write.mode("ignore").parquet(_index(path))


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows as log partition ``batch_id``,
    replacing that partition if the batch runs again, also with no rows."""
    rows.write.mode("overwrite").parquet(f"{_log(path)}/{BATCH}={batch_id}")


def next_batch(spark: SparkSession, *paths: str) -> int:
    """The first number above those of all batches in the logs at ``paths``."""
    logs = [spark.read.schema(T.StructType([T.StructField(BATCH, T.LongType())])).parquet(_log(p)).select(BATCH) for p in paths]
    last = reduce(DataFrame.union, logs).agg(F.max(BATCH)).first()[0]
    return 0 if last is None else last + 1


def latest_snapshot(spark: SparkSession, path: str, upto: int | None = None) -> int | None:
    """The last batch (at most ``upto``) folded into a complete snapshot, or None. The
    index has one row per compaction, so this reads a handful of rows."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(_index(path))
    if upto is not None:
        index = index.where(F.col(UPTO) <= upto)
    row = index.agg(F.max(UPTO)).first()
    return None if row is None else row[0]


def snapshot_path(path: str, upto: int) -> str:
    return f"{_snapshots(path)}/{UPTO}={upto}"


def write_snapshot(rows: DataFrame, path: str, upto: int) -> None:
    """Write a snapshot, then list it in the index. One that a stop left half written is
    not listed, and the next attempt replaces it."""
    rows.write.mode("overwrite").parquet(snapshot_path(path, upto))
    rows.sparkSession.createDataFrame([(upto,)], INDEX_SCHEMA).write.mode("append").parquet(_index(path))


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows that one batch wrote."""
    log = spark.read.schema(_with(schema, BATCH)).parquet(_log(path))
    return log.where(F.col(BATCH) == batch_id).drop(BATCH)


def read_all(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of every batch."""
    return spark.read.schema(_with(schema, BATCH)).parquet(_log(path)).drop(BATCH)


def _rows_through(spark: SparkSession, path: str, schema: T.StructType,
                  upto: int | None) -> DataFrame:
    """Every stored version of every key up to batch ``upto`` (all batches when
    None): the newest snapshot plus the log partitions after it. Filters on
    the partition columns prune folders before any file is opened."""
    snap = latest_snapshot(spark, path, upto)
    log = spark.read.schema(_with(schema, BATCH)).parquet(_log(path))
    if upto is not None:
        log = log.where(F.col(BATCH) <= upto)
    if snap is None:
        return log
    start = (spark.read.schema(_with(schema, UPTO)).parquet(_snapshots(path))
             .where(F.col(UPTO) == snap)
             .select(*schema.fieldNames(), F.col(UPTO).alias(BATCH)))
    return start.unionByName(log.where(F.col(BATCH) > snap))


def newest(versions: DataFrame, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the newest batch: for batches that hold new values."""
    values = [c for c in schema.fieldNames() if c not in keys]
    last = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def summed(versions: DataFrame, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the sum of its rows: for batches that hold changes of counts."""
    values = [c for c in schema.fieldNames() if c not in keys]
    return versions.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


Fold = Callable[[DataFrame, T.StructType, Sequence[str]], DataFrame]


def read_current(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 fold: Fold = newest) -> DataFrame:
    """The table as of the last batch."""
    return fold(_rows_through(spark, path, schema, None), schema, keys)


def read_before(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                batch_id: int, wanted: DataFrame) -> DataFrame:
    """The rows of the keys in ``wanted`` as they were before batch ``batch_id``. Other
    keys drop out before the aggregation."""
    versions = _rows_through(spark, path, schema, batch_id - 1)
    return newest(versions.join(wanted, list(keys), "left_semi"), schema, keys)


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
            upto: int, fold: Fold = newest) -> None:
    """Fold the log up to batch ``upto`` into a snapshot. A batch already folded into a
    snapshot is left as it is, so a replayed micro-batch that compacts again changes
    nothing."""
    done = latest_snapshot(spark, path)
    if done is not None and done >= upto:
        return
    write_snapshot(fold(_rows_through(spark, path, schema, upto), schema, keys), path, upto)
