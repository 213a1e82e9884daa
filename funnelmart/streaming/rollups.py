"""Streaming versions of the daily marketing fact, first-lead attribution and
product milestones.

Each is the batch operator applied to a stream: Spark's state store keeps the
running aggregate per key, with no watermark, so a row counts whenever it
arrives, however late. In ``update`` mode each micro-batch emits the keys it
changed with their new values, and each result is kept as a change log
(:mod:`funnelmart.streaming.changelog`), so a micro-batch writes only the
keys it changed, not the whole table. The checkpoint records both the files read
and the state, so a restart resumes where it stopped and neither loses nor
repeats rows.

State size: the daily fact keeps one small row per (day, campaign, channel);
attribution and milestones keep one row per person, which is what the results
hold anyway. For per-person state on a cluster, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from funnelmart.functions.dates import date_key, utc_date
from funnelmart.functions.keys import channel_key
from funnelmart.operators import facts
from funnelmart.schemas import MONEY, STAGES
from funnelmart.streaming import changelog

AVAILABLE_NOW = {"availableNow": True}

MARKETING_DAILY_SCHEMA = T.StructType([
    T.StructField("date_id", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("leads", T.LongType()),
    T.StructField("cost", MONEY),
])

FIRST_TOUCH_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("lead_date_id", T.StringType()),
    T.StructField("first_campaign_id", T.StringType()),
    T.StructField("first_channel_id", T.StringType()),
])

MILESTONES_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType())]
    + [T.StructField(s.date_column, T.StringType()) for s in STAGES]
)

PERSON_KEY = ["customer_id"]
DAILY_KEY = ["date_id", "campaign_id", "channel_id"]

# Micro-batches between two snapshots of a result table.
DEFAULT_COMPACT_EVERY = 32


def _start_change_log(updates: DataFrame, rows_of, table_path: str, checkpoint: str,
                      schema: T.StructType, keys: list[str], trigger: dict | None,
                      compact_every: int, name: str) -> StreamingQuery:
    """Run ``updates`` in ``update`` mode and append each micro-batch's changed
    keys, shaped by ``rows_of``, to the change log at ``table_path``; every
    ``compact_every`` batches the log is folded into a snapshot."""
    spark = updates.sparkSession
    changelog.ensure_log(spark, table_path, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(rows_of(batch).select(*schema.fieldNames()), table_path, batch_id)
        if (batch_id + 1) % compact_every == 0:
            changelog.compact(spark, table_path, schema, keys, batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint).queryName(name))
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


# --- daily marketing fact ----------------------------------------------------

def start_marketing_daily(events: DataFrame, table_path: str, checkpoint: str,
                          trigger: dict | None = None,
                          compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Keep the daily marketing fact at ``table_path`` current from a stream of
    marketing rows. A micro-batch writes the new totals of the (day, campaign,
    channel) rows it changed, so late rows of an old day rewrite only that
    day's rows, whatever the size of the fact."""
    def rows_of(batch: DataFrame) -> DataFrame:
        return batch.select(
            date_key("event_date").alias("date_id"), "campaign_id",
            channel_key("channel").alias("channel_id"), "impressions", "clicks", "leads",
            F.coalesce("cost", F.lit(0).cast(MONEY)).alias("cost"))

    return _start_change_log(facts.marketing_daily_base(events), rows_of, table_path, checkpoint,
                             MARKETING_DAILY_SCHEMA, DAILY_KEY, trigger, compact_every,
                             "marketing_daily")


def read_marketing_daily(spark: SparkSession, table_path: str) -> DataFrame:
    return changelog.read_current(spark, table_path, MARKETING_DAILY_SCHEMA, DAILY_KEY)


# --- first-lead attribution --------------------------------------------------

def start_first_touch(events: DataFrame, table_path: str, checkpoint: str,
                      trigger: dict | None = None,
                      compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Keep first-lead attribution current. A late lead earlier than the current
    one lowers the running minimum and replaces the attribution."""
    def rows_of(batch: DataFrame) -> DataFrame:
        return batch.select(
            "customer_id", date_key(utc_date("lead_ts")).alias("lead_date_id"),
            "first_campaign_id", "first_channel_id")

    return _start_change_log(facts.first_touch_base(events), rows_of, table_path, checkpoint,
                             FIRST_TOUCH_SCHEMA, PERSON_KEY, trigger, compact_every, "first_touch")


def read_first_touch(spark: SparkSession, table_path: str) -> DataFrame:
    return changelog.read_current(spark, table_path, FIRST_TOUCH_SCHEMA, PERSON_KEY)


# --- product milestones --------------------------------------------------------

def start_product_milestones(events: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None,
                             compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Keep each customer's first stage days current; a late, earlier event moves
    a stage day back."""
    def rows_of(batch: DataFrame) -> DataFrame:
        return batch.select(
            "customer_id",
            *[date_key(utc_date(f"{s.name}_ts")).alias(s.date_column) for s in STAGES])

    return _start_change_log(facts.milestones_base(events), rows_of, table_path, checkpoint,
                             MILESTONES_SCHEMA, PERSON_KEY, trigger, compact_every,
                             "product_milestones")


def read_product_milestones(spark: SparkSession, table_path: str) -> DataFrame:
    return changelog.read_current(spark, table_path, MILESTONES_SCHEMA, PERSON_KEY)
