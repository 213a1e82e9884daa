"""Incremental refresh of the daily funnel roll-up as marketing and product
events stream in.

The roll-up counts customer records per first-lead cohort (day, campaign,
channel). A late lead can move a customer to another cohort and a late product
event can add a stage, so a micro-batch must take each changed customer out of
its old cohort and put it into the new one, and touch nothing else.

How it works:

* One streaming aggregation per customer keeps the number of records, the first
  lead and the first instant of each stage. The customer table reaches it once, as
  a stream of (customer, records) rows. Each micro-batch emits the customers it
  has rows of, and their values go to a change log
  (:mod:`funnelmart.streaming.changelog`).
* The same log gives those customers' values before the batch. New minus old
  contributions, summed by cohort, are the batch's changes to the roll-up. They go
  to a second log, and the roll-up is the sum of that log.

Nothing stored is rewritten in place: a batch adds one partition to each log, and
when it runs again after a stop it replaces just these. No watermark is used: a
row counts however late it is.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from funnelmart.functions.dates import date_key, utc_date
from funnelmart.functions.keys import channel_key
from funnelmart.operators.facts import lead_rows
from funnelmart.schemas import STAGE_VOLUMES, STAGES
from funnelmart.streaming import changelog
from funnelmart.streaming.rollups import AVAILABLE_NOW, DEFAULT_COMPACT_EVERY, PERSON_KEY
from funnelmart.streaming.sources import event_stream

COHORT = ["date_id", "campaign_id", "channel_id"]
COUNTS = ["customers", "leads", *STAGE_VOLUMES]
STAGE_TIMES = [f"{s.name}_ts" for s in STAGES]

RECORDS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("n_records", T.LongType()),
])
PERSON_SCHEMA = T.StructType(
    [*RECORDS_SCHEMA.fields, T.StructField("lead_ts", T.TimestampType()),
     T.StructField("campaign_id", T.StringType()), T.StructField("channel", T.StringType())]
    + [T.StructField(c, T.TimestampType()) for c in STAGE_TIMES]
)
COHORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in COHORT] + [T.StructField(c, T.LongType()) for c in COUNTS]
)


def _records(root: str) -> str:
    return f"{root.rstrip('/')}/records"


def _people(root: str) -> str:
    return f"{root.rstrip('/')}/people"


def _cohorts(root: str) -> str:
    return f"{root.rstrip('/')}/cohorts"


def customer_values(records: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Records, first lead and first instant of each stage per customer. Events without a
    customer id belong to nobody and are left out."""
    reached = {c: (F.col("product_family") == s.product_family) & (F.col("event_type") == s.event_type)
               for c, s in zip(STAGE_TIMES, STAGES, strict=True)}
    leads = lead_rows(marketing).where("customer_id IS NOT NULL").select(
        "customer_id", F.struct("event_ts", "campaign_id", "channel").alias("lead"))
    stages = products.where(F.col("customer_id").isNotNull() & reduce(or_, reached.values())).select(
        "customer_id", *[F.when(r, F.col("event_ts")).alias(c) for c, r in reached.items()])
    rows = (records.unionByName(leads, allowMissingColumns=True)
            .unionByName(stages, allowMissingColumns=True))
    return rows.groupBy("customer_id").agg(
        F.max("n_records").alias("n_records"), F.min("lead").alias("lead"),
        *[F.min(c).alias(c) for c in STAGE_TIMES],
    ).select("customer_id", "n_records", F.col("lead.event_ts").alias("lead_ts"), "lead.campaign_id",
             "lead.channel", *STAGE_TIMES)


def _contribution(people: DataFrame, sign: int) -> DataFrame:
    """What customers with a record add to (or take from) their cohort."""
    n = F.col("n_records") * sign
    return people.where("n_records IS NOT NULL").select(
        date_key(utc_date("lead_ts")).alias("date_id"), "campaign_id", channel_key("channel").alias("channel_id"),
        n.alias("customers"),
        *[F.when(F.col(c).isNotNull(), n).otherwise(0).alias(v)
          for c, v in zip(["lead_ts", *STAGE_TIMES], COUNTS[1:], strict=True)])


def cohort_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Change of every count per cohort; cohorts in which nothing changed drop out."""
    both = _contribution(new, 1).unionByName(_contribution(old, -1))
    changes = both.groupBy(*COHORT).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return changes.where(reduce(or_, [F.col(c) != 0 for c in COUNTS]))


def apply_batch(values: DataFrame, root: str, batch_id: int, compact_every: int = DEFAULT_COMPACT_EVERY) -> None:
    """Log one micro-batch's customers and the changes they make to the cohorts."""
    spark = values.sparkSession
    people, cohorts = _people(root), _cohorts(root)
    changelog.append_batch(values.select(*PERSON_SCHEMA.fieldNames()), people, batch_id)
    new = changelog.read_batch(spark, people, PERSON_SCHEMA, batch_id)
    old = changelog.read_before(spark, people, PERSON_SCHEMA, PERSON_KEY, batch_id, new.select(*PERSON_KEY))
    changelog.append_batch(cohort_changes(old, new), cohorts, batch_id)
    if (batch_id + 1) % compact_every == 0:
        changelog.compact(spark, people, PERSON_SCHEMA, PERSON_KEY, batch_id)
        changelog.compact(spark, cohorts, COHORT_SCHEMA, COHORT, batch_id, changelog.summed)


def start_funnel_refresh(customers: DataFrame, marketing: DataFrame, products: DataFrame,
                         root: str, checkpoint: str, trigger: dict | None = None,
                         compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Start keeping the daily funnel roll-up under ``root`` current from streams
    of marketing and product rows; ``customers`` is the (batch) customer table.

    The customer table is written once as record counts per customer and read back as a
    stream, so that its rows count exactly once. The stream starts only after
    that table is complete; one left half written by a stop is written anew."""
    spark = marketing.sparkSession
    for path, schema in ((_records(root), RECORDS_SCHEMA), (_people(root), PERSON_SCHEMA), (_cohorts(root), COHORT_SCHEMA)):
        changelog.ensure_log(spark, path, schema)
    if changelog.latest_snapshot(spark, _records(root)) is None:
        counts = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_records"))
        changelog.write_snapshot(counts, _records(root), 0)
    records = event_stream(spark, changelog.snapshot_path(_records(root), 0), RECORDS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, root, batch_id, compact_every)

    writer = (customer_values(records, marketing, products).writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint).queryName("funnel_refresh"))
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_funnel_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed roll-up with the columns of the batch ``funnel_kpis_daily``:
    cohorts that still hold customer records."""
    kpis = changelog.read_current(spark, _cohorts(root), COHORT_SCHEMA, COHORT, changelog.summed)
    return kpis.where(F.col("customers") > 0).select(*COHORT, *COUNTS[1:])
