"""Files with late dates, any name, several splits, long quoted values and padded text;
and a stored mart held against the raw tables. All rows are made up for the tests."""

from __future__ import annotations

import os
import time

from conftest import data_dir, rows_of
from fixtures import raw_tables
from pyspark.sql import functions as F

from funnelmart import jobs
from funnelmart.functions import text
from funnelmart.operators import kpis, quality
from funnelmart.plans import mart
from funnelmart.sources import landing, store
from funnelmart.streaming.sources import event_stream, landing_file_stream

HEADER = "customer_id,created_date,age_band,residency,segment"


def test_streams_read_files_dated_before_the_newest(spark, tmp_dir):
    spark.range(3).write.parquet(f"{tmp_dir}/events")
    os.makedirs(f"{tmp_dir}/csv")
    sources = {
        "events": lambda: event_stream(spark, f"{tmp_dir}/events", spark.range(1).schema),
        "csv": lambda: landing_file_stream(spark, f"{tmp_dir}/csv", 10)}
    open(f"{tmp_dir}/csv/a.csv", "w").write("a")
    for turn in range(2):
        for name, stream in sources.items():
            query = (stream().writeStream.format("parquet").option("checkpointLocation", f"{tmp_dir}/{name}-state")
                     .trigger(availableNow=True).start(f"{tmp_dir}/{name}-out"))
            query.awaitTermination()
        if turn == 0:
            spark.range(10, 12).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/events")
            open(f"{tmp_dir}/csv/b.csv", "w").write("b")
            late = time.time() - 10 * 86400
            for folder in ("events", "csv"):
                newest = max((os.path.getmtime(e), e.path) for e in os.scandir(f"{tmp_dir}/{folder}") if not e.name.startswith(("_", ".")))
                os.utime(newest[1], (late, late))
    assert spark.read.parquet(f"{tmp_dir}/events-out").count() == 5
    assert spark.read.parquet(f"{tmp_dir}/csv-out").count() == 2


def test_raw_csv_needs_no_folder_of_its_kind_and_splits_alike(spark, tmp_dir):
    lines = [HEADER] + [f"CUST{k:010d},2026-01-03,18-25,AD,mass" + ("" if k % 50 else ",extra") for k in range(2000)]
    with open(f"{tmp_dir}/raw_customers.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    whole = landing.read_raw_csv(spark, tmp_dir, "customers")
    accepted, rejected = rows_of(whole.accepted), rows_of(whole.quarantine)
    assert (accepted.total(), rejected.total()) == (1960, 40)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        split = landing.read_raw_csv(spark, tmp_dir, "customers")
        assert rows_of(split.accepted) == accepted
        assert rows_of(split.quarantine) == rejected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_text_parsing_is_strict_and_takes_long_values(spark):
    long = "x" * 20_000 + '""' + "y" * 20_000
    rows = spark.createDataFrame([(f'a,"{long}",b', "2026-01-03 10:00:00\r", "2.50\r", "2026-01-03\r")], "line string, ts string, n string, day string")
    got = rows.select(text.split_fields("line").alias("f"), text.parse_timestamp("ts").alias("ts"),
                      text.parse_decimal("n").alias("n"), text.parse_date("day").alias("day")).first()
    assert got.f == ["a", long.replace('""', '"'), "b"]
    assert (got.ts, got.n, got.day) == (None, None, None)


def test_exported_csv_equals_its_source(spark, tmp_dir):
    for name in ("bank_customers", "product_lifecycle"):
        table = spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
        store.export_csv(table, f"{tmp_dir}/{name}")
        assert rows_of(store.read_csv(spark, f"{tmp_dir}/{name}", table.schema)) == rows_of(table)


def test_stored_mart_answers_kpis_and_shows_damage(spark, tmp_dir):
    raw = raw_tables(spark)
    mart.build_mart(spark, raw, f"{tmp_dir}/mart")
    opened = mart.open_mart(spark, f"{tmp_dir}/mart")
    sound = {r.metric: r.matches for r in quality.reconcile_with_raw(raw, mart=opened).collect()}
    assert sound["lead_events"] and sound["impressions"] and sound["customer_rows"]
    assert kpis.kpi_overview(opened["funnel_kpis_daily"]).count() == 1
    opened["fact_marketing_daily"] = opened["fact_marketing_daily"].where(F.col("leads") == 0)
    opened["dim_customer"] = opened["dim_customer"].limit(1)
    damaged = {r.metric: r.matches for r in quality.reconcile_with_raw(raw, mart=opened).collect()}
    assert not damaged["lead_events"] and not damaged["customer_rows"]


def test_writing_again_replaces_the_store(spark, tmp_dir):
    first = jobs.store_product_by_day(spark, data_dir("sf0.001"), tmp_dir).count()
    assert jobs.store_product_by_day(spark, data_dir("sf0.001"), tmp_dir).count() == first


def test_lines_of_one_file_are_parsed_by_several_tasks(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/one")
    with open(f"{tmp_dir}/one/customers.csv", "w") as f:
        f.write("\n".join([HEADER, *[f"C{k},2026-01-01,25-34,AE,retail" for k in range(2000)]]) + "\n")
    changed = {"spark.sql.files.maxPartitionBytes": "8k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        parsed = landing.parse_files(spark, f"{tmp_dir}/one", "customers")
        rows = parsed.select("line_no", "customer_id", "reason", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.line_no, r.customer_id, r.reason) for r in rows if r.line_no > 1) == [(k + 2, f"C{k}", None) for k in range(2000)]
    assert len({r.task for r in rows}) > 1
