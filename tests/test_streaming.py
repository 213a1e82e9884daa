"""Streaming jobs on small made-up event files: late rows update results, and a
restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from fixtures import CUSTOMERS, MARKETING, PRODUCTS, customers_df, marketing_df, products_df
from pyspark.sql import types as T

from funnelmart import schemas
from funnelmart.operators import facts
from funnelmart.streaming import changelog, csv_load, funnel_refresh, rollups
from funnelmart.streaming.sources import event_stream, landing_file_stream


def _arrive(df, folder: str, name: str) -> None:
    """Write one arrival file and make it the newest in the folder."""
    target = os.path.join(folder, name)
    df.coalesce(1).write.mode("overwrite").parquet(target)
    newest = time.time() + len(os.listdir(folder))
    for f in os.listdir(target):
        os.utime(os.path.join(target, f), (newest, newest))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_first_touch_late_earlier_lead_replaces(spark, tmp_dir):
    src, table, ck = f"{tmp_dir}/in", f"{tmp_dir}/table", f"{tmp_dir}/ck"
    os.makedirs(src)
    late_lead = [("2026-01-02 08:00:00", "CUST00001", "CMP09", "meta", "app", "mobile", "lead", "2.50")]
    _arrive(marketing_df(spark, MARKETING[:6]), src, "a")
    rollups.start_first_touch(event_stream(spark, src, schemas.RAW_MARKETING_EVENTS, 1),
                              table, ck).awaitTermination()
    first = dict((r.customer_id, r.first_campaign_id) for r in rollups.read_first_touch(spark, table).collect())
    assert first == {"CUST00001": "CMP03", "CUST00002": "CMP05"}
    _arrive(marketing_df(spark, MARKETING[6:]), src, "b")
    _arrive(marketing_df(spark, late_lead), src, "c")
    rollups.start_first_touch(event_stream(spark, src, schemas.RAW_MARKETING_EVENTS, 1),
                              table, ck).awaitTermination()
    got = _rows(rollups.read_first_touch(spark, table))
    assert got == [("CUST00001", "20260102", "CMP09", "ch_app"), ("CUST00002", "20260104", "CMP05", "ch_web"),
                   ("CUST00005", "20260103", "CMP03", "ch_web"), ("CUST00099", "20260103", "CMP03", "ch_web")]


def test_first_touch_with_snapshot_after_every_batch(spark, tmp_dir):
    src, table, ck = f"{tmp_dir}/in", f"{tmp_dir}/table", f"{tmp_dir}/ck"
    os.makedirs(src)
    late_lead = [("2026-01-02 08:00:00", "CUST00001", "CMP09", "meta", "app", "mobile", "lead", "2.50")]
    for i, chunk in enumerate((MARKETING[:6], MARKETING[6:], late_lead)):
        _arrive(marketing_df(spark, chunk), src, f"part{i}")
        rollups.start_first_touch(event_stream(spark, src, schemas.RAW_MARKETING_EVENTS, 1),
                                  table, ck, compact_every=1).awaitTermination()
    assert changelog.latest_snapshot(spark, table) is not None
    got = _rows(rollups.read_first_touch(spark, table))
    assert got == [("CUST00001", "20260102", "CMP09", "ch_app"), ("CUST00002", "20260104", "CMP05", "ch_web"),
                   ("CUST00005", "20260103", "CMP03", "ch_web"), ("CUST00099", "20260103", "CMP03", "ch_web")]


def test_change_log_keeps_newest_row_per_key(spark, tmp_dir):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    path = f"{tmp_dir}/log"
    changelog.ensure_log(spark, path, schema)
    assert changelog.read_current(spark, path, schema, ["k"]).count() == 0
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), ("c", 2)],
        [("b", 3), (None, 3)],
        [("c", 4), ("d", 4)],
    ]
    expected = {}
    for i, rows in enumerate(batches):
        changelog.append_batch(spark.createDataFrame(rows, schema), path, i)
        expected.update(dict(rows))
        if i == 1:
            changelog.compact(spark, path, schema, ["k"], i)
            # compacting the same batch again changes nothing
            changelog.compact(spark, path, schema, ["k"], i)
        if i == 2:
            # a replayed batch rewrites its own rows
            changelog.append_batch(spark.createDataFrame(rows, schema), path, i)
        got = dict((r.k, r.v) for r in changelog.read_current(spark, path, schema, ["k"]).collect())
        assert got == expected, i
    assert changelog.latest_snapshot(spark, path) == 1
    changelog.compact(spark, path, schema, ["k"], 3)
    got = sorted((r.k or "", r.v) for r in changelog.read_current(spark, path, schema, ["k"]).collect())
    assert got == [("", 3), ("a", 2), ("b", 3), ("c", 4), ("d", 4)]


def test_marketing_daily_counts_each_row_once_across_restarts(spark, tmp_dir):
    src, table, ck = f"{tmp_dir}/in", f"{tmp_dir}/table", f"{tmp_dir}/ck"
    os.makedirs(src)
    everything = MARKETING + [MARKETING[2]]
    for i, chunk in enumerate((everything[:4], everything[4:8], everything[8:])):
        _arrive(marketing_df(spark, chunk), src, f"part{i}")
        rollups.start_marketing_daily(event_stream(spark, src, schemas.RAW_MARKETING_EVENTS, 1),
                                      table, ck).awaitTermination()
    got = _rows(rollups.read_marketing_daily(spark, table))
    expected = _rows(facts.fact_marketing_daily(marketing_df(spark, everything)))
    assert got == expected
    assert ("20260103", "CMP03", "ch_web", 0, 0, 4, Decimal("10.000000000")) in got


def test_milestones_late_earlier_event_moves_stage_back(spark, tmp_dir):
    src, table, ck = f"{tmp_dir}/in", f"{tmp_dir}/table", f"{tmp_dir}/ck"
    os.makedirs(src)
    _arrive(products_df(spark), src, "a")
    rollups.start_product_milestones(event_stream(spark, src, schemas.RAW_PRODUCT_EVENTS),
                                     table, ck).awaitTermination()
    late = [("2026-01-01 10:00:00", "CUST00001", "account", "opened", None)]
    _arrive(products_df(spark, late), src, "b")
    rollups.start_product_milestones(event_stream(spark, src, schemas.RAW_PRODUCT_EVENTS),
                                     table, ck).awaitTermination()
    got = {r.customer_id: r.account_opened_date_id for r in rollups.read_product_milestones(spark, table).collect()}
    assert got["CUST00001"] == "20260101" and got["CUST00002"] == "20260105"
    assert len(got) == 4


def test_funnel_refresh_moves_customers_between_cohorts(spark, tmp_dir):
    m_src, p_src = f"{tmp_dir}/m", f"{tmp_dir}/p"
    root, ck = f"{tmp_dir}/funnel", f"{tmp_dir}/ck"
    os.makedirs(m_src)
    os.makedirs(p_src)
    customers = customers_df(spark, CUSTOMERS + [CUSTOMERS[0]])
    late_lead = [("2025-12-30 08:00:00", "CUST00001", "CMP09", "meta", "app", "mobile", "lead", "2.50")]
    steps = [(MARKETING[:5], PRODUCTS[:6]), (MARKETING[5:], PRODUCTS[6:]), (late_lead, [])]
    for i, (m_rows, p_rows) in enumerate(steps):
        if m_rows:
            _arrive(marketing_df(spark, m_rows), m_src, f"m{i}")
        if p_rows:
            _arrive(products_df(spark, p_rows), p_src, f"p{i}")
        funnel_refresh.start_funnel_refresh(
            customers, event_stream(spark, m_src, schemas.RAW_MARKETING_EVENTS, 1),
            event_stream(spark, p_src, schemas.RAW_PRODUCT_EVENTS, 1), root, ck,
        ).awaitTermination()
        seen_m = marketing_df(spark, [r for m, _ in steps[:i + 1] for r in m])
        seen_p = products_df(spark, [r for _, p in steps[:i + 1] for r in p]) if any(
            p for _, p in steps[:i + 1]) else products_df(spark, [])
        expected = _rows(facts.funnel_kpis_daily(customers, seen_m, seen_p))
        assert _rows(funnel_refresh.read_funnel_kpis(spark, root)) == expected, i
    final = _rows(funnel_refresh.read_funnel_kpis(spark, root))
    assert ("20251230", "CMP09", "ch_app", 2, 2, 2, 2, 2, 0, 0) in final
    assert not any(r[0] == "20260103" and r[3] == 3 for r in final)


def test_csv_files_load_once(spark, tmp_dir):
    src, table, quarantine, ck = f"{tmp_dir}/in", f"{tmp_dir}/t", f"{tmp_dir}/q", f"{tmp_dir}/ck"
    header = "event_ts,customer_id,campaign_id,source,channel,device,event_type,cost"
    files = {
        "landing/marketing_events/2026-01-03/m_000.csv":
            [header, "2026-01-03 10:00:00,CUST1,CMP03,google,web,mobile,lead,2.50", "bad line", ""],
        "landing/marketing_events/2026-01-04/m_001.csv":
            [header + "\r", "2026-01-04T10:00:00Z,CUST2,CMP03,google,web,mobile,click,0.25\r"],
    }
    for i, (name, lines) in enumerate(sorted(files.items())):
        path = os.path.join(src, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(lines))
        os.utime(path, (time.time() + i, time.time() + i))
        csv_load.start_csv_load(landing_file_stream(spark, src), "marketing_events", table, quarantine,
                                ck).awaitTermination()
    csv_load.start_csv_load(landing_file_stream(spark, src), "marketing_events", table, quarantine,
                            ck).awaitTermination()
    got = _rows(csv_load.read_loaded(spark, "marketing_events", table))
    assert got == [
        (dt.datetime(2026, 1, 3, 10, 0), "CUST1", "CMP03", "google", "web", "mobile", "lead", Decimal("2.5")),
        (dt.datetime(2026, 1, 4, 10, 0), "CUST2", "CMP03", "google", "web", "mobile", "click", Decimal("0.25")),
    ]
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.file_name, r.line_no, r.reason) for r in bad] == [
        ("landing/marketing_events/2026-01-03/m_000.csv", 3, "field count differs from header")]


def _refresh(spark, tmp_dir, customers, **options):
    funnel_refresh.start_funnel_refresh(
        customers, event_stream(spark, f"{tmp_dir}/m", schemas.RAW_MARKETING_EVENTS, 1),
        event_stream(spark, f"{tmp_dir}/p", schemas.RAW_PRODUCT_EVENTS, 1), f"{tmp_dir}/funnel", f"{tmp_dir}/ck", **options,
    ).awaitTermination()


def test_funnel_refresh_after_a_stop_while_customers_were_written(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/m")
    os.makedirs(f"{tmp_dir}/p")
    # What a stop leaves: folders without finished files, and no entry in the index.
    os.makedirs(f"{tmp_dir}/funnel/records/snapshot/upto=0/_temporary")
    os.makedirs(f"{tmp_dir}/funnel/records/snapshot_index/_temporary")
    _arrive(marketing_df(spark), f"{tmp_dir}/m", "a")
    _arrive(products_df(spark), f"{tmp_dir}/p", "a")
    _refresh(spark, tmp_dir, customers_df(spark))
    expected = facts.funnel_kpis_daily(customers_df(spark), marketing_df(spark), products_df(spark))
    assert _rows(funnel_refresh.read_funnel_kpis(spark, f"{tmp_dir}/funnel")) == _rows(expected)


def test_funnel_refresh_batch_applied_again_changes_nothing(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/m")
    os.makedirs(f"{tmp_dir}/p")
    root = f"{tmp_dir}/funnel"
    for i, part in enumerate((MARKETING[:5], MARKETING[5:])):
        _arrive(marketing_df(spark, part), f"{tmp_dir}/m", f"m{i}")
        _arrive(products_df(spark, PRODUCTS[i::2]), f"{tmp_dir}/p", f"p{i}")
        _refresh(spark, tmp_dir, customers_df(spark), compact_every=1)
    expected = _rows(facts.funnel_kpis_daily(customers_df(spark), marketing_df(spark), products_df(spark)))
    assert _rows(funnel_refresh.read_funnel_kpis(spark, root)) == expected
    last = changelog.latest_snapshot(spark, f"{root}/people")
    rows = changelog.read_batch(spark, f"{root}/people", funnel_refresh.PERSON_SCHEMA, last).collect()
    again = spark.createDataFrame(rows, funnel_refresh.PERSON_SCHEMA)
    funnel_refresh.apply_batch(again, root, last)
    assert _rows(funnel_refresh.read_funnel_kpis(spark, root)) == expected
