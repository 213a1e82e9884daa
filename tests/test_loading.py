"""Landing CSV loads, quarantine, load report, day stores and CSV export."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from fixtures import raw_tables
from pyspark.sql import functions as F

from funnelmart import schemas
from funnelmart.plans import loads, mart
from funnelmart.sources import landing, store

HEADER = "event_ts,customer_id,campaign_id,source,channel,device,event_type,cost"

# Made-up export files: a CRLF file whose header starts with a byte-order mark,
# and an LF file with quoted values, an empty last line and a junk line.
FILE_A = "landing/marketing_events/2026-01-03/marketing_events_000_00000.csv"
FILE_B = "landing/marketing_events/2026-01-04/marketing_events_000_00001.csv"
LINES_A = [
    "\ufeff" + HEADER + "\r",
    "2026-01-03 10:00:00,CUST1,CMP03,google,web,mobile,lead,2.50\r",
    "2026-01-03T10:00:00+02:00,CUST2,CMP03,google,web,mobile,click,0.25\r",
    "2026-01-03 10:00:00,,CMP03,google,web,mobile,lead,2.50\r",
    "2026-01-03 10:00:00,CUST3,CMP03,google,web,mobile\r",
    '2026-01-03 10:00:00,CUST4,CMP03,google,web,mobile,lead,"2,50"\r',
    "2026-01-03 10:00:00,CUST1,CMP03,google,web,mobile,lead,2.50\r",
]
LINES_B = [
    HEADER,
    '"2026-01-04 09:00:00.123456Z",CUST5,"CMP05",email,app,mobile,lead,',
    "31/12/2025 10:00:00,CUST6,CMP05,email,app,mobile,lead,2.50",
    "cuenta prestamo invierno plazo fijo ahorro verano tarjeta " * 40,
    " AD,CUST7,CMP05,email,app,mobile,lead,n/a",
    "2026-01-04 23:59:59-05:00,CUST8,CMP05,email, app,mobile,open,",
    "",
]


def landing_lines(spark):
    rows, line_id = [], 0
    for name, lines in ((FILE_A, LINES_A), (FILE_B, LINES_B)):
        for i, text in enumerate(lines, start=1):
            rows.append((line_id, name, i, text))
            line_id += 1
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_parse_accepts_and_rejects(spark):
    parsed = landing.parse_landing(landing_lines(spark), "marketing_events")
    data = {(r.file_name[-9:-4], r.line_no): r for r in parsed.where("role = 'data'").collect()}
    a, b = "00000", "00001"
    assert data[(a, 2)].reason is None and data[(a, 2)].cost == Decimal("2.5")
    assert data[(a, 3)].reason is None
    assert data[(a, 3)].event_ts == dt.datetime(2026, 1, 3, 8, 0, 0)
    assert data[(a, 4)].reason == "missing customer_id"
    assert data[(a, 5)].reason == "field count differs from header"
    assert data[(a, 6)].reason == "bad cost"
    assert data[(b, 2)].reason is None and data[(b, 2)].campaign_id == "CMP05"
    assert data[(b, 2)].event_ts == dt.datetime(2026, 1, 4, 9, 0, 0) and data[(b, 2)].cost is None
    assert data[(b, 3)].reason == "bad event_ts"
    assert data[(b, 4)].reason == "field count differs from header"
    assert data[(b, 5)].reason == "bad event_ts"
    assert data[(b, 6)].reason is None and data[(b, 6)].channel == " app"
    assert data[(b, 6)].event_ts == dt.datetime(2026, 1, 5, 4, 59, 59)
    roles = {r.line_no: r.role for r in parsed.where(F.col("file_name") == FILE_B).collect()}
    assert roles[1] == "header" and roles[7] == "empty"


def test_load_report(spark):
    report = {r.file_name: tuple(r)[1:] for r in landing.load_report(landing_lines(spark)).collect()}
    assert report == {FILE_A: ("marketing_events", 6, 3, 3), FILE_B: ("marketing_events", 5, 2, 3)}


def test_load_writes_table_and_quarantine_and_reruns_the_same(spark, tmp_dir):
    lines = landing_lines(spark)
    table, quarantine = f"{tmp_dir}/raw", f"{tmp_dir}/quarantine"
    first = loads.load_csv(spark, lines, "marketing_events", table, quarantine)
    rows = sorted(tuple(r) for r in first.table.collect())
    assert len(rows) == 5 and [r[1] for r in rows].count("CUST1") == 2
    assert first.quarantine.count() == 6
    assert set(os.listdir(table)) >= {"event_date=2026-01-03", "event_date=2026-01-04", "event_date=2026-01-05"}
    again = loads.load_csv(spark, lines, "marketing_events", table, quarantine)
    assert sorted(tuple(r) for r in again.table.collect()) == rows
    assert again.quarantine.count() == 6


def test_normalize_timestamps(spark):
    got = {r.line_id: (r.raw_ts, r.event_ts) for r in landing.normalize_timestamps(landing_lines(spark)).collect()}
    assert got[1] == ("2026-01-03 10:00:00", dt.datetime(2026, 1, 3, 10, 0, 0))
    assert got[8] == ("2026-01-04 09:00:00.123456Z", dt.datetime(2026, 1, 4, 9, 0, 0))
    assert got[9] == ("31/12/2025 10:00:00", None)
    assert 0 not in got and 7 not in got


def test_store_by_day_partitions_and_prunes(spark, tmp_dir):
    raw = raw_tables(spark)
    path = f"{tmp_dir}/marketing"
    store.store_by_day(raw.marketing, path, store.MARKETING_CLUSTER)
    days = sorted(d for d in os.listdir(path) if d.startswith("event_date="))
    assert days == ["event_date=2025-12-31", "event_date=2026-01-01", "event_date=2026-01-03",
                    "event_date=2026-01-04"]
    back = store.read_by_day(spark, path, schemas.RAW_MARKETING_EVENTS)
    assert back.count() == raw.marketing.count()
    one_day = back.where(F.col("event_date") == dt.date(2026, 1, 4))
    assert one_day.count() == 4
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    # rows inside a day are clustered by campaign, channel and type
    day = [(r.campaign_id, r.channel, r.event_type) for r in spark.read.parquet(
        f"{path}/event_date=2026-01-04").collect()]
    assert day == sorted(day)


def test_build_mart_and_csv_export_round_trip(spark, tmp_dir):
    raw = raw_tables(spark)
    tables = mart.build_mart(spark, raw, f"{tmp_dir}/mart")
    sizes = {r.table_name: r.row_count for r in mart.mart_sizes(tables).collect()}
    assert sizes == {"dim_customer": 5, "dim_campaign": 4, "dim_channel": 3, "dim_product": 4,
                     "dim_date": 14, "fact_marketing_daily": 8, "fact_funnel_customer": 5,
                     "funnel_kpis_daily": 3}
    exported = mart.export_mart_csv(spark, tables, f"{tmp_dir}/csv")
    for name, df in tables.items():
        assert exported[name].schema == df.schema
        assert exported[name].exceptAll(df).count() == 0 and df.exceptAll(exported[name]).count() == 0
    with open(next(os.path.join(f"{tmp_dir}/csv/dim_date", f) for f in os.listdir(f"{tmp_dir}/csv/dim_date")
                   if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "date_id,date,month,year,week"
    again = mart.build_mart(spark, raw, f"{tmp_dir}/mart")
    assert {r.table_name: r.row_count for r in mart.mart_sizes(again).collect()} == sizes


def test_read_raw_csv_files_match_line_loading(spark, tmp_dir):
    for name, lines in ((FILE_A, LINES_A), (FILE_B, LINES_B)):
        path = os.path.join(tmp_dir, "drop", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
    from_files = landing.read_raw_csv(spark, f"{tmp_dir}/drop", "marketing_events")
    from_lines = landing.split_load(landing.parse_landing(landing_lines(spark), "marketing_events"),
                                    "marketing_events")
    assert sorted(map(tuple, from_files.accepted.collect())) == sorted(map(tuple, from_lines.accepted.collect()))
    assert sorted((r.file_name, r.line_no, r.reason) for r in from_files.quarantine.collect()) == sorted(
        (r.file_name, r.line_no, r.reason) for r in from_lines.quarantine.collect())


def test_create_raw_tables_gives_empty_typed_tables(spark, tmp_dir):
    paths = store.create_raw_tables(spark, f"{tmp_dir}/raw")
    for kind, path in paths.items():
        df = loads.read_raw(spark, kind, path)
        assert df.count() == 0
        assert df.schema.fieldNames() == schemas.RAW_SCHEMAS[kind].fieldNames()
