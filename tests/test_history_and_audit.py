"""Customer history over several loads, audits of a stored mart and repair of hand-typed
values, on small made-up rows."""

from __future__ import annotations

import os

from fixtures import marketing_df, raw_tables
from pyspark.sql import functions as F

from funnelmart.operators import quality
from funnelmart.plans import history, mart
from funnelmart.schemas import LANDING_LINES
from funnelmart.sources import landing

HEADER = "customer_id,created_date,age_band,residency,segment"


def _file(day: str, *lines: str) -> list[tuple]:
    name = f"landing/customers/{day}/customers_000_00001.csv"
    return [(name, i, line) for i, line in enumerate((HEADER, *lines), start=1)]


def _lines(spark, *files):
    rows = [row for file in files for row in file]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], LANDING_LINES)


def test_history_takes_files_in_any_order_and_again(spark, tmp_dir):
    first = _file("2026-01-01", "C1,2025-12-01,18-25,AD,mass", "C1,2025-12-01,18-25,ES,mass", "broken")
    second = _file("2026-01-02", "C1,2025-12-01,18-25,FR,mass")
    third = _file("2026-01-03", "C1,2025-12-01,18-25,ES,mass", "C2,2025-12-01,60+,AD,affluent")
    fourth = _file("2026-01-04", "C1,2025-12-01,18-25,ES,mass")

    def found(load_id, *files):
        rows = history.add_customer_files(spark, _lines(spark, *files), tmp_dir, load_id).collect()
        return sorted((r.customer_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.residency) for r in rows)

    assert found(0, first, third) == [("C1", 1, None, "ES"), ("C2", 3, None, "AD")]
    late = [("C1", 1, 2, "ES"), ("C1", 2, 3, "FR"), ("C1", 3, None, "ES"), ("C2", 3, None, "AD")]
    assert found(1, second, fourth) == late
    assert found(1, second, fourth) == late
    assert found(2, first) == late
    rejected = spark.read.parquet(f"{tmp_dir}/quarantine/log").where("batch = 0").collect()
    assert [(r.line_no, r.reason) for r in rejected] == [(4, "field count differs from header")]


def test_each_load_adds_to_the_history(spark, tmp_dir):
    first = _file("2026-01-01", "C1,2025-12-01,18-25,AD,mass")
    second = _file("2026-01-02", "C2,2025-12-01,18-25,ES,mass")
    nothing = _file("2026-01-02", "broken")

    def found(*files, **number):
        return {r.customer_id for r in history.add_customer_files(spark, _lines(spark, *files), tmp_dir, **number).collect()}

    assert found(first) == {"C1"}
    assert found(second) == {"C1", "C2"}
    assert found(nothing) == {"C1", "C2"}
    assert found(nothing, load_id=1) == {"C1"}  # repeats the second load, now without a good line
    written = spark.read.parquet(f"{tmp_dir}/history/log").where("batch = 1").collect()
    assert [r.customer_id for r in written] == ["C2"]


def test_files_load_from_folders_named_for_another_kind(spark, tmp_dir):
    folder = f"{tmp_dir}/landing/customers"
    os.makedirs(folder)
    with open(f"{folder}/raw_marketing_events.csv", "w") as out:
        out.write("event_ts,customer_id,campaign_id,source,channel,device,event_type,cost\n2026-01-03 10:00:00,C1,CMP03,google,web,mobile,lead,2.50\n")
    assert landing.read_raw_csv(spark, folder, "marketing_events").accepted.count() == 1


def test_audit_finds_late_rows_and_damage(spark, tmp_dir):
    raw = raw_tables(spark)
    stored = mart.build_mart(spark, raw, tmp_dir)
    assert quality.audit_mart(stored, raw).count() == 0
    kpis = stored["funnel_kpis_daily"]
    damaged = stored | {"funnel_kpis_daily": kpis.withColumn(
        "cards_opened", F.when(F.col("date_id").isNull(), F.col("cards_opened") + 3).otherwise(F.col("cards_opened")))}
    (row,) = quality.audit_mart(damaged, raw).collect()
    assert (row.table_name, row.date_id, row.metric, row.stored_value - row.raw_value) == (
        "funnel_kpis_daily", None, "cards_opened", 3)
    late = type(raw)(raw.customers, raw.marketing.unionByName(marketing_df(spark, [
        ("2027-05-01 08:00:00", "CUST77777", "CMP09", "meta", "app", "mobile", "click", "0.25")])), raw.products)
    got = {(r.date_id, r.metric, float(r.stored_value), float(r.raw_value)) for r in quality.audit_mart(stored, late).collect()}
    assert got == {("20270501", "clicks", 0, 1), ("20270501", "cost", 0, 0.25)}


def test_mart_from_one_file_per_table(spark, tmp_dir):
    texts = {
        "customers": [HEADER, 'C1,2026-01-01,18-25,AD,"mass"', "C2,,18-25,AD,mass"],
        "marketing_events": ["event_ts,customer_id,campaign_id,source,channel,device,event_type,cost",
                             "2026-01-03 10:00:00,C1,CMP03,google,web,mobile,lead,2.50"],
        "product_events": ["event_ts,customer_id,product_family,event_type,amount", "2026-01-04 10:00:00,C1,account,opened,"],
    }
    files = {}
    for kind, lines in texts.items():
        files[kind] = f"{tmp_dir}/raw_{kind}.csv"
        with open(files[kind], "w") as out:
            out.write("\n".join(lines) + "\n")
    built = mart.mart_from_files(spark, files, f"{tmp_dir}/out")
    (row,) = built["funnel_kpis_daily"].collect()
    assert (row.date_id, row.campaign_id, row.leads, row.accounts_opened) == ("20260103", "CMP03", 1, 1)
    assert built["dim_customer"].count() == 1
    bad = spark.read.parquet(f"{tmp_dir}/out/quarantine/customers").collect()
    assert [(r.line_no, r.reason) for r in bad] == [(3, "missing created_date")]
