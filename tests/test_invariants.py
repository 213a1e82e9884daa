"""Invariants on the sf0.01 tables: one funnel row per customer record, roll-up
sums equal funnel counts, and results that do not depend on row order,
partitioning or the session time zone."""

from __future__ import annotations

from collections import Counter

from conftest import data_dir
from pyspark.sql import functions as F

from funnelmart.operators import facts, kpis
from funnelmart.sources.tables import RawTables


def _raw(spark):
    return RawTables.read(spark, data_dir("sf0.01"))


def test_one_funnel_row_per_customer_record(spark):
    raw = _raw(spark)
    funnel = facts.fact_funnel_customer(raw.customers, raw.marketing, raw.products)
    assert funnel.count() == raw.customers.count()
    assert Counter(r[0] for r in funnel.select("customer_id").collect()) == Counter(
        r[0] for r in raw.customers.select("customer_id").collect())


def test_rollup_sums_equal_funnel_counts(spark):
    raw = _raw(spark)
    funnel = facts.fact_funnel_customer(raw.customers, raw.marketing, raw.products)
    rollup = facts.funnel_kpis_daily(raw.customers, raw.marketing, raw.products)
    stage_cols = ["lead_date_id", "account_opened_date_id", "card_opened_date_id", "loan_applied_date_id",
                  "loan_approved_date_id", "mortgage_applied_date_id", "mortgage_approved_date_id"]
    counts = funnel.agg(*[F.count(c) for c in stage_cols]).collect()[0]
    sums = rollup.agg(*[F.sum(c) for c in kpis.VOLUMES]).collect()[0]
    assert tuple(counts) == tuple(sums)
    groups = rollup.where(F.col("date_id").isNull())
    assert groups.count() <= 1


def test_results_ignore_order_partitioning_and_zone(spark):
    raw = _raw(spark)
    base = Counter(map(tuple, facts.funnel_kpis_daily(raw.customers, raw.marketing, raw.products).collect()))
    shuffled = RawTables(
        raw.customers.repartition(7).orderBy(F.rand(1)),
        raw.marketing.repartition(13).orderBy(F.rand(2)),
        raw.products.repartition(3).orderBy(F.rand(3)),
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        again = Counter(map(tuple, facts.funnel_kpis_daily(
            shuffled.customers, shuffled.marketing, shuffled.products).collect()))
        first = Counter(map(tuple, facts.first_touch(shuffled.marketing).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert again == base
    assert first == Counter(map(tuple, facts.first_touch(raw.marketing).collect()))
