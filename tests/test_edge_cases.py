"""The mart, KPIs and quality checks on the hand-made edge-case funnel, with
results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from fixtures import raw_tables

from funnelmart.operators import dimensions, facts, kpis, quality


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_fact_marketing_daily(spark):
    raw = raw_tables(spark)
    got = _rows(facts.fact_marketing_daily(raw.marketing))
    d = Decimal
    assert got == _sorted([
        ("20251231", "CMP03", "ch_web", 1, 0, 0, d("0.002")),
        ("20260101", "CMP03", "ch_web", 0, 1, 0, d("0.25")),
        ("20260101", "CMP07", "ch_branch", 1, 0, 0, d("0")),
        ("20260103", "CMP03", "ch_web", 0, 0, 3, d("7.50")),
        ("20260104", "CMP01", "ch_app", 0, 1, 0, d("0.25")),
        ("20260104", "CMP05", "ch_app", 0, 0, 1, d("2.50")),
        ("20260104", "CMP05", "ch_web", 0, 0, 1, d("2.50")),
        ("20260104", "CMP07", "ch_branch", 0, 0, 1, d("0")),
    ])


def test_fact_funnel_customer(spark):
    raw = raw_tables(spark)
    got = _rows(facts.fact_funnel_customer(raw.customers, raw.marketing, raw.products))
    n = None
    assert got == [
        ("CUST00001", "20260103", "20260105", "20260106", "20260112", "20260115", n, n, "CMP03", "ch_web"),
        ("CUST00002", "20260104", "20260105", n, "20260104", n, "20260120", "20260125", "CMP05", "ch_web"),
        ("CUST00003", n, "20260105", n, n, n, n, n, n, n),
        ("CUST00004", n, n, n, n, n, n, n, n, n),
        ("CUST00005", "20260103", n, "20260102", n, "20260106", n, n, "CMP03", "ch_web"),
    ]


def test_first_touch_ties_and_prospects(spark):
    raw = raw_tables(spark)
    got = {r.customer_id: tuple(r)[1:] for r in facts.first_touch(raw.marketing).collect()}
    assert got["CUST00002"] == ("20260104", "CMP05", "ch_web")
    assert got["CUST00001"] == ("20260103", "CMP03", "ch_web")
    assert "CUST00099" in got and "CUST00003" not in got


def test_first_touch_equals_join_form(spark):
    """The one-pass arg-min equals the join of leads to their per-customer minimum."""
    from pyspark.sql import functions as F
    raw = raw_tables(spark)
    leads = raw.marketing.where(F.col("event_type") == "lead")
    firsts = leads.groupBy("customer_id").agg(F.min("event_ts").alias("event_ts"))
    joined = (leads.join(firsts, ["customer_id", "event_ts"])
              .groupBy("customer_id").agg(F.min(F.struct("campaign_id", "channel")).alias("m"))
              .select("customer_id", "m.campaign_id", F.concat(F.lit("ch_"), "m.channel")))
    one_pass = facts.first_touch(raw.marketing).select("customer_id", "first_campaign_id", "first_channel_id")
    assert _rows(joined) == _rows(one_pass)


def test_funnel_kpis_daily(spark):
    raw = raw_tables(spark)
    got = set(facts.funnel_kpis_daily(raw.customers, raw.marketing, raw.products).collect())
    expected = [
        ("20260103", "CMP03", "ch_web", 2, 1, 2, 1, 2, 0, 0),
        ("20260104", "CMP05", "ch_web", 1, 1, 0, 1, 0, 1, 1),
        (None, None, None, 0, 1, 0, 0, 0, 0, 0),
    ]
    assert {tuple(r) for r in got} == set(expected)


def test_dimensions(spark):
    raw = raw_tables(spark)
    assert dimensions.dim_customer(raw.customers).count() == 5
    assert dimensions.dim_campaign(raw.marketing).count() == 4
    assert dimensions.dim_channel(raw.marketing).count() == 3
    assert dimensions.dim_product(raw.products).count() == 4
    assert dimensions.dim_date(raw.customers, raw.marketing, raw.products).count() == 14


def test_kpis(spark):
    raw = raw_tables(spark)
    k = facts.funnel_kpis_daily(raw.customers, raw.marketing, raw.products)
    assert tuple(kpis.kpi_overview(k).collect()[0]) == (3, 3, 2, 2, 1)
    assert tuple(kpis.lead_to_account_rate(k).collect()[0]) == (2, 3, 2 / 3)
    assert tuple(kpis.lead_to_account_rate(k, include_walk_ins=True).collect()[0]) == (3, 3, 1.0)
    assert tuple(kpis.account_to_card_rate(k).collect()[0]) == (2, 3, 2 / 3)
    assert tuple(kpis.loan_approval_rate(k).collect()[0]) == (2, 2, 1.0)
    assert tuple(kpis.mortgage_approval_rate(k).collect()[0]) == (1, 1, 1.0)


def test_zero_denominators_give_null(spark):
    raw = raw_tables(spark)
    k = facts.funnel_kpis_daily(raw.customers, raw.marketing, raw.products)
    empty = kpis.filtered_overview(k, campaigns=["CMP99"])
    row = empty.collect()[0]
    assert tuple(row)[:7] == (0,) * 7
    assert tuple(row)[7:] == (None,) * 4
    by_campaign = {r.campaign_id: r for r in kpis.performance_by_campaign(k).collect()}
    assert by_campaign[None].lead_to_account_rate is None
    assert by_campaign["CMP05"].account_to_card_rate == 0.0


def test_quality_checks(spark):
    raw = raw_tables(spark)
    funnel = facts.funnel_base(raw.customers, raw.marketing, raw.products)
    k = facts.funnel_kpis_daily(raw.customers, raw.marketing, raw.products)
    assert _rows(quality.approvals_without_application(funnel)) == [("CUST00005", "loan")]
    assert _rows(quality.cards_without_account(funnel)) == [("CUST00005",)]
    above = _rows(quality.rates_above_one(k))
    assert above == [("20260103", "CMP03", "ch_web", "account_to_card", 2, 1),
                     ("20260103", "CMP03", "ch_web", "loan_approval", 2, 1)]
    assert _rows(quality.stage_order_violations(funnel)) == [
        ("CUST00002", "account_opened", "loan_applied")]
    rec = {r.metric: r for r in quality.reconcile_with_raw(raw).collect()}
    assert len(rec) == 12
    assert rec["cost"].raw_value == Decimal("13.002") and rec["cost"].matches
    assert rec["leads"].raw_value == 4 and rec["leads"].mart_value == 3 and not rec["leads"].matches
    assert all(r.matches for m, r in rec.items() if m != "leads")
    summary = {r.check_name: (r.violations, r.passed) for r in quality.quality_summary(raw).collect()}
    assert summary == {"approvals_without_application": (1, False), "cards_without_account": (1, False),
                       "rates_above_one": (2, False), "stage_order_violations": (1, False),
                       "reconcile_with_raw": (1, False)}


def test_repeated_customer_counts_twice(spark):
    from fixtures import CUSTOMERS, customers_df, marketing_df, products_df
    rows = CUSTOMERS + [CUSTOMERS[0], ("CUST00002", "2025-12-28", "36-45", "ES", "mass")]
    customers = customers_df(spark, rows)
    funnel = facts.fact_funnel_customer(customers, marketing_df(spark), products_df(spark))
    assert funnel.count() == 7
    rep = _rows(quality.repeated_customer_records(customers))
    assert rep == [("CUST00001", 2, 1), ("CUST00002", 2, 2)]
    k = facts.funnel_kpis_daily(customers, marketing_df(spark), products_df(spark))
    assert tuple(kpis.kpi_overview(k).collect()[0])[:2] == (5, 5)


def test_events_without_customer(spark):
    raw = raw_tables(spark)
    got = _rows(quality.events_without_customer(raw))
    assert got == [("marketing_touches", 1, 1), ("product_lifecycle", 0, 0)]


def test_required_field_guard(spark):
    import pytest
    from fixtures import CUSTOMERS
    from pyspark.sql import types as T
    from funnelmart.sources.tables import RawTables
    loose = T.StructType([T.StructField(f.name, f.dataType, True) for f in raw_tables(spark).customers.schema])
    rows = [(None, *CUSTOMERS[0][1:])]
    import datetime as dt
    bad = spark.createDataFrame([(c, dt.date.fromisoformat(d), a, r, s) for c, d, a, r, s in rows], loose)
    raw = raw_tables(spark)
    with pytest.raises(quality.RequiredFieldError):
        quality.enforce_required_fields(RawTables(bad, raw.marketing, raw.products))
    quality.enforce_required_fields(raw)
