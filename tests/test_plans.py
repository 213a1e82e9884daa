"""Physical plans: built-in expressions only, filters and columns pushed into
the scan, per-customer inputs aggregated before joins, small lookups broadcast."""

from __future__ import annotations

import pytest
from conftest import data_dir

from funnelmart import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")

READ_ONLY_JOBS = [
    "dim_date", "fact_marketing_daily", "first_touch", "product_milestones", "fact_funnel_customer",
    "funnel_kpis_daily", "kpis_by_source", "weekly_lead_cohorts", "reconcile_with_raw",
    "quality_summary", "apply_rate_card", "split_group_funnel", "load_report",
    "normalize_timestamps", "approx_daily_reach", "events_without_customer",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plans(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_lead_filter_and_columns_reach_the_scan(spark):
    df = jobs.first_touch(spark, data_dir("sf0.001"))
    df.collect()
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,lead)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("device", "source", "cost", "loaded_at"):
        assert unused not in scan


def test_funnel_shuffles_only_on_customer(spark):
    """With broadcasts off, as for customer-sized inputs, the funnel shuffles the
    customers and the two per-customer aggregates once each on customer_id,
    and both joins reuse that partitioning."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.fact_funnel_customer(spark, data_dir("sf0.001"))
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in text.splitlines() if "Exchange" in line]
    assert len(exchanges) == 3, text
    assert all("hashpartitioning(customer_id" in line for line in exchanges)
    assert text.count("SortMergeJoin") == 2


def test_daily_fact_aggregates_before_the_shuffle(spark):
    plan = plan_of(jobs.fact_marketing_daily(spark, data_dir("sf0.001")))
    assert "partial_count" in plan and "partial_sum" in plan


def test_rate_card_is_broadcast(spark):
    df = jobs.apply_rate_card(spark, data_dir("sf0.001"))
    df.collect()
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan


def test_change_log_read_prunes_folded_batches(spark, tmp_dir):
    """After a snapshot, a read opens the snapshot and only the log partitions
    after it, and shuffles once, on the key, after a partial aggregate."""
    from pyspark.sql import types as T

    from funnelmart.streaming import changelog

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    path = f"{tmp_dir}/log"
    changelog.ensure_log(spark, path, schema)
    for i in range(3):
        changelog.append_batch(spark.createDataFrame([("a", i), (f"b{i}", i)], schema), path, i)
    changelog.compact(spark, path, schema, ["k"], 1)
    df = changelog.read_current(spark, path, schema, ["k"])
    plan = plan_of(df)
    assert sorted(tuple(r) for r in df.collect()) == [("a", 2), ("b0", 0), ("b1", 1), ("b2", 2)]
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert any("(batch#" in line and "> 1)" in line for line in filters), plan
    assert any("(upto#" in line and "= 1)" in line for line in filters), plan
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(k" in exchanges[0], plan
    assert "partial_max_by" in plan
