"""Column helpers: UTC days, date keys, Sunday weeks, prefixed and padded keys,
and the hashed weighted split."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from funnelmart.functions import dates, hashing, keys

# Week numbers of the exported date dimension: Sunday-based, week 0 before the
# year's first Sunday (not ISO weeks).
SUNDAY_WEEKS = {
    "2025-12-27": 51, "2025-12-28": 52, "2025-12-31": 52, "2026-01-01": 0,
    "2026-01-03": 0, "2026-01-04": 1, "2026-07-03": 26,
}


def test_sunday_weeks(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in SUNDAY_WEEKS], "d date")
    got = {r.d.isoformat(): r.w for r in df.select("d", dates.sunday_week("d").alias("w")).collect()}
    assert got == SUNDAY_WEEKS


def test_sunday_weeks_match_strftime_over_many_years(spark):
    start = dt.date(1999, 12, 25)
    days = [start + dt.timedelta(days=i) for i in range(0, 366 * 30, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.w for r in df.select("d", dates.sunday_week("d").alias("w")).collect()}
    assert got == {d: int(d.strftime("%U")) for d in days}


def test_utc_date_ignores_session_zone(spark):
    instants = [dt.datetime(2025, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc),
                dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc),
                dt.datetime(1969, 12, 31, 23, 0, 0, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([r.k for r in df.select(dates.ts_date_key("ts").alias("k")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == ["20251231", "20260101", "19691231"]
    assert results[0] == results[1] == results[2]


def test_prefixed_keys_keep_null(spark):
    df = spark.createDataFrame([("web",), (None,)], "c string")
    assert [r.k for r in df.select(keys.channel_key("c").alias("k")).collect()] == ["ch_web", None]


def test_format_key_pads_and_never_truncates(spark):
    df = spark.createDataFrame([(0,), (42,), (123456789012,), (98765432109876,)], "i long")
    got = [r.k for r in df.select(keys.format_key("i", "L", 12).alias("k")).collect()]
    assert got == ["L000000000000", "L000000000042", "L123456789012", "L98765432109876"]


def _python_group(key: str) -> str:
    u = int(hashlib.md5(f"spring26:{key}".encode()).hexdigest()[:8], 16) / 2**32
    return "control" if u < 0.5 else "variant_a" if u < 0.75 else "variant_b"


def test_weighted_group_matches_md5_rule(spark):
    ids = [f"CUST{i:010d}" for i in range(0, 5000, 7)]
    groups = [("control", 0.5), ("variant_a", 0.25), ("variant_b", 0.25)]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id string").repartition(5)
    got = {r.customer_id: r.g for r in df.select(
        "customer_id", hashing.weighted_group("customer_id", groups, "spring26").alias("g")).collect()}
    assert got == {i: _python_group(i) for i in ids}
    shares = {g: sum(v == g for v in got.values()) / len(got) for g, _ in groups}
    assert abs(shares["control"] - 0.5) < 0.06


def test_weighted_group_rejects_bad_weights():
    with pytest.raises(ValueError):
        hashing.weighted_group("k", [("a", 0.5), ("b", 0.4)], "s")
    with pytest.raises(ValueError):
        hashing.weighted_group("k", [("a", 1.2), ("b", -0.2)], "s")
