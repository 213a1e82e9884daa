"""Parsing of CSV line text: fields, quotes, timestamps, dates and decimals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from funnelmart.functions import text


def _one(spark, expr, value, ddl="s string"):
    df = spark.createDataFrame([(value,)], ddl)
    return df.select(expr("s").alias("v")).collect()[0].v


def test_split_fields(spark):
    cases = {
        "a,b,c": ["a", "b", "c"],
        ",2026-01-27,60+": [None, "2026-01-27", "60+"],
        "a,,b": ["a", None, "b"],
        "a,b,": ["a", "b", None],
        '"x,y",z': ["x,y", "z"],
        '"say ""hi""",2': ['say "hi"', "2"],
        '"",5': [None, "5"],
        "": [None],
        '"ab"cd,e': ['"ab"cd', "e"],
    }
    for line, expected in cases.items():
        assert _one(spark, text.split_fields, line) == expected, line


def test_strip_line_end_and_bom(spark):
    assert _one(spark, text.strip_line_end, "a,b\r") == "a,b"
    assert _one(spark, text.strip_line_end, "a,b") == "a,b"
    assert _one(spark, text.strip_line_end, "a\r\r") == "a\r"
    assert _one(spark, text.strip_bom, "\ufeffevent_ts,x") == "event_ts,x"


def test_parse_timestamp_forms(spark):
    utc = dt.timezone.utc

    def ts(*a):
        return dt.datetime(*a, tzinfo=utc).astimezone(utc).replace(tzinfo=None)

    cases = {
        "2025-09-24 03:49:01": ts(2025, 9, 24, 3, 49, 1),
        "2025-09-24T03:49:01": ts(2025, 9, 24, 3, 49, 1),
        "2025-09-24T03:49:01Z": ts(2025, 9, 24, 3, 49, 1),
        "2025-09-24T03:49:01+02:00": ts(2025, 9, 24, 1, 49, 1),
        "2025-09-30T10:18:51-05:00": ts(2025, 9, 30, 15, 18, 51),
        "2025-09-25 12:47:14.840419": ts(2025, 9, 25, 12, 47, 14),
        "2025-12-31T23:30:00-01:00": ts(2026, 1, 1, 0, 30, 0),
        "2025-02-30 00:00:00": None,
        "2025-09-24 3:49:01": None,
        "24/09/2025 03:49:01": None,
        "2025-09-24 03:49:01.1234567": None,
        "2025-09-24": None,
        "n/a": None,
    }
    for raw, expected in cases.items():
        got = _one(spark, text.parse_timestamp, raw)
        assert got == expected, raw


def test_parse_date_and_decimal(spark):
    assert _one(spark, text.parse_date, "2026-01-28") == dt.date(2026, 1, 28)
    assert _one(spark, text.parse_date, "28/01/2026") is None
    assert _one(spark, text.parse_date, "2026-02-30") is None
    assert _one(spark, text.parse_decimal, "2.50") == Decimal("2.500000000")
    assert _one(spark, text.parse_decimal, "-2.50") == Decimal("-2.500000000")
    assert _one(spark, text.parse_decimal, "434000") == Decimal("434000.000000000")
    for bad in ("2,50", "n/a", "1.000,00", "-", "1e5"):
        assert _one(spark, text.parse_decimal, bad) is None, bad
