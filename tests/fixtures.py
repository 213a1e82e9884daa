"""A small hand-made funnel that exercises every edge the mart must handle.

All rows are made up for the tests. Customers:

* CUST00001: lead through to an approved loan, a later second lead, a repeated
  application, an ignored ``activated`` event, events on both sides of midnight
  at New Year;
* CUST00002: two leads and a click at the same instant (the tie rule picks the
  lead with the smallest campaign), a loan application before the account;
* CUST00003: walk-in, an account with no lead; NULL cost;
* CUST00004: no events;
* CUST00005: a card with no account and an approval with no application;
* CUST00099: a lead with no customer record.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from funnelmart import schemas
from funnelmart.sources.tables import RawTables

CUSTOMERS = [
    ("CUST00001", "2025-12-27", "26-35", "AD", "mass"),
    ("CUST00002", "2025-12-28", "36-45", "ES", "affluent"),
    ("CUST00003", "2025-12-28", "18-25", "FR", "mass"),
    ("CUST00004", "2026-01-01", "60+", "AD", "mass"),
    ("CUST00005", "2026-01-01", "46-60", "ES", "mass"),
]

MARKETING = [
    ("2025-12-31 23:59:59", "CUST00001", "CMP03", "google", "web", "mobile", "impression", "0.002"),
    ("2026-01-01 00:00:00", "CUST00001", "CMP03", "google", "web", "mobile", "click", "0.25"),
    ("2026-01-03 10:00:00", "CUST00001", "CMP03", "google", "web", "mobile", "lead", "2.50"),
    ("2026-01-04 09:00:00", "CUST00001", "CMP05", "email", "app", "mobile", "lead", "2.50"),
    ("2026-01-04 12:00:00", "CUST00002", "CMP01", "meta", "app", "desktop", "click", "0.25"),
    ("2026-01-04 12:00:00", "CUST00002", "CMP05", "email", "web", "desktop", "lead", "2.50"),
    ("2026-01-04 12:00:00", "CUST00002", "CMP07", "seo", "branch", "desktop", "lead", None),
    ("2026-01-01 08:00:00", "CUST00003", "CMP07", "seo", "branch", "mobile", "impression", None),
    ("2026-01-03 11:00:00", "CUST00005", "CMP03", "google", "web", "mobile", "lead", "2.50"),
    ("2026-01-03 12:00:00", "CUST00099", "CMP03", "google", "web", "mobile", "lead", "2.50"),
]

PRODUCTS = [
    ("2026-01-05 10:00:00", "CUST00001", "account", "opened", None),
    ("2026-01-06 10:00:00", "CUST00001", "card", "opened", None),
    ("2026-01-07 10:00:00", "CUST00001", "card", "activated", None),
    ("2026-01-12 10:00:00", "CUST00001", "loan", "applied", "10000"),
    ("2026-01-15 10:00:00", "CUST00001", "loan", "approved", "10000"),
    ("2026-01-20 10:00:00", "CUST00001", "loan", "applied", "12000"),
    ("2026-01-04 13:00:00", "CUST00002", "loan", "applied", "8000"),
    ("2026-01-05 12:00:00", "CUST00002", "account", "opened", None),
    ("2026-01-20 12:00:00", "CUST00002", "mortgage", "applied", "200000"),
    ("2026-01-25 12:00:00", "CUST00002", "mortgage", "approved", "200000"),
    ("2026-01-05 09:00:00", "CUST00003", "account", "opened", None),
    ("2026-01-02 09:00:00", "CUST00005", "card", "opened", None),
    ("2026-01-06 09:00:00", "CUST00005", "loan", "approved", "5000"),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def customers_df(spark: SparkSession, rows=CUSTOMERS) -> DataFrame:
    data = [(c, dt.date.fromisoformat(d), a, r, s) for c, d, a, r, s in rows]
    return spark.createDataFrame(data, schemas.RAW_CUSTOMERS)


def marketing_df(spark: SparkSession, rows=MARKETING) -> DataFrame:
    data = [(_ts(t), *mid, _money(cost)) for t, *mid, cost in rows]
    return spark.createDataFrame(data, schemas.RAW_MARKETING_EVENTS)


def products_df(spark: SparkSession, rows=PRODUCTS) -> DataFrame:
    data = [(_ts(t), c, f, e, _money(a)) for t, c, f, e, a in rows]
    return spark.createDataFrame(data, schemas.RAW_PRODUCT_EVENTS)


def raw_tables(spark: SparkSession) -> RawTables:
    return RawTables(customers_df(spark), marketing_df(spark), products_df(spark))
