"""Readers for the raw layer stored as Parquet, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from funnelmart import schemas

# Table names of the raw layer in a folder.
CUSTOMERS = "bank_customers"
MARKETING = "marketing_touches"
PRODUCTS = "product_lifecycle"
RATE_CARD = "rate_card"
LANDING = "landing_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one table. Nothing is read until an action, and Catalyst prunes the
    columns and pushes filters into the Parquet scan.

    With ``schema`` the scan reads those columns as declared and skips the
    footer-reading job that schema inference runs for every scan; without it
    the file's own schema is used (for columns outside the raw schemas, such
    as ``loaded_at``)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def _raw_columns(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return read_table(spark, folder, name, schema).select(*schema.fieldNames())


@dataclass(frozen=True)
class RawTables:
    """The three raw tables of the funnel, with the raw schemas' columns."""

    customers: DataFrame
    marketing: DataFrame
    products: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> RawTables:
        return cls(
            customers=_raw_columns(spark, folder, CUSTOMERS, schemas.RAW_CUSTOMERS),
            marketing=_raw_columns(spark, folder, MARKETING, schemas.RAW_MARKETING_EVENTS),
            products=_raw_columns(spark, folder, PRODUCTS, schemas.RAW_PRODUCT_EVENTS),
        )
