"""Raw-layer schemas, required columns and the funnel's stage definitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("created_date", T.DateType(), False),
    T.StructField("age_band", T.StringType(), False),
    T.StructField("residency", T.StringType(), False),
    T.StructField("segment", T.StringType(), False),
])

RAW_MARKETING_EVENTS = T.StructType([
    T.StructField("event_ts", T.TimestampType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("campaign_id", T.StringType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("channel", T.StringType(), False),
    T.StructField("device", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("cost", MONEY, True),
])

RAW_PRODUCT_EVENTS = T.StructType([
    T.StructField("event_ts", T.TimestampType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("product_family", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("amount", MONEY, True),
])

RATE_CARD = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("unit_cost", MONEY, False),
])

# Stored landing files, one row per text line.
LANDING_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), True),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": RAW_CUSTOMERS,
    "marketing_events": RAW_MARKETING_EVENTS,
    "product_events": RAW_PRODUCT_EVENTS,
}


def required_columns(schema: T.StructType) -> list[str]:
    """Columns declared NOT NULL."""
    return [f.name for f in schema.fields if not f.nullable]


# Marketing event types that the daily fact counts, exactly as written.
IMPRESSION, CLICK, LEAD = "impression", "click", "lead"


@dataclass(frozen=True)
class Stage:
    """A product milestone: the first event of ``product_family`` with ``event_type``."""

    name: str
    product_family: str
    event_type: str
    volume: str

    @property
    def date_column(self) -> str:
        return f"{self.name}_date_id"


# The six product stages of the funnel, in funnel order. ``volume`` names the
# column that counts customers reaching the stage in the daily roll-up.
STAGES: tuple[Stage, ...] = (
    Stage("account_opened", "account", "opened", "accounts_opened"),
    Stage("card_opened", "card", "opened", "cards_opened"),
    Stage("loan_applied", "loan", "applied", "loans_applied"),
    Stage("loan_approved", "loan", "approved", "loans_approved"),
    Stage("mortgage_applied", "mortgage", "applied", "mortgages_applied"),
    Stage("mortgage_approved", "mortgage", "approved", "mortgages_approved"),
)

STAGE_VOLUMES: tuple[str, ...] = tuple(s.volume for s in STAGES)
