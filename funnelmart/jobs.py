"""Runnable jobs: each takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.

Results are lazy plans over the raw tables, so every job's work grows with
the tables it reads. Jobs that store tables write them under a fresh folder
inside the session's shared checkpoint folder and return what was written,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelmart import schemas
from funnelmart.functions import keys
from funnelmart.operators import (
    approvals, attribution, audience, dimensions, facts, journeys, kpis, pricing, propensity, quality, reach, repair, reports)
from funnelmart.plans import history, loads, mart, publishing
from funnelmart.session import new_work_dir
from funnelmart.sources import landing, store
from funnelmart.sources.tables import CUSTOMERS, LANDING, MARKETING, PRODUCTS, RATE_CARD, RawTables, read_table, table_path

# Dashboard slice of ``filtered_overview``: two campaigns, two channels and the
# last quarter of 2025 by first-lead day.
OVERVIEW_CAMPAIGNS = ("CMP02", "CMP12")
OVERVIEW_CHANNELS = ("ch_web", "ch_app")
OVERVIEW_START, OVERVIEW_END = "2025-10-01", "2025-12-31"
TOP_CAMPAIGNS = 5


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables.read(spark, folder)


def _kpis(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return facts.funnel_kpis_daily(raw.customers, raw.marketing, raw.products)


def _funnel(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return facts.funnel_base(raw.customers, raw.marketing, raw.products)


# --- dimensions and facts ------------------------------------------------

def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_customer(_raw(spark, folder).customers)


def dim_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_campaign(_raw(spark, folder).marketing)


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_channel(_raw(spark, folder).marketing)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_product(_raw(spark, folder).products)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return dimensions.dim_date(raw.customers, raw.marketing, raw.products)


def fact_marketing_daily(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_marketing_daily(_raw(spark, folder).marketing)


def first_lead(spark: SparkSession, folder: str) -> DataFrame:
    return facts.first_lead(_raw(spark, folder).marketing)


def first_touch(spark: SparkSession, folder: str) -> DataFrame:
    return facts.first_touch(_raw(spark, folder).marketing)


def product_milestones(spark: SparkSession, folder: str) -> DataFrame:
    return facts.product_milestones(_raw(spark, folder).products)


def fact_funnel_customer(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return facts.fact_funnel_customer(raw.customers, raw.marketing, raw.products)


def funnel_kpis_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _kpis(spark, folder)


# --- KPIs from the daily roll-up -----------------------------------------

def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_overview(_kpis(spark, folder))


def lead_to_account_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.lead_to_account_rate(_kpis(spark, folder))


def lead_to_account_rate_with_walk_ins(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.lead_to_account_rate(_kpis(spark, folder), include_walk_ins=True)


def account_to_card_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.account_to_card_rate(_kpis(spark, folder))


def loan_approval_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.loan_approval_rate(_kpis(spark, folder))


def mortgage_approval_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.mortgage_approval_rate(_kpis(spark, folder))


def performance_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.performance_by_campaign(_kpis(spark, folder))


def performance_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.performance_by_channel(_kpis(spark, folder))


def campaign_channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.campaign_channel_performance(_kpis(spark, folder))


def filtered_overview(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.filtered_overview(
        _kpis(spark, folder), OVERVIEW_CAMPAIGNS, OVERVIEW_CHANNELS, OVERVIEW_START, OVERVIEW_END
    )


def top_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_campaigns(_kpis(spark, folder), TOP_CAMPAIGNS)


def best_channels(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.best_channels(_kpis(spark, folder))


# --- KPIs from the per-customer funnel ------------------------------------

def kpis_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpis_by_attribute(_funnel(spark, folder), ["segment"])


def kpis_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpis_by_attribute(_funnel(spark, folder), ["age_band"])


def kpis_by_residency(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpis_by_attribute(_funnel(spark, folder), ["residency"])


def kpis_by_residency_and_segment(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpis_by_attribute(_funnel(spark, folder), ["residency", "segment"])


def kpis_by_source(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    funnel = facts.funnel_base(raw.customers, raw.marketing, raw.products)
    return kpis.kpis_by_source(funnel, dimensions.dim_campaign(raw.marketing))


def kpis_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpis_by_lead_period(_funnel(spark, folder), "month")


def kpis_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpis_by_lead_period(_funnel(spark, folder), "week")


def channel_conversion_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.channel_conversion_by_segment(_funnel(spark, folder))


def weekly_lead_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.weekly_lead_cohorts(_funnel(spark, folder))


def campaign_spend_and_accounts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return kpis.campaign_spend_and_accounts(
        facts.fact_marketing_daily(raw.marketing),
        facts.funnel_kpis_daily(raw.customers, raw.marketing, raw.products),
    )


def campaign_cost_per_account(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return kpis.campaign_cost_per_account(
        facts.fact_marketing_daily(raw.marketing),
        facts.funnel_kpis_daily(raw.customers, raw.marketing, raw.products),
    )


def lead_to_account_days(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.lead_to_account_days(_funnel(spark, folder))


def daily_marketing_totals(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_marketing_totals(facts.fact_marketing_daily(_raw(spark, folder).marketing))


# --- customer journeys -------------------------------------------------------

def funnel_paths(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.funnel_paths(fact_funnel_customer(spark, folder))


def lending_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return journeys.lending_by_campaign(raw.customers, raw.marketing, raw.products)


def multi_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return journeys.multi_touch_attribution(raw.customers, raw.marketing, raw.products)


# --- quality checks --------------------------------------------------------

def approvals_without_application(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approvals_without_application(_funnel(spark, folder))


def cards_without_account(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cards_without_account(_funnel(spark, folder))


def rates_above_one(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rates_above_one(_kpis(spark, folder))


def stage_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stage_order_violations(_funnel(spark, folder))


def reconcile_with_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the mart and holds its stored tables against the raw ones."""
    raw = _raw(spark, folder)
    return quality.reconcile_with_raw(raw, mart=mart.build_mart(spark, raw, new_work_dir(spark, "mart")))


def required_field_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.required_field_check(_raw(spark, folder))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_summary(_raw(spark, folder))


def campaigns_with_many_sources(spark: SparkSession, folder: str) -> DataFrame:
    return quality.campaigns_with_many_sources(_raw(spark, folder).marketing)


def events_without_customer(spark: SparkSession, folder: str) -> DataFrame:
    return quality.events_without_customer(_raw(spark, folder))


def repeated_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_customer_records(_raw(spark, folder).customers)


# --- pricing, audience split and reach -------------------------------------

def _rate_card(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATE_CARD, schemas.RATE_CARD)


def apply_rate_card(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.apply_rate_card(_raw(spark, folder).marketing, _rate_card(spark, folder))


def repriced_marketing_daily(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.repriced_marketing_daily(_raw(spark, folder).marketing, _rate_card(spark, folder))


def assign_weighted(spark: SparkSession, folder: str) -> DataFrame:
    return audience.assign_weighted(_raw(spark, folder).customers)


def split_group_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return audience.split_group_funnel(_funnel(spark, folder))


def approx_reach_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return reach.approx_reach_by_campaign(_raw(spark, folder).marketing)


def approx_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reach.approx_daily_reach(_raw(spark, folder).marketing)


# --- landing files -----------------------------------------------------------

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING, schemas.LANDING_LINES)


# Business key of a landing line: "L" and the line id in at least 12 digits.
LINE_KEY_PREFIX, LINE_KEY_WIDTH = "L", 12


FORMAT_KEY_SQL = "SELECT line_id, printf('L%012d', line_id) AS line_key FROM landing_lines"


def format_key(spark: SparkSession, folder: str) -> DataFrame:
    lines = _landing(spark, folder)
    return lines.select(
        "line_id", keys.format_key("line_id", LINE_KEY_PREFIX, LINE_KEY_WIDTH).alias("line_key"))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return landing.normalize_timestamps(_landing(spark, folder))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing.load_report(_landing(spark, folder))


def _load(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    work = new_work_dir(spark, f"load-{kind}")
    loaded = loads.load_csv(spark, _landing(spark, folder), kind, f"{work}/{kind}",
                            f"{work}/{kind}_quarantine")
    return loaded.table


def load_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "customers")


def load_marketing_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "marketing_events")


def load_product_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "product_events")


def customer_history(spark: SparkSession, folder: str, target: str | None = None, load_id: int | None = None) -> DataFrame:
    """Brings the landed customer files into the history under ``target``, by default a new folder."""
    return history.add_customer_files(
        spark, _landing(spark, folder), target or new_work_dir(spark, "customer-history"), load_id)


# --- stores and the mart -------------------------------------------------------

def store_marketing_by_day(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the store in ``target``, by default a new folder."""
    path = f"{target or new_work_dir(spark, 'store')}/marketing_events"
    store.store_by_day(_raw(spark, folder).marketing, path, store.MARKETING_CLUSTER)
    return store.read_by_day(spark, path, schemas.RAW_MARKETING_EVENTS)


def store_product_by_day(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the store in ``target``, by default a new folder."""
    path = f"{target or new_work_dir(spark, 'store')}/product_events"
    store.store_by_day(_raw(spark, folder).products, path, store.PRODUCT_CLUSTER)
    return store.read_by_day(spark, path, schemas.RAW_PRODUCT_EVENTS)


def build_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the mart in ``target``, by default a new folder."""
    tables = mart.build_mart(spark, _raw(spark, folder), target or new_work_dir(spark, "mart"))
    return mart.mart_sizes(tables)


def dashboard_from_stored_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stores the mart, opens it as a later session would and answers from it alone."""
    path = target or new_work_dir(spark, "mart")
    mart.build_mart(spark, _raw(spark, folder), path)
    return kpis.dashboard(mart.open_mart(spark, path)["funnel_kpis_daily"])


def standardise_raw_values(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the three raw tables with repaired category values under ``target``, by default
    a new folder, and reports every value that isn't documented."""
    raw = _raw(spark, folder)
    path = target or new_work_dir(spark, "repaired")
    for name, table in ((CUSTOMERS, raw.customers), (MARKETING, raw.marketing), (PRODUCTS, raw.products)):
        store.replace_table(repair.repair_table(table, name), table_path(path, name))
    return repair.unknown_values(raw)


def export_mart_csv(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "mart")
    tables = mart.build_mart(spark, _raw(spark, folder), f"{work}/parquet")
    return mart.mart_sizes(mart.export_mart_csv(spark, tables, f"{work}/csv"))


def publish_checked_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publishes a mart that passes the quality checks under ``target``, by default a new
    folder, and returns its daily roll-up."""
    return publishing.publish_mart(spark, _raw(spark, folder), target or new_work_dir(spark, "published-mart"))["funnel_kpis_daily"]


# --- journeys, attribution and reports -------------------------------------------

def segment_at_lead(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return journeys.segment_at_lead(history.versions_of_files(_landing(spark, folder)), raw.marketing, raw.products)


def application_approval_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return approvals.application_approval_pairs(_raw(spark, folder).products)


def campaign_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.campaign_overlap(_raw(spark, folder).marketing)


def markov_attribution(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return attribution.markov_attribution(raw.customers, raw.marketing, raw.products)


def kpis_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the event tables with ``loaded_at``, the time each row arrived."""
    return reports.kpis_as_reported(_raw(spark, folder).customers, read_table(spark, folder, MARKETING), read_table(spark, folder, PRODUCTS))


def card_propensity(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return propensity.card_propensity(raw.customers, raw.marketing, raw.products)
