"""The full mart rebuild: eight tables from the three raw tables.

Order matters only where a table reads another: the funnel fact is written
first and the daily roll-up is computed from the stored funnel, so the roll-up
(and anything that reads it later) starts from a written table rather than
from the whole lineage back to the raw events. A lost executor late in the
build therefore never re-runs the per-customer aggregation.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.operators import dimensions, facts, quality
from funnelmart.plans import loads
from funnelmart.sources import store
from funnelmart.sources.tables import RawTables

MART_TABLES = (
    "dim_customer", "dim_campaign", "dim_channel", "dim_product", "dim_date",
    "fact_marketing_daily", "fact_funnel_customer", "funnel_kpis_daily",
)


# Independent tables are written by concurrent jobs: the small dimensions then
# share the cluster with the large facts instead of waiting behind them.
WRITE_THREADS = 4


def _write_all(outputs: dict[str, DataFrame], writer=store.replace_table) -> None:
    """Write each DataFrame to its path with a few concurrent Spark jobs; the
    first failure is raised after all writes have finished."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = [pool.submit(writer, df, target) for target, df in outputs.items()]
    for f in futures:
        f.result()


def mart_table_path(mart_dir: str, name: str) -> str:
    return f"{mart_dir.rstrip('/')}/{name}"


def build_mart(spark: SparkSession, raw: RawTables, mart_dir: str,
               check_required: bool = True, funnel_customers: DataFrame | None = None) -> dict[str, DataFrame]:
    """Rebuild the eight mart tables under ``mart_dir``, each replacing its previous
    version, and return them read back from storage.

    With ``check_required`` the build stops before writing anything when a
    required raw column holds NULL. ``funnel_customers`` are the customer records that
    the funnel tables show, by default all."""
    if check_required:
        quality.enforce_required_fields(raw)

    def path(name: str) -> str:
        return mart_table_path(mart_dir, name)

    # One scan of the marketing events and one small scan of the product events
    # feed every table except the per-customer funnel; the summaries are written
    # once so the five tables built from them do not scan the events again.
    marketing_summary = facts.marketing_summary(raw.marketing)
    product_summary = facts.product_summary(raw.products)
    store.replace_table(marketing_summary, path("_staging/marketing_summary"))
    store.replace_table(product_summary, path("_staging/product_summary"))
    marketing = store.stored(marketing_summary, path("_staging/marketing_summary"))
    products = store.stored(product_summary, path("_staging/product_summary"))
    independent = {
        "dim_customer": dimensions.dim_customer(raw.customers),
        "dim_campaign": dimensions.dim_campaign(marketing),
        "dim_channel": dimensions.dim_channel(marketing),
        "dim_product": dimensions.dim_product(products),
        "dim_date": dimensions.dim_date_from_days(
            marketing.select(F.col("event_date").alias("date")),
            products.select(F.col("event_date").alias("date")),
            raw.customers.select(F.col("created_date").alias("date"))),
        "fact_marketing_daily": facts.fact_marketing_daily_from_summary(marketing),
        "fact_funnel_customer": facts.fact_funnel_customer(
            raw.customers if funnel_customers is None else funnel_customers, raw.marketing, raw.products),
    }
    _write_all({path(name): df for name, df in independent.items()})
    written = {name: store.stored(df, path(name)) for name, df in independent.items()}
    kpis = facts.kpis_from_funnel(written["fact_funnel_customer"])
    store.replace_table(kpis, path("funnel_kpis_daily"))
    written["funnel_kpis_daily"] = store.stored(kpis, path("funnel_kpis_daily"))
    return {name: written[name] for name in MART_TABLES}


def open_mart(spark: SparkSession, mart_dir: str) -> dict[str, DataFrame]:
    """The eight tables of a mart stored earlier, by name. Every KPI function works on
    them without going back to the raw tables."""
    return {name: store.read_parquet(spark, mart_table_path(mart_dir, name)) for name in MART_TABLES}


def mart_from_files(spark: SparkSession, files: dict[str, str], target: str) -> dict[str, DataFrame]:
    """From one CSV export per raw table (a path for each kind) to the finished mart.

    The typed raw tables go under ``target``/raw, rejected lines under
    ``target``/quarantine and the mart under ``target``/mart."""
    loaded = {kind: loads.load_files(spark, path, kind, f"{target}/raw/{kind}", f"{target}/quarantine/{kind}").table
              for kind, path in files.items()}
    raw = RawTables(loaded["customers"], loaded["marketing_events"], loaded["product_events"])
    return build_mart(spark, raw, f"{target}/mart")


def mart_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each stored mart table."""
    return store.table_sizes(tables)


def export_mart_csv(spark: SparkSession, tables: dict[str, DataFrame], export_dir: str) -> dict[str, DataFrame]:
    """Export each mart table as CSV with a header, one folder per table, and
    return the exports read back with each table's schema."""
    targets = {name: f"{export_dir.rstrip('/')}/{name}" for name in tables}
    _write_all({targets[name]: df for name, df in tables.items()}, writer=store.export_csv)
    return {name: store.read_csv(spark, targets[name], df.schema) for name, df in tables.items()}


def _mart_sizes_sql() -> str:
    d, f = dimensions, facts
    statements = {
        "dim_customer": d.DIM_CUSTOMER_SQL, "dim_campaign": d.DIM_CAMPAIGN_SQL,
        "dim_channel": d.DIM_CHANNEL_SQL, "dim_product": d.DIM_PRODUCT_SQL,
        "dim_date": d.DIM_DATE_SQL, "fact_marketing_daily": f.FACT_MARKETING_DAILY_SQL,
        "fact_funnel_customer": f.FACT_FUNNEL_CUSTOMER_SQL, "funnel_kpis_daily": f.FUNNEL_KPIS_DAILY_SQL,
    }
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
        for name, sql in statements.items())


# Equivalent SQL (DuckDB): row counts of the eight mart tables.
MART_SIZES_SQL = _mart_sizes_sql()
