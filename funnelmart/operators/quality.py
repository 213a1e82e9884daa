"""Data-quality checks on the raw layer and the mart.

Checks that return offending rows pass when they are empty. Checks over the
funnel work on one row per customer record; checks over raw events reduce the
events per customer or per key first, so a customer with a large share of all
rows never reaches a join or a shuffle as more than one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart import schemas
from funnelmart.functions.dates import utc_date
from funnelmart.operators import dimensions, facts
from funnelmart.schemas import CLICK, IMPRESSION, LEAD, MONEY, STAGES
from funnelmart.session import new_work_dir
from funnelmart.sources.tables import CUSTOMERS, MARKETING, PRODUCTS, RawTables

# (earlier, later) stage pairs whose dates must not run backwards.
STAGE_ORDER = (
    ("lead", "account_opened"),
    ("account_opened", "card_opened"),
    ("account_opened", "loan_applied"),
    ("account_opened", "mortgage_applied"),
    ("loan_applied", "loan_approved"),
    ("mortgage_applied", "mortgage_approved"),
)

# Required (NOT NULL) columns of the raw tables, by stored table name.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    CUSTOMERS: schemas.required_columns(schemas.RAW_CUSTOMERS),
    MARKETING: schemas.required_columns(schemas.RAW_MARKETING_EVENTS),
    PRODUCTS: schemas.required_columns(schemas.RAW_PRODUCT_EVENTS),
}


class RequiredFieldError(ValueError):
    """A raw table has NULL in a required column."""


def _stage_ts(stage: str) -> str:
    return "lead_ts" if stage == "lead" else f"{stage}_ts"


def approvals_without_application(funnel: DataFrame) -> DataFrame:
    """(customer_id, product_family) for each loan or mortgage approved but never
    applied for; a customer sent twice gives one row."""
    pairs = [("loan", "loan_applied_ts", "loan_approved_ts"),
             ("mortgage", "mortgage_applied_ts", "mortgage_approved_ts")]
    flagged = F.array(*[
        F.when(F.col(approved).isNotNull() & F.col(applied).isNull(), F.lit(family))
        for family, applied, approved in pairs
    ])
    return (
        funnel.select("customer_id", F.explode(F.filter(flagged, lambda x: x.isNotNull()))
                      .alias("product_family"))
        .distinct()
    )


def cards_without_account(funnel: DataFrame) -> DataFrame:
    """Customers with a card opened but no account opened."""
    return (
        funnel.where(F.col("card_opened_ts").isNotNull() & F.col("account_opened_ts").isNull())
        .select("customer_id")
        .distinct()
    )


def stage_order_violations(funnel: DataFrame) -> DataFrame:
    """(customer_id, earlier_stage, later_stage) wherever both days are known and
    the earlier stage's day is after the later's; the same day is allowed."""
    flagged = F.array(*[
        F.when(utc_date(_stage_ts(a)) > utc_date(_stage_ts(b)),
               F.struct(F.lit(a).alias("earlier_stage"), F.lit(b).alias("later_stage")))
        for a, b in STAGE_ORDER
    ])
    return (
        funnel.select("customer_id", F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("v"))
        .select("customer_id", "v.earlier_stage", "v.later_stage")
        .distinct()
    )


def rate_checks(kpis: DataFrame) -> DataFrame:
    """Numerator and denominator of each conversion rate per roll-up group."""
    from_leads = F.when(F.col("date_id").isNotNull(), F.col("accounts_opened")).otherwise(F.lit(0))
    metrics = [
        ("lead_to_account", from_leads, F.col("leads")),
        ("account_to_card", F.col("cards_opened"), F.col("accounts_opened")),
        ("loan_approval", F.col("loans_approved"), F.col("loans_applied")),
        ("mortgage_approval", F.col("mortgages_approved"), F.col("mortgages_applied")),
    ]
    stacked = F.array(*[
        F.struct(F.lit(name).alias("metric"), num.cast("bigint").alias("numerator"),
                 den.cast("bigint").alias("denominator"))
        for name, num, den in metrics
    ])
    return kpis.select("date_id", "campaign_id", "channel_id", F.inline(stacked))


def rates_above_one(kpis: DataFrame) -> DataFrame:
    """Groups and metrics whose numerator exceeds the denominator, 0 included."""
    return rate_checks(kpis).where(F.col("numerator") > F.col("denominator"))


def _unpivot(df: DataFrame, names: list[str]) -> DataFrame:
    casted = df.select(*[F.col(n).cast(MONEY).alias(n) for n in names])
    return casted.unpivot([], names, "metric", "value")


def reconcile_with_raw(raw: RawTables, kpis: DataFrame | None = None,
                       mart: dict[str, DataFrame] | None = None) -> DataFrame:
    """Twelve metrics counted in the raw tables and in the mart, side by side.

    ``mart`` holds the stored tables by name, so that a stale or damaged mart shows;
    without it the mart side is worked out anew from the raw tables.

    Raw stage metrics count distinct customers with a lead or stage row,
    unknown customers included; the mart counts customer records. Unknown
    customers and repeated records therefore show up as mismatches."""
    et = F.col("event_type")
    raw_marketing = raw.marketing.agg(
        F.count_if(et == IMPRESSION).alias("impressions"),
        F.count_if(et == CLICK).alias("clicks"),
        F.count_if(et == LEAD).alias("lead_events"),
        F.coalesce(F.sum("cost"), F.lit(0).cast(MONEY)).alias("cost"),
    )
    raw_customers = raw.customers.agg(F.count(F.lit(1)).alias("customer_rows"))
    # One row per person with a lead or product event, so counting the stage
    # instants counts distinct people with that row.
    raw_leads = facts.first_lead(raw.marketing).agg(F.count("first_lead_ts").alias("leads"))
    raw_stages = facts.milestones_base(raw.products).agg(
        *[F.count(f"{s.name}_ts").alias(s.volume) for s in STAGES]
    )
    stage_names = [s.volume for s in STAGES]
    raw_values = (
        _unpivot(raw_marketing, ["impressions", "clicks", "lead_events", "cost"])
        .unionByName(_unpivot(raw_customers, ["customer_rows"]))
        .unionByName(_unpivot(raw_leads, ["leads"]))
        .unionByName(_unpivot(raw_stages, stage_names))
    )

    mart = mart or {}
    daily = mart["fact_marketing_daily"] if mart else facts.fact_marketing_daily(raw.marketing)
    mart_marketing = daily.agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(F.sum("leads"), F.lit(0)).alias("lead_events"),
        F.coalesce(F.sum("cost"), F.lit(0).cast(MONEY)).alias("cost"),
    )
    customers = mart["dim_customer"] if mart else dimensions.dim_customer(raw.customers)
    mart_customers = customers.agg(F.count(F.lit(1)).alias("customer_rows"))
    if mart:
        kpis = mart["funnel_kpis_daily"]
    elif kpis is None:
        kpis = facts.funnel_kpis_daily(raw.customers, raw.marketing, raw.products)
    volume_names = ["leads"] + stage_names
    mart_funnel = kpis.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in volume_names])
    mart_values = (
        _unpivot(mart_marketing, ["impressions", "clicks", "lead_events", "cost"])
        .unionByName(_unpivot(mart_customers, ["customer_rows"]))
        .unionByName(_unpivot(mart_funnel, volume_names))
    )
    joined = raw_values.withColumnRenamed("value", "raw_value").join(
        mart_values.withColumnRenamed("value", "mart_value"), "metric", "full_outer")
    return joined.select(
        "metric", "raw_value", "mart_value",
        F.coalesce(F.col("raw_value") == F.col("mart_value"), F.lit(False)).alias("matches"),
    )


def _differences(name: str, stored: DataFrame, fresh: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Metrics of a group that differ between the stored and the fresh table. Both sides go
    through one aggregation, so groups without keys are compared like any other."""
    keys = ["date_id", "campaign_id", "channel_id"]
    sides = (stored.select(*keys, *metrics, F.lit(True).alias("stored"))
             .unionByName(fresh.select(*keys, *metrics, F.lit(False).alias("stored"))))

    def total(metric: str, side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col(metric))), F.lit(0)).cast(MONEY)

    is_stored = F.col("stored")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), total(m, is_stored).alias("stored_value"),
                               total(m, ~is_stored).alias("raw_value")) for m in metrics])
    compared = sides.groupBy(*keys).agg(pairs.alias("pairs")).select(*keys, F.inline("pairs"))
    return compared.where("stored_value <> raw_value").select(F.lit(name).alias("table_name"), "*")


def audit_mart(mart: dict[str, DataFrame], raw: RawTables) -> DataFrame:
    """Every figure of the stored daily tables that the raw tables no longer bear out, after
    late rows or damage. A group missing on one side counts as 0 there."""
    daily, kpis = "fact_marketing_daily", "funnel_kpis_daily"
    return _differences(
        daily, mart[daily], facts.fact_marketing_daily(raw.marketing), ("impressions", "clicks", "leads", "cost"),
    ).unionByName(_differences(
        kpis, mart[kpis], facts.funnel_kpis_daily(raw.customers, raw.marketing, raw.products),
        ("leads", *[s.volume for s in STAGES])))


def required_field_check(raw: RawTables) -> DataFrame:
    """NULL count of every required column of the three raw tables."""
    tables = {CUSTOMERS: raw.customers, MARKETING: raw.marketing, PRODUCTS: raw.products}
    parts = []
    for name, df in tables.items():
        cols = REQUIRED_COLUMNS[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], cols, "column_name", "null_count")
            .select(F.lit(name).alias("table_name"), "column_name", "null_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_required_fields(raw: RawTables) -> None:
    """Stop a mart build when a required column holds NULL. Spark does not
    enforce NOT NULL on files, so the raw layer is checked explicitly; the
    result is one small row per column."""
    bad = [r for r in required_field_check(raw).where(F.col("null_count") > 0).collect()]
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name}={r.null_count}" for r in bad)
        raise RequiredFieldError(f"NULL in required columns: {detail}")


def campaigns_with_many_sources(marketing: DataFrame) -> DataFrame:
    """Campaigns whose rows name two or more distinct sources."""
    pairs = marketing.where(F.col("source").isNotNull()).select("campaign_id", "source").distinct()
    return (
        pairs.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("sources"))
        .where(F.col("sources") >= 2)
    )


def _rows_without_customer(events: DataFrame, known: DataFrame, table_name: str) -> DataFrame:
    per_person = events.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    orphans = per_person.join(known, "customer_id", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("customer_id").alias("customers"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "customers")


def events_without_customer(raw: RawTables) -> DataFrame:
    """Rows and distinct people of marketing and product events with no
    customer record. Events are first counted per person, so the anti-join
    sees one row per person."""
    known = raw.customers.select("customer_id").distinct()
    return _rows_without_customer(raw.marketing, known, MARKETING).unionByName(
        _rows_without_customer(raw.products, known, PRODUCTS))


def repeated_customer_records(customers: DataFrame) -> DataFrame:
    """Customers sent more than once: ``records`` rows, ``versions`` distinct rows
    (1 means identical copies). Identical copies are folded first."""
    cols = [f.name for f in schemas.RAW_CUSTOMERS.fields]
    versions = customers.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("customer_id")
        .agg(F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("records") >= 2)
    )


def quality_summary(raw: RawTables) -> DataFrame:
    """One row per funnel check: its number of violations and whether it passed."""
    # The per-customer funnel is built once and written to a fresh folder under
    # the session's shared checkpoint folder: every check reads it instead of
    # aggregating the event tables again (each check prunes different columns,
    # so Spark would not share the shuffles on its own), and a lost executor
    # does not send the checks back to the raw events.
    spark = raw.customers.sparkSession
    path = f"{new_work_dir(spark, 'quality')}/funnel"
    base = facts.funnel_base(raw.customers, raw.marketing, raw.products)
    base.write.parquet(path)
    funnel = spark.read.schema(base.schema).parquet(path)
    kpis = facts.kpis_from_base(funnel)

    def count_rows(df: DataFrame, name: str, condition: Column | None = None) -> DataFrame:
        rows = df if condition is None else df.where(condition)
        return rows.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations")

    parts = [
        count_rows(approvals_without_application(funnel), "approvals_without_application"),
        count_rows(cards_without_account(funnel), "cards_without_account"),
        count_rows(rates_above_one(kpis), "rates_above_one"),
        count_rows(stage_order_violations(funnel), "stage_order_violations"),
        count_rows(reconcile_with_raw(raw, kpis), "reconcile_with_raw", ~F.col("matches")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "violations", (F.col("violations") == 0).alias("passed"))


# --- equivalent SQL (DuckDB) over the raw tables, for the tests -------------

APPROVALS_WITHOUT_APPLICATION_SQL = f"""
WITH {facts.FUNNEL_CTE_SQL}
SELECT DISTINCT customer_id, 'loan' AS product_family FROM funnel
WHERE loan_approved_date_id IS NOT NULL AND loan_applied_date_id IS NULL
UNION
SELECT DISTINCT customer_id, 'mortgage' FROM funnel
WHERE mortgage_approved_date_id IS NOT NULL AND mortgage_applied_date_id IS NULL
"""

CARDS_WITHOUT_ACCOUNT_SQL = f"""
WITH {facts.FUNNEL_CTE_SQL}
SELECT DISTINCT customer_id FROM funnel
WHERE card_opened_date_id IS NOT NULL AND account_opened_date_id IS NULL
"""

STAGE_ORDER_VIOLATIONS_SQL = f"""
WITH {facts.FUNNEL_CTE_SQL},
pairs AS (
  SELECT customer_id, 'lead' AS earlier_stage, 'account_opened' AS later_stage,
         lead_date_id AS a, account_opened_date_id AS b FROM funnel
  UNION ALL SELECT customer_id, 'account_opened', 'card_opened', account_opened_date_id, card_opened_date_id FROM funnel
  UNION ALL SELECT customer_id, 'account_opened', 'loan_applied', account_opened_date_id, loan_applied_date_id FROM funnel
  UNION ALL SELECT customer_id, 'account_opened', 'mortgage_applied', account_opened_date_id, mortgage_applied_date_id FROM funnel
  UNION ALL SELECT customer_id, 'loan_applied', 'loan_approved', loan_applied_date_id, loan_approved_date_id FROM funnel
  UNION ALL SELECT customer_id, 'mortgage_applied', 'mortgage_approved', mortgage_applied_date_id, mortgage_approved_date_id FROM funnel
)
SELECT DISTINCT customer_id, earlier_stage, later_stage FROM pairs WHERE a > b
"""

RATES_ABOVE_ONE_SQL = f"""
WITH {facts.FUNNEL_KPIS_CTE_SQL},
m AS (
  SELECT date_id, campaign_id, channel_id, 'lead_to_account' AS metric,
         CASE WHEN date_id IS NOT NULL THEN accounts_opened ELSE 0 END AS numerator, leads AS denominator FROM kpis
  UNION ALL SELECT date_id, campaign_id, channel_id, 'account_to_card', cards_opened, accounts_opened FROM kpis
  UNION ALL SELECT date_id, campaign_id, channel_id, 'loan_approval', loans_approved, loans_applied FROM kpis
  UNION ALL SELECT date_id, campaign_id, channel_id, 'mortgage_approval', mortgages_approved, mortgages_applied FROM kpis
)
SELECT date_id, campaign_id, channel_id, metric,
       CAST(numerator AS BIGINT) AS numerator, CAST(denominator AS BIGINT) AS denominator
FROM m WHERE numerator > denominator
"""

RECONCILE_WITH_RAW_SQL = f"""
WITH {facts.FUNNEL_KPIS_CTE_SQL},
daily AS ({facts.FACT_MARKETING_DAILY_SQL}),
raw AS (
  SELECT 'impressions' AS metric, count(*) FILTER (WHERE event_type = 'impression') AS v FROM marketing_touches
  UNION ALL SELECT 'clicks', count(*) FILTER (WHERE event_type = 'click') FROM marketing_touches
  UNION ALL SELECT 'lead_events', count(*) FILTER (WHERE event_type = 'lead') FROM marketing_touches
  UNION ALL SELECT 'cost', coalesce(sum(cost), 0) FROM marketing_touches
  UNION ALL SELECT 'customer_rows', count(*) FROM bank_customers
  UNION ALL SELECT 'leads', count(DISTINCT customer_id) FILTER (WHERE event_type = 'lead') FROM marketing_touches
  UNION ALL SELECT 'accounts_opened', count(DISTINCT customer_id) FILTER (WHERE product_family = 'account' AND event_type = 'opened') FROM product_lifecycle
  UNION ALL SELECT 'cards_opened', count(DISTINCT customer_id) FILTER (WHERE product_family = 'card' AND event_type = 'opened') FROM product_lifecycle
  UNION ALL SELECT 'loans_applied', count(DISTINCT customer_id) FILTER (WHERE product_family = 'loan' AND event_type = 'applied') FROM product_lifecycle
  UNION ALL SELECT 'loans_approved', count(DISTINCT customer_id) FILTER (WHERE product_family = 'loan' AND event_type = 'approved') FROM product_lifecycle
  UNION ALL SELECT 'mortgages_applied', count(DISTINCT customer_id) FILTER (WHERE product_family = 'mortgage' AND event_type = 'applied') FROM product_lifecycle
  UNION ALL SELECT 'mortgages_approved', count(DISTINCT customer_id) FILTER (WHERE product_family = 'mortgage' AND event_type = 'approved') FROM product_lifecycle
),
mart AS (
  SELECT 'impressions' AS metric, coalesce(sum(impressions), 0) AS v FROM daily
  UNION ALL SELECT 'clicks', coalesce(sum(clicks), 0) FROM daily
  UNION ALL SELECT 'lead_events', coalesce(sum(leads), 0) FROM daily
  UNION ALL SELECT 'cost', coalesce(sum(cost), 0) FROM daily
  UNION ALL SELECT 'customer_rows', count(*) FROM bank_customers
  UNION ALL SELECT 'leads', coalesce(sum(leads), 0) FROM kpis
  UNION ALL SELECT 'accounts_opened', coalesce(sum(accounts_opened), 0) FROM kpis
  UNION ALL SELECT 'cards_opened', coalesce(sum(cards_opened), 0) FROM kpis
  UNION ALL SELECT 'loans_applied', coalesce(sum(loans_applied), 0) FROM kpis
  UNION ALL SELECT 'loans_approved', coalesce(sum(loans_approved), 0) FROM kpis
  UNION ALL SELECT 'mortgages_applied', coalesce(sum(mortgages_applied), 0) FROM kpis
  UNION ALL SELECT 'mortgages_approved', coalesce(sum(mortgages_approved), 0) FROM kpis
)
SELECT raw.metric, CAST(raw.v AS DECIMAL(38,9)) AS raw_value, CAST(mart.v AS DECIMAL(38,9)) AS mart_value,
       coalesce(CAST(raw.v AS DECIMAL(38,9)) = CAST(mart.v AS DECIMAL(38,9)), false) AS matches
FROM raw JOIN mart USING (metric)
"""

REQUIRED_FIELD_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_count FROM {table}"
    for table, cols in REQUIRED_COLUMNS.items() for col in cols
)

CAMPAIGNS_WITH_MANY_SOURCES_SQL = """
SELECT campaign_id, count(DISTINCT source) AS sources FROM marketing_touches
GROUP BY campaign_id HAVING count(DISTINCT source) >= 2
"""

EVENTS_WITHOUT_CUSTOMER_SQL = """
SELECT 'marketing_touches' AS table_name, count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM marketing_touches m WHERE NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.customer_id = m.customer_id)
UNION ALL
SELECT 'product_lifecycle', count(*), count(DISTINCT customer_id)
FROM product_lifecycle p WHERE NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.customer_id = p.customer_id)
"""

REPEATED_CUSTOMER_RECORDS_SQL = """
SELECT customer_id, count(*) AS records,
       count(DISTINCT (customer_id, created_date, age_band, residency, segment)) AS versions
FROM bank_customers GROUP BY customer_id HAVING count(*) >= 2
"""

QUALITY_SUMMARY_SQL = f"""
WITH a AS ({APPROVALS_WITHOUT_APPLICATION_SQL}), b AS ({CARDS_WITHOUT_ACCOUNT_SQL}),
c AS ({RATES_ABOVE_ONE_SQL}), d AS ({STAGE_ORDER_VIOLATIONS_SQL}), e AS ({RECONCILE_WITH_RAW_SQL}),
s AS (
  SELECT 'approvals_without_application' AS check_name, count(*) AS violations FROM a
  UNION ALL SELECT 'cards_without_account', count(*) FROM b
  UNION ALL SELECT 'rates_above_one', count(*) FROM c
  UNION ALL SELECT 'stage_order_violations', count(*) FROM d
  UNION ALL SELECT 'reconcile_with_raw', count(*) FILTER (WHERE NOT matches) FROM e
)
SELECT check_name, violations, violations = 0 AS passed FROM s
"""
