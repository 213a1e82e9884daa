"""Dashboard KPIs: volumes and conversion rates read from the daily funnel roll-up
or from the per-customer funnel.

Every rate is a ratio of sums, NULL when its denominator is 0, and may exceed 1
because stages are counted independently. Sums are additive over groups, so
any coarser view is a re-aggregation of a finer one; nothing here goes back to
the raw events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.functions.dates import date_parts, utc_date
from funnelmart.functions.rates import ratio
from funnelmart.operators.facts import FACT_MARKETING_DAILY_SQL, FUNNEL_CTE_SQL, FUNNEL_KPIS_CTE_SQL
from funnelmart.schemas import MONEY, STAGES, STAGE_VOLUMES

VOLUMES: tuple[str, ...] = ("leads",) + STAGE_VOLUMES
RATES = ("lead_to_account_rate", "account_to_card_rate", "loan_approval_rate", "mortgage_approval_rate")


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def kpi_sums(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sums of the seven volumes over roll-up groups, plus ``accounts_from_leads``:
    accounts of groups that have a lead day (walk-ins left out). 0, not NULL,
    when nothing is summed."""
    from_leads = F.when(F.col("date_id").isNotNull(), F.col("accounts_opened")).otherwise(0)
    aggs = [_sum0(v).alias(v) for v in VOLUMES] + [
        F.coalesce(F.sum(from_leads), F.lit(0).cast("bigint")).alias("accounts_from_leads")
    ]
    grouped = kpis.groupBy(*by) if by else kpis
    return grouped.agg(*aggs)


def rate_columns(lead_accounts: str = "accounts_from_leads") -> list[Column]:
    """The four funnel conversion rates from summed volumes."""
    return [
        ratio(lead_accounts, "leads").alias("lead_to_account_rate"),
        ratio("cards_opened", "accounts_opened").alias("account_to_card_rate"),
        ratio("loans_approved", "loans_applied").alias("loan_approval_rate"),
        ratio("mortgages_approved", "mortgages_applied").alias("mortgage_approval_rate"),
    ]


def performance(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Seven volumes and four rates per ``by`` group; NULL keys stay as a group."""
    sums = kpi_sums(kpis, by)
    return sums.select(*by, *VOLUMES, *rate_columns())


def kpi_overview(kpis: DataFrame) -> DataFrame:
    """One row of headline volumes over all groups, the no-lead group included."""
    return kpi_sums(kpis).select(
        "leads", "accounts_opened", "cards_opened", "loans_approved", "mortgages_approved"
    )


def lead_to_account_rate(kpis: DataFrame, include_walk_ins: bool = False) -> DataFrame:
    """Accounts opened per lead. By default only accounts of customers with a lead
    count; ``include_walk_ins`` divides all accounts by leads."""
    sums = kpi_sums(kpis)
    if include_walk_ins:
        return sums.select("accounts_opened", "leads", ratio("accounts_opened", "leads").alias("rate"))
    return sums.select(
        "accounts_from_leads", "leads", ratio("accounts_from_leads", "leads").alias("rate")
    )


def _simple_rate(kpis: DataFrame, numerator: str, denominator: str) -> DataFrame:
    sums = kpi_sums(kpis)
    return sums.select(numerator, denominator, ratio(numerator, denominator).alias("rate"))


def account_to_card_rate(kpis: DataFrame) -> DataFrame:
    return _simple_rate(kpis, "cards_opened", "accounts_opened")


def loan_approval_rate(kpis: DataFrame) -> DataFrame:
    return _simple_rate(kpis, "loans_approved", "loans_applied")


def mortgage_approval_rate(kpis: DataFrame) -> DataFrame:
    return _simple_rate(kpis, "mortgages_approved", "mortgages_applied")


def performance_by_campaign(kpis: DataFrame) -> DataFrame:
    return performance(kpis, ["campaign_id"])


def performance_by_channel(kpis: DataFrame) -> DataFrame:
    return performance(kpis, ["channel_id"])


def dashboard(kpis: DataFrame) -> DataFrame:
    """The overview and the views by campaign and by channel in one table; ``item`` is the
    campaign or channel."""
    def view(name: str, item: Column, by: Sequence[str] = ()) -> DataFrame:
        return performance(kpis, by).select(F.lit(name).alias("view_name"), item.alias("item"),
                                            *VOLUMES, *RATES)

    return (view("overview", F.lit(None).cast("string"))
            .unionByName(view("campaign", F.col("campaign_id"), ["campaign_id"]))
            .unionByName(view("channel", F.col("channel_id"), ["channel_id"])))


def campaign_results(marketing_daily: DataFrame, kpis: DataFrame) -> DataFrame:
    """Per campaign, what it cost and every funnel volume of the customers it won.
    Customers without a lead form the row without a campaign."""
    spend = marketing_daily.select("campaign_id", "impressions", "clicks", F.col("leads").alias("lead_events"), "cost")
    both = spend.unionByName(kpis.select("campaign_id", *VOLUMES), allowMissingColumns=True)
    return both.groupBy("campaign_id").agg(
        *[_sum0(c).alias(c) for c in ("impressions", "clicks", "lead_events")],
        F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("cost"), *[_sum0(v).alias(v) for v in VOLUMES])


def campaign_channel_performance(kpis: DataFrame) -> DataFrame:
    return performance(kpis, ["campaign_id", "channel_id"])


def filter_kpis(
    kpis: DataFrame,
    campaigns: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Dashboard filters: campaigns, channels and an inclusive first-lead date range.

    Any filter drops the no-lead group, whose keys are NULL."""
    out = kpis
    if campaigns is not None:
        out = out.where(F.col("campaign_id").isin(list(campaigns)))
    if channels is not None:
        out = out.where(F.col("channel_id").isin(list(channels)))
    if start is not None or end is not None:
        # Date keys are yyyyMMdd, so comparing keys orders days correctly.
        if start is not None:
            out = out.where(F.col("date_id") >= _as_key(start))
        if end is not None:
            out = out.where(F.col("date_id") <= _as_key(end))
    return out


def _as_key(d: date | str) -> str:
    if isinstance(d, str):
        d = date.fromisoformat(d) if "-" in d else date(int(d[:4]), int(d[4:6]), int(d[6:8]))
    return d.strftime("%Y%m%d")


def filtered_overview(
    kpis: DataFrame,
    campaigns: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """One row of volumes and rates for the chosen slice; zeros and NULL rates
    when nothing matches."""
    return performance(filter_kpis(kpis, campaigns, channels, start, end))


def top_campaigns(kpis: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` campaigns opening the most accounts, ties by campaign id.

    The limit is the feature here. ``orderBy().limit()`` plans as a distributed
    top-k, so only ``n`` rows per task reach the final step."""
    per_campaign = (
        kpis.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(_sum0("accounts_opened").alias("accounts_opened"))
    )
    order = [F.col("accounts_opened").desc(), F.col("campaign_id").asc()]
    top = per_campaign.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "campaign_id",
        "accounts_opened",
    )


def best_channels(kpis: DataFrame) -> DataFrame:
    """Every channel ranked by lead-to-account rate (accounts over leads), best
    first, NULL rates last, ties by channel id. The ranking runs over one row
    per channel value, a small set."""
    per_channel = (
        kpis.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(_sum0("leads").alias("leads"), _sum0("accounts_opened").alias("accounts_opened"))
        .select("channel_id", "leads", "accounts_opened",
                ratio("accounts_opened", "leads").alias("rate"))
    )
    order = [F.col("rate").desc_nulls_last(), F.col("channel_id").asc()]
    return per_channel.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "channel_id", "leads", "accounts_opened", "rate",
    )


# --- per-customer views --------------------------------------------------

def funnel_counts(funnel: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Per-group counts of funnel rows (from ``funnel_base``): customers, leads,
    the six stages and ``lead_accounts`` (rows with both a lead and an account)."""
    has_lead = F.col("lead_ts").isNotNull()
    aggs = (
        [F.count(F.lit(1)).alias("customers"), F.count("lead_ts").alias("leads")]
        + [F.count(f"{s.name}_ts").alias(s.volume) for s in STAGES]
        + [F.count_if(has_lead & F.col("account_opened_ts").isNotNull()).alias("lead_accounts")]
    )
    return funnel.groupBy(*by).agg(*aggs)


def _with_volumes_and_rates(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.select(*keys, "customers", *VOLUMES, *rate_columns("lead_accounts"))


def kpis_by_attribute(funnel: DataFrame, by: Sequence[str]) -> DataFrame:
    """Volumes and rates per customer attribute (segment, age band, residency, ...).
    Each funnel row carries the attributes of its own customer record, so a
    customer sent twice contributes once per record and nothing fans out."""
    return _with_volumes_and_rates(funnel_counts(funnel, list(by)), list(by))


def kpis_by_source(funnel: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Volumes and rates per marketing source of the first-lead campaign.

    Counts are first reduced to one row per campaign, and only that small result
    is joined to the campaign dimension, so the customer-sized funnel never
    meets a join."""
    per_campaign = funnel_counts(funnel, ["first_campaign_id"])
    sources = campaigns.select(F.col("campaign_id").alias("first_campaign_id"), "source")
    joined = per_campaign.join(sources, "first_campaign_id", "left")
    count_cols = ["customers", *VOLUMES, "lead_accounts"]
    per_source = joined.groupBy("source").agg(*[F.sum(c).alias(c) for c in count_cols])
    return _with_volumes_and_rates(per_source, ["source"])


def kpis_by_lead_period(funnel: DataFrame, period: str) -> DataFrame:
    """Volumes and rates per (year, month) or (year, week) of the first lead;
    rows with no lead form one all-NULL group."""
    if period not in ("month", "week"):
        raise ValueError("period must be 'month' or 'week'")
    parts = date_parts(utc_date("lead_ts"))
    counts = funnel_counts(funnel, [parts["year"].alias("year"), parts[period].alias(period)])
    return _with_volumes_and_rates(counts, ["year", period])


def channel_conversion_by_segment(funnel: DataFrame) -> DataFrame:
    """Volumes and rates per first-lead channel and customer segment."""
    counts = funnel_counts(funnel, [F.col("first_channel_id").alias("channel_id"), "segment"])
    return _with_volumes_and_rates(counts, ["channel_id", "segment"])


def weekly_lead_cohorts(funnel: DataFrame) -> DataFrame:
    """Weekly first-lead cohorts per campaign; rows without a lead are left out."""
    parts = date_parts(utc_date("lead_ts"))
    leads_only = funnel.where(F.col("lead_ts").isNotNull())
    counts = funnel_counts(
        leads_only,
        [parts["year"].alias("year"), parts["week"].alias("week"),
         F.col("first_campaign_id").alias("campaign_id")],
    )
    return _with_volumes_and_rates(counts, ["year", "week", "campaign_id"])


# --- marketing-side views --------------------------------------------------

def daily_marketing_totals(marketing_daily: DataFrame) -> DataFrame:
    """Volumes and cost per day over all campaigns and channels."""
    return marketing_daily.groupBy("date_id").agg(
        _sum0("impressions").alias("impressions"),
        _sum0("clicks").alias("clicks"),
        _sum0("leads").alias("leads"),
        F.coalesce(F.sum("cost"), F.lit(0).cast(MONEY)).alias("cost"),
    )


def campaign_spend_and_accounts(marketing_daily: DataFrame, kpis: DataFrame) -> DataFrame:
    """Per campaign, spend and volumes beside the customers it won. Both sides are
    reduced to one row per campaign before the full outer join."""
    spend = marketing_daily.groupBy("campaign_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("leads").alias("lead_events"),
        F.sum("cost").alias("cost"),
    )
    won = (
        kpis.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.sum("leads").alias("leads"), F.sum("accounts_opened").alias("accounts_opened"))
    )
    joined = spend.join(won, "campaign_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "campaign_id",
        F.coalesce("impressions", zero).alias("impressions"),
        F.coalesce("clicks", zero).alias("clicks"),
        F.coalesce("lead_events", zero).alias("lead_events"),
        F.coalesce("cost", F.lit(0).cast(MONEY)).alias("cost"),
        F.coalesce("leads", zero).alias("leads"),
        F.coalesce("accounts_opened", zero).alias("accounts_opened"),
    )




def campaign_cost_per_account(marketing_daily: DataFrame, kpis: DataFrame) -> DataFrame:
    """Recorded marketing cost per lead won and per account opened, by campaign.
    Both sides are reduced to one row per campaign before they meet; a ratio is
    NULL when the campaign won no lead or account."""
    both = campaign_spend_and_accounts(marketing_daily, kpis)
    return both.select(
        "campaign_id", "cost", "leads", "accounts_opened",
        ratio("cost", "leads").alias("cost_per_lead"),
        ratio("cost", "accounts_opened").alias("cost_per_account"),
    )


def lead_to_account_days(funnel: DataFrame) -> DataFrame:
    """How fast leads convert: for customer records whose account opened on or
    after the day of their first lead, the number of such records and the
    median and 90th percentile (nearest rank) of whole days from lead day to account
    day, per first-lead campaign and channel. A group holds a count for each
    distinct number of days, so its size has a bound."""
    lead_day = utc_date("lead_ts")
    account_day = utc_date("account_opened_ts")
    days = funnel.where(account_day >= lead_day).select(
        "first_campaign_id", "first_channel_id",
        F.datediff(account_day, lead_day).alias("days"))
    return days.groupBy(
        F.col("first_campaign_id").alias("campaign_id"), F.col("first_channel_id").alias("channel_id")
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("bigint").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)").cast("bigint").alias("p90_days"),
    )

# --- equivalent SQL (DuckDB) over the raw tables, for the tests -------------

def _kpi_sql(select: str) -> str:
    return f"WITH {FUNNEL_KPIS_CTE_SQL}\n{select}"


_SUMS_SQL = """
  CAST(coalesce(sum(leads), 0) AS BIGINT) AS leads,
  CAST(coalesce(sum(accounts_opened), 0) AS BIGINT) AS accounts_opened,
  CAST(coalesce(sum(cards_opened), 0) AS BIGINT) AS cards_opened,
  CAST(coalesce(sum(loans_applied), 0) AS BIGINT) AS loans_applied,
  CAST(coalesce(sum(loans_approved), 0) AS BIGINT) AS loans_approved,
  CAST(coalesce(sum(mortgages_applied), 0) AS BIGINT) AS mortgages_applied,
  CAST(coalesce(sum(mortgages_approved), 0) AS BIGINT) AS mortgages_approved,
  CAST(coalesce(sum(CASE WHEN date_id IS NOT NULL THEN accounts_opened ELSE 0 END), 0) AS BIGINT) AS accounts_from_leads"""

_RATES_SQL = """
  accounts_from_leads::DOUBLE / nullif(leads, 0) AS lead_to_account_rate,
  cards_opened::DOUBLE / nullif(accounts_opened, 0) AS account_to_card_rate,
  loans_approved::DOUBLE / nullif(loans_applied, 0) AS loan_approval_rate,
  mortgages_approved::DOUBLE / nullif(mortgages_applied, 0) AS mortgage_approval_rate"""

_VOLUMES_SQL = ("leads, accounts_opened, cards_opened, loans_applied, loans_approved, "
                "mortgages_applied, mortgages_approved")


def _performance_sql(keys: str, where: str = "") -> str:
    group = f"GROUP BY {keys}" if keys else ""
    lead = f"{keys}, " if keys else ""
    return _kpi_sql(f"""
SELECT {lead}{_VOLUMES_SQL}, {_RATES_SQL}
FROM (SELECT {lead}{_SUMS_SQL} FROM kpis {where} {group})""")


KPI_OVERVIEW_SQL = _kpi_sql(f"""
SELECT leads, accounts_opened, cards_opened, loans_approved, mortgages_approved
FROM (SELECT {_SUMS_SQL} FROM kpis)""")

LEAD_TO_ACCOUNT_RATE_SQL = _kpi_sql(f"""
SELECT accounts_from_leads, leads, accounts_from_leads::DOUBLE / nullif(leads, 0) AS rate
FROM (SELECT {_SUMS_SQL} FROM kpis)""")

LEAD_TO_ACCOUNT_RATE_WITH_WALK_INS_SQL = _kpi_sql(f"""
SELECT accounts_opened, leads, accounts_opened::DOUBLE / nullif(leads, 0) AS rate
FROM (SELECT {_SUMS_SQL} FROM kpis)""")

ACCOUNT_TO_CARD_RATE_SQL = _kpi_sql(f"""
SELECT cards_opened, accounts_opened, cards_opened::DOUBLE / nullif(accounts_opened, 0) AS rate
FROM (SELECT {_SUMS_SQL} FROM kpis)""")

LOAN_APPROVAL_RATE_SQL = _kpi_sql(f"""
SELECT loans_approved, loans_applied, loans_approved::DOUBLE / nullif(loans_applied, 0) AS rate
FROM (SELECT {_SUMS_SQL} FROM kpis)""")

MORTGAGE_APPROVAL_RATE_SQL = _kpi_sql(f"""
SELECT mortgages_approved, mortgages_applied,
       mortgages_approved::DOUBLE / nullif(mortgages_applied, 0) AS rate
FROM (SELECT {_SUMS_SQL} FROM kpis)""")

PERFORMANCE_BY_CAMPAIGN_SQL = _performance_sql("campaign_id")
PERFORMANCE_BY_CHANNEL_SQL = _performance_sql("channel_id")
CAMPAIGN_CHANNEL_PERFORMANCE_SQL = _performance_sql("campaign_id, channel_id")
DASHBOARD_SQL = f"""
SELECT 'overview' AS view_name, NULL::VARCHAR AS item, * FROM ({_performance_sql("")})
UNION ALL SELECT 'campaign', * FROM ({PERFORMANCE_BY_CAMPAIGN_SQL})
UNION ALL SELECT 'channel', * FROM ({PERFORMANCE_BY_CHANNEL_SQL})"""
CAMPAIGN_RESULTS_SQL = f"""
WITH {FUNNEL_KPIS_CTE_SQL},
spend AS (SELECT campaign_id, impressions, clicks, leads AS lead_events, cost FROM ({FACT_MARKETING_DAILY_SQL}))
SELECT campaign_id, {", ".join(f"coalesce(sum({c}), 0)::BIGINT AS {c}" for c in ("impressions", "clicks", "lead_events"))},
       coalesce(sum(cost), 0)::DECIMAL(38,9) AS cost,
       {", ".join(f"coalesce(sum({v}), 0)::BIGINT AS {v}" for v in VOLUMES)}
FROM (SELECT * FROM spend UNION ALL BY NAME SELECT campaign_id, {", ".join(VOLUMES)} FROM kpis) GROUP BY campaign_id
"""
FILTERED_OVERVIEW_SQL = _performance_sql(
    "", "WHERE campaign_id IN ('CMP02', 'CMP12') AND channel_id IN ('ch_web', 'ch_app') "
        "AND date_id BETWEEN '20251001' AND '20251231'")

TOP_CAMPAIGNS_SQL = _kpi_sql("""
SELECT CAST(row_number() OVER (ORDER BY accounts_opened DESC, campaign_id) AS BIGINT) AS rank,
       campaign_id, accounts_opened
FROM (SELECT campaign_id, CAST(sum(accounts_opened) AS BIGINT) AS accounts_opened
      FROM kpis WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
ORDER BY rank LIMIT 5""")

BEST_CHANNELS_SQL = _kpi_sql("""
SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, channel_id) AS BIGINT) AS rank,
       channel_id, leads, accounts_opened, rate
FROM (SELECT channel_id, leads, accounts_opened, accounts_opened::DOUBLE / nullif(leads, 0) AS rate
      FROM (SELECT channel_id, CAST(sum(leads) AS BIGINT) AS leads,
                   CAST(sum(accounts_opened) AS BIGINT) AS accounts_opened
            FROM kpis WHERE channel_id IS NOT NULL GROUP BY channel_id))""")

_COUNTS_SQL = """
  count(*) AS customers, count(lead_date_id) AS leads,
  count(account_opened_date_id) AS accounts_opened, count(card_opened_date_id) AS cards_opened,
  count(loan_applied_date_id) AS loans_applied, count(loan_approved_date_id) AS loans_approved,
  count(mortgage_applied_date_id) AS mortgages_applied,
  count(mortgage_approved_date_id) AS mortgages_approved,
  count(*) FILTER (WHERE lead_date_id IS NOT NULL AND account_opened_date_id IS NOT NULL) AS lead_accounts"""

_ATTR_RATES_SQL = _RATES_SQL.replace("accounts_from_leads::DOUBLE", "lead_accounts::DOUBLE")


def _attribute_sql(keys: str, names: str | None = None, where: str = "") -> str:
    return f"""WITH {FUNNEL_CTE_SQL},
f AS (SELECT *, CAST(strptime(lead_date_id, '%Y%m%d') AS DATE) AS lead_date FROM funnel)
SELECT {names or keys}, customers, {_VOLUMES_SQL}, {_ATTR_RATES_SQL}
FROM (SELECT {keys}, {_COUNTS_SQL} FROM f {where} GROUP BY ALL)"""


KPIS_BY_SEGMENT_SQL = _attribute_sql("segment")
KPIS_BY_AGE_BAND_SQL = _attribute_sql("age_band")
KPIS_BY_RESIDENCY_SQL = _attribute_sql("residency")
KPIS_BY_RESIDENCY_AND_SEGMENT_SQL = _attribute_sql("residency, segment")
KPIS_BY_MONTH_SQL = _attribute_sql(
    "CAST(year(lead_date) AS BIGINT) AS year, CAST(month(lead_date) AS BIGINT) AS month",
    "year, month")
KPIS_BY_WEEK_SQL = _attribute_sql(
    "CAST(year(lead_date) AS BIGINT) AS year, CAST(strftime(lead_date, '%U') AS BIGINT) AS week",
    "year, week")
CHANNEL_CONVERSION_BY_SEGMENT_SQL = _attribute_sql(
    "first_channel_id AS channel_id, segment", "channel_id, segment")
WEEKLY_LEAD_COHORTS_SQL = _attribute_sql(
    "CAST(year(lead_date) AS BIGINT) AS year, CAST(strftime(lead_date, '%U') AS BIGINT) AS week, "
    "first_campaign_id AS campaign_id", "year, week, campaign_id",
    where="WHERE lead_date_id IS NOT NULL")
KPIS_BY_SOURCE_SQL = f"""WITH {FUNNEL_CTE_SQL},
campaigns AS (SELECT campaign_id, min(source) AS source FROM marketing_touches GROUP BY campaign_id),
f AS (SELECT funnel.*, campaigns.source FROM funnel
      LEFT JOIN campaigns ON funnel.first_campaign_id = campaigns.campaign_id)
SELECT source, customers, {_VOLUMES_SQL}, {_ATTR_RATES_SQL}
FROM (SELECT source, {_COUNTS_SQL} FROM f GROUP BY source)"""

DAILY_MARKETING_TOTALS_SQL = f"""
WITH daily AS ({FACT_MARKETING_DAILY_SQL})
SELECT date_id, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(leads) AS BIGINT) AS leads, CAST(sum(cost) AS DECIMAL(38,9)) AS cost
FROM daily GROUP BY date_id"""

CAMPAIGN_SPEND_AND_ACCOUNTS_SQL = f"""
WITH {FUNNEL_KPIS_CTE_SQL},
daily AS ({FACT_MARKETING_DAILY_SQL}),
spend AS (SELECT campaign_id, sum(impressions) AS impressions, sum(clicks) AS clicks,
                 sum(leads) AS lead_events, sum(cost) AS cost FROM daily GROUP BY campaign_id),
won AS (SELECT campaign_id, sum(leads) AS leads, sum(accounts_opened) AS accounts_opened
        FROM kpis WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
SELECT coalesce(spend.campaign_id, won.campaign_id) AS campaign_id,
       CAST(coalesce(impressions, 0) AS BIGINT) AS impressions,
       CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(lead_events, 0) AS BIGINT) AS lead_events,
       CAST(coalesce(cost, 0) AS DECIMAL(38,9)) AS cost,
       CAST(coalesce(won.leads, 0) AS BIGINT) AS leads,
       CAST(coalesce(won.accounts_opened, 0) AS BIGINT) AS accounts_opened
FROM spend FULL OUTER JOIN won ON spend.campaign_id = won.campaign_id"""

CAMPAIGN_COST_PER_ACCOUNT_SQL = f"""
WITH both_sides AS ({CAMPAIGN_SPEND_AND_ACCOUNTS_SQL})
SELECT campaign_id, cost, leads, accounts_opened,
       cost::DOUBLE / nullif(leads, 0) AS cost_per_lead,
       cost::DOUBLE / nullif(accounts_opened, 0) AS cost_per_account
FROM both_sides"""
