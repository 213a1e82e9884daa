"""What the dashboard showed in the past, before late rows arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.functions.dates import utc_date
from funnelmart.operators.facts import lead_rows
from funnelmart.schemas import STAGE_VOLUMES, STAGES

CUSTOMERS = "customers"  # how many a row stands for; a row without any is no row


def report_after(loaded_at: Column | str) -> Column:
    """The first report that knows a row: on the first day of the month after it arrived."""
    return F.add_months(F.trunc(utc_date(loaded_at), "month"), 1)


def kpis_as_reported(customers: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Funnel volumes by month of first lead, as known at the end of each month.

    Nothing is worked out once for every report. Each customer gives the periods in which
    reports put it in one lead month, and adds to that month's volumes when a period or a
    stage begins and takes off when a period ends. Sums of these changes over time are the
    reports. ``loaded_at`` says when an event arrived; customer records are always known."""
    arrivals = marketing.select("loaded_at").union(products.select("loaded_at"))
    first, last = arrivals.agg(report_after(F.min("loaded_at")), report_after(F.max("loaded_at"))).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    so_far = Window.partitionBy("customer_id").orderBy("known")
    months = (lead_rows(marketing).groupBy("customer_id", report_after("loaded_at").alias("known")).agg(F.min("event_ts").alias("lead_ts"))
              .withColumn("lead_month", F.trunc(utc_date(F.min("lead_ts").over(so_far)), "month"))
              .groupBy("customer_id", "lead_month").agg(F.min("known").alias("since"))  # an earlier lead never makes way for a later one
              .groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("since", "lead_month"))).alias("months")))
    reached = products.groupBy("customer_id").agg(*[
        F.min(F.when((F.col("product_family") == s.product_family) & (F.col("event_type") == s.event_type), report_after("loaded_at"))).alias(s.volume)
        for s in STAGES])
    unknown = F.array(F.struct(first.alias("since"), F.lit(None).cast("date").alias("lead_month")))
    people = (customers.select("customer_id").join(months, "customer_id", "left").join(reached, "customer_id", "left")
              .withColumn("months", F.concat(unknown, F.coalesce("months", F.array().cast("array<struct<since: date, lead_month: date>>")))))
    periods = (people.select(*STAGE_VOLUMES, "months", F.posexplode("months").alias("at", "month"))
               .select(*STAGE_VOLUMES, "month.*", F.get("months", F.col("at") + 1)["since"].alias("until"))
               .where("since IS NOT NULL AND (until IS NULL OR since < until)"))
    begins = {CUSTOMERS: F.col("since"), "leads": F.when(F.col("lead_month").isNotNull(), F.col("since")),
              **{v: F.when(F.col(v).isNotNull(), F.greatest("since", v)) for v in STAGE_VOLUMES}}
    changes = [F.when(begin.isNotNull() & (F.col("until").isNull() | (begin < F.col("until"))), F.array(
        F.struct(begin.alias("report_date"), F.lit(name).alias("measure"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("report_date"), F.lit(name).alias("measure"), F.lit(-1).alias("change")))) for name, begin in begins.items()]
    changed = (periods.select("lead_month", F.inline(F.flatten(F.array_compact(F.array(*changes))))).where("report_date IS NOT NULL")
               .groupBy("lead_month", "report_date").agg(*[F.sum(F.when(F.col("measure") == m, F.col("change")).otherwise(0)).alias(m) for m in begins]))
    by_report = Window.partitionBy("lead_month").orderBy("report_date")
    totals = changed.select("lead_month", "report_date", F.lead("report_date").over(by_report).alias("next"), *[F.sum(m).over(by_report).alias(m) for m in begins])
    same_until = F.coalesce(F.add_months("next", -1), last)
    return (totals.where(F.col(CUSTOMERS) > 0)
            .withColumn("report_date", F.explode(F.sequence("report_date", same_until, F.expr("INTERVAL 1 MONTH"))))
            .select("report_date", "lead_month", "leads", *STAGE_VOLUMES))
