"""Which approval answered which loan or mortgage application.

Approvals answer applications in the order in which these were made, as in a queue. The
queue is never walked through: an approval finds it empty exactly when applications less
approvals reach a new low below zero, and the nth approval that finds an application
answers the nth application. Running sums are taken within days and then over days, so a
profile shared by very many events isn't one task's work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.functions.dates import SECONDS_PER_DAY, utc_date

FAMILIES = ("loan", "mortgage")
APPLIED, APPROVED = "applied", "approved"


def numbered_lending_events(products: DataFrame) -> DataFrame:
    """Distinct applications and approvals with their place in the queue: the nth
    application, the approval of the nth application, or NULL for an approval that finds
    none."""
    owner = ["customer_id", "product_family"]
    events = (products.where(F.col("product_family").isin(*FAMILIES) & F.col("event_type").isin(APPLIED, APPROVED))
              .select(*owner, "event_ts", "event_type", "amount").distinct()
              .withColumn("day", utc_date("event_ts")))
    is_applied = F.col("event_type") == APPLIED
    step = F.when(is_applied, 1).otherwise(-1)
    in_day = Window.partitionBy(*owner, "day").orderBy("event_ts", "event_type", F.col("amount").asc_nulls_first())
    so_far, earlier = in_day.rowsBetween(Window.unboundedPreceding, 0), in_day.rowsBetween(Window.unboundedPreceding, -1)
    events = (events.withColumn("balance", F.sum(step).over(so_far)).withColumn("low", F.min("balance").over(earlier))
              .withColumn("nth", F.sum(is_applied.cast("int")).over(so_far)))
    past_days = Window.partitionBy(*owner).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    days = (events.groupBy(*owner, "day").agg(F.sum(step).alias("change"), F.min("balance").alias("day_low"), F.count_if(is_applied).alias("applied"))
            .withColumn("start", F.coalesce(F.sum("change").over(past_days), zero))
            .withColumn("start_low", F.least(zero, F.min(F.col("start") + F.col("day_low")).over(past_days)))
            .withColumn("start_nth", F.coalesce(F.sum("applied").over(past_days), zero))
            .select(*owner, "day", "start", "start_low", "start_nth"))
    balance, nth = F.col("start") + F.col("balance"), F.col("start_nth") + F.col("nth")
    low = F.least("start_low", F.col("start") + F.col("low"))  # before this event
    # Approvals so far are applications less the balance; those that found none are -low.
    return (events.join(days, [*owner, "day"])
            .select(*owner, "event_ts", "event_type", "amount",
                    F.when(is_applied, nth).when(balance >= low, nth - balance + low).alias("place")))


def application_approval_pairs(products: DataFrame) -> DataFrame:
    """One row per application with the approval that answered it, if any, and one per
    approval that found no application. Events that differ in nothing but their arrival are
    one event."""
    events = numbered_lending_events(products)

    def of(kind: str) -> DataFrame:
        return events.where(F.col("event_type") == kind).select(
            "customer_id", "product_family", "place", F.col("event_ts").alias(f"{kind}_ts"), F.col("amount").alias(f"{kind}_amount"))

    pairs = of(APPLIED).join(of(APPROVED), ["customer_id", "product_family", "place"], "full")
    waited = F.unix_micros("approved_ts") - F.unix_micros("applied_ts")
    return pairs.select("customer_id", "product_family", "applied_ts", "applied_amount", "approved_ts", "approved_amount",
                        F.floor(waited / (SECONDS_PER_DAY * 1_000_000)).alias("days_to_approval"))
