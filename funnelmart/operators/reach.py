"""Approximate reach: distinct people touched, estimated with HyperLogLog
sketches (Apache DataSketches, built into Spark).

An exact distinct count per group would shuffle every (group, person) pair; a
sketch is one fixed-size binary value per group that partial aggregation
builds on each task and the final step merges, so the shuffle carries one
sketch per group and task however many people there are. With ``LG_K = 14``
(16384 registers) the relative standard error is about 0.8 %, and small
groups are counted almost exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.dates import date_key, utc_date
from funnelmart.schemas import IMPRESSION

LG_K = 14


def reach_estimate(people: str, lg_k: int = LG_K):
    """Estimated number of distinct values of ``people`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(people, lg_k)).cast("double")


def approx_reach_by_campaign(marketing: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct people reached by each campaign's impressions."""
    impressions = marketing.where(F.col("event_type") == IMPRESSION)
    return impressions.groupBy("campaign_id").agg(reach_estimate("customer_id", lg_k).alias("reach"))


def approx_daily_reach(marketing: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct people with any marketing row per UTC day."""
    daily = marketing.groupBy(utc_date("event_ts").alias("event_date")).agg(
        reach_estimate("customer_id", lg_k).alias("reach"))
    return daily.select(date_key("event_date").alias("date_id"), "reach")
