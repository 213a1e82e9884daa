"""How likely each account holder is to open a card.

A logistic regression over what was known when the account was opened. Customers are dealt
to groups by a hash of their id, and each group is scored by a model learned from the
others, so nobody's own outcome is part of their score."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.dates import utc_date
from funnelmart.operators.facts import lead_rows
from funnelmart.operators.journeys import opened_accounts
from funnelmart.session import new_work_dir
from funnelmart.sources import store

GROUPS = 3
PENALTY = 1e-4
RECORD_TRAITS = ("age_band", "residency", "segment")


def _trait(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}="), F.col(value) if isinstance(value, str) else value)


def account_traits(customers: DataFrame, marketing: DataFrame, products: DataFrame) -> DataFrame:
    """customer_id, has_card and the traits known at the opening of each account: the
    values of the customer's records, the month, the first lead so far, on how many days
    the customer was reached, and products asked for before. Repeated rows add nothing."""
    accounts = opened_accounts(customers, products)
    records = customers.groupBy("customer_id").agg(F.flatten(F.array(*[F.collect_set(_trait(c, c)) for c in RECORD_TRAITS])).alias("record"))
    known = accounts.select("customer_id", "opened_ts")
    days = (marketing.groupBy("customer_id", utc_date("event_ts").alias("day")).agg(F.min("event_ts").alias("first_ts"))
            .join(known, "customer_id").where(F.col("first_ts") <= F.col("opened_ts"))
            .groupBy("customer_id").agg(F.floor(F.log2(F.count(F.lit(1)))).cast("string").alias("reached")))
    lead = (lead_rows(marketing).groupBy("customer_id").agg(F.min(F.struct("event_ts", "campaign_id", "channel")).alias("lead")))
    first_lead = F.when(F.col("lead.event_ts") <= F.col("opened_ts"), F.array(_trait("campaign", "lead.campaign_id"), _trait("channel", "lead.channel")))
    bought = (products.join(known, "customer_id").groupBy("customer_id")
              .agg(F.max((F.col("product_family") == "card") & (F.col("event_type") == "opened")).alias("has_card"),
                   F.collect_set(F.when((F.col("event_ts") <= F.col("opened_ts")) & (F.col("product_family") != "account"),
                                        F.concat_ws(" ", "product_family", "event_type"))).alias("before")))
    none = F.array().cast("array<string>")
    return (accounts.join(records, "customer_id").join(bought, "customer_id").join(days, "customer_id", "left").join(lead, "customer_id", "left")
            .select("customer_id", "has_card", F.concat(
                "record", "before", F.array(_trait("month", F.date_format(utc_date("opened_ts"), "yyyy-MM")), _trait("reached", F.coalesce("reached", F.lit("never")))),
                F.coalesce(first_lead, none)).alias("traits")))


def card_propensity(customers: DataFrame, marketing: DataFrame, products: DataFrame, groups: int = GROUPS) -> DataFrame:
    """customer_id, has_card and score (0 to 1) of every account holder. Where there is
    nobody else to learn from, the score is 0.5."""
    spark = customers.sparkSession
    traits = account_traits(customers, marketing, products).withColumn("group", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int"))
    work = new_work_dir(spark, "account-traits")
    store.replace_table(traits, work)
    traits = store.stored(traits, work)
    sizes = {r.group: r["count"] for r in traits.groupBy("group").count().collect()}
    scored = []
    for group in range(groups):
        own = traits.where(F.col("group") == group)
        if sum(sizes.values()) == sizes.get(group, 0):
            scored.append(own.select("customer_id", "has_card", F.lit(0.5).alias("score")))
            continue
        others = traits.where(F.col("group") != group)
        words = CountVectorizer(inputCol="traits", outputCol="features", binary=True).fit(others)
        model = LogisticRegression(labelCol="label", regParam=PENALTY).fit(words.transform(others.withColumn("label", F.col("has_card").cast("double"))))
        scored.append(model.transform(words.transform(own)).select("customer_id", "has_card", F.get(vector_to_array("probability"), F.lit(1)).alias("score")))
    return reduce(DataFrame.union, scored)
