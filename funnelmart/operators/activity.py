"""Whether opened accounts are used: logins and card use after the opening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.dates import utc_date
from funnelmart.operators.facts import first_touch_base
from funnelmart.operators.journeys import opened_accounts

LOGIN, CARD_USE = "login", "card_use"


def digital_activity_by_campaign(customers: DataFrame, marketing: DataFrame, products: DataFrame, activity: DataFrame) -> DataFrame:
    """Accounts won by each campaign, how many were ever used, and on how many days.

    ``activity`` has customer_id, activity (``login`` or ``card_use``) and activity_ts. It is
    folded to a row for each customer and day before it meets the accounts: a day counts if
    its last activity came after the opening."""
    days = (activity.where(F.col("activity").isin(LOGIN, CARD_USE))
            .groupBy("customer_id", "activity", utc_date("activity_ts").alias("day")).agg(F.max("activity_ts").alias("last_ts")))
    accounts = opened_accounts(customers, products)
    used = (days.join(accounts, "customer_id").where(F.col("last_ts") >= F.col("opened_ts"))
            .groupBy("customer_id").agg(F.count_if(F.col("activity") == LOGIN).alias("logins"), F.count_if(F.col("activity") == CARD_USE).alias("card_uses")))
    won = first_touch_base(marketing).select("customer_id", F.col("first_campaign_id").alias("campaign_id"))
    return (accounts.join(used, "customer_id", "left").join(won, "customer_id", "left").groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("accounts_opened"), F.count("logins").alias("active_accounts"),
                 F.coalesce(F.sum("logins"), F.lit(0)).alias("login_days"), F.coalesce(F.sum("card_uses"), F.lit(0)).alias("card_use_days")))
