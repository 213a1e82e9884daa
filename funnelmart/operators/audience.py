"""Repeatable weighted audience splits and the funnel compared across them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.hashing import weighted_group
from funnelmart.functions.rates import ratio
from funnelmart.operators.facts import FUNNEL_CTE_SQL

# The spring test: half of the customers stay in control, the rest split evenly.
SPRING_GROUPS: tuple[tuple[str, float], ...] = (
    ("control", 0.5), ("variant_a", 0.25), ("variant_b", 0.25),
)
SPRING_SEED = "spring26"


def assign_weighted(customers: DataFrame, groups: Sequence[tuple[str, float]] = SPRING_GROUPS,
                    seed: str = SPRING_SEED) -> DataFrame:
    """One row per distinct customer with its split group. The group is a hash of
    the customer id alone, so it never depends on row order or partitioning."""
    ids = customers.select("customer_id").distinct()
    return ids.select("customer_id", weighted_group("customer_id", groups, seed).alias("split_group"))


def split_group_funnel(funnel: DataFrame, groups: Sequence[tuple[str, float]] = SPRING_GROUPS,
                       seed: str = SPRING_SEED) -> DataFrame:
    """Customers, leads, accounts and lead-to-account rate per split group.

    The group is computed from each funnel row's customer id in place, so no
    join to an assignment table is needed."""
    has_lead = F.col("lead_ts").isNotNull()
    has_account = F.col("account_opened_ts").isNotNull()
    counts = funnel.groupBy(weighted_group("customer_id", groups, seed).alias("split_group")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(has_lead).alias("leads"),
        F.count_if(has_account).alias("accounts_opened"),
        F.count_if(has_lead & has_account).alias("lead_accounts"),
    )
    return counts.select("split_group", "customers", "leads", "accounts_opened",
                         ratio("lead_accounts", "leads").alias("lead_to_account_rate"))


_GROUP_SQL = """CASE
  WHEN CAST(('0x' || substr(md5('spring26:' || customer_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.5 THEN 'control'
  WHEN CAST(('0x' || substr(md5('spring26:' || customer_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.75 THEN 'variant_a'
  ELSE 'variant_b' END"""

ASSIGN_WEIGHTED_SQL = f"""
SELECT customer_id, {_GROUP_SQL} AS split_group FROM (SELECT DISTINCT customer_id FROM bank_customers)
"""

SPLIT_GROUP_FUNNEL_SQL = f"""
WITH {FUNNEL_CTE_SQL}
SELECT split_group, count(*) AS customers, count(lead_date_id) AS leads,
       count(account_opened_date_id) AS accounts_opened,
       (count(*) FILTER (WHERE lead_date_id IS NOT NULL AND account_opened_date_id IS NOT NULL))::DOUBLE
         / nullif(count(lead_date_id), 0) AS lead_to_account_rate
FROM (SELECT *, {_GROUP_SQL} AS split_group FROM funnel) GROUP BY split_group
"""
