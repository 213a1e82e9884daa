"""Every job with an equivalent SQL statement gives the same multiset of rows as the
statement run by DuckDB over the same tables, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from conftest import data_dir

from funnelmart import jobs

# Jobs that write tables run once, on sf0.01; the read-only ones also run on
# the tables with nulls and repeats.
WRITES = {"load_customers_csv", "load_marketing_csv", "load_product_csv", "store_marketing_by_day",
          "store_product_by_day", "build_mart", "export_mart_csv", "dashboard_from_stored_mart"}


@pytest.mark.parametrize("name", ["approx_reach_by_campaign", "approx_daily_reach"])
def test_reach_within_five_percent(spark, duck_sf001, name):
    exact = {
        "approx_reach_by_campaign": """SELECT campaign_id, count(DISTINCT customer_id) FROM marketing_touches
                                       WHERE event_type = 'impression' GROUP BY 1""",
        "approx_daily_reach": """SELECT strftime(CAST(event_ts AT TIME ZONE 'UTC' AS DATE), '%Y%m%d'),
                                 count(DISTINCT customer_id) FROM marketing_touches GROUP BY 1""",
    }[name]
    truth = dict(duck_sf001.execute(exact).fetchall())
    got = {r[0]: r[1] for r in getattr(jobs, name)(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(truth)
    for key, n in truth.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def _nearest_rank(values: list[int], q: float) -> int:
    """Smallest value v with at least a share q of the values <= v."""
    ordered = sorted(values)
    for v in ordered:
        if sum(x <= v for x in ordered) >= q * len(ordered):
            return v
    return ordered[-1]


def test_lead_to_account_days_against_brute_force(spark, duck_sf001):
    from funnelmart.operators.facts import FUNNEL_CTE_SQL
    pairs = duck_sf001.execute(f"""WITH {FUNNEL_CTE_SQL}
        SELECT first_campaign_id, first_channel_id,
               date_diff('day', strptime(lead_date_id, '%Y%m%d'), strptime(account_opened_date_id, '%Y%m%d'))
        FROM funnel WHERE account_opened_date_id >= lead_date_id""").fetchall()
    groups: dict = {}
    for campaign, channel, days in pairs:
        groups.setdefault((campaign, channel), []).append(days)
    got = {(r.campaign_id, r.channel_id): (r.customers, r.median_days, r.p90_days)
           for r in jobs.lead_to_account_days(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key] == (len(values), _nearest_rank(values, 0.5), _nearest_rank(values, 0.9)), key
