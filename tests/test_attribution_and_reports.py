"""Application queues, attribution by absence, past reports, card propensity and checked
publishing, against plain versions in Python and SQL."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from conftest import data_dir
from fixtures import customers_df, marketing_df, products_df, raw_tables
from pyspark.sql import functions as F

from funnelmart import jobs
from funnelmart.operators import approvals, attribution, facts, propensity
from funnelmart.plans import mart, publishing
from funnelmart.schemas import STAGE_VOLUMES


def _queue(events: list[tuple]) -> Counter:
    """Pairs found by walking through each customer's queue."""
    out: Counter = Counter()
    waiting: dict = defaultdict(deque)
    for customer, family, ts, kind, amount in sorted(set(events), key=lambda e: (e[2], e[3], e[4] is not None, e[4] or 0)):
        queue = waiting[customer, family]
        if kind == "applied":
            queue.append((ts, amount))
        else:
            applied = queue.popleft() if queue else (None, None)
            out[customer, family, *applied, ts, amount, (ts - applied[0]).days if applied[0] else None] += 1
    for (customer, family), queue in waiting.items():
        out.update((customer, family, *a, None, None, None) for a in queue)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approvals_answer_applications_in_order(spark, duck_sf001, duck_odd, scale):
    con = duck_sf001 if scale == "sf0.01" else duck_odd
    events = con.execute("""SELECT customer_id, product_family, event_ts, event_type, amount FROM product_lifecycle
                            WHERE product_family IN ('loan', 'mortgage') AND event_type IN ('applied', 'approved')""").fetchall()
    expected = _queue([(c, f, t.astimezone(dt.timezone.utc).replace(tzinfo=None), k, a) for c, f, t, k, a in events])
    got = Counter(tuple(r) for r in jobs.application_approval_pairs(spark, data_dir(scale)).collect())
    assert got == expected


def test_queues_over_many_days_and_ties(spark):
    rng = np.random.default_rng(2)
    rows = [(f"2026-01-{rng.integers(1, 6):02d} {rng.integers(0, 4):02d}:00:00", f"C{rng.integers(3)}", "loan",
             ("applied", "approved")[rng.integers(2)], [None, "1", "2"][rng.integers(3)]) for _ in range(200)]
    products = products_df(spark, rows)
    events = [(r.customer_id, r.product_family, r.event_ts, r.event_type, r.amount) for r in products.collect()]
    assert Counter(tuple(r) for r in approvals.application_approval_pairs(products).collect()) == _queue(events)


def _without(steps: list[tuple], gone: str | None) -> float:
    """Chance of an account when every step into ``gone`` leads nowhere."""
    names = sorted({c for _, a, b, _ in steps for c in (a, b) if c})
    total = Counter()
    for kind, a, _, n in steps:
        total[a if kind != "start" else "start"] += n
    rows = ["start", *names]
    system, right = np.eye(len(rows)), np.zeros(len(rows))
    for kind, a, b, n in steps:
        at = rows.index(a if kind != "start" else "start")
        share = n / total[rows[at]]
        if kind == "account":
            right[at] += share
        elif kind != "none" and b != gone:
            system[at, rows.index(b)] -= share
    return np.linalg.solve(system, right)[0]


def test_removal_effects_equal_walks_without_the_campaign(spark, duck_sf001):
    paths = duck_sf001.execute("""
        WITH accounts AS (SELECT customer_id, min(event_ts) AS opened FROM product_lifecycle WHERE product_family = 'account' AND event_type = 'opened'
                          AND customer_id IN (SELECT customer_id FROM bank_customers) GROUP BY 1)
        SELECT list(campaign_id ORDER BY event_ts, campaign_id), any_value(opened) IS NOT NULL FROM marketing_touches LEFT JOIN accounts USING (customer_id)
        WHERE event_type IN ('impression', 'click', 'lead') AND (opened IS NULL OR event_ts <= opened) GROUP BY customer_id""").fetchall()
    counts: Counter = Counter()
    for path, won in paths:
        counts["start", None, path[0]] += 1
        counts.update(("step", a, b) for a, b in zip(path[:-1], path[1:], strict=True))
        counts["account" if won else "none", path[-1], None] += 1
    steps = [(*k, n) for k, n in counts.items()]
    whole = _without(steps, None)
    expected = {c: 1 - _without(steps, c) / whole for c in {p for path, _ in paths for p in path}}
    got = jobs.markov_attribution(spark, data_dir("sf0.01")).collect()
    assert {r.campaign_id: r.removal_effect for r in got} == pytest.approx(expected)
    assert sum(r.accounts for r in got) == pytest.approx(sum(won for _, won in paths))


def test_no_account_means_no_removal_effect(spark):
    found = attribution.markov_attribution(customers_df(spark), marketing_df(spark), products_df(spark).where("false")).collect()
    assert {(r.removal_effect, r.accounts) for r in found} == {(None, 0.0)}


def _rows_dealt_by_customer_alone(node) -> list[int]:
    """Rows of each shuffle that brings all rows of a customer into one task."""
    children = node.children()
    below = [n for k in range(children.size()) for n in _rows_dealt_by_customer_alone(children.apply(k))]
    if re.match(r"Exchange hashpartitioning\(customer_id#\d+, \d+\)", node.simpleString(100)):
        below.append(node.metrics().apply("shuffleRecordsWritten").value())
    return below


def test_paths_of_a_profile_shared_by_many_interactions(spark):
    """Made-up touches: SHARED has thousands, and CUST00001 has some after its account as well."""
    rng = np.random.default_rng(4)
    touches = [(f"2026-01-{rng.integers(1, 25):02d} {rng.integers(24):02d}:{rng.integers(60):02d}:00", who, f"CMP{rng.integers(4)}", "google", "web", "mobile", "click", None)
               for who, n in (("SHARED", 4000), ("CUST00001", 200), ("CUST00002", 3)) for _ in range(n)]
    opened = {"CUST00001": "2026-01-09 12:00:00"}
    paths = defaultdict(list)
    for ts, who, campaign, *_ in sorted(set(touches)):
        if ts <= opened.get(who, ts):
            paths[who].append(campaign)
    expected: Counter = Counter()
    for who, path in paths.items():
        expected["start", None, path[0]] += 1
        expected["account" if who in opened else "none", path[-1], None] += 1
        expected.update(("step", a, b) for a, b in zip(path[:-1], path[1:], strict=True) if a != b)

    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        steps = attribution.campaign_steps(customers_df(spark), marketing_df(spark, touches + touches[:50]),
                                           products_df(spark, [(ts, who, "account", "opened", None) for who, ts in opened.items()]))
        got = {(r.kind, r.from_campaign, r.to_campaign): r.n for r in steps.collect()}
        together = _rows_dealt_by_customer_alone(steps._jdf.queryExecution().executedPlan())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == expected
    assert together and max(together) < 100


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_know_only_what_had_arrived(spark, scale):
    from conftest import duck_over
    con = duck_over(data_dir(scale))
    first, last = con.execute("""SELECT min(loaded_at), max(loaded_at) FROM (SELECT loaded_at FROM marketing_touches
                                 UNION ALL SELECT loaded_at FROM product_lifecycle)""").fetchone()
    expected: Counter = Counter()
    day = first.astimezone(dt.timezone.utc).date().replace(day=1)
    while day <= last.astimezone(dt.timezone.utc).date():
        day = (day + dt.timedelta(days=32)).replace(day=1)
        sql = facts.FUNNEL_KPIS_DAILY_SQL
        for t in ("marketing_touches", "product_lifecycle"):
            sql = sql.replace(f"FROM {t}", f"FROM (SELECT * FROM {t} WHERE loaded_at < TIMESTAMPTZ '{day} 00:00:00+00')")
        sums = ", ".join(f"sum({v})::BIGINT" for v in ("leads", *STAGE_VOLUMES))
        expected.update((day, *r) for r in con.execute(f"SELECT date_trunc('month', strptime(date_id, '%Y%m%d'))::DATE, {sums} FROM ({sql}) GROUP BY 1").fetchall())
    got = Counter(tuple(r) for r in jobs.kpis_as_reported(spark, data_dir(scale)).collect())
    assert got == expected


def test_propensity_is_calibrated_and_blind_to_the_own_card(spark):
    folder = data_dir("sf0.01")
    scored = jobs.card_propensity(spark, folder).cache()
    records = jobs.dim_customer(spark, folder)
    assert scored.count() == scored.select("customer_id").distinct().count()
    for trait in ("age_band", "residency", "segment"):
        groups = (scored.join(records.select("customer_id", trait).distinct(), "customer_id").groupBy(trait)
                  .agg(F.count("*").alias("n"), F.avg("score").alias("score"), F.avg(F.col("has_card").cast("int")).alias("share")).where("n >= 1000"))
        assert all(abs(r.score - r.share) < 0.05 for r in groups.collect())
    assert scored.where("score NOT BETWEEN 0 AND 1 OR score IS NULL").isEmpty()
    raw = jobs._raw(spark, folder)
    someone = scored.where("has_card").orderBy("customer_id").first()
    opened = raw.products.where("product_family = 'account' AND event_type = 'opened'").groupBy("customer_id").agg(F.min("event_ts").alias("opened_ts"))
    later_cards = (F.col("customer_id") == someone.customer_id) & (F.col("product_family") == "card") & (F.col("event_ts") > F.col("opened_ts"))
    without = raw.products.join(opened, "customer_id", "left").where(~F.coalesce(later_cards, F.lit(False))).drop("opened_ts")
    again = propensity.card_propensity(raw.customers, raw.marketing, without).where(F.col("customer_id") == someone.customer_id).first()
    assert again.score == pytest.approx(someone.score, abs=1e-9)


def test_only_a_mart_that_passes_is_published(spark, tmp_dir, monkeypatch):
    raw = raw_tables(spark)
    published = publishing.publish_mart(spark, raw, tmp_dir)
    held = {(r.customer_id, r.failed_check) for r in published[publishing.HELD_BACK].collect()}
    assert held == {("CUST00005", "approvals_without_application"), ("CUST00005", "cards_without_account"), ("CUST00002", "stage_order_violations")}
    assert {r.customer_id for r in published["fact_funnel_customer"].collect()} == {"CUST00001", "CUST00003", "CUST00004"}
    assert published["dim_customer"].count() == 5

    real = mart.build_mart

    def damaged(*args, **kwargs):
        tables = real(*args, **kwargs)
        return tables | {"funnel_kpis_daily": tables["funnel_kpis_daily"].withColumn("cards_opened", F.lit(99).cast("long"))}

    monkeypatch.setattr(mart, "build_mart", damaged)
    with pytest.raises(publishing.FailedChecksError, match="rates_above_one"):
        publishing.publish_mart(spark, raw, tmp_dir)
    assert publishing.open_published(spark, tmp_dir)["funnel_kpis_daily"].where("cards_opened = 99").isEmpty()
    monkeypatch.undo()
    # The missing account and application arrive: the customer is published.
    more = products_df(spark, [("2026-01-02 08:00:00", "CUST00005", "account", "opened", None), ("2026-01-05 09:00:00", "CUST00005", "loan", "applied", "5000")])
    walk_in = raw.marketing.where("customer_id <> 'CUST00005'")
    later = publishing.publish_mart(spark, type(raw)(raw.customers, walk_in, raw.products.unionByName(more)), tmp_dir)
    assert "CUST00005" not in {r.customer_id for r in later[publishing.HELD_BACK].collect()}
