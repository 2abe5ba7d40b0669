"""Stored summaries against exact answers from the raw rows, and their refresh."""

from __future__ import annotations

import tempfile

from conftest import data_root, duck_for
from tables import d, frame, ts

from funnelkit.operators import summaries
from funnelkit.plans.summaries import refresh_visitor_summaries, response_quantiles_any_period, visitors_any_period

EXACT_VISITORS = """
WITH v AS (SELECT * FROM web_visits WHERE product IN ('Team', 'Share')),
ends AS (SELECT DISTINCT CAST(date_trunc('week', visit_date) AS DATE) + 6 AS last_date, city FROM v)
SELECT e.last_date - 27 AS first_date, e.last_date, e.city, count(DISTINCT v.visitor_id) AS visitors
FROM ends e JOIN v ON v.city IS NOT DISTINCT FROM e.city AND v.visit_date BETWEEN e.last_date - 27 AND e.last_date
GROUP BY ALL
"""

HOURS = """
WITH s AS (SELECT *, CAST(date_trunc('month', first_task_date) AS DATE) AS month FROM sales_summary
           WHERE product IS NOT NULL AND city IS NOT NULL AND time_to_first_completed_task IS NOT NULL),
ends AS (SELECT DISTINCT month, review FROM s)
SELECT e.month, e.review, list_sort(list(s.time_to_first_completed_task)) AS hours
FROM ends e JOIN s ON s.review IS NOT DISTINCT FROM e.review AND s.month BETWEEN e.month - INTERVAL 11 MONTH AND e.month
GROUP BY ALL
"""


def test_visitors_are_within_five_percent(spark):
    for root in (data_root("sf0.01"), data_root("odd")):
        exact = {(first, last, city): n for first, last, city, n in duck_for(root).execute(EXACT_VISITORS).fetchall()}
        found = {(r.first_date, r.last_date, r.city): r.visitors for r in visitors_any_period(spark, root).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_quartiles_are_values_near_their_rank(spark):
    for root in (data_root("sf0.1"), data_root("odd")):
        exact = {(month, review): hours for month, review, hours in duck_for(root).execute(HOURS).fetchall()}
        found = response_quantiles_any_period(spark, root).collect()
        assert {(r.last_month, r.review) for r in found} == exact.keys()
        for r in found:
            hours = exact[r.last_month, r.review]
            assert r.n == len(hours) and r.q1 <= r.median <= r.q3
            for p, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
                ranks = [i for i, h in enumerate(hours) if h == value]
                assert min(abs(i - p * (r.n - 1)) for i in ranks) <= max(1, 0.01 * r.n)


def _visit(visitor, day, loaded, city="Dallas", product="Team"):
    return {"visitor_id": visitor, "visit_date": d(day), "city": city, "product": product, "loaded_at": ts(loaded)}


def test_refresh_adds_new_visits_and_notices_corrected_ones(spark, scratch_dir):
    base = tempfile.mkdtemp(dir=scratch_dir)
    count = lambda daily: {
        (r.visit_date, r.city): r.n
        for r in daily.selectExpr("visit_date", "city", "hll_sketch_estimate(visitors) AS n").collect()
    }
    first = [_visit("a", "2024-01-05", "2024-01-06"), _visit("b", "2024-01-05", "2024-01-06"), _visit(None, "2024-02-05", "2024-02-06")]
    got = count(refresh_visitor_summaries(spark, frame(spark, "web_visits", first), base))
    assert got == {(d("2024-01-05"), "Dallas"): 2, (d("2024-02-05"), "Dallas"): 0}
    # Somebody seen before, a late visit to an old day and a new month; the other month is carried over.
    more = [*first, _visit("a", "2024-01-05", "2024-03-02"), _visit("c", "2024-01-05", "2024-03-02"), _visit("d", "2024-03-01", "2024-03-02")]
    for _ in range(2):
        got = count(refresh_visitor_summaries(spark, frame(spark, "web_visits", more), base))
        assert got == {(d("2024-01-05"), "Dallas"): 3, (d("2024-02-05"), "Dallas"): 0, (d("2024-03-01"), "Dallas"): 1}
    got = count(refresh_visitor_summaries(spark, frame(spark, "web_visits", more[1:]), base))
    assert got[d("2024-01-05"), "Dallas"] == 3 and len(got) == 3
    got = count(refresh_visitor_summaries(spark, frame(spark, "web_visits", more[:1]), base))
    assert got == {(d("2024-01-05"), "Dallas"): 1}


def test_any_dates_cities_and_products(spark):
    visits = [_visit("a", "2024-01-05", "2024-01-06"), _visit("a", "2024-01-09", "2024-01-10", product="Share"),
              _visit("b", "2024-01-09", "2024-01-10"), _visit("c", "2024-01-09", "2024-01-10", city=None)]
    daily = summaries.visitor_summaries(frame(spark, "web_visits", visits))
    periods = spark.createDataFrame([(d("2024-01-01"), d("2024-01-31")), (d("2024-01-09"), d("2024-01-09"))], "first_date date, last_date date")
    ask = lambda **chosen: sorted(((str(r.first_date), r.city, r.visitors) for r in summaries.visitors_between(daily, periods, **chosen).collect()), key=str)
    assert ask() == [("2024-01-01", "Dallas", 2.0), ("2024-01-01", None, 1.0), ("2024-01-09", "Dallas", 2.0), ("2024-01-09", None, 1.0)]
    assert ask(products=["Share"], cities=["Dallas"]) == [("2024-01-01", "Dallas", 1.0), ("2024-01-09", "Dallas", 1.0)]
