"""How web traffic is grouped: what is moved between tasks, and visitors with a large share of all visits."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from shuffles import shuffles
from tables import d, frame, inputs

from funnelkit.operators.facts import funnel_facts, traffic_groups
from funnelkit.operators.reconciliation import fact_reconciliation


def test_visits_are_moved_to_their_visitor_once(spark):
    geo = frame(spark, "geo", [dict(location_id="a", unit="U", city="Dallas", country="US", region="Americas")])
    days = [d("2024-01-01") + dt.timedelta(days=i) for i in range(4)]
    visits = frame(spark, "web_visits", [dict(visitor_id=f"v{i}", visit_date=day, city="Dallas") for i in range(1500) for day in days])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # these tables are small; first dates of many visitors are not
    try:
        found = shuffles(traffic_groups(visits, geo))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # All visits once, one row per visitor for the first dates, and the counted groups.
    assert 6000 < sum(rows for rows, _ in found) < 1.6 * 6000, found


def test_frequent_and_unknown_visitors_count_once_a_day(spark):
    geo = frame(spark, "geo", [dict(location_id=c, unit="U", city="London", country=c, region=r) for c, r in (("UK", "EMEA"), ("CA", "Americas"), ("US", "Americas"))])
    visits = [(v, day, "London") for v in ("crawler", None) for day in ("2024-01-02", "2024-01-03") for _ in range(1000)]
    visits += [("crawler", "2024-01-01", "Nowhere"), ("x", "2024-01-03", "London"), ("x", "2024-01-03", "London"), ("y", "2023-12-31", None), ("y", "2024-01-02", "London")]
    visits += [(f"other {i}", "2024-02-01", "Nowhere") for i in range(3000)]
    groups = traffic_groups(frame(spark, "web_visits", [dict(visitor_id=v, visit_date=d(day), city=c) for v, day, c in visits]), geo)
    found = Counter((str(r.visit_date), str(r.cohort_date), r.region, r.visits) for r in groups.collect())
    want = [("2024-01-02", "2024-01-01", 1), ("2024-01-03", "2024-01-01", 1), ("2024-01-02", "2024-01-02", 1),
            ("2024-01-03", "2024-01-02", 1), ("2024-01-03", "2024-01-03", 1), ("2024-01-02", "2023-12-31", 1)]
    assert found == Counter((day, first, region, n) for day, first, n in want for region in ("EMEA", "Americas"))


def test_reconciliation_shares_the_visits_that_the_fact_moves(spark):
    days = [d("2024-01-01") + dt.timedelta(days=i) for i in range(4)]
    visits = [dict(visitor_id=f"v{i}", visit_date=day, city="Dallas" if i % 5 else "Nowhere") for i in range(1500) for day in days]
    tables = inputs(spark, geo=[dict(location_id="a", unit="U", city="Dallas", country="US", region="Americas")], web_visits=visits)
    result = fact_reconciliation(tables, funnel_facts(tables))
    found = shuffles(result)
    # All visits once, and one row per visitor for the first dates.
    assert 6000 < sum(rows for rows, _ in found) < 1.6 * 6000, found
    traffic = {r.measure: r for r in result.collect()}["web_traffic"]
    assert (traffic.source, traffic.unplaced, traffic.uncredited, traffic.fact) == (6000, 1200, 0, 4800)
