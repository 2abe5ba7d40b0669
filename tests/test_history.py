"""Restated figures, changed fact rows, month-end stocks and page paths on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shuffles import shuffles
from tables import d, frame, inputs, ts

from funnelkit.__main__ import controls
from funnelkit.operators.backlog import open_deals_month_end
from funnelkit.operators.changes import fact_changes
from funnelkit.operators.facts import counted_by, funnel_facts, traffic_groups, traffic_groups_then_and_now
from funnelkit.operators.journey import contact_journey
from funnelkit.operators.pages import page_flow
from funnelkit.operators.reconciliation import fact_reconciliation
from funnelkit.operators.restatement import funnel_restatement, instant, known_before

AT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def deal(deal_id, modified, stage, **more):
    return dict(deal_id=deal_id, contact_id=1, modified_at=ts(modified), create_date=d("2024-01-02"), contact_create_date=d("2024-01-01"),
                pipeline_stage=stage, acquisition_channel="Marketing", product="Acme Team", monthly_amount=Decimal("10.00"), **more)


@pytest.fixture(scope="module")
def tables(spark):
    """One contact with two tours, two tasks and two deals, one of them won after the report."""
    return inputs(
        spark,
        geo=[dict(location_id="a", unit="U", city="Dallas", country="US", region="Americas")],
        spend=[dict(campaign_date=d("2024-01-05"), market="dallas ads", product="Team", team=Decimal("7.50"))],
        web_visits=[dict(visitor_id=v, visit_date=d("2024-02-01"), city=c, product=p, loaded_at=ts(at)) for v, c, p, at in (
            ("x", "Dallas", "Team", "2024-02-02"), ("x", "Dallas", "Team", "2024-03-02"), ("y", "Dallas", "Team", "2024-03-02"),
            ("y", "Nowhere", "Team", "2024-02-02"), ("y", "Dallas", "team", "2024-02-02"))],
        contacts=[dict(contact_id=1, create_date=d("2024-01-01"), acquisition_channel="Marketing", location_id="a", synced_at=ts("2024-01-02"))],
        deals=[deal(1, "2024-01-15", "Proposal"), deal(1, "2024-01-15", "Proposal"), deal(1, "2024-03-10", "Closed Won", close_date=d("2024-02-20")),
               deal(2, "2024-01-20", None)],
        engagements=[dict(engagement_id=e, engagement_type="MEETING", created_at=ts(f"2024-01-1{e}"), synced_at=ts("2024-01-20")) for e in (1, 2)],
        meetings=[dict(engagement_id=e, title="Excited for your tour!", start_time=ts(f"2024-02-0{e}")) for e in (1, 2)],
        engagement_contacts=[dict(engagement_id=e, contact_id=1) for e in (1, 2)],
        sales_summary=[dict(contact_id=1, first_task_date=d(day)) for day in ("2024-01-09", "2024-01-04", "2024-01-04")],
    )


def test_only_what_became_known_later_is_restated(tables):
    rows = {(str(r.month), r.measure): (r.reported, r.current, r.change) for r in funnel_restatement(tables, AT).collect()}
    moved = {k: tuple(map(float, v)) for k, v in rows.items() if v[2]}
    assert moved == {("2024-02-01", "web_traffic"): (1, 2, 1), ("2024-02-01", "won"): (0, 1, 1), ("2024-02-01", "deal_revenue"): (0, 120, 120)}
    later = funnel_restatement(tables, AT + dt.timedelta(days=60)).collect()
    assert later and not any(r.change for r in later)


def test_changes_turn_the_old_fact_into_the_new_one(tables):
    old, new = funnel_facts(known_before(tables, AT)), funnel_facts(tables)
    count = lambda df: Counter(tuple(r) for r in df.collect())
    changes = fact_changes(old, new).collect()
    fact = count(old)
    for r in changes:
        fact[tuple(r)[:-2]] += r.copies if r.change == "added" else -r.copies
    assert +fact == count(new)
    turned = {"added": "removed", "removed": "added"}
    assert count(fact_changes(new, old)) == Counter((*tuple(r)[:-2], turned[r.change], r.copies) for r in changes)
    assert fact_changes(new, new).collect() == []


def test_traffic_then_and_now_comes_from_moving_visits_once(spark, tables):
    """Some first visits, also of the null visitor and of a very busy one, became known late."""
    visits = [dict(visitor_id=v, visit_date=d(f"2024-02-{day:02}"), city=c, product="Team", loaded_at=ts("2024-03-02" if late else "2024-02-28"))
              for k in range(2000) for v in (f"v{k}" if k % 4 else "busy" if k % 8 else None,)
              for day, c, late in ((k % 9 + 1, "Dallas", k % 3 == 0), (k % 9 + 1, "Dallas", False), (k % 7 + 11, "Dallas", k % 5 == 0), (1, "Nowhere", True))[k % 3 % 2:]]
    whole = tables.replace(web_visits=frame(spark, "web_visits", visits))
    both = traffic_groups_then_and_now(whole.web_visits, whole.geo, F.col("loaded_at") < instant(AT))
    apart = [traffic_groups(i.web_visits, i.geo) for i in (known_before(whole, AT), whole)]
    for count, groups in zip(("known_visits", "visits"), apart):
        got = counted_by(both, count).select(groups.columns)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, groups.collect()))
    moved = lambda df: sum(rows for rows, _ in shuffles(df))
    assert moved(both) < 0.7 * sum(map(moved, apart))


def test_more_hits_are_ordered_by_more_tasks(spark):
    hits = frame(spark, "hits", [dict(visit_id=v, hit_number=n, page_path=f"/{n % 3}") for v in range(100) for n in range(10)])
    sessions = frame(spark, "sessions", [dict(visit_id=v) for v in range(100)])
    whole, dealt = page_flow(sessions, hits), page_flow(sessions, hits, task_hits=50)
    found = shuffles(dealt)
    assert (1000, 21) in found, found
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, whole.collect()))


def test_raw_totals_explain_the_fact(tables):
    rows = {r.measure: r for r in fact_reconciliation(tables, funnel_facts(tables)).collect()}
    assert len(rows) == 8 and all(r.source - r.unplaced - r.uncredited + r.duplicated == r.fact for r in rows.values())
    traffic = rows["web_traffic"]
    assert (traffic.source, traffic.unplaced, traffic.uncredited, traffic.fact) == (4, 1, 1, 2)


def test_journey_counts_nothing_twice(tables):
    row = contact_journey(tables).collect()
    assert [tuple(r) for r in row] == [(1, d("2024-01-01"), d("2024-01-04"), 2, d("2024-02-01"), 2, d("2024-01-02"), 1, d("2024-02-20"),
                                        Decimal("120.00"), "won")]


def test_open_deals_stay_until_closed(tables):
    rows = {(str(r.month), r.pipeline_stage): (r.deals, r.contract_value) for r in open_deals_month_end(tables.deals).collect()}
    value = Decimal("120.00")
    assert rows == {("2024-01-01", "Proposal"): (1, value), ("2024-02-01", "Proposal"): (1, value),
                    ("2024-01-01", None): (1, value), ("2024-02-01", None): (1, value), ("2024-03-01", None): (1, value)}


@pytest.mark.parametrize("block", [1, 3, 10_000])
def test_steps_between_pages_do_not_depend_on_blocks(spark, block):
    pages = ["/a?x=1", "/b", None, "/a", "/a", "/b", "/c"]
    hits = [dict(visit_id=1, hit_number=3 * k + 1, page_path=p) for k, p in enumerate(pages)]
    hits += [hits[2], dict(visit_id=2, hit_number=9, page_path="/a"), dict(visit_id=3, hit_number=1, page_path="/lost")]
    sessions = frame(spark, "sessions", [dict(visit_id=v, visit_start_time=ts("2024-01-01")) for v in (1, 2, 4)])
    rows = {(r.from_page, r.to_page): (r.steps, r.visits) for r in page_flow(sessions, frame(spark, "hits", hits), block).collect()}
    assert rows == {("(entry)", "/a"): (2, 2), ("/a", "/b"): (2, 1), ("/b", "(not set)"): (1, 1), ("(not set)", "/a"): (1, 1),
                    ("/a", "/a"): (1, 1), ("/b", "/c"): (1, 1), ("/c", "(exit)"): (1, 1), ("/a", "(exit)"): (1, 1)}


def test_controls_of_the_command_line():
    import argparse

    from funnelkit.__main__ import add_controls

    parser = argparse.ArgumentParser()
    add_controls(parser)
    assert controls(parser.parse_args([])) is None
    params = controls(parser.parse_args("--as-of 2024-02-29 --product Team --product Share --grain week --to-date".split()))
    assert (params.start, params.end, params.products, params.cities) == (d("2023-02-28"), d("2024-02-28"), ("Team", "Share"), ())
    assert (params.axis, params.grain, params.to_date, params.tours) == ("cohort", "week", True, "scheduled")
