"""Streaming jobs: results after all input has arrived, late rows, restarts and arrival order."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

from landing import write_batch
from tables import d, money, ts

from funnelkit.streaming import crm, visits


def _fresh(scratch_dir):
    return tempfile.mkdtemp(dir=scratch_dir)


def _visit_rows():
    # Made-up visit-days: a heavy visitor, a null visitor, repeats, and rows loaded weeks late.
    rows = []
    start = dt.date(2024, 1, 1)
    for day in range(60):
        vd = start + dt.timedelta(days=day)
        for v in ["crawler"] * 5 + [f"v{day % 7}", None, "V1"]:
            rows.append(dict(visitor_id=v, visit_date=vd, city="Dallas" if day % 2 else "London ",
                             is_paid=1, loaded_at=ts(f"{vd + dt.timedelta(days=1)}T03:00:00")))
        if day % 10 == 0:
            rows.append(dict(visitor_id="late", visit_date=vd, city=None, is_paid=0,
                             loaded_at=ts(f"{vd + dt.timedelta(days=45)}T03:00:00")))
    return sorted(rows, key=lambda r: r["loaded_at"])


def _expected_visitors(rows):
    people, counts = defaultdict(set), defaultdict(int)
    for r in rows:
        key = (r["visit_date"], r["city"])
        people[key].add(r["visitor_id"])
        counts[key] += 1
    return {k: (len(people[k]), counts[k]) for k in counts}


def test_daily_visitors_over_batches_and_restart(spark, scratch_dir):
    folder, base = _fresh(scratch_dir), _fresh(scratch_dir)
    rows = _visit_rows()
    half = len(rows) // 2
    for i in range(0, half, 100):
        write_batch(folder, "web_visits", i, rows[i:min(i + 100, half)])
    first = visits.daily_visitors(spark, folder, base, name=None)
    assert {(r.visit_date, r.city): (r.visitors, r.rows) for r in first.collect()} == _expected_visitors(rows[:half])
    for i in range(half, len(rows), 100):
        write_batch(folder, "web_visits", i, rows[i:i + 100])
    final = visits.daily_visitors(spark, folder, base, name=None)
    assert {(r.visit_date, r.city): (r.visitors, r.rows) for r in final.collect()} == _expected_visitors(rows)
    again = visits.daily_visitors(spark, folder, base, name=None)
    assert {(r.visit_date, r.city): (r.visitors, r.rows) for r in again.collect()} == _expected_visitors(rows)


def test_late_arrival_monitor(spark, scratch_dir):
    folder, base = _fresh(scratch_dir), _fresh(scratch_dir)
    rows = _visit_rows()
    for i in range(0, len(rows), 150):
        write_batch(folder, "web_visits", i, rows[i:i + 150])
    got = {r.load_date: r for r in visits.late_arrivals(spark, folder, base, name=None).collect()}
    expected = defaultdict(lambda: [0, 0, None])
    for r in rows:
        load = r["loaded_at"].astimezone(dt.timezone.utc).date()
        e = expected[load]
        e[0] += 1
        e[1] += int(r["loaded_at"] >= dt.datetime.combine(r["visit_date"] + dt.timedelta(days=2), dt.time(), dt.timezone.utc))
        lag = (load - r["visit_date"]).days
        e[2] = lag if e[2] is None else max(e[2], lag)
    assert {k: [v.rows, v.late_rows, v.max_lag_days] for k, v in got.items()} == {k: v for k, v in expected.items()}


def test_lead_counts_count_each_contact_once(spark, scratch_dir):
    folder, base = _fresh(scratch_dir), _fresh(scratch_dir)
    contact = dict(contact_id=1, create_date=d("2024-01-05"), acquisition_channel="Marketing", digital_channel="Paid",
                   synced_at=ts("2024-01-05T00:00:00"))
    write_batch(folder, "contacts", 0, [contact, dict(contact, contact_id=2, digital_channel=None)])
    write_batch(folder, "contacts", 1, [dict(contact, synced_at=ts("2024-01-06T00:00:00")),
                                        dict(contact, contact_id=3, acquisition_channel="marketing")])
    got = [tuple(r) for r in crm.lead_counts_stream(spark, folder, base, name=None).collect()]
    assert got == [(d("2024-01-05"), 2, 1)]


def _deal(version_day: int, stage: str, amount):
    return dict(deal_id=7, contact_id=1, modified_at=ts(f"2024-02-{version_day:02d}T00:00:00"),
                create_date=d("2024-01-01"), pipeline_stage=stage, monthly_amount=money(amount))


def test_deal_state_newest_wins_whatever_the_order(spark, scratch_dir):
    versions = [_deal(1, "Qualification", 100), _deal(3, "Closed Won", 300), _deal(2, "Proposal", None),
                _deal(3, "Closed Won", 300)]
    outcomes = set()
    for seed in range(3):
        order = versions[:]
        random.Random(seed).shuffle(order)
        folder, base = _fresh(scratch_dir), _fresh(scratch_dir)
        for i, v in enumerate(order):
            write_batch(folder, "deals", i, [v])
        rows = crm.deal_state_stream(spark, folder, base, name=None).collect()
        assert len(rows) == 1
        r = rows[0]
        outcomes.add((r.pipeline_stage, r.monthly_amount, r.versions))
    assert outcomes == {("Closed Won", money(300), 3)}
    assert os.path.isdir(base)


def test_tables_stored_as_folders_give_the_same_results(spark, scratch_dir):
    rows = _visit_rows()
    # Made-up stragglers: one visit loads 94 days late, and an old load day arrives after newer ones.
    rows.append(dict(rows[0], visitor_id="straggler", loaded_at=rows[0]["loaded_at"] + dt.timedelta(days=93)))
    rows.append(dict(rows[0], visitor_id="straggler"))
    folder, base = _fresh(scratch_dir), _fresh(scratch_dir)
    table = os.path.join(folder, "web_visits.parquet")
    load_days = {r["loaded_at"].astimezone(dt.timezone.utc).date() for r in rows}
    for i in (0, 1):
        write_batch(table, "web_visits", i, rows[i::2] if i == 0 else sorted(rows[i::2], key=lambda r: r["visitor_id"] or ""))
        got = visits.daily_visitors(spark, folder, f"{base}/d")
        late = visits.late_arrivals(spark, folder, f"{base}/l")
    assert {(r.visit_date, r.city): (r.visitors, r.rows) for r in got.collect()} == _expected_visitors(rows)
    assert {r.load_date for r in late.collect()} == load_days
    assert sum(r.rows for r in late.collect()) == len(rows)
