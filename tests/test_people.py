"""Merged contacts, shared credit, cohort growth and silent feeds on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from tables import d, frame, ts

from funnelkit.operators.credit import engagement_credit
from funnelkit.operators.gaps import source_gaps
from funnelkit.operators.outlook import cohort_outlook
from funnelkit.operators.people import merge_contacts, move_rows, people, person_counts


def won(deal_id, contact_id, created, closed, amount=100):
    return dict(deal_id=deal_id, contact_id=contact_id, modified_at=ts("2024-05-01"), create_date=d("2024-01-01"),
                contact_create_date=created and d(created), close_date=closed and d(closed), pipeline_stage="Closed Won",
                acquisition_channel="Marketing", monthly_amount=Decimal(amount), lease_term=1)


def test_a_deal_shares_its_win_among_earlier_engagements(spark):
    deals = frame(spark, "deals", [won(1, 1, None, "2024-03-10"), won(2, 1, None, "2024-03-10", 0), won(3, 1, None, None), won(4, 9, None, "2024-03-01"),
                                   won(5, None, None, "2024-03-01")])
    work = frame(spark, "engagements", [
        dict(engagement_id=e, engagement_type=kind, created_at=ts(at)) for e, kind, at in (
            (1, "CALL", "2024-03-01"), (2, "CALL", "2024-03-10T23:59:00"), (3, "EMAIL", "2024-03-02"), (4, "TASK", "2024-03-11"))])
    links = frame(spark, "engagement_contacts", [dict(engagement_id=e, contact_id=1) for e in (1, 2, 3, 4, 4, 77)])
    rows = {(r.close_month, r.engagement_type): tuple(r)[2:] for r in engagement_credit(deals, links, work).collect()}
    march = d("2024-03-01")
    assert rows == {
        (march, "CALL"): (2, 4, pytest.approx(4 / 3), pytest.approx(200 / 3)), (march, "EMAIL"): (2, 2, pytest.approx(2 / 3), pytest.approx(100 / 3)),
        (march, None): (2, 0, 2.0, 200.0),
        (None, "CALL"): (1, 2, 0.5, 50.0), (None, "EMAIL"): (1, 1, 0.25, 25.0), (None, "TASK"): (1, 1, 0.25, 25.0),
    }


def test_young_cohorts_grow_as_older_ones_did(spark):
    closes = [("2024-01-05", m) for m in ("2023-12-01", "2024-01-20", "2024-02-01", "2024-03-01")]
    closes += [("2024-02-05", "2024-02-20"), ("2024-02-05", "2024-03-20"), ("2024-03-01", "2024-03-01"), ("2024-01-01", "2024-04-01"), (None, "2024-01-01"), ("2024-01-01", None)]
    deals = frame(spark, "deals", [won(i, i, *c) for i, c in enumerate(closes)])
    rows = [tuple(r) for r in cohort_outlook(deals, d("2024-03-01")).orderBy("cohort_month").collect()]
    # From age 0 to 1 wins grew from 3 to 5 over two cohorts, from age 1 to 2 from 3 to 4 in the first one.
    assert rows == [(d("2024-01-01"), 2, 4, 4.0), (d("2024-02-01"), 1, 2, pytest.approx(2 * 4 / 3)), (d("2024-03-01"), 0, 1, pytest.approx(5 / 3 * 4 / 3))]
    assert cohort_outlook(deals, d("2023-01-01")).collect() == []


def test_silent_and_thin_days_are_found(spark):
    start = d("2024-01-01")
    count = lambda day: 0 if day == 60 or day >= 70 else 1 if day == 65 else 4
    rows = [dict(campaign_date=start + dt.timedelta(days=day)) for day in range(75) for _ in range(count(day))]
    found = source_gaps({"spend": frame(spark, "spend", rows), "contacts": frame(spark, "contacts", [])}, start + dt.timedelta(days=71))
    assert sorted(((r.day - start).days, r.rows, r.expected) for r in found.collect()) == [(60, 0, 4.0), (65, 1, 4.0), (70, 0, 4.0), (71, 0, 4.0)]


def test_contacts_with_one_email_become_one_person(spark):
    # Made-up addresses.
    emails = [(1, "a@x.example", "2024-01-02"), (2, " A@X.example\t", "2024-01-01"), (3, "a@x.example", "2024-01-01"), (4, None, "2024-01-01"),
              (5, "  ", "2024-01-01"), (6, "a @x.example", "2024-01-01")]
    contacts = frame(spark, "contacts", [dict(contact_id=i, email=e, create_date=d(day)) for i, e, day in emails])
    deals = frame(spark, "deals", [dict(deal_id=1, contact_id=4, modified_at=ts("2024-01-01")), dict(deal_id=1, contact_id=3, modified_at=ts("2024-01-02")),
                                   dict(deal_id=2, contact_id=99, modified_at=ts("2024-01-02")), dict(deal_id=3, modified_at=ts("2024-01-02"))])
    links = frame(spark, "engagement_contacts", [dict(engagement_id=e, contact_id=c) for e, c in ((1, 1), (1, 2), (2, 3), (3, 77))])
    summary = frame(spark, "sales_summary", [dict(contact_id=c, first_task_date=d("2024-01-01")) for c in (1, 1, 6)])
    persons = people(contacts)
    merged = [merge_contacts(contacts, persons), move_rows(deals, persons), move_rows(links, persons).distinct(), move_rows(summary, persons)]
    rows = sorted(tuple(r) for r in person_counts(persons, *merged).collect())
    first = d("2024-01-01")
    assert rows == [(2, first, 3, 1, 2, 2), (4, first, 1, 0, 0, 0), (5, first, 1, 0, 0, 0), (6, first, 1, 0, 0, 1)]
    assert all(r.contact_id == r.person_id for r in people(merged[0]).collect())
