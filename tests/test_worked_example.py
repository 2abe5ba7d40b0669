"""The worked example: a handful of made-up rows whose fact, funnel, trend,
KPIs and sales scorecard are known by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from tables import d, inputs, money, ts

from funnelkit.config import ReportParams
from funnelkit.operators import reports, sales
from funnelkit.operators.facts import funnel_facts

WHOLE = ReportParams(start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31))


@pytest.fixture(scope="module")
def example(spark):
    geo = [
        dict(location_id="L1", unit="A", city="Dallas", country="US", region="Americas"),
        dict(location_id="L2", unit="B", city="London", country="UK", region="EMEA"),
        dict(location_id="L3", unit="C", city="Irvine", country="US", region=None),
    ]
    spend = [
        dict(campaign_date=d("2024-01-08"), market="US Dallas search", product="Not Specified",
             team=money(400), share=money(400), meet=money(200)),
        dict(campaign_date=d("2024-02-05"), market="brand", product="Team", team=money(500), share=money(0), meet=money(0)),
    ]
    def visit(v, day, unit, city, product, paid):
        return dict(visitor_id=v, visit_date=d(day), unit=unit, city=city, product=product, is_paid=paid,
                    loaded_at=ts(day + "T12:00:00") + dt.timedelta(days=1))

    web_visits = [
        visit("v1", "2024-01-07", "A", "Dallas", "Team", 1),
        visit("v1", "2024-01-07", "A", "Dallas", "Team", 1),
        visit("v1", "2024-02-06", "A", "Dallas", "Team", 1),
        visit("v2", "2024-01-08", None, "London", None, 0),
        visit("v3", "2024-01-20", "B", "London", "Share", 0),
        visit("v4", "2024-02-07", "B", "London", "Meet", 0),
        visit("v5", "2024-02-07", "C", "Irvine", "Team", 0),
    ]
    def contact(i, day, ch, dig, prod, loc):
        return dict(contact_id=i, create_date=d(day), acquisition_channel=ch, digital_channel=dig, product=prod,
                    location_id=loc, synced_at=ts(day + "T00:00:00"))

    contacts = [
        contact(1, "2024-01-08", "Marketing", "Paid", "Acme Team", "L1"),
        contact(2, "2024-01-20", "Marketing", "Organic", "Not Specified", "L2"),
        contact(3, "2024-02-07", "Marketing", None, None, "L9"),
        contact(4, "2024-02-08", "Broker", "Paid", "Acme Meet", "L1"),
    ]
    deals = [
        dict(deal_id=100, contact_id=1, modified_at=ts("2024-02-10T00:00:00"), create_date=d("2024-01-15"),
             contact_create_date=d("2024-01-08"), close_date=d("2024-02-10"), pipeline_stage="Closed Won",
             acquisition_channel="Marketing", digital_channel="Paid", product="Acme Team", unit="A",
             city="Dallas", region="Americas", monthly_amount=money(1000), lease_term=None),
        dict(deal_id=101, contact_id=2, modified_at=ts("2024-02-01T00:00:00"), create_date=d("2024-02-01"),
             contact_create_date=d("2024-01-20"), close_date=None, pipeline_stage="Open",
             acquisition_channel="Marketing", digital_channel="Organic", product="Not Specified", unit="B",
             city="London", region="EMEA", monthly_amount=money(500), lease_term=6),
    ]
    meetings = [
        dict(engagement_id=10, title="Excited for your tour!", start_time=ts("2024-02-02T10:00:00")),
        dict(engagement_id=11, title="Learn more about us", start_time=ts("2024-01-25T10:00:00")),
        dict(engagement_id=12, title="Invoice review", start_time=ts("2024-01-26T10:00:00")),
    ]
    engagements = [
        dict(engagement_id=10, engagement_type="MEETING", created_at=ts("2024-01-30T09:00:00"), synced_at=ts("2024-01-30T09:00:00")),
        dict(engagement_id=11, engagement_type="MEETING", created_at=ts("2024-01-22T09:00:00"), synced_at=ts("2024-01-22T09:00:00")),
        dict(engagement_id=12, engagement_type="MEETING", created_at=ts("2024-01-23T09:00:00"), synced_at=ts("2024-01-23T09:00:00")),
    ]
    links = [dict(engagement_id=10, contact_id=1), dict(engagement_id=11, contact_id=2), dict(engagement_id=12, contact_id=2)]
    summary = [
        dict(contact_id=1, first_task_date=d("2024-01-10"), product="Team", city="Dallas", review="Contacted, Tour Booked",
             time_to_first_engagement=2.0, num_tasks=3, completed_tasks=2),
        dict(contact_id=1, first_task_date=d("2024-01-11"), product="Team", city="Dallas", review="Contacted, Closed Won",
             time_to_first_engagement=5.0, num_tasks=1, completed_tasks=1),
        dict(contact_id=2, first_task_date=d("2024-01-12"), product="Share", city="London", review="No Response",
             time_to_first_engagement=None, num_tasks=2, completed_tasks=0),
        dict(contact_id=3, first_task_date=d("2024-01-13"), product="Meet", city=None, review="No Response",
             time_to_first_engagement=9.0, num_tasks=4, completed_tasks=0),
    ]
    i = inputs(spark, geo=geo, spend=spend, web_visits=web_visits, contacts=contacts, deals=deals,
               meetings=meetings, engagements=engagements, engagement_contacts=links, sales_summary=summary)
    fact = funnel_facts(i).cache()
    return i, fact


def test_fact_has_48_rows(example):
    _, fact = example
    assert fact.count() == 48


def test_funnel_stages(example):
    _, fact = example
    got = {r.stage: r for r in reports.funnel_stages(fact, WHOLE).collect()}
    assert {k: v.total for k, v in got.items()} == {
        "web_traffic": 5, "leads": 3, "opptys": 2, "tour_scheduled": 1, "won": 1}
    assert got["web_traffic"].conversion is None
    assert got["leads"].conversion == pytest.approx(3 / 5)
    assert got["opptys"].conversion == pytest.approx(2 / 3)
    assert got["tour_scheduled"].conversion == pytest.approx(1 / 2)
    assert got["won"].conversion == pytest.approx(1)
    assert {k: v.log_width for k, v in got.items()} == {
        "web_traffic": 1, "leads": 1, "opptys": 0, "tour_scheduled": 0, "won": 0}


MEASURE_ORDER = ["marketing_spend", "web_traffic", "leads", "opptys", "tour_created", "tour_scheduled", "won", "deal_revenue"]


@pytest.mark.parametrize(
    "params, expected",
    [
        (WHOLE.with_(axis="cohort"), {
            dt.date(2024, 1, 1): [1000, 4, 2, 2, 1, 1, 1, 12000],
            dt.date(2024, 2, 1): [500, 1, 1, 0, 0, 0, 0, 0]}),
        (WHOLE, {
            dt.date(2024, 1, 1): [1000, 3, 2, 1, 1, 0, 0, 0],
            dt.date(2024, 2, 1): [500, 2, 1, 1, 0, 1, 1, 12000]}),
        (WHOLE.with_(to_date=True, as_of=dt.date(2024, 2, 7)), {
            dt.date(2024, 1, 1): [0, 1, 0, 0, 0, 0, 0, 0],
            dt.date(2024, 2, 1): [500, 2, 1, 1, 0, 1, 0, 0]}),
    ],
)
def test_monthly_trend(example, params, expected):
    _, fact = example
    rows = reports.trend_table(fact, params).collect()
    got = {r.month: [r[m] for m in MEASURE_ORDER] for r in rows}
    assert got == expected


def test_kpis(example):
    _, fact = example
    k = reports.funnel_kpis(fact, WHOLE).first()
    assert (k.visit_to_lead_pct, k.lead_to_tour_pct, k.lead_to_won_pct) == (60.0, 33.3, 33.3)
    assert (k.cost_per_visitor, k.cost_per_lead, k.cost_per_tour, k.cost_per_customer, k.return_on_ad_spend) == (
        300, 500, 1500, 1500, 8)


def test_attribution_modes(example):
    _, fact = example
    blended = reports.funnel_stages(fact, WHOLE.with_(products=("Team",)))
    explicit = reports.funnel_stages(fact, WHOLE.with_(products=("Team",), attribution="explicit"))
    def leads(df):
        return {r.stage: r.total for r in df.collect()}["leads"]

    assert leads(blended) == pytest.approx(1.8)
    assert leads(explicit) == 1
    trend = reports.trend_table(fact, WHOLE.with_(products=("Team",))).collect()
    assert sum(r.leads for r in trend) == 1


def test_sales_scorecard(example):
    i, _ = example
    s = sales.sales_scorecard(i.sales_summary, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).first()
    assert (s.customers, s.converters, s.conversion, s.time_to_contact, s.open_tasks) == (2, 2, 1.0, 3.5, 3)
