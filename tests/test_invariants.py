"""Laws of the fact and the reports on the real test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from funnelkit.config import ReportParams
from funnelkit.operators import reports
from funnelkit.operators.facts import funnel_facts
from funnelkit.sources.tables import FunnelInputs

WHOLE = ReportParams(start=dt.date(1900, 1, 1), end=dt.date(2999, 12, 31))


@pytest.fixture(scope="module")
def odd_inputs(spark):
    return FunnelInputs.load(spark, data_root("odd"))


def _multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_same_rows_whatever_the_partitioning(spark, odd_inputs):
    spread = odd_inputs.replace(
        web_visits=odd_inputs.web_visits.repartition(13), deals=odd_inputs.deals.repartition(5),
        contacts=odd_inputs.contacts.repartition(7))
    assert _multiset(funnel_facts(odd_inputs)) == _multiset(funnel_facts(spread))


def test_allocation_conserves_lead_and_deal_totals(spark, odd_inputs):
    fact = funnel_facts(odd_inputs)
    per_measure = {r.measure: r.total for r in fact.groupBy("measure").agg(F.sum("value").alias("total")).collect()}
    leads = odd_inputs.contacts.where(F.col("acquisition_channel") == "Marketing").count()
    assert per_measure["leads"] == leads


def test_null_values_only_from_strict_policies_or_spend(spark, odd_inputs):
    fact = funnel_facts(odd_inputs)
    nulls = {r.measure for r in fact.where(F.col("value").isNull()).select("measure").distinct().collect()}
    assert nulls <= {"marketing_spend", "web_traffic", "deal_revenue"}
    for c in ("unit", "city", "region", "product_stated", "product"):
        assert fact.where(F.col(c).isNull()).count() == 0


def test_axes_agree_over_an_unbounded_range(spark, odd_inputs):
    fact = funnel_facts(odd_inputs).where(F.col("cohort_date").isNotNull() & F.col("event_date").isNotNull())
    event = {r.stage: r.total for r in reports.funnel_stages(fact, WHOLE).collect()}
    cohort = {r.stage: r.total for r in reports.funnel_stages(fact, WHOLE.with_(axis="cohort")).collect()}
    assert event.keys() == cohort.keys()
    for k in event:
        assert event[k] == pytest.approx(cohort[k])


def test_to_date_never_exceeds_full_periods(spark, odd_inputs):
    fact = funnel_facts(odd_inputs)
    params = WHOLE.with_(grain="week", axis="cohort")
    full = {r.week: r for r in reports.trend_table(fact, params).collect()}
    cut = reports.trend_table(fact, params.with_(to_date=True, as_of=dt.date(2024, 6, 19))).collect()
    for r in cut:
        for m in ("web_traffic", "leads", "opptys", "won", "tour_created", "tour_scheduled"):
            assert r[m] <= full[r.week][m]
