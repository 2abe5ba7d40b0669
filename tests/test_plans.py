"""Physical plans: no Python in the fact build, small lookups broadcast, filters and columns pushed to scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

from conftest import data_root

from funnelkit.config import ReportParams
from funnelkit.operators import reports
from funnelkit.plans import facts, jobs
from funnelkit.sources import snapshots


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_build_runs_without_python(spark):
    plan = plan_of(facts.funnel_fact(spark, data_root("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_traffic_scan_reads_only_needed_columns(spark):
    plan = plan_of(facts.traffic_facts(spark, data_root("sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "visitor_id" in line]
    assert scans and all("loaded_at" not in line for line in scans)


def test_report_filters_reach_the_published_fact(spark, scratch_dir):
    base = tempfile.mkdtemp(dir=scratch_dir)
    published = jobs.build_and_publish(spark, data_root("sf0.001"), base, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    fact = snapshots.read_published(spark, published, "fact")
    params = ReportParams(start=dt.date(2023, 1, 1), end=dt.date(2024, 6, 30))
    plan = plan_of(reports.funnel_stages(fact, params))
    scan = plan[plan.index(") Scan parquet"):]
    assert "PartitionFilters: [measure" in scan and " IN (web_traffic,leads,opptys,tour_scheduled,won)" in scan
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date,2023-01-01)" in scan
    assert "ReadSchema: struct<event_date:date,value:decimal(24,6)>" in scan


def test_reports_skip_unneeded_sources(spark):
    params = ReportParams(start=dt.date(2023, 1, 1), end=dt.date(2024, 6, 30))
    from funnelkit.operators.analysis import month_to_date

    plan = plan_of(month_to_date(facts.funnel_fact(spark, data_root("sf0.001")), params.with_(as_of=dt.date(2024, 6, 19))))
    assert "web_visits" not in plan and "deals" not in plan and "meetings" not in plan
