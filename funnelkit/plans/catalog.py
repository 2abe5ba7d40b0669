"""Every runnable job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelkit.plans import dashboard, facts, history, incremental, jobs, models, sales, sessions, summaries
from funnelkit.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]


def _jobs() -> dict[str, Job]:
    modules = [facts, jobs, history, incremental, dashboard, sales, sessions, models, summaries, streams]
    skip = {"inputs", "funnel_fact", "format_trend", "snapshot_base", "build_and_publish", "measure_summary",
            "refresh_snapshot", "batch_id_for", "ingest_web_visits", "clean_visits", "upsert_deals",
            "upsert_contacts", "refresh_fact", "published_fact", "up_to_date", "report_fact",
            "publish_fact_as_known", "changes_between", "merge_people",
            "refresh_visitor_summaries", "refresh_response_summaries"}
    found: dict[str, Job] = {}
    for module in modules:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in skip or not callable(fn):
                continue
            if getattr(fn, "__module__", None) != module.__name__:
                continue
            found[name] = fn
    return found


JOBS: dict[str, Job] = _jobs()
