"""DuckDB reference SQL for checking the Spark jobs.

Each ``sql/<name>.sql`` states what one job returns, in plain SQL over the
raw tables registered as views under their names. Report queries read a
``fact`` relation, itself defined by ``sql/funnel_fact.sql``; a few read
another report (``kpis``, ``trend``, ``located``). ``reference_query``
composes those into one self-contained statement.
"""

from __future__ import annotations

from pathlib import Path

from funnelkit.operators.restatement import KNOWN_FROM
from funnelkit.plans.presets import REPORTED_AT

SQL_DIR = Path(__file__).with_name("sql")

# Relations a reference query may read, and the file that defines each.
_RELATIONS = {
    "fact": "funnel_fact",
    "kpis": "funnel_kpis",
    "trend": "funnel_trend_monthly",
    "located": "session_locations",
}

# Which derived relations each query reads, in definition order.
_NEEDS = {
    "kpi_bands": ("fact", "kpis"),
    "trend_csv_export": ("fact", "trend"),
    "campaign_reallocation": ("located",),
    "funnel_restatement": ("fact", "reported_fact"),
    "fact_changes": ("fact", "reported_fact"),
}

_RAW_ONLY = {
    "city_regions", "geo_conflicts", "market_city", "calendar_attributes", "product_allocation",
    "contract_values", "visitor_cohorts", "visitor_retention_weekly", "tour_outcomes_monthly", "spend_by_market",
    "deal_cycle_times", "lead_source_funnel", "meeting_extract", "meeting_type_monthly", "scoped_lead_facts",
    "open_deals_month_end", "contact_journey", "inside_sales_effect", "page_flow",
    "engagement_credit", "cohort_outlook", "source_gaps", "contact_merge",
    "sales_contacts", "sales_engagement_total", "sales_scorecard", "sales_scorecard_by_city",
    "sales_engagement_trend", "sales_resolution_counts", "sales_response_distribution", "session_locations",
    "web_visits_ingest", "deal_current_state", "crm_contact_upsert", "deal_state_stream",
    "daily_visitors_stream", "late_arrival_monitor", "lead_counts_stream", "input_quality_report",
}


def _body(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _relation(name: str) -> str:
    """The statement behind a derived relation; the reported fact is the fact over what was known by then."""
    if name != "reported_fact":
        return _body(_RELATIONS[name])
    known = ",\n".join(f"{t} AS (SELECT * FROM main.{t} WHERE {c} < TIMESTAMPTZ '{REPORTED_AT}')" for t, c in KNOWN_FROM.items())
    return _with(known, _body(_RELATIONS["fact"]))


def _with(ctes: str, body: str) -> str:
    """Prefixes CTEs to a statement, merging with its own WITH clause if it has one."""
    if body.split(None, 1)[0].upper() == "WITH":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_query(name: str) -> str:
    """One statement answering ``name`` over the raw tables."""
    if name in _RAW_ONLY:
        return _body(name)
    needs = _NEEDS.get(name, ("fact",))
    ctes = ",\n".join(f"{rel} AS ({_relation(rel)})" for rel in needs)
    return _with(ctes, _body(name))


def reference_queries() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "funnel_fact")
    return {n: reference_query(n) for n in names}
