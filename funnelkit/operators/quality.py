"""Data-quality checks: rule counts over the raw inputs, and validation of
web visit-days before they enter the clean visits table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.calendar import utc_midnight
from funnelkit.operators.deals import current_deals
from funnelkit.operators.joins import small_side

WEB_VISIT_COLUMNS = ["visitor_id", "visit_date", "unit", "city", "product", "is_paid", "loaded_at"]


def _rule(table: str, rule: str, bad: Column, total: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        bad.cast("long").alias("bad_rows"),
        total.cast("long").alias("total_rows"),
    )


def late_row(late_days: int = 2) -> Column:
    """Loaded at or after UTC midnight ``late_days`` days after the visit date."""
    return F.col("loaded_at") >= utc_midnight(F.date_add("visit_date", late_days))


def input_quality_report(
    web_visits: DataFrame,
    contacts: DataFrame,
    deals: DataFrame,
    sales_summary: DataFrame,
    hits: DataFrame,
    sessions: DataFrame,
    geo: DataFrame,
    config: FunnelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Eight (table, rule) rows: rows breaking the rule beside the table's row count.

    Each table is scanned once with conditional counts; lookups against the
    location hierarchy are broadcast, the hit-to-session check is a left
    join on visit_id.
    """
    cities = small_side(
        geo.where(F.col("city").isNotNull()).select(F.col("city").alias("geo_city")).distinct()
    )
    visits = web_visits.join(cities, web_visits.city == cities.geo_city, "left")
    v = visits.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("visitor_id").isNull()).alias("null_visitor"),
        F.count_if(F.col("geo_city").isNull()).alias("unmatched_city"),
        F.count_if(F.coalesce(late_row(), F.lit(False))).alias("late_row"),
    )
    sites = small_side(geo.select(F.col("location_id").alias("geo_location")).distinct())
    c = contacts.join(sites, contacts.location_id == sites.geo_location, "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("geo_location").isNull()).alias("bad")
    )
    d = current_deals(deals).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pipeline_stage").isin(*config.closed_stages) & F.col("close_date").isNull()).alias("bad"),
    )
    s = sales_summary.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("completed_tasks") > F.col("num_tasks")).alias("bad"),
    )
    known = sessions.select(F.col("visit_id").alias("known_visit")).distinct()
    h = hits.join(known, hits.visit_id == known.known_visit, "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("known_visit").isNull()).alias("bad")
    )
    rows = [
        v.select(F.inline(F.array(
            _rule("web_visits", "null_visitor", F.col("null_visitor"), F.col("n")),
            _rule("web_visits", "unmatched_city", F.col("unmatched_city"), F.col("n")),
            _rule("web_visits", "late_row", F.col("late_row"), F.col("n")),
        ))),
        _repeated(web_visits),
        c.select(F.inline(F.array(_rule("contacts", "unknown_location", F.col("bad"), F.col("n"))))),
        d.select(F.inline(F.array(_rule("deals", "closed_without_date", F.col("bad"), F.col("n"))))),
        s.select(F.inline(F.array(_rule("sales_summary", "task_overcount", F.col("bad"), F.col("n"))))),
        h.select(F.inline(F.array(_rule("hits", "orphan_hit", F.col("bad"), F.col("n"))))),
    ]
    return reduce(DataFrame.unionByName, rows)


def _repeated(web_visits: DataFrame) -> DataFrame:
    """Row count minus distinct row count, from one grouping of identical rows."""
    copies = web_visits.select(*WEB_VISIT_COLUMNS).groupBy(*WEB_VISIT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return copies.agg(
        F.sum(F.col("c") - 1).alias("bad"), F.sum("c").alias("n")
    ).select(F.inline(F.array(_rule("web_visits", "repeated_row", F.coalesce(F.col("bad"), F.lit(0)),
                                    F.coalesce(F.col("n"), F.lit(0))))))


def visit_problem() -> Column:
    """Why a web visit-day fails validation, or null when it passes."""
    return (
        F.when(F.col("visit_date").isNull(), F.lit("null_visit_date"))
        .when(F.col("loaded_at").isNull(), F.lit("null_loaded_at"))
        .when(F.col("loaded_at") < utc_midnight("visit_date"), F.lit("loaded_before_visit"))
        .when(F.col("is_paid").isNotNull() & ~F.col("is_paid").isin(0, 1), F.lit("bad_is_paid"))
    )


def validate_web_visits(web_visits: DataFrame, *per: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows with their copy count, quarantined rows with a reason), counted apart by the columns ``per``."""
    checked = web_visits.select(*per, *WEB_VISIT_COLUMNS, visit_problem().alias("reason"))
    quarantined = checked.where(F.col("reason").isNotNull())
    clean = (
        checked.where(F.col("reason").isNull())
        .groupBy(*per, *WEB_VISIT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return clean, quarantined
