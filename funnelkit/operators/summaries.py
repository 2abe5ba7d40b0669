"""Mergeable daily summaries that answer questions over any dates without reading the raw rows again.

Distinct visitors are kept as HyperLogLog sketches and response times as KLL
quantile sketches, one small value per day and group. Sketches of the days,
cities and products that a question names are merged; someone seen on several
of those days still counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.sketches import LG_CONFIG_K

#: Size parameter of the quantile sketches. A rank is off by 0.3% of the values at most in 99 of 100 answers, and
#: groups of fewer values than this are kept whole.
KLL_K = 1600

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def visitor_summaries(web_visits: DataFrame) -> DataFrame:
    """A sketch of the non-null visitors of each day, city and product, all compared as stored."""
    return web_visits.groupBy("visit_date", "city", "product").agg(
        F.hll_sketch_agg("visitor_id", LG_CONFIG_K).alias("visitors"))


def merge_visitor_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Summaries of both inputs; visits that both have seen still count once."""
    return old.unionByName(new).groupBy("visit_date", "city", "product").agg(F.hll_union_agg("visitors").alias("visitors"))


def response_summaries(summary: DataFrame, hours: str = "time_to_first_completed_task") -> DataFrame:
    """A quantile sketch and the exact count of the hours of each first-task day and review outcome.

    Rows without product, city or hours are left out, as on the dashboard.
    """
    rows = summary.dropna(subset=["product", "city", hours])
    return rows.groupBy("first_task_date", "review").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(hours, KLL_K).alias("hours"))


def _with_periods(daily: DataFrame, day: str, periods: DataFrame) -> DataFrame:
    """Each day's summaries once for every period (first_date, last_date) that holds the day."""
    days = periods.select("first_date", "last_date", F.explode(F.sequence("first_date", "last_date")).alias(day))
    return daily.join(days, day)


def visitors_between(
    daily: DataFrame, periods: DataFrame, products: Sequence[str] = (), cities: Sequence[str] = ()
) -> DataFrame:
    """Estimated distinct visitors per period and city, and the last day that has visits.

    ``periods`` holds first_date and last_date, inclusive, and may overlap.
    Products and cities are compared as stored; none given means all.
    """
    for column, chosen in (("product", products), ("city", cities)):
        if chosen:
            daily = daily.where(F.col(column).isin(*chosen))
    merged = _with_periods(daily, "visit_date", periods).groupBy("first_date", "last_date", "city").agg(
        F.hll_union_agg("visitors").alias("visitors"), F.max("visit_date").alias("last_seen"))
    return merged.withColumn("visitors", F.hll_sketch_estimate("visitors").cast("double"))


def quartiles_between(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Count and estimated quartiles of the hours per period and review outcome, and the last day that has any."""
    merged = _with_periods(daily, "first_task_date", periods).groupBy("first_date", "last_date", "review").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("hours").alias("hours"), F.max("first_task_date").alias("last_seen"))
    quartiles = [F.kll_sketch_get_quantile_double("hours", F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    return merged.select("first_date", "last_date", "review", "n", *quartiles, "last_seen")


def four_week_periods(days: DataFrame, day: str) -> DataFrame:
    """The 28-day periods ending on the Sundays of the weeks in which ``day`` has values."""
    sunday = F.date_add(F.trunc(day, "week"), 6)
    return days.select(sunday.alias("last_date")).distinct().select(F.date_add("last_date", -27).alias("first_date"), "last_date")


def twelve_month_periods(days: DataFrame, day: str) -> DataFrame:
    """The periods of twelve calendar months ending with the months in which ``day`` has values."""
    month = days.select(F.trunc(day, "month").alias("month")).distinct()
    return month.select(F.add_months("month", -11).alias("first_date"), F.last_day("month").alias("last_date"))
