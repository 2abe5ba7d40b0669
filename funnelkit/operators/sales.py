"""Inside-sales activity: assignments, engagement counts, scorecards and response times.

Selections behave like the dashboard's: a product or city selection is a
case-sensitive substring match, and an empty selection still drops rows
whose product or city is null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.calendar import period_start
from funnelkit.functions.ratios import ratio
from funnelkit.functions.text import selection
from funnelkit.operators.joins import small_side
from funnelkit.operators.quantiles import exact_quantiles

CONVERTING_REVIEWS = ("Contacted, Tour Booked", "Contacted, Closed Won")


def _selected(
    df: DataFrame,
    date_col: str,
    start: dt.date,
    end: dt.date,
    products: Sequence[str] = (),
    cities: Sequence[str] = (),
) -> DataFrame:
    return df.where(
        F.col(date_col).between(F.lit(start), F.lit(end))
        & selection("product", products)
        & selection("city", cities)
    )


def sales_contacts(
    summary: DataFrame, start: dt.date, end: dt.date, products: Sequence[str] = (), cities: Sequence[str] = ()
) -> DataFrame:
    """Assignments whose first task falls in the range, repeats included."""
    return _selected(summary, "first_task_date", start, end, products, cities)


def sales_engagement_total(
    detail: DataFrame, start: dt.date, end: dt.date, products: Sequence[str] = (), cities: Sequence[str] = ()
) -> DataFrame:
    """Sum of engagements in the range and selection; 0 when nothing qualifies."""
    picked = _selected(detail, "engagement_date", start, end, products, cities)
    return picked.agg(F.coalesce(F.sum("engagements"), F.lit(0)).cast("long").alias("engagements"))


def scorecard_columns(reviews: Sequence[str] = CONVERTING_REVIEWS) -> list[Column]:
    customers = F.count_distinct("contact_id")
    converters = F.count_if(F.col("review").isin(*reviews))
    return [
        customers.alias("customers"),
        converters.cast("long").alias("converters"),
        F.when(customers != 0, ratio(converters, customers)).alias("conversion"),
        F.bround(F.avg("time_to_first_engagement"), 1).alias("time_to_contact"),
        (
            F.coalesce(F.sum("num_tasks"), F.lit(0)) - F.coalesce(F.sum("completed_tasks"), F.lit(0))
        ).cast("long").alias("open_tasks"),
    ]


def sales_scorecard(
    summary: DataFrame,
    start: dt.date,
    end: dt.date,
    products: Sequence[str] = (),
    cities: Sequence[str] = (),
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Distinct contacts, converting rows, their ratio, mean hours to contact and open tasks."""
    picked = _selected(summary, "first_task_date", start, end, products, cities)
    return picked.groupBy(*group_by).agg(*scorecard_columns())


def sales_engagement_trend(
    detail: DataFrame,
    start: dt.date,
    end: dt.date,
    products: Sequence[str] = (),
    cities: Sequence[str] = (),
    grain: str = "month",
) -> DataFrame:
    """Engagements per period and engagement type; absent combinations stay absent."""
    picked = _selected(detail, "engagement_date", start, end, products, cities)
    return picked.groupBy(period_start("engagement_date", grain).alias(grain), "engagement_type").agg(
        F.sum("engagements").cast("long").alias("engagements")
    )


def sales_resolution_counts(
    summary: DataFrame, start: dt.date, end: dt.date, products: Sequence[str] = (), cities: Sequence[str] = ()
) -> DataFrame:
    """Rows per review outcome (null its own outcome)."""
    picked = _selected(summary, "first_task_date", start, end, products, cities)
    return picked.groupBy("review").agg(F.count(F.lit(1)).alias("rows"))


def _response_values(summary, start, end, products, cities, value_col):
    picked = _selected(summary, "first_task_date", start, end, products, cities)
    return picked.where(F.col(value_col).isNotNull()).select("review", F.col(value_col).alias("v"))


def sales_response_distribution(
    summary: DataFrame,
    start: dt.date,
    end: dt.date,
    products: Sequence[str] = (),
    cities: Sequence[str] = (),
    value_col: str = "time_to_first_completed_task",
) -> DataFrame:
    """Box statistics per review outcome: exact quartiles, 1.5 IQR whiskers and outlier count.

    Values are first reduced to (review, value, count) - a partial
    aggregation. Exact quartiles (linear interpolation at p(n-1)) come
    from ``exact_quantiles``, which ranks values across range slices, so
    an outcome holding most rows is spread over many tasks. The per-outcome
    statistics then join back to the reduced values for the whiskers.
    """
    values = _response_values(summary, start, end, products, cities, value_col)
    counted = values.groupBy("review", "v").agg(F.count(F.lit(1)).alias("c"))
    stats = exact_quantiles(counted, "review", "v", "c", (0.25, 0.5, 0.75)).select(
        "review", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    fences = stats.select(
        "review",
        "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    fences = fences.withColumnRenamed("review", "f_review")
    # One row per outcome; AQE broadcasts it when its runtime size is small.
    fenced = counted.join(fences, counted.review.eqNullSafe(F.col("f_review")))
    inside = F.col("v").between(F.col("lo"), F.col("hi"))
    return fenced.groupBy("f_review", "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("c")).otherwise(F.lit(0))).cast("long").alias("outliers"),
    ).select(
        F.col("f_review").alias("review"), "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def approx_response_quantiles(
    summary: DataFrame,
    start: dt.date,
    end: dt.date,
    products: Sequence[str] = (),
    cities: Sequence[str] = (),
    value_col: str = "time_to_first_completed_task",
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quartiles per review outcome in fixed memory per group.

    ``percentile_approx`` keeps a mergeable sketch per group; each returned
    value is a group value whose rank is within n / accuracy of the target.
    """
    values = _response_values(summary, start, end, products, cities, value_col)
    out = values.groupBy("review").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return out.select(
        "review", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def site_lookup(geo: DataFrame) -> DataFrame:
    """One row per normalised city of the location hierarchy with its sites.

    The key is the city trimmed and lower-cased; ``site_city`` is its stored
    spelling (the least one when several exist), ``site_names`` the sorted
    distinct unit names joined by ', ', and ``sites`` their number. Keeping
    one row per city means an enrichment join never multiplies sales rows.
    """
    complete = geo.where(F.col("city").isNotNull())
    return complete.groupBy(F.lower(F.trim("city")).alias("site_key")).agg(
        F.min("city").alias("site_city"),
        F.array_join(F.array_sort(F.collect_set("unit")), ", ").alias("site_names"),
        F.count_distinct("unit").alias("sites"),
    )


def enrich_sales_locations(sales: DataFrame, geo: DataFrame, key: str = "city") -> DataFrame:
    """Adds the site city and site names to an inside-sales table.

    The sales tables carry a free-text city, so the location key is that
    city trimmed and lower-cased, matched to the hierarchy's cities. Rows
    without a match keep null site columns; no row is dropped or repeated.
    """
    sites = small_side(site_lookup(geo))
    return sales.join(sites, F.lower(F.trim(sales[key])) == sites.site_key, "left").drop("site_key")
