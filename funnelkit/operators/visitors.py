"""Web visitors: first-visit cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.calendar import period_start


def first_visits(web_visits: DataFrame) -> DataFrame:
    """(visitor_id, cohort_date): each visitor's least visit_date over all rows.

    A null visitor_id is one visitor. The partial aggregation collapses a
    crawler id's many rows to one per task before the shuffle.
    """
    return web_visits.groupBy("visitor_id").agg(F.min("visit_date").alias("cohort_date"))


def busy_visitors(visits: DataFrame) -> Column:
    """Ids that hold over a thousandth of all rows, as an array that a query finds when it runs.

    Counts are estimates: use it to spread work, not to choose rows.
    """
    top = visits.agg(F.expr("approx_top_k(visitor_id, 1000, 20000)").alias("top"), F.count(F.lit(1)).alias("rows"))
    return top.select(F.expr("transform(filter(top, x -> x.item IS NOT NULL AND x.count * 1000 > rows), x -> x.item)")).scalar()


def visitor_cohorts(web_visits: DataFrame) -> DataFrame:
    """First visit date of every visitor with its week, month and quarter, and its row count."""
    out = web_visits.groupBy("visitor_id").agg(
        F.min("visit_date").alias("cohort_date"), F.count(F.lit(1)).alias("visits")
    )
    return out.select(
        "visitor_id",
        "cohort_date",
        period_start("cohort_date", "week").alias("cohort_week"),
        period_start("cohort_date", "month").alias("cohort_month"),
        period_start("cohort_date", "quarter").alias("cohort_quarter"),
        "visits",
    )


def visitor_retention(web_visits: DataFrame, grain: str = "week") -> DataFrame:
    """Share of each first-visit cohort active again in each later period.

    Visitors are reduced to distinct (visitor, period) pairs before joining
    their first period, so a visitor with millions of rows contributes one
    row per active period. A null visitor id is one visitor, as elsewhere.
    Returns cohort, periods_after, visitors (active in that period),
    cohort_size (active in the cohort period, which is all of them) and
    retention = visitors / cohort_size.
    """
    active = web_visits.select("visitor_id", period_start("visit_date", grain).alias("period")).distinct()
    firsts = first_visits(web_visits).select(
        F.col("visitor_id").alias("first_visitor"), period_start("cohort_date", grain).alias("cohort")
    )
    joined = active.join(firsts, active.visitor_id.eqNullSafe(firsts.first_visitor))
    if grain == "week":
        after = (F.datediff("period", "cohort") / 7).cast("int")
    else:
        after = F.months_between("period", "cohort").cast("int")
        if grain == "quarter":
            after = (after / 3).cast("int")
    counts = joined.groupBy("cohort", after.alias("periods_after")).agg(F.count(F.lit(1)).alias("visitors"))
    sizes = counts.where(F.col("periods_after") == 0).select(F.col("cohort").alias("size_cohort"),
                                                             F.col("visitors").alias("cohort_size"))
    out = counts.join(sizes, counts.cohort == sizes.size_cohort).drop("size_cohort")
    return out.select(
        F.col("cohort").alias(f"cohort_{grain}"), "periods_after", "visitors", "cohort_size",
        (F.col("visitors") / F.col("cohort_size")).alias("retention"),
    )
