"""Inside-sales reports over the standard window with an empty selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import sales
from funnelkit.plans.presets import WINDOW_END, WINDOW_START
from funnelkit.sources.tables import read_table

# The engagement tile's preset selection.
ENGAGEMENT_PRODUCTS = ("Team", "Share")
ENGAGEMENT_CITIES = ("London", "Dallas")


def _summary(spark, root):
    return read_table(spark, root, "sales_summary")


def _detail(spark, root):
    return read_table(spark, root, "sales_detail")


def sales_contacts(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_contacts(_summary(spark, root), WINDOW_START, WINDOW_END)


def sales_engagement_total(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_engagement_total(
        _detail(spark, root), WINDOW_START, WINDOW_END, ENGAGEMENT_PRODUCTS, ENGAGEMENT_CITIES
    )


def sales_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_scorecard(_summary(spark, root), WINDOW_START, WINDOW_END)


def sales_scorecard_by_city(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_scorecard(_summary(spark, root), WINDOW_START, WINDOW_END, group_by=["city"])


def sales_engagement_trend(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_engagement_trend(_detail(spark, root), WINDOW_START, WINDOW_END)


def sales_response_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_response_distribution(_summary(spark, root), WINDOW_START, WINDOW_END)


def approx_response_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sales.approx_response_quantiles(_summary(spark, root), WINDOW_START, WINDOW_END)


def sales_resolution_counts(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_resolution_counts(_summary(spark, root), WINDOW_START, WINDOW_END)


def enrich_sales_locations(spark: SparkSession, root: str) -> DataFrame:
    """Both inside-sales tables with site city and names, as one table tagged by source."""
    from pyspark.sql import functions as F

    geo = read_table(spark, root, "geo")
    summary = sales.enrich_sales_locations(_summary(spark, root), geo)
    detail = sales.enrich_sales_locations(_detail(spark, root), geo)
    return summary.withColumn("source_table", F.lit("sales_summary")).unionByName(
        detail.withColumn("source_table", F.lit("sales_detail")), allowMissingColumns=True
    )


def inside_sales_effect(spark: SparkSession, root: str) -> DataFrame:
    """Win rates of marketing contacts with and without an inside-sales assignment."""
    from funnelkit.operators.journey import inside_sales_effect as effect

    return effect(*(read_table(spark, root, t) for t in ("contacts", "sales_summary", "deals")))
