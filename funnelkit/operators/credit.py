"""Wins and revenue shared among the contact work that came before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.calendar import utc_date
from funnelkit.operators.deals import contract_value_expr, current_deals
from funnelkit.operators.facts import won_deals


def engagement_credit(
    deals: DataFrame, links: DataFrame, engagements: DataFrame, config: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Won marketing deals and their contract value per close month and type of the engagements before the close.

    A deal splits one win and its value equally among the engagements of its
    contact up to the close date (all of them if it has none); without any,
    both go to a null type. Deals are summed per contact and close date, and
    engagements per contact, day and type, before they meet, so a contact with
    very many of both gives at most one pair for each two days and type.
    """
    won = won_deals(current_deals(deals), config)
    closed = won.groupBy("contact_id", "close_date").agg(
        F.count(F.lit(1)).alias("deals"), F.sum(contract_value_expr(config)).cast("double").alias("value"))
    work = engagements.select("engagement_id", "engagement_type", utc_date("created_at").alias("day"))
    daily = links.distinct().join(work, "engagement_id").groupBy("contact_id", "day", "engagement_type").agg(
        F.count(F.lit(1)).alias("touches"))
    c, w = closed.alias("c"), daily.alias("w")
    before = F.col("c.close_date").isNull() | (F.col("w.day") <= F.col("c.close_date"))
    touched = c.join(w, (F.col("c.contact_id") == F.col("w.contact_id")) & before, "left").groupBy(
        "c.contact_id", "c.close_date", "w.engagement_type"
    ).agg(F.first("deals").alias("deals"), F.first("value").alias("value"), F.coalesce(F.sum("touches"), F.lit(0)).alias("touches"))
    all_types = F.sum("touches").over(Window.partitionBy("contact_id", "close_date"))
    share = F.when(F.col("all_touches") > 0, F.col("touches") / F.col("all_touches")).otherwise(1.0)
    return touched.withColumn("all_touches", all_types).groupBy(
        F.trunc("close_date", "month").alias("close_month"), "engagement_type"
    ).agg(
        F.sum("deals").alias("deals"),
        F.sum(F.col("deals") * F.col("touches")).alias("touches"),
        F.sum(F.col("deals") * share).alias("won"),
        F.sum(F.col("value") * share).alias("revenue"),
    )
