"""Marketing contacts followed one by one: their way through the funnel, and what inside sales adds.

Every side is reduced to one row per contact before it joins, so repeated
rows, tours, tasks and deals never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.calendar import utc_date
from funnelkit.functions.ratios import ratio
from funnelkit.operators.deals import contract_value_expr, current_deals
from funnelkit.operators.facts import marketing_contacts
from funnelkit.operators.meetings import classify_meetings
from funnelkit.sources.tables import FunnelInputs


def deals_by_contact(deals: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per contact named by a deal's current version: deals, wins, their first dates and the value won."""
    won = F.col("pipeline_stage") == config.won_stage
    return current_deals(deals).where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.min("create_date").alias("first_deal_date"),
        F.count_if(won).alias("won_deals"),
        F.min(F.when(won, F.col("close_date"))).alias("first_won_date"),
        F.sum(F.when(won, contract_value_expr(config))).alias("won_value"),
    )


def contact_journey(inputs: FunnelInputs, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per marketing contact: inside-sales start, tours, deals, wins, value won and the furthest stage."""
    people = marketing_contacts(inputs.contacts, config).select("contact_id", F.col("create_date").alias("lead_date"))
    tasks = inputs.sales_summary.groupBy("contact_id").agg(F.min("first_task_date").alias("first_task_date"))
    meetings = classify_meetings(inputs.meetings, inputs.engagement_contacts, people, inputs.engagements, (), config)
    tours = meetings.where(F.col("meeting_type") == "Tour").groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("tours"), F.min(utc_date("tour_time")).alias("first_tour_date"))
    joined = people
    for side in (tasks, tours, deals_by_contact(inputs.deals, config)):
        joined = joined.join(side, "contact_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    out = joined.select(
        "contact_id", "lead_date", "first_task_date", count("tours"), "first_tour_date", count("deals"),
        "first_deal_date", count("won_deals"), "first_won_date",
        F.coalesce("won_value", F.lit(0)).cast("decimal(38,2)").alias("won_value"),
    )
    furthest = (
        F.when(F.col("won_deals") > 0, "won").when(F.col("tours") > 0, "tour_created")
        .when(F.col("deals") > 0, "opptys").otherwise("leads")
    )
    return out.withColumn("furthest_stage", furthest)


def inside_sales_effect(
    contacts: DataFrame, summary: DataFrame, deals: DataFrame, config: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Win rates of marketing contacts with and without an inside-sales assignment, per month of creation."""
    assigned = summary.select("contact_id", F.lit(True).alias("assigned")).distinct()
    won = current_deals(deals.select("deal_id", "modified_at", "contact_id", "pipeline_stage")).where(
        F.col("pipeline_stage") == config.won_stage).select("contact_id", F.lit(True).alias("won")).distinct()
    people = marketing_contacts(contacts, config).select("contact_id", F.trunc("create_date", "month").alias("month"))
    joined = people.join(assigned, "contact_id", "left").join(won, "contact_id", "left")
    has, wins = F.col("assigned").isNotNull(), F.col("won").isNotNull()
    counts = joined.groupBy("month").agg(
        F.count_if(has).alias("assigned_contacts"), F.count_if(has & wins).alias("assigned_won"),
        F.count_if(~has).alias("other_contacts"), F.count_if(~has & wins).alias("other_won"),
    )
    rate = lambda side: ratio(F.col(f"{side}_won"), F.col(f"{side}_contacts"))
    return counts.select(
        "month", "assigned_contacts", "assigned_won", rate("assigned").alias("assigned_win_rate"),
        "other_contacts", "other_won", rate("other").alias("other_win_rate"),
        (rate("assigned") - rate("other")).alias("difference"),
    )
