"""What recent lead cohorts will come to, judged by how older ones grew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.operators.deals import current_deals
from funnelkit.operators.facts import won_deals


def _months(later: Column, earlier: Column) -> Column:
    return F.months_between(later, earlier).cast("int")


def cohort_outlook(deals: DataFrame, last_month: dt.date, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wins per monthly lead cohort up to ``last_month``, and how many it will have at the first cohort's age.

    Wins are counted by cohort and age in months. The growth from one age to
    the next is the ratio of all wins up to the two ages, over the cohorts old
    enough to show both. A cohort's expected wins are those it has, times the
    growth over all ages it has yet to pass. Deals without a close date or a
    contact date are left out. All but the first count works on one row for
    each cohort and age, however many deals there are.
    """
    last = F.lit(last_month).cast("date")
    dated = won_deals(current_deals(deals), config).select(
        F.trunc("contact_create_date", "month").alias("cohort_month"), F.trunc("close_date", "month").alias("event_month"))
    wins = dated.where(F.col("cohort_month").isNotNull() & (F.col("event_month") <= last)).groupBy(
        "cohort_month", F.greatest(_months(F.col("event_month"), F.col("cohort_month")), F.lit(0)).alias("age")
    ).agg(F.count(F.lit(1)).alias("won"))

    # A cohort shows the growth from age a to a + 1 if it is older than a.
    shown = wins.withColumn("oldest", _months(last, F.col("cohort_month")) - 1).where(F.col("oldest") >= F.greatest(F.col("age") - 1, F.lit(0)))
    steps = shown.select("age", "won", F.explode(F.sequence(F.greatest(F.col("age") - 1, F.lit(0)), F.col("oldest"))).alias("age_months"))
    up_to = F.sum(F.when(F.col("age") <= F.col("age_months"), F.col("won")))
    growth = steps.groupBy("age_months").agg(F.try_divide(F.sum("won").cast("double"), up_to.cast("double")).alias("growth"))

    first = wins.agg(F.min("cohort_month").alias("first")).where(F.col("first") <= last)
    cohorts = first.select(F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("cohort_month"))
    totals = wins.groupBy("cohort_month").agg(F.sum("won").alias("won"))
    # There is one cohort of each age, so the growth still to come is the product over this and all older cohorts.
    to_come = F.product(F.coalesce("growth", F.lit(1.0))).over(Window.orderBy("cohort_month").rowsBetween(Window.unboundedPreceding, 0))
    won = F.coalesce("won", F.lit(0))
    return cohorts.withColumn("age_months", _months(last, F.col("cohort_month"))).join(totals, "cohort_month", "left").join(
        growth, "age_months", "left"
    ).select("cohort_month", "age_months", won.alias("won"), (won * to_come).alias("expected_won"))
