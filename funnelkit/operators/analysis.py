"""Analyses over the fact that the dashboard does not show: by site and product,
by paid channel, by cohort, acquisition costs by city and period, and
period-to-date comparisons. Each is one conditional aggregation of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.config import ReportParams
from funnelkit.functions.ratios import ratio
from funnelkit.operators.reports import funnel_stage_list, kpi_inputs, kpis_from_inputs, measure_sum, select_facts
from funnelkit.schemas import TOTAL


def _zero(c):
    return F.coalesce(c, F.lit(0))


def funnel_by_city_product(facts: DataFrame, params: ReportParams) -> DataFrame:
    """Stage totals for every (city, credited product), with won over leads."""
    stages = funnel_stage_list(params)
    picked = select_facts(facts, params).where(F.col("measure").isin(stages))
    out = picked.groupBy("city", "product").agg(
        *[_zero(measure_sum(s)).cast("double").alias(s) for s in stages]
    )
    return out.withColumn("lead_to_won", F.when(F.col("leads") != 0, ratio(F.col("won"), F.col("leads"))))


def paid_vs_organic_funnel(facts: DataFrame, params: ReportParams) -> DataFrame:
    """Stage totals split by the paid flag (null its own group)."""
    stages = funnel_stage_list(params)
    picked = select_facts(facts, params).where(F.col("measure").isin(stages))
    return picked.groupBy("is_paid", F.col("measure").alias("stage")).agg(
        F.sum("value").cast("double").alias("total")
    )


def cohort_conversion_monthly(facts: DataFrame) -> DataFrame:
    """Per lead-cohort month: leads, opportunities, wins and revenue whenever they happened."""
    measures = ["leads", "opptys", "won", "deal_revenue"]
    picked = facts.where(F.col("measure").isin(measures) & F.col("cohort_month").isNotNull())
    out = picked.groupBy("cohort_month").agg(
        _zero(measure_sum("leads")).cast("double").alias("leads"),
        _zero(measure_sum("opptys")).cast("double").alias("opptys"),
        _zero(measure_sum("won")).cast("double").alias("won"),
        _zero(measure_sum("deal_revenue")).cast(TOTAL).alias("deal_revenue"),
    )
    return out.withColumn("lead_to_won", F.when(F.col("leads") != 0, ratio(F.col("won"), F.col("leads"))))


def spend_by_city_month(facts: DataFrame) -> DataFrame:
    """Exact marketing spend per event month and city, with the number of fact rows."""
    return (
        facts.where(F.col("measure") == "marketing_spend")
        .groupBy(F.col("event_month").alias("month"), "city")
        .agg(F.sum("value").cast(TOTAL).alias("spend"), F.count(F.lit(1)).alias("rows"))
    )


def cost_per_lead_by_city_quarter(facts: DataFrame) -> DataFrame:
    """Spend, leads and spend per lead per event quarter and city."""
    picked = facts.where(F.col("measure").isin("marketing_spend", "leads") & F.col("event_date").isNotNull())
    out = picked.groupBy(F.col("event_quarter").alias("quarter"), "city").agg(
        _zero(measure_sum("marketing_spend")).cast(TOTAL).alias("spend"),
        _zero(measure_sum("leads")).cast("double").alias("leads"),
    )
    return out.withColumn("cost_per_lead", F.when(F.col("leads") != 0, ratio(F.col("spend"), F.col("leads"))))


def roas_by_product_quarter(facts: DataFrame) -> DataFrame:
    """Won contract value over spend per event quarter and credited product."""
    picked = facts.where(
        F.col("measure").isin("marketing_spend", "deal_revenue") & F.col("event_date").isNotNull()
    )
    out = picked.groupBy(F.col("event_quarter").alias("quarter"), "product").agg(
        _zero(measure_sum("marketing_spend")).cast(TOTAL).alias("spend"),
        _zero(measure_sum("deal_revenue")).cast(TOTAL).alias("revenue"),
    )
    return out.withColumn("roas", F.when(F.col("spend") != 0, ratio(F.col("revenue"), F.col("spend"))))


def month_to_date(facts: DataFrame, params: ReportParams, measure: str = "leads") -> DataFrame:
    """One measure per event month up to the as-of day of month, beside the full month."""
    day = params.as_of.day
    picked = select_facts(facts, params, "event").where(F.col("measure") == measure)
    out = picked.groupBy(F.col("event_month").alias("month")).agg(
        _zero(F.sum(F.when(F.col("day_of_month") <= day, F.col("value")))).cast("double").alias(f"{measure}_to_date"),
        _zero(F.sum("value")).cast("double").alias(f"{measure}_full"),
    )
    return out.withColumn(
        "to_date_share",
        F.when(F.col(f"{measure}_full") != 0, ratio(F.col(f"{measure}_to_date"), F.col(f"{measure}_full"))),
    )


def new_vs_returning_traffic(facts: DataFrame) -> DataFrame:
    """Web traffic per event month on first-visit days versus return visits."""
    traffic = facts.where(F.col("measure") == "web_traffic")
    first_day = F.col("cohort_date") == F.col("event_date")
    return traffic.groupBy(F.col("event_month").alias("month")).agg(
        _zero(F.sum(F.when(first_day, F.col("value")))).cast("double").alias("new_visits"),
        _zero(F.sum(F.when(~F.coalesce(first_day, F.lit(False)), F.col("value")))).cast("double").alias(
            "returning_visits"
        ),
    )


def traffic_cohort_matrix(facts: DataFrame) -> DataFrame:
    """Web traffic per (first-visit month, event month) with the whole months between them."""
    traffic = facts.where(F.col("measure") == "web_traffic")
    out = traffic.groupBy("cohort_month", "event_month").agg(F.sum("value").cast("double").alias("traffic"))
    months_after = (
        (F.year("event_month") - F.year("cohort_month")) * 12 + F.month("event_month") - F.month("cohort_month")
    ).cast("int")
    return out.select("cohort_month", "event_month", months_after.alias("months_after"), "traffic")


def kpi_trend(facts: DataFrame, params: ReportParams) -> DataFrame:
    """The eight KPI tiles per event period of the grain."""
    period = f"event_{params.grain}"
    picked = select_facts(facts, params, "event")
    inputs = kpi_inputs(picked, [F.col(period).alias(params.grain)])
    return kpis_from_inputs(inputs, [params.grain])


def tour_outcomes_monthly(
    tours: DataFrame, current_deals: DataFrame, geo: DataFrame, won_stage: str = "Closed Won",
    unspecified: str = "Not Specified",
) -> DataFrame:
    """Tours per month of their start and site city, and how many were followed by a deal or a win.

    ``tours`` has contact_id, location_id and tour_time (tours without a
    start are left out). A tour is followed by a deal when any current deal
    of the contact was created on or after the tour's UTC date, and by a win
    when a Closed Won deal of the contact closed on or after it. Deals are
    first reduced to one row per contact (latest creation, latest winning
    close), so the join never multiplies tours.
    """
    from funnelkit.functions.calendar import utc_date

    per_contact = current_deals.groupBy("contact_id").agg(
        F.max("create_date").alias("last_deal"),
        F.max(F.when(F.col("pipeline_stage") == won_stage, F.col("close_date"))).alias("last_win"),
    )
    sites = geo.select("location_id", F.col("city").alias("site_city"))
    dated = tours.where(F.col("tour_time").isNotNull()).select(
        "contact_id", "location_id", utc_date("tour_time").alias("tour_date")
    )
    joined = dated.join(per_contact, "contact_id", "left").join(sites, "location_id", "left")
    out = joined.groupBy(
        F.trunc("tour_date", "month").alias("month"),
        F.coalesce(F.col("site_city"), F.lit(unspecified)).alias("city"),
    ).agg(
        F.count(F.lit(1)).alias("tours"),
        F.count_if(F.col("last_deal") >= F.col("tour_date")).alias("tours_with_deal"),
        F.count_if(F.col("last_win") >= F.col("tour_date")).alias("tours_won"),
    )
    return out.select(
        "month", "city", "tours", "tours_with_deal", "tours_won",
        ratio(F.col("tours_with_deal"), F.col("tours")).alias("deal_rate"),
        ratio(F.col("tours_won"), F.col("tours")).alias("win_rate"),
    )


def deal_cycle_times(current_deals: DataFrame, config=None) -> DataFrame:
    """Days from contact creation to close for won marketing deals, per site city and stated product.

    Returns deals, mean_days and the exact median and 90th percentile
    (linear interpolation), ranked across range slices so a segment holding
    most deals is still spread over many tasks. Deals missing either date
    are left out; null city or product read as unspecified.
    """
    from funnelkit.config import DEFAULT_CONFIG
    from funnelkit.functions.text import strip_word
    from funnelkit.operators.quantiles import exact_quantiles

    config = config or DEFAULT_CONFIG
    won = current_deals.where(
        (F.col("acquisition_channel") == config.marketing_channel)
        & (F.col("pipeline_stage") == config.won_stage)
        & F.col("close_date").isNotNull()
        & F.col("contact_create_date").isNotNull()
    ).select(
        F.struct(
            F.coalesce(F.col("city"), F.lit(config.unspecified)).alias("city"),
            F.coalesce(strip_word("product", config.brand_word), F.lit(config.unspecified)).alias("product"),
        ).alias("segment"),
        F.datediff("close_date", "contact_create_date").cast("double").alias("days"),
    )
    counted = won.groupBy("segment", "days").agg(F.count(F.lit(1)).alias("c"))
    quantiles = exact_quantiles(counted, "segment", "days", "c", (0.5, 0.9))
    means = won.groupBy(F.col("segment").alias("m_segment")).agg(F.avg("days").alias("mean_days"))
    joined = quantiles.join(means, quantiles.segment == means.m_segment)
    return joined.select(
        F.col("segment.city").alias("city"), F.col("segment.product").alias("product"),
        F.col("n").alias("deals"), "mean_days", F.col("q0").alias("median_days"), F.col("q1").alias("p90_days"),
    )


def lead_source_funnel(
    contacts: DataFrame, current_deals: DataFrame, tours: DataFrame, config=None
) -> DataFrame:
    """Leads, tours, opportunities, wins and won contract value per first-touch analytics source.

    Leads are marketing contacts; tours are theirs (``tours`` has
    contact_id); opportunities and wins are current marketing deals, placed
    by their contact's source (unknown contacts read as unspecified). Each
    part is reduced per source before one union and one grouping, so no
    join multiplies rows.
    """
    from funnelkit.config import DEFAULT_CONFIG
    from funnelkit.operators.deals import contract_value_expr

    config = config or DEFAULT_CONFIG
    source = F.coalesce(F.col("analytics_source"), F.lit(config.unspecified))
    sources = contacts.select("contact_id", source.alias("source"))
    zero = F.lit(0).cast("long")
    none = F.lit(0).cast("decimal(38,2)")
    leads = contacts.where(F.col("acquisition_channel") == config.marketing_channel).groupBy(
        source.alias("source")).agg(F.count(F.lit(1)).alias("leads"))
    deals = current_deals.where(F.col("acquisition_channel") == config.marketing_channel).select(
        "contact_id", (F.col("pipeline_stage") == config.won_stage).alias("won"),
        contract_value_expr(config).alias("value"),
    )
    placed = deals.join(sources, "contact_id", "left").groupBy(
        F.coalesce(F.col("source"), F.lit(config.unspecified)).alias("source")
    ).agg(
        F.count(F.lit(1)).alias("opptys"),
        F.count_if(F.col("won")).alias("won"),
        F.coalesce(F.sum(F.when(F.col("won"), F.col("value"))), none).alias("revenue"),
    )
    toured = tours.join(sources, "contact_id").groupBy("source").agg(F.count(F.lit(1)).alias("tours"))
    parts = [
        leads.select("source", "leads", zero.alias("tours"), zero.alias("opptys"), zero.alias("won"), none.alias("revenue")),
        toured.select("source", zero.alias("leads"), "tours", zero.alias("opptys"), zero.alias("won"), none.alias("revenue")),
        placed.select("source", zero.alias("leads"), zero.alias("tours"), "opptys", "won",
                      F.col("revenue").cast("decimal(38,2)").alias("revenue")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out = union.groupBy("source").agg(*[F.sum(c).alias(c) for c in ("leads", "tours", "opptys", "won")],
                                      F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    return out.withColumn("lead_to_won", F.when(F.col("leads") != 0, ratio(F.col("won"), F.col("leads"))))
