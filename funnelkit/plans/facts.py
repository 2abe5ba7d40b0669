"""Jobs that build the fact, its row sets and the reference tables from raw inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import dimensions, geography, meetings, visitors
from funnelkit.operators import deals as deal_ops
from funnelkit.operators import facts as fact_ops
from funnelkit.plans.presets import OUTLOOK_MONTH
from funnelkit.sources.tables import FunnelInputs, read_table


def inputs(spark: SparkSession, root: str) -> FunnelInputs:
    return FunnelInputs.load(spark, root)


def funnel_fact(spark: SparkSession, root: str) -> DataFrame:
    """The whole fact as one lazy plan over the raw inputs."""
    return fact_ops.funnel_facts(inputs(spark, root))


def city_regions(spark: SparkSession, root: str) -> DataFrame:
    return geography.city_regions(read_table(spark, root, "geo"))


def geo_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return geography.geo_conflicts(read_table(spark, root, "geo"))


def market_city(spark: SparkSession, root: str) -> DataFrame:
    return geography.market_city(read_table(spark, root, "spend"))


def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    spend = read_table(spark, root, "spend")
    visits = read_table(spark, root, "web_visits")
    contacts = read_table(spark, root, "contacts")
    deals = read_table(spark, root, "deals")
    return dimensions.calendar_attributes(
        [
            (spend, "campaign_date"),
            (visits, "visit_date"),
            (contacts, "create_date"),
            (deals, "create_date"),
            (deals, "contact_create_date"),
            (deals, "close_date"),
        ]
    )


def product_allocation(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.product_allocation(
        read_table(spark, root, "web_visits"), read_table(spark, root, "contacts"), read_table(spark, root, "deals")
    )


def contract_values(spark: SparkSession, root: str) -> DataFrame:
    return deal_ops.contract_values(read_table(spark, root, "deals"))


def visitor_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return visitors.visitor_cohorts(read_table(spark, root, "web_visits"))


def meeting_extract(spark: SparkSession, root: str) -> DataFrame:
    i = inputs(spark, root)
    return meetings.meeting_extract(i.meetings, i.engagement_contacts, i.contacts, i.engagements)


def meeting_type_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Tours and intro calls per UTC month of creation, with their distinct contacts."""
    from funnelkit.functions.calendar import utc_date

    extract = meeting_extract(spark, root)
    return extract.groupBy(F.trunc(utc_date("created_at"), "month").alias("month"), "meeting_type").agg(
        F.count(F.lit(1)).alias("meetings"), F.count_distinct("contact_id").alias("contacts")
    )


def spend_facts(spark: SparkSession, root: str) -> DataFrame:
    return fact_ops.spend_facts(read_table(spark, root, "spend"), read_table(spark, root, "geo"))


def traffic_facts(spark: SparkSession, root: str) -> DataFrame:
    return fact_ops.traffic_facts(read_table(spark, root, "web_visits"), read_table(spark, root, "geo"))


def lead_facts(spark: SparkSession, root: str) -> DataFrame:
    return fact_ops.lead_facts(read_table(spark, root, "contacts"), read_table(spark, root, "geo"))


def opportunity_facts(spark: SparkSession, root: str) -> DataFrame:
    return fact_ops.opportunity_facts(read_table(spark, root, "deals"))


def tour_facts(spark: SparkSession, root: str) -> DataFrame:
    i = inputs(spark, root)
    return fact_ops.tour_facts(i.meetings, i.engagement_contacts, i.contacts, i.engagements, i.geo)


def won_facts(spark: SparkSession, root: str) -> DataFrame:
    return fact_ops.won_facts(read_table(spark, root, "deals"))


def revenue_facts(spark: SparkSession, root: str) -> DataFrame:
    return fact_ops.revenue_facts(read_table(spark, root, "deals"))


def scoped_lead_facts(spark: SparkSession, root: str) -> DataFrame:
    """Lead rows for core-site cities and known products, outreach-sourced contacts left out."""
    from funnelkit.operators.scoping import scope_contacts

    contacts = read_table(spark, root, "contacts")
    geo = read_table(spark, root, "geo")
    return fact_ops.lead_facts(scope_contacts(contacts, geo), geo)


def visitor_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly first-visit cohorts and the share of their visitors active in each later week."""
    return visitors.visitor_retention(read_table(spark, root, "web_visits"), "week")


def tour_outcomes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Marketing tours per start month and site city, with the share followed by a deal and by a win."""
    from funnelkit.operators.analysis import tour_outcomes_monthly as outcomes

    i = inputs(spark, root)
    booked = fact_ops.tours(i.meetings, i.engagement_contacts, i.contacts, i.engagements)
    return outcomes(booked, deal_ops.current_deals(i.deals), i.geo)


def spend_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Exact spend per raw market text, the city it is placed in, and whether it is placed at all."""
    return geography.spend_by_market(read_table(spark, root, "spend"))


def deal_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    """Days from contact creation to close of won marketing deals, per site city and stated product."""
    from funnelkit.operators.analysis import deal_cycle_times as cycle_times

    return cycle_times(deal_ops.current_deals(read_table(spark, root, "deals")))


def lead_source_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Leads, tours, opportunities, wins and won contract value per first-touch analytics source."""
    from funnelkit.operators.analysis import lead_source_funnel as by_source

    i = inputs(spark, root)
    booked = fact_ops.tours(i.meetings, i.engagement_contacts, i.contacts, i.engagements)
    return by_source(i.contacts, deal_ops.current_deals(i.deals), booked)


def open_deals_month_end(spark: SparkSession, root: str) -> DataFrame:
    """Deals open at each month end per stage, with their contract value."""
    from funnelkit.operators.backlog import open_deals_month_end as month_ends

    return month_ends(read_table(spark, root, "deals"))


def contact_journey(spark: SparkSession, root: str) -> DataFrame:
    """One row per marketing contact with its tasks, tours, deals and wins."""
    from funnelkit.operators.journey import contact_journey as journey

    return journey(inputs(spark, root))


def engagement_credit(spark: SparkSession, root: str) -> DataFrame:
    """Wins and revenue credited to the calls, emails, meetings and tasks that came before the close."""
    from funnelkit.operators.credit import engagement_credit as credit

    return credit(*[read_table(spark, root, t) for t in ("deals", "engagement_contacts", "engagements")])


def cohort_outlook(spark: SparkSession, root: str, last_month: dt.date | None = OUTLOOK_MONTH) -> DataFrame:
    """Wins of each monthly lead cohort and how many it will end up with; without a month, the last full one."""
    from funnelkit.operators.outlook import cohort_outlook as outlook

    this_month = dt.datetime.now(dt.timezone.utc).date().replace(day=1)
    return outlook(read_table(spark, root, "deals"), last_month or (this_month - dt.timedelta(days=1)).replace(day=1))
