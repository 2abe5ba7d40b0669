"""The funnel fact as it was known at a given time, beside the one known now.

Web visits are known from ``loaded_at``, deal versions from ``modified_at``,
contacts and engagements from ``synced_at``; the other inputs are whole loads
without a time of their own and count in both views.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.calendar import utc_date
from funnelkit.functions.ratios import ratio
from funnelkit.operators import facts
from funnelkit.operators.geography import city_regions
from funnelkit.operators.joins import small_side
from funnelkit.operators.meetings import meeting_rows
from funnelkit.schemas import TOTAL
from funnelkit.sources.tables import FunnelInputs

#: When a row of each input became known.
KNOWN_FROM = {"web_visits": "loaded_at", "deals": "modified_at", "contacts": "synced_at", "engagements": "synced_at"}

#: Flags of a fact row: part of the fact as reported, and of the fact as it is now.
VIEWS = ("reported", "current")


def instant(at: dt.datetime) -> Column:
    """A literal instant; a naive time is taken as UTC, whatever the session's time zone."""
    at = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))


def known_before(inputs: FunnelInputs, at: dt.datetime) -> FunnelInputs:
    """The inputs without the rows that became known at ``at`` or later."""
    return inputs.replace(**{t: getattr(inputs, t).where(F.col(c) < instant(at)) for t, c in KNOWN_FROM.items()})


def _both(now: Column, then: Column, same: Column) -> Column:
    """Rows of one entity: one for both views if it has not changed, else one for each view that has it."""
    view = lambda state, reported, current: F.struct(
        state.alias("state"), F.lit(reported).alias("reported"), F.lit(current).alias("current"))
    apart = F.array(view(now, False, True), view(then, True, False))
    return F.inline(F.when(same, F.array(view(now, True, True))).otherwise(apart))


def _deal_views(deals: DataFrame, at: Column) -> DataFrame:
    """Each deal's newest version now and at ``at``, from one aggregation."""
    names = [c for c in deals.columns if c != "deal_id"]
    version = F.struct("modified_at", *[c for c in names if c != "modified_at"])
    newest = deals.groupBy("deal_id").agg(
        F.max(version).alias("now"), F.max(F.when(F.col("modified_at") < at, version)).alias("then"))
    same = F.col("now.modified_at").eqNullSafe(F.col("then.modified_at"))
    rows = newest.select("deal_id", _both(F.col("now"), F.col("then"), same)).where(F.col("state").isNotNull())
    return rows.select("deal_id", "state.*", *VIEWS)


def _tour_views(inputs: FunnelInputs, at: Column, config: FunnelConfig) -> DataFrame:
    """Each tour of a marketing contact with its latest start now and at ``at``."""
    contacts = facts.marketing_contacts(inputs.contacts, config).withColumn("contact_known", F.col("synced_at") < at)
    engagements = inputs.engagements.withColumn("engagement_known", F.col("synced_at") < at)
    columns = (*facts.TOUR_CONTACT_COLUMNS, "contact_known")
    rows = meeting_rows(inputs.meetings, inputs.engagement_contacts, contacts, engagements, columns, config,
                        ("created_at", "engagement_known")).where(F.col("meeting_type") == "Tour")
    known = F.col("contact_known") & F.col("engagement_known")
    tour = lambda start: F.struct(start.alias("tour_time"))
    booked = rows.groupBy("contact_id", *columns, "created_at").agg(
        tour(F.max("start_time")).alias("now"),
        F.when(F.max(known), tour(F.max(F.when(known, F.col("start_time"))))).alias("then"),
    )
    same = F.col("then").isNotNull() & F.col("now.tour_time").eqNullSafe(F.col("then.tour_time"))
    both = booked.select(*facts.TOUR_CONTACT_COLUMNS, "created_at", _both(F.col("now"), F.col("then"), same))
    return both.where(F.col("state").isNotNull()).select("*", "state.tour_time").drop("state")


def _visit_views(inputs: FunnelInputs, at: Column) -> DataFrame:
    """Distinct visitors per group and view.

    The first-visit cohort is left out: it only splits these groups further,
    which changes no total by visit date.
    """
    regions = small_side(city_regions(inputs.geo).select("city", "region"))
    keys = [*facts.VISIT_KEY, "region"]
    visits = inputs.web_visits.select(*facts.VISIT_KEY, "loaded_at").join(regions, "city")
    single = visits.groupBy(*keys).agg((F.min("loaded_at") < at).alias("reported"))
    groups = single.groupBy(*[k for k in keys if k != "visitor_id"], "reported").agg(F.count(F.lit(1)).alias("visits"))
    return groups.select("*", F.lit(None).cast("date").alias("cohort_date"), F.lit(True).alias("current"))


def fact_views(inputs: FunnelInputs, reported_at: dt.datetime, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of the fact known at ``reported_at`` and of the one known now, from one reading of each input.

    Rows carry the flags ``reported`` and ``current``; event dates, measures
    and values are those of the fact, while traffic has no cohort dates.
    """
    at = instant(reported_at)
    contacts = inputs.contacts.select("*", (F.col("synced_at") < at).alias("reported"), F.lit(True).alias("current"))
    deals = _deal_views(inputs.deals, at)
    parts = [
        facts.spend_facts(inputs.spend, inputs.geo, config).select("*", *[F.lit(True).alias(v) for v in VIEWS]),
        facts.traffic_facts_from_groups(_visit_views(inputs, at), config, VIEWS),
        facts.lead_facts(contacts, inputs.geo, config, VIEWS),
        facts.opportunity_facts(deals, config, deals, VIEWS),
        facts.tour_facts_from_tours(_tour_views(inputs, at, config), inputs.geo, config, VIEWS),
        facts.won_facts(deals, config, deals, VIEWS),
        facts.revenue_facts(deals, config, deals, VIEWS),
    ]
    return reduce(DataFrame.unionByName, parts)


def funnel_restatement(inputs: FunnelInputs, reported_at: dt.datetime, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per past month and measure: the total reported at ``reported_at``, the current one and how far it has moved."""
    rows = fact_views(inputs, reported_at, config).where(F.col("event_date") < utc_date(instant(reported_at)))
    total = lambda view: F.coalesce(F.sum(F.when(F.col(view), F.col("value"))), F.lit(0)).cast(TOTAL).alias(view)
    sums = rows.groupBy(F.col("event_month").alias("month"), "measure").agg(total("reported"), total("current"))
    change = (F.col("current") - F.col("reported")).cast(TOTAL)
    return sums.select("*", change.alias("change"), ratio(change, F.col("reported")).alias("change_share"))
