"""Tours and intro calls from CRM meetings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig

EXTRACT_CONTACT_COLUMNS = ("email", "service", "location", "analytics_source")


def meeting_rows(
    meetings: DataFrame,
    engagement_contacts: DataFrame,
    contacts: DataFrame,
    engagements: DataFrame,
    contact_columns: Sequence[str] = EXTRACT_CONTACT_COLUMNS,
    config: FunnelConfig = DEFAULT_CONFIG,
    engagement_columns: Sequence[str] = ("created_at",),
) -> DataFrame:
    """Tours and intro calls joined to their engagement and contacts, one row per meeting and contact.

    Keeps meetings whose lower-cased title holds the tour or the call
    phrase; the tour phrase makes a 'Tour', anything else kept a 'Call'.
    Meetings are filtered before the joins; meetings, engagements and links
    all join on engagement_id, so they share one partitioning, and only the
    join to contacts re-shuffles.
    """
    title = F.lower(F.col("title"))
    kept = meetings.where(
        title.contains(config.tour_phrase) | title.contains(config.call_phrase)
    ).select(
        "engagement_id",
        "start_time",
        F.when(title.contains(config.tour_phrase), F.lit("Tour")).otherwise(F.lit("Call")).alias("meeting_type"),
    )
    created = engagements.select("engagement_id", *engagement_columns)
    links = engagement_contacts.select("engagement_id", "contact_id")
    people = contacts.select("contact_id", *contact_columns)
    return kept.join(created, "engagement_id").join(links, "engagement_id").join(people, "contact_id")


def classify_meetings(
    meetings: DataFrame,
    engagement_contacts: DataFrame,
    contacts: DataFrame,
    engagements: DataFrame,
    contact_columns: Sequence[str] = EXTRACT_CONTACT_COLUMNS,
    config: FunnelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Latest start per (contact, meeting type, engagement creation time).

    ``contact_columns`` are carried through the grouping: contact_id is
    unique in contacts, so they never split a group.
    """
    joined = meeting_rows(meetings, engagement_contacts, contacts, engagements, contact_columns, config)
    keys = ["contact_id", *contact_columns, "meeting_type", "created_at"]
    return joined.groupBy(*keys).agg(F.max("start_time").alias("tour_time"))


def meeting_extract(
    meetings: DataFrame,
    engagement_contacts: DataFrame,
    contacts: DataFrame,
    engagements: DataFrame,
    config: FunnelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Tours and calls with the contact's stored email, service, location and first-touch source."""
    return classify_meetings(meetings, engagement_contacts, contacts, engagements, config=config).select(
        "contact_id", *EXTRACT_CONTACT_COLUMNS, "meeting_type", "created_at", "tour_time"
    )
