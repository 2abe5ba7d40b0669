"""Web-analytics session jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import sessions
from funnelkit.sources.tables import read_table


def session_locations(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_locations(read_table(spark, root, "sessions"), read_table(spark, root, "hits"))


def campaign_reallocation(spark: SparkSession, root: str) -> DataFrame:
    return sessions.campaign_reallocation(session_locations(spark, root))


def campaign_traffic_facts(spark: SparkSession, root: str) -> DataFrame:
    return sessions.campaign_traffic_facts(campaign_reallocation(spark, root), read_table(spark, root, "geo"))


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Steps from page to page within a session."""
    from funnelkit.operators.pages import page_flow as flow

    return flow(read_table(spark, root, "sessions"), read_table(spark, root, "hits"))
