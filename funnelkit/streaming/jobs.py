"""Streaming jobs over an input folder as runnable (spark, root) entry points.

The input folder's table file is streamed; state, checkpoints and results
live in the job's folder under the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.sources.workspace import job_dir, key_for
from funnelkit.streaming import crm, visits


def daily_visitors_stream(spark: SparkSession, root: str) -> DataFrame:
    return visits.daily_visitors(spark, root, job_dir(spark, "daily_visitors_stream", key_for(root)))


def late_arrival_monitor(spark: SparkSession, root: str) -> DataFrame:
    return visits.late_arrivals(spark, root, job_dir(spark, "late_arrival_monitor", key_for(root)))


def lead_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    return crm.lead_counts_stream(spark, root, job_dir(spark, "lead_counts_stream", key_for(root)))


def deal_state_stream(spark: SparkSession, root: str) -> DataFrame:
    return crm.deal_state_stream(spark, root, job_dir(spark, "deal_state_stream", key_for(root)))
