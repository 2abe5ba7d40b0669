"""Stored daily summaries and the questions that they answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import summaries
from funnelkit.sources import snapshots
from funnelkit.sources.tables import fingerprint, read_table
from funnelkit.sources.workspace import job_dir, key_for

VISITOR_PRODUCTS = ("Team", "Share")


def refresh_visitor_summaries(spark: SparkSession, web_visits: DataFrame, base: str) -> DataFrame:
    """Brings the stored visitor summaries up to date and returns them.

    Only visits loaded since the last refresh are summarised, and only the
    months that they fall in are written again. If the rows loaded before have
    changed in number, history was corrected and all summaries are made anew.
    """
    previous = snapshots.current(spark, base)
    fresh, carried, seen = web_visits, (), 0
    if previous is not None:
        done = snapshots.read_published(spark, previous, "progress").first()
        later = F.col("loaded_at") > F.timestamp_micros(F.lit(done.loaded_through_us))
        if web_visits.where(~later).count() == done.visits:
            fresh, carried, seen = web_visits.where(later), previous.slices["visitors"], done.visits
    arrived = fresh.agg(F.count(F.lit(1)), F.max(F.unix_micros("loaded_at"))).first()
    if previous is not None and seen and not arrived[0]:
        return snapshots.read_published(spark, previous, "visitors").drop("month")
    # Rows that arrive while this runs are left to the next refresh.
    fresh = fresh.where(F.unix_micros("loaded_at") <= F.lit(arrived[1]))
    month = F.trunc("visit_date", "month")
    new = summaries.visitor_summaries(fresh)
    if carried:
        months = {r[0].isoformat() for r in fresh.select(month).distinct().collect()}  # bounded by the calendar
        carried = [f for f in carried if snapshots.slice_value(f) not in months]
        stored = snapshots.read_published(spark, previous, "visitors").drop("month").where(month.isin([dt.date.fromisoformat(m) for m in months]))
        new = summaries.merge_visitor_summaries(stored, new)
    progress = spark.createDataFrame([(arrived[1], seen + arrived[0])], "loaded_through_us long, visits long")
    published = snapshots.publish(spark, base, {"progress": (progress, ())}, dt.datetime.now(dt.timezone.utc),
                                  sliced={"visitors": (new.withColumn("month", month), "month", list(carried))})
    return snapshots.read_published(spark, published, "visitors").drop("month")


def visitors_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per city in every four weeks ending on a Sunday, from the stored daily summaries."""
    base = job_dir(spark, "visitor_summaries", key_for(root))
    daily = refresh_visitor_summaries(spark, read_table(spark, root, "web_visits"), base)
    periods = summaries.four_week_periods(daily, "visit_date")
    found = summaries.visitors_between(daily, periods, VISITOR_PRODUCTS)
    return found.where(F.col("last_seen") > F.date_add("last_date", -7)).drop("last_seen")


def refresh_response_summaries(spark: SparkSession, root: str, base: str) -> DataFrame:
    """The stored summaries of response times, made anew only when the assignments' files have changed."""
    stored, files = snapshots.current(spark, base), fingerprint(spark, root, ["sales_summary"])
    if stored is None or snapshots.read_published(spark, stored, "sources").first().fingerprint != files:
        tables = {
            "responses": (summaries.response_summaries(read_table(spark, root, "sales_summary")), ()),
            "sources": (spark.createDataFrame([(files,)], "fingerprint string"), ()),
        }
        stored = snapshots.publish(spark, base, tables, dt.datetime.now(dt.timezone.utc))
    return snapshots.read_published(spark, stored, "responses")


def response_quantiles_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of hours to the first completed task per review in every twelve months, from stored summaries."""
    daily = refresh_response_summaries(spark, root, job_dir(spark, "response_summaries", key_for(root)))
    found = summaries.quartiles_between(daily, summaries.twelve_month_periods(daily, "first_task_date"))
    last_month = F.trunc("last_date", "month")
    return found.where(F.col("last_seen") >= last_month).select(last_month.alias("last_month"), "review", "n",
                                                                *summaries.QUARTILES)
