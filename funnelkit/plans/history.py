"""How the fact has moved: figures restated since they were reported, and rows changed between publications."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.config import MEASURES
from funnelkit.operators import changes, reconciliation, restatement
from funnelkit.operators.facts import counted_by, funnel_facts, traffic_groups_then_and_now
from funnelkit.plans.jobs import build_and_publish, report_fact, up_to_date
from funnelkit.plans.presets import REPORTED_AT
from funnelkit.sources import snapshots
from funnelkit.sources.tables import FunnelInputs
from funnelkit.sources.workspace import job_dir, key_for


def funnel_restatement(spark: SparkSession, root: str, reported_at: dt.datetime = REPORTED_AT) -> DataFrame:
    """How far the totals of past months have moved since ``reported_at``."""
    return restatement.funnel_restatement(FunnelInputs.load(spark, root), reported_at)


def fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Raw totals beside the fact's, per measure, with all that is dropped, uncredited or repeated."""
    return reconciliation.fact_reconciliation(FunnelInputs.load(spark, root), report_fact(spark, root))


def publish_fact_as_known(
    spark: SparkSession, root: str, base: str, at: dt.datetime, traffic: DataFrame | None = None
) -> snapshots.Published:
    """Publishes the fact built on the rows known before ``at``, dated by that time.

    ``traffic`` may pass the traffic groups of the visits known then.
    """
    fact = funnel_facts(restatement.known_before(FunnelInputs.load(spark, root), at), by_date=True, traffic=traffic)
    return snapshots.publish(spark, base, {"fact": (fact, ("measure",))}, at, values={"fact": MEASURES})


def _checksums(spark: SparkSession, published: snapshots.Published) -> DataFrame:
    """Checksums of a published fact's parts; they are computed once and stored beside it."""
    base = f"{published.base}/checksums/{published.run_id}"
    stored = snapshots.current(spark, base)
    if stored is None:
        sums = changes.part_checksums(snapshots.read_published(spark, published, "fact"))
        stored = snapshots.publish(spark, base, {"parts": (sums.coalesce(1), ())}, dt.datetime.now(dt.timezone.utc))
    return snapshots.read_published(spark, stored, "parts")


def changes_between(spark: SparkSession, old: snapshots.Published, new: snapshots.Published) -> DataFrame:
    """Fact rows that publication ``new`` adds to ``old`` and removes from it."""
    facts = [snapshots.read_published(spark, p, "fact") for p in (old, new)]
    return changes.fact_changes(*facts, *[_checksums(spark, p) for p in (old, new)])


def fact_changes(spark: SparkSession, root: str, since: dt.datetime = REPORTED_AT) -> DataFrame:
    """Changes of the current fact against the one built on what was known before ``since``.

    If both facts are to be built, their traffic comes from one pass over the visits.
    """
    held = []

    def traffic(inputs: FunnelInputs) -> DataFrame:
        known = F.col(restatement.KNOWN_FROM["web_visits"]) < restatement.instant(since)
        held.append(traffic_groups_then_and_now(inputs.web_visits, inputs.geo, known).persist(StorageLevel.DISK_ONLY))
        return counted_by(held[0], "visits")

    new = up_to_date(spark, root) or build_and_publish(spark, root, job_dir(spark, "snapshots", key_for(root)), traffic=traffic)
    known = counted_by(held[0], "known_visits") if held else None
    old = publish_fact_as_known(spark, root, job_dir(spark, "fact_as_known", key_for(root)), since, known)
    for groups in held:
        groups.unpersist()
    return changes_between(spark, old, new)
