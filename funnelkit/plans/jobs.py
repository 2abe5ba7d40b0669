"""Batch jobs with outputs: fact publication and scheduled refresh, the clean
web-visits ingest, CRM upserts and the quality log.

Outputs live under the session's shared checkpoint folder
(``funnelkit.sources.workspace``), one folder per job and input location.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.config import MEASURES
from funnelkit.operators import gaps, geography, people, quality, upserts
from funnelkit.operators.facts import funnel_facts
from funnelkit.plans.presets import GAPS_AS_OF
from funnelkit.schemas import FACT_COLUMNS, INPUT_SCHEMAS, TOTAL
from funnelkit.sources import keyed, snapshots
from funnelkit.sources.tables import (
    FunnelInputs, SchemaMismatch, check_schema, file_schema, file_versions, fingerprint, read_table, table_files,
)
from funnelkit.sources.workspace import job_dir, key_for, new_run_id

log = logging.getLogger(__name__)

SNAPSHOT_MAX_AGE = dt.timedelta(hours=24)

#: Tables that the fact is built from.
FACT_INPUTS = ["geo", "spend", "web_visits", "contacts", "deals", "engagements", "meetings", "engagement_contacts"]


def snapshot_base(spark: SparkSession, root: str) -> str:
    return job_dir(spark, "snapshots", key_for(root))


def build_and_publish(
    spark: SparkSession, root: str, base: str, published_at: dt.datetime | None = None,
    traffic: Callable[[FunnelInputs], DataFrame] | None = None,
) -> snapshots.Published:
    """Validates the inputs, rebuilds the fact and publishes it with both sales tables.

    The fact is partitioned by measure and sorted by event date within its
    files; cities with more than one region are logged and published
    beside the fact as ``geo_conflicts``. The fingerprint of the input files is
    kept with it, by which reports see whether the fact is up to date.
    ``traffic`` may give the inputs' traffic groups, for a job that needs them too.
    """
    sources = spark.createDataFrame([(fingerprint(spark, root, FACT_INPUTS),)], "fingerprint string")
    inputs = FunnelInputs.load(spark, root)
    conflicts = geography.geo_conflicts(inputs.geo)
    for row in conflicts.collect():  # the location hierarchy is a small dimension
        log.warning("city %r is listed under %d regions (%s); its spend and traffic rows repeat per region",
                    row.city, row.pairs, row.regions)
    tables = {
        "fact": (funnel_facts(inputs, by_date=True, traffic=traffic and traffic(inputs)), ("measure",)),
        "sales_summary": (inputs.sales_summary, ()),
        "sales_detail": (inputs.sales_detail, ()),
        "geo_conflicts": (conflicts, ()),
    }
    when = published_at or dt.datetime.now(dt.timezone.utc)
    published = snapshots.publish(spark, base, tables, when, values={"fact": MEASURES})
    snapshots.publish(spark, _sources_base(published), {"sources": (sources, ())}, when)
    return published


def _sources_base(published: snapshots.Published) -> str:
    return f"{published.base}/sources/{published.run_id}"


def up_to_date(spark: SparkSession, root: str) -> snapshots.Published | None:
    """The published fact, if it was built from the input files as they are now."""
    published = snapshots.current(spark, snapshot_base(spark, root))
    sources = snapshots.current(spark, _sources_base(published)) if published else None
    if sources is None:
        return None
    built_from = snapshots.read_published(spark, sources, "sources").first().fingerprint
    return published if built_from == fingerprint(spark, root, FACT_INPUTS) else None


def report_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact that reports read: the published one while it is up to date, else a plan over the raw inputs.

    Without a fresh publication a report still computes only the measures that it needs.
    """
    published = up_to_date(spark, root)
    if published is None:
        return funnel_facts(FunnelInputs.load(spark, root))
    return snapshots.read_published(spark, published, "fact").select(*FACT_COLUMNS)


def funnel_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of the fact from raw inputs; returns the published fact."""
    published = build_and_publish(spark, root, snapshot_base(spark, root))
    return snapshots.read_published(spark, published, "fact").select(*FACT_COLUMNS)


def measure_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("measure").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("value").cast(TOTAL).alias("total")
    )


def refresh_snapshot(
    spark: SparkSession, root: str, base: str, now: dt.datetime, max_age: dt.timedelta = SNAPSHOT_MAX_AGE
) -> tuple[snapshots.Published, bool]:
    """Rebuilds only when no snapshot exists or the newest is older than ``max_age``.

    Returns the snapshot current after the run and whether it was rebuilt.
    """
    current = snapshots.current(spark, base)
    if current is not None and now - current.published_at <= max_age:
        return current, False
    return build_and_publish(spark, root, base, now), True


def funnel_snapshot_refresh(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Scheduled entry point; returns rows and total per measure of the published fact."""
    now = now or dt.datetime.now(dt.timezone.utc)
    published, _ = refresh_snapshot(spark, root, snapshot_base(spark, root), now)
    return measure_summary(snapshots.read_published(spark, published, "fact"))


INGESTED_SCHEMA = "generation long, batch string, file string, version string"


def ingest_web_visits(spark: SparkSession, files: list[str], target: str, whole: bool = False) -> dict:
    """Validates and loads web visit files into ``<target>/clean`` and ``<target>/quarantine``.

    Files whose schema differs are rejected whole. Passing rows are collapsed
    to distinct rows with a copy count and written partitioned by batch and
    visit_date. All files of a run are one batch, which counts only once it is
    logged in ``<target>/ingested``: what a stopped run has written is never
    read. Files logged before are skipped, unless one of them was written anew
    since; then all files are loaded into a new generation that replaces the
    earlier batches. ``whole`` says that ``files`` are all of the table, so a
    logged file that is no longer among them does the same.
    """
    versions = file_versions(spark, files)
    log_rows = _live_batches(spark, target).select("generation", "file", "version").collect()  # one row per input file
    done = {r.file: r.version for r in log_rows}
    generation = max((r.generation for r in log_rows), default=0)
    if any(versions.get(f, None if whole else v) != v for f, v in done.items()):
        done, generation = {}, generation + 1
    fresh = [f for f in files if f not in done]
    accepted, rejected = [], []
    with ThreadPoolExecutor(16) as pool:  # schemas are read from many files at once
        problems = pool.map(lambda f: _schema_problem(spark, f), fresh)
    for f, problem in zip(fresh, problems):
        if problem is None:
            accepted.append(f)
        else:
            rejected.append((f, problem))
            log.error("rejected %s: %s", f, problem)
    if accepted:
        batch = new_run_id()
        raw = spark.read.schema(INPUT_SCHEMAS["web_visits"]).parquet(*accepted)
        clean, quarantined = quality.validate_web_visits(raw)
        (
            clean.repartitionByRange("visit_date", "visitor_id")
            .write.partitionBy("visit_date")
            .parquet(f"{target}/clean/batch={batch}")
        )
        quarantined.write.parquet(f"{target}/quarantine/batch={batch}")
        entries = [(generation, batch, f, versions[f]) for f in accepted]
        spark.createDataFrame(entries, INGESTED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/ingested")
    return {"accepted": accepted, "rejected": rejected, "skipped": sorted(set(files) - set(fresh))}


def _schema_problem(spark: SparkSession, file: str) -> str | None:
    try:
        check_schema(file, file_schema(spark, file), INPUT_SCHEMAS["web_visits"])
    except SchemaMismatch as exc:
        return str(exc)
    return None


def _live_batches(spark: SparkSession, target: str) -> DataFrame:
    """Log entries of the newest generation; batches of earlier ones have been replaced."""
    try:
        entries = spark.read.schema(INGESTED_SCHEMA).parquet(f"{target}/ingested")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], INGESTED_SCHEMA)
        raise
    return entries.where(F.col("generation") == entries.agg(F.max("generation")).scalar())


def clean_visits(spark: SparkSession, target: str) -> DataFrame:
    """The clean visits table: one row per distinct passing row with its copies over all batches."""
    live = _live_batches(spark, target).select("batch").distinct()
    rows = spark.read.parquet(f"{target}/clean").join(live, "batch", "left_semi")
    return rows.groupBy(*quality.WEB_VISIT_COLUMNS).agg(F.sum("copies").cast("long").alias("copies"))


def web_visits_ingest(spark: SparkSession, root: str) -> DataFrame:
    target = job_dir(spark, "web_visits_ingest", key_for(root))
    ingest_web_visits(spark, table_files(spark, root, "web_visits"), target, whole=True)
    return clean_visits(spark, target)


def _apply_batch(spark: SparkSession, base: str, batch: DataFrame, key: str, merge) -> DataFrame:
    """Merges ``batch`` into the keyed state under ``base``, rewriting only the buckets it touches."""
    published = keyed.merge_into(spark, base, batch, [key], merge)
    return keyed.read_keyed(spark, published, merge(None, batch).schema)


def upsert_deals(spark: SparkSession, base: str, batch: DataFrame) -> DataFrame:
    """Applies one batch of deal versions; returns the current-deals table."""
    state = _apply_batch(spark, base, batch, "deal_id", upserts.merge_deal_state)
    return upserts.deal_state_view(state)


def upsert_contacts(spark: SparkSession, base: str, batch: DataFrame) -> DataFrame:
    """Applies one CRM contact sync; returns the contacts table."""
    return _apply_batch(
        spark, base, batch, "contact_id", lambda cur, new: upserts.merge_latest(cur, new, "contact_id", "synced_at")
    )


def deal_current_state(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "deal_current_state", key_for(root))
    return upsert_deals(spark, base, read_table(spark, root, "deals"))


def crm_contact_upsert(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "crm_contact_upsert", key_for(root))
    return upsert_contacts(spark, base, read_table(spark, root, "contacts"))


def input_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts over the raw inputs; each run is appended to the quality log with its run time."""
    names = ["web_visits", "contacts", "deals", "sales_summary", "hits", "sessions", "geo"]
    t = {n: read_table(spark, root, n) for n in names}
    report = quality.input_quality_report(
        t["web_visits"], t["contacts"], t["deals"], t["sales_summary"], t["hits"], t["sessions"], t["geo"]
    )
    run_time = dt.datetime.now(dt.timezone.utc)
    run_id = new_run_id()
    path = job_dir(spark, "quality_log", key_for(root))
    logged = report.withColumn("run_time", F.lit(run_time).cast("timestamp")).withColumn("run_id", F.lit(run_id))
    logged.coalesce(1).write.mode("append").partitionBy("run_id").parquet(path)
    return spark.read.parquet(path).where(F.col("run_id") == run_id).select(
        "table_name", "rule", "bad_rows", "total_rows"
    )


def source_gaps(spark: SparkSession, root: str, as_of: dt.date | None = GAPS_AS_OF) -> DataFrame:
    """Days on which a raw input fell silent or far below its usual level; without a date, up to yesterday."""
    yesterday = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    return gaps.source_gaps({t: read_table(spark, root, t) for t in gaps.DATED_BY}, as_of or yesterday)


def merge_people(spark: SparkSession, root: str, base: str) -> snapshots.Published:
    """Publishes the person of every contact, and the contact tables with one row or id per person."""
    persons = people.people(read_table(spark, root, "contacts")).checkpoint()
    moved = {t: people.move_rows(read_table(spark, root, t), persons) for t in ("deals", "engagement_contacts", "sales_summary")}
    # An engagement of two contacts that are one person is linked to it once.
    moved["engagement_contacts"] = moved["engagement_contacts"].distinct()
    tables = {"people": persons, "contacts": people.merge_contacts(read_table(spark, root, "contacts"), persons), **moved}
    return snapshots.publish(spark, base, {t: (df, ()) for t, df in tables.items()}, dt.datetime.now(dt.timezone.utc))


def contact_merge(spark: SparkSession, root: str) -> DataFrame:
    """One row per person behind the CRM contacts, with all that the merge moves to it."""
    merged = merge_people(spark, root, job_dir(spark, "contact_merge", key_for(root)))
    names = ("people", "contacts", "deals", "engagement_contacts", "sales_summary")
    return people.person_counts(*[snapshots.read_published(spark, merged, t) for t in names])
