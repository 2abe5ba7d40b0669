"""Incremental refresh of the funnel fact.

Web visits, deal versions and contact syncs arrive as files over time; the
other inputs are whole loads. Each refresh processes only files not seen
before and restates just what they change; a changed whole load also
starts a refresh, and a processed file that was written anew a full rebuild:

- web traffic is restated for the visit months that gained rows, plus
  every month holding rows of a visitor whose first visit moved earlier
  (the visitor's cohort changed); the fact's traffic is published as one
  folder per month, and unchanged months are carried over by reference;
- deal and contact state are kept in hash-bucket slices; a batch merges
  only the buckets holding its keys, and the opportunity, won and revenue
  rows (or lead rows) of those buckets are restated from the merged state,
  so a superseded version leaves no rows and a deal reaching Closed Won
  gains its rows; other buckets' rows are carried by reference;
- tours are rebuilt from the whole contact state and the meeting loads,
  spend from its whole load.

State - visitor first dates, deal and contact state, the processed-file
list, fingerprints of the whole loads - is published in the same snapshot as the fact, so a run that stops
early leaves the previous consistent set current and a restart repeats the
work. Visitor-day keys are stored per batch (the batch id derives from the
file names), so rewriting a batch after a stop adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.calendar import period_start
from funnelkit.operators import facts as fact_ops
from funnelkit.operators import upserts
from funnelkit.operators.deals import DEAL_COLUMNS
from funnelkit.schemas import FACT_COLUMNS, FACT_SCHEMA, INPUT_SCHEMAS
from funnelkit.sources import snapshots
from funnelkit.sources.keyed import bucket_of
from funnelkit.sources.tables import check_schema, file_schema, file_versions, read_table, table_files
from funnelkit.sources.workspace import job_dir, key_for

ARRIVING = ("web_visits", "deals", "contacts")
#: Entry among the fingerprints that counts how often all state was made anew.
GENERATION = "generation"
PROCESSED_SCHEMA = "table string, path string, version string"
FINGERPRINT_SCHEMA = T.StructType([T.StructField("table", T.StringType()), T.StructField("fingerprint", T.LongType())])
COHORT_SCHEMA = T.StructType([T.StructField("visitor_id", T.StringType()), T.StructField("cohort_date", T.DateType())])


def _read_files(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    declared = INPUT_SCHEMAS[name]
    for p in paths:
        check_schema(f"{name} file {p}", file_schema(spark, p), declared)
    return spark.read.schema(declared).parquet(*paths)


def _batch_id(paths: list[str]) -> str:
    return hashlib.sha1("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _table(spark, published, name, schema=None):
    if published is None or name not in published.tables:
        return None if schema is None else spark.createDataFrame([], schema)
    return snapshots.read_published(spark, published, name)


def published_fact(spark: SparkSession, published: snapshots.Published) -> DataFrame:
    """The fact of an incremental snapshot: carried and restated traffic plus the other measures."""
    parts = [snapshots.read_published(spark, published, t).select(*FACT_COLUMNS)
             for t in ("traffic", "other", "deal_facts", "lead_facts")]
    return reduce(DataFrame.unionByName, parts)


def refresh_fact(
    spark: SparkSession,
    base: str,
    arrivals: dict[str, list[str]],
    loads: dict[str, DataFrame],
    config: FunnelConfig = DEFAULT_CONFIG,
    now: dt.datetime | None = None,
) -> snapshots.Published | None:
    """Applies the files in ``arrivals`` not yet processed and publishes the refreshed fact.

    ``arrivals`` maps web_visits, deals and contacts to file paths (in any
    order); ``loads`` holds the whole-load tables geo, spend, meetings,
    engagement_contacts and engagements. Returns the snapshot current
    after the run (the previous one when nothing new arrived and no whole
    load changed).
    """
    previous = snapshots.current(spark, base)
    processed = _table(spark, previous, "processed", PROCESSED_SCHEMA)
    seen = {(r.table, r.path): r.version for r in processed.collect()}  # one row per input file
    versions = {(t, p): v for t in ARRIVING for p, v in file_versions(spark, arrivals.get(t, [])).items()}
    fingerprints = {t: _fingerprint(loads[t]) for t in WHOLE_LOADS}
    old_prints = {r.table: r.fingerprint for r in _table(spark, previous, "fingerprints", FINGERPRINT_SCHEMA).collect()}
    fingerprints[GENERATION] = old_prints.get(GENERATION, 0)
    if any(versions.get(file) != version for file, version in seen.items()):
        # A processed file was written anew or removed; its rows cannot be taken out again, so all state is made anew.
        previous, seen, old_prints = None, {}, {}
        processed = spark.createDataFrame([], PROCESSED_SCHEMA)
        fingerprints[GENERATION] += 1
    fresh = {t: sorted(p for p in arrivals.get(t, []) if (t, p) not in seen) for t in ARRIVING}
    if previous is not None and not any(fresh.values()) and fingerprints == old_prints:
        return previous
    geo = loads["geo"]
    geo_changed = previous is not None and old_prints.get("geo") != fingerprints["geo"]

    # Web visits: store this batch's visitor-day keys, move first dates, find months to restate.
    cohorts_old = _table(spark, previous, "cohorts", COHORT_SCHEMA)
    keys_path = f"{base}/visit_keys_{fingerprints[GENERATION]}"
    if fresh["web_visits"]:
        rows = _read_files(spark, "web_visits", fresh["web_visits"])
        keys = rows.select(*fact_ops.VISIT_KEY).distinct().withColumn("visit_month", period_start("visit_date", "month"))
        (
            keys.withColumn("batch", F.lit(_batch_id(fresh["web_visits"])))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "visit_month")
            .parquet(keys_path)
        )
        firsts = rows.groupBy("visitor_id").agg(F.min("visit_date").alias("cohort_date"))
        stored = spark.read.parquet(keys_path)
        # The months of the batch are the names of its folders; no visit is read for them.
        months = stored.where(F.col("batch") == _batch_id(fresh["web_visits"])).select("visit_month")
        if previous is None:
            cohorts = firsts
        else:
            cohorts = cohorts_old.unionByName(firsts).groupBy("visitor_id").agg(F.min("cohort_date").alias("cohort_date"))
            moved = firsts.alias("n").join(
                cohorts_old.alias("o"), F.col("n.visitor_id").eqNullSafe(F.col("o.visitor_id"))
            ).where(F.col("n.cohort_date") < F.col("o.cohort_date")).select(F.col("n.visitor_id").alias("visitor_id"))
            moved_months = stored.join(moved, stored.visitor_id.eqNullSafe(moved.visitor_id), "left_semi")
            months = months.union(moved_months.select("visit_month"))
        months = months.distinct()
        restate = {r.visit_month for r in months.collect()}  # bounded by the calendar
    else:
        cohorts, restate = cohorts_old, set()

    # A changed location hierarchy moves every traffic row: restate all stored months.
    if geo_changed:
        stored_months = spark.read.parquet(keys_path).select("visit_month").distinct().collect()
        restate |= {r.visit_month for r in stored_months}

    # Traffic: restated months from all stored keys; other months are carried by reference.
    old_months = previous.slices.get("traffic", ()) if previous is not None else ()
    restated_set = {snapshots.NO_VALUE if m is None else m.isoformat() for m in restate}
    carried = [f for f in old_months if snapshots.slice_value(f) not in restated_set]
    if restate:
        chosen = F.col("visit_month").isin([m for m in restate if m is not None])
        if None in restate:
            chosen = chosen | F.col("visit_month").isNull()
        stored = spark.read.parquet(keys_path).where(chosen)
        groups = fact_ops.traffic_groups_from(stored.select(*fact_ops.VISIT_KEY), cohorts, geo)
        traffic = fact_ops.traffic_facts_from_groups(groups, config)
    elif previous is None:
        traffic = spark.createDataFrame([], FACT_SCHEMA)
    else:
        traffic = None

    # Deals and contacts: state kept in hash-bucket slices. Only the buckets a batch touches are merged
    # again, and only their deal-derived and lead rows restated; a changed location hierarchy restates
    # every lead. Tours read the whole contact state (meetings are whole loads).
    deals_in = _read_files(spark, "deals", fresh["deals"]) if fresh["deals"] else None
    deal_state, deal_facts, _ = _bucketed_update(
        spark, previous, "deal_state", "deal_facts", "deal_id", deals_in,
        spark.createDataFrame([], INPUT_SCHEMAS["deals"]), upserts.merge_deal_state,
        lambda state: _deal_rows(state, config), rebuild_all=False,
    )
    contacts_in = _read_files(spark, "contacts", fresh["contacts"]) if fresh["contacts"] else None
    contact_state, lead_rows, people = _bucketed_update(
        spark, previous, "contact_state", "lead_facts", "contact_id", contacts_in,
        spark.createDataFrame([], INPUT_SCHEMAS["contacts"]),
        lambda cur, new: upserts.merge_latest(cur, new, "contact_id", "synced_at"),
        lambda state: fact_ops.lead_facts(state, geo, config, carry=("bucket",)), rebuild_all=geo_changed,
    )
    other = fact_ops.spend_facts(loads["spend"], geo, config).unionByName(
        fact_ops.tour_facts(loads["meetings"], loads["engagement_contacts"], people, loads["engagements"], geo, config)
    )

    done = spark.createDataFrame([(t, p, versions[t, p]) for t in ARRIVING for p in fresh[t]], PROCESSED_SCHEMA)
    tables = {
        "fingerprints": (spark.createDataFrame(list(fingerprints.items()), FINGERPRINT_SCHEMA), ()),
        "other": (other, ("measure",)),
        "cohorts": (cohorts, ()),
        "processed": (processed.unionByName(done), ()),
    }
    sliced = {
        "traffic": (traffic, "event_month", carried),
        "deal_state": deal_state,
        "deal_facts": deal_facts,
        "contact_state": contact_state,
        "lead_facts": lead_rows,
    }
    return snapshots.publish(spark, base, tables, now or dt.datetime.now(dt.timezone.utc), sliced=sliced)


BUCKETS = 64


def _deal_rows(state: DataFrame, config: FunnelConfig) -> DataFrame:
    """Opportunity, won and revenue rows of deal state, keeping the state's bucket."""
    current = upserts.deal_state_view(state).select(*DEAL_COLUMNS, "bucket")
    carry = ("bucket",)
    return reduce(DataFrame.unionByName, [
        fact_ops.opportunity_facts(current, config, current, carry),
        fact_ops.won_facts(current, config, current, carry),
        fact_ops.revenue_facts(current, config, current, carry),
    ])


def _read_slices(spark, published, name, folders):
    schema = T.StructType.fromJson(json.loads(published.schemas[name]))
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _bucketed_update(spark, previous, state_name, facts_name, key, batch, empty, merge, facts_of, rebuild_all):
    """Merges ``batch`` into the bucketed state and restates the fact rows of the buckets it touches.

    Returns the publish entries of the state and of its fact rows, and the
    whole current state (carried buckets plus merged ones) without buckets.
    """
    bucket = bucket_of([key], BUCKETS)
    state_folders = list(previous.slices.get(state_name, ())) if previous is not None else []
    fact_folders = list(previous.slices.get(facts_name, ())) if previous is not None else []
    known = previous is not None and state_name in previous.schemas
    if batch is None and not known:
        batch = empty
    touched = set()
    if batch is not None:
        touched = {str(r[0]) for r in batch.select(bucket.alias("b")).distinct().collect()}  # at most BUCKETS
    carried_state = [f for f in state_folders if snapshots.slice_value(f) not in touched]
    merged = None
    if batch is not None:
        reread = [f for f in state_folders if snapshots.slice_value(f) in touched]
        current = _read_slices(spark, previous, state_name, reread).drop("bucket") if reread else None
        merged = merge(current, batch).withColumn("bucket", bucket)
    whole = merged
    if carried_state:
        kept = _read_slices(spark, previous, state_name, carried_state)
        whole = kept if whole is None else kept.unionByName(whole)
    if whole is None:
        whole = _read_slices(spark, previous, state_name, [])
    if rebuild_all:
        facts, carried_facts = facts_of(whole), []
    elif merged is not None:
        facts = facts_of(merged)
        carried_facts = [f for f in fact_folders if snapshots.slice_value(f) not in touched]
    else:
        facts, carried_facts = None, fact_folders
    return (merged, "bucket", carried_state), (facts, "bucket", carried_facts), whole.drop("bucket")


def _fingerprint(load: DataFrame) -> int:
    """Order-independent hash of a table's rows."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in load.columns]
    value = load.agg(F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).cast("string")).first()[0]
    return int(value or 0) % (1 << 62)


WHOLE_LOADS = ("geo", "spend", "meetings", "engagement_contacts", "engagements")


def incremental_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refreshes the incremental fact from the tables under ``root`` and returns the published fact."""
    arrivals = {t: table_files(spark, root, t) for t in ARRIVING}
    loads = {t: read_table(spark, root, t) for t in WHOLE_LOADS}
    published = refresh_fact(spark, job_dir(spark, "incremental_fact", key_for(root)), arrivals, loads)
    return published_fact(spark, published)
