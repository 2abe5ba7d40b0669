"""Newest-version-wins merges for CRM syncs and deal versions.

A merge keeps, per key, the row with the greatest version column. Taking a
maximum is associative, commutative and idempotent, so applying batches in
any order, in any grouping, or twice, gives the same table, and an older
version can never replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(rows: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (ties are identical copies)."""
    rest = [c for c in rows.columns if c not in (key, version)]
    latest = rows.groupBy(key).agg(F.max(F.struct(version, *rest)).alias("latest"))
    return latest.select(key, *[F.col(f"latest.{c}").alias(c) for c in [version, *rest]]).select(*rows.columns)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, version: str) -> DataFrame:
    """Table after applying ``batch`` to ``current`` (None for an empty table)."""
    rows = batch if current is None else current.select(*batch.columns).unionByName(batch)
    return latest_by_key(rows, key, version)


def deal_state(batch: DataFrame) -> DataFrame:
    """Deal versions as mergeable state: the newest version plus the set of version times seen."""
    return batch.withColumn("seen", F.array(F.col("modified_at")))


def merge_deal_state(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current deals after ``batch``; the seen set grows by union, so reruns change nothing."""
    incoming = deal_state(batch)
    rows = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    rest = [c for c in rows.columns if c not in ("deal_id", "modified_at", "seen")]
    merged = rows.groupBy("deal_id").agg(
        F.max(F.struct("modified_at", *rest)).alias("latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"),
    )
    return merged.select(
        "deal_id", *[F.col(f"latest.{c}").alias(c) for c in ["modified_at", *rest]], "seen"
    ).select(*incoming.columns)


def deal_state_view(state: DataFrame) -> DataFrame:
    """Current deals with ``versions`` (distinct version times) and ``first_seen``."""
    return state.select(
        *[c for c in state.columns if c != "seen"],
        F.size("seen").cast("long").alias("versions"),
        F.array_min("seen").alias("first_seen"),
    )
