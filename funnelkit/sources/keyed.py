"""Keyed tables kept current by merges that rewrite only the hash buckets a batch touches.

The table is published as one slice per hash bucket of its key
(``funnelkit.sources.snapshots``). A merge reads only the buckets holding
the batch's keys, merges them with the batch, writes those buckets anew and
carries every other bucket by reference, so a small batch against a large
table costs the touched buckets, not the table. The publish is atomic like
any snapshot: a merge that stops early leaves the previous table current.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.sources import snapshots

BUCKETS = 64
TABLE = "state"


def bucket_of(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def merge_into(
    spark: SparkSession,
    base: str,
    batch: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    buckets: int = BUCKETS,
    now: dt.datetime | None = None,
) -> snapshots.Published | None:
    """Applies ``batch`` with ``merge(current rows of the touched buckets or None, batch)``.

    ``merge`` must return the new rows of every key it was given. Returns the
    snapshot current afterwards (unchanged when the batch is empty).
    """
    previous = snapshots.current(spark, base)
    touched = sorted(r[0] for r in batch.select(bucket_of(keys, buckets).alias("b")).distinct().collect())
    if not touched:
        return previous
    folders = previous.slices.get(TABLE, ()) if previous is not None else ()
    hit = {str(b) for b in touched}
    carried = [f for f in folders if snapshots.slice_value(f) not in hit]
    reread = [f for f in folders if snapshots.slice_value(f) in hit]
    current = None
    if reread:
        schema = T.StructType.fromJson(json.loads(previous.schemas[TABLE]))
        current = spark.read.schema(schema).parquet(*reread).drop("bucket")
    merged = merge(current, batch).withColumn("bucket", bucket_of(keys, buckets))
    return snapshots.publish(
        spark, base, {}, now or dt.datetime.now(dt.timezone.utc), sliced={TABLE: (merged, "bucket", carried)}
    )


def read_keyed(spark: SparkSession, published: snapshots.Published | None, schema: T.StructType | None = None) -> DataFrame:
    """The whole keyed table of a snapshot, without its bucket column."""
    if published is None:
        if schema is None:
            raise ValueError("nothing published yet and no schema given")
        return spark.createDataFrame([], schema)
    return snapshots.read_published(spark, published, TABLE).drop("bucket")
