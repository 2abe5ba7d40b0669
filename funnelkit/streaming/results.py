"""Result tables kept current from streaming updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from funnelkit.sources import keyed, snapshots
from funnelkit.sources.tables import is_folder, table_path


def _null_safe_key(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_absolute(base: str, keys: Sequence[str], buckets: int = 1):
    """A ``foreachBatch`` function replacing the rows of updated keys with their new values.

    The stream's update output carries whole values per key, so applying a
    batch twice leaves the table as applying it once. Only the hash buckets
    holding updated keys are rewritten; tables keyed by a calendar day stay
    small and use one bucket, tables keyed by an entity use many.
    """

    def replace_keys(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        if current is None:
            return updates
        kept = current.join(updates, _null_safe_key(current, updates, keys), "left_anti")
        return kept.unionByName(updates)

    def apply(batch: DataFrame, batch_id: int) -> None:
        updates = batch.persist()
        try:
            keyed.merge_into(batch.sparkSession, base, updates, keys, replace_keys, buckets)
        finally:
            updates.unpersist()

    return apply


def read_result(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The current result table, or an empty one before the first update."""
    return keyed.read_keyed(spark, snapshots.current(spark, base), schema)


def stream_table(spark: SparkSession, folder: str, schema: T.StructType, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the Parquet files of ``folder``, or those of the table ``name`` in it.

    A table may be a folder of files, to which more are added, or a single file.
    """
    reader = spark.readStream.schema(schema)
    if name is not None and is_folder(spark, table_path(folder, name)):
        folder = table_path(folder, name)
    elif name is not None:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(df: DataFrame, base: str, keys: Sequence[str], checkpoint: str, buckets: int = 1) -> None:
    """Processes everything available now, resuming from ``checkpoint``, and stops."""
    query = (
        df.writeStream.outputMode("update")
        .foreachBatch(upsert_absolute(base, keys, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
