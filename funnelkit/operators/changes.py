"""What a new publication of the fact adds to an earlier one and removes from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.schemas import FACT_COLUMNS

#: The fact is compared part by part; a part is one measure in one event month.
PART = ("measure", "event_month")


def part_checksums(fact: DataFrame) -> DataFrame:
    """Rows and an order-independent checksum of each part of a fact."""
    return fact.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*[F.struct(c) for c in FACT_COLUMNS]).cast("decimal(20,0)")).alias("checksum"),
    )


def changed_parts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Parts whose checksums differ, those that only one side has included."""
    sides = old.withColumn("side", F.lit(-1)).unionByName(new.withColumn("side", F.lit(1)))
    return sides.groupBy(*PART, "rows", "checksum").agg(F.sum("side").alias("side")).where("side != 0").select(*PART).distinct()


def _inside(parts: list) -> Column:
    """Rows of the given parts; a filter on stored columns, so that a scan skips the other parts."""
    found = F.lit(False)
    for measure in sorted({p.measure for p in parts}):
        months = [p.event_month for p in parts if p.measure == measure]
        dated = F.col("event_month").isin([m for m in months if m is not None])
        found = found | ((F.col("measure") == measure) & (F.col("event_month").isNull() | dated if None in months else dated))
    return found


def fact_changes(old: DataFrame, new: DataFrame, old_sums: DataFrame | None = None, new_sums: DataFrame | None = None) -> DataFrame:
    """Fact rows with more copies in ``new`` ('added') or in ``old`` ('removed'), and how many more.

    Parts with equal checksums are passed over. Give the stored checksums of
    both facts, and only changed parts are read at all.
    """
    sums = [part_checksums(f) if s is None else s for f, s in ((old, old_sums), (new, new_sums))]
    parts = _inside(changed_parts(*sums).collect())  # at most one row for each measure and month
    sides = [f.select(*FACT_COLUMNS).where(parts).withColumn("side", F.lit(n)) for f, n in ((old, -1), (new, 1))]
    counts = reduce(DataFrame.unionByName, sides).groupBy(*FACT_COLUMNS).agg(F.sum("side").alias("more"))
    change = F.when(F.col("more") > 0, "added").otherwise("removed")
    return counts.where("more != 0").select(*FACT_COLUMNS, change.alias("change"), F.abs("more").alias("copies"))
