"""Exact quantiles per group without holding a group in one task.

Values are first reduced to (group, value, count). Each value then falls into
a slice that depends on the value alone, so every part of the plan agrees on
it, also when a part is computed again. Running counts within a slice and the
totals of the slices below give each value its ranks, and every target rank is
found by a join against the small table of wanted ranks. A group with many
distinct values spans many slices; sorting within one may spill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Slices per factor of e between values: values of one slice differ by about 0.1%.
SLICES = 1000


def value_slice(value: Column, slices: int) -> Column:
    """Slice of a number, in the order of the numbers; null comes first, infinity and NaN last."""
    number = value.cast("double")
    place = F.floor(F.signum(number) * F.log1p(F.abs(number)) * slices)
    last = F.isnan(number) | (number == float("inf"))
    return F.when(number.isNull(), -(1 << 63)).when(last, (1 << 63) - 1).otherwise(place)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def exact_quantiles(
    counted: DataFrame,
    group: str,
    value: str,
    count: str,
    probs: Sequence[float],
    slices: int = SLICES,
) -> DataFrame:
    """Quantiles with linear interpolation at position p(n-1) of each group's sorted values.

    ``counted`` has one row per (group, value) with its multiplicity in
    ``count``. Returns group, n and one column ``q<i>`` per probability.
    A null group is a group of its own.
    """
    ranged = counted.withColumn("slice", value_slice(F.col(value), slices))
    in_slice = Window.partitionBy("slice", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("upto", F.sum(count).over(in_slice))

    totals = local.groupBy("slice", group).agg(F.sum(count).alias("slice_total"))
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (slice, group): tiny next to the values; AQE broadcasts it when its runtime size is small.
    offsets = totals.select(
        F.col("slice").alias("o_slice"),
        F.col(group).alias("o_group"),
        F.coalesce(F.sum("slice_total").over(before), F.lit(0)).alias("offset"),
        "slice_total",
    )
    placed = local.join(
        offsets, (local.slice == offsets.o_slice) & _same(local[group], offsets.o_group)
    ).select(
        group,
        "slice",
        value,
        (F.col("offset") + F.col("upto") - F.col(count)).alias("rank_from"),
        (F.col("offset") + F.col("upto")).alias("rank_to"),
    )

    sizes = totals.groupBy(group).agg(F.sum("slice_total").cast("long").alias("n"))
    wanted = sizes.select(
        F.col(group).alias("t_group"),
        "n",
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("qi"), (F.lit(p) * (F.col("n") - 1)).alias("pos"))
            for i, p in enumerate(probs)
        ])),
    ).select(
        "t_group", "n", "qi", "pos",
        F.floor("pos").cast("long").alias("lo"),
        F.ceil("pos").cast("long").alias("hi"),
    )
    ranks = wanted.select("t_group", "qi", F.col("lo").alias("rank")).union(
        wanted.select("t_group", "qi", F.col("hi").alias("rank"))
    ).distinct()
    # Each wanted rank lies in exactly one slice; joining on (slice, group) keeps a large group
    # spread over its slices instead of meeting all its ranks in one task.
    ends = ranks.join(
        offsets,
        _same(ranks.t_group, offsets.o_group)
        & (ranks["rank"] >= offsets["offset"])
        & (ranks["rank"] < offsets["offset"] + offsets["slice_total"]),
    ).select("t_group", "qi", "rank", F.col("o_slice").alias("e_slice"))
    found = placed.join(
        ends,
        (placed.slice == ends.e_slice)
        & _same(placed[group], ends.t_group)
        & (ends["rank"] >= placed["rank_from"])
        & (ends["rank"] < placed["rank_to"]),
    ).select("t_group", "qi", "rank", F.col(value).alias("at"))
    lo = found.select("t_group", "qi", F.col("rank").alias("lo"), F.col("at").alias("v_lo"))
    hi = found.select(F.col("t_group").alias("h_group"), F.col("qi").alias("h_qi"), F.col("rank").alias("h_rank"),
                      F.col("at").alias("v_hi"))
    lo = lo.select(F.col("t_group").alias("l_group"), F.col("qi").alias("l_qi"), F.col("lo").alias("l_lo"), "v_lo")
    joined = wanted.join(lo, _same(wanted.t_group, lo.l_group) & (wanted.qi == lo.l_qi) & (wanted.lo == lo.l_lo))
    joined = joined.join(hi, _same(joined.t_group, hi.h_group) & (joined.qi == hi.h_qi) & (joined.hi == hi.h_rank))
    interpolated = joined.select(
        "t_group", "n", "qi",
        (F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("q"),
    )
    pivoted = interpolated.groupBy("t_group", "n").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))]
    )
    return pivoted.withColumnRenamed("t_group", group)
