"""Exact quantiles across range slices agree with a brute-force sort."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.operators.quantiles import exact_quantiles


def _brute(values, p):
    return float(np.quantile(np.array(sorted(values)), p, method="linear"))


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_matches_sorting_each_group(spark, slices):
    rng = random.Random(5)
    rows = []
    # One group holds most rows, with ties; a null group; a one-value group; a negative-valued group.
    rows += [("big", float(rng.randint(0, 400))) for _ in range(3000)]
    rows += [(None, rng.random()) for _ in range(50)]
    rows += [("single", 7.5)]
    rows += [("neg", -float(i)) for i in range(11)]
    df = spark.createDataFrame(rows, "g string, v double")
    counted = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    got = {r.g: r for r in exact_quantiles(counted, "g", "v", "c", probs, slices=slices).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g].n == len(values)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(_brute(values, p))


def test_does_not_depend_on_shared_stages(spark):
    """Many distinct values, with every branch of the plan computed on its own."""
    df = spark.range(200_000).select((F.col("id") % 2).alias("g"), F.exp(F.col("id") / 20_000).alias("v"))
    want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.9))).alias("q")).collect()}
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = exact_quantiles(df.withColumn("c", F.lit(1)), "g", "v", "c", (0.25, 0.9)).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert {r.g: [r.q0, r.q1] for r in got} == {g: pytest.approx(q) for g, q in want.items()}
