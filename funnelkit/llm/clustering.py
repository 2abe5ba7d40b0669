"""K-means clustering with norm-of-sum bounds: exact assignments from few distances.

Every vector remembers its last computed distance to each centroid and the
round of it. A centroid is then at least that far away, less the length of the
centroid's whole way since (not of the sum of its single moves, which is
longer). Only centroids that this bound cannot rule out are compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.scratch import Scratch
from funnelkit.llm.whitening import fixed_point

#: Bounds are compared with this relative margin, so that rounding never rules out a nearest centroid.
MARGIN = 1e-9

STATE = "vec_id long, x array<long>, cluster int, distance long, known array<double>, round array<byte>"


def _squared(x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    away = x - centroid
    return np.einsum("ij,ij->i", away, away)


def nearest(x: np.ndarray, history: np.ndarray, cluster: np.ndarray, known: np.ndarray, at: np.ndarray):
    """Nearest of the newest centroids to each vector, smaller numbers first on a tie.

    ``history`` holds the centroids of all rounds so far; ``known`` and ``at``
    the distances last computed and their rounds, which are updated in place.
    Returns the clusters, their squared distances and how many distances were computed.
    """
    newest, k = len(history) - 1, history.shape[1]
    rows = np.arange(len(x))
    now = history[newest]
    moved = np.sqrt(((history - now) ** 2).sum(axis=2, dtype=float))  # round, centroid
    best = _squared(x, now[cluster])
    known[rows, cluster], at[rows, cluster] = np.sqrt(best), newest
    bound = (known - moved[at, np.arange(k)]) * (1 - MARGIN)
    open_ = bound <= np.sqrt(best)[:, None] * (1 + MARGIN)
    open_[rows, cluster] = False
    computed = len(x)
    for c in range(k):
        # The best distance falls as centroids are compared, so fewer and fewer remain.
        here = np.flatnonzero(open_[:, c])
        here = here[bound[here, c] <= np.sqrt(best[here]) * (1 + MARGIN)]
        distance = _squared(x[here], now[c])
        known[here, c], at[here, c] = np.sqrt(distance), newest
        better = (distance < best[here]) | ((distance == best[here]) & (c < cluster[here]))
        best[here[better]], cluster[here[better]] = distance[better], c
        computed += len(here)
    return cluster, best, computed


def _assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """Each vector's nearest centroid by the newest of ``history``."""
    k = history.shape[1]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_numpy())
            known, at = np.stack(batch["known"].to_numpy()).copy(), np.stack(batch["round"].to_numpy()).astype(np.int64)
            cluster, distance, _ = nearest(x, history, batch["cluster"].to_numpy(np.int64), known, at)
            yield batch.assign(cluster=cluster.astype(np.int32), distance=distance, known=list(known), round=list(at.astype(np.int8)))

    if len(history) == 1:  # nothing is known yet: a bound of 0 rules out no centroid
        start = [F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                 F.array_repeat(F.lit(0.0), k).alias("known"), F.array_repeat(F.lit(0).cast("byte"), k).alias("round")]
        state = state.select("vec_id", "x", *start)
    return state.mapInPandas(assign, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays."""
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    means = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():  # one row per centroid
        means[row["cluster"]] = [s // row["n"] for s in row[2:]]
    return means


def cluster(
    embeddings: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, steps: int = 64, seed: int = 1,
    vector: str = "embedding",
) -> DataFrame:
    """Assigns every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Vectors are taken in steps of 1/``steps``, so that all sums are exact and
    reruns agree. Centroids start as the vectors with the least hashes of seed
    and vec_id. Vectors that are null, of another length or hold null or
    non-finite components take no part. With fewer vectors than clusters each
    starts a cluster of its own; an empty table gives no rows.
    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256.
    """
    if rounds > 126:
        raise ValueError("at most 126 rounds")
    spark, scratch = embeddings.sparkSession, Scratch(embeddings.sparkSession, "clustering")
    rows = embeddings.select("vec_id", fixed_point(F.col(vector), steps).alias("x")).where(F.size("x") == dimensions)
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    starts = rows.orderBy(first, "x").limit(clusters).collect()
    if not starts:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    history = np.array([[r["x"] for r in starts]], np.int64)
    state = rows
    for r in range(rounds + 1):
        state = scratch.write(f"round_{r}", _assign(state, history))
        if r:
            scratch.remove(f"round_{r - 1}")
        if r < rounds:
            history = np.concatenate([history, _means(state, history[-1])[None]])
    sums = state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    total = sum(r["inertia"] for r in sums)
    sha = lambda c: hashlib.sha256(",".join(map(str, history[-1][c].tolist())).encode()).hexdigest()
    about = spark.createDataFrame([(r["cluster"], r["inertia"], total, sha(r["cluster"])) for r in sums],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid.
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
