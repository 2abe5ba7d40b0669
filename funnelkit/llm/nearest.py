"""Exact top-k search by inner product, with a pivot table that rules out most candidates.

Vectors are compared in blocks. Within a block, every candidate's distances to many pivots are computed once. Together
they fix its place along the pivots' directions and its length beside them, which bounds its distance to a query from
below, and so its inner product from above, more closely than any one pivot. Candidates are evaluated in order of that
bound until none left can reach the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates, and in one of queries, on average.
CANDIDATES, QUERIES = 4096, 1024
PIVOTS = 48
SCHEMA = "query_id long, query_key long, vec_id long, key long, score long"


def pivot_table(vectors: np.ndarray, pivots: int = PIVOTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions of the pivots, each the vector farthest from those before it, and where all vectors lie by them.

    Returns an orthogonal basis of the pivots (columns), all vectors' coordinates in it, and their lengths beside it.
    """
    chosen = [int((vectors**2).sum(axis=1).argmax())]
    nearest = ((vectors - vectors[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < min(pivots, *vectors.shape) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
    basis = np.linalg.qr(vectors[chosen].T)[0]
    return basis, *along(vectors, basis)


def along(vectors: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates in an orthogonal basis, and the lengths of what is left."""
    inside = vectors @ basis
    return inside, np.sqrt(np.maximum((vectors**2).sum(axis=-1) - (inside**2).sum(axis=-1), 0))


def search(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> tuple[list[tuple], int]:
    """The k best candidates of one block for each query, ties to the smaller id, and how many were evaluated.

    Both have vec_id, key and v; a query is not compared with the row of its own id and key.
    """
    stack = lambda df: np.array(df["v"].tolist(), dtype=float).reshape(len(df), -1)
    vectors, ids, keys = stack(candidates), candidates["vec_id"].to_numpy(), candidates["key"].to_numpy()
    basis, table, beside = pivot_table(vectors)
    lengths = np.sqrt((vectors**2).sum(axis=1))
    found, evaluated = [], 0
    for query, query_id, query_key in zip(stack(queries), queries["vec_id"], queries["key"]):
        inside, rest = along(query, basis)
        # The slack covers rounding; scores are whole numbers.
        upper = table @ inside + beside * rest + 1e-6 * lengths * np.sqrt((query**2).sum()) + 0.5
        order = np.argsort(-upper, kind="stable")
        best: list[tuple[int, int, int]] = []
        at, step = 0, 64
        while at < len(order) and (len(best) < k or upper[order[at]] >= -best[-1][0]):
            part = order[at : at + step]
            scores = vectors[part] @ query
            own = ((ids[part] != query_id) | (keys[part] != query_key)) & (scores >= (-best[-1][0] if len(best) == k else -np.inf))
            best = sorted([*best, *zip((-scores[own]).astype(np.int64).tolist(), ids[part][own].tolist(), keys[part][own].tolist())])[:k]
            at, step = at + step, step * 2
        found += [(int(query_id), int(query_key), i, key, -s) for s, i, key in best]
        evaluated += min(at, len(order))
    return found, evaluated


def scaled(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, or null for a vector that is null or has a null or non-finite one."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest integer inner products of each query with any other row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among its rows. Components are scaled by 256
    and rounded down. Only vectors of one length are compared. Rows without an id or a sound vector take no part.
    Rows that agree in id and vector are one; an id with several vectors stands for several rows. Scores must stay below 2**53, where doubles are exact.
    """
    sound = vectors.select("vec_id", scaled(F.col("embedding")).alias("v"), is_query.alias("is_query"))
    sound = sound.where("vec_id IS NOT NULL AND v IS NOT NULL")
    sound = sound.withColumn("key", F.xxhash64("v")).groupBy("vec_id", "key").agg(F.max("v").alias("v"), F.max("is_query").alias("is_query"))
    n, n_queries = sound.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = -(-n // CANDIDATES) or 1, -(-n_queries // QUERIES) or 1
    block = lambda count, seed: F.pmod(F.xxhash64("vec_id", "key", F.lit(seed)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    keys = ["size", "block", "query_block"]
    candidates = sound.select("vec_id", "key", "v", F.size("v").alias("size"), block(blocks, 1).alias("block"), every(query_blocks).alias("query_block"))
    queries = sound.where("is_query").select("vec_id", "key", "v", F.size("v").alias("size"), block(query_blocks, 2).alias("query_block"), every(blocks).alias("block"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = search(left, right, k)[0] if len(left) and len(right) else []
        return pd.DataFrame(rows, columns=["query_id", "query_key", "vec_id", "key", "score"]).astype("int64")

    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(compare, SCHEMA)
    place = F.row_number().over(Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id", "key"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
