"""Whitening of embeddings: their main components, scaled to variance 1 and free of correlation.

The covariance's eigenvectors are found incrementally. Every partition keeps
the eigendecomposition of what it has read by centred rank-one updates, the
partitions' spectra are merged by further updates, and one more pass over all
vectors refines the result (Rayleigh-Ritz).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.eigen import Spectrum
from funnelkit.llm.scratch import Scratch

#: Results of partitions are merged in so many groups before the last of them meet.
GROUPS = 32

#: Components whose variance is below this share of the greatest are rounding errors.
LEAST_VARIANCE = 1e-12


def fixed_point(vector: Column, steps: int) -> Column:
    """Every component times ``steps``, rounded down; null for vectors that are null, empty or not finite throughout."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long"))
    return F.when(usable & (F.size(vector) > 0), whole)


def of_one_length(vectors: DataFrame, column: str) -> DataFrame:
    """Vectors of the most frequent length, the shorter one on a tie; the others cannot be compared with them."""
    size = F.size(column).alias("size")
    common = vectors.groupBy(size).count().orderBy(F.desc("count"), "size").first()
    return vectors.where(F.lit(False) if common is None else F.size(column) == common["size"])


def merged(rows: DataFrame, summarise: Callable[[Iterator[np.ndarray]], object], join: Callable[[Iterable], object]):
    """One summary of all vectors ``x``: a summary of each partition, joined in groups and then here.

    However many partitions there are, no more than GROUPS summaries reach the driver. None for an empty table.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = (np.stack(b["x"].to_numpy()).astype(np.int64) for b in batches if len(b))
        found = summarise(vectors)
        if found is not None:
            yield pd.DataFrame({"found": [pickle.dumps(found)]})

    def group(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"found": [pickle.dumps(join(map(pickle.loads, part["found"])))]})

    parts = rows.select("x").mapInPandas(each, "found binary").withColumn("part", F.spark_partition_id() % GROUPS)
    few = parts.groupBy("part").applyInPandas(group, "found binary").collect()
    return join(pickle.loads(r["found"]) for r in few) if few else None


def _sum(parts: Iterable[tuple]) -> tuple:
    return tuple(map(sum, zip(*parts)))


def _count_and_sum(vectors: Iterator[np.ndarray]):
    """Number of vectors and their exact sum, as Python integers."""
    found = [(len(x), x.sum(axis=0).astype(object)) for x in vectors]
    return _sum(found) if found else None


def _spectrum(vectors: Iterator[np.ndarray]):
    found = None
    for x in vectors:
        found = found or Spectrum(x.shape[1])
        found.add_all(x.astype(float))
    return found


def _merge_spectra(parts: Iterable[Spectrum]) -> Spectrum:
    first, *others = parts
    for other in others:
        first.merge(other)
    return first


def _covariance_along(directions: np.ndarray, centre: np.ndarray):
    """Sums for the covariance of the vectors' coordinates along ``directions`` (columns) around ``centre``."""
    def summarise(vectors: Iterator[np.ndarray]):
        found = [((y := (x - centre) @ directions).T @ y, y.sum(axis=0), len(y)) for x in vectors]
        return _sum(found) if found else None

    return summarise


class Whitening:
    """Main components of a set of integer vectors ``x``."""

    def __init__(self, fit: DataFrame, components: int):
        """``fit`` should be a stored table without repeated vectors; it is read four times."""
        self.n, self.sums = merged(fit, _count_and_sum, _sum)
        self.centre = np.array([s / self.n for s in self.sums], float)
        basis = merged(fit, _spectrum, _merge_spectra).vectors
        # Rayleigh-Ritz: the covariance within the basis found so far gives the last digits.
        inside, *_ = merged(fit, _covariance_along(basis, self.centre), _sum)
        values, turn = np.linalg.eigh(inside / self.n)
        chosen = np.argsort(-values, kind="stable")[:components]
        chosen = chosen[values[chosen] > max(LEAST_VARIANCE * values.max(), 0)]
        self.values, self.vectors = values[chosen], basis @ turn[:, chosen]
        self.explained = self.values / values.sum() if len(chosen) else self.values
        self.scaled = self.vectors / np.sqrt(self.values)
        self.identity_error = 0.0
        if len(chosen):
            products, total, n = merged(fit, _covariance_along(self.scaled, self.centre), _sum)
            spread = products / n - np.outer(total, total) / n**2
            self.identity_error = float(np.abs(spread - np.eye(len(chosen))).max())


def whiten(embeddings: DataFrame, components: int = 4, steps: int = 256, vector: str = "embedding") -> DataFrame:
    """Coordinates of every vector along the main components, of mean 0, variance 1 and without correlation.

    Components are numbered from 1 by falling variance. Vectors are taken in
    steps of 1/``steps``; each distinct one counts once in the fit. Vectors that
    are null, empty or hold null or non-finite components take no part, nor do
    those of another than the most frequent length. Components without any
    variance are left out, so equal vectors alone, or none, give no rows.
    Returns vec_id, component, n (distinct vectors), deviation (the squared
    distance from the mean, times n squared), whitened, explained (the share of
    all variance) and identity_error (how far the fit is from perfect).
    """
    scratch = Scratch(embeddings.sparkSession, "whitening")
    rows = embeddings.select("vec_id", fixed_point(F.col(vector), steps).alias("x")).where("x IS NOT NULL")
    rows = of_one_length(rows, "x")
    fit = scratch.write("fit", rows.select("x").distinct())
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if fit.isEmpty():
        return embeddings.sparkSession.createDataFrame([], schema)
    found = Whitening(fit, components)
    count, k = found.n, len(found.values)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = np.stack(batch["x"].to_numpy()).astype(np.int64)
            yield pd.DataFrame({
                "vec_id": np.repeat(batch["vec_id"].astype("Int64").array, k),
                "component": np.tile(np.arange(1, k + 1), len(x)),
                "n": count,
                "deviation": np.repeat(_deviation(x, count, found.sums), k),
                "whitened": ((x - found.centre) @ found.scaled).ravel(),
                "explained": np.tile(found.explained, len(x)),
                "identity_error": found.identity_error,
            })

    return rows.mapInPandas(project, schema)


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The sum of (n x - sums) squared, exact; in Python's integers where it could exceed 64 bits."""
    most = max(n * int(np.abs(x).max()) + max(map(abs, sums)), 1)
    kind = np.int64 if most * most * x.shape[1] < 2**63 else object
    return ((x.astype(kind) * n - sums.astype(kind)) ** 2).sum(axis=1)
