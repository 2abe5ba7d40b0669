"""Shared pieces of the text operators: reading tables, byte buffers, train/held-out split, Arrow functions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
BLANK_SEPARATED = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept for evaluation; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def per_text(fn: Callable[[list[str | None]], list[tuple]], schema: str, limit: int = 8_000_000):
    """A column function that applies ``fn`` to groups of whole texts and returns one struct per text.

    It counts as non-deterministic so that Spark never evaluates it twice, once for a filter and once for a column.
    """
    names = [part.split()[0].rstrip(":") for part in re.sub("<.*>", "", schema).split(",")]

    @F.pandas_udf(schema)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows: list[tuple] = []
            for group in by_size(texts, limit):
                rows += fn(group)
            yield pd.DataFrame(rows, columns=names) if rows else pd.DataFrame({n: [] for n in names})

    return apply.asNondeterministic()


def by_size(texts: Iterable[str | None], limit: int) -> Iterator[list[str | None]]:
    """Cuts a batch into groups of about ``limit`` characters, so that working arrays stay small; texts stay whole."""
    group: list[str | None] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def as_bytes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts (with the total length at the end)."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int64)
    return np.frombuffer(b"".join(parts), dtype=np.uint8), ends
