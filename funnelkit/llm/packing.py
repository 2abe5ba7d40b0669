"""Packing of documents into training sequences by vector best fit.

Texts become tokens and are cut into pieces where they are longer than a
sequence. A sequence has three capacities: tokens, documents and attention
cost (the sum of its pieces' squared lengths). Pieces of one length are alike,
so the packing is planned on the number of pieces of each length, whatever the
number of documents, and each piece then finds its place by its rank among
those of its length.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.scratch import Scratch
from funnelkit.llm.texts import by_size

#: Pieces of one length are ranked in groups of about this size.
RANKED_TOGETHER = 100_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold, and how the best fit is chosen.

    ``documents`` and ``attention`` may be left open. ``score`` is "norm" for
    the least weighted norm of the room left after placing, or "dot" for the
    least weighted dot product of a piece's needs and the room before it.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    score: str = "norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def limits(self) -> np.ndarray:
        """All three capacities; an open one is set to what the tokens allow at most."""
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


def plan(counts: dict[int, int], capacity: Capacity) -> pd.DataFrame:
    """Places for ``counts`` pieces of each length, longest first, each in the sequence that fits best.

    Sequences with equal contents are handled as one group. A row tells that
    the pieces of ``length`` from rank ``rank`` on go to the sequences from
    ``sequence`` on, ``each`` to a sequence, at ``offset``. A length that
    exceeds a capacity by itself gets sequences of its own.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    room = np.zeros((64, 3), np.int64)  # of each group: tokens, documents, attention left
    first, size, groups, sequences = np.zeros(64, np.int64), np.zeros(64, np.int64), 0, 0
    rows = []
    for length in sorted(counts, reverse=True):
        need, left = np.array([length, 1, length * length], np.int64), counts[length]
        while left:
            fits = np.flatnonzero((room[:groups] >= need).all(axis=1))
            if len(fits):
                free = room[fits]
                if capacity.score == "dot":
                    score = (free / limits * (need / limits) * weights).sum(axis=1)
                else:
                    score = (((free - need) / limits) ** 2 * weights).sum(axis=1)
                at = fits[np.argmin(score)]
            else:
                if groups == len(size):
                    room, first, size = (np.concatenate([a, np.zeros_like(a)]) for a in (room, first, size))
                each = max(1, int((limits // need).min()))
                at, room[groups], first[groups], size[groups] = groups, np.maximum(limits, need), sequences, -(-left // each)
                sequences += size[at]
                groups += 1
            each = min(int((room[at] // need).min()), left)
            used = min(int(size[at]), left // each)
            rows.append((length, counts[length] - left, each, first[at], limits[0] - room[at, 0] if length <= limits[0] else 0))
            left -= used * each
            if used < size[at]:  # the rest of the group stays as it is
                if groups == len(size):
                    room, first, size = (np.concatenate([a, np.zeros_like(a)]) for a in (room, first, size))
                room[groups], first[groups], size[groups] = room[at], first[at] + used, size[at] - used
                groups += 1
                size[at] = used
            room[at] -= each * need
        keep = np.flatnonzero(room[:groups].min(axis=1) > 0)  # full sequences take no further part
        groups = len(keep)
        room[:groups], first[:groups], size[:groups] = room[keep], first[keep], size[keep]
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"], dtype=np.int64)


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), order_by: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` (above 0).

    ``pieces`` should be a stored table, as it is read twice. Offsets of a
    sequence have no gaps. Only the number of pieces of each length reaches
    the driver. ``order_by`` names columns that tell pieces apart, so that a
    task that runs again gives the same places.
    """
    by_length = pieces.groupBy("length").count().collect()  # no more rows than a sequence has tokens
    counts = {r["length"]: r["count"] for r in by_length}
    places = plan(counts, capacity)
    groups = 1 + sum(counts.values()) // RANKED_TOGETHER
    order = list(order_by) or [c for c in pieces.columns if c != "length"]
    part = F.pmod(F.xxhash64(*order), F.lit(groups)).alias("part")
    dealt = pieces.select("*", part)
    sizes = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    starts = sizes.select("length", "part", before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    ranked = dealt.withColumn("rank", rank).join(starts, ["length", "part"])
    place = _find_place(places)(F.col("length"), F.col("rank") + F.col("before"))
    return ranked.select(*pieces.columns, place.alias("place")).select(*pieces.columns, "place.*")


def _find_place(places: pd.DataFrame):
    """Looks up the place of a (length, rank); the plan has few rows, whatever the number of pieces."""
    plan = places.sort_values(["length", "rank"]).to_numpy(np.int64)
    lengths, begins = np.unique(plan[:, 0], return_index=True)
    begins = np.append(begins, len(plan))

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = np.zeros(len(length), np.int64)
        for k in np.unique(length):
            here, at = length == k, np.searchsorted(lengths, k)
            row[here] = begins[at] + np.searchsorted(plan[begins[at] : begins[at + 1], 1], rank[here], "right") - 1
        _, start, each, sequence, offset = plan[row].T if len(row) else np.zeros((5, 0), np.int64)
        turn, place = np.divmod(rank - start, np.maximum(each, 1))
        return pd.DataFrame({"sequence_id": sequence + turn, "offset": offset + place * length})

    return find


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from funnelkit.llm.tokens import WordTokenizer

    return WordTokenizer(definition)


def tokenize(docs: DataFrame, tokenizer: str, tokens: int = 4096, end: int = 1, keep_ids: bool = True) -> DataFrame:
    """Pieces of at most ``tokens`` ids of every whole text, each text ended by the id ``end``.

    A null text counts as empty. Returns doc_id, piece (from 0), start,
    length, ids_crc32 (over little-endian 32-bit ids) and with ``keep_ids``
    the ids. The tokenizer's file is read here and sent to the tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    definition = docs.sparkSession.sparkContext.broadcast(definition)  # a file of a few MB
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _tokenizer(definition.value)
        for batch in batches:
            ids = iter(batch["doc_id"])
            for texts in by_size(batch["text"], 2_000_000):
                rows = []
                for encoded in encoder.encode_all([t or "" for t in texts]):
                    doc, encoded = next(ids), np.append(encoded, np.uint32(end)).astype("<u4")
                    for piece, start in enumerate(range(0, len(encoded), tokens)):
                        part = encoded[start : start + tokens]
                        row = (doc, piece, start, len(part), zlib.crc32(part.tobytes()))
                        rows.append((*row, part.astype(np.int32)) if keep_ids else row)
                found = pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")])
                yield found.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), keep_ids: bool = True) -> DataFrame:
    """Every document's pieces with their sequence and place; see ``tokenize`` and ``pack``.

    Documents with equal ids are packed one by one. An empty table gives no pieces.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.write("pieces", tokenize(docs, tokenizer, capacity.tokens, keep_ids=keep_ids))
    return pack(pieces, capacity, order_by=("doc_id", "piece", "ids_crc32"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, and where its pieces start."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # no more than a sequence holds
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts"))
