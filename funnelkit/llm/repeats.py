"""Removes long strings that occur earlier in the corpus, with a logarithmic family of suffix arrays.

Documents arrive in batches. A batch's sampled suffixes are sorted into an array and merged in one scan with each array
that exists, which finds the suffixes they share. Arrays of equal size are merged into one of the next size, so N
batches leave at most log2(N) + 1 arrays, and an entry is rewritten as often at most. Shared suffixes are then compared
string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.filters import among
from funnelkit.llm.scratch import Scratch
from funnelkit.llm.suffixes import LENGTH, entries, repeated_strings, split_crowded, unpacked

_LAST = (1 << 63) - 1
CROWD = 1000  # entries of one key from which on its strings are dealt over several keys
CUTS = 10_000  # entries whose bytes are cut out at once
ENTRY = "key long, sides int, whole long, doc long, place long"
SAME = ["key", "sides", "whole"]  # entries that agree in these hold the same strings


def order_of(doc_id: Column) -> Column:
    """Documents are earlier by smaller id; a null id is the last."""
    return F.coalesce(doc_id.cast("long"), F.lit(_LAST))


def tag_of(text: Column) -> Column:
    """Tells apart rows that repeat an id with another text."""
    return F.coalesce(F.xxhash64(text).bitwiseAND(0x7FFF), F.lit(0))


class SuffixIndex:
    """Suffix arrays of 1, 2, 4, ... units, the largest first, each sorted in slices by key."""

    def __init__(self, scratch: Scratch, slices: int):
        self.scratch, self.slices = scratch, slices
        self.levels: list[tuple[int, str, DataFrame]] = []  # batches, name, entries
        self.added = 0

    def add(self, docs: DataFrame, size: int = 1) -> DataFrame:
        """Adds a batch (doc, tag, text) of ``size`` units and returns the entries, old and new, whose suffixes it shares.

        Arrays of equal size are merged before the next batch comes.
        """
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            self._merge()

        def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]
                yield from entries(batch["doc"].to_numpy(np.int64), batch["tag"].to_numpy(np.int64), texts)

        self.added += 1
        name = f"array_{self.added}"
        new = self.scratch.write_sliced(name, docs.select("doc", "tag", "text").mapInPandas(sample, ENTRY), "key", self.slices)
        counts = new.groupBy("key").agg(F.count("*").alias("n"))
        # Only keys are sorted and merged. The shared ones are few; whole entries are looked up among them as they are read.
        within = lambda rows, keys: rows.join(keys.select("key").hint("shuffle_hash"), "key", "left_semi")
        shared, met = within(new, counts.where("n > 1")), []
        for _, old_name, old in self.levels:
            met.append(f"{name}_{old_name}_keys")
            both = self.scratch.write_sliced(met[-1], counts.join(old.select("key"), "key", "left_semi"), "key", self.slices, dealt=True)
            shared = shared.unionByName(within(new, both.where("n = 1"))).unionByName(within(old, both))
        self.levels.append((size, name, new))
        stored = self.scratch.write(f"shared_{self.added}", shared)
        self.scratch.remove(*met)
        return stored

    def _merge(self) -> None:
        """Merges the last two arrays. Of equal entries only the first stays: what matches it matches the others."""
        (size, a, left), (_, b, right) = self.levels[-2:]
        name = f"{a}_{b}"
        # Dealt by key before the grouping, which then keeps every row in its slice: one file for each slice.
        both = left.unionByName(right).repartition(self.slices, "key")
        merged = both.groupBy(*SAME).agg(F.min(F.struct("doc", "place")).alias("first")).select(*SAME, "first.*")
        merged = self.scratch.write_sliced(name, merged, "key", self.slices, dealt=True)
        self.levels[-2:] = [(2 * size, name, merged)]
        self.scratch.remove(a, b)

    def close(self) -> None:
        """Frees the arrays; what batches share has been stored apart."""
        self.scratch.remove(*[name for _, name, _ in self.levels])
        self.levels = []


def _ranges(shared: DataFrame, docs: DataFrame, scratch: Scratch, crowd: int) -> DataFrame:
    """Bytes (doc, tag, lo, hi) covered by strings that start earlier, from all entries with shared suffixes."""
    firsts = scratch.write("firsts", shared.groupBy(*SAME).agg(F.min(F.struct("doc", "place")).alias("first")))
    later = shared.join(firsts, SAME).where(F.struct("doc", "place") > F.col("first"))
    lo, count = F.expr("shiftright(place, 27)"), F.expr("place & 4095")
    tag = F.expr("shiftright(place, 12) & 32767").alias("tag")
    whole = later.select("doc", tag, lo.alias("lo"), (lo + count + LENGTH - 1).alias("hi"))

    # Entries with one suffix but other bytes around it may share some of their strings.
    mixed_keys = firsts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    sides = firsts.join(mixed_keys, "key").select("key", (F.col("n") >= crowd).alias("crowded"), "first.*", F.shiftrightunsigned("sides", 16).alias("left"), F.col("sides").bitwiseAND(0xFFFF).alias("right"))
    alike = lambda side: F.count("*").over(Window.partitionBy("key", side)) > 1
    partial = sides.withColumn("l", alike("left")).withColumn("r", alike("right")).where("l OR r").select("doc", tag, F.struct("key", "place", "crowded").alias("entry"))
    wanted = scratch.write("partial", partial.groupBy("doc", "tag").agg(F.collect_list("entry").alias("e")).select(
        "doc", "tag", F.col("e.key").alias("keys"), F.col("e.place").alias("places"), F.col("e.crowded").alias("crowded")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner = np.repeat(np.arange(len(batch)), batch["places"].map(len))
            if not len(owner):
                continue
            flat = {c: np.concatenate(batch[c].to_list()) for c in ("keys", "places", "crowded")}
            start, n = unpacked(flat["places"].astype(np.int64))
            ends, doc, crowded = start + n + LENGTH - 1, batch["doc"].to_numpy(np.int64)[owner], flat["crowded"].astype(bool)
            texts, last = batch["text"].to_list(), -1
            for at in range(0, len(owner), CUTS):  # an entry's strings cover a few hundred bytes at most
                part, strings = slice(at, at + CUTS), []
                for k, lo, hi in zip(owner[part].tolist(), start[part].tolist(), ends[part].tolist()):
                    if k != last:
                        data, last = texts[k].encode("utf-8", "surrogatepass"), k
                    strings.append(data[lo:hi])
                found = pd.DataFrame({"key": flat["keys"][part], "doc": doc[part], "place": flat["places"][part], "bytes": strings})
                yield found[~crowded[part]]
                if crowded[part].any():
                    yield split_crowded(found[crowded[part]])

    near = docs.where(among(wanted.select(F.col("doc").alias("key")))("doc")).dropDuplicates(["doc", "tag"])
    cuts = near.join(wanted, ["doc", "tag"]).select("doc", "text", "keys", "places", "crowded").mapInPandas(cut, "key long, doc long, place long, bytes binary")
    in_order = cuts.repartition("key").sortWithinPartitions("key", "doc", "place")
    return whole.unionByName(in_order.mapInPandas(repeated_strings, "doc long, tag long, lo long, hi long"))


def remove_repeats(docs: DataFrame, batches: int = 3, slices: int | None = None, crowd: int = CROWD) -> DataFrame:
    """Removes every byte that a string of 100 bytes covers which also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one. Strings are judged on the given texts,
    not on what is left of them, and never cross documents. Returns one row for each row: doc_id, kept (binary, as a
    cut may fall inside a character) and removed (maximal byte ranges, end exclusive). A null text is empty. Rows that
    repeat an id count as one document; equal rows get equal results.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")
    rows = docs.select("doc_id", order_of(F.col("doc_id")).alias("doc"), tag_of(F.col("text")).alias("tag"), F.coalesce("text", F.lit("")).alias("text"))
    index = SuffixIndex(scratch, slices or int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Each batch is as large as all before it together, so the index holds two equal arrays whenever it merges.
    sizes = [1, *(1 << k for k in range(batches - 1))]
    shares = [sum(sizes[: k + 1]) / sum(sizes) for k in range(batches - 1)]
    cuts = shares and (rows.where(F.col("doc") < _LAST).approxQuantile("doc", shares, 0.01) or [0.0] * len(shares))
    edges = [-(1 << 63), *map(int, cuts), None]
    shared = None
    for size, lo, hi in zip(sizes, edges, edges[1:]):
        inside = F.col("doc") >= lo
        part = index.add(rows.where(inside if hi is None else inside & (F.col("doc") < hi)), size)
        shared = part if shared is None else shared.unionByName(part)
    index.close()
    # An entry may come more than once, which only repeats its range.
    found = scratch.write("ranges", _ranges(shared, rows, scratch, crowd))
    scratch.remove("firsts", "partial", *[f"shared_{k + 1}" for k in range(index.added)])
    by_doc = found.groupBy("doc", "tag").agg(F.collect_list("lo").alias("lo"), F.collect_list("hi").alias("hi"))

    @F.pandas_udf("kept binary, starts array<long>, ends array<long>")
    def cut_out(texts: pd.Series, los: pd.Series, his: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lo, hi in zip(texts, los, his):
            data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, lo, 1)
            np.add.at(depth, hi, -1)
            gone = np.cumsum(depth)[:-1] > 0
            edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            rows.append((data[~gone].tobytes(), edge[::2], edge[1::2]))
        return pd.DataFrame(rows, columns=["kept", "starts", "ends"])

    # Most texts lose nothing; they skip the shuffle.
    touched = among(found.select(F.col("doc").alias("key")))
    marked = rows.withColumn("touched", touched("doc"))
    joined = marked.where("touched").join(by_doc, ["doc", "tag"], "left")
    cut = joined.where("lo IS NOT NULL").select("doc_id", cut_out("text", "lo", "hi").alias("c"))
    cut = cut.select("doc_id", F.col("c.kept").alias("kept"), F.arrays_zip(F.col("c.starts").alias("start"), F.col("c.ends").alias("end")).alias("removed"))
    whole = marked.where("NOT touched").select("doc_id", "text").unionByName(joined.where("lo IS NULL").select("doc_id", "text"))
    return cut.unionByName(whole.select("doc_id", F.encode("text", "UTF-8").alias("kept"), F.expr("cast(array() AS array<struct<start: bigint, end: bigint>>)").alias("removed")))
