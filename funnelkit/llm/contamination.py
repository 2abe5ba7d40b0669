"""Benchmark decontamination by greedy string tiling.

Runs of five words that a document shares with a benchmark item seed a comparison. The longest common runs that do not
overlap are marked as tiles, again and again, until none of five words is left. The tiles' share of the item's words
tells whether the document holds the item, also when its sentences stand in another order. An item of under five words
has no seed; it is compared whole, as ordinary prose may hold so short a phrase by chance.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.texts import per_text, unused_name

#: Words in the shortest tile, and so in a seed.
SHORTEST = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.8
#: Characters of benchmark items that one scan of the documents carries; a larger benchmark takes several scans.
ITEMS_PER_SCAN = 16_000_000

_WORD = re.compile(r"[^\W_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
SCHEMA = "items array<struct<item_id: string, coverage: double, n_tiles: int>>"


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words, modulo 2**64."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for k in range(length):
        value = value * _BASE + words[k : k + n].astype(np.uint64)
    return value


def tiles(item: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in text, length): the longest unmarked match first, ties to the earliest places."""
    starts = defaultdict(list)
    for at, value in enumerate(rolling_hashes(text, shortest).tolist()):
        starts[value].append(at)
    # Every maximal match is found once, from its first seed; marks later cut matches shorter.
    matches = []
    for i, value in enumerate(rolling_hashes(item, shortest).tolist()):
        for j in starts.get(value, ()):
            if i and j and item[i - 1] == text[j - 1]:
                continue
            most = min(len(item) - i, len(text) - j)
            differs = np.flatnonzero(item[i : i + most] != text[j : j + most])
            length = int(differs[0]) if len(differs) else most
            if length >= shortest:
                matches.append((length, i, j))
    marked_item, marked_text = np.zeros(len(item), bool), np.zeros(len(text), bool)
    found = []
    by_length = defaultdict(list)
    for length, i, j in matches:
        by_length[length].append((i, j))
    while by_length:
        length = max(by_length)
        for i, j in sorted(by_length.pop(length)):
            free = ~(marked_item[i : i + length] | marked_text[j : j + length])
            if free.all():
                marked_item[i : i + length] = marked_text[j : j + length] = True
                found.append((i, j, length))
                continue
            # What earlier tiles left of this match competes again at its own length.
            edges = np.flatnonzero(np.diff(np.concatenate([[0], free, [0]])))
            for a, b in edges.reshape(-1, 2).tolist():
                if b - a >= shortest:
                    by_length[b - a].append((i + a, j + a))
    return found


class Benchmark:
    """Items as arrays of word numbers, with an index from seeds to items."""

    def __init__(self, items: list[tuple[str, str]]):
        self.vocabulary: dict[str, int] = {}
        self.items: list[tuple[str, np.ndarray]] = []
        self.short: dict[tuple[int, ...], list[str]] = defaultdict(list)
        seeds: dict[int, set[int]] = defaultdict(set)
        for item_id, text in items:
            words = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in
                              _WORD.findall(text.lower())], np.int64)
            if 0 < len(words) < SHORTEST:
                self.short[tuple(words.tolist())].append(item_id)
            for value in rolling_hashes(words, SHORTEST).tolist():
                seeds[value].add(len(self.items))
            self.items.append((item_id, words))
        self.seeds = dict(seeds)
        self.sorted_seeds = np.array(sorted(seeds), np.uint64)

    def find(self, texts: list[str | None]) -> list[tuple[list[dict]]]:
        return [(self.items_in(text or ""),) for text in texts]

    def items_in(self, text: str) -> list[dict]:
        """The items whose words the text's tiles cover to ``COVERAGE`` or more, and short items that are the whole text."""
        number = self.vocabulary.get
        # Words unknown to the benchmark are 0 and match nothing.
        words = np.array([number(w, 0) for w in _WORD.findall(text.lower())], np.int64)
        if len(words) < SHORTEST:
            same = self.short.get(tuple(words.tolist()), [])
            return [{"item_id": item_id, "coverage": 1.0, "n_tiles": 1} for item_id in same]
        hashes = rolling_hashes(words, SHORTEST)
        if not len(hashes) or not len(self.sorted_seeds):
            return []
        near = self.sorted_seeds[np.minimum(np.searchsorted(self.sorted_seeds, hashes), len(self.sorted_seeds) - 1)]
        hits = np.flatnonzero(near == hashes)
        places: dict[int, list[int]] = defaultdict(list)
        for at in hits.tolist():
            for k in self.seeds[int(hashes[at])]:
                places[k].append(at)
        found = []
        for k, at in places.items():
            item_id, item = self.items[k]
            # Only words that a seed covers can be in a tile; the rest of a long text is left out.
            covered = np.zeros(len(words), bool)
            for shift in range(SHORTEST):
                covered[np.array(at) + shift] = True
            # Tiles hold no other words, so they cover no more of the item than this.
            if np.isin(item, words[covered]).mean() < COVERAGE:
                continue
            ends = covered & ~np.append(covered[1:], False)
            shown = np.where(covered, words, -1)[covered | np.append(False, ends[:-1])]
            own = tiles(item, shown)
            coverage = sum(length for *_, length in own) / len(item)
            if coverage >= COVERAGE:
                found.append({"item_id": item_id, "coverage": coverage, "n_tiles": len(own)})
        return found


def _scans(benchmark: DataFrame) -> list[Benchmark]:
    """The benchmark in blocks of bounded size."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks, block, size = [], [], 0
    for row in items.distinct().orderBy("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= ITEMS_PER_SCAN:
            blocks.append(Benchmark(block))
            block, size = [], 0
    return [*blocks, Benchmark(block)] if block else blocks


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds: doc_id, item_id, coverage, n_tiles.

    Documents that hold no item are not listed. Null texts and items without words match nothing; an item of fewer than
    five words matches documents that hold the same words and no others.
    """
    found = None
    for block in _scans(benchmark):
        part = docs.select("doc_id", per_text(block.find, SCHEMA)("text").alias("leaks"))
        part = part.select("doc_id", F.inline("leaks.items"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.select("doc_id").where("false").selectExpr("doc_id", "'' item_id", "0D coverage", "0 n_tiles")
    return found.withColumn("item_id", F.col("item_id").cast(dict(benchmark.dtypes)["item_id"]))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for block in _scans(benchmark):
        name = unused_name(docs, "leaks")
        docs = docs.withColumn(name, per_text(block.find, SCHEMA)("text")).where(F.size(f"{name}.items") == 0).drop(name)
    return docs
