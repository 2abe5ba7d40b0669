"""Near-duplicate documents by a prefix join on word n-grams, through representatives.

Two documents link if the Jaccard similarity of their shingle sets reaches a threshold. Order all shingles from rare to
frequent: sets that similar then share one of the first few, their prefix. Any order that all documents share loses no
link; here frequent shingles come last, by their counts, and the others are ordered by their rarest word. Documents with
equal sets fall together first. Documents that share a prefix shingle form a group:

1. Each group has a leader, the member with the fewest prefix shingles of its own, which no other document shares. Copies
   with few changes are like most others of their kind, while two with many changes may be too different to link. Every
   document is compared with one of its leaders, the least of all, and then with the least of those that it is not
   linked to yet. This links most near copies at a cost that grows with their number, not with its square.
2. Members that are not linked to their group yet are compared with a member that stands for this group alone.
3. Groups whose members are all linked are done. In the others, pairs from different linked sets are compared.

All comparisons first discard pairs by size and by a parity sketch, which never discards a similar pair, and then
count common shingles exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.components import connected_components
from funnelkit.llm.filters import among
from funnelkit.llm.scratch import Scratch
from funnelkit.llm.shingles import mixed, ranked_shingle_sets, shingle_sets, word_counts
from funnelkit.llm.texts import by_size, per_text, unused_name

#: A shingle in this share of the documents or more counts as frequent. There are at most 5000 times as many such
#: shingles as a document has on average, whatever the size of the corpus.
FREQUENT = 0.0002
GROUP = 1_000_000  # characters hashed at once
#: Words are counted in so many slots, whatever the size of the corpus, and passed on in so many parts.
SLOTS, PARTS = 1 << 21, 32


@dataclass(frozen=True)
class Similarity:
    """Least similarity of linked documents, in percent, over shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def prefix(self, n: int | Column) -> int | Column:
        """Length of the prefix of a set of ``n`` shingles."""
        spare = (100 - self.percent) * n
        return (spare - spare % 100) / 100 + 1 if isinstance(n, Column) else spare // 100 + 1

    def differ(self, total: np.ndarray | int) -> np.ndarray | int:
        """Most shingles by which two similar sets with ``total`` shingles together can differ."""
        return (100 - self.percent) * total // (100 + self.percent)


@dataclass(frozen=True)
class Frequencies:
    """Frequent shingles in order of their hashes, in how many documents they are, and counts of words by slot."""

    shingles: np.ndarray
    documents: np.ndarray
    words: np.ndarray

    def rare_first(self, shingles: np.ndarray, rarest_word: np.ndarray) -> np.ndarray:
        """The shingles of a set from rare to frequent, in an order that all sets share."""
        often = 0
        if len(self.shingles):
            at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
            often = np.where(self.shingles[at] == shingles, self.documents[at], 0)
        return shingles[np.lexsort((shingles, rarest_word, np.broadcast_to(often, len(shingles))))]


def count_frequencies(docs: DataFrame, words: int, scratch: Scratch) -> Frequencies:
    """Counts shingles and words of all documents in one pass."""
    least = FREQUENT * docs.count()
    size = SLOTS // PARTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for group in by_size(batch["text"], 8_000_000):
                sets = []
                for part in by_size(group, GROUP):
                    sets += shingle_sets(part, words)
                    slots += word_counts(part, SLOTS)
                found, n = np.unique(np.concatenate(sets), return_counts=True)
                # What is frequent overall is frequent in some group, so nothing frequent is missed here.
                often = n >= max(2, FREQUENT * len(group))
                yield pd.DataFrame({"shingle": found[often].view(np.int64), "n": n[often], "slots": None})
        if slots.any():
            # A count of 255 tells that a word is common; more of it need not be known.
            parts = np.minimum(slots, 255).astype(np.uint8).reshape(PARTS, size)
            yield pd.DataFrame({"shingle": np.arange(PARTS), "n": 0, "slots": [p.tobytes() for p in parts]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(size, np.int64)
        for slots in part["slots"]:
            total += np.frombuffer(slots, np.uint8)
        return pd.DataFrame({"part": part["shingle"][:1], "slots": [np.minimum(total, 65535).astype(np.uint16).tobytes()]})

    counts = scratch.write("counts", docs.select("text").mapInPandas(count, "shingle long, n long, slots binary"))
    often = counts.where("slots IS NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = often.where(F.col("n") >= max(2, least)).toPandas()
    order = np.argsort(rows["shingle"].to_numpy(np.int64).view(np.uint64))
    slots = np.zeros((PARTS, size), np.uint16)
    for row in counts.where("slots IS NOT NULL").groupBy("shingle").applyInPandas(add, "part long, slots binary").collect():
        slots[row["part"]] = np.frombuffer(row["slots"], np.uint16)
    scratch.remove("counts")
    return Frequencies(rows["shingle"].to_numpy(np.int64).view(np.uint64)[order], rows["n"].to_numpy(np.int64)[order], slots.ravel())


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each slot, at least as many as shingles: whether an odd number of them falls there."""
    slots = max(64, 1 << int(len(shingles)).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1, bitorder="little").tobytes()


def sketches_differ(a: bytes, b: bytes) -> int:
    """Slots in which two sketches differ: never more than the shingles in which the sets do."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) != len(y):
        if len(x) < len(y):
            x, y = y, x
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _nodes(docs: DataFrame, rule: Similarity, scratch: Scratch) -> DataFrame:
    """Every row's set: node (a hash of the set, 0 if it is empty), n_shingles, sketch, and the prefix.

    Equal sets repeat in a batch without their prefix, so that many copies send few rows to the join. Node and text
    hashes have 64 bits: of ten billion different documents, a few could be taken for each other.
    """
    frequencies = count_frequencies(docs, rule.words, scratch)

    def describe(texts: list[str | None]) -> list[tuple]:
        rows, seen = [], set()
        for part in by_size(texts, GROUP):
            for shingles, rarest_word in ranked_shingle_sets(part, rule.words, frequencies.words):
                if not len(shingles):
                    rows.append((0, 0, None, None))
                    continue
                place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
                node = int(mixed(np.array([np.bitwise_xor.reduce(mixed(shingles + place))])).view(np.int64)[0]) or 1
                prefix = None
                if node not in seen:
                    seen.add(node)
                    ordered = frequencies.rare_first(shingles, rarest_word)
                    prefix = ordered[: rule.prefix(len(shingles))].view(np.int64)
                rows.append((node, len(shingles), parity_sketch(shingles) if prefix is not None else None, prefix))
        return rows

    found = per_text(describe, "node long, n_shingles long, sketch binary, prefix array<long>")
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), found("text").alias("f")).select("doc_id", "text_key", "f.*")


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, rule: Similarity, scratch: Scratch, name: str) -> DataFrame:
    """The pairs (a, b) of nodes that are similar, by sketch and then by exact count."""
    @F.pandas_udf("boolean")
    def may_match(a: pd.Series, n_a: pd.Series, b: pd.Series, n_b: pd.Series) -> pd.Series:
        return pd.Series([sketches_differ(x, y) <= rule.differ(n + m) for x, n, y, m in zip(a, n_a, b, n_b)], dtype=bool)

    sketches = nodes.where("sketch IS NOT NULL").select("node", "n_shingles", "sketch", "text_key").groupBy("node").agg(
        F.min(F.struct("text_key", "n_shingles", "sketch")).alias("s"))
    side = lambda end: sketches.select(F.col("node").alias(end), F.col("s").alias(f"s_{end}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    joined = joined.where(may_match("s_a.sketch", "s_a.n_shingles", "s_b.sketch", "s_b.n_shingles"))
    likely = scratch.write(f"{name}_likely", joined.select("a", "b", F.col("s_a.text_key").alias("key_a"), F.col("s_b.text_key").alias("key_b")))

    shingles = per_text(lambda texts: [(s.tobytes(),) for part in by_size(texts, GROUP) for s in shingle_sets(part, rule.words)], "shingles binary")
    needed = likely.select(F.explode(F.array("key_a", "key_b")).alias("key")).distinct()
    texts = docs.select(F.xxhash64("text").alias("key"), "text").where(among(needed)("key"))
    texts = texts.join(needed, "key", "left_semi").dropDuplicates(["key"])
    sets = scratch.write(f"{name}_sets", texts.select("key", shingles("text")["shingles"].alias("shingles")))

    @F.pandas_udf("boolean")
    def match(a: pd.Series, b: pd.Series) -> pd.Series:
        def similar(x: bytes, y: bytes) -> bool:
            p, q = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(p, q, assume_unique=True))
            return 100 * common >= rule.percent * (len(p) + len(q) - common)
        return pd.Series([similar(x, y) for x, y in zip(a, b)], dtype=bool)

    side = lambda end: sets.select(F.col("key").alias(f"key_{end}"), F.col("shingles").alias(f"set_{end}"))
    found = likely.join(side("a"), "key_a").join(side("b"), "key_b").where(match("set_a", "set_b")).select("a", "b")
    links = scratch.write(f"{name}_links", found)
    scratch.remove(f"{name}_likely", f"{name}_sets")
    return links


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Links documents whose shingle sets are similar: doc_id, text_key, n_shingles, group, component_id.

    One row for each row of ``docs``. ``group`` is the same for all that links connect (null for a text without words)
    and ``text_key`` a hash of the text. ``component_id`` is the smallest doc_id reachable by links. A text of fewer words
    than a shingle is one shingle; a text without words (or null) links with nothing. Rows that repeat an id link like
    others; null ids count as larger than all.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    nodes = scratch.write("nodes", _nodes(docs, rule, scratch))
    postings = nodes.where("prefix IS NOT NULL").select(F.posexplode("prefix").alias("at", "shingle"), "node", F.col("n_shingles").alias("n"))
    postings = postings.repartition("shingle")  # one shuffle serves the sums and the join
    groups = postings.groupBy("shingle").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi")
    shared = postings.join(groups.select("shingle"), "shingle").distinct()
    # The shared shingle before this one: two members that have it in common, too, meet in its group already.
    before = F.lag("shingle").over(Window.partitionBy("node").orderBy("at"))
    own = rule.prefix(F.col("n")) - F.count("*").over(Window.partitionBy("node"))
    shared = shared.select("*", before.alias("before"), own.alias("own")).repartition("shingle")
    member = F.struct(F.xxhash64("shingle", "node").alias("draw"), "node", "n", "at")
    leader = F.struct("own", F.xxhash64("node").alias("draw"), "node", "n", "at")
    chosen = shared.groupBy("shingle").agg(F.min(leader).alias("leader"), F.min(member).alias("first"))
    shared = scratch.write("shared", shared.drop("own").join(chosen, "shingle"))

    def fits(n_a: str, at_a: str, n_b: str, at_b: str) -> Column:
        """Sizes are alike enough, and the places leave room for enough common shingles if this is the first one."""
        n_a, at_a, n_b, at_b = map(F.col, (n_a, at_a, n_b, at_b))
        room = F.least(n_a - at_a, n_b - at_b) * (100 + rule.percent) >= (n_a + n_b) * rule.percent
        return room & (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * rule.percent)

    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    def open_groups(links: DataFrame, other: str, name: str) -> DataFrame:
        """The groups' members but their leader or first, with what each of the two is linked to so far."""
        linked = connected_components(links, scratch, f"{name}_linked")
        one = linked.select(F.col("node").alias("one"), F.col("root").alias("one_label"))
        found = shared.withColumn("one", F.col(f"{other}.node")).where("node <> one")
        found = found.join(linked, "node", "left").join(one, "one", "left")
        return scratch.write(f"{name}_groups", found.select(
            "shingle", "before", "node", "n", "at", "leader", "first", F.coalesce("root", "node").alias("label"), F.coalesce("one_label", "one").alias("one_label")))

    def to_leader(groups: DataFrame, name: str) -> DataFrame:
        """Links of every member to the least of its leaders, among ``groups``."""
        near = groups.where((F.col("node") != F.col("leader.node")) & fits("n", "at", "leader.n", "leader.at"))
        least = near.groupBy("node").agg(F.min(F.struct("leader.own", "leader.draw", "leader.node")).alias("leader"))
        return _similar(least.select(*pair("node", "leader.node")).distinct(), nodes, docs, rule, scratch, name)

    links = to_leader(shared, "leader")
    links = links.unionByName(to_leader(open_groups(links, "leader", "leader").where("label <> one_label"), "second"))
    to_first = open_groups(links, "first", "second").where((F.col("label") != F.col("one_label")) & fits("n", "at", "first.n", "first.at"))
    links = links.unionByName(_similar(to_first.select(*pair("node", "first.node")).distinct(), nodes, docs, rule, scratch, "first"))

    # Whoever is linked already needs no further comparison with each other. Of any two others in a group, one at least
    # is not linked to the group's first member; and that one has been compared with all.
    members = open_groups(links, "first", "first")
    left = members.where("label <> one_label").select("shingle", F.col("before").alias("before_a"), F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"), F.col("label").alias("label_a"))
    right = members.select("shingle", F.col("before").alias("before_b"), F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"), F.col("label").alias("label_b"), F.col("one_label").alias("first_b"))
    once = (F.col("label_b") == F.col("first_b")) | (F.col("a") < F.col("b"))
    new = ~F.coalesce(F.col("before_a") == F.col("before_b"), F.lit(False))
    others = left.join(right, "shingle").where((F.col("label_a") != F.col("label_b")) & once & new & fits("n_a", "at_a", "n_b", "at_b"))
    links = links.unionByName(_similar(others.select(*pair("a", "b")).distinct(), nodes, docs, rule, scratch, "other"))
    roots = connected_components(links, scratch, "roots")

    members = nodes.select("doc_id", "text_key", "node", "n_shingles").join(roots, "node", "left")
    members = members.withColumn("root", F.coalesce("root", "node"))
    least = members.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    found = members.join(least, "root", "left")
    group = F.when(F.col("n_shingles") > 0, F.col("root")).alias("group")
    return found.select("doc_id", "text_key", "n_shingles", group, F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest id, with all its columns.

    Texts without words all stay, except that rows with equal id and text count as one document everywhere.
    """
    key = lambda text_key: F.xxhash64("doc_id", text_key)
    # Read twice below, so the links are searched once and stored.
    found = Scratch(docs.sparkSession, "near-duplicates").write("members", near_duplicates(docs, rule).select("group", "doc_id", "text_key", key(F.col("text_key")).alias("key")))
    member = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = found.where("group IS NOT NULL").groupBy("group").agg(F.min(member).alias("kept"))
    dropped = found.join(kept, "group").where(F.col("key") != F.col("kept.key")).select("key").distinct()
    repeated = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    # Rows that surely stay skip the shuffle.
    name = unused_name(docs, "key")
    keyed = docs.withColumn(name, key(F.xxhash64("text")))
    mark = unused_name(keyed, "touched")
    keyed = keyed.withColumn(mark, among(dropped.unionByName(repeated))(F.col(name)))
    checked = keyed.where(mark).join(dropped.withColumnRenamed("key", name), name, "left_anti").dropDuplicates([name])
    return keyed.where(f"NOT {mark}").unionByName(checked).select(*docs.columns)
