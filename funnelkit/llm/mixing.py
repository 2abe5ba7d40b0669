"""Mixes sources to target weights by min-cost flow.

A document may belong to several sources. Documents are added up by membership pattern. A flow then routes each
pattern's words to the quotas of its sources: the first use of a word is free, each repetition costs more than the one
before, so repeats are spread as thinly as the quotas allow. Within a pattern, documents are taken in a seeded random
order.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.texts import BLANK_SEPARATED, unused_name

CELLS = 4096  # parts of the random order whose sizes are added up before the exact cut is sought in one of them


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(BLANK_SEPARATED)), F.lit(0)).cast("long")


def target_sizes(sizes: Mapping[str | None, int], weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                 most: float = 2.0) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in order of name (null last) take the weights in turn and share ``share`` times all words. None gets more
    than ``most`` times its own; what that frees goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in names if s in open_ and unit * weight[s] > most * sizes[s]]
        for s in full or open_:
            target[s] = float(most * sizes[s] if full else unit * weight[s])
        if not full:
            break
        left -= sum(target[s] for s in full)
        open_ -= set(full)
    return target


def route(capacity: list[int], members: list[list[int]], quota: list[int], uses: int) -> list[int]:
    """Words to take from each pattern: a cheapest flow of patterns to the quotas of their sources.

    The k-th use of a pattern's words costs k. Cheapest paths are added one after another; each fills an arc.
    """
    n, m = len(capacity), len(quota)
    source, sink = n + m, n + m + 1
    arcs: list[list[int]] = []  # to, room, cost; an arc's reverse is its neighbour
    out: list[list[int]] = [[] for _ in range(n + m + 2)]

    def arc(a: int, b: int, room: int, cost: int) -> None:
        for tail, head, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[tail].append(len(arcs))
            arcs.append([head, r, c])

    for p, size in enumerate(capacity):
        for k in range(uses):
            arc(source, p, size, k)
        for s in members[p]:
            arc(p, n + s, size * uses, 0)
    for s, q in enumerate(quota):
        arc(n + s, sink, q, 0)
    height = [0] * len(out)
    while True:
        distance, came = {source: 0}, {}
        queue, done = [(0, source)], set()
        while queue:
            d, v = heapq.heappop(queue)
            if v in done:
                continue
            done.add(v)
            for a in out[v]:
                head, room, cost = arcs[a]
                length = d + cost + height[v] - height[head]
                if room > 0 and length < distance.get(head, length + 1):
                    distance[head], came[head] = length, a
                    heapq.heappush(queue, (length, head))
        if sink not in distance:
            return [sum(arcs[a ^ 1][1] for a in out[source] if arcs[a][0] == p) for p in range(n)]
        far = max(distance.values())
        height = [h + distance.get(v, far) for v, h in enumerate(height)]
        path, v = [], sink
        while v != source:
            path.append(came[v])
            v = arcs[came[v] ^ 1][0]
        flow = min(arcs[a][1] for a in path)
        for a in path:
            arcs[a][1] -= flow
            arcs[a ^ 1][1] += flow


def mix(docs: DataFrame, sources: Column, quotas: Mapping[str | None, float] | None = None, uses: int = 2,
        seed: int = 7) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``taken`` (in words) to every document.

    ``sources`` is an array of the sources that a document belongs to; without ``quotas`` they follow
    ``target_sizes``. ``source_size`` and ``target`` are sums over the document's sources. ``taken`` is 0, the size or
    a multiple of it up to ``uses``; at most one document of each pattern (or identical rows) is taken in part, so the
    quota is met to the word. A document with a null text or no word has size 0 and is never taken. The flow runs on
    the driver over one row per pattern and source, not over documents.
    """
    names = {n: unused_name(docs, n) for n in ("pattern", "cell", "place")}
    pattern, cell, place = names.values()
    # The order depends on what a document holds, not on where it is stored; unequal documents hardly share a place.
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "taken")]
    sized = docs.select(*kept, word_count(F.col("text")).alias("size"), F.array_sort(F.array_distinct(F.transform(sources, lambda s: F.struct(s.isNull().alias("none"), s.alias("name"))))).alias(pattern), order.alias(place))
    sized = sized.withColumn(cell, F.pmod(F.shiftright(place, 20), F.lit(CELLS)))
    slim = sized.where("size > 0").select(pattern, cell, place, "size")
    # A few thousand rows for each pattern; kept, as counting the words again takes longer than all else.
    cells = sized.groupBy(pattern, cell).agg(F.sum("size").alias("words")).persist()
    totals = {tuple(s["name"] for s in r[pattern]): r["words"] for r in
              cells.groupBy(pattern).agg(F.sum("words").alias("words")).collect()}
    patterns = sorted(totals, key=lambda p: [(s is None, s or "") for s in p])
    sizes: dict[str | None, int] = {}
    for p in patterns:
        for s in p:
            sizes[s] = sizes.get(s, 0) + totals[p]
    wanted = dict(quotas) if quotas is not None else target_sizes(sizes, most=uses)
    index = {s: k for k, s in enumerate(sizes)}
    taken = route([totals[p] for p in patterns], [[index[s] for s in p] for p in patterns], [round(wanted.get(s, 0)) for s in sizes], uses)

    spark = docs.sparkSession
    kind = sized.schema[pattern].dataType.simpleString()
    flows = spark.createDataFrame(
        [([(s is None, s) for s in p], t // totals[p], t % totals[p], float(sum(sizes[s] for s in p)), float(sum(wanted.get(s, 0) for s in p)))
         for p, t in zip(patterns, taken) if totals[p]] or [([], 0, 0, 0.0, 0.0)],
        f"`{pattern}` {kind}, whole long, part long, source_size double, target double")
    cuts = _cuts(slim, cells, flows.select(pattern, "part"), pattern, cell, place)
    # One row for each pattern, as many as the flow above has held on the driver.
    plan = flows.drop("part").join(cuts, pattern, "left")
    plan = plan.select(F.col(pattern).alias("of"), "whole", "source_size", "target", "cut_cell", "cut_place", "cut_left", "cut_size")
    before = (F.col(cell) < F.col("cut_cell")) | ((F.col(cell) == F.col("cut_cell")) & (F.col(place) < F.col("cut_place")))
    at = (F.col(cell) == F.col("cut_cell")) & (F.col(place) == F.col("cut_place"))
    extra = F.when(before, F.col("size")).when(at, F.expr("size * cut_left div cut_size")).otherwise(0)
    mixed = sized.join(F.broadcast(plan), F.col(pattern) == F.col("of"), "left")
    return mixed.select(*kept, "size", F.coalesce(F.col("source_size").cast("long"), F.lit(0)).alias("source_size"),
                        F.coalesce("target", F.lit(0.0)).alias("target"),
                        F.coalesce(F.col("size") * F.col("whole") + extra, F.lit(0)).cast("long").alias("taken"))


def _cuts(slim: DataFrame, cells: DataFrame, parts: DataFrame, pattern: str, cell: str, place: str) -> DataFrame:
    """Where in each pattern's order the words of ``part`` end: the cell, the place in it, and the words left for it."""
    order = Window.partitionBy(pattern).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0))).join(parts, pattern)
    found = cells.where("before <= part AND part < before + words").select(pattern, cell, (F.col("part") - F.col("before")).alias("part"))
    places = slim.join(F.broadcast(found), [pattern, cell]).groupBy(pattern, cell, place, "part").agg(F.sum("size").alias("words"))
    order = Window.partitionBy(pattern, cell).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    places = places.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
    return places.where("before <= part AND part < before + words").select(
        pattern, F.col(cell).alias("cut_cell"), F.col(place).alias("cut_place"), (F.col("part") - F.col("before")).alias("cut_left"), F.col("words").alias("cut_size"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixture itself: each document as often as it is taken, rounded to whole documents, without mix columns."""
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    copies = mixed.withColumn("taken", F.explode(F.array_repeat(F.lit(0), times)))
    return copies.drop("size", "source_size", "target", "taken")
