"""Shards documents on a consistent-hash ring with virtual nodes and bounded loads.

A key belongs to the next virtual node clockwise. Shards may hold at most their share of the keys; a key that finds its
shard full moves on clockwise to the next one with room. Every shard so ends up with its share, and few keys move when
the documents or the shards change.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.texts import unused_name

VIRTUAL_NODES = 64
CELL_BITS = 12  # the ring is cut into 4096 cells whose keys are counted
_CELLS = 1 << CELL_BITS


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Virtual nodes (cell, shard) in clockwise order."""
    place = lambda s, v: int.from_bytes(hashlib.sha256(f"{s}/{v}".encode()).digest()[:8]) % _CELLS
    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def assign(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Runs of keys (cell, first rank, end rank, shard, first slot) from the number of keys in each cell.

    Capacities differ by one key at most and add up to all keys. Cells are served clockwise; within a cell, keys come
    in order of their rank.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    nodes = ring(shards, virtual_nodes)
    runs = []
    for cell in sorted(counts):
        rank, at = 0, bisect_left(nodes, (cell, -1))
        while rank < counts[cell]:
            shard = nodes[at % len(nodes)][1]
            taken = min(counts[cell] - rank, room[shard] - used[shard])
            if taken:
                runs.append((cell, rank, rank + taken, shard, used[shard]))
                rank, used[shard] = rank + taken, used[shard] + taken
            at += 1
    return runs


def shard(docs: DataFrame, shards: int = 8, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """The rows with all their columns, and the shard and slot of each.

    Shards hold equal numbers of rows, give or take one, with slots from 0 without gaps. A key is the id and the
    checksum of the text, so rows that repeat an id spread over the ring. The driver sees the counts of 4096 cells,
    never keys. If ``docs`` has a column shard or slot already, the new one's name ends in an underscore.
    """
    at, rank, run = (unused_name(docs, name) for name in ("at", "rank", "run"))
    crc = F.crc32("text")
    key = F.xxhash64("doc_id", crc)
    cell = F.shiftrightunsigned(key, 64 - CELL_BITS).cast("int")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    rows = docs.withColumn(at, F.struct(cell.alias("cell"), key.alias("key"), "doc_id", crc.alias("crc"), size.alias("size")))
    counts = {r["cell"]: r["n"] for r in rows.groupBy(F.col(f"{at}.cell").alias("cell")).agg(F.count("*").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(
        assign(counts, shards, virtual_nodes), "cell int, first long, end long, shard int, slot long").select(F.struct("*").alias(run))
    # Rows that tie have the same id and text; any of them may come first.
    ranked = rows.withColumn(rank, F.row_number().over(Window.partitionBy(f"{at}.cell").orderBy(at)) - 1)
    # At most one run for each cell and virtual node.
    inside = (F.col(rank) >= F.col(f"{run}.first")) & (F.col(rank) < F.col(f"{run}.end"))
    placed = ranked.join(F.broadcast(runs), (F.col(f"{at}.cell") == F.col(f"{run}.cell")) & inside)
    slot = F.col(f"{run}.slot") + F.col(rank) - F.col(f"{run}.first")
    return placed.withColumns({unused_name(docs, "shard"): F.col(f"{run}.shard"), unused_name(docs, "slot"): slot}).drop(at, rank, run)
