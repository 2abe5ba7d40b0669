"""Paths of visitors through the website: steps from page to page within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_PAGE, ENTRY, EXIT = "(not set)", "(entry)", "(exit)"

#: Hits of one visit are ordered in blocks of this many hit numbers, so that a huge visit is spread over many tasks.
BLOCK = 10_000

#: Hits that one task puts in order. Pages compress so well that shuffled bytes say little about the memory they need.
TASK_HITS = 500_000


def page_flow(sessions: DataFrame, hits: DataFrame, block: int = BLOCK, task_hits: int = TASK_HITS) -> DataFrame:
    """Steps between successive pages of a visit, with entries and exits, their visits and share per page.

    Hits are ordered inside blocks of ``block`` hit numbers; only the first and
    last page of each block then meet to link the blocks of a visit. Steps are
    counted per visit before visits without a session are dropped, so a visit
    with many hits joins as few rows. More hits are dealt to more tasks, about
    ``task_hits`` to each, so a task's memory does not grow with them. Pages are paths up to their first '?'.
    """
    page = F.coalesce(F.substring_index("page_path", "?", 1), F.lit(NO_PAGE)).alias("page")
    placed = hits.select("visit_id", F.floor(F.col("hit_number") / block).alias("block"), "hit_number", page)
    tasks = hits.count() // task_hits + 1
    single = placed.repartition(tasks, "visit_id", "block").dropDuplicates(["visit_id", "block", "hit_number"])
    inside = Window.partitionBy("visit_id", "block").orderBy("hit_number")
    # Every hit leads to the next one of its block; each block's first hit is also kept as its way in.
    ordered = single.select(
        "visit_id", "block", "page",
        F.lead("page").over(inside).alias("next"),
        (F.row_number().over(inside) == 1).alias("opens"),
    )
    within = ordered.where(F.col("next").isNotNull()).select("visit_id", F.col("page").alias("from_page"),
                                                             F.col("next").alias("to_page"))
    ends = ordered.where(F.col("opens") | F.col("next").isNull()).groupBy("visit_id", "block").agg(
        F.max(F.when(F.col("opens"), F.col("page"))).alias("first"),
        F.max(F.when(F.col("next").isNull(), F.col("page"))).alias("last"),
    )
    blocks = Window.partitionBy("visit_id").orderBy("block")
    linked = ends.select(
        "visit_id", "last",
        F.lead("first").over(blocks).alias("next"),
        F.when(F.row_number().over(blocks) == 1, F.col("first")).alias("entry"),
    )
    step = lambda a, b: F.struct(a.alias("from_page"), b.alias("to_page"))
    between = linked.select("visit_id", F.inline(F.array(
        step(F.col("last"), F.coalesce("next", F.lit(EXIT))), step(F.lit(ENTRY), F.col("entry")),
    ))).where(F.col("to_page").isNotNull())
    per_visit = within.unionByName(between).groupBy("visit_id", "from_page", "to_page").agg(
        F.count(F.lit(1)).alias("steps"))
    known = per_visit.join(sessions.select("visit_id"), "visit_id", "left_semi")
    flow = known.groupBy("from_page", "to_page").agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("visits"))
    return flow.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_page")))
