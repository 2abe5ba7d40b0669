"""Prepares a corpus for language-model training: filters, de-duplicates, decontaminates, mixes and shards documents.

Each stage takes (spark, docs, folder of tables) and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.contamination import without_leaks
from funnelkit.llm.mixing import mix, repeated
from funnelkit.llm.near_duplicates import without_near_duplicates
from funnelkit.llm.quality import fit_quality, score_quality
from funnelkit.llm.scratch import Scratch
from funnelkit.llm.sharding import shard
from funnelkit.llm.texts import held_out, read


#: All columns of a document in one, so that none can clash with those that an operator adds.
WHOLE = "struct(*) AS row"


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    net = fit_quality(docs, read(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    return score_quality(docs.select("text", F.expr(WHOLE)), net).where("predicted = 1").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without_leaks(docs, read(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out or repeats documents so that the sources reach their target shares."""
    mixed = mix(docs.select("doc_id", "text", F.array("source").alias("sources"), F.expr(WHOLE)), F.col("sources"))
    return repeated(mixed).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deals the documents to eight shards of equal size."""
    return shard(docs, 8)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents; each result is stored and read again."""
    scratch = Scratch(spark, "pipeline")
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = scratch.write(name, stage(spark, docs, root))
    return docs
