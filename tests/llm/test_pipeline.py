"""The corpus pipeline from stored documents to shards."""

from __future__ import annotations

from conftest import data_root
from pyspark.sql import functions as F

import corpus_pipeline
from funnelkit.llm.contamination import find_leaks
from funnelkit.llm.near_duplicates import near_duplicates
from funnelkit.llm.texts import read


def test_every_stage_takes_effect(spark):
    root = data_root("sf0.001")
    documents = read(spark, root, "documents")
    result = corpus_pipeline.run(spark, root)
    # Mixing may repeat a document; each copy is dealt to a shard of its own.
    kept = result.select(documents.columns).distinct().cache()
    assert 0 < kept.count() < documents.count()
    assert kept.exceptAll(documents).count() == 0
    assert find_leaks(kept, read(spark, root, "benchmark")).count() == 0
    groups = near_duplicates(kept)
    assert groups.where(F.col("component_id") != F.col("doc_id")).count() == 0
    sizes = [r["count"] for r in result.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    kept.unpersist()
