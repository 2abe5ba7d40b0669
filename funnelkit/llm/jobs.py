"""The operators applied to the tables of one folder: documents, labels, benchmark and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.clustering import cluster
from funnelkit.llm.contamination import find_leaks
from funnelkit.llm.languages import fit_languages, identify_languages
from funnelkit.llm.licenses import license_scan
from funnelkit.llm.mixing import mix
from funnelkit.llm.near_duplicates import Similarity, near_duplicates
from funnelkit.llm.nearest import top_k
from funnelkit.llm.packing import pack_documents, tokenizer_file
from funnelkit.llm.quality import fit_quality, score_quality
from funnelkit.llm.repeats import remove_repeats
from funnelkit.llm.secrets import scan_secrets
from funnelkit.llm.sharding import shard
from funnelkit.llm.texts import held_out, read
from funnelkit.llm.whitening import whiten


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every 50th vector with all others."""
    return top_k(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """License statements in every document."""
    return license_scan(read(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of the sources."""
    mixed = mix(read(spark, root, "documents"), F.array("source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out quarter."""
    docs = read(spark, root, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_languages(rows, model).drop("text")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of passwords, keys and random-looking strings in every document."""
    return scan_secrets(read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a network that has not seen the held-out quarter's labels."""
    docs = read(spark, root, "documents")
    net = fit_quality(docs, read(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return score_quality(rows, net).drop("text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, also with its sentences reordered."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of equally many documents: where each goes, its text's UTF-8 length plus 1, and its checksum."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")
    docs = read(spark, root, "documents").select("doc_id", "text", size, F.crc32("text").alias("text_crc32"))
    return shard(docs, 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                 F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or through others."""
    found = near_duplicates(read(spark, root, "documents"), Similarity(words=4, percent=85))
    return found.select("doc_id", "n_shingles", "component_id")


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier in the corpus."""
    found = remove_repeats(read(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    found = found.withColumn("n_removed", removed)
    return found.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 4096 tokens."""
    return pack_documents(read(spark, root, "documents"), tokenizer_file(), keep_ids=False)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's coordinates along the four main components of all distinct vectors."""
    return whiten(read(spark, root, "embeddings"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 16 centroids to every vector after three rounds."""
    return cluster(read(spark, root, "embeddings"))
