"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and
returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import read_table
from cartwright.llm.decontamination import benchmark_matches
from cartwright.llm.embeddings import embedding_groups
from cartwright.llm.language import languages_table
from cartwright.llm.licenses import license_table
from cartwright.llm.mixing import mixed_table
from cartwright.llm.passages import remove_repeats
from cartwright.llm.quality import quality_scores
from cartwright.llm.sharding import shard_table
from cartwright.llm.simhash import simhash_groups
from cartwright.llm.warc import archived_pages
from cartwright.session import new_work_dir


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Training order of all documents, their sources mixed by weight."""
    return mixed_table(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "fingerprint", "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return languages_table(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return license_table(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of near-equal bytes."""
    return shard_table(read_table(spark, folder, "documents"), 16)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return benchmark_matches(read_table(spark, folder, "documents"),
                             read_table(spark, folder, "benchmark"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding vector."""
    return embedding_groups(read_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 50-byte strings that
    documents with a smaller id hold too."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives of all pages hold, read back after writing them to
    a new folder of the shared work folder."""
    return archived_pages(read_table(spark, folder, "pages"), new_work_dir(spark, "archives"))
