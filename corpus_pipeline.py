"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and reread as the next stage's documents. All stages but the
last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import bpe, exact, jaccard, jobs, packing, quality, substrings
from basketry.sources.tables import read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    net = jobs.quality_net(read_table(spark, base_dir, "labels"), docs)
    scored = quality.score_quality(docs, net)
    return scored.where(F.col("score") >= jobs.QUALITY_THRESHOLD).select(*docs.columns)


def _keep_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Documents whose id is in ``kept``; those without an id stay."""
    return docs.join(kept.distinct(), "doc_id", "left_semi").unionByName(docs.where("doc_id is null")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the last of all documents with identical text, and only one row of it."""
    named = lambda digest: F.concat_ws(" ", F.col("doc_id").cast("string"), digest).alias("_row")
    kept = exact.exact_duplicates(docs).where("kept").select(named("text_sha256")).distinct()
    rows = docs.select("*", named(F.sha2(F.coalesce("text", F.lit("")), 256))).dropDuplicates(["_row"])
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return _keep_ids(docs, jaccard.near_duplicates(docs).where("doc_id = component_id").select("doc_id"))


def cut_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; the length column follows."""
    left = substrings.remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    ranks = jobs.rank_file()
    return packing.pack_sequences(docs, lambda: bpe.ByteBpe(ranks, added=bpe.END_OF_TEXT))


STAGES = [
    ("quality", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
