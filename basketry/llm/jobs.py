"""One job per operator over the standard tables: each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import bpe, embeddings, exact, jaccard, language, packing, quality, substrings, urls, warc
from basketry.llm.samples import id_remainder, labelled_sample
from basketry.sources.tables import new_run_dir, read_table, written

# Labelled texts of each class that the classifiers learn from.
QUALITY_SAMPLE, LANGUAGE_SAMPLE = 1500, 400
# A document scored below this is rejected.
QUALITY_THRESHOLD = 0.3
# Pages that are wanted or not, whatever else their URLs say.
URL_RULES = [urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "example.org", "/en/1"),
             urls.Rule("allow", "com", "/fr/"), urls.Rule("block", "com", "/de/")]


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_net(labels: DataFrame, docs: DataFrame, per_label: int = QUALITY_SAMPLE) -> quality.QualityNet:
    """Train on labelled documents outside the held-out fifth."""
    labels = labels.where(id_remainder("doc_id", 5) != 0).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    sample = labelled_sample(labels, docs.select(F.col("doc_id").alias("id"), "text"), per_label)
    return quality.QualityNet.fit(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(float))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, to decide which ones to train on."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    net = quality_net(read_table(spark, base_dir, "labels"), docs)
    scored = quality.score_quality(docs, net, keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def cut_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    left = substrings.remove_repeated_passages(docs, rejoin=True)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    ranks = rank_file()
    packed = packing.pack_sequences(docs, lambda: bpe.ByteBpe(ranks, added=bpe.END_OF_TEXT))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of the turns and of the text that bears loss."""
    from basketry.llm import chat

    read = chat.read_chats(chat.format_chats(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def link_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return embeddings.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def group_equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with identical text, and the one of each that stays."""
    return exact.exact_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name one."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "lang"])
    known = docs.where(id_remainder("doc_id", 4) != 2).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    sample = labelled_sample(known, docs.select(F.col("doc_id").alias("id"), "text"), LANGUAGE_SAMPLE)
    found = language.identify_language(docs, language.Profiles.fit(sample), keep=["doc_id"])
    return found.select("doc_id", F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                        "lang_pred", "score")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC files in the shared folder, read these back and list their records."""
    folder = new_run_dir(spark, "warc")
    if "://" not in folder:
        folder = folder.replace("file:", "file://", 1) if folder.startswith("file:") else f"file://{os.path.abspath(folder)}"
    files = written(warc.write_warc(read_table(spark, base_dir, "pages", ["page_id", "url", "html"]), folder), "archives")
    # One task per archive: the list of files is small, but reading them is not.
    records = warc.resolve_revisits(warc.read_warc(files.repartition(max(1, files.count())), folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def link_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.8 on five-word shingles."""
    return jaccard.near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return bpe.encode_texts(docs, rank_file(), keep=["doc_id"], digests_only=True)


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to crawl or keep each page, judged by its URL alone."""
    judged = urls.judge_urls(read_table(spark, base_dir, "pages", ["page_id", "url"]), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
