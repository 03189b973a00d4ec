"""Stages of the corpus pipeline on small collections. All texts are made up for the tests."""

import numpy as np

import corpus_pipeline
from basketry.llm import bpe

SCHEMA = "doc_id long, text string, n_chars long, extra string"


def _words(seed, n):
    r = np.random.default_rng(seed)
    return [f"w{x}" for x in r.integers(0, 10_000, n)]


def test_later_stages_keep_clean_documents_and_lose_copies_and_passages(spark, rank_file):
    base, passage = _words(1, 100), _words(2, 60)
    near = [*base[:50], "changed", *base[51:]]
    texts = {5: base, 3: near, 8: _words(3, 40) + passage, 9: passage + _words(4, 40), 10: _words(5, 30), 11: []}
    docs = spark.createDataFrame([(i, " ".join(w), len(" ".join(w)), "x") for i, w in texts.items()] + [(12, None, None, None)], SCHEMA)
    near_left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert near_left.columns == docs.columns
    assert {r.doc_id for r in near_left.collect()} == {3, 8, 9, 10, 11, 12}
    cut = corpus_pipeline.cut_passages(spark, near_left, "")
    assert cut.columns == docs.columns
    left = {r.doc_id: r for r in cut.collect()}
    assert left[8].text == " ".join(texts[8]) and left[10].text == " ".join(texts[10])
    assert left[9].text.split() == texts[9][60:] and left[9].n_chars == len(left[9].text)
    pieces = corpus_pipeline.pack(spark, cut, "").collect()
    encoder = bpe.ByteBpe(rank_file)
    for i, row in left.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*encoder.encode(row.text or ""), 0]


def test_quality_stage_keeps_nearly_all_good_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, small_dir)
    assert kept.columns == docs.columns
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    known = labels.join(kept.select("doc_id", "text"), "doc_id", "left").select("quality", "text").collect()
    share = lambda q: np.mean([r.text is not None for r in known if r.quality == q])
    assert share(1) > 0.95 and share(0) < 0.5
