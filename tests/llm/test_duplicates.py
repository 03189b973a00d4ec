"""Duplicate operators against brute force over small tables."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from basketry.llm import exact, substrings
from basketry.llm.components import components
from basketry.llm.embeddings import near_duplicate_vectors
from basketry.llm.jaccard import near_duplicates, runs_needed


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_passages(docs, size):
    first = {}
    for i, text in docs:
        w = words(text)
        for k in range(len(w) - size + 1):
            key = tuple(w[k:k + size])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, text in docs:
        w = words(text)
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k:k + size])] < i:
                gone |= set(range(k, k + size))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def roots(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("size", [7, 13])
@pytest.mark.parametrize("batch_bytes", [None, 2000])
def test_passages_match_brute_force(odd_documents, monkeypatch, size, batch_bytes):
    if batch_bytes:  # many batches, so that passages are shared across them
        monkeypatch.setattr(substrings, "BATCH_BYTES", batch_bytes)
        monkeypatch.setattr(substrings, "GROUP_HASHES", 1000)
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    got = substrings.remove_repeated_passages(odd_documents, window=size, rejoin=True)
    assert got.columns == ["doc_id", "text", "lang", "score", "id", "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == without_passages(docs, size)


def test_passages_leave_other_texts_and_columns_alone(odd_documents):
    before = {r.doc_id: r for r in odd_documents.collect()}
    after = substrings.remove_repeated_passages(odd_documents).collect()
    assert len(after) == len(before)
    for r in after:
        assert (r.lang, r.score, r.id) == (before[r.doc_id].lang, 2.0, "z")
        assert r.n_removed or r.text == before[r.doc_id].text


def test_passages_of_rows_with_equal_or_null_ids(spark):
    text = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    got = substrings.remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("1", 0), ("1", 0), ("None", 20)]


def test_exact_groups_match_brute_force(odd_documents):
    docs = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    count, last = Counter(t for _, t in docs), {}
    for i, t in docs:
        last[t] = max(last.get(t, i), i)
    want = {i: (last[t], count[t], last[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in docs}
    got = exact.exact_duplicates(odd_documents).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_exact_groups_of_rows_with_equal_or_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id long, text string")
    got = exact.exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.group_size, r.kept) for r in got) == [
        ("1", 3, True), ("1", 3, True), ("None", 1, True), ("None", 3, False)]


def test_pipeline_keeps_one_row_of_each_text(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (None, "b"), (None, "c"), (None, "c"), (2, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_copies(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in left) == [("a", 1), ("b", 3), ("c", None), ("d", 2)]


def shingles(text, size=5):
    w = words(text)
    return {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


def similar_links(docs, least=0.8):
    sets = {i: shingles(t) for i, t in docs}
    ids = [i for i in sets if sets[i]]
    return [(a, b) for k, a in enumerate(ids) for b in ids[:k]
            if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])]


@pytest.mark.parametrize("bucket", [256, 4])
def test_near_duplicates_match_brute_force(odd_documents, monkeypatch, bucket):
    monkeypatch.setattr("basketry.llm.jaccard.BUCKET", bucket)  # 4: most buckets are split and compared in blocks
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    links = similar_links(docs)
    n, root = Counter(i for pair in links for i in pair), roots([i for i, _ in docs], links)
    got = near_duplicates(odd_documents).collect()
    assert {r.doc_id: (r.n_links, r.component_id) for r in got} == {i: (n[i], root[i]) for i, _ in docs}


def test_pairs_exactly_at_the_threshold_are_linked(spark):
    # 4m shingles of 5m are shared: 12 of 15, 24 of 30 and so on.
    docs = []
    for m in range(1, 41):
        text = [f"t{m}w{k}" for k in range(5 * m + 4)]
        docs += [(2 * m, " ".join(text[:4 * m + 4])), (2 * m + 1, " ".join(text))]
    assert len(similar_links(docs)) == 40
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_links, r.component_id) for r in got} == {i: (1, i // 2 * 2) for i, _ in docs}


def test_no_link_is_lost_in_a_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr("basketry.llm.jaccard.BUCKET", 16)  # the group is split to the last step
    # Any two texts share 32 of 40 shingles.
    common = " ".join(f"w{k}" for k in range(36))
    docs = [(i, " ".join([common, *(f"t{i}w{k}" for k in range(4))])) for i in range(80)]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_links, r.component_id) for r in got} == {i: (79, 0) for i, _ in docs}


def test_near_duplicates_of_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b"), (3, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_links, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [("1", 2, 1), ("1", 2, 1), ("2", 2, 1), ("3", 0, 3), ("None", 0, None)]


def test_runs_reach_the_recall():
    assert 1 - (1 - 0.8 ** 4) ** runs_needed(0.8, 0.99) >= 0.99


@pytest.mark.parametrize(("block", "cell"), [(1024, 64), (40, 1000), (10, 8)])
def test_vectors_match_brute_force(spark, monkeypatch, block, cell):
    monkeypatch.setattr("basketry.llm.embeddings.BLOCK", block)
    monkeypatch.setattr("basketry.llm.embeddings.CELL", cell)
    r = np.random.default_rng(2)
    rows = []
    for k in range(60):
        v = r.standard_normal(16)
        for _ in range(r.integers(1, 5)):
            rows.append((len(rows), (v + r.standard_normal(16) * 0.25).tolist(), int(r.integers(0, 2))))
    rows += [(1000 + k, rows[0][1], rows[0][2]) for k in range(3)]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    odd = [(2000 + k, v, 0) for k, v in enumerate(bad * 2)] + [(3000, rows[0][1], None), (3001, rows[0][1], None)]
    links = []
    for k, (i, v, label) in enumerate(rows):
        for j, w, other in rows[:k]:
            v_, w_ = np.array(v, np.float32).astype(float), np.array(w, np.float32).astype(float)
            if label == other and v_ @ w_ / np.sqrt(v_ @ v_) / np.sqrt(w_ @ w_) >= 0.93:
                links.append((i, j))
    n, root = Counter(i for pair in links for i in pair), roots([x[0] for x in rows + odd], links)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 id", "2 v")
    got = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in near_duplicate_vectors(table).collect()}
    assert len(links) > 50
    assert got == {i: (n[i], root[i], root[i] == i) for i, _, _ in rows + odd}


def test_pairs_of_vectors_at_the_threshold_are_found(spark, monkeypatch):
    monkeypatch.setattr("basketry.llm.embeddings.CELL", 8)  # 4,000 vectors in 512 cells, told apart in two steps
    r = np.random.default_rng(6)
    a, b = r.standard_normal((2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = np.where(np.arange(2000) % 2, 0.9301, 0.9299)[:, None]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(np.concatenate([a, cosine * a + np.sqrt(1 - cosine ** 2) * b]))]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    linked = {x.vec_id for x in got.where("n_links = 1").collect()}
    assert linked <= {k for k in range(4000) if k % 2}
    assert len(linked) >= 2000 * 0.998


def test_different_vectors_under_one_id_share_their_links(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [0.01, 1.0]), (4, [-1.0, 0.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, label int")
    got = sorted((x.vec_id, x.n_links, x.component_id) for x in near_duplicate_vectors(table).collect())
    assert got == [(1, 2, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 0, 4)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(51)}, **{k: 100 for k in range(100, 140)}}


def test_empty_tables(spark, no_documents):
    assert substrings.remove_repeated_passages(no_documents).count() == 0
    assert exact.exact_duplicates(no_documents).count() == 0
    assert near_duplicates(no_documents).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_exact_groups_do_not_rely_on_short_identifiers(spark, monkeypatch):
    # Every chunk gets the same identifier, so only the digests tell the texts apart.
    monkeypatch.setattr(exact.F, "xxhash64", lambda *_: exact.F.lit(1).cast("long"))
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact.exact_duplicates(docs).collect()}
    assert got == {1: (3, 2), 2: (2, 1), 3: (3, 2)}
