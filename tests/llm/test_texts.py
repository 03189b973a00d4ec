"""Text operators: exact round trips, the tokenizer libraries' own results, and held-out accuracy."""

import gzip
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm import bpe, chat, jobs, language, packing, quality, warc


def test_ids_equal_the_tokenizers_library_and_decode_to_the_text(odd_documents, rank_file):
    other = Tokenizer.from_file(os.path.join(os.path.dirname(rank_file), "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    got = bpe.encode_texts(odd_documents, rank_file, keep=["doc_id"]).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.ids == other.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert bytes(r.decoded).decode() == texts[r.doc_id] and r.n_tokens == len(r.ids)


def test_cutting_long_texts_does_not_change_ids(rank_file, monkeypatch):
    text = "It's  a  test, isn't   it?\n\n 12 345   é\x1c  <|endoftext|> " * 30
    whole = bpe.ByteBpe(rank_file).encode(text)
    for size in (1, 7, 100):
        monkeypatch.setattr(bpe, "PIECE_CHARS", size)
        assert np.array_equal(bpe.ByteBpe(rank_file).encode(text), whole)


@pytest.mark.parametrize("white", [" ", "\n", "\x1c", "\u3000", " \t\n", " \n\x1d"])
def test_long_white_space_has_the_ids_of_short_runs_and_decodes(rank_file, monkeypatch, white):
    encoder = bpe.ByteBpe(rank_file)
    short = [f"{a}{white * n}{b}" for n in (1, 2, 3, 9) for a in ("", "a", "!") for b in ("", "a", " 1", "'s", "é", "?")]
    want = [encoder.encode(t).tolist() for t in short]
    monkeypatch.setattr(bpe, "_WHITE", re.compile(bpe._WHITE.pattern.replace("1024", "2")))
    assert [encoder.encode(t).tolist() for t in short] == want
    monkeypatch.undo()
    for text in (white * 1_200_000, f"{white * 1_200_000}end", f"start{white * 1_200_000}", f"a{white * 1_200_000}b{white * 2000}"):
        assert encoder.decode(encoder.encode(text)).decode() == text


def test_added_tokens_are_read_as_the_tokenizers_library_reads_them(rank_file):
    other = Tokenizer.from_file(os.path.join(os.path.dirname(rank_file), "byte_bpe_50k.json"))
    encoder = bpe.ByteBpe(rank_file, added=bpe.END_OF_TEXT)
    mark = "<|endoftext|>"
    for text in ("", mark, f"a {mark} b", f"{mark}{mark}\n", f"It's  {mark}  so <|endoftext |> {mark[:-1]}", f" {mark}'s 12"):
        ids = encoder.encode(text)
        assert ids.tolist() == other.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids).decode() == text


def test_packing_of_no_and_of_repeated_rows(odd_documents, no_documents, rank_file):
    pack = lambda docs: packing.pack_sequences(docs, lambda: bpe.ByteBpe(rank_file))
    assert pack(no_documents).count() == 0
    once, twice = (pack(d).groupBy().sum("length").first()[0] for d in (odd_documents, odd_documents.union(odd_documents)))
    assert twice == 2 * once


@pytest.mark.parametrize("limits", [{}, {"max_tokens": 64, "max_segments": 3, "max_loss": 40, "prompt_col": "lang"}])
def test_packing_places_every_id_once_within_the_limits(odd_documents, rank_file, limits):
    encoder = bpe.ByteBpe(rank_file)
    want = {r.doc_id: [*(encoder.encode(r.lang) if limits and r.lang else []), *encoder.encode(r.text or ""), 0]
            for r in odd_documents.collect()}
    free = {r.doc_id: len(encoder.encode(r.lang)) if limits and r.lang else 0 for r in odd_documents.collect()}
    pieces = packing.pack_sequences(odd_documents, lambda: bpe.ByteBpe(rank_file), **limits).collect()
    examples, sequences = {}, {}
    for p in pieces:
        examples.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    assert examples.keys() == want.keys()
    for i, own in examples.items():
        own.sort(key=lambda p: p.start)
        assert [p.start for p in own] == list(np.cumsum([0, *[p.length for p in own[:-1]]]))
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want[i]
        assert {p.doc_tokens for p in own} == {len(want[i])}
    most = {"max_tokens": 1024, "max_segments": 256, **limits}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0, *[p.length for p in own[:-1]]]))
        assert sum(p.length for p in own) <= most["max_tokens"] and len(own) <= most["max_segments"]
        loss = sum(p.length - min(p.length, max(0, free[p.doc_id] - p.start)) for p in own)
        assert loss <= limits.get("max_loss", 1024)
    if not limits:  # one sequence per task may stay short
        assert sum(sum(p.length for p in own) < 1024 for own in sequences.values()) <= odd_documents.rdd.getNumPartitions()


@given(st.lists(st.sampled_from([*chat.CONTROL, "\\", "<", "[", "\n", "|", "x", "é"]), max_size=12).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = chat.escape(pa.array([text]))[0].as_py()
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in chat.CONTROL)


def test_chats_come_back_as_they_were(spark):
    # Made-up turns with template marks, nulls, ties, a repeated row and a role that holds a line end.
    rows = [(1, 0, "system", "s"), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nno"), (1, 2, "assistant", "é </s>"),
            (1, 2, "assistant", "é </s>"), (2, 0, None, None), (2, 1, "a\\n\nb", "x"), (None, 0, "assistant", "y" * 100_000),
            (3, None, "assistant", None)] + [(9, k, "assistant" if k % 2 else "user", f"t{k}") for k in range(25_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 formatted")
    got = {r.conv_id: r for r in chat.read_chats(chat.format_chats(turns)).collect()}
    assert len(got) == 5
    for conv, r in got.items():
        own = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == conv))
        assert [(t.role, t.text) for t in r.turns] == [x[1:] for x in own]
        assert r.loss_text == "".join(text for _, role, text in own if role == "assistant")
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_archives_read_back(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", "", None, "é\r\n\r\n" * 50_000, "b", "<p>a</p>"]
    rows = [(k, f"http://x.example/\n{k}" if k % 2 else None, h) for k, h in enumerate(html)] + [(5, None, "b"), (None, None, "b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 response", "2 digest").repartition(3)
    folder = f"file://{tmp_path}/warc"
    files = spark.createDataFrame(warc.write_warc(pages, folder).collect())
    records = warc.read_warc(files, folder)
    got = sorted((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes) for r in warc.resolve_revisits(records).collect())
    size = len(html[4].encode())
    assert got == [("0", "revisit", 6, 8), ("1", "revisit", 6, 8), ("2", "revisit", 3, 0), ("3", "response", None, 0),
                   ("4", "response", None, size), ("5", "response", None, 1), ("5", "response", None, 1),
                   ("6", "response", None, 8), ("None", "response", None, 1)]
    assert warc.write_warc(pages.limit(0), folder).count() == 0


def test_damaged_archives_are_refused():
    good = warc.record(1, "u", b"payload", None)
    assert warc.parse(gzip.decompress(good))[0] == 1
    with pytest.raises(warc.WarcError, match="digest"):
        warc.parse(gzip.decompress(good).replace(b"payload\r", b"paXload\r"))
    with pytest.raises(warc.WarcError, match="framed"):
        warc.parse(gzip.decompress(good) + b"x")
    with pytest.raises(warc.WarcError, match="inside a record"):
        list(warc.members(pa.BufferReader(good[:-9])))
    assert len(list(warc.members(pa.BufferReader(good * 3)))) == 3
    with pytest.raises(zlib.error):
        list(warc.members(pa.BufferReader(b"not gzip" + good)))


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = jobs.score_documents(spark, folder).where("held_out")
    rows = scored.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.15
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("size", [256, 257, 500, 501, 3000])
def test_quality_filters_read_every_chunk(size):
    starts, _ = quality._pieces(np.zeros(size, np.uint8), np.array([0, size]))
    chunks = np.unique(starts[:, None] + np.arange(0, quality.PIECE - quality.CHUNK + 1, quality.STEP))
    assert (chunks[0], chunks[-1]) == (0, size - quality.CHUNK)
    assert np.diff(chunks).max() <= quality.STEP


def test_quality_scores_odd_texts(odd_documents, no_documents):
    net = quality.QualityNet.new()
    got = quality.score_quality(odd_documents, net)
    assert got.columns == ["doc_id", "text", "lang", "n_words", "id", "score"]
    assert got.where("score between 0 and 1").count() == odd_documents.count()
    assert quality.score_quality(no_documents, net).count() == 0


def test_language_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.identify_languages(spark, folder).where("held_out")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang", "text")
    rows = [r for r in found.join(docs, "doc_id").collect() if r.lang]
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95


def test_language_of_odd_texts(odd_documents):
    sample = pa.table({"label": ["en", "fr"], "text": ["the cat and the dog", "le chat et le chien"]})
    profiles = language.Profiles.fit(sample)
    assert profiles.predict("the dog")[0] == "en" and profiles.predict("le chien")[0] == "fr"
    got = language.identify_language(odd_documents, profiles).collect()
    for r in got:
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.score <= 1
    assert language.Profiles.fit(sample.slice(0, 0)).predict("the") == ("und", 0.0)
