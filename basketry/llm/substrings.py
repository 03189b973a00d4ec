"""Removal of passages that an earlier document already holds.

A passage is any run of ``window`` words. To find the shared ones without
moving a row per word, documents are dealt into batches of neighbouring ids,
and each batch sends only sorted hashes of its own distinct windows:

1. Anchors, shorter windows at the positions of a difference cover modulo 7.
   Wherever two documents share a passage, some anchor lies at the same place
   inside it in both. The answer says, with one bit for each anchor sent,
   whether another batch has it too.
2. Whole windows around shared anchors (the extension). The answer says, with
   one bit each, whether an earlier batch has the window.

A window counts once per batch however often it occurs, so a passage that is
in a third of all documents is no heavier than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import Words, split_words

PERIOD = 7
# Every difference modulo 7 occurs between two of these positions.
COVER = (0, 1, 3)
# Text in one batch, in bytes, and hashes compared in one group, on average.
BATCH_BYTES = 4 << 20
GROUP_HASHES = 1 << 20

_MESSAGE = "part long, batch long, hashes binary"
_ANSWER = "batch long, part long, bits binary"


def _sorted_groups(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, each entry's place among them, and the first and last text that has each."""
    distinct, place = np.unique(hashes, return_inverse=True)
    first, last = np.full(len(distinct), np.iinfo(np.int64).max), np.full(len(distinct), -1)
    np.minimum.at(first, place, texts)
    np.maximum.at(last, place, texts)
    return distinct, place, first, last


def _messages(batch: int, distinct: np.ndarray, parts: int, width: int) -> dict:
    """Cut sorted hashes by value into ``parts``; ``width`` low bytes of each are sent."""
    part = ((distinct >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]
    low = distinct.view(np.uint8).reshape(-1, 8)[:, :width]
    return {"part": [int(part[a]) for a in cuts[:-1]], "batch": [batch] * (len(cuts) - 1),
            "hashes": [low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]}


def _bits(answers: pa.Table, distinct: np.ndarray, parts: int) -> np.ndarray:
    """Answers in the order of the hashes that were sent."""
    part = ((distinct >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    counts = dict(zip(*[x.tolist() for x in np.unique(part, return_counts=True)], strict=True))
    blobs = {p: b for p, b in zip(answers["part"].to_pylist(), answers["bits"].to_pylist(), strict=True) if p >= 0}
    found = [np.unpackbits(np.frombuffer(blobs[p], np.uint8), count=n) for p, n in sorted(counts.items())]
    return np.concatenate(found).astype(bool) if found else np.zeros(0, bool)


class _Batch:
    """Windows of one batch of documents, in the order of their ids."""

    def __init__(self, docs: pa.Table, id_col: str, text_col: str, window: int):
        ids = docs[id_col].combine_chunks() if docs.num_rows else pa.array([], pa.int64())
        keys = np.asarray(ids.fill_null(np.iinfo(np.int64).max)).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.docs, keys = docs.take(pa.array(order)), keys[order]
        self.words: Words = split_words(self.docs[text_col])
        self.rank = np.unique(keys, return_inverse=True)[1]
        self.text_of = self.words.text_of
        self.window = window

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors."""
        hashes, whole = self.words.windows(self.window - PERIOD + 1)
        place = np.arange(len(hashes)) - self.words.bounds[:-1][self.text_of]
        at = np.flatnonzero(whole & np.isin(place % PERIOD, COVER))
        return at, hashes[at]

    def candidates(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of whole windows that hold a shared anchor."""
        hashes, whole = self.words.windows(self.window)
        seen = np.zeros(len(hashes) + PERIOD + 1, np.int64)
        seen[shared + 1] = 1
        seen = np.cumsum(seen)
        at = np.flatnonzero(whole & (seen[PERIOD:-1] > seen[:-PERIOD - 1]))
        return at, hashes[at]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                             rejoin: bool = False) -> DataFrame:
    """Drop every word covered by a ``window``-word run that also starts in a document with a smaller id.

    Returns the input columns with the text after removal, plus ``n_words``
    (before) and ``n_removed``. Windows are judged on the texts as given, not
    on what is left. The words kept are joined by one space; a text that loses
    nothing stays as it is unless ``rejoin`` is set. Null text has no words and
    stays null unless ``rejoin`` is set. Documents with equal ids never remove
    each other's words; a null id counts as larger than all others. Input
    columns named ``n_words`` or ``n_removed`` are replaced. Window hashes have
    64 bits. One batch of documents must fit in a task.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD}")
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_batches, parts = total // BATCH_BYTES + 1, total // (10 * GROUP_HASHES) + 1
    # Bounds between batches: quantiles of the ids, so that an earlier batch has smaller ids.
    ranks = [k / n_batches for k in range(1, n_batches)]
    bounds = np.unique(np.array(docs.approxQuantile(id_col, ranks, 0.1 / n_batches) if ranks else [], np.float64))
    batch_col = "_batch"
    while batch_col in docs.columns:
        batch_col += "_"

    @F.pandas_udf("long")
    def batch_of(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(bounds, ids.fillna(np.inf).to_numpy(np.float64), "left"))

    dealt = docs.withColumn(batch_col, batch_of(F.col(id_col).cast("long")))
    open_batch = lambda table: _Batch(table, id_col, text_col, window)

    def send_anchors(key: tuple, table: pa.Table) -> pa.Table:
        distinct = np.unique(open_batch(table).anchors()[1])
        return pa.table(_messages(key[0].as_py(), distinct, parts, 6), _schema(_MESSAGE))

    def seen_elsewhere(table: pa.Table) -> pa.Table:
        return _compare(table, 6, earlier=False)

    def shared_anchors(b: _Batch, bits_of) -> np.ndarray:
        at, hashes = b.anchors()
        distinct, place, first, last = _sorted_groups(hashes, b.rank[b.text_of[at]])
        return at[(bits_of(distinct) | (first < last))[place]]

    def send_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"part": [], "batch": [], "hashes": []}, _schema(_MESSAGE))
        b, batch = open_batch(table), key[0].as_py()
        at, hashes = b.candidates(shared_anchors(b, lambda d: _bits(answers, d, parts)))
        out = _messages(batch, np.unique(hashes), parts, 8)
        # The batch also sends itself the places of these windows.
        mark = np.zeros(len(b.words.hashes), bool)
        mark[at] = True
        return pa.table({"part": [*out["part"], -1 - batch], "batch": [*out["batch"], batch],
                         "hashes": [*out["hashes"], np.packbits(mark).tobytes()]}, _schema(_MESSAGE))

    def seen_earlier(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:
            return table.select(["batch", "part", "hashes"]).rename_columns(["batch", "part", "bits"])
        return _compare(table, 8, earlier=True)

    names = [*docs.columns, "n_words", "n_removed"]

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table([pa.array([], f.type) for f in table.drop_columns([batch_col]).schema]
                            + [pa.array([], pa.int64())] * 2, names=names)
        b = open_batch(table)
        own = next(x for p, x in zip(answers["part"].to_pylist(), answers["bits"].to_pylist(), strict=True) if p < 0)
        at = np.flatnonzero(np.unpackbits(np.frombuffer(own, np.uint8), count=len(b.words.hashes)))
        hashes, texts = b.words.windows(window)[0][at], b.rank[b.text_of[at]]
        distinct, place, first, _ = _sorted_groups(hashes, texts)
        repeated = at[_bits(answers, distinct, parts)[place] | (first[place] < texts)]
        edge = np.zeros(len(b.words.hashes) + 1, np.int64)
        np.add.at(edge, repeated, 1)
        np.add.at(edge, repeated + window, -1)
        gone = np.cumsum(edge[:-1]) > 0
        return _without(b, gone, text_col, batch_col, rejoin, names)

    answers = (dealt.groupBy(batch_col).applyInArrow(send_anchors, _MESSAGE)
               .groupBy("part").applyInArrow(seen_elsewhere, _ANSWER))
    by_batch = dealt.groupBy(batch_col)
    answers = (by_batch.cogroup(answers.groupBy("batch")).applyInArrow(send_windows, _MESSAGE)
               .groupBy("part").applyInArrow(seen_earlier, _ANSWER))
    schema = spark.createDataFrame([], docs.schema).withColumns(
        {"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return by_batch.cogroup(answers.groupBy("batch")).applyInArrow(cut, schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (f.split() for f in ddl.split(", "))])


def _compare(table: pa.Table, width: int, earlier: bool) -> pa.Table:
    """For each hash sent: did another batch, or an earlier one, send it as well?"""
    table = table.sort_by("batch")
    blobs = table["hashes"].to_pylist()
    sizes = np.array([len(x) // width for x in blobs])
    wide = np.zeros((sizes.sum(), 8), np.uint8)
    wide[:, :width] = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, width)
    hashes = wide.view(np.uint64)[:, 0]
    sender = np.repeat(np.arange(len(blobs)), sizes)
    distinct, place = np.unique(hashes, return_inverse=True)
    if earlier:
        first = np.full(len(distinct), len(blobs))
        np.minimum.at(first, place, sender)
        found = first[place] < sender
    else:
        found = np.bincount(place, minlength=len(distinct))[place] > 1
    ends = np.cumsum(sizes)
    bits = [np.packbits(found[e - n:e]).tobytes() for e, n in zip(ends, sizes, strict=True)]
    return pa.table({"batch": table["batch"], "part": table["part"], "bits": pa.array(bits, pa.binary())})


def _without(b: _Batch, gone: np.ndarray, text_col: str, batch_col: str, rejoin: bool, names: list[str]) -> pa.Table:
    """The batch's rows with the marked words left out."""
    w, old = b.words, b.docs[text_col].to_pylist()
    data = w.data.tobytes()
    removed = np.concatenate([[0], np.cumsum(gone)])
    counts, lost, texts = np.diff(w.bounds), np.diff(removed[w.bounds]), []
    for k, text in enumerate(old):
        lo, hi = w.bounds[k], w.bounds[k + 1]
        if not lost[k]:
            if rejoin:
                text = b" ".join(data[w.starts[lo]:w.ends[hi - 1]].split()).decode() if hi > lo else ""
        else:
            keep = np.flatnonzero(~gone[lo:hi]) + lo
            text = b" ".join([data[s:e] for s, e in zip(w.starts[keep].tolist(), w.ends[keep].tolist(), strict=True)]).decode()
        texts.append(text)
    table = b.docs.drop_columns([batch_col])
    at = table.schema.get_field_index(text_col)
    table = table.set_column(at, text_col, pa.array(texts, table.schema.field(at).type))
    return pa.table([*table.columns, pa.array(counts, pa.int64()), pa.array(lost, pa.int64())], names=names)
