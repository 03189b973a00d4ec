"""Packing of token sequences by vector bin packing.

Each example has a size in three dimensions: tokens, segments and tokens that
bear loss. A sequence is filled by placing, again and again, the waiting
example that fits and has the largest dot product with the room left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import slices
from basketry.llm.bpe import ByteBpe

# Examples from which the next one is chosen.
WAITING = 1024
PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    """Part of one example: its ids from ``start`` on, of which the first ``free`` bear no loss."""

    example: int
    start: int
    ids: np.ndarray
    free: int
    total: int

    def split(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.example, self.start, self.ids[:n], min(self.free, n), self.total),
                Piece(self.example, self.start + n, self.ids[n:], max(self.free - n, 0), self.total))


@dataclass
class Packer:
    """Fills sequences under the three limits from a bounded set of waiting examples."""

    max_tokens: int
    max_segments: int
    max_loss: int
    waiting: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take in an example; yields the sequences that are full by then."""
        while len(piece.ids) >= (most := self._head(piece, self.max_tokens, self.max_loss)):
            head, piece = piece.split(most)
            yield [head]
        if len(piece.ids):
            self.waiting.append(piece)
        if len(self.waiting) >= WAITING:
            yield from self.flush(WAITING // 2)

    def flush(self, leave: int = 0) -> Iterator[list[Piece]]:
        """Pack until at most ``leave`` examples wait."""
        limits = np.array([self.max_tokens, self.max_segments, self.max_loss], float)
        sizes = np.array([[len(p.ids), 1, len(p.ids) - p.free] for p in self.waiting]).reshape(-1, 3) / limits
        open_ = np.ones(len(self.waiting), bool)
        while open_.sum() > leave:
            room, sequence = np.ones(3), []
            while True:
                score = np.where(open_ & (sizes <= room + 1e-9).all(axis=1), sizes @ room, -1.0)
                best = int(score.argmax())
                if score[best] < 0:
                    break
                sequence.append(self.waiting[best])
                room -= sizes[best]
                open_[best] = False
            # Nothing fits whole: cut the longest example to fill what is left.
            tokens, segments, loss = np.rint(room * limits).astype(int)
            if tokens and segments and open_.any():
                longest = int(np.where(open_, sizes[:, 0], -1).argmax())
                n = self._head(self.waiting[longest], tokens, loss)
                if 0 < n < len(self.waiting[longest].ids):
                    head, rest = self.waiting[longest].split(n)
                    sequence.append(head)
                    self.waiting[longest] = rest
                    sizes[longest] = np.array([len(rest.ids), 1, len(rest.ids) - rest.free]) / limits
            yield sequence
        self.waiting = [p for p, o in zip(self.waiting, open_, strict=True) if o]

    @staticmethod
    def _head(piece: Piece, tokens: int, loss: int) -> int:
        """Length of the longest head within both limits."""
        return min(tokens, piece.free + loss)


def pack_sequences(docs: DataFrame, encoder: Callable[[], ByteBpe], id_col: str = "doc_id", text_col: str = "text",
                   prompt_col: str | None = None, end_id: int = 0, max_tokens: int = 1024, max_segments: int = 256,
                   max_loss: int | None = None) -> DataFrame:
    """Tokenize every example and place all its ids into sequences of at most ``max_tokens``.

    An example is the ids of its prompt (if any; these bear no loss), of its
    text, and ``end_id``. Examples are cut where that fills a sequence. Returns
    one row per piece: the id column, ``start`` (ids of the example before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (of the
    whole example), ``sequence_id`` and ``offset`` in that sequence.

    Null texts count as empty, so every row has at least its end id; null ids
    and rows that repeat are packed like others. Each input partition is packed
    by itself in one pass, so nothing is shuffled, and leaves at most one
    sequence that the limits would have let grow.
    """
    if min(max_tokens, max_segments, max_loss or max_tokens) < 1:
        raise ValueError("limits must be positive")
    columns = [F.col(id_col).cast("long").alias("example"), F.col(text_col).alias("text")]
    columns.append((F.col(prompt_col) if prompt_col else F.lit(None).cast("string")).alias("prompt"))

    def run(batches):
        bpe, packer = encoder(), Packer(max_tokens, max_segments, max_loss or max_tokens)
        made, rows = TaskContext.get().partitionId() << 33, []

        def put(sequences) -> None:
            nonlocal made
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    rows.append((p.example, p.start, len(p.ids), p.ids.tobytes(), p.total, made, offset))
                    offset += len(p.ids)
                made += 1

        for batch in batches:
            for part in slices(batch, "text"):
                for example, text, prompt in zip(*[part.column(c) for c in ("example", "text", "prompt")], strict=True):
                    free = bpe.encode(prompt.as_py()) if prompt.is_valid else np.zeros(0, "<u4")
                    ids = np.concatenate([free, bpe.encode(text.as_py() or ""), np.array([end_id], "<u4")]).astype("<u4")
                    put(packer.add(Piece(example.as_py(), 0, ids, len(free), len(ids))))
                yield _rows(rows)
                rows = []
        put(packer.flush())
        yield _rows(rows)

    out = docs.select(*columns).mapInArrow(run, f"example long, {PIECE}")
    return out.withColumnRenamed("example", id_col)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["example", *(f.split()[0] for f in PIECE.split(", "))]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
