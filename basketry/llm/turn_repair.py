"""Repair of damaged conversations at the least cost, in one pass over their turns.

Rows are partitioned by conversation and sorted by turn, so a task meets each
conversation as one run of rows, however many Arrow batches it spans. What is
carried from row to row is small: for each point of the pattern of roles that
has been reached, the cheapest way there. Which way was taken is kept in four
bytes a row, and walked back at the end of the conversation. These bytes and
the rows of a very long conversation go to an unnamed file that only the task
itself reads; a task that starts anew makes its own.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Costs of the edits, by initial: Keep, Rerole, Delete, Insert; and of a cut-off text that stays.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
CUT_OFF = 3
WHITE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
# Points of the pattern of roles `(s?(ua)+)?`: at its start, after s, after u, after a; and where a role leads.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# Inserted turns that complete the pattern from each point.
_MISSING = (0, 2, 1, 0)
_INITIALS = "sua"
_FAULTS = ("sound", "truncated", "blank", "duplicate")
_LETTERS = "DKR"
# Bytes of a conversation that are held in memory.
HELD = 32 << 20


def _inserted(point: int) -> tuple[int, str]:
    """Where an inserted turn leads, and its role's initial."""
    initial = "a" if point == 2 else "u"
    return _NEXT[point][initial], initial


@cache
def _advance(front: tuple, kind: int) -> tuple[tuple, int, bytes]:
    """Take in one row.

    ``front`` has for each point None or the cost above the cheapest and the
    place of its edits in ASCII order. Edits up to a row end in that row's own,
    so none is the beginning of another, and their order stays as it is
    whatever follows. Returns the new front, what the cheapest one has grown
    by, and one byte per point: the point before, turns inserted, and the edit.
    """
    initial, fault = [*_INITIALS, None][kind // 4], _FAULTS[kind % 4]
    best: dict[int, tuple] = {}
    for start, reached in enumerate(front):
        if reached is None:
            continue
        cost, rank = reached
        point = start
        for inserts in range(3):
            ways = [("D", point)]
            if fault in ("sound", "truncated"):
                ways += [("K", _NEXT[point][initial])] if initial in _NEXT[point] else []
                ways += [("R", _inserted(point)[0])]
            for letter, end in ways:
                total = cost + inserts * COSTS["I"] + COSTS[letter] + (CUT_OFF if letter != "D" and fault == "truncated" else 0)
                found = (total, rank, "I" * inserts + letter, start | inserts << 2 | _LETTERS.index(letter) << 4)
                best[end] = min(best.get(end, found), found)
            point = _inserted(point)[0]
    least = min(f[0] for f in best.values())
    order = sorted(best, key=lambda p: best[p][1:3])
    new = tuple((best[p][0] - least, order.index(p)) if p in best else None for p in range(4))
    return new, least, bytes(best[p][3] if p in best else 0 for p in range(4))


class _Conversation:
    """One conversation while its rows come in."""

    def __init__(self, conv_id: int | None, held: int):
        self.conv_id, self.held, self.rows, self.cost = conv_id, held, 0, 0
        self.front: tuple = ((0, 0), None, None, None)
        self.faults, self.illegal, self.before = [0] * 4, 0, None
        self.first = self.last = None
        self.distinct = 0
        self.ways = tempfile.SpooledTemporaryFile(held)
        self.parts: list[pa.RecordBatch] = []
        self.size, self.file, self.writer = 0, None, None

    def take(self, part: pa.RecordBatch) -> None:
        turns = part.column("turn").drop_null().to_numpy(zero_copy_only=False)
        if len(turns):
            self.first = int(turns[0]) if self.first is None else self.first
            self.distinct += int((turns[1:] != turns[:-1]).sum()) + int(self.last != turns[0])
            self.last = int(turns[-1])
        front, ways = self.front, bytearray()
        for kind in part.column("kind").to_pylist():
            front, more, way = _advance(front, kind)
            self.cost += more
            self.faults[kind % 4] += 1
            if self.before is not None and (self.before, kind // 4) not in ((0, 1), (1, 2), (2, 1)):
                self.illegal += 1
            self.before = kind // 4
            ways += way
        self.front, self.rows = front, self.rows + part.num_rows
        self.ways.write(ways)
        self.parts.append(part.select(["role", "text"]))
        self.size += self.parts[-1].nbytes
        if self.size > self.held:
            if self.writer is None:
                self.file = tempfile.TemporaryFile()
                self.writer = pa.ipc.new_stream(self.file, self.parts[0].schema)
            for rows in self.parts:
                self.writer.write_batch(rows)
            self.parts, self.size = [], 0

    def edits(self) -> tuple[int, str]:
        """The least cost and the initials of its edits, the ASCII-least of several."""
        total, _, point = min((f[0] + COSTS["I"] * _MISSING[p], f[1], p) for p, f in enumerate(self.front) if f)
        found, step = ["I" * _MISSING[point]], 1 << 16
        for stop in range(self.rows, 0, -step):
            start = max(0, stop - step)
            self.ways.seek(4 * start)
            ways, out = self.ways.read(4 * (stop - start)), []
            for row in range(stop - start - 1, -1, -1):
                way = ways[4 * row + point]
                out.append(_LETTERS[way >> 4] + "I" * (way >> 2 & 3))
                point = way & 3
            found.append("".join(out))
        return self.cost + total, "".join(found)[::-1]

    def _held(self) -> Iterator[pa.RecordBatch]:
        if self.writer is not None:
            self.writer.close()
            self.file.seek(0)
            yield from pa.ipc.open_stream(self.file)
        yield from self.parts

    def repaired(self, audit: str) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of every turn that the edits leave or insert."""
        rows = (row for part in self._held() for row in zip(*[c.to_pylist() for c in part.columns], strict=True))
        point = 0
        for letter in audit:
            role, text = ("", "") if letter == "I" else next(rows)
            if letter == "D":
                continue
            initial = role[:1]
            if letter != "K":
                initial = _inserted(point)[1]
                role = ROLES[initial]
            point = _NEXT[point][initial]
            yield letter, role, text


def _conversations(batches, held: int) -> Iterator[_Conversation]:
    """The conversations of a task's sorted rows, each when its last row has been taken in."""
    now = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        keys, known = np.asarray(ids.fill_null(0)), np.asarray(ids.is_valid())
        cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (known[1:] != known[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            conv_id = int(keys[a]) if known[a] else None
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    yield now
                now = _Conversation(conv_id, held)
            part = batch.slice(a, b - a)
            part = part.filter(part.column("kind").is_valid())
            if part.num_rows:
                now.take(part)
    if now is not None:
        yield now


def _sorted_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns with the kind of each (its role's initial and first fault), and one row without a kind per listed conversation."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    said = F.rtrim("text", F.lit(WHITE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(said == "", 2).when(F.col("_seen"), 3).when(~F.substring(said, -1, 1).isin(".", "!", "?"), 1).otherwise(0)
    initial = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1) \
        .when(F.col("role").startswith("a"), 2).otherwise(3)
    rows = rows.withColumn("_seen", seen).withColumn("kind", (initial * 4 + fault).cast("int")).drop("_seen")
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, fields, strict=True)],
                                      names=[n for n, _ in fields])


def repaired_turns(turns: DataFrame, held: int = HELD) -> DataFrame:
    """The turns of every conversation after its cheapest repair.

    A repaired conversation has no blank text, repeats no turn, and its roles
    follow ``(s?(ua)+)?`` by their initials. Returns ``conv_id, position`` (from 0),
    ``edit`` (K kept, R given another role, I inserted without text), ``role`` and
    ``text``. See ``repair_report`` for the rules. ``held`` bytes of a conversation
    stay in memory.
    """
    fields = [("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]

    def run(batches):
        rows, size = [], 0
        for conversation in _conversations(batches, held):
            for position, (edit, role, text) in enumerate(conversation.repaired(conversation.edits()[1])):
                rows.append((conversation.conv_id, position, edit, role, text))
                size += len(text)
                if len(rows) >= 10_000 or size > 4 << 20:
                    yield _batch(rows, fields)
                    rows, size = [], 0
        yield _batch(rows, fields)

    return _sorted_rows(turns, None).mapInArrow(run, "conv_id long, position long, edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, held: int = HELD) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Rows
    are taken by turn, null first, ties by role and text. A null role or text is
    empty, and rows without an id form one conversation with a null id.
    ``conversations`` may list ids (column ``conv_id``) that must be reported even without a row.

    The first fault of each row counts: ``blank`` (white space only),
    ``duplicate`` (role and text of an earlier row) or ``truncated`` (does not end
    in ``.``, ``!`` or ``?``). ``gaps`` are missing turn numbers between the first and the last,
    ``illegal`` neighbours whose roles cannot follow each other. ``cost`` and
    ``audit`` (initials of the edits, the ASCII-least of equally cheap ones) are
    those of the repair by ``COSTS``: blank and repeated rows must go, a truncated
    one that stays costs more. ``repaired_sha256`` is the digest of the
    repaired turns as lines ``role:text``.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    fields = [("conv_id", pa.int64()), *[(n, pa.int64()) for n in names], ("audit", pa.string()), ("repaired_sha256", pa.string())]

    def run(batches):
        rows = []
        for c in _conversations(batches, held):
            cost, audit = c.edits()
            digest, lead = hashlib.sha256(), ""
            for _, role, text in c.repaired(audit):
                digest.update(f"{lead}{role}:{text}".encode())
                lead = "\n"
            gaps = c.last - c.first + 1 - c.distinct if c.distinct else 0
            rows.append((c.conv_id, gaps, c.faults[2], c.faults[3], c.faults[1], c.illegal, cost, audit, digest.hexdigest()))
            if len(rows) >= 1000:
                yield _batch(rows, fields)
                rows = []
        yield _batch(rows, fields)

    schema = f"conv_id long, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string"
    return _sorted_rows(turns, conversations).mapInArrow(run, schema)
