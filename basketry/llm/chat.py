"""Chat formatting by columnar byte assembly, and its inverse.

Every turn is written as ``<|im_start|>role``, a line end, the text, and
``<|im_end|>`` with a line end. Control strings inside texts get a backslash after their first
character; one that already has backslashes there gets one more, so removing
one restores every text exactly, and texts without control strings stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import text_buffer

START, END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates; none may appear in a formatted text but as the template's own marks.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ESCAPE = "|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROL)
_UNESCAPE = _ESCAPE.replace("\\\\*", "\\\\+")
_FIELDS = "n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>"


def escape(texts: pa.Array) -> pa.Array:
    """Break every control string with one more backslash after its first character."""
    hit = pc.match_substring_regex(texts, _ESCAPE)
    if not pc.any(hit).as_py():
        return texts
    fixed = [re.sub(_ESCAPE, lambda m: m[0][0] + "\\" + m[0][1:], t) for t in texts.filter(hit).to_pylist()]
    return pc.replace_with_mask(texts, hit, pa.array(fixed, texts.type))


def unescape(text: str) -> str:
    """Undo ``escape`` for one text."""
    return re.sub(_UNESCAPE, lambda m: m[0][0] + m[0][2:], text) if "\\" in text else text


def _whole_groups(batches, key: str) -> Iterator[pa.Table]:
    """Tables that end where a run of equal keys ends; the last run waits for the next batch."""
    held, held_key = [], None
    for batch in (b for b in batches if b.num_rows):
        keys = np.asarray(pc.fill_null(batch.column(key), np.iinfo(np.int64).min))
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or keys[0] != held_key):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held, held_key = [*held, batch.slice(cut)], keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def _assemble(table: pa.Table) -> pa.RecordBatch:
    """Format all conversations of a table into one preallocated buffer."""
    texts = escape(pc.fill_null(table["text"].combine_chunks().cast(pa.large_string()), ""))
    roles = pc.fill_null(table["role"].combine_chunks().cast(pa.large_string()), "").dictionary_encode()
    # Backslashes and line ends in a role are written out, as a line end closes the header.
    names = [r.replace("\\", "\\\\").replace("\n", "\\n") for r in roles.dictionary.to_pylist()]
    heads = pa.array([f"{START}{r}\n" for r in escape(pa.array(names, pa.large_string())).to_pylist()], pa.large_string())
    head_bytes, head_at = text_buffer(heads)
    tail_bytes = np.frombuffer(f"{END}\n".encode(), np.uint8)
    text_bytes, text_at = text_buffer(texts)
    role = np.asarray(roles.indices)
    # Three segments per turn: header, text, end mark.
    source = np.concatenate([head_bytes, text_bytes[text_at[0]:text_at[-1]], tail_bytes])
    n = len(role)
    begins, sizes = np.empty((n, 3), np.int64), np.empty((n, 3), np.int64)
    begins[:, 0], sizes[:, 0] = head_at[role], np.diff(head_at)[role]
    begins[:, 1], sizes[:, 1] = len(head_bytes) + text_at[:-1] - text_at[0], np.diff(text_at)
    begins[:, 2], sizes[:, 2] = len(source) - len(tail_bytes), len(tail_bytes)
    ends = np.cumsum(sizes.reshape(-1)).reshape(n, 3)
    out = np.empty(ends[-1, -1], np.uint8)
    step = 1 << 12  # turns scattered at a time, so that the index stays small
    for a in range(0, n, step):
        size, begin = sizes[a:a + step].reshape(-1), begins[a:a + step].reshape(-1)
        last = np.cumsum(size)
        index = np.arange(last[-1]) + np.repeat(begin - last + size, size)
        lo = ends[a, 0] - sizes[a, 0]
        out[lo:lo + last[-1]] = source[index]
    keys = np.asarray(pc.fill_null(table["conv_id"].combine_chunks(), np.iinfo(np.int64).min))
    first = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    bounds = np.concatenate([ends[first, 0] - sizes[first, 0], ends[-1:, -1]])
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(out)])
    said = np.flatnonzero(np.asarray(pc.equal(roles.dictionary, "assistant"))[role]) if n else role
    group = np.searchsorted(first, said, "right") - 1
    lists = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=len(first)))]).astype(np.int32)
    stop = ends[said, 1] - bounds[group]
    spans = [pa.ListArray.from_arrays(lists, pa.array(x)) for x in (stop - sizes[said, 1], stop)]
    return pa.RecordBatch.from_arrays(
        [table["conv_id"].combine_chunks().take(pa.array(first)), pa.array(np.diff([*first, n])),
         formatted.cast(pa.string()), *spans], names=["conv_id", *(f.split()[0] for f in _FIELDS.split(", "))])


def format_chats(turns: DataFrame) -> DataFrame:
    """One formatted string per conversation, with the byte ranges of assistant texts that bear loss.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by number, ties by role and text, and rows that
    repeat are turns of their own. Null text or role counts as empty; turns
    without a conversation id form one conversation with a null id. Returns
    ``conv_id, n_turns, formatted, loss_starts, loss_ends`` (ranges are in bytes of
    the UTF-8 text, with control strings escaped). One conversation must fit in a task.
    """
    rows = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return rows.mapInArrow(lambda batches: map(_assemble, _whole_groups(batches, "conv_id")), f"conv_id long, {_FIELDS}")


def read_chats(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations back: ``conv_id``, the turns, the text under the loss mask, and the string."""
    head = re.compile(re.escape(START) + "(.*?)\n", re.S)

    def parse(text: str) -> list[dict]:
        found = []
        for part in text.split(f"{END}\n")[:-1]:
            name = head.match(part)
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name[1]))
            found.append({"role": role, "text": unescape(part[name.end():])})
        return found

    def run(batches):
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            loss = []
            for text, a, b in zip(texts, *[batch.column(c).to_pylist() for c in ("loss_starts", "loss_ends")], strict=True):
                data = text.encode()
                loss.append("".join(unescape(data[i:j].decode()) for i, j in zip(a, b, strict=True)))
            turns = pa.array([parse(t) for t in texts],
                             pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), turns, pa.array(loss, pa.string()),
                                              batch.column("formatted")], names=["conv_id", "turns", "loss_text", "formatted"])

    return formatted.mapInArrow(
        run, "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted string")
