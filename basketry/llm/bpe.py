"""Byte-level BPE with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from basketry.llm.batches import add_columns

# Public split pattern of the 50k byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts longer than this many characters are cut before they are encoded.
PIECE_CHARS = 1 << 16
# No match of the pattern runs from a visible character into a following space, so both sides encode alone.
_SAFE_CUT = re.compile(r"\S(?= )")
# Long runs of white space as the pattern sees it, which leaves out U+001C to U+001F. The library cannot match
# a run of a million, but the match is known: all of it at the end of a text, else all but the last character.
_WHITE = re.compile(r"[^\S\x1c-\x1f]{1024,}")
# Token that the vocabulary's own files add to the ranks; its string in a text stands for it.
END_OF_TEXT = {"<|endoftext|>": 50256}


class ByteBpe:
    """Encoder and decoder for one rank file: lines of a base64 token and its rank.

    ``added`` maps strings to ids beyond the ranks. Without it, strings of special tokens are ordinary text.
    """

    def __init__(self, rank_file: str, pattern: str = PATTERN, added: dict[str, int] | None = None):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=added or {})
        self._added = added or {}
        self._marks = re.compile(f"({'|'.join(map(re.escape, self._added))})") if added else None

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text of any length."""
        ids: list[int] = []
        for part in self._marks.split(text) if self._marks else [text]:
            if part in self._added:
                ids.append(self._added[part])
                continue
            start = 0
            for run in _WHITE.finditer(part):
                stop = run.end() - (run.end() < len(part))
                ids += self._plain(part[start:run.start()])
                ids += self._encoding._encode_single_piece(part[run.start():stop])
                start = stop
            ids += self._plain(part[start:] if start else part)
        return np.array(ids, "<u4")

    def _plain(self, text: str) -> list[int]:
        """Ids of a text without long runs of white space."""
        ids, start = [], 0
        while len(text) - start > PIECE_CHARS and (cut := _SAFE_CUT.search(text, start + PIECE_CHARS)):
            ids += self._encoding.encode_ordinary(text[start:cut.end()])
            start = cut.end()
        return ids + self._encoding.encode_ordinary(text[start:] if start else text)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for, which need not be valid UTF-8 for a part of a text."""
        return self._encoding.decode_bytes(ids.tolist())


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", keep: list[str] | None = None,
                 digests_only: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again, and return both.

    Adds ``n_tokens``, and then ``ids array<long>`` and ``decoded binary``, or with
    ``digests_only`` their SHA-256 digests ``ids_sha256`` (ids as little-endian
    unsigned 32-bit numbers) and ``decoded_sha256``. Null text counts as empty.
    ``keep`` names the input columns to return (default: all); those with a new
    column's name are replaced. ``rank_file`` must be readable on every executor.
    """
    def prepare():
        bpe = ByteBpe(rank_file)

        def work(part) -> list:
            counts, ids_out, decoded_out = [], [], []
            for text in part.column(text_col):
                ids = bpe.encode(text.as_py() or "")
                decoded = bpe.decode(ids)
                counts.append(len(ids))
                ids_out.append(hashlib.sha256(ids.tobytes()).hexdigest() if digests_only else ids.astype(np.int64))
                decoded_out.append(hashlib.sha256(decoded).hexdigest() if digests_only else decoded)
            return [counts, ids_out, decoded_out]

        return work

    fields = "ids_sha256 string, decoded_sha256 string" if digests_only else "ids array<long>, decoded binary"
    return add_columns(docs, text_col, f"n_tokens long, {fields}", prepare, keep)
