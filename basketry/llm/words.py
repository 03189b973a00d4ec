"""Words of many texts at once, and 64-bit hashes of words and of runs of words.

A word is a maximal run of characters other than the six ASCII white-space
characters. All arithmetic is on unsigned 64-bit numbers and wraps around.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from basketry.llm.batches import text_buffer

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = np.random.default_rng(8).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash factor and of its inverse."""
    up, down = np.full(n, _FACTOR, np.uint64), np.full(n, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


_UP, _DOWN = _powers(_BLOCK)


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data``, hashes, and word bounds of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text.

        Both arrays have one entry per word; entries that are not whole windows are marked False.
        """
        n = len(self.hashes)
        out, whole = np.zeros(n, np.uint64), np.zeros(n, bool)
        m = n - size + 1
        if m > 0:
            for k in range(size):
                out[:m] += self.hashes[k:k + m] * _PLACE_CODES[k]
            texts = self.text_of
            whole[:m] = texts[:m] == texts[size - 1:]
        return mix(out), whole


def split_words(texts: pa.Array) -> Words:
    """Find and hash the words of all texts; null has none."""
    data, offsets = text_buffer(texts)
    lo, hi = int(offsets[0]), int(offsets[-1])
    data, offsets = data[lo:hi], offsets - lo
    space = _SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(~space & edge[:-1])
    edge[:-1] = space
    edge[offsets] = True
    ends = np.flatnonzero(~space & edge[1:]) + 1
    return Words(data, starts, ends, _hash_ranges(data, starts, ends), np.searchsorted(starts, offsets))


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte range, block by block so that memory stays bounded."""
    out, a = np.zeros(len(starts), np.uint64), 0
    while a < len(starts):
        lo = starts[a]
        b = max(a + 1, int(np.searchsorted(ends, lo + _BLOCK - 1, "right")))
        hi = ends[b - 1]
        if hi - lo < _BLOCK:
            sums = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum(_BYTE_CODES[data[lo:hi]] * _UP[:hi - lo], out=sums[1:])
            s = starts[a:b] - lo
            out[a:b] = (sums[ends[a:b] - lo] - sums[s]) * _DOWN[s]
        else:  # one word longer than a block: hash its blocks, then chain them
            for p in range(lo, hi, _BLOCK):
                block = _BYTE_CODES[data[p:min(hi, p + _BLOCK)]]
                out[a] = out[a] * np.uint64(_FACTOR) + (block * _UP[:len(block)]).sum(dtype=np.uint64)
        a = b
    return mix(out + (ends - starts).astype(np.uint64))
