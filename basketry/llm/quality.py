"""Quality classifier: a small convolutional network over bytes, in numpy.

A text is cut into pieces of 256 bytes that overlap, so that no chunk is lost
between two of them. In each piece,
learned filters read overlapping chunks of 16 bytes, a step of 4 apart, and each keeps
its strongest answer. A hidden layer looks at these answers together (few
strong ones mean repeated text, unusual ones mean symbols or capitals). Its
strongest answers over all pieces are combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.batches import add_columns, text_buffer

PIECE, STEP, CHUNK = 256, 4, 16
CODE, FILTERS, HIDDEN = 8, 32, 16
# Pieces of one text in a training step, and pieces scored at once.
TRAIN_PIECES, SCORE_PIECES = 24, 512
# Each byte value is a fixed random vector; the filters over them are learned.
_CODES = np.random.default_rng(3).standard_normal((256, CODE)).astype(np.float32)
_CODES[0] = 0


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every piece and the text it belongs to; the last piece of a text ends where the text ends."""
    sizes = np.diff(bounds)
    # The next piece starts with the chunk after the last one of this piece.
    stride = PIECE - CHUNK + STEP
    counts = np.maximum(1, -(-(sizes - CHUNK + STEP) // stride))
    text = np.repeat(np.arange(len(sizes)), counts)
    k = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return bounds[text] + np.minimum(k * stride, np.maximum(sizes[text] - PIECE, 0)), text


def _read(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Bytes of the pieces; those past the end of a short text are zero."""
    at = starts[:, None] + np.arange(PIECE)
    inside = at < bounds[text + 1][:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0) if len(data) else np.zeros(at.shape, np.uint8)


@dataclass
class QualityNet:
    """Weights of the network."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def new(cls, seed: int = 0) -> QualityNet:
        r = np.random.default_rng(seed)
        draw = lambda n, *shape: (r.standard_normal(shape) / np.sqrt(n)).astype(np.float32)
        width = CHUNK * CODE
        return cls(draw(width, width, FILTERS), np.zeros(FILTERS, np.float32), draw(FILTERS, FILTERS, HIDDEN),
                   np.full(HIDDEN, 0.1, np.float32), draw(HIDDEN, HIDDEN), np.zeros(1, np.float32))

    def _strongest(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each piece, and the chunk that gave it."""
        steps = _CODES[pieces].reshape(len(pieces), PIECE // STEP, STEP * CODE)
        parts, n = CHUNK // STEP, PIECE // STEP - CHUNK // STEP + 1
        answers = sum(steps[:, k:k + n] @ self.filters[k * STEP * CODE:(k + 1) * STEP * CODE] for k in range(parts))
        at = answers.argmax(axis=1)
        return np.maximum(np.take_along_axis(answers, at[:, None], 1)[:, 0] + self.filter_bias, 0), at

    def _hidden(self, strongest: np.ndarray) -> np.ndarray:
        return np.maximum(strongest @ self.hidden + self.hidden_bias, 0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every whole text; null counts as empty."""
        data, bounds = text_buffer(texts)
        starts, text = _pieces(data, bounds)
        top = np.zeros((len(bounds) - 1, HIDDEN), np.float32)
        for k in range(0, len(starts), SCORE_PIECES):
            part = text[k:k + SCORE_PIECES]
            units = self._hidden(self._strongest(_read(data, bounds, starts[k:k + SCORE_PIECES], part))[0])
            first = np.flatnonzero(np.diff(part, prepend=-1))
            top[part[first]] = np.maximum(top[part[first]], np.maximum.reduceat(units, first))
        return 1 / (1 + np.exp(-(top @ self.out + self.out_bias).astype(np.float64)))

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 3e-3) -> QualityNet:
        """Train by Adam on texts with labels 0 and 1, as many of each in every step.

        Of a long text, each step takes random pieces. Without texts the weights stay as drawn.
        """
        net, r = cls.new(), np.random.default_rng(1)
        data, bounds = text_buffer(texts)
        starts, text = _pieces(data, bounds)
        first = np.searchsorted(text, np.arange(len(labels) + 1))
        names = list(net.__dataclass_fields__)
        moments = {n: [np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))] for n in names}
        kinds = [np.flatnonzero(labels == k) for k in np.unique(labels)]
        for done in range(1, steps + 1 if kinds else 0):
            chosen = np.concatenate([r.choice(k, batch // len(kinds)) for k in kinds])
            rows = [np.arange(first[d], first[d + 1]) for d in chosen]
            rows = [x if len(x) <= TRAIN_PIECES else r.choice(x, TRAIN_PIECES, replace=False) for x in rows]
            owner, rows = np.repeat(np.arange(len(chosen)), [len(x) for x in rows]), np.concatenate(rows)
            grads = net._gradients(_read(data, bounds, starts[rows], text[rows]), owner, labels[chosen])
            for name, g in zip(names, grads, strict=True):
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                weights = getattr(net, name)
                weights -= rate * (1 - done / (steps + 1)) * (m / (1 - 0.9 ** done)) / (np.sqrt(v / (1 - 0.999 ** done)) + 1e-8)
        return net

    def _gradients(self, pieces: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of the fields."""
        strongest, at = self._strongest(pieces)
        units = self._hidden(strongest)
        # For each text and hidden unit, the piece with the strongest answer.
        best = np.stack([np.flatnonzero(owner == d)[units[owner == d].argmax(axis=0)] for d in range(len(labels))])
        top = units[best, np.arange(HIDDEN)]
        error = ((1 / (1 + np.exp(-(top @ self.out + self.out_bias))) - labels) / len(labels)).astype(np.float32)
        back = np.zeros_like(units)
        np.add.at(back, (best, np.arange(HIDDEN)), error[:, None] * self.out * (top > 0))
        to_filters = (back @ self.hidden.T) * (strongest > 0)
        chunk = at[:, :, None] * STEP + np.arange(CHUNK)
        read = _CODES[np.take_along_axis(pieces[:, None, :], chunk, 2)].reshape(len(pieces), FILTERS, -1)
        return [np.einsum("pf,pfc->cf", to_filters, read), to_filters.sum(axis=0), strongest.T @ back, back.sum(axis=0),
                top.T @ error, error.sum(keepdims=True)]


def score_quality(docs: DataFrame, net: QualityNet, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, for every whole text; null text is scored as empty.

    ``keep`` names the input columns to return (default: all); one named
    ``score`` is replaced.
    """
    return add_columns(docs, text_col, "score double", lambda: lambda part: [net.score(part.column(text_col))], keep)
