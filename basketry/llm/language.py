"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketry.llm.batches import add_columns

# Most frequent n-grams kept for a language and for a document.
PROFILE = 400
UNKNOWN = "und"
_FIELDS = "lang_pred string, score double"


def _letters(text: str) -> np.ndarray:
    """Code points in lower case with every run of other characters than letters as one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    kinds, place = np.unique(points, return_inverse=True)
    letter = np.array([chr(p).isalpha() for p in kinds.tolist()], bool)[place] if len(kinds) else np.zeros(0, bool)
    points = np.where(letter, points, 32)
    keep = np.ones(len(points), bool)
    keep[1:] = letter[1:] | letter[:-1]
    return np.concatenate([[32], points[keep], [32]]).astype(np.uint64) if letter.any() else np.zeros(0, np.uint64)


def ranked_ngrams(text: str, most: int = PROFILE) -> np.ndarray:
    """The text's most frequent n-grams of one to three characters, ties by code point."""
    c = _letters(text)
    if not len(c):
        return c
    pairs = c[:-1] << np.uint64(21) | c[1:]
    grams = np.concatenate([c, pairs, pairs[:-1] << np.uint64(21) | c[2:]])
    grams, counts = np.unique(grams[grams != 32], return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:most]]


@dataclass
class Profiles:
    """Rank of every n-gram in every language; ``PROFILE`` where the language lacks it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Table) -> Profiles:
        """Profiles from a table with ``label`` (the language) and ``text``."""
        languages = sorted(set(sample["label"].to_pylist()))
        tops = [ranked_ngrams("\n".join(sample.filter(pc.equal(sample["label"], lang))["text"].to_pylist()))
                for lang in languages]
        grams = np.unique(np.concatenate([*tops, np.zeros(0, np.uint64)]))
        ranks = np.full((len(grams) + 1, len(languages)), PROFILE)
        for k, top in enumerate(tops):
            ranks[np.searchsorted(grams, top), k] = np.arange(len(top))
        return cls(languages, grams, ranks)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest out-of-place distance and how small that is, from 0 to 1."""
        top = ranked_ngrams(text or "")
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != top)] = len(self.grams)
        ranks = self.ranks[at]
        places = np.where(ranks == PROFILE, PROFILE, np.abs(ranks - np.arange(len(top))[:, None]))
        distance = places.sum(axis=0) / (PROFILE * len(top))
        return self.languages[int(distance.argmin())], float(1 - distance.min())


def identify_language(docs: DataFrame, profiles: Profiles, text_col: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole text.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text when the profiles are empty. Ties go to the first language in order.
    ``keep`` names the input columns to return (default: all); those with a new
    column's name are replaced.
    """
    def prepare():
        return lambda part: list(zip(*[profiles.predict(t.as_py()) for t in part.column(text_col)], strict=True))

    return add_columns(docs, text_col, _FIELDS, prepare, keep)
