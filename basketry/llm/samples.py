"""Bounded training samples of labelled texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_remainder(id_col: str, parts: int):
    """``crc32`` of the id as text modulo ``parts``: splits documents the same way everywhere."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def labelled_sample(labelled: DataFrame, texts: DataFrame, per_label: int, max_bytes: int = 1 << 18) -> pa.Table:
    """About ``per_label`` whole texts of each label, chosen by a hash of the id.

    ``labelled`` has ``id`` and ``label``, ``texts`` has ``id`` and ``text``. Rows with
    nulls are left out, and so are texts of more than ``max_bytes``, so the
    result is bounded by labels x ``per_label`` x ``max_bytes``.
    """
    labelled = labelled.where("id is not null and label is not null")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("label") == label, per_label / n).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) < share)
    texts = texts.where(F.octet_length("text") <= max_bytes)
    # About per_label rows of an id and a label for each label, so the texts need not move.
    return texts.join(F.broadcast(chosen), "id").select("id", "label", "text").orderBy("id").toArrow()
