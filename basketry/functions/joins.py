"""Size-checked broadcast of lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows and in bytes of text, that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 << 20


def lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its rows and their size as text are within both limits.

    Larger tables are left to the optimizer, which then plans a shuffle
    (sort-merge or hash) join; adaptive execution may still broadcast them
    when the measured size allows.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    rows, text = df.agg(F.count(F.lit(1)), size).first()
    return F.broadcast(df) if rows <= max_rows and (text or 0) <= max_bytes else df
