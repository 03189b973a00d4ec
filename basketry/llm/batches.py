"""Arrow helpers shared by the text operators: bounded slices, added columns, runs of equal keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text handled at once inside a task; a single longer document is handled alone.
SLICE_BYTES = 2 << 20


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array (null: empty) and the ``n + 1`` bounds of its values."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def slices(batch, text_col: str, limit: int = SLICE_BYTES) -> Iterator:
    """Split a batch or table into pieces of about ``limit`` bytes of text, at least one row each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text_col)), 0)).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        stop = min(stop, start + 20_000)
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(df: DataFrame, text_col: str, fields: str, prepare: Callable[[], Callable],
                keep: list[str] | None = None) -> DataFrame:
    """Append columns that Python computes from slices of rows.

    ``prepare`` runs once per task and returns a function from a record batch
    to the new columns' arrays, in the order of ``fields`` (a DDL string).
    ``keep`` names the input columns to return (all by default); an input
    column that has the name of a new one is replaced by it.
    """
    new = T.StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if (keep is None or f.name in keep) and f.name.lower() not in names]
    schema = T.StructType([*kept, *new.fields])
    columns = [f.name for f in kept]

    def run(batches):
        work = prepare()
        for batch in batches:
            for part in slices(batch, text_col):
                arrays = [part.column(c) for c in columns] + [pa.array(a) for a in work(part)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    needed = list(dict.fromkeys([*columns, text_col]))
    return df.select(*[f"`{c}`" for c in needed]).mapInArrow(run, schema)


def key_runs(batches, key: str) -> Iterator[pa.Table]:
    """One table for each run of equal ``key`` values in a task's sorted rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(a, b - a))
            if b < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
