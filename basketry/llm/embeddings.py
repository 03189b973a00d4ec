"""Near-duplicate vectors by counting collisions of one-dimensional projections.

A label's vectors are first dealt into cells, in several independent runs: a
vector goes with the direction, of some random ones, on which its projection
is longest. Close vectors share a cell in some run, unrelated ones hardly
ever do, and the number of cells grows with the label, so that a vector meets
a bounded number of unrelated ones. Collisions are counted inside the cells.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.joins import lookup
from basketry.llm.batches import key_runs
from basketry.llm.components import components, local_roots
from basketry.llm.words import mix
from basketry.sources.tables import written

PROJECTIONS = 32
# Unrelated vectors that a vector meets in a run, on average.
CELL = 256
# Vectors compared with each other in one piece; larger cells are compared block by block.
BLOCK = 1024
# A step of a run tells 2 ** STEP_BITS cells apart.
STEP_BITS = 7


def _steps(bits: int) -> list[int]:
    """Bits told apart by each step of a run with ``2 ** bits`` cells."""
    return [STEP_BITS] * (bits // STEP_BITS) + [bits % STEP_BITS] * (bits % STEP_BITS > 0)


def _longest(projections: np.ndarray) -> np.ndarray:
    """Number of the longest projection, told apart by its sign."""
    top = np.abs(projections).argmax(axis=1)
    return top * 2 + (projections[np.arange(len(top)), top] > 0)


def runs_by_bits(similarity: float, recall: float, most: int = 48) -> list[int]:
    """For 2 ** 0, 2 ** 1, ... cells: runs after which a pair at the threshold has met with probability ``recall``.

    How often such a pair agrees in one step depends on the threshold alone and is estimated from 40,000 drawn pairs.
    """
    r, agree = np.random.default_rng(3), {}
    for width in range(1, STEP_BITS + 1):
        x, y = r.standard_normal((2, 40_000, 1 << (width - 1)))
        agree[width] = (_longest(x) == _longest(similarity * x + math.sqrt(1 - similarity ** 2) * y)).mean()
    met = [math.prod(agree[w] for w in _steps(bits)) for bits in range(most)]
    return [1 if p >= recall else math.ceil(math.log(1 - recall) / math.log(1 - p)) for p in met]


@lru_cache(maxsize=4096)
def _axes(dims: int, count: int, *seed: int) -> np.ndarray:
    return np.random.default_rng([5, *seed]).standard_normal((dims, count))


def _unit(vectors: pa.Array, n: int) -> np.ndarray:
    v = np.asarray(vectors.flatten()).astype(np.float64).reshape(n, -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _add_cells(runs: list[int]):
    """Append each vector's cell in every run; ``kind`` separates labels and lengths."""

    def run(batches):
        for batch in batches:
            for row in range(0, batch.num_rows, 1024):
                part = batch.slice(row, 1024)
                kinds, bits = np.asarray(part.column("kind")), np.asarray(part.column("bits"))
                cells = [None] * len(kinds)
                for kind in np.unique(kinds):
                    at = np.flatnonzero(kinds == kind)
                    unit, b = _unit(part.column("v").take(pa.array(at)), len(at)), int(bits[at[0]])
                    paths = np.empty((len(at), runs[b]), np.uint64)
                    for r in range(runs[b]):
                        paths[:, r] = mix(kinds[at].view(np.uint64) + np.uint64(r))
                        for step, width in enumerate(_steps(b)):
                            cell = _longest(unit @ _axes(unit.shape[1], 1 << (width - 1), r, step))
                            paths[:, r] = mix(paths[:, r] ^ (cell + 1).astype(np.uint64))
                    for k, path in zip(at.tolist(), paths.view(np.int64), strict=True):
                        cells[k] = path
                columns = [part.column(c) for c in ("kind", "id", "copies", "v")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cells, pa.list_(pa.int64()))],
                                                 names=["kind", "id", "copies", "v", "cells"])

    return run


def collisions_needed(recall: float, m: int = PROJECTIONS) -> int:
    """Most collisions that a pair exactly at the threshold reaches with probability ``recall``.

    The window is one distance of such a pair wide on either side, so each
    Gaussian projection of it collides with probability 0.6827.
    """
    p, missed = math.erf(1 / math.sqrt(2)), 0.0
    for k in range(m + 1):
        missed += math.comb(m, k) * p ** k * (1 - p) ** (m - k)
        if missed > 1 - recall:
            return k
    return m


def _collisions(a: np.ndarray, b: np.ndarray, distance: float) -> np.ndarray:
    """In how many projections each vector of ``b`` lies in the window around each of ``a``."""
    # The lines of all projections lie behind one another, too far apart for a window to reach the next.
    places = np.arange(PROJECTIONS) * 1000.0
    axes = _axes(a.shape[1], PROJECTIONS)
    queries, line = (a @ axes + places).T, (b @ axes + places).T
    order = np.argsort(line, axis=1)
    rank = np.empty(order.shape, np.int32)
    first = np.arange(PROJECTIONS, dtype=np.int32)[:, None] * len(b)
    np.put_along_axis(rank, order, first + np.arange(len(b), dtype=np.int32), axis=1)
    line = np.take_along_axis(line, order, axis=1).ravel()
    low = np.searchsorted(line, queries - distance, "left").astype(np.int32)
    high = np.searchsorted(line, queries + distance, "right").astype(np.int32)
    counts, rows = np.empty((len(a), len(b)), np.uint8), (1 << 19) // (PROJECTIONS * len(b)) + 1
    for k in range(0, len(a), rows):
        lo, hi = low[:, k:k + rows, None], high[:, k:k + rows, None]
        counts[k:k + rows] = ((rank[:, None] >= lo) & (rank[:, None] < hi)).sum(axis=0, dtype=np.uint8)
    return counts


def _links(similarity: float, needed: int):
    """Links inside each piece: per vector the number of links, copies counted, and its smallest reachable id."""
    distance = math.sqrt(2 - 2 * similarity)

    def run(batches):
        # Pieces are told apart by a hash, so one may hold two kinds.
        for piece in (part for rows in key_runs(batches, "piece") for part in key_runs(rows.to_batches(), "kind")):
            n, side = piece.num_rows, np.asarray(piece["side"])
            # Within one block every two vectors meet; of two blocks, each of the first meets each of the second.
            cut = int(np.searchsorted(side, side[-1])) if side[-1] >= 0 else 0
            if n < 2 or side[-1] >= 0 and not cut:
                continue
            # A pair counts in the first run in which it shares a cell.
            earlier = int(np.asarray(piece["run"]).min())
            cells = np.asarray(piece["cells"].combine_chunks().flatten()).reshape(n, -1)
            a, b = np.arange(cut or n), np.arange(cut, n)
            fresh = a[:, None] < b
            for r in range(earlier):
                fresh &= cells[a, r][:, None] != cells[b, r]
            a, b, fresh = a[fresh.any(axis=1)], b[fresh.any(axis=0)], fresh[np.ix_(fresh.any(axis=1), fresh.any(axis=0))]
            if not len(a):
                continue
            ids, copies, unit = np.asarray(piece["id"]), np.asarray(piece["copies"]), _unit(piece["v"].combine_chunks(), n)
            x, y = np.nonzero(fresh & (_collisions(unit[a], unit[b], distance) >= needed))
            a, b = a[x], b[y]
            near = np.zeros(len(a), bool)
            for k in range(0, len(a), 1 << 15):
                at = slice(k, k + (1 << 15))
                near[at] = (unit[a[at]] * unit[b[at]]).sum(axis=1) >= similarity
            a, b = a[near], b[near]
            if len(a):
                count = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
                some, part = np.flatnonzero(count), local_roots(a, b, n)
                root = np.full(n, np.iinfo(np.int64).max)
                np.minimum.at(root, part, ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[some]) for x in (ids, count.astype(np.int64), root[part])], names=["id", "n", "root"])

    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.93, recall: float = 0.9999) -> DataFrame:
    """Link vectors of one label whose cosine is ``similarity`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable by links) and
    ``kept`` (whether that is the row's own id). Rows with a null id, a null label, or a
    vector that is null, empty, zero or has null or non-finite components link
    with nothing, and so do vectors of different lengths. Equal vectors are
    compared once for all; rows that repeat an id and a vector each count.
    Different vectors under one id are taken as one item: each of its rows has
    the links of all of them.

    Candidates are pairs that share a cell and there fall into each other's
    window in enough projections; their cosine is then computed in double
    precision. ``recall`` is the probability that a pair exactly at the
    threshold is found; closer pairs are found more often. The work grows
    with the number of vectors times the number of runs, which rises with the
    logarithm of a label's size, and with the number of links.
    """
    kept_type = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast(kept_type).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    classes = written(rows.where(usable).groupBy("label", "v")
                      .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    missed = (1 - recall) / 2  # half of it by the cells, half by the collisions
    sizes = classes.groupBy("label", F.size("v").alias("dims")).agg(
        F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / CELL))).cast("int").alias("bits"))
    cells = written(
        classes.withColumn("dims", F.size("v")).join(sizes, ["label", "dims"])
        .select(F.xxhash64("label", "dims").alias("kind"), "bits", "id", "copies", "v")
        .mapInArrow(_add_cells(runs_by_bits(similarity, 1 - missed)),
                    f"kind long, id long, copies long, v {dict(classes.dtypes)['v']}, cells array<long>"), "cells")
    large = written(cells.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
                    .where("blocks > 1"), "large_cells")
    # Each block of a large cell meets every other one in a piece of its own.
    dealt = (cells.select("*", F.posexplode("cells").alias("run", "cell")).join(lookup(large), "cell", "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(F.xxhash64("cell", F.least("side", "other"), F.greatest("side", "other")).alias("piece"), "kind", "run",
                     F.when(F.col("side") != F.col("other"), F.col("side")).otherwise(-1).alias("side"),
                     "id", "copies", "v", "cells")
             .repartition("piece").sortWithinPartitions("piece", "kind", "side", "id"))
    found = written(dealt.mapInArrow(_links(similarity, collisions_needed(1 - missed)), "id long, n long, root long"), "found")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = classes.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(roots, "id", "left")
    linked = written(linked.select("label", "v", "id", "copies", "n", "component_id"), "linked")
    out = rows.withColumn("usable", F.coalesce(usable, F.lit(False))).join(linked, ["label", "v"], "left")
    component = F.when(F.col("usable"), F.coalesce("component_id", "id")).otherwise(F.col("vec_id"))
    links = F.when(F.col("usable"), F.coalesce("n", F.lit(0)) + F.col("copies") - 1).otherwise(0)
    return out.select("vec_id", links.cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
