"""Near-duplicate join on word shingles by chosen paths.

Every text is a set of five-word shingles. In each of several runs, a text
follows a path of sampled shingles: the first step takes the shingle with the
smallest hash, each later step the smallest under a hash that depends on the
path so far. Two texts of similarity s take the same next step with
probability s, unrelated texts hardly ever do. Texts that share a path form a
bucket; small buckets are compared pair by pair, larger ones are split one
step further. What is still large at the last step (many near copies of one
text) is compared in blocks, each pair of blocks by itself, so no pair is lost
and no task gets the whole bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import add_columns, key_runs
from basketry.llm.components import components, local_roots
from basketry.llm.words import mix, split_words
from basketry.sources.tables import written

SHINGLE = 5
FIRST_DEPTH, LAST_DEPTH = 2, 4
# Texts compared with each other in one piece.
BUCKET = 256


def runs_needed(similarity: float, recall: float, depth: int = LAST_DEPTH) -> int:
    """Independent runs after which a pair at the threshold has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts and each text's bounds; a shorter text is one shingle, no words are none."""
    words = split_words(texts)
    hashes, whole = words.windows(size)
    counts = np.diff(words.bounds)
    for k in np.flatnonzero((counts > 0) & (counts < size)):
        lo, hi = words.bounds[k], words.bounds[k + 1]
        one = np.uint64(hi - lo)
        for h in words.hashes[lo:hi]:
            one = mix(np.array([one]) ^ h)[0]
        hashes[lo], whole[lo] = one, True
    return hashes[whole], np.concatenate([[0], np.cumsum(whole)])[words.bounds]


def _signatures(size: int, runs: int):
    """Per text: a digest of its shingles (0 for none) and its path after each step of each run."""
    seeds = np.random.default_rng(11).integers(1, 1 << 63, runs, dtype=np.uint64)

    def work(part) -> list:
        hashes, bounds = _shingles(part.column("text"), size)
        full = np.flatnonzero(np.diff(bounds))
        starts, counts = bounds[:-1][full], np.diff(bounds)[full]
        n = part.num_rows
        digests, paths = np.zeros((2, n), np.uint64), np.zeros((n, runs, LAST_DEPTH), np.uint64)
        if len(full):
            for k in range(2):
                digests[k, full] = np.add.reduceat(mix(hashes ^ seeds[k]), starts) | np.uint64(1)
            for r in range(runs):
                path = np.full(len(full), seeds[r])
                for d in range(LAST_DEPTH):
                    step = np.minimum.reduceat(mix(hashes ^ np.repeat(path, counts)), starts)
                    path = mix(path + step)
                    paths[full, r, d] = path
        flat = pa.array(paths.reshape(-1).view(np.int64))
        keys = pa.ListArray.from_arrays(np.arange(0, n * runs * LAST_DEPTH + 1, runs * LAST_DEPTH, dtype=np.int32), flat)
        return [digests[0].view(np.int64), digests[1].view(np.int64), keys]

    return work


def _buckets(texts: DataFrame, runs: int) -> DataFrame:
    """Buckets of two texts or more: ``id, run, bucket, members``."""
    live = texts.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)),
        lambda r: F.slice("paths", r * LAST_DEPTH + FIRST_DEPTH, LAST_DEPTH - FIRST_DEPTH + 1))).alias("run", "path"))
    done = None
    for step in range(LAST_DEPTH - FIRST_DEPTH + 1):
        live = live.withColumn("bucket", F.col("path")[step])
        last = step == LAST_DEPTH - FIRST_DEPTH
        # Written, so that the join reads both sides as they are and can split a bucket with very many texts.
        sizes = written(live.groupBy("bucket").agg(
            F.count("*").alias("members"), F.sum(F.xxhash64("id") % (1 << 40)).alias("who"), F.min("run").alias("_run")).where("members > 1"), "bucket_sizes")
        # Near copies keep meeting in the same company: a bucket is compared in the first run that has it.
        ready = F.lit(True) if last else F.col("members") <= BUCKET
        once = sizes.where(ready).groupBy("members", "who").agg(F.min_by("bucket", F.struct("_run", "bucket")).alias("bucket"))
        sizes = written(once.select("bucket", "members").unionByName(sizes.where(~ready).select("bucket", "members")), "bucket_sizes")
        met = written(live.join(sizes, "bucket"), "buckets")
        small = (met if last else met.where(F.col("members") <= BUCKET)).select("id", "run", "bucket", "members")
        done = small if done is None else done.unionByName(small)
        live = met.where(F.col("members") > BUCKET).select("id", "run", "path")
        if last or live.isEmpty():
            return done
    return done


_SET = "piece long, side int, run int, id long, copies long, buckets array<long>, shingles binary"


def _deal(size: int, runs: int):
    """Send each text's shingles to every piece of a bucket that it is compared in."""

    def run(batches):
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                hashes, bounds = _shingles(part.column("text"), size)
                out = {name.split()[0]: [] for name in _SET.split(", ")}
                for k, (i, copies, met) in enumerate(zip(*[part.column(c).to_pylist() for c in ("id", "copies", "met")],
                                                         strict=True)):
                    own = np.unique(hashes[bounds[k]:bounds[k + 1]]).tobytes()
                    buckets = [0] * runs
                    for m in met:
                        buckets[m["run"]] = m["bucket"]
                    for m in met:
                        blocks = -(-m["members"] // BUCKET)
                        side = int(mix(np.array([i], np.int64).view(np.uint64))[0] % np.uint64(blocks))
                        for other in range(blocks):
                            a, b = sorted((side, other))
                            piece = m["bucket"] if blocks == 1 else int(
                                mix(np.array([m["bucket"] ^ (a << 32 | b)]).view(np.uint64)).view(np.int64)[0])
                            values = (piece, int(side > other) if a != b else -1, m["run"], i, copies, buckets, own)
                            for column, v in zip(out.values(), values, strict=True):
                                column.append(v)
                        if sum(map(len, out["shingles"])) > 16 << 20:
                            yield _batch(out)
                            out = {c: [] for c in out}
                yield _batch(out)

    return run


def _batch(columns: dict) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), kinds, strict=True)],
                                      names=list(columns))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, in float64 so that a pair exactly at a threshold meets it."""
    tokens, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(place, minlength=len(tokens)) > 1
    column = np.cumsum(shared) - 1
    use = shared[place]
    place, owner = column[place[use]], owner[use]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    out, width = np.zeros((len(sets), len(sets))), 4096
    for lo in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(place, (lo, lo + width))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], place[a:b] - lo] = 1
        out += has @ has.T
    return out


def _compare(similarity: float):
    """Links inside each piece: per text the number of links, copies counted, and its smallest reachable id."""

    def run(batches):
        for piece in key_runs(batches, "piece"):
            if piece.num_rows < 2:
                continue
            ids, copies, side, at = (np.asarray(piece[c]) for c in ("id", "copies", "side", "run"))
            order = np.unique(ids, return_index=True)[1]
            # A pair counts in the first run in which it shares a bucket, and only across two blocks.
            buckets = np.array(piece["buckets"].take(pa.array(order)).to_pylist(), np.int64)
            fresh = (side[order][:, None] != side[order]) | (side[order][:, None] < 0)
            for r in range(int(at[0])):
                fresh &= (buckets[:, None, r] != buckets[None, :, r]) | (buckets[:, None, r] == 0)
            np.fill_diagonal(fresh, False)
            some = fresh.any(axis=1)
            if not some.any():
                continue
            order, fresh = order[some], fresh[np.ix_(some, some)]
            ids, copies = ids[order], copies[order]
            sets = [np.frombuffer(b, np.uint64) for b in piece["shingles"].take(pa.array(order)).to_pylist()]
            sizes = np.array([len(s) for s in sets], np.float64)
            links = fresh & (_overlaps(sets) * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-6)
            a, b = np.nonzero(links)
            if len(a):
                root, some = ids[local_roots(a, b, len(ids))], np.unique(a)
                n = (links @ copies.astype(np.float64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, n, root)], names=["id", "n", "root"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                    recall: float = 0.99999) -> DataFrame:
    """Class and number of links of every document, linked at a Jaccard similarity of ``similarity`` or more.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly, exact copies among them) and ``component_id`` (smallest id
    reachable by links). Shingles are five successive words; a shorter text is
    one shingle. A null or wordless text links with nothing. Equal texts are
    compared once for all. Ids are expected to be unique: of rows with an equal
    id and text each gets a row, of different texts with one id only one is
    compared, and a null id links with nothing.

    ``recall`` is the least probability that a pair exactly at the threshold is
    found. The number of comparisons is quadratic in the number of different
    texts that are near copies of one another, spread over blocks.
    """
    runs = runs_needed(similarity, recall)
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = written(add_columns(plain, "text", "d1 long, d2 long, paths array<long>",
                                 lambda: _signatures(SHINGLE, runs), ["id"]), "signatures")
    usable = signed.where("id is not null and d1 != 0")
    # Written, so that the join reads both sides as they are and can split a class with very many copies.
    classes = written(usable.groupBy("d1", "d2").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "classes")
    members = written(signed.select("id", "d1", "d2").join(classes, ["d1", "d2"], "left")
                      .select("id", *[F.when(F.col("id").isNotNull(), F.col(c)).alias(c) for c in ("first_id", "copies")]), "members")
    firsts = members.where("id = first_id").select("id", "copies").distinct()
    met = _buckets(signed.join(firsts, "id", "left_semi").dropDuplicates(["id"]), runs)
    met = met.groupBy("id").agg(F.collect_list(F.struct("run", "bucket", "members")).alias("met"))
    sets = (plain.join(met.join(firsts, "id"), "id").mapInArrow(_deal(SHINGLE, runs), _SET)
            .repartition("piece").sortWithinPartitions("piece"))
    found = written(sets.mapInArrow(_compare(similarity), "id long, n long, root long"), "found")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    # Written for the same reason as the classes.
    linked = written(found.groupBy("id").agg(F.sum("n").alias("n")).join(roots, "id", "left")
                     .withColumnRenamed("id", "first_id"), "linked")
    return members.join(linked, "first_id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.coalesce("n", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "first_id", "id").alias("component_id"))
