"""Prefix trie of conversations: how many share each beginning, and what caching it would save.

Conversations are sorted by their turns, so those with a common beginning
stand together, and cut into ranges of about equal size. Each range becomes a double-array trie
whose nodes are final, but for those on the way to its first and its last
conversation: they may go on in the ranges beside it. Only these few are
merged over all ranges, in order and with one open path in memory.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.joins import lookup
from basketry.llm.batches import text_buffer
from basketry.sources.tables import written

# Turns that one trie holds; a longer conversation has one to itself.
SHARD_TURNS = 1 << 19
# Characters of a turn's digest.
DIGEST = 32
NO_KEY = ""
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_SHARD = f"{_NODE}, parent_key string, key string, last_chars long, ends string, range long, place long"


class DoubleArray:
    """A trie over dense ids: the child of slot ``s`` by id ``c`` is slot ``base[s] + c`` if ``check`` there says ``s``."""

    def __init__(self):
        # Slots below ``low`` are taken, those from ``top`` on are free.
        self.base, self.check, self.low, self.top = np.zeros(1, np.int64), np.zeros(1, np.int64), 1, 1

    def _free(self, n: int) -> np.ndarray:
        """The first ``n`` free slots."""
        width = max(4096, 2 * n)
        while True:
            if self.low + width > len(self.check):
                more = self.low + width
                self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
                self.check = np.concatenate([self.check, np.full(more, -1)])
            free = np.flatnonzero(self.check[self.low:self.low + width] < 0)
            if len(free) >= n:
                return free[:n] + self.low
            width *= 2

    def _fit(self, offsets: np.ndarray) -> int:
        """A slot from which all of these offsets are free: near the first free slots, or beyond all taken ones."""
        for slot in self._free(16):
            if slot + offsets.max() < len(self.check) and (self.check[slot + offsets] < 0).all():
                return int(slot)
        while self.top + offsets.max() >= len(self.check):
            self.base = np.concatenate([self.base, np.zeros_like(self.base)])
            self.check = np.concatenate([self.check, np.full_like(self.check, -1)])
        return self.top

    def add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Add all children of these nodes, those of one parent side by side. Their ids are packed into free slots."""
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff([*first, len(parents)])
        for a, n in zip(first[sizes > 1], sizes[sizes > 1], strict=True):
            own, least = codes[a:a + n], codes[a:a + n].min()
            slot = self._fit(own - least)
            self.base[parents[a]] = slot - least
            self.check[slot + own - least] = parents[a]
            self.top = max(self.top, slot + int(own.max() - least) + 1)
        alone = first[sizes == 1]
        if len(alone):
            free = self._free(len(alone))
            self.base[parents[alone]], self.check[free] = free - codes[alone], parents[alone]
            self.low, self.top = int(free[-1]) + 1, max(self.top, int(free[-1]) + 1)

    def step(self, slots: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``slots`` by ``codes``, -1 where there is none."""
        found = self.base[slots] + codes
        inside = (found >= 0) & (found < len(self.check))
        return np.where(inside & (self.check[np.where(inside, found, 0)] == slots), found, -1)


def _shard_nodes(rows: pa.Table, number: int) -> pa.RecordBatch:
    """Nodes of one range of sorted conversations; those that other ranges may share carry a ``key``."""
    ids = np.asarray(rows["conv_id"].combine_chunks())
    paths, at = text_buffer(rows["path"])
    digests = paths[at[0]:at[-1]].view(f"S{DIGEST}") if at[-1] > at[0] else np.zeros(0, f"S{DIGEST}")
    bounds = (at - at[0]) // DIGEST
    chars = np.asarray(rows["chars"].combine_chunks().flatten())
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(ids)), counts)
    depths = np.arange(len(owner)) - bounds[owner]
    order = np.argsort(depths, kind="stable")
    # Dense turn ids in order of depth, which puts most siblings side by side.
    codes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST), len(order), [None, pa.py_buffer(digests[order].tobytes())])
    codes = np.asarray(codes.dictionary_encode().indices).astype(np.int64)
    levels = np.searchsorted(depths[order], np.arange(counts.max(initial=0) + 1))

    trie, state = DoubleArray(), np.zeros(len(ids), np.int64)
    found = [(np.zeros(1, np.int64), np.array([len(ids)]), ids.min(keepdims=True), np.zeros(1, np.int64))]
    sides: list[list[int]] = [[0], [0]]
    digest_at: dict[int, bytes] = {}
    for lo, hi in zip(levels[:-1], levels[1:], strict=True):
        spots = order[lo:hi]
        who, code = owner[spots], codes[lo:hi]
        parents = state[who]
        new = np.flatnonzero(np.concatenate([[True], (parents[1:] != parents[:-1]) | (code[1:] != code[:-1])]))
        trie.add(parents[new], code[new])
        state[who] = slots = trie.step(parents, code)
        found.append((slots[new], np.diff([*new, len(who)]), np.minimum.reduceat(ids[who], new), chars[spots[new]]))
        for side, row in zip(sides, (0, len(ids) - 1), strict=True):
            if counts[row] > len(side) - 1:
                side.append(int(state[row]))
                digest_at[side[-1]] = bytes(digests[bounds[row] + len(side) - 2])

    slots, n, least, last = (np.concatenate(x) for x in zip(*found, strict=True))
    depth = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
    node = np.zeros(len(trie.check), np.int64)
    node[slots] = np.arange(len(slots))
    above = node[trie.check[slots]]
    open_, keys = np.zeros(len(slots), bool), [None] * len(slots)
    places: list[int | None] = [None] * len(slots)
    for place, slot in enumerate(dict.fromkeys([*sides[0], *sides[1]])):
        k = node[slot]
        open_[k], places[k] = True, place
        keys[k] = hashlib.md5(keys[above[k]].encode() + digest_at[slot]).hexdigest() if slot else NO_KEY

    # Sums over subtrees, from the deepest nodes up. What an open node adds itself is only known after the merge.
    children = np.bincount(above[1:][~open_[1:]], minlength=len(slots))
    has_child = np.bincount(above[1:], minlength=len(slots)) > 0
    leaves, saved = (~has_child & ~open_).astype(np.int64), np.where(open_, 0, (n - 1) * last)
    for level in range(len(found) - 1, 0, -1):
        a, b = np.searchsorted(depth, (level, level + 1))
        own = np.arange(a, b)[~open_[a:b]]
        np.add.at(leaves, above[own], leaves[own])
        np.add.at(saved, above[own], saved[own])

    ends = {}
    last_nodes = node[state]
    cuts = [0, *(np.flatnonzero(last_nodes[1:] != last_nodes[:-1]) + 1).tolist(), len(ids)]
    texts = ids.astype(str).tolist()
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        ends[int(last_nodes[a])] = ",".join(texts[a:b])
    none = hashlib.sha256(b"").hexdigest()
    shas = [None if o else hashlib.sha256(ends[k].encode()).hexdigest() if k in ends else none for k, o in enumerate(open_.tolist())]
    root = np.arange(len(slots)) == 0
    columns = [least, depth, pa.array(least[above], mask=open_[above] | root), n, children, leaves, saved, pa.array(shas, pa.string()),
               pa.array([keys[p] if k else None for k, p in enumerate(above.tolist())], pa.string()), pa.array(keys, pa.string()), last,
               pa.array([ends.get(k, "") if o else None for k, o in enumerate(open_.tolist())], pa.string()),
               np.full(len(slots), number), pa.array(places, pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in _SHARD.split(", ")])


def _shards(batches, most: int):
    """Cut a task's sorted conversations into ranges of about ``most`` turns."""
    number, held, turns = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        step = min(1024, most)
        for row in range(0, batch.num_rows, step):
            held.append(batch.slice(row, step))
            turns += len(held[-1].column("chars").flatten())
            if turns >= most:
                yield _shard_nodes(pa.Table.from_batches(held), number)
                number, held, turns = number + 1, [], 0
    if sum(h.num_rows for h in held):
        yield _shard_nodes(pa.Table.from_batches(held), number)


def _merge(batches):
    """Merge open nodes that several ranges share. They come in the order of the trie, each range from the root on."""
    names = [f.split()[0] for f in f"{_NODE}, parent_key, key".split(", ")]
    path: list[dict] = []
    done: list[dict] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            x = path.pop()
            x["n_leaves"] = x["n_leaves"] if x["n_children"] else 1
            x["saved_tokens"] += (x["n_convs"] - 1) * x["last_chars"]
            x["ends_sha256"] = x["ends_sha256"].hexdigest()
            if path:
                path[-1]["n_children"] += 1
                path[-1]["n_leaves"] += x["n_leaves"]
                path[-1]["saved_tokens"] += x["saved_tokens"]
            done.append({k: x[k] for k in names})

    schema = pa.schema([(n, pa.string() if n in ("ends_sha256", "parent_key", "key") else pa.int64()) for n in names])
    for batch in batches:
        for x in batch.to_pylist():
            depth, ends = x["depth"], x.pop("ends")
            if depth < len(path) and path[depth]["key"] == x["key"]:
                same = path[depth]
                for k in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    same[k] += x[k]
                same["conv_id"] = min(same["conv_id"], x["conv_id"])
            else:
                close(depth)
                same = x | {"ends_sha256": hashlib.sha256(), "ended": False}
                path.append(same)
            if ends:
                same["ends_sha256"].update(f"{',' * same['ended']}{ends}".encode())
                same["ended"] = True
        yield pa.RecordBatch.from_pylist(done, schema)
        done.clear()
    close(0)
    yield pa.RecordBatch.from_pylist(done, schema)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns
    are ordered by number, null first, and count as equal when role and text
    are (null: empty). Rows without a conversation id are left out.
    ``conversations`` may list ids (column ``conv_id``) that count even without a turn.

    A node is named by its smallest member ``conv_id`` and its ``depth`` in turns. It also has
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes below or equal without children), ``saved_tokens`` (characters that need
    not be read again below and at the node: for each node those of its last text, once for every
    member but one) and ``ends_sha256`` (digest of the ids of members that end here, ascending and joined by
    commas). No conversation gives no node.

    A trie holds about ``shard_turns`` turns. A task gathers 40 bytes for each turn of a conversation, never its texts.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.select("conv_id", F.struct("turn", F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("digest"),
                                           F.length("text").alias("chars")).alias("said"))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(listed, allowMissingColumns=True)
    paths = written(rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.array_join("said.digest", "").alias("path"), F.col("said.chars").alias("chars")), "conversation_paths")
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # Conversations that are equal are in order of their ids, so that a very common one spans several ranges.
    ranges = paths.repartitionByRange(n, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = written(ranges.mapInArrow(lambda batches: _shards(batches, shard_turns), _SHARD), "trie_nodes")
    # Two paths per range, whatever the number of conversations.
    shared = nodes.where("key is not null").repartition(1).sortWithinPartitions("range", "place")
    shared = written(shared.mapInArrow(_merge, f"{_NODE}, parent_key string, key string"), "trie_shared_nodes")
    columns = [f.split()[0] for f in _NODE.split(", ")]
    parents = lookup(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")))
    return nodes.where("key is null").select(*columns, "parent_key").unionByName(shared.drop("key")) \
        .join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id")).select(*columns)
