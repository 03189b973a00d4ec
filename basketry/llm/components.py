"""Connected components: inside a task for a few links, and as Spark joins for many."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import written


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the links ``a[i] - b[i]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``id`` and ``component_id``.

    ``links`` has two integer columns, ``a`` and ``b``. Alternating star steps:
    first every larger neighbour of a node, then every smaller one, is tied to
    the smallest neighbour, until only stars around the smallest ids are left.
    Each round is written to the shared folder. The smallest neighbour is a
    partial aggregate, so a node with very many links costs a row per task.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u > v").distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
        large = (both.where("v > u").join(low, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v").distinct())
        large = written(large, "links")
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*").where("u > v").distinct())
        edges = written(small, "links")
        now = tuple(edges.agg(F.count("u"), F.expr("bit_xor(xxhash64(u, v))")).first())
        if now == mark:
            break
        mark = now
    nodes = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return nodes.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
