"""Writes that count rule violations in the rows as they pass, so that a check costs no further pass over them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class BlockedWriteError(ValueError):
    """A blocking rule has violations in rows that were written."""


def write_checked(df: DataFrame, folder: str, name: str, rules: dict[str, Column], blocking: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to ``folder/name`` and read it back.

    ``rules`` maps the name of each rule to a condition that is true for a
    violation. ``folder/name-checks`` gets one row per rule: ``rule``, ``violations`` and
    ``checked`` (all rows). If a ``blocking`` rule has violations, ``BlockedWriteError``
    is raised after that, so both the rows and the counts are there to look at.
    """
    spark, seen, path = df.sparkSession, Observation(), os.path.join(folder, name)
    counts = [F.count(F.when(broken, 1)).alias(rule) for rule, broken in rules.items()]
    df.observe(seen, F.count(F.lit(1)).alias("_all"), *counts).write.parquet(path)
    found = seen.get
    report = [(rule, found.get(rule, 0), found.get("_all", 0)) for rule in rules]
    spark.createDataFrame(report, "rule string, violations bigint, checked bigint").coalesce(1).write.parquet(f"{path}-checks")
    stopped = [f"{rule}={n}" for rule, n, _ in report if n and rule in blocking]
    if stopped:
        raise BlockedWriteError(f"{path}: {', '.join(stopped)}")
    return spark.read.schema(df.schema).parquet(path)
