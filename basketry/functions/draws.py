"""Keyed uniform draws.

A draw is a function of the row, never of the partition it sits in: ``u`` is
52 bits of a hash of ``(seed, tag, key...)`` divided by 2^52, so it lies in
[0, 1). Each decision uses its own tag, which keeps draws independent.

Two hash methods exist. ``md5`` is portable (DuckDB and Python's hashlib give
the same bits) and is the default, so a query can be checked against SQL.
``xxhash64`` is cheaper and suits very large runs; select it
per session with ``spark.conf.set("basketry.draws.hash", "xxhash64")``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# 2^52, the scale that turns 52 hash bits into a double in [0, 1).
TWO_POW_52 = 4503599627370496.0
HASH_CONF = "basketry.draws.hash"


def _key(k) -> Column:
    c = F.col(k) if isinstance(k, str) else k
    return c.cast("string")


def hash_method() -> str:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return "md5"
    return spark.conf.get(HASH_CONF, "md5")


def uniform(seed: int, tag: str, *keys, method: str | None = None) -> Column:
    """A uniform draw in [0, 1) fixed by seed, tag and the key columns.

    Keys must be non-null and unique per row for the draw to be independent
    between rows; integers, strings and dates are portable.
    """
    method = method or hash_method()
    if method == "md5":
        digest = F.md5(F.concat_ws("|", F.lit(f"{int(seed)}|{tag}"), *[_key(k) for k in keys]))
        bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    elif method == "xxhash64":
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(str(int(seed))), F.lit(tag), *[_key(k) for k in keys]), 12)
    else:
        raise ValueError(f"unknown draw hash method {method!r}")
    return bits / F.lit(TWO_POW_52)


def joint_key(*keys) -> Column:
    """One text for several keys of ``uniform`` that gives the same md5 draws, to be made once per row for many draws."""
    return F.concat_ws("|", *[_key(k) for k in keys])


def pick_index(u: Column, size) -> Column:
    """A uniform 0-based index into a pool of ``size`` entries."""
    size = F.col(size) if isinstance(size, str) else size
    return F.floor(u * size).cast("int")
