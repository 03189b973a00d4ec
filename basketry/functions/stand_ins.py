"""Stand-ins for ids: a keyed permutation of all 64-bit numbers, in Spark expressions.

The number is cut in two halves, which in turn are changed by a keyed hash of
the other one. Each step can be undone with the same key, so no two ids share
a stand-in and no table of pairs is needed: any table, today or later, is
given the same stand-ins by itself.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6
LOW = (1 << 32) - 1
HIGH = (1 << 31) - 1


def _permuted(value: Column, secret: str, back: bool) -> Column:
    keys = [hmac.new(secret.encode(), f"round {i}".encode(), hashlib.sha256).hexdigest() for i in range(ROUNDS)]
    rounds = [(k, LOW if i % 2 else HIGH) for i, k in enumerate(keys)]
    # A negative number stands for its complement, so that ids from 0 up get stand-ins from 0 up.
    # All is written without arrays and conditions: Spark then compiles it and computes each step once.
    sign = F.shiftright(value, 63)
    body = value.bitwiseXOR(sign)
    high, low = F.shiftright(body, 32), body.bitwiseAND(F.lit(LOW))
    turn, other = (low, high) if back else (high, low)
    for key, bits in rounds[::-1] if back else rounds:
        digest = F.sha2(F.concat(F.lit(f"{key}|"), other.cast("string")), 256)
        mixed = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").bitwiseAND(F.lit(bits))
        turn, other = other, turn.bitwiseXOR(mixed)
    high, low = (other, turn) if back else (turn, other)
    return F.shiftleft(high, 32).bitwiseOR(low).bitwiseXOR(sign)


def stand_in(value, secret: str) -> Column:
    """The stand-in of a bigint id under a secret key; NULL for NULL.

    Query plans and event logs hold keys derived from the secret: keep them from those who get the data.
    """
    return _permuted(F.col(value) if isinstance(value, str) else value, secret, back=False)


def turned_back(value, secret: str) -> Column:
    """The id behind a stand-in."""
    return _permuted(F.col(value) if isinstance(value, str) else value, secret, back=True)
