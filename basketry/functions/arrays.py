"""Array helpers for schedules stored as ARRAY<DOUBLE> columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def clamped_at(arr, idx) -> Column:
    """Entry at 0-based ``idx`` with the index clamped to the first and last entries.

    A schedule's last value repeats beyond its end and a negative index reads
    the first value. The array must not be empty.
    """
    arr, idx = _c(arr), _c(idx)
    pos = F.least(F.greatest(idx, F.lit(0)) + 1, F.size(arr)).cast("int")
    return F.element_at(arr, pos)


def array_total(arr) -> Column:
    """Sum of a double array; 0.0 for an empty one."""
    return F.aggregate(_c(arr), F.lit(0.0), lambda acc, x: acc + x)


def bound(value, body) -> Column:
    """``body(value)`` with the value computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def weighted_position(weights, u) -> Column:
    """First 1-based position whose running weight sum is >= u x total, capped at k.

    NULL for an empty array or a total <= 0.
    """
    w, u = _c(weights), _c(u)

    def first_reaching(target):
        def step(acc, x):
            total = acc["total"] + x
            reached = (acc["at"] <= 0) & (total >= target)
            # Minus the entries passed, until one reaches the target: then its position.
            return F.struct(total.alias("total"), F.when(reached, 1 - acc["at"]).when(acc["at"] > 0, acc["at"])
                            .otherwise(acc["at"] - 1).alias("at"))
        return F.aggregate(w, F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("at")), step, lambda acc: F.abs(acc["at"]))

    return F.when(F.size(w) > 0, bound(array_total(w), lambda total: F.when(total > 0, bound(u * total, first_reaching))))


def weight_marks(weights) -> Column:
    """Highest running sum up to each entry of ``weights``, to look up many draws in (see ``position_among``).

    NULL for an empty array or a total <= 0.
    """
    def step(acc, x):
        total = acc["total"] + x
        peak = F.when(F.size(acc["marks"]) > 0, F.greatest(F.element_at(acc["marks"], -1), total)).otherwise(total)
        return F.struct(total.alias("total"), F.concat(acc["marks"], F.array(peak)).alias("marks"))

    start = F.struct(F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("marks"))
    return F.aggregate(_c(weights), start, step, lambda acc: F.when(acc["total"] > 0, acc["marks"]))


def position_among(marks, target) -> Column:
    """First 1-based position in the rising ``marks`` that is >= ``target``, capped at their number."""
    marks, target = _c(marks), _c(target)
    # Among the sorted marks the target stands before those equal to it.
    found = F.array_position(F.sort_array(F.concat(marks, F.array(target))), target)
    return F.when(marks.isNotNull(), F.least(found, F.size(marks)).cast("int"))


def count_up(lo, hi) -> Column:
    """The integers lo..hi as an array, empty when hi < lo.

    Spark's ``sequence`` counts down when hi < lo (``sequence(1, 0)`` is
    ``[1, 0]``), which would invent elements for an empty range.
    """
    lo, hi = _c(lo), _c(hi)
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
