"""Date helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def as_date(value) -> Column:
    """A literal date from a ``datetime.date`` or a ``yyyy-MM-dd`` string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def parse_iso_date(s) -> Column:
    """Parse text that is exactly a valid ``yyyy-MM-dd`` date; NULL otherwise."""
    s = _c(s)
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def month_index(d) -> Column:
    d = _c(d)
    return F.year(d) * 12 + F.month(d)


def tenure_year(start, day) -> Column:
    """Calendar months from start's month to day's month, floor-divided by 12."""
    m = month_index(day) - month_index(start)
    return F.floor(m / F.lit(12)).cast("int")


def random_day(start, end, u) -> Column:
    """start + floor(u x (days from start to end + 1)) days."""
    start, end = as_date(start), as_date(end)
    return F.date_add(start, F.floor(u * (F.datediff(end, start) + 1)).cast("int"))
