"""CSV sinks and loader, committed batches and arrival-time appends."""

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from basketry.sources import checked
from basketry.streaming import arrivals

# Made-up shopper rows with the awkward values a master may hold.
SHOPPERS = [
    (3, dt.date(2020, 1, 2), " Ann ", "", None, '+1 "555", 0100', 1, 0, 0, "en_US",
     dt.datetime(2021, 5, 6, 7, 8, 9, 123456)),
    (1, None, "Zoë", "Ünal", "zoe@example.org", None, 0, 0, 0, "de_DE", dt.datetime(2020, 1, 1)),
    (2, dt.date(2019, 12, 31), "a,b", "line\nbreak", "  ", "", 0, 1, 1, "fr_FR",
     dt.datetime(1999, 12, 31, 23, 59, 59, 999999)),
]

LINES_SCHEMA = ("invoice_id string, customer_id bigint, invoice_date date, product_id bigint, "
                "quantity int, revenue double, store_id bigint, loaded_at timestamp")


def lines_frame(spark):
    # Made-up invoice lines: a repeated row, a NULL store and a late arrival.
    rows = [
        ("5-20200101-000002", 5, dt.date(2020, 1, 1), 11, 1, 0.0, 7, dt.datetime(2020, 1, 2)),
        ("5-20200101-000002", 5, dt.date(2020, 1, 1), 11, 1, 0.0, 7, dt.datetime(2020, 1, 2)),
        ("5-20191231-000001", 5, dt.date(2019, 12, 31), 12, 1, 0.0, None, dt.datetime(2020, 1, 2)),
        ("9-20200105-000001", 9, dt.date(2020, 1, 5), 99, 1, 0.0, 8, dt.datetime(2020, 9, 1)),
        ("1-20200103-000001", 1, dt.date(2020, 1, 3), 13, 1, 0.0, 7, dt.datetime(2020, 1, 4)),
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def data_lines(folder, files="part-*"):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, files))):
        with open(path, encoding="utf-8") as fh:
            out.append(fh.read().splitlines())
    return out


def test_arrivals_land_exactly_once_across_runs_and_restarts(spark, scratch_dir, multiset):
    lines = lines_frame(spark)
    log, out = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "append")
    lines.coalesce(1).write.parquet(log)
    for _ in range(2):
        arrivals.append_arrivals(spark, log, LINES_SCHEMA, out)
        assert multiset(arrivals.appended_fact(spark, out, LINES_SCHEMA)) == multiset(lines)
    # Rows with equal and older arrival times come later.
    lines.coalesce(1).write.mode("append").parquet(log)
    arrivals.append_arrivals(spark, log, LINES_SCHEMA, out)
    both = multiset(lines.unionByName(lines))
    assert multiset(arrivals.appended_fact(spark, out, LINES_SCHEMA)) == both
    # The last run wrote its rows but stopped before it noted that it was done.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(out, "progress", "commits", name))
    arrivals.append_arrivals(spark, log, LINES_SCHEMA, out)
    assert multiset(arrivals.appended_fact(spark, out, LINES_SCHEMA)) == both


def test_checks_are_counted_while_rows_are_written(spark, scratch_dir):
    rows = spark.range(100).repartition(4)
    rules = {"odd": F.col("id") % 2 == 1, "large": F.col("id") > 1000, "unknown": F.lit(None).cast("boolean")}
    assert checked.write_checked(rows, scratch_dir, "a", rules, ("large",)).count() == 100
    report = lambda name: {tuple(r) for r in spark.read.parquet(os.path.join(scratch_dir, f"{name}-checks")).collect()}
    assert report("a") == {("odd", 50, 100), ("large", 0, 100), ("unknown", 0, 100)}
    with pytest.raises(checked.BlockedWriteError, match="odd=50"):
        checked.write_checked(rows, scratch_dir, "b", rules, ("odd", "large"))
    assert report("b") == report("a") and spark.read.parquet(os.path.join(scratch_dir, "b")).count() == 100
    assert checked.write_checked(rows.where("id < 0"), scratch_dir, "c", rules, ("odd",)).count() == 0
    assert report("c") == {("odd", 0, 0), ("large", 0, 0), ("unknown", 0, 0)}
    assert checked.write_checked(spark.createDataFrame([], "id long"), scratch_dir, "d", rules).count() == 0
