"""Stand-in ids, tables published as versions, and the release of a dataset. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from basketry.functions.stand_ins import stand_in, turned_back
from basketry.plans import release

IDS = [0, 1, 2, 3, 1234567890, 1234567891, 2**31, 2**32, 2**63 - 1, -1, -2**63, None]


def test_stand_ins_are_unique_and_can_be_turned_back(spark):
    ids = spark.createDataFrame([(i,) for i in IDS], "id bigint").union(spark.range(10_000, 15_000).toDF("id"))
    rows = ids.select("id", stand_in("id", "a").alias("a"), stand_in("id", "b").alias("b"))
    rows = rows.select("*", turned_back("a", "a").alias("back"), turned_back("a", "b").alias("wrong")).collect()
    assert all(r.id == r.back for r in rows)
    known = [r for r in rows if r.id is not None]
    assert len({r.a for r in known}) == len(known)
    assert sum(r.a == r.b or r.wrong == r.id for r in known) == 0
    assert all((r.a >= 0) == (r.id >= 0) for r in known)
    row = [r.a for r in sorted(known, key=lambda r: r.id) if r.id >= 10_000][:5000]
    rising = sum(x < y for x, y in zip(row, row[1:])) / len(row)
    assert abs(rising - 0.5) < 0.05 and min(row) < 2**58 and max(row) > 2**62


def test_stand_ins_need_no_array_functions(spark):
    # Spark interprets these call by call, which took most of the time of a release.
    assert "aggregate" not in str(stand_in("id", "a")).lower()


def test_released_tables_agree_and_equal_the_originals_once_turned_back(spark, scratch_dir, small_dir):
    lines = spark.createDataFrame(
        [("7-20240101-000001", 7, 1, 1), ("7-20240101-000001", 7, 1, 1), ("12-20240203-000004", 12, 2, -1)],
        "invoice_id string, customer_id bigint, product_id bigint, quantity int")
    shoppers = spark.createDataFrame(
        [(7, "Ann", None, "a@b.example", None, 1, 1, 1, "en_US"), (12, None, "Li", None, "1", 0, 1, 0, "de_DE")],
        "shopper_id bigint, first_name string, last_name string, email string, phone string, email_opt_in int, "
        "sms_opt_in int, call_opt_in int, locale string")
    words = spark.read.parquet(f"{small_dir}/contact_words.parquet")
    products = spark.createDataFrame([(1, "Pod"), (2, "Oil")], "product_id bigint, product_name string")
    out = release.share_dataset(lines, shoppers, products, words, "key", scratch_dir)
    sales = out["sales"].withColumn("own", turned_back("customer_id", "key"))
    assert sales.where("not startswith(invoice_id, concat(customer_id, '-20'))").count() == 0
    tail = F.concat(F.col("own").cast("string"), F.lit("-"), F.regexp_extract("invoice_id", r"([0-9]{8}-[0-9]+)$", 1))
    back = sales.select(tail.alias("invoice_id"), F.col("own").alias("customer_id"), "product_id", "quantity")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))
    people = {r.own: r for r in out["customers"].withColumn("own", turned_back("shopper_id", "key")).collect()}
    assert people.keys() == {7, 12} and people[7].last_name is None and people[7].email not in (None, "a@b.example")
    assert {r.shopper_id for r in people.values()} == {r.customer_id for r in sales.collect()}
    assert sorted(out["products"].collect()) == sorted(products.collect())
