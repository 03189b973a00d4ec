"""Gap-free numbers and exact samples on tables larger than a range exchange samples."""

import pytest
from pyspark.sql import functions as F

from basketry.functions import keys
from basketry.functions.arrays import weighted_position
from basketry.functions.draws import joint_key, uniform
from basketry.functions.keys import dealt, dense_number, group_number, row_key, running_total

ROWS = 400_000


@pytest.mark.parametrize("partitions", [8, 200])
@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbers_are_one_to_n_with_extra_columns(spark, partitions, reuse):
    rows = spark.range(ROWS).select((F.col("id") * 7919 % ROWS).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = dense_number(rows, ["key"], "n", partitions)
        assert got.where("n != key + 1").count() == 0 and got.count() == ROWS
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_numbers_within_a_hot_group(spark):
    rows = spark.range(ROWS).select((F.col("id") % 10 > 5).alias("g"), "id", F.lit("x").alias("extra"))
    got = group_number(rows, ["g"], ["id"], "n").groupBy("g").agg(
        F.count("*").alias("rows"), F.countDistinct("n").alias("numbers"), F.min("n").alias("low"), F.max("n").alias("high"))
    assert {r.g: (r.rows, r.numbers, r.low, r.high) for r in got.collect()} == {
        True: (160_000, 160_000, 1, 160_000), False: (240_000, 240_000, 1, 240_000)}


def test_row_key_tells_null_from_its_mark(spark):
    df = spark.createDataFrame([(None, "a"), ("∅", "a"), ("∅∅", "a")], "x string, y string")
    assert df.select(row_key(["x", "y"])).distinct().count() == 3


@pytest.mark.parametrize("partitions", [1, 50])
def test_running_totals_of_a_hot_group(spark, partitions):
    rows = spark.range(100_000).select(F.when(F.col("id") < 90_000, 0).otherwise(F.col("id") % 7).alias("g"), "id",
                                       (F.col("id") % 3).alias("v"))
    got = running_total(rows, ["g"], ["id"], "v", "before", partitions).collect()
    totals = {}
    for r in sorted(got, key=lambda r: r.id):
        assert r.before == totals.get(r.g, 0)
        totals[r.g] = r.before + r.v
    assert len(got) == 100_000


def test_only_large_groups_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(keys, "GROUP_ROWS", 50)
    placed, place = [], keys._placed
    monkeypatch.setattr(keys, "_placed", lambda df, *rest: placed.append(df.count()) or place(df, *rest))
    rows = spark.range(300).select(F.when(F.col("id") < 100, -1).otherwise(F.col("id") % 20).alias("g"), "id", F.lit(2).alias("v"))
    numbered = group_number(rows, ["g"], ["id"], "n", source=rows)
    got = running_total(numbered, ["g"], ["id"], "v", "before", source=rows).collect()
    seen = {}
    for r in sorted(got, key=lambda r: r.id):
        seen[r.g] = seen.get(r.g, 0) + 1
        assert (r.n, r.before) == (seen[r.g], 2 * seen[r.g] - 2)
    assert len(got) == 300 and placed == [100, 100]


def test_tasks_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 100)
    assert dealt(spark.range(5_000), "id").rdd.getNumPartitions() == 51


def test_a_weighted_draw_is_computed_once():
    assert str(weighted_position("weights", F.col("draw"))).count("draw") == 1


def test_a_joint_key_gives_the_draws_of_its_parts(spark):
    rows = spark.range(50).withColumn("day", F.expr("date '2024-02-27' + cast(id as int)"))
    drawn = rows.select(uniform(7, "a", F.col("id"), F.col("day"), F.lit(1)).alias("parts"),
                        uniform(7, "a", joint_key("id", "day", F.lit(1))).alias("joint")).collect()
    assert all(r.parts == r.joint for r in drawn) and len({r.joint for r in drawn}) == 50
