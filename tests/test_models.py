"""Churn scoring, value forecast and behaviour segments: held-out accuracy and whole coverage of shoppers."""

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from basketry.operators.repair import repair_sales_fact
from basketry.plans import models, runs
from basketry.sources.tables import read_table


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_churn_model_beats_chance_on_held_out_shoppers(spark, mid_dir):
    lines = read_table(spark, mid_dir, "invoice_lines")
    shoppers = read_table(spark, mid_dir, "shoppers")
    scores, metrics = models.churn_model(lines, shoppers, runs.END, 42)
    assert metrics["holdout_rows"] > 0 and metrics["train_rows"] > 0
    assert metrics["holdout_auc"] > 0.75
    # Every shopper signed up by the end date is scored once, with a probability.
    n = shoppers.where("signup_date <= date'2025-12-31'").count()
    assert scores.count() == n == scores.select("shopper_id").distinct().count()
    assert scores.where("p_lost < 0 or p_lost > 1 or p_lost is null").count() == 0


def test_churn_features_follow_their_definition(spark):
    # Made-up lines for two shoppers, one of whom never buys.
    lines = spark.createDataFrame(
        [("a1", 1, "2020-01-01"), ("a2", 1, "2020-03-01"), ("a2", 1, "2020-03-01"), ("a3", 1, "2021-01-01")],
        "invoice_id string, customer_id bigint, invoice_date string").selectExpr(
        "invoice_id", "customer_id", "cast(invoice_date as date) invoice_date")
    shoppers = spark.createDataFrame([(1, "2019-12-01"), (2, "2020-02-01")],
                                     "shopper_id bigint, signup_date string").selectExpr(
        "shopper_id", "cast(signup_date as date) signup_date")
    rows = {r.shopper_id: r for r in models.activity_as_of(lines, shoppers, "2020-04-01").collect()}
    assert rows[1].invoices == 2 and rows[1].lines_per_invoice == 1.5 and rows[1].recency_days == 31
    assert rows[1].invoices_last_90d == 1
    assert rows[2].invoices == 0 and rows[2].recency_days == rows[2].tenure_days == 60


def test_segments_cover_every_shopper_once(spark, mid_dir):
    seg = runs.customer_segments(spark, mid_dir)
    shoppers = read_table(spark, mid_dir, "shoppers")
    assert seg.count() == shoppers.count() == seg.select("shopper_id").distinct().count()
    buyers = read_table(spark, mid_dir, "invoice_lines").where("invoice_date <= date'2025-12-31'") \
        .select("customer_id").distinct().count()
    assert seg.where("segment >= 0").count() == buyers
    assert seg.where("segment >= 0 and distance is null").count() == 0


def test_value_forecast_beats_last_years_value(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    got = runs.customer_value_forecast(spark, base).toPandas().set_index("shopper_id")["expected_value"]
    shoppers = read_table(spark, base, "shoppers")
    assert len(got) == got.index.nunique() == shoppers.where("signup_date <= date'2024-12-31'").count() > 5000
    fact = repair_sales_fact(*[read_table(spark, base, t) for t in ("invoice_lines", "shoppers", "product_master", "stores")])
    years = fact.lines.groupBy("customer_id").agg(*[
        F.sum(F.when(F.col("invoice_date").between(a, b), F.col("revenue")).otherwise(0)).alias(name)
        for name, a, b in (("before", "2024-01-02", "2024-12-31"), ("after", "2025-01-01", "2025-12-31"))]).toPandas()
    years = years.set_index("customer_id").reindex(got.index).fillna(0)
    assert abs(got.sum() / years["after"].sum() - 1) < 0.1
    error = lambda guess: ((guess - years["after"]) ** 2).mean() ** 0.5
    assert error(got) < 0.9 * error(years["before"])


def test_value_features_follow_their_definition(spark):
    # Made-up sales of a shopper who bought three times and returned once; two others never bought.
    lines = spark.createDataFrame([(1, "2022-12-31", 70.0), (1, "2023-12-31", 50.0), (1, "2024-01-02", 30.0),
                                   (1, "2024-12-01", -30.0), (1, "2025-01-01", 900.0)],
                                  "customer_id long, invoice_date string, revenue double") \
        .withColumn("invoice_date", F.to_date("invoice_date"))
    shoppers = spark.createDataFrame([(1, "2022-12-31"), (2, "2024-12-31"), (3, "2025-01-01"), (4, None)],
                                     "shopper_id long, signup_date string").withColumn("signup_date", F.to_date("signup_date"))
    rows = {r.shopper_id: r for r in models.value_as_of(lines, shoppers, "2024-12-31").collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].year_value, rows[1].year_before_value, rows[1].quarter_value) == (0.0, 50.0, -30.0)
    assert rows[1].yearly_value == pytest.approx(120 * 365 / 731)
    assert (rows[2].year_value, rows[2].active, rows[2].first_year) == (0.0, 1.0, 0.0)
    # Nobody to learn from, or nobody at all.
    young = shoppers.where("shopper_id = 2")
    assert [tuple(r) for r in models.customer_value_forecast(lines, young, "2024-12-31").collect()] == [(2, 0.0)]
    assert models.customer_value_forecast(lines, shoppers.limit(0), "2024-12-31").count() == 0


def test_models_score_in_a_session_that_observed_a_write(spark, small_dir):
    spark.range(3).observe(Observation("rows"), F.count(F.lit(1)).alias("n")).collect()
    for job in (runs.churn_model, runs.customer_segments, runs.customer_value_forecast):
        assert job(spark, small_dir).collect()
