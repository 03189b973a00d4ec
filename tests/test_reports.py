"""Reports on small tables worked out by hand."""

import datetime as dt
import glob
import os

import pytest
from basketry.operators.profiles import load_shopper_profiles, validate_profiles
from basketry.plans import  reports, runs


def test_returned_devices_are_no_longer_owned(spark):
    day = dt.date(2024, 3, 1)
    starts = spark.createDataFrame([(1, day), (2, day)], "shopper_id long, start_date date")
    lines = spark.createDataFrame([(1, day, 7, 1), (1, day, 7, 1), (1, day, 7, -1), (2, day, 7, -1), (2, day, 8, 1)],
                                  "customer_id long, invoice_date date, product_id long, quantity int")
    products = spark.createDataFrame([(7, "DEVICE"), (8, "REFILL")], "product_id long, category string")
    got = reports.device_ownership_curve(starts, lines, products, "2024-12-31").collect()
    assert sorted(tuple(r) for r in got) == [(0, 0, 1, 0.5), (0, 1, 1, 0.5)]


def test_blank_emails_are_malformed(spark):
    rows = [(1, "a@b.example"), (2, "  "), (3, None), (4, "a at b")]
    shoppers = spark.createDataFrame(rows, "shopper_id long, email string").selectExpr(
        "*", "'x' first_name", "'x' last_name", "'1' phone", "0 email_opt_in", "0 sms_opt_in", "0 call_opt_in")
    got = {(r.field, r.issue): r.shoppers for r in reports.contact_quality_report(shoppers).collect()}
    assert got["email", "malformed"] == 2 and got["email", "blank"] == 1 and got["email", "null"] == 1


def _save(folder, **tables):
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")


def test_integrity_report_is_written_before_a_blocking_rule_fails_the_job(spark, scratch_dir):
    day, later = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    lines = [("1-20240301-000001", 1, day, 7, 1, 0.0, 5, None)] * 3 + [
        ("1-20240302-000003", 1, later, 8, 1, 0.0, 5, None), ("2-20240302-000001", 2, later, 9, -1, None, None, None)]
    _save(scratch_dir, invoice_lines=spark.createDataFrame(
        lines, "invoice_id string, customer_id long, invoice_date date, product_id long, quantity int, revenue double, store_id long, loaded_at timestamp"),
        shoppers=spark.createDataFrame([(1, later)], "shopper_id long, signup_date date"),
        product_master=spark.createDataFrame([(7,), (8,)], "product_id long"), stores=spark.createDataFrame([(5,)], "store_id long"))
    want = {"unknown_customer": 1, "unknown_product": 1, "unknown_store": 1, "before_signup": 3, "after_end": 0, "bad_quantity": 1,
            "bad_revenue": 1, "id_mismatch": 0, "mixed_invoice": 0, "seq_gap": 4, "repeated_rows": 2}
    got = runs.dataset_integrity_report(spark, scratch_dir, blocking=("after_end",)).collect()
    assert {r.rule: r.violations for r in got} == want and {r.checked for r in got} == {5}
    pattern = os.path.join(spark.conf.get("spark.checkpoint.dir"), "runs", "integrity-*", "report")
    before = set(glob.glob(pattern))
    with pytest.raises(reports.IntegrityError, match="seq_gap=4"):
        runs.dataset_integrity_report(spark, scratch_dir, blocking=("seq_gap", "after_end"))
    (written,) = set(glob.glob(pattern)) - before
    assert {r.rule: r.violations for r in spark.read.parquet(written).collect()} == want


def test_invoice_headers(spark):
    day = dt.date(2024, 3, 1)
    lines = spark.createDataFrame(
        [("a", 1, day, 7, 5), ("a", 1, day, 8, 5), ("a", 1, day, 8, 5), ("a", 1, day, 99, 5), ("b", 2, day, 10, None)],
        "invoice_id string, customer_id long, invoice_date date, product_id long, store_id long")
    products = spark.createDataFrame([(7, "DEVICE"), (8, "REFILL"), (10, "ACCESSORY")], "product_id long, category string")
    got = {r.invoice_id: r.asDict() for r in reports.invoice_headers(lines, products).collect()}
    assert got.keys() == {"a", "b"} and got["a"]["customer_id"] == 1 and got["a"]["store_id"] == 5
    assert [got["a"][c] for c in ("devices", "refills", "accessories", "spare_parts")] == [1, 2, 0, 0]
    assert [got["b"][c] for c in ("devices", "refills", "accessories", "spare_parts", "store_id")] == [0, 0, 1, 0, None]


def test_validate_profiles_names_each_broken_rule(spark):
    good = ("2024-01-01", [0.1], [1.0], [0.5], [1.0])
    rows = [(1, *good), (2, "2024-02-30", *good[1:]), (3, "2026-01-01", [], [], [], []), (4, "", [0.1], [1.0], [0.5], [1.0, -1.0]), (4, *good)]
    profiles = spark.createDataFrame(rows, "shopper_id long, start_date string, p_buy_by_year array<double>, p_invoice_by_nth array<double>, "
                                           "p_device_by_nth array<double>, refill_count_probs array<double>")
    got = {(r.shopper_id, r.rule) for r in validate_profiles(profiles, "2025-12-31").collect()}
    assert got == {(2, "bad_start_date"), (3, "start_after_end"), (3, "empty_p_buy_by_year"), (3, "empty_p_invoice_by_nth"),
                   (3, "empty_p_device_by_nth"), (3, "empty_refill_count_probs"), (4, "bad_start_date"), (4, "refill_weights_not_positive")}
