"""Basket jobs over a delivered fact, the restartable sales run and the whole dataset, checked by their laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from basketry.operators.profiles import load_shopper_profiles
from basketry.plans import runs
from basketry.sources.tables import read_table

END = "2025-12-31"


def ids_of(spark, folder, category):
    products = read_table(spark, folder, "product_master", ["product_id", "category"])
    return {r.product_id for r in products.where(F.col("category") == category).collect()}


def test_draw_refills_and_addons_use_their_pools(spark, small_dir):
    refills = runs.draw_refills(spark, small_dir).collect()
    refill_ids = ids_of(spark, small_dir, "REFILL")
    assert refills
    for r in refills:
        assert len(r.refill_product_ids) == r.refill_count
        assert (r.refill_count > 0) == r.has_refills
        assert set(r.refill_product_ids) <= refill_ids
    addons = runs.draw_addons(spark, small_dir).collect()
    assert {(r.customer_id, r.invoice_id) for r in addons} == {(r.customer_id, r.invoice_id) for r in refills}
    acc, spare = ids_of(spark, small_dir, "ACCESSORY"), ids_of(spark, small_dir, "SPARE_PART")
    assert all(r.accessory_id is None or r.accessory_id in acc for r in addons)
    assert all(r.spare_part_id is None or r.spare_part_id in spare for r in addons)


def test_explode_lines_keeps_invoice_store_date_and_line_order(spark, small_dir):
    lines = runs.explode_lines(spark, small_dir).collect()
    per_invoice = {}
    for r in lines:
        per_invoice.setdefault(r.invoice_id, []).append(r)
    devices = ids_of(spark, small_dir, "DEVICE")
    for rows in per_invoice.values():
        assert sorted(r.line_no for r in rows) == list(range(1, len(rows) + 1))
        assert len({(r.customer_id, r.invoice_date, r.store_id) for r in rows}) == 1
        assert all(r.quantity == 1 and r.revenue == 0.0 for r in rows)
        dev = [r.line_no for r in rows if r.product_id in devices]
        assert dev in ([], [1])
    flags = {(r.customer_id, r.seq): r.has_device for r in runs.flag_devices(spark, small_dir).collect()}
    assert sum(flags.values()) == sum(1 for r in lines if r.product_id in devices)
