"""Repair of a delivered fact, matching of returns, and continuation of a history, on small made-up tables."""

import datetime as dt
import random

import pytest

from basketry.operators import repair
from basketry.operators.repair import match_returns, repair_sales_fact
from basketry.plans import behaviour

LINE = "invoice_id string, customer_id long, invoice_date date, product_id long, quantity int, revenue double, store_id long"
DAY = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def masters(spark):
    return (spark.createDataFrame([(1,), (2,), (3,)], "shopper_id long"),
            spark.createDataFrame([(7, "DEVICE", 100.0), (8, "REFILL", 5.0)], "product_id long, category string, unit_price double"),
            spark.createDataFrame([(101,), (102,)], "store_id long"))


def test_repair_accounts_for_every_line(spark, masters):
    def line(customer, number, product=8, store=101, quantity=1, day=DAY, stamp="20240301"):
        return (f"{customer}-{stamp}-{number}", customer, day, product, quantity, None, store)

    twice = [line(1, "000001"), line(1, "000002"), line(1, "000002")] * 2 + [line(1, "000001")] * 2
    once = [line(2, "000001"), line(2, "000001")]  # one distinct row: two equal purchases
    mended = [line(3, "000001", store=None, day=dt.date(2024, 2, 20)), line(3, "000001", store=102, quantity=-1)]
    bad = [line(3, "1"), line(3, "000003", stamp="20240230"), line(9, "000001", product=99, store=5),
           ("4-20240301-000001", 3, DAY, 8, 1, 0.0, 101)]
    rows = twice + once + mended + bad
    fact = repair_sales_fact(spark.createDataFrame(rows, LINE), *masters)
    lines, quarantine, undone = fact.lines.collect(), fact.quarantine.collect(), fact.undone.collect()
    assert len(lines) + len(quarantine) + sum(r.dropped_lines for r in undone) == len(rows)
    assert [tuple(r) for r in undone] == [(1, 4)]
    assert sorted((r.invoice_id, str(r.invoice_date), r.revenue, r.store_id) for r in lines if r.customer_id == 3) == [
        ("3-20240301-000001", "2024-03-01", -5.0, 102), ("3-20240301-000001", "2024-03-01", 5.0, 102)]
    assert sum(r.customer_id == 2 for r in lines) == 2
    assert sorted(r.reasons for r in quarantine) == [["bad_id"]] * 3 + [["unknown_customer", "unknown_product", "unknown_store"]]


def test_ids_that_hold_the_delivered_date_are_compared_instead_of_parsed(spark, monkeypatch):
    def dates(rows):
        ids = spark.createDataFrame(rows, "invoice_id string, customer_id long, invoice_date date")
        return [r[0] for r in ids.select(repair.invoice_id_date()).collect()]

    def line(tail, customer=5, day=DAY):
        return f"{customer}-{tail}", customer, day

    agreeing = [line("20240301-000001"), line("20240301-1234567"), line("20240301-000001", customer=-5)]
    long_number, other_day = line("20240301-" + "0" * 30), line("20240229-000001")
    # Made-up ids with one fault each.
    faulty = [line(tail) for tail in (
        "20240301-00001", "20240301-", "20240301-+00001", "20240301- 000001", "20240301-000001 ", "20240301-00001.5", "20240301-000001\n",
        "20240301-x-000001", "20240301--000001", "20240230-000001", "2024031-000001")]
    faulty += [("6-20240301-000001", 5, DAY), ("20240301-000001", None, DAY), line("9990301-000001", day=dt.date(999, 3, 1))]
    assert dates([*agreeing, long_number, other_day, line("20240301-000001", day=None), *faulty]) == \
        [DAY] * 4 + [dt.date(2024, 2, 29), DAY] + [None] * len(faulty)
    monkeypatch.setattr(repair, "DATE_AND_NUMBER", "never")
    assert dates([*agreeing, other_day]) == [DAY] * 3 + [None]


def test_repair_joins_exceptions_instead_of_the_customer_master(spark, masters, monkeypatch):
    shipped = []
    monkeypatch.setattr(repair, "lookup", lambda df: shipped.append(set(df.columns) & {"customer_id"} and df.count()) or df)
    shoppers = spark.range(1, 500).withColumnRenamed("id", "shopper_id")
    rows = [(f"{c}-20240301-000001", c, DAY, 8, 1, 0.0, 101) for c in range(1, 502)]
    fact = repair_sales_fact(spark.createDataFrame(rows, LINE), shoppers, *masters[1:])
    assert max(map(int, filter(None, shipped))) == 2
    assert fact.lines.count() == 499 and {r.customer_id for r in fact.quarantine.collect()} == {500, 501}


def test_repair_counts_copies_only_where_a_customer_may_be_written_twice(spark, masters, monkeypatch):
    sizes, write = {}, repair.written
    monkeypatch.setattr(repair, "written", lambda df, name: sizes.setdefault(name, df.count()) and None or write(df, name))
    # Made-up lines: customer 1 is written twice, customer 2 has pairs of equal lines and one more line.
    rows = [(f"{c}-20240301-{n:06}", c, DAY, 8, 1, 0.0, 101) for c in (1, 2) for n in range(50) for _ in "ab"]
    rows.append(("2-20240301-000099", 2, DAY, 8, 1, None, None))
    fact = repair_sales_fact(spark.createDataFrame(rows, LINE), *masters)
    assert fact.lines.count() == 151 and [tuple(r) for r in fact.undone.collect()] == [(1, 50)]
    assert max(sizes.values()) == 50


def test_reminders_write_only_shoppers_whose_refill_is_due(spark, masters, monkeypatch):
    sizes, write = [], behaviour.written
    monkeypatch.setattr(behaviour, "written", lambda df, name: sizes.append(df.count()) or write(df, name))
    # Made-up shoppers: the first two buy every 10 and every 5 or 15 days, the third stopped long ago.
    days = {1: [0, 10, 20, 30], 2: [0, 5, 20, 25, 25, 40], 3: [-300, -290]}
    rows = [(f"{c}-x-{i}", c, DAY + dt.timedelta(d), 8, 1, 5.0, 101) for c, ds in days.items() for i, d in enumerate(ds)]
    people = spark.createDataFrame([(c, "a@b.example", "123", 1, 0, 1) for c in days],
                                   "shopper_id long, email string, phone string, email_opt_in int, sms_opt_in int, call_opt_in int")
    got = behaviour.refill_reminders(spark.createDataFrame(rows, LINE), people, masters[1], "2024-04-11").collect()
    assert sorted(tuple(r)[:5] for r in got) == [(2, dt.date(2024, 4, 10), 10.0, dt.date(2024, 4, 20), 8)]
    assert sizes == [1]


def test_returns_take_the_latest_free_purchase(spark):
    r = random.Random(3)
    rows = [(f"{c}-{d:03}-{r.randrange(3)}", c, DAY + dt.timedelta(d), p, r.choice([1, 1, 2, -1, -1, 0]))
            for c, p, d in ((r.randrange(3), r.randrange(2), r.randrange(40)) for _ in range(400))]
    got = match_returns(spark.createDataFrame(rows, LINE.split(", revenue")[0])).collect()
    want, free = [], {}
    for invoice, c, day, p, quantity in sorted(rows, key=lambda x: (x[2], x[4] < 0, x[0])):
        if quantity > 0:
            free.setdefault((c, p), []).append((invoice, day))
        elif quantity < 0:
            bought, on = free[c, p].pop() if free.get((c, p)) else (None, None)
            want.append((c, p, invoice, day, bought, on, (day - on).days if on else None))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert any(x[4] is None for x in want)


def test_demand_forecast_of_a_known_year(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    lines, products = read("invoice_lines"), read("product_master")
    forecast = behaviour.refill_demand_forecast(lines.where("invoice_date < '2025-01-01'"), products, read("stores"), "2025-01-01")
    expected = {r.month: r.units for r in forecast.groupBy("month").agg({"units": "sum"}).toDF("month", "units").collect()}
    sold = lines.where("quantity > 0 and invoice_date >= '2025-01-01' and store_id is not null") \
        .join(products.where("category = 'REFILL'"), "product_id").count()
    assert len(expected) == 12 and min(expected.values()) > 0
    assert abs(sum(expected.values()) / sold - 1) < 0.25


def test_demand_forecast_takes_a_missing_store_from_the_invoice(spark, masters):
    _, products, stores = masters
    stores = stores.selectExpr("*", "date(null) AS closed_on")
    day = dt.date(2024, 6, 1)
    lines = [("1-20240601-000001", 1, day, 8, 2, 0.0, None), ("1-20240601-000001", 1, day, 7, 1, 0.0, 101),
             ("2-20240601-000001", 2, day, 8, 3, 0.0, 101), ("3-20240601-000001", 3, day, 8, 4, 0.0, None)]
    forecast = behaviour.refill_demand_forecast(spark.createDataFrame(lines, LINE), products, stores, "2025-01-01")
    assert {(r.product_id, r.store_id, r.last_year_units) for r in forecast.collect()} == {(8, 101, 5)}
