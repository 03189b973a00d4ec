"""Look-alike sales: distributions against the history they imitate, and rules that hold for every row."""

import os

import numpy as np
import pandas as pd

from basketry.operators.repair import repair_sales_fact
from basketry.plans import lookalike
from basketry.plans.lookalike import generate_lookalike_sales
from basketry.sources.tables import read_table, written


def apart(a, b):
    """Largest difference between the shares of cases up to any value."""
    at = np.union1d(a, b)
    share = lambda x: np.searchsorted(np.sort(x), at, "right") / len(x)
    return np.abs(share(a) - share(b)).max()


def shapes(df, n):
    inv = df.groupby(["customer_id", "invoice_id"], as_index=False).agg(
        day=("day", "min"), lines=("day", "size"), store=("store_id", "min")).sort_values(["customer_id", "day"])
    counts = np.zeros(n)
    per = inv.groupby("customer_id").size().to_numpy()
    counts[:len(per)] = per
    return {"invoices": counts, "gaps": inv.groupby("customer_id")["day"].diff().dropna().to_numpy(),
            "lines": inv["lines"].to_numpy(), "days": inv["day"].to_numpy()}, inv["store"].value_counts(normalize=True)


def rhythms(df):
    days = df.drop_duplicates(["customer_id", "day"]).sort_values("day").groupby("customer_id")["day"].apply(list)
    return {tuple(np.diff(d)) for d in days if len(d) >= 10}


def test_lookalike_sales_resemble_the_history(spark, data_root):
    tables = [read_table(spark, os.path.join(data_root, "sf0.1"), t) for t in ("invoice_lines", "shoppers", "product_master", "stores")]
    n, lines = tables[1].count(), written(repair_sales_fact(*tables).lines, "history")
    new, old = generate_lookalike_sales(lines, tables[1], tables[2], n, 42).toPandas(), lines.toPandas()
    for df in (new, old):
        df["day"] = (pd.to_datetime(df["invoice_date"]) - pd.Timestamp("2015-01-01")).dt.days
    (got, stores), (want, old_stores) = shapes(new, n), shapes(old, n)
    assert {k: round(apart(got[k], want[k]), 3) for k in got if apart(got[k], want[k]) > 0.05} == {}
    assert stores.sub(old_stores, fill_value=0).abs().max() < 0.01
    share = lambda df: df["product_id"].value_counts(normalize=True)
    assert share(new).sub(share(old), fill_value=0).abs().max() < 0.01
    assert abs((new.quantity < 0).mean() - (old.quantity < 0).mean()) < 0.002
    assert not rhythms(new) & rhythms(old)

    assert new.customer_id.between(1, n).all() and set(new.quantity) == {1, -1}
    per = new.groupby("invoice_id")
    assert (per[["day", "quantity", "customer_id"]].nunique() == 1).all().all() and (per["store_id"].nunique() <= 1).all()
    number = new.drop_duplicates("invoice_id").assign(k=lambda d: d.invoice_id.str[-6:].astype(int)).sort_values(["customer_id", "k"])
    assert (number.groupby("customer_id").cumcount() + 1 == number.k).all()
    assert (number.groupby("customer_id")["day"].diff().fillna(0) >= 0).all()
    # At no time has a customer returned more of a product than it had bought on earlier days.
    moves = new.sort_values(["day", "quantity"])
    assert (moves.groupby(["customer_id", "product_id"])["quantity"].cumsum() >= 0).all()


def test_lookalike_sales_without_a_history(spark, small_dir):
    tables = [read_table(spark, small_dir, t) for t in ("invoice_lines", "shoppers", "product_master", "stores")]
    lines = repair_sales_fact(tables[0].limit(0), *tables[1:]).lines
    assert generate_lookalike_sales(lines, tables[1], tables[2], 5, 1).count() == 0


def test_lookalike_purchases_are_drawn_once(spark, small_dir, monkeypatch):
    plans, write = {}, lookalike.written
    monkeypatch.setattr(lookalike, "written", lambda df, name: plans.update(
        {name: df._jdf.queryExecution().optimizedPlan().toString()}) or write(df, name))
    tables = [read_table(spark, small_dir, t) for t in ("invoice_lines", "shoppers", "product_master", "stores")]
    generate_lookalike_sales(repair_sales_fact(*tables).lines, tables[1], tables[2], 5, 1)
    assert plans["moves"].count("posexplode(products") == 1
