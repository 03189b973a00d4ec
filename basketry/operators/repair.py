"""Repair of delivered invoice lines before they are used as a sales fact."""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.joins import lookup
from basketry.functions.keys import group_number, repeat_rows, running_total
from basketry.sources.tables import written

# Date and number of an invoice id, which follow the customer.
DATE_AND_NUMBER = r"^[0-9]{8}-[0-9]{6,}\z"
FACT_COLUMNS = ["invoice_id", "customer_id", "invoice_date", "product_id", "quantity", "revenue", "store_id"]


class RepairedFact(NamedTuple):
    """Outputs of ``repair_sales_fact``; the rows of all three add up to the input."""

    lines: DataFrame
    # Input columns as delivered, and ``reasons``.
    quarantine: DataFrame
    # Customers that were written twice: ``customer_id`` and ``dropped_lines``.
    undone: DataFrame


def invoice_id_date() -> F.Column:
    """The date in an ``invoice_id`` of the form customer_id-yyyyMMdd-number, else NULL.

    Most ids hold the line's ``invoice_date``. That takes a comparison; only other ids are parsed.
    """
    day, customer, one = F.col("invoice_date"), F.col("customer_id").cast("string"), F.lit("1")
    digits = F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    number = F.substring_index("invoice_id", "-", -1)
    same = F.col("invoice_id") == F.concat(customer, F.lit("-"), digits.cast("string"), F.lit("-"), number)
    # Between two ones a cast accepts digits alone, and six of them make at least 10^7.
    same &= (F.concat(one, number, one).try_cast("bigint") >= 10**7) & F.year(day).between(1000, 9999)

    tail = F.substring_index("invoice_id", "-", -2)
    parsed = F.concat_ws("-", F.substring(tail, 1, 4), F.substring(tail, 5, 2), F.substring(tail, 7, 2))
    own = F.col("invoice_id") == F.concat(customer, F.lit("-"), tail)
    return F.when(same, day).when(own & tail.rlike(DATE_AND_NUMBER), parsed.try_cast("date"))


def repair_sales_fact(lines: DataFrame, shoppers: DataFrame, products: DataFrame, stores: DataFrame) -> RepairedFact:
    """Undo customers written twice, mend dates and stores, price the lines, and set aside those without valid keys.

    A customer was written twice when it has several distinct rows and each
    occurs an even number of times; half of the copies go. Other equal rows
    are real purchases. A line's date is the one in its invoice id, a missing store
    the smallest on the same invoice, and revenue is quantity x unit price.

    Equal rows are counted only for customers that may have been written twice:
    the hashes of all their rows cancel out. The other lines are read in place
    and never shuffled.
    Only exceptions are joined to the lines: customers written twice or
    missing from the master, and stores found for lines without one.
    """
    master = shoppers.select(F.col("shopper_id").alias("customer_id"), F.lit(True).alias("_known"))
    apart = lines.where("customer_id is not null").groupBy("customer_id").agg((F.bit_xor(F.xxhash64(*lines.columns)) == 0).alias("_even")) \
        .join(master, "customer_id", "left").select("customer_id", "_even", F.col("_known").isNull().alias("_stranger"))
    apart = written(apart.where("_even or _stranger"), "customers_apart")
    counted = written(lines.join(lookup(apart.where("_even").select("customer_id")), "customer_id", "left_semi")
                      .groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies")), "line_copies")
    undone = written(counted.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("_copies") % 2).alias("_odd"), F.sum(F.expr("_copies div 2")).alias("dropped_lines"))
        .where("_rows > 1 and _odd = 0").select("customer_id", "dropped_lines"), "undone_customers")
    twice = lookup(undone.select("customer_id"))
    halved = counted.join(twice, "customer_id", "left_semi").withColumn("_copies", F.expr("_copies div 2"))
    kept = lines.join(twice, "customer_id", "left_anti").unionByName(repeat_rows(halved, "_copy").drop("_copy"))

    storeless = lookup(written(lines.where("store_id is null").select("invoice_id").distinct(), "storeless_invoices"))
    found = written(lines.where("store_id is not null").join(storeless, "invoice_id", "left_semi")
                    .groupBy(F.col("invoice_id").alias("_lacking")).agg(F.min("store_id").alias("_found")), "found_stores")

    df = kept.withColumns({"_date": invoice_id_date(), "_lacking": F.when(F.col("store_id").isNull(), F.col("invoice_id"))})
    df = df.join(lookup(apart.where("_stranger").select("customer_id", "_stranger")), "customer_id", "left") \
        .join(lookup(found), "_lacking", "left").withColumn("_store", F.coalesce("store_id", "_found"))
    df = (df.join(lookup(products.select("product_id", F.col("unit_price").alias("_price"))), "product_id", "left")
          .join(lookup(stores.select(F.col("store_id").alias("_store"), F.lit(True).alias("_known_store"))), "_store", "left"))
    checks = {"bad_id": F.col("_date").isNull(),
              "unknown_customer": F.col("customer_id").isNull() | F.coalesce("_stranger", F.lit(False)),
              "unknown_product": F.col("_price").isNull(),
              "unknown_store": F.col("_store").isNotNull() & F.col("_known_store").isNull()}
    # A sum stays behind the joins as a whole, so the date is taken from the id once per line.
    faults = reduce(add, [c.cast("int") for c in checks.values()])
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))

    good = df.where(faults == 0).select(
        "invoice_id", "customer_id", F.col("_date").alias("invoice_date"), "product_id", "quantity",
        (F.col("quantity") * F.col("_price")).alias("revenue"), F.col("_store").alias("store_id"))
    return RepairedFact(good, df.where(faults > 0).select(*lines.columns, reasons.alias("reasons")), undone)


def match_returns(lines: DataFrame) -> DataFrame:
    """Pair every returned line with the latest purchase before it that no earlier return has taken.

    One row per line with a negative quantity; the purchase is NULL when none
    is left. Lines count as one each. Within a day purchases come before returns.

    Purchases stack up and returns take them off. A return therefore takes the
    purchase that brought the customer's stock of the product to the level
    that the return finds, and at each level purchases and returns alternate.
    Levels come from running totals over all tasks, so no history is gathered.
    """
    key = ["customer_id", "product_id"]
    returned = lookup(written(lines.where("quantity < 0").select(*key).distinct(), "returned_products"))
    moves = lines.where("quantity != 0").join(returned, key, "left_semi").select(
        *key, "invoice_date", "invoice_id", (F.col("quantity") < 0).alias("_return"),
        F.signum("quantity").cast("bigint").alias("_change"))
    moves = written(moves, "stock_moves")
    order = ["invoice_date", "_return", "invoice_id"]
    moves = running_total(moves, key, order, "_change", "_stock", source=moves)
    moves = moves.withColumn("_level", F.when(F.col("_return"), F.col("_stock")).otherwise(F.col("_stock") + 1))
    level = [*key, "_level"]
    moves = written(moves, "stock_levels")
    moves = written(group_number(moves, level, order, "_n", source=moves), "stock_turns")
    bought = moves.where("not _return").select(
        *level, (F.col("_n") + 1).alias("_n"), F.col("invoice_id").alias("purchase_invoice_id"),
        F.col("invoice_date").alias("purchase_date"))
    return moves.where("_return").join(bought, [*level, "_n"], "left").select(
        *key, F.col("invoice_id").alias("return_invoice_id"), F.col("invoice_date").alias("return_date"),
        "purchase_invoice_id", "purchase_date", F.datediff("invoice_date", "purchase_date").alias("days_kept"))
