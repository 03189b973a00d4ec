"""Sales of invented customers that behave like a delivered history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.draws import pick_index, uniform
from basketry.functions.joins import lookup
from basketry.functions.keys import group_number
from basketry.operators.baskets import number_invoices
from basketry.operators.numbering import number_by_order
from basketry.operators.repair import FACT_COLUMNS, match_returns
from basketry.sources.tables import written

# How far a gap between two purchase days may move within a customer's history, in purchase days.
REACH = 8
# Baskets come from the same purchase day of another history, counted up to this one: later ones hold fewer devices.
STAGES = 12
# A customer with fewer purchase days than this may share its rhythm with a real shopper by chance.
TELLING_DAYS = 10


def _rhythms(lines: DataFrame) -> DataFrame:
    """Digest of the days between the invoice dates of every customer with ``TELLING_DAYS`` dates or more."""
    days = lines.select("customer_id", "invoice_date").repartition("customer_id").distinct().groupBy("customer_id") \
        .agg(F.array_sort(F.collect_list("invoice_date")).alias("_days")).where(F.size("_days") >= TELLING_DAYS)
    since_first = F.transform("_days", lambda d: F.datediff(d, F.col("_days")[0]).cast("string"))
    return days.select("customer_id", F.sha2(F.array_join(since_first, ","), 256).alias("_rhythm"),
                       F.col("_days")[TELLING_DAYS - 2].alias("_until"))


def generate_lookalike_sales(lines: DataFrame, shoppers: DataFrame, products: DataFrame, n: int, seed: int) -> DataFrame:
    """Sales of customers 1..n, shaped like the repaired sales ``lines`` of ``shoppers``.

    Each customer takes the number of purchase days of a drawn shopper, who may have none, with the days
    between them in another order. Each invoice takes store and products from an invoice of any shopper at
    the same stage. Lines are returned as often, and after as many days, as in the history; each return
    reverses one earlier line. A customer whose rhythm still equals a shopper's keeps its first nine days only.

    A shopper's purchase days, at most one row per calendar day, and an invoice's products must fit in a task.
    """
    spark = lines.sparkSession
    in_order = Window.partitionBy("customer_id").orderBy("invoice_date")
    # Dealt by customer once, for the baskets and for the order of their days.
    baskets = lines.where("quantity > 0").select("customer_id", "invoice_id", "invoice_date", "store_id", "product_id") \
        .repartition("customer_id").groupBy("customer_id", "invoice_id").agg(
            F.min("invoice_date").alias("invoice_date"), F.min("store_id").alias("store_id"),
            F.sort_array(F.collect_list("product_id")).alias("products"))
    baskets = written(baskets.withColumn("_day", F.dense_rank().over(in_order)), "baskets")
    days = written(baskets.select("customer_id", "invoice_date", "_day").repartition("customer_id")
                   .groupBy("customer_id", "invoice_date", "_day").agg(F.count(F.lit(1)).alias("_invoices"))
                   .withColumn("_gap", F.datediff("invoice_date", F.lag("invoice_date").over(in_order))), "purchase_days")
    stage = F.least("_day", F.lit(STAGES)).alias("_stage")
    donors = written(group_number(baskets.select(stage, "customer_id", "invoice_id", "store_id", "products"), ["_stage"],
                                  [F.col("customer_id"), F.col("invoice_id")], "_pick").drop("customer_id", "invoice_id"), "donors")
    sizes = lookup(donors.groupBy("_stage").agg(F.count(F.lit(1)).alias("_size")))

    templates = written(number_by_order(shoppers.select(F.col("shopper_id").alias("_shopper")), [F.col("_shopper")], "_template"),
                        "templates")
    customers = spark.range(1, n + 1).select(
        F.col("id").alias("_new"), (pick_index(uniform(seed, "template", "id"), F.lit(templates.count())) + 1).alias("_template"))
    theirs = customers.join(templates, "_template").join(days.withColumnRenamed("customer_id", "_shopper"), "_shopper")
    place = F.when(F.col("_day") == 1, 0.0).otherwise(F.col("_day") + REACH * uniform(seed, "gap", "_new", "_day"))
    moved = Window.partitionBy("_new").orderBy("_place", "_day")
    passed = F.sum(F.coalesce("_gap", F.lit(0))).over(moved).cast("int")
    dates = theirs.withColumn("_place", place).select(
        F.col("_new").alias("customer_id"), "_invoices", F.row_number().over(moved).alias("_day"),
        F.date_add(F.min("invoice_date").over(Window.partitionBy("_new")), passed).alias("invoice_date"))
    invoices = dates.select("customer_id", "invoice_date", "_day", stage, F.explode(F.sequence(F.lit(1), F.col("_invoices").cast("int"))).alias("_k")) \
        .join(sizes, "_stage") \
        .withColumn("_pick", F.floor(uniform(seed, "basket", "customer_id", "_day", "_k") * F.col("_size")) + 1)
    bought = invoices.join(donors, ["_stage", "_pick"]).select(
        "customer_id", "invoice_date", "store_id", F.concat_ws("-", "_day", "_k").alias("invoice_id"),
        F.posexplode("products").alias("_line", "product_id"))

    # One number, one date and at most 101 quantiles.
    sold, returned, end = lines.agg(F.count_if(F.col("quantity") > 0), F.count_if(F.col("quantity") < 0), F.max("invoice_date")).first()
    kept = match_returns(lines).agg(F.percentile_approx("days_kept", [k / 100 for k in range(101)], 10_000)).first()[0] or [1]
    key = ["customer_id", "invoice_id", "_line"]
    after = F.greatest(F.element_at(F.lit(kept), pick_index(uniform(seed, "kept", *key), F.lit(len(kept))) + 1), F.lit(1)).cast("int")
    # A line and its return come from one row, so the purchases are drawn once.
    back = F.when(uniform(seed, "return", *key) < returned / max(sold, 1), F.date_add("invoice_date", after))
    purchase = F.struct("invoice_date", "invoice_id", F.lit(1).alias("quantity"))
    reversal = F.struct(F.col("_back").alias("invoice_date"), F.concat("invoice_id", F.lit("-"), F.date_format("_back", "yyyyMMdd"), F.lit("r"))
                        .alias("invoice_id"), F.lit(-1).alias("quantity"))
    both = F.when(F.col("_back") <= F.lit(end), F.array(purchase, reversal)).otherwise(F.array(purchase))
    moves = written(bought.withColumn("_back", back).select("customer_id", "store_id", "product_id", F.inline(both)), "moves")

    known = _rhythms(moves).join(_rhythms(lines).select("_rhythm"), "_rhythm", "left_semi").select("customer_id", "_until")
    moves = moves.join(lookup(written(known, "known_rhythms")), "customer_id", "left") \
        .where("_until is null or invoice_date <= _until")
    numbers = number_invoices(moves).select("customer_id", F.col("old_invoice_id").alias("invoice_id"), "new_invoice_id")
    return moves.join(numbers, ["customer_id", "invoice_id"]).join(lookup(products.select("product_id", "unit_price")), "product_id") \
        .withColumns({"invoice_id": F.col("new_invoice_id"), "revenue": F.col("quantity") * F.col("unit_price")}).select(*FACT_COLUMNS)
