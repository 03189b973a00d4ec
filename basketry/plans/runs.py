"""Runnable jobs over a folder of input tables: ``job(spark, base_dir) -> DataFrame``.

Each function reads the tables it needs from ``base_dir`` (one Parquet data
set per table), applies the library's operators with the default parameters
and seed, and returns the result lazily.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.arrays import weighted_position
from basketry.functions.dates import as_date
from basketry.functions.draws import pick_index, uniform
from basketry.functions.keys import dealt
from basketry.operators import attribute_lists, baskets, catalog, customers, lifecycle, numbering, pricing, profiles
from basketry.operators import repair, sampling
from basketry.plans import customers as customer_plans
from basketry.plans import items as item_plans
from basketry.plans import behaviour, models, release, reports
from basketry.plans.dataset import DatasetSettings
from basketry.plans.dataset import generate_dataset as build_dataset
from basketry.plans.lookalike import generate_lookalike_sales as imitate_sales
from basketry.plans.sales import extend_sales, generate_sales_in_batches, simulate_sales
from basketry.sources import csv_io
from basketry.sources.tables import INPUT_POSITION, new_run_dir, read_table, table_path
from basketry.streaming import arrivals

SEED = 42
START = "2015-01-01"
END = "2025-12-31"
# The year after the delivered history.
NEXT_START, NEXT_END = "2026-01-01", "2026-12-31"
SAMPLE_COUNTS = {"device": 5, "accessory": 10, "spare_part": 8, "bulk_refill": 1}
REFILL_QUOTA_TOTAL = 74
TAGGED_COLUMNS = ["product_name", "brand", "category", "gramm_g", "is_bulk", "scent", "template", "suffix", "pool"]


FACT_BATCHES = 4
SALES_BATCHES = 4


def _t(spark, base_dir, name, cols=None):
    return read_table(spark, base_dir, name, cols)


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one output of a job under its folder and read it back."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _valid_profiles(spark, base_dir) -> DataFrame:
    valid, _ = profiles.load_shopper_profiles(_t(spark, base_dir, "shopper_profiles"), END)
    return valid


# Catalog and pricing.

def expand_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.expand_variants(_t(spark, base_dir, "catalog_variants"))


def explicit_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.explicit_variants(_t(spark, base_dir, "catalog_variants"))


def build_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.build_universe(_t(spark, base_dir, "catalog_variants"))


def universe_from_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Universe of a planned catalog, kept as attribute lists and listed bulk refills."""
    return attribute_lists.universe_of_tables(_t(spark, base_dir, "catalog_lists"), _t(spark, base_dir, "bulk_refills"))


def tag_pools(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.tag_pools(_t(spark, base_dir, "catalog_variants")).select(*TAGGED_COLUMNS)


def check_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    tagged = catalog.tag_pools(_t(spark, base_dir, "catalog_variants"))
    return sampling.check_capacity(tagged, {**SAMPLE_COUNTS, "refill": REFILL_QUOTA_TOTAL})


def _refill_pool(spark, base_dir):
    return catalog.tag_pools(_t(spark, base_dir, "catalog_variants")).where(F.col("pool") == "refill")


def allocate_quotas(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.allocate_quotas(_refill_pool(spark, base_dir), REFILL_QUOTA_TOTAL)


def sample_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    tagged = catalog.tag_pools(_t(spark, base_dir, "catalog_variants"))
    drawn = sampling.sample_exact(tagged, SAMPLE_COUNTS, SEED)
    return drawn.select("product_name", "brand", "category", "gramm_g", "is_bulk", "pool")


def sample_by_quota(spark: SparkSession, base_dir: str) -> DataFrame:
    pool = _refill_pool(spark, base_dir)
    quotas = sampling.allocate_quotas(pool, REFILL_QUOTA_TOTAL)
    drawn = sampling.sample_by_quota(pool, quotas, SEED)
    return drawn.select("brand", "slot", "product_name", "category", "gramm_g", "is_bulk")


def range_base_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.range_base_price(_t(spark, base_dir, "catalog_variants"), _t(spark, base_dir, "price_ranges"), SEED)


def tiered_base_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.tiered_base_price(_t(spark, base_dir, "catalog_variants"))


def price_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.price_items(_t(spark, base_dir, "catalog_variants"), _t(spark, base_dir, "price_ranges"),
                               _t(spark, base_dir, "brand_multipliers"), SEED)


def price_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_plans.price_catalog(_t(spark, base_dir, "catalog_variants"), _t(spark, base_dir, "price_ranges"),
                                    _t(spark, base_dir, "brand_multipliers"), SEED)


def shuffle_and_number(spark: SparkSession, base_dir: str) -> DataFrame:
    return numbering.shuffle_and_number(_t(spark, base_dir, "catalog_variants"), SEED, "variant_seq")


def generate_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product master, written and read back."""
    items = item_plans.generate_items(_t(spark, base_dir, "catalog_variants"), _t(spark, base_dir, "price_ranges"),
                                      _t(spark, base_dir, "brand_multipliers"), SEED,
                                      {**SAMPLE_COUNTS, "refill": REFILL_QUOTA_TOTAL})
    return _written(items, new_run_dir(spark, "items"), "product_master")


# Customers and profiles.

def random_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    shoppers = _t(spark, base_dir, "shoppers", ["shopper_id"])
    return customers.random_dates(shoppers, START, END, SEED, "shopper_id").select("shopper_id", "u", "created_at")


def mask_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["shopper_id", "first_name", "last_name", "email", "phone"]
    df = customers.mask_fields(_t(spark, base_dir, "shoppers", cols), customers.DEFAULT_KEEP, SEED, "shopper_id")
    return df.select("shopper_id", "u_first", "u_last", "u_email", "u_phone", *cols[1:])


def conditional_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    df = customers.conditional_flags(_t(spark, base_dir, "shoppers", ["shopper_id", "email", "phone"]),
                                     customers.DEFAULT_CONSENT, SEED, "shopper_id")
    return df.select("shopper_id", "u_email", "u_sms", "u_call", "email_opt_in", "sms_opt_in", "call_opt_in")


def synthesize_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    df = customers.synthesize_contacts(_t(spark, base_dir, "shoppers", ["shopper_id", "locale"]),
                                       _t(spark, base_dir, "contact_words"), SEED, "shopper_id")
    return df.select("shopper_id", "locale", "first_name", "last_name", "email", "phone")


def number_by_order(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _t(spark, base_dir, "shoppers", ["shopper_id", "signup_date"])
    return numbering.number_by_order(df, [F.col("signup_date").asc_nulls_last(), F.col("shopper_id")],
                                     "customer_seq")


def generate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many customers as the shoppers table has rows, so the run grows with the input."""
    n = _t(spark, base_dir, "shoppers", ["shopper_id"]).count()
    return customer_plans.generate_customers(spark, _t(spark, base_dir, "contact_words"), n, START, END, SEED)


def pseudonymize_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_plans.pseudonymize_customers(_t(spark, base_dir, "shoppers"),
                                                 _t(spark, base_dir, "contact_words"), SEED)


def assign_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.assign_profiles(_t(spark, base_dir, "shoppers", ["shopper_id", "signup_date"]),
                                    _t(spark, base_dir, "profile_menus"), SEED)


def validate_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.validate_profiles(_t(spark, base_dir, "shopper_profiles"), END)


def load_shopper_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid profiles, written beside the quarantine of the others with their rules, and read back."""
    folder = new_run_dir(spark, "profiles")
    valid, quarantine = profiles.load_shopper_profiles(_t(spark, base_dir, "shopper_profiles"), END, folder)
    _written(quarantine, folder, "quarantine")
    return _written(valid, folder, "valid")


# Lifecycle.

def churn_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    cut = lifecycle.churn_cutoff(_valid_profiles(spark, base_dir), END, SEED)
    return cut.select("shopper_id", "u", "loss_offset", "last_active_date")


def expand_days(spark: SparkSession, base_dir: str) -> DataFrame:
    cut = lifecycle.churn_cutoff(_valid_profiles(spark, base_dir), END, SEED)
    cut = lifecycle.spread(cut.select("shopper_id", "start_date", "last_active_date"), "shopper_id")
    return lifecycle.expand_days(cut).select("shopper_id", "day")


def tenure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = _t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_date"]).distinct()
    prof = _valid_profiles(spark, base_dir).select(
        F.col("shopper_id").alias("customer_id"), "start_date", "p_buy_by_year")
    df = pairs.join(prof, "customer_id")
    return df.select("customer_id", "invoice_date",
                     lifecycle.tenure_year(F.col("start_date"), F.col("invoice_date")).alias("tenure_year"),
                     lifecycle.tenure_rate_col(day="invoice_date").alias("rate"))


def draw_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    cut = lifecycle.churn_cutoff(_valid_profiles(spark, base_dir), END, SEED).drop("u")
    return lifecycle.draw_invoices(lifecycle.spread(cut, "shopper_id"), SEED).select("shopper_id", "day", "u", "n_invoices")


def expected_customer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.expected_activity(_valid_profiles(spark, base_dir), END)


def activity_parity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_id"])
    return reports.activity_parity_check(_valid_profiles(spark, base_dir), lines, END)


# Invoices and baskets over the delivered fact.

def index_pools(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.index_pools(_t(spark, base_dir, "product_master"), _t(spark, base_dir, "stores"))


def pick_from_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    invoices = _t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_id"]).distinct()
    pools = baskets.index_pools(None, _t(spark, base_dir, "stores"))
    return baskets.pick_from_pool(invoices, pools, SEED, ["customer_id", "invoice_id"]) \
        .select("customer_id", "invoice_id", "u", "idx", "store_id")


def number_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.number_invoices(_t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_id", "invoice_date"]))


def weighted_count(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _t(spark, base_dir, "shopper_profiles", ["shopper_id", "refill_count_probs"]).distinct()
    u = uniform(SEED, "refill_count", F.col("shopper_id"), F.col("refill_count_probs").cast("string"))
    df = df.withColumn("u", u)
    return df.withColumn("refill_count", weighted_position(F.col("refill_count_probs"), F.col("u")))


def _profiled_invoices(spark, base_dir):
    """Distinct invoices of the fact whose customer has a valid profile, with the profile and pool sizes."""
    # Dealt by customer once, for the removal of repeats, the join with profiles and all that is gathered per invoice.
    invoices = dealt(_t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_id"]), "customer_id").distinct()
    prof = _valid_profiles(spark, base_dir).withColumnRenamed("shopper_id", "customer_id")
    pools = baskets.index_pools(_t(spark, base_dir, "product_master"))
    sizes = baskets.pool_sizes(pools).first().asDict()
    df = invoices.join(prof, "customer_id").select("*", *[F.lit(int(v)).alias(k) for k, v in sizes.items()])
    return df, pools


def _refill_draws(df, keys):
    has, count = baskets.refill_decision(SEED, keys)
    return df.withColumn("has_refills", has).withColumn("refill_count", count) \
        .withColumn("_refill_idx", baskets.refill_indexes(SEED, keys, F.col("refill_count")))


def draw_refills(spark: SparkSession, base_dir: str) -> DataFrame:
    df, pools = _profiled_invoices(spark, base_dir)
    invoice = ["customer_id", "invoice_id", "has_refills", "refill_count"]
    df = _refill_draws(df, [F.col("customer_id"), F.col("invoice_id")])
    slots = baskets.resolve(df.select(*invoice, F.posexplode_outer("_refill_idx").alias("_slot", "_idx")),
                            pools, "refill", "_idx", "_id")
    # An invoice without refills has one row without a slot, which the list leaves out.
    drawn = F.array_sort(F.collect_list(F.when(F.col("_id").isNotNull(), F.struct("_slot", "_id"))))
    return slots.groupBy(*invoice).agg(F.transform(drawn, lambda x: x["_id"]).alias("refill_product_ids"))


def _addon_draws(df, pools, keys):
    df = df.withColumn("_acc", baskets.addon_index(SEED, keys, "accessory", "p_accessory_invoice")) \
        .withColumn("_spare", baskets.addon_index(SEED, keys, "spare_part", "p_spare_part_invoice"))
    df = baskets.resolve(df, pools, "accessory", "_acc", "accessory_id")
    return baskets.resolve(df, pools, "spare_part", "_spare", "spare_part_id")


def draw_addons(spark: SparkSession, base_dir: str) -> DataFrame:
    df, pools = _profiled_invoices(spark, base_dir)
    df = _addon_draws(df, pools, [F.col("customer_id"), F.col("invoice_id")])
    return df.select("customer_id", "invoice_id", "accessory_id", "spare_part_id")


def _numbered_profiled_invoices(spark, base_dir):
    lines = _t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_id", "invoice_date"])
    numbered = baskets.number_invoices(lines)
    prof = _valid_profiles(spark, base_dir).withColumnRenamed("shopper_id", "customer_id")
    pools = baskets.index_pools(_t(spark, base_dir, "product_master"))
    sizes = baskets.pool_sizes(pools).first().asDict()
    df = numbered.join(prof, "customer_id").select("*", *[F.lit(int(v)).alias(k) for k, v in sizes.items()])
    return df, pools, sizes


def flag_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    df, _, sizes = _numbered_profiled_invoices(spark, base_dir)
    return baskets.flag_devices(df, SEED, sizes["device_n"])


def explode_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    df, pools, sizes = _numbered_profiled_invoices(spark, base_dir)
    devices = baskets.flag_devices(df, SEED, sizes["device_n"]).select("customer_id", "seq", "has_device")
    df = df.join(devices, ["customer_id", "seq"])
    keys = [F.col("customer_id"), F.col("old_invoice_id")]
    df = _refill_draws(df, keys)
    df = df.withColumn("_acc", baskets.addon_index(SEED, keys, "accessory", "p_accessory_invoice")) \
        .withColumn("_spare", baskets.addon_index(SEED, keys, "spare_part", "p_spare_part_invoice"))
    store_pools = baskets.index_pools(None, _t(spark, base_dir, "stores"))
    df = baskets.pick_from_pool(df, store_pools, SEED, ["customer_id", "old_invoice_id"])
    device_idx = F.when(F.col("has_device"), pick_index(uniform(SEED, "pick_device", *keys), F.col("device_n")))
    lines = baskets.basket_lines(device_idx, F.col("_refill_idx"), F.col("_acc"), F.col("_spare"))
    exploded = df.select("new_invoice_id", "customer_id", "invoice_date", "store_id",
                         F.posexplode(lines).alias("_pos", "_line"))
    exploded = exploded.select("*", F.col("_line.pool").alias("_pool"), F.col("_line.idx").alias("_idx"))
    resolved = baskets.resolve(exploded, pools, "_pool", "_idx", "product_id", "inner")
    return resolved.select(
        F.col("new_invoice_id").alias("invoice_id"), "customer_id", "invoice_date",
        F.col("product_id").cast("bigint"), F.lit(1).alias("quantity"), F.lit(0.0).alias("revenue"),
        F.col("store_id").cast("bigint"), (F.col("_pos") + 1).cast("int").alias("line_no"))


def ensure_nonempty(spark: SparkSession, base_dir: str, empty_pools: tuple[str, ...] = ("refill",)) -> DataFrame:
    lines = _t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_id", "product_id"])
    products = _t(spark, base_dir, "product_master", ["product_id", "category"])
    df = baskets.ensure_nonempty(lines, products, SEED, list(empty_pools))
    return df.select("customer_id", "invoice_id", "fallback_pool", "line_count")


# Whole tables.

def generate_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The simulated fact, written beside the profiles that were rejected with their rules, and read back."""
    pools = baskets.index_pools(_t(spark, base_dir, "product_master"), _t(spark, base_dir, "stores"))
    folder = new_run_dir(spark, "sales")
    valid, rejected = profiles.load_shopper_profiles(_t(spark, base_dir, "shopper_profiles"), END, folder)
    _written(rejected, folder, "rejected_profiles")
    return _written(simulate_sales(valid, pools, END, SEED), folder, "invoice_lines")


def extend_product_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered master with the catalog's new products, written and read back."""
    tables = [_t(spark, base_dir, name) for name in ("product_master", "catalog_variants", "price_ranges", "brand_multipliers")]
    return _written(item_plans.extend_product_master(*tables, SEED), new_run_dir(spark, "extended_items"), "product_master")


# Reports over the delivered fact and masters.

def late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_line_report(_t(spark, base_dir, "invoice_lines", ["invoice_date", "loaded_at"]))


def invoice_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.invoice_headers(_t(spark, base_dir, "invoice_lines"), _t(spark, base_dir, "product_master"))


def basket_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.basket_composition(_t(spark, base_dir, "invoice_lines"), _t(spark, base_dir, "product_master"))


def dataset_integrity_report(spark: SparkSession, base_dir: str, blocking: tuple[str, ...] = ()) -> DataFrame:
    """The report, written and read back; then violations of a ``blocking`` rule fail the job."""
    report = reports.dataset_integrity_report(
        _t(spark, base_dir, "invoice_lines"), _t(spark, base_dir, "shoppers"),
        _t(spark, base_dir, "product_master"), _t(spark, base_dir, "stores"), END)
    report = _written(report, new_run_dir(spark, "integrity"), "report")
    reports.require_rules(report, list(blocking))
    return report


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_lifetime_summary(
        _t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_id", "invoice_date", "product_id"]),
        _t(spark, base_dir, "shoppers"), _t(spark, base_dir, "product_master"), END)


def daily_store_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_store_activity(
        _t(spark, base_dir, "invoice_lines"), _t(spark, base_dir, "product_master"), _t(spark, base_dir, "stores"))


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.retention_cohorts(_t(spark, base_dir, "shoppers", ["shopper_id", "signup_date"]),
                                     _t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_date"]), END)


def invoices_by_tenure_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.invoices_by_tenure_year(
        _valid_profiles(spark, base_dir), _t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_id", "invoice_date"]))


def monthly_list_value_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_list_value_by_category(
        _t(spark, base_dir, "invoice_lines", ["invoice_date", "product_id", "quantity"]),
        _t(spark, base_dir, "product_master"))


def device_ownership_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.device_ownership_curve(
        _valid_profiles(spark, base_dir), _t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_date", "product_id", "quantity"]),
        _t(spark, base_dir, "product_master", ["product_id", "category"]), END)


def repeat_purchase_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.repeat_purchase_gaps(
        _valid_profiles(spark, base_dir), _t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_id", "invoice_date"]))


def store_share_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.store_share_by_channel(
        _t(spark, base_dir, "invoice_lines", ["invoice_id", "invoice_date", "product_id", "quantity", "store_id"]),
        _t(spark, base_dir, "product_master"), _t(spark, base_dir, "stores"))


def catalog_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.catalog_quality_report(_t(spark, base_dir, "catalog_variants"))


def contact_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.contact_quality_report(_t(spark, base_dir, "shoppers"))


# Repair and use of the delivered fact.

def _repaired(spark, base_dir, folder, loaded_by=None) -> DataFrame:
    """The repaired fact, written to ``folder`` beside its quarantine and the customers written twice.

    With ``loaded_by`` only lines that had arrived by the end of that day (UTC) are known.
    """
    lines = _t(spark, base_dir, "invoice_lines")
    if loaded_by is not None:
        lines = lines.where(reports.utc_date("loaded_at") <= as_date(loaded_by))
    fact = repair.repair_sales_fact(lines, *[_t(spark, base_dir, name) for name in ("shoppers", "product_master", "stores")])
    _written(fact.quarantine, folder, "quarantine")
    _written(fact.undone, folder, "undone_customers")
    return _written(fact.lines, folder, "sales_fact/period=history")


def repair_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return _repaired(spark, base_dir, new_run_dir(spark, "repair"))


def share_dataset(spark: SparkSession, base_dir: str, secret: str = "trial key", out_dir: str | None = None) -> DataFrame:
    """The released sales. Choose a secret of your own for data that leaves the house."""
    tables = [_t(spark, base_dir, name) for name in ("shoppers", "product_master", "contact_words")]
    lines = _repaired(spark, base_dir, new_run_dir(spark, "repair"))
    return release.share_dataset(lines, *tables, secret, out_dir or new_run_dir(spark, "release"))["sales"]


def refill_reminders(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.refill_reminders(_repaired(spark, base_dir, new_run_dir(spark, "repair")), _t(spark, base_dir, "shoppers"),
                                      _t(spark, base_dir, "product_master"), NEXT_START)


def returns_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.returns_by_product(_repaired(spark, base_dir, new_run_dir(spark, "repair")), _t(spark, base_dir, "product_master"))


def rejected_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rejected_profile_report(_t(spark, base_dir, "shopper_profiles"), _t(spark, base_dir, "shoppers"), END)


def extend_sales_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One more year of sales for every shopper, added to the repaired fact as a partition of its own."""
    folder = new_run_dir(spark, "extended_sales")
    new, rejected = extend_sales(
        _repaired(spark, base_dir, folder), _t(spark, base_dir, "shopper_profiles"), _t(spark, base_dir, "product_master"),
        _t(spark, base_dir, "stores"), NEXT_START, NEXT_END, SEED + 1)
    _written(rejected, folder, "rejected_profiles")
    return _written(new, folder, "sales_fact/period=extension")


def generate_lookalike_sales(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """Sales of ``n`` invented customers, by default as many as there are shoppers, written beside the repaired history."""
    folder, shoppers = new_run_dir(spark, "lookalike_sales"), _t(spark, base_dir, "shoppers", ["shopper_id"])
    lines = _repaired(spark, base_dir, folder)
    new = imitate_sales(lines, shoppers, _t(spark, base_dir, "product_master"), shoppers.count() if n is None else n, seed)
    return _written(new, folder, "sales_fact/period=lookalike")


def calibrate_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.calibrate_profiles(_repaired(spark, base_dir, new_run_dir(spark, "calibration")),
                                        _t(spark, base_dir, "shoppers"), _t(spark, base_dir, "product_master"), END)


def match_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair.match_returns(_t(spark, base_dir, "invoice_lines"))


def reconcile_shopper_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shopper's profile state and invoices; rejected profiles are written with their rules."""
    valid, rejected = profiles.load_shopper_profiles(_t(spark, base_dir, "shopper_profiles"), END)
    rejected = _written(rejected, new_run_dir(spark, "reconciliation"), "rejected_profiles")
    return behaviour.reconcile_shopper_sales(_t(spark, base_dir, "shoppers"), valid, rejected, _t(spark, base_dir, "invoice_lines"))


def lifecycle_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.lifecycle_transitions(_t(spark, base_dir, "shoppers"), _t(spark, base_dir, "invoice_lines"), END)


def refill_reorder_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.refill_reorder_interval(_t(spark, base_dir, "invoice_lines"), _t(spark, base_dir, "product_master"))


def device_attach_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.device_attach_rate(_t(spark, base_dir, "invoice_lines"), _t(spark, base_dir, "product_master"),
                                        _valid_profiles(spark, base_dir))


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.bought_together(_t(spark, base_dir, "invoice_lines"), _t(spark, base_dir, "product_master"))


def refill_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.refill_demand_forecast(_t(spark, base_dir, "invoice_lines"), _t(spark, base_dir, "product_master"),
                                            _t(spark, base_dir, "stores"), NEXT_START)


# Sinks, loaders and restartable runs. Outputs go to a fresh folder under the
# session's checkpoint folder (see ``basketry.sources.tables.output_root``).

def write_item_master(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "item_master")
    csv_io.write_master(_t(spark, base_dir, "product_master", csv_io.ITEM_COLUMNS), out, "product_id")
    return csv_io.read_csv(spark, out, csv_io.ITEM_SCHEMA)


def write_customer_master(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "customer_master")
    csv_io.write_master(_t(spark, base_dir, "shoppers", csv_io.SHOPPER_COLUMNS), out, "shopper_id")
    return csv_io.read_csv(spark, out, csv_io.SHOPPER_SCHEMA)


def customer_handover(spark: SparkSession, base_dir: str, marker: str = "n/a") -> DataFrame:
    """The customer master as CSV for a system that needs ``marker`` in place of missing contacts."""
    out = new_run_dir(spark, "customer_handover")
    marked = customers.mark_missing_contacts(_t(spark, base_dir, "shoppers", csv_io.HANDOVER_COLUMNS), marker)
    csv_io.write_master(marked, out, "shopper_id")
    return csv_io.read_csv(spark, out, csv_io.HANDOVER_SCHEMA)


def _write_sales(spark, base_dir):
    lines = read_table(spark, base_dir, "invoice_lines", csv_io.FACT_COLUMNS, with_position=True)
    out = new_run_dir(spark, "sales_fact")
    bounds = csv_io.customer_boundaries(lines, FACT_BATCHES)
    csv_io.write_fact(lines, out, bounds, ordinal=INPUT_POSITION)
    return out


def write_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_io.read_fact(spark, _write_sales(spark, base_dir))


def load_sales_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fact as CSV, read it back typed; unparsable lines are written beside it as rejects."""
    out = _write_sales(spark, base_dir)
    rows, rejects = csv_io.load_sales_csv(spark, out)
    rejects.write.mode("overwrite").parquet(out.rstrip("/") + "-rejects")
    return rows


def resume_sales_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    """A first call that stops after one batch, then a second call with the same arguments that completes it."""
    out = new_run_dir(spark, "sales_run")
    args = (_t(spark, base_dir, "shopper_profiles"), _t(spark, base_dir, "product_master"),
            _t(spark, base_dir, "stores"), END, SEED, out, SALES_BATCHES)
    generate_sales_in_batches(*args, max_batches=1)
    return generate_sales_in_batches(*args)


def incremental_fact_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the files of the arrival log to a fact; a second run finds nothing new."""
    out = new_run_dir(spark, "fact_append")
    schema = _t(spark, base_dir, "invoice_lines").schema
    for _ in range(2):
        arrivals.append_arrivals(spark, table_path(base_dir, "invoice_lines"), schema, out)
    return arrivals.appended_fact(spark, out, schema)


def generate_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole run, with as many customers as the shoppers table has rows, so it grows with the input."""
    n = _t(spark, base_dir, "shoppers", ["shopper_id"]).count()
    out = new_run_dir(spark, "dataset")
    tables = build_dataset(
        spark, _t(spark, base_dir, "catalog_variants"), _t(spark, base_dir, "price_ranges"),
        _t(spark, base_dir, "brand_multipliers"), _t(spark, base_dir, "contact_words"),
        _t(spark, base_dir, "profile_menus"), _t(spark, base_dir, "stores"), out,
        DatasetSettings(n_customers=n, date_from=START, date_till=END, seed=SEED,
                        item_counts={**SAMPLE_COUNTS, "refill": REFILL_QUOTA_TOTAL}))
    return tables["sales"]


# Models over the delivered fact.

def customer_value_forecast(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """What each shopper is expected to spend in the year after ``as_of``, from what was known on that day."""
    lines = _repaired(spark, base_dir, new_run_dir(spark, "value_forecast"), as_of)
    return models.customer_value_forecast(lines, _t(spark, base_dir, "shoppers", ["shopper_id", "signup_date"]), as_of)


def churn_model(spark: SparkSession, base_dir: str) -> DataFrame:
    scores, _ = models.churn_model(_t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_id", "invoice_date"]),
                                   _t(spark, base_dir, "shoppers", ["shopper_id", "signup_date"]), END, SEED, evaluate=False)
    return scores


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.customer_segments(
        _t(spark, base_dir, "invoice_lines", ["customer_id", "invoice_id", "invoice_date", "product_id"]),
        _t(spark, base_dir, "shoppers", ["shopper_id", "signup_date"]),
        _t(spark, base_dir, "product_master", ["product_id", "category"]), END, SEED)
