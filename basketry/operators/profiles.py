"""Behaviour profiles: assignment from menus, validation, and loading of a raw profile feed.

A profile holds the parameters of the sales simulation for one shopper:
daily buy probability per tenure year, daily loss probability, multipliers for
further invoices on one day, device probabilities by devices owned, refill
count weights and per-invoice probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.arrays import array_total
from basketry.functions.dates import as_date, parse_iso_date
from basketry.functions.draws import pick_index, uniform
from basketry.functions.joins import lookup
from basketry.sources.checked import write_checked

ARRAY_PARAMS = ["p_buy_by_year", "p_invoice_by_nth", "p_device_by_nth", "refill_count_probs"]
SCALAR_PARAMS = ["p_close_day", "p_accessory_invoice", "p_spare_part_invoice"]
PROFILE_COLUMNS = ["shopper_id", "start_date", "p_buy_by_year", "p_close_day", "p_invoice_by_nth",
                   "p_device_by_nth", "refill_count_probs", "p_refill_invoice",
                   "p_accessory_invoice", "p_spare_part_invoice", "stop_invoices_on_lost_day"]
RULES = ["bad_start_date", "start_after_end", "empty_p_buy_by_year", "empty_p_invoice_by_nth",
         "empty_p_device_by_nth", "empty_refill_count_probs", "refill_weights_not_positive"]


def assign_profiles(shoppers: DataFrame, menus: DataFrame, seed: int, key: str = "shopper_id",
                    start_col: str = "signup_date", p_refill_invoice: float = 0.95,
                    stop_invoices_on_lost_day: bool = True) -> DataFrame:
    """One uniformly drawn option per menu parameter for every shopper, plus two constants."""
    options = menus.select("param", "option_idx", "option_values").distinct()
    # One size per menu parameter (a handful of rows), fetched once and used as literals.
    sizes = {r["param"]: int(r["_n"]) for r in options.groupBy("param").agg(F.count(F.lit(1)).alias("_n")).collect()}
    missing = [p for p in ARRAY_PARAMS + SCALAR_PARAMS if not sizes.get(p)]
    if missing:
        raise ValueError(f"profile menus have no options for {', '.join(missing)}")
    df = shoppers.select(F.col(key).alias("shopper_id"), F.col(start_col).alias("start_date"))
    for param in ARRAY_PARAMS + SCALAR_PARAMS:
        table = lookup(options.where(F.col("param") == param).select(
            F.col("option_idx").alias(f"_i_{param}"), F.col("option_values").alias(f"_v_{param}")))
        df = df.withColumn(
            f"_d_{param}", pick_index(uniform(seed, f"profile_{param}", F.col("shopper_id")), F.lit(sizes[param])))
        df = df.join(table, F.col(f"_d_{param}") == F.col(f"_i_{param}"), "left")
        value = F.col(f"_v_{param}") if param in ARRAY_PARAMS else F.element_at(F.col(f"_v_{param}"), 1)
        df = df.withColumn(param, value).drop(f"_d_{param}", f"_i_{param}", f"_v_{param}")
    return df.select(
        "shopper_id", F.col("start_date").cast("date").alias("start_date"),
        "p_buy_by_year", "p_close_day", "p_invoice_by_nth", "p_device_by_nth", "refill_count_probs",
        F.lit(float(p_refill_invoice)).alias("p_refill_invoice"), "p_accessory_invoice",
        "p_spare_part_invoice", F.lit(bool(stop_invoices_on_lost_day)).alias("stop_invoices_on_lost_day"))


def broken_rules(start_text, end) -> F.Column:
    """Array of the names of the rules a profile row breaks (empty when valid)."""
    parsed = parse_iso_date(start_text)
    total = array_total(F.col("refill_count_probs"))
    checks = [
        ("bad_start_date", parsed.isNull()),
        ("start_after_end", parsed > as_date(end)),
        ("empty_p_buy_by_year", F.size("p_buy_by_year") == 0),
        ("empty_p_invoice_by_nth", F.size("p_invoice_by_nth") == 0),
        ("empty_p_device_by_nth", F.size("p_device_by_nth") == 0),
        ("empty_refill_count_probs", F.size("refill_count_probs") == 0),
        ("refill_weights_not_positive", (F.size("refill_count_probs") > 0) & (total <= 0)),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))


def validate_profiles(profiles: DataFrame, end) -> DataFrame:
    """One row per distinct (shopper_id, rule) broken by any of the shopper's rows."""
    start = F.col("start_date")
    start_text = start if dict(profiles.dtypes)["start_date"] == "string" else start.cast("string")
    rules = profiles.select("shopper_id", F.explode(broken_rules(start_text, end)).alias("rule"))
    return rules.distinct()


def load_shopper_profiles(raw: DataFrame, end, folder: str | None = None,
                          blocking: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split a raw profile feed into (valid profiles, quarantine).

    Exact repeated rows count once; a shopper with two different remaining
    rows is quarantined as ``conflict`` alone; other rows breaking validation rules are
    quarantined with each. Valid rows get start_date parsed to a date.

    The feed is deduplicated once and then summarised per shopper (row count,
    broken rules, the row itself); both steps aggregate map-side first, so
    a shopper repeated many times costs one row per task. Valid profiles and
    the quarantine are two projections of that one summary.

    With a ``folder`` the summary is written there as ``profiles``, so that the feed is read
    once however often the results are used, and ``profiles-checks`` gets the
    shoppers per rule. A rule named in ``blocking`` then fails the job if any shopper breaks it.
    """
    rows = raw.select(*PROFILE_COLUMNS).distinct()
    start = F.col("start_date")
    start_text = start if dict(raw.dtypes)["start_date"] == "string" else start.cast("string")
    # One flag per rule keeps the per-shopper state fixed in size however many rows a shopper has.
    per_id = rows.withColumn("_rules", broken_rules(start_text, end)).groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.max(F.array_contains("_rules", F.lit(rule))).alias(f"_{rule}") for rule in RULES],
        F.first(F.struct(*[c for c in PROFILE_COLUMNS if c != "shopper_id"])).alias("_row"))
    flags = F.array_compact(F.array(*[F.when(F.col(f"_{rule}"), F.lit(rule)) for rule in RULES]))
    # Rows that differ hide which one is right, so their own faults say nothing.
    summary = per_id.withColumn("_rules", F.when(F.col("_rows") > 1, F.array(F.lit("conflict"))).otherwise(flags))
    if folder:
        rules = {rule: F.array_contains("_rules", F.lit(rule)) for rule in ["conflict", *RULES]}
        summary = write_checked(summary.select("shopper_id", "_row", "_rules"), folder, "profiles", rules, blocking)
    quarantine = summary.select("shopper_id", F.explode("_rules").alias("rule"))
    valid = summary.where(F.size("_rules") == 0).select("shopper_id", "_row.*").withColumn(
        "start_date", parse_iso_date(F.col("start_date")))
    return valid.select(*PROFILE_COLUMNS), quarantine
