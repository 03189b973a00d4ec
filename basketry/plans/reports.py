"""Reports over a sales fact and its masters: headers, integrity, activity, cohorts and data quality.

All are aggregations over the line table; masters are joined as size-checked
broadcast lookups. The fact is a bag: equal lines are real purchases and are
counted unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.arrays import count_up
from basketry.functions.dates import as_date, month_index, tenure_year
from basketry.functions.joins import lookup
from basketry.functions.keys import dealt
from basketry.operators.baskets import number_invoices
from basketry.operators.catalog import CATEGORY_CODES, strip_ws
from basketry.operators.lifecycle import expected_activity
from basketry.operators.profiles import load_shopper_profiles
from basketry.operators.repair import match_returns
from basketry.sources.tables import written

CATEGORY_COUNTS = {"DEVICE": "devices", "REFILL": "refills", "ACCESSORY": "accessories", "SPARE_PART": "spare_parts"}


def utc_date(ts) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_line_report(lines: DataFrame) -> DataFrame:
    """Lines by UTC arrival month and lateness band, with the largest delay in days."""
    arrived = utc_date("loaded_at")
    delay = F.datediff(arrived, F.col("invoice_date"))
    band = (F.when(delay < 0, "early").when(delay <= 2, "on_time").when(delay <= 30, "late")
            .otherwise("very_late"))
    df = lines.select(F.trunc(arrived, "month").alias("arrival_month"), band.alias("band"), delay.alias("delay"))
    return df.groupBy("arrival_month", "band").agg(
        F.count(F.lit(1)).alias("lines"), F.max("delay").cast("int").alias("max_delay_days"))


def _categorized(lines: DataFrame, products: DataFrame) -> DataFrame:
    cats = lookup(products.select("product_id", F.col("category").alias("_category")))
    return lines.join(cats, "product_id", "left")


def _category_counts(matched: str = "_category"):
    out = [F.sum(F.when(F.col(matched) == code, 1).otherwise(0)).cast("bigint").alias(name)
           for code, name in CATEGORY_COUNTS.items()]
    out.append(F.sum(F.when(F.col(matched).isNull(), 1).otherwise(0)).cast("bigint").alias("unknown_products"))
    return out


def invoice_headers(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One header per invoice_id: customer, date, store, line counts by category, consistency."""
    df = _categorized(lines, products)
    consistent = ((F.min("customer_id") == F.max("customer_id"))
                  & (F.min("invoice_date") == F.max("invoice_date"))
                  & (F.min("store_id") == F.max("store_id"))
                  & (F.count("store_id") == F.count(F.lit(1))))
    return df.groupBy("invoice_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("invoice_date").alias("invoice_date"),
        F.min("store_id").alias("store_id"), F.count(F.lit(1)).alias("lines"),
        *_category_counts(), F.coalesce(consistent, F.lit(False)).alias("consistent"))


def basket_composition(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Invoices per basket shape (category counts), exact repeated rows counted once."""
    # Hashing the lines by invoice once serves both the removal of exact
    # repeats (every copy of a row has the same invoice) and the per-invoice
    # counts, so the line table is shuffled a single time.
    distinct = dealt(lines, "invoice_id").distinct()
    per_invoice = _categorized(distinct, products).groupBy("invoice_id").agg(*_category_counts())
    shape = list(CATEGORY_COUNTS.values()) + ["unknown_products"]
    shapes = per_invoice.groupBy(*shape).agg(F.count(F.lit(1)).alias("invoices"))
    # One row per distinct shape (a few hundred at most), so the total is a window over that small table.
    total = F.sum("invoices").over(Window.partitionBy())
    return shapes.select(*shape, "invoices", (F.col("invoices") / total).alias("share"))


def repeated_rows(df: DataFrame, copies: str, total: str) -> DataFrame:
    """One row: rows beyond the first copy of each distinct row, and all rows.

    Equal rows are counted per distinct value with partial aggregation, so a
    value repeated many times costs one row per task before the shuffle.
    """
    per_value = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias(copies),
                         F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(total))


INTEGRITY_RULES = ["unknown_customer", "unknown_product", "unknown_store", "before_signup", "after_end",
                   "bad_quantity", "bad_revenue", "id_mismatch", "mixed_invoice", "seq_gap", "repeated_rows"]


class IntegrityError(ValueError):
    """A blocking integrity rule has violations."""


def _invoice_number(invoice_id="invoice_id") -> F.Column:
    return F.expr(f"try_cast(substring_index({invoice_id}, '-', -1) AS BIGINT)")


def seq_gap_customers(lines: DataFrame) -> DataFrame:
    """Per customer: line count and whether its invoice numbers are not 1..k in date order.

    An invoice's number is the integer after the last '-' of its id and its
    date the earliest of its lines. Numbers are 1..k exactly when none is
    missing, none repeats, the smallest is 1 and the largest is k; dates then
    must never fall from number n - 1 to n, which an equi-join on
    (customer, n) checks. All steps are aggregations with partial
    aggregation or joins on (customer, number), so a customer with a huge
    history is spread over many tasks. A column ``_copies`` says how many lines a row stands for.
    """
    copies = F.sum("_copies") if "_copies" in lines.columns else F.count(F.lit(1))
    per_inv = lines.groupBy("customer_id", "invoice_id").agg(
        copies.alias("_lines"), F.min("invoice_date").alias("_d")).withColumn("_num", _invoice_number())
    per_num = per_inv.groupBy("customer_id", "_num").agg(
        F.count(F.lit(1)).alias("_invoices"), F.sum("_lines").alias("_lines"),
        F.min("_d").alias("_min_d"), F.max("_d").alias("_max_d"))
    prev = per_num.where(F.col("_num").isNotNull()).select(
        "customer_id", (F.col("_num") + 1).alias("_num"), F.col("_max_d").alias("_prev_max_d"))
    falling = per_num.join(prev, ["customer_id", "_num"]).where(F.col("_min_d") < F.col("_prev_max_d")) \
        .groupBy("customer_id").agg(F.lit(True).alias("_falling"))
    per_customer = per_num.groupBy("customer_id").agg(
        F.sum("_invoices").alias("_k"), F.sum("_lines").alias("lines"),
        F.max(F.col("_num").isNull()).alias("_has_null"), F.max("_invoices").alias("_max_dup"),
        F.min("_num").alias("_min_num"), F.max("_num").alias("_max_num"))
    out = per_customer.join(falling, "customer_id", "left")
    gap = (F.col("_has_null") | (F.col("_max_dup") > 1) | (F.col("_min_num") != 1)
           | (F.col("_max_num") != F.col("_k")) | F.coalesce(F.col("_falling"), F.lit(False)))
    return out.select("customer_id", F.col("lines").cast("bigint"), F.coalesce(gap, F.lit(True)).alias("gap"))


def require_rules(report: DataFrame, blocking: list[str]) -> None:
    """Raise ``IntegrityError`` when a rule named in ``blocking`` has violations in a written report."""
    hit = report.where(F.col("rule").isin(*blocking) & (F.col("violations") > 0)).orderBy("rule").collect() if blocking else []
    if hit:
        raise IntegrityError("blocking rules violated: " + ", ".join(f"{r.rule}={r.violations}" for r in hit))


def dataset_integrity_report(lines: DataFrame, shoppers: DataFrame, products: DataFrame, stores: DataFrame, end) -> DataFrame:
    """Violations per rule over the line rows, zero counts included.

    The lines are read and shuffled once, by invoice, and summed up to one row for each invoice,
    customer and date; that written copy is enough for all rules on invoices and customers.
    Write the report, then pass it to ``require_rules`` to stop a job on chosen rules.
    """
    end = as_date(end)
    copies = dealt(lines, "invoice_id").groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
    shop = shoppers.select(F.col("shopper_id").alias("customer_id"), "signup_date", F.lit(True).alias("_known_c"))
    prod = lookup(products.select("product_id", F.lit(True).alias("_known_p")))
    st = lookup(stores.select("store_id", F.lit(True).alias("_known_s")))
    df = copies.join(prod, "product_id", "left").join(st, "store_id", "left")

    prefix = F.concat(F.col("customer_id").cast("string"), F.lit("-"),
                      F.date_format("invoice_date", "yyyyMMdd"), F.lit("-"))
    tail = F.substr(F.col("invoice_id"), F.length(prefix) + 1)
    id_ok = F.col("invoice_id").startswith(prefix) & tail.rlike("^[0-9]{6,}\\z")

    of_line = {
        "unknown_product": F.col("_known_p").isNull(),
        "unknown_store": F.col("_known_s").isNull(),
        "bad_quantity": F.col("quantity") != 1,
        "bad_revenue": F.col("revenue").isNull() | (F.col("revenue") != 0.0),
        "id_mismatch": ~id_ok,
    }
    of_date = {
        "unknown_customer": F.col("_known_c").isNull(),
        "before_signup": F.col("invoice_date") < F.col("signup_date"),
        "after_end": F.col("invoice_date") > end,
    }
    flags = [*of_date, *of_line]
    store = F.coalesce("store_id", F.lit(-1))
    lines = written(df.groupBy("invoice_id", "customer_id", "invoice_date").agg(
        F.sum("_copies").alias("_copies"), F.sum(F.col("_copies") - 1).alias("_repeats"), F.min(store).alias("_min_store"),
        F.max(store).alias("_max_store"), *[F.sum(F.when(c, F.col("_copies"))).alias(k) for k, c in of_line.items()]), "invoice_lines")
    counts = lines.join(shop, "customer_id", "left").agg(
        F.sum("_copies").alias("_checked"), *[F.sum(F.when(c, F.col("_copies"))).alias(k) for k, c in of_date.items()],
        *[F.sum(k).alias(k) for k in of_line])
    stacked = F.array(*[F.struct(F.lit(k).alias("rule"), F.coalesce(F.col(k), F.lit(0)).cast("bigint")
                                 .alias("violations")) for k in flags])
    per_rule = counts.select(F.explode(stacked).alias("r"), F.col("_checked").alias("checked")) \
        .select("r.rule", "r.violations", F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"))

    # Invoice- and customer-level rules are decided on per-invoice and
    # per-customer aggregates that carry their line counts, so no per-key
    # window sorts a customer's history and nothing is joined back to the lines.
    per_invoice = lines.groupBy("invoice_id").agg(
        F.sum("_copies").alias("_n"),
        ((F.min("customer_id") != F.max("customer_id")) | (F.min("invoice_date") != F.max("invoice_date"))
         | (F.min("_min_store") != F.max("_max_store"))).alias("_mixed"))
    mixed = per_invoice.agg(
        F.lit("mixed_invoice").alias("rule"),
        F.coalesce(F.sum(F.when(F.col("_mixed"), F.col("_n"))), F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked"))
    gaps = seq_gap_customers(lines).agg(
        F.lit("seq_gap").alias("rule"),
        F.coalesce(F.sum(F.when(F.col("gap"), F.col("lines"))), F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("checked"))
    repeats = lines.agg(F.lit("repeated_rows").alias("rule"), *[
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name)
        for n, name in (("_repeats", "violations"), ("_copies", "checked"))])
    return per_rule.unionByName(mixed).unionByName(gaps).unionByName(repeats)


def customer_lifetime_summary(lines: DataFrame, shoppers: DataFrame, products: DataFrame, end) -> DataFrame:
    """Per shopper (also without sales): first and last purchase, counts, devices, refills, recency."""
    end = as_date(end)
    df = _categorized(lines, products)
    per = df.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_invoice_date"), F.max("invoice_date").alias("last_invoice_date"),
        F.countDistinct("invoice_id").alias("invoices"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("_category") == "DEVICE", 1).otherwise(0)).cast("bigint").alias("devices"),
        F.sum(F.when(F.col("_category") == "REFILL", 1).otherwise(0)).cast("bigint").alias("refills"))
    out = shoppers.select("shopper_id", "signup_date").join(
        per.withColumnRenamed("customer_id", "shopper_id"), "shopper_id", "left")
    return out.select(
        "shopper_id", "signup_date", "first_invoice_date", "last_invoice_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["invoices", "lines", "devices", "refills"]],
        F.datediff(end, F.col("last_invoice_date")).alias("days_since_last"))


def daily_store_activity(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Per day and store: invoices, lines, buyers, list value (quantity x unit price) and returns."""
    prices = lookup(products.select("product_id", "unit_price"))
    df = lines.join(prices, "product_id", "left")
    agg = df.groupBy("invoice_date", "store_id").agg(
        F.countDistinct("invoice_id").alias("invoices"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("buyers"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("list_value"),
        F.sum(F.when(F.col("quantity") < 0, 1).otherwise(0)).cast("bigint").alias("returns"))
    channels = lookup(stores.select("store_id", "channel"))
    return agg.join(channels, "store_id", "left").select(
        "invoice_date", "store_id", "channel", "invoices", "lines", "buyers", "list_value", "returns")


def retention_cohorts(shoppers: DataFrame, lines: DataFrame, end) -> DataFrame:
    """Share of each monthly sign-up cohort that buys in each later month up to the end month."""
    end = as_date(end)
    members = shoppers.where(F.col("signup_date").isNotNull()).select(
        F.col("shopper_id").alias("customer_id"), F.trunc("signup_date", "month").alias("cohort_month"))
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = month_index(end)
    grid = sizes.withColumn("month_offset", F.explode(count_up(
        F.lit(0), (last - month_index("cohort_month")).cast("int"))))
    months = lines.select("customer_id", F.trunc("invoice_date", "month").alias("m")).distinct()
    active = months.join(members, "customer_id").withColumn(
        "month_offset", (month_index("m") - month_index("cohort_month")).cast("int")) \
        .where((F.col("month_offset") >= 0) & (month_index("m") <= last)) \
        .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    out = grid.join(active, ["cohort_month", "month_offset"], "left")
    return out.select("cohort_month", F.col("month_offset").cast("int"), "cohort_size",
                      F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                      (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("share"))


CATALOG_RULES = ["unknown_category", "refill_without_grams", "grams_outside_refill", "brand_not_trimmed",
                 "brand_case_variant", "bulk_below_tier", "repeated_rows"]


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """Rows breaking each catalog rule, zeros included, with the total row count."""
    norm = F.lower(strip_ws(F.col("brand")))
    # One row per normalised brand, a vocabulary far smaller than the catalog:
    # a size-checked broadcast keeps a frequent brand from landing in one task.
    variants = lookup(catalog.groupBy(norm.alias("_norm")).agg(F.countDistinct("brand").alias("_texts")))
    df = catalog.withColumn("_norm", norm).join(variants, "_norm", "left")
    flags = {
        "unknown_category": ~F.col("category").isin(*CATEGORY_CODES) | F.col("category").isNull(),
        "refill_without_grams": (F.col("category") == "REFILL") & F.col("gramm_g").isNull(),
        "grams_outside_refill": F.col("gramm_g").isNotNull() & ~(F.col("category") == "REFILL"),
        "brand_not_trimmed": F.col("brand") != strip_ws(F.col("brand")),
        "brand_case_variant": F.col("_texts") > 1,
        "bulk_below_tier": F.col("is_bulk") & (F.col("gramm_g") < 500),
    }
    counts = df.select(*[F.coalesce(c, F.lit(False)).alias(k) for k, c in flags.items()]).agg(
        F.count(F.lit(1)).alias("_total"), *[F.sum(F.col(k).cast("bigint")).alias(k) for k in flags])
    stacked = F.array(*[F.struct(F.lit(k).alias("rule"), F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("rows"))
                        for k in flags])
    per_rule = counts.select(F.explode(stacked).alias("r"), F.col("_total").alias("total")) \
        .select("r.rule", "r.rows", F.col("total").cast("bigint"))
    return per_rule.unionByName(repeated_rows(catalog, "rows", "total").select(
        F.lit("repeated_rows").alias("rule"), "rows", "total"))


def well_formed_email() -> F.Column:
    """Whether the column ``email``, without white space around it, has one @ and a dot after it."""
    email = strip_ws(F.col("email"))
    return email.rlike("^[^@]+@[^@]+$") & F.substring_index(email, "@", -1).contains(".")


def contact_quality_report(shoppers: DataFrame) -> DataFrame:
    """Shoppers per (field, issue): missing, blank, padded, malformed e-mails, consent without contact."""
    def blank(c):
        return F.col(c).isNotNull() & (strip_ws(F.col(c)) == "")

    def padded(c):
        return F.col(c).isNotNull() & ~blank(c) & (F.col(c) != strip_ws(F.col(c)))

    checks = []
    for field in ["first_name", "last_name", "email", "phone"]:
        checks += [(field, "null", F.col(field).isNull()), (field, "blank", blank(field)),
                   (field, "padded", padded(field))]
        if field == "email":
            checks += [(field, "malformed", F.col(field).isNotNull() & ~well_formed_email()),
                       (field, "not_lower", F.col(field) != F.lower(F.col(field)))]
    missing = {"email_opt_in": "email", "sms_opt_in": "phone", "call_opt_in": "phone"}
    for flag, contact in missing.items():
        gone = F.col(contact).isNull() | (strip_ws(F.col(contact)) == "")
        checks += [(flag, "consent_without_contact", (F.col(flag) == 1) & gone), (flag, "null", F.col(flag).isNull())]
    agg = shoppers.agg(F.count(F.lit(1)).alias("_total"), *[
        F.sum(F.coalesce(c, F.lit(False)).cast("bigint")).alias(f"_{i}") for i, (_, _, c) in enumerate(checks)])
    stacked = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(issue).alias("issue"),
                                 F.coalesce(F.col(f"_{i}"), F.lit(0)).cast("bigint").alias("shoppers"))
                        for i, (f, issue, _) in enumerate(checks)])
    return agg.select(F.explode(stacked).alias("r"), F.col("_total").alias("total")) \
        .select("r.field", "r.issue", "r.shoppers", F.col("total").cast("bigint"))


def activity_parity_check(valid_profiles: DataFrame, lines: DataFrame, end) -> DataFrame:
    """Observed invoices per valid shopper against the number its profile implies."""
    expected = expected_activity(valid_profiles, end).select("shopper_id", "expected_invoices")
    observed = lines.groupBy(F.col("customer_id").alias("shopper_id")).agg(
        F.countDistinct("invoice_id").alias("observed_invoices"))
    out = expected.join(observed, "shopper_id", "left").withColumn(
        "observed_invoices", F.coalesce("observed_invoices", F.lit(0)).cast("bigint"))
    ratio = F.when(F.col("expected_invoices") != 0, F.col("observed_invoices") / F.col("expected_invoices"))
    return out.select("shopper_id", "expected_invoices", "observed_invoices", ratio.alias("ratio"))


def invoices_by_tenure_year(valid_profiles: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices, buyers and lines per tenure year of the shoppers with a valid profile.

    An invoice is a distinct (customer, invoice_id) dated by its earliest
    line; its tenure year counts calendar months from the month of the
    shopper's start date, floor-divided by 12 (negative before the start).
    This is the first check of a history against the yearly buy schedule.
    """
    starts = valid_profiles.select(F.col("shopper_id").alias("customer_id"), "start_date")
    inv = lines.groupBy("customer_id", "invoice_id").agg(
        F.min("invoice_date").alias("invoice_date"), F.count(F.lit(1)).alias("_lines"))
    inv = inv.join(starts, "customer_id").withColumn(
        "tenure_year", tenure_year(F.col("start_date"), F.col("invoice_date")))
    out = inv.groupBy("tenure_year").agg(
        F.count(F.lit(1)).alias("invoices"), F.countDistinct("customer_id").alias("buyers"),
        F.sum("_lines").cast("bigint").alias("lines"))
    return out.select("tenure_year", "invoices", "buyers", "lines",
                      (F.col("invoices") / F.col("buyers")).alias("invoices_per_buyer"))


def monthly_list_value_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per calendar month and product category: lines, units, returns and list value.

    List value is quantity x unit price over lines with a known product (the
    fact carries no priced revenue); lines of unknown products form their own
    group with a NULL category and a list value of 0.0.
    """
    prices = lookup(products.select("product_id", "category", "unit_price"))
    df = lines.join(prices, "product_id", "left").withColumn("month", F.trunc("invoice_date", "month"))
    return df.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.when(F.col("quantity") < 0, 1).otherwise(0)).cast("bigint").alias("returns"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("list_value"))


def device_ownership_curve(valid_profiles: DataFrame, lines: DataFrame, products: DataFrame, end) -> DataFrame:
    """Share of shoppers owning 0, 1, 2, ... devices at the end of each tenure year.

    Shoppers are those with a valid profile; each is followed from tenure
    year 0 to the tenure year of ``end``. Devices owned at the end of year y
    are the units on the shopper's DEVICE lines dated in year y or earlier, so
    a returned device is no longer owned; never below 0. The grid has
    one row per shopper and year, so it is bounded by the span in years.
    """
    end = as_date(end)
    devices = lookup(products.where(F.col("category") == "DEVICE").select("product_id"))
    starts = valid_profiles.select(F.col("shopper_id").alias("customer_id"), "start_date")
    bought = lines.join(devices, "product_id").join(starts, "customer_id").withColumn(
        "tenure_year", F.greatest(tenure_year(F.col("start_date"), F.col("invoice_date")), F.lit(0)))
    per_year = bought.groupBy("customer_id", "tenure_year").agg(F.sum("quantity").alias("_bought"))
    grid = starts.where(F.col("start_date") <= end).select(
        "customer_id", F.explode(F.sequence(F.lit(0), tenure_year(F.col("start_date"), end))).alias("tenure_year"))
    running = Window.partitionBy("customer_id").orderBy("tenure_year").rowsBetween(Window.unboundedPreceding, 0)
    owned = grid.join(per_year, ["customer_id", "tenure_year"], "left").withColumn(
        "devices_owned", F.greatest(F.coalesce(F.sum("_bought").over(running), F.lit(0)), F.lit(0)).cast("int"))
    counts = owned.groupBy("tenure_year", "devices_owned").agg(F.count(F.lit(1)).alias("shoppers"))
    # One row per (year, devices owned): a handful per year, so the yearly total is a small window.
    total = F.sum("shoppers").over(Window.partitionBy("tenure_year"))
    return counts.select("tenure_year", "devices_owned", "shoppers", (F.col("shoppers") / total).alias("share"))


def repeat_purchase_gaps(valid_profiles: DataFrame, lines: DataFrame) -> DataFrame:
    """Days between consecutive invoices of a shopper, counted per tenure year of the later invoice.

    Invoices are numbered per customer by date (``number_invoices``, no
    per-customer window) and each is paired with the next by an equi-join on
    (customer, number), so a long history is spread over tasks. Only
    shoppers with a valid profile count; the gap distribution is compared
    with the daily buy rate of the profile's schedule.
    """
    numbered = number_invoices(lines).select("customer_id", "invoice_date", "seq")
    nxt = numbered.select("customer_id", (F.col("seq") - 1).alias("seq"), F.col("invoice_date").alias("_next"))
    starts = valid_profiles.select(F.col("shopper_id").alias("customer_id"), "start_date")
    pairs = numbered.join(nxt, ["customer_id", "seq"]).join(starts, "customer_id")
    pairs = pairs.select(tenure_year(F.col("start_date"), F.col("_next")).alias("tenure_year"),
                         F.datediff("_next", "invoice_date").alias("gap_days"))
    return pairs.groupBy("tenure_year", "gap_days").agg(F.count(F.lit(1)).alias("repeats"))


def store_share_by_channel(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Per calendar month and store channel: invoices, lines, list value and their monthly shares.

    Lines with a NULL or unknown store form a group with a NULL channel. An
    invoice counts once per channel its lines name. Shares divide by the
    month's total over all channel groups (NULL when that total is 0).
    """
    prices = lookup(products.select("product_id", "unit_price"))
    channels = lookup(stores.select("store_id", "channel"))
    df = lines.join(prices, "product_id", "left").join(channels, "store_id", "left") \
        .withColumn("month", F.trunc("invoice_date", "month"))
    agg = df.groupBy("month", "channel").agg(
        F.countDistinct("invoice_id").alias("invoices"), F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("list_value"))
    # A handful of channel groups per month, so the monthly totals are small windows.
    month = Window.partitionBy("month")
    value_total = F.sum("list_value").over(month)
    return agg.select(
        "month", "channel", "invoices", "lines", "list_value",
        (F.col("invoices") / F.sum("invoices").over(month)).alias("invoice_share"),
        F.when(value_total != 0, F.col("list_value") / value_total).alias("value_share"))


def returns_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases of each product in each store, how many of them came back and after how many days.

    ``lines`` are repaired sales. A line's store is the smallest on its invoice.
    A returned purchase counts where it was bought; a return without a
    purchase counts where it was made, in ``unmatched_returns``.
    """
    returns = written(match_returns(lines), "matched_returns")
    matched = F.col("purchase_invoice_id").isNotNull()
    returns = returns.select("product_id", F.coalesce("purchase_invoice_id", "return_invoice_id").alias("invoice_id"),
                             F.lit(0).alias("purchases"), matched.cast("int").alias("returned"), "days_kept", (~matched).cast("int").alias("unmatched"))
    # Purchases find their store in the shuffle that gathers their invoice; only invoices that returns name are looked up.
    named = lines.join(lookup(returns.select("invoice_id").distinct()), "invoice_id", "left_semi")
    returns = returns.join(lookup(written(named.groupBy("invoice_id").agg(F.min("store_id").alias("store_id")), "return_stores")), "invoice_id")
    bought = lines.select("product_id", "quantity", F.min("store_id").over(Window.partitionBy("invoice_id")).alias("store_id")) \
        .where("quantity > 0").selectExpr("product_id", "store_id", "1 purchases", "0 returned", "cast(null as int) days_kept", "0 unmatched")
    moves = bought.unionByName(returns.drop("invoice_id")).groupBy("product_id", "store_id").agg(
        *[F.sum(c).alias(c) for c in ("purchases", "returned", "unmatched")], F.avg("days_kept").alias("mean_days_kept"))
    categories = lookup(products.select("product_id", "category"))
    return moves.join(categories, "product_id", "left").select(
        "product_id", "store_id", "category", "purchases", "returned",
        F.when(F.col("purchases") > 0, F.col("returned") / F.col("purchases")).alias("return_share"), "mean_days_kept",
        F.col("unmatched").alias("unmatched_returns"))


def rejected_profile_report(profiles: DataFrame, shoppers: DataFrame, end) -> DataFrame:
    """Shoppers whose profiles a sales run sets aside, by broken rule and sign-up month, with their share of that month."""
    months = shoppers.select("shopper_id", F.trunc("signup_date", "month").alias("signup_month"))
    rejected = load_shopper_profiles(profiles, end)[1]
    every = profiles.select("shopper_id").distinct().select("shopper_id", F.lit(None).cast("string").alias("rule"))
    counts = every.unionByName(rejected).join(months, "shopper_id", "left").groupBy("signup_month", "rule").agg(F.count(F.lit(1)).alias("_n"))
    total = F.max(F.when(F.col("rule").isNull(), F.col("_n"))).over(Window.partitionBy("signup_month"))
    return counts.withColumn("profiles", total).where("rule is not null").select(
        "rule", "signup_month", F.col("_n").alias("shoppers"), "profiles", (F.col("_n") / F.col("profiles")).alias("share"))
