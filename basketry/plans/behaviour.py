"""What shoppers do over time: lifecycle moves, reorder rhythm, baskets, demand, and the parameters behind them.

Purchases are lines with a quantity above 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.arrays import count_up
from basketry.functions.dates import as_date, month_index, tenure_year
from basketry.functions.joins import lookup
from basketry.functions.keys import running_total
from basketry.operators.catalog import strip_ws
from basketry.plans.reports import CATEGORY_COUNTS, invoice_headers, well_formed_email
from basketry.sources.tables import written

# Months without a purchase after which an active shopper is dormant.
DORMANT_AFTER = 6


def reconcile_shopper_sales(shoppers: DataFrame, valid_profiles: DataFrame, rejected: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per shopper id of any input: in the master or not, profile state with its rules, and invoices."""
    def part(df, shopper, in_master="false", profile="string(null)", rules="cast(null as array<string>)", invoices="0L"):
        return df.selectExpr(f"{shopper} AS shopper_id", f"{in_master} AS in_master", f"{profile} AS profile",
                             f"{rules} AS rules", f"{invoices} AS invoices")

    reasons = rejected.groupBy("shopper_id").agg(F.array_sort(F.collect_set("rule")).alias("found"))
    counts = lines.groupBy("customer_id").agg(F.countDistinct("invoice_id").alias("n"))
    parts = part(shoppers, "shopper_id", in_master="true") \
        .unionByName(part(valid_profiles, "shopper_id", profile="'valid'")) \
        .unionByName(part(reasons, "shopper_id", profile="'rejected'", rules="found")) \
        .unionByName(part(counts, "customer_id", invoices="n"))
    return parts.groupBy("shopper_id").agg(
        F.max("in_master").alias("in_master"), F.coalesce(F.max("profile"), F.lit("missing")).alias("profile"),
        F.coalesce(F.max("rules"), F.array().cast("array<string>")).alias("rules"), F.sum("invoices").alias("invoices"))


def lifecycle_transitions(shoppers: DataFrame, lines: DataFrame, end) -> DataFrame:
    """Shoppers per month and move between prospect, new, active, dormant and returned.

    A shopper is followed from the sign-up month to the month of ``end``. Only
    the distinct months with a purchase are gathered per shopper, at most one
    per calendar month.
    """
    last_month = month_index(as_date(end))
    months = lines.where("quantity > 0").groupBy(F.col("customer_id").alias("shopper_id")).agg(
        F.collect_set(month_index("invoice_date")).alias("_months"))
    followed = shoppers.where("signup_date is not null").select("shopper_id", month_index("signup_date").alias("_signup")) \
        .join(months, "shopper_id", "left")
    bought = F.filter(F.coalesce("_months", F.array().cast("array<int>")), lambda x: x >= F.col("_signup"))
    followed = followed.select("_signup", bought.alias("_bought"))

    def state(month):
        latest = F.array_max(F.filter("_bought", lambda x: x <= month))
        before = F.array_max(F.filter("_bought", lambda x: x < month))
        return (F.when(latest.isNull(), "prospect").when(before.isNull() & (latest == month), "new")
                .when((latest == month) & (month - before > DORMANT_AFTER), "returned")
                .when(month - latest < DORMANT_AFTER, "active").otherwise("dormant"))

    monthly = followed.withColumn("_m", F.explode(count_up(F.col("_signup"), last_month)))
    moves = monthly.select("_m", F.when(F.col("_m") == F.col("_signup"), "none").otherwise(state(F.col("_m") - 1)).alias("from_state"),
                           state(F.col("_m")).alias("to_state"))
    counts = moves.groupBy("_m", "from_state", "to_state").agg(F.count(F.lit(1)).alias("shoppers"))
    return counts.select(F.make_date(F.expr("(_m - 1) div 12").cast("int"), (F.col("_m") - 1) % 12 + 1, F.lit(1)).alias("month"),
                         "from_state", "to_state", "shoppers")


def refill_names(products: DataFrame) -> DataFrame:
    """Refills with their brand and the scent in their name (NULL if the name is not built from brand, scent and grams)."""
    head = F.concat("brand", F.lit(" Refill Liquid "))
    rest = F.when(F.startswith("product_name", head), F.substr("product_name", F.length(head) + 1))
    pattern = F.concat(F.lit("(?s)^(.+?) "), F.col("gramm_g").cast("string"), F.lit("(?: .+)?\\z"))
    scent = F.nullif(F.call_function("regexp_extract", rest, pattern, F.lit(1)), F.lit(""))
    return products.where("category = 'REFILL'").select("product_id", "brand", scent.alias("scent"))


def refill_reorder_interval(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Days until a shopper buys refills of the same brand or scent again, by refills bought that day."""
    named = lookup(refill_names(products).select("product_id", F.explode(F.array(
        F.struct(F.lit("brand").alias("level"), F.col("brand").alias("name")),
        F.struct(F.lit("scent").alias("level"), F.col("scent").alias("name")))).alias("_n"))
        .select("product_id", "_n.*").where("name is not null"))
    days = lines.where("quantity > 0").join(named, "product_id").groupBy("customer_id", "level", "name", "invoice_date") \
        .agg(F.count(F.lit(1)).alias("refills"))
    # One row per calendar day at most, so a group is bounded by the span of the history.
    following = F.lead("invoice_date").over(Window.partitionBy("customer_id", "level", "name").orderBy("invoice_date"))
    gaps = days.withColumn("_days", F.datediff(following, "invoice_date")).where("_days is not null")
    return gaps.groupBy("level", "name", "refills").agg(
        F.count(F.lit(1)).alias("intervals"), F.avg("_days").alias("mean_days"), F.median("_days").alias("median_days"))


def device_attach_rate(lines: DataFrame, products: DataFrame, valid_profiles: DataFrame) -> DataFrame:
    """Invoices with a device per tenure year, and how many of them also hold refills or add-ons."""
    starts = valid_profiles.select(F.col("shopper_id").alias("customer_id"), "start_date")
    sold = invoice_headers(lines.where("quantity > 0"), products).where("devices > 0").join(starts, "customer_id")
    extras = {"with_refill": F.col("refills") > 0, "with_accessory": F.col("accessories") > 0,
              "with_spare_part": F.col("spare_parts") > 0}
    extras["attached"] = extras["with_refill"] | extras["with_accessory"] | extras["with_spare_part"]
    return sold.groupBy(tenure_year("start_date", "invoice_date").alias("tenure_year")).agg(
        F.count(F.lit(1)).alias("device_invoices"), *[F.count_if(c).alias(name) for name, c in extras.items()]) \
        .withColumn("attach_rate", F.col("attached") / F.col("device_invoices"))


def bought_together(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Support and lift of every pair of products that share an invoice.

    Equal baskets are counted once before pairs are formed. A basket holds a
    product once, so its size is bounded by the product master, not by the
    lines of an invoice.
    """
    known = lookup(products.select("product_id"))
    baskets = lines.where("quantity > 0").join(known, "product_id").groupBy("invoice_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("items"))
    baskets = written(baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n")), "baskets")
    total = float(baskets.agg(F.sum("n")).first()[0] or 0)
    singles = lookup(baskets.select(F.explode("items").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n")))
    pairs = baskets.select("n", "items", F.posexplode("items").alias("_at", "product_a")).select(
        "n", "product_a", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets"))
    for side in "ab":
        pairs = pairs.join(singles.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")),
                           f"product_{side}")
    lift = F.col("baskets") * F.lit(total) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                        (F.col("baskets") / F.lit(total)).alias("support"), lift.alias("lift"))


def calibrate_profiles(history: DataFrame, shoppers: DataFrame, products: DataFrame, end) -> DataFrame:
    """Behaviour parameters that a repaired sales history implies, in the terms of the sales simulation.

    Returns ``param, idx, trials, successes, value``. A shopper with invoices is
    observed daily from sign-up to the last one. Parameters per invoice or day
    have ``idx`` 0; schedules have one row per entry that occurs.
    """
    end = as_date(end)
    signups = shoppers.select(F.col("shopper_id").alias("customer_id"), "signup_date")
    categories = lookup(products.select("product_id", "category"))
    dated = history.join(signups, "customer_id").where(F.col("invoice_date").between(F.col("signup_date"), end)) \
        .join(categories, "product_id")
    bought = F.col("quantity") > 0
    invoices = dated.groupBy("customer_id", "signup_date", "invoice_date", "invoice_id").agg(
        F.max(bought).alias("bought"),
        *[F.count_if(bought & (F.col("category") == code)).alias(name) for code, name in CATEGORY_COUNTS.items()],
        F.sum(F.when(F.col("category") == "DEVICE", F.col("quantity")).otherwise(0)).alias("_units"))
    invoices = running_total(invoices, ["customer_id"], ["invoice_date", "invoice_id"], "_units", "_owned", source=history).where("bought")
    invoices = written(invoices.withColumn("year", tenure_year("signup_date", "invoice_date")), "observed_invoices")

    observed = invoices.groupBy("customer_id", "signup_date").agg(F.max("invoice_date").alias("last"))
    span = observed.withColumn("year", F.explode(count_up(F.lit(0), tenure_year("signup_date", "last"))))
    year_start = F.add_months(F.trunc("signup_date", "month"), F.col("year") * 12)
    year_end = F.date_sub(F.add_months(F.trunc("signup_date", "month"), F.col("year") * 12 + 12), 1)
    span = span.groupBy("year").agg(F.sum(
        F.datediff(F.least("last", year_end), F.greatest("signup_date", year_start)) + 1).cast("double").alias("trials"))
    # Days with invoices by year and number of invoices: a small table from here on.
    days = invoices.groupBy("customer_id", "invoice_date", "year").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("year", "n").agg(F.count(F.lit(1)).alias("days"))
    yearly = span.join(days.groupBy("year").agg(F.sum("days").alias("successes")), "year", "left") \
        .select("year", "trials", F.coalesce("successes", F.lit(0)).alias("successes"))

    def rows(df, param, idx, trials, successes):
        return df.select(F.lit(param).alias("param"), F.expr(idx).cast("int").alias("idx"), trials.cast("double").alias("trials"),
                         successes.cast("bigint").alias("successes"))

    trials, successes = F.col("trials"), F.col("successes")
    rate = yearly.select("year", (successes / trials).alias("rate"))
    further = days.join(rate, "year").withColumn("idx", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n")))) \
        .groupBy("idx").agg(F.sum(F.col("rate") * F.col("days")).alias("trials"),
                            F.sum(F.when(F.col("n") > F.col("idx"), F.col("days")).otherwise(0)).alias("successes"))
    devices = invoices.groupBy(F.greatest("_owned", F.lit(0)).alias("idx")).agg(
        F.count(F.lit(1)).alias("trials"), F.count_if(F.col("devices") > 0).alias("successes"))
    refills = invoices.where("refills > 0").groupBy("refills").agg(F.count(F.lit(1)).alias("successes"))
    per_invoice = invoices.agg(F.count(F.lit(1)).alias("trials"), *[
        F.count_if(F.col(c) > 0).alias(c) for c in ("refills", "accessories", "spare_parts")])
    silent = observed.agg(F.sum(F.datediff("last", "signup_date") + 1).alias("trials"),
                          F.count_if(F.col("last") <= F.add_months(end, -12)).alias("successes"))
    parts = [
        rows(yearly, "p_buy_by_year", "year", trials, successes),
        # Over all observed days the yearly rates add up to the days with invoices.
        rows(yearly.agg(F.sum("successes").alias("successes")), "p_invoice_by_nth", "0", successes, successes),
        rows(further, "p_invoice_by_nth", "idx", trials, successes),
        rows(devices, "p_device_by_nth", "idx", trials, successes),
        rows(refills, "refill_count_probs", "refills - 1", F.sum("successes").over(Window.partitionBy()), successes),
        rows(per_invoice, "p_refill_invoice", "0", trials, F.col("refills")),
        rows(per_invoice, "p_accessory_invoice", "0", trials, F.col("accessories")),
        rows(per_invoice, "p_spare_part_invoice", "0", trials, F.col("spare_parts")),
        rows(silent, "p_close_day", "0", trials, successes)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where("trials > 0").withColumn("value", successes / trials)


def refill_demand_forecast(lines: DataFrame, products: DataFrame, stores: DataFrame, first_month) -> DataFrame:
    """Refill units expected per product, store and month in the year from ``first_month`` on.

    A product's sales in a store over the last twelve months are carried
    forward, scaled by the growth of all refill sales over the year before, and spread
    over the months by the season of up to three years. A missing store is the
    smallest on the same invoice. Months after a store has closed are left
    out, and so are invoices without any store.
    """
    start = as_date(first_month)
    refills = lookup(products.where("category = 'REFILL'").select("product_id"))
    ago = (month_index(start) - month_index("invoice_date")).cast("int")
    sold = lines.where("quantity > 0").withColumn("ago", ago).where("ago between 1 and 36").join(refills, "product_id")
    storeless = lookup(sold.where("store_id is null").select("invoice_id").distinct())
    found = lines.where("store_id is not null").join(storeless, "invoice_id", "left_semi") \
        .groupBy("invoice_id").agg(F.min("store_id").alias("_found"))
    sold = sold.join(lookup(found), "invoice_id", "left").withColumn("store_id", F.coalesce("store_id", "_found")) \
        .where("store_id is not null").groupBy("product_id", "store_id", "ago").agg(F.sum("quantity").alias("units"))
    sold = written(sold, "monthly_refills")
    # At most 36 monthly totals.
    totals = {r["ago"]: r["units"] for r in sold.groupBy("ago").agg(F.sum("units").alias("units")).collect()}
    years = [[totals.get(12 * y + 12 - m, 0) for m in range(12)] for y in range(3)]
    whole = [year for year in years if all(year)] or [[1] * 12]
    season = [sum(year[m] / sum(year) for year in whole) / len(whole) for m in range(12)]
    growth = sum(years[0]) / sum(years[1]) if all(years[0]) and all(years[1]) else 1.0
    months = F.explode(F.array(*[F.struct(F.add_months(F.trunc(start, "month"), m).alias("month"), F.lit(s * growth).alias("share"))
                                 for m, s in enumerate(season)]))
    open_stores = lookup(stores.select("store_id", "closed_on"))
    last_year = sold.where("ago <= 12").groupBy("product_id", "store_id").agg(F.sum("units").alias("last_year_units"))
    return last_year.join(open_stores, "store_id").withColumn("_m", months) \
        .where("closed_on is null or closed_on >= _m.month").select(
            "product_id", "store_id", "_m.month", (F.col("last_year_units") * F.col("_m.share")).alias("units"), "last_year_units")


def refill_reminders(lines: DataFrame, shoppers: DataFrame, products: DataFrame, month) -> DataFrame:
    """Shoppers whose next refill falls due in the month that begins on ``month``, and how to reach them.

    ``lines`` are repaired sales. ``usual_days`` is the median of the days between a shopper's days
    with a refill, so two such days are needed. The refill named is the one bought most often, of
    equals the smallest id. Only channels with consent and a usable contact count; a shopper without any is left out.
    """
    month = as_date(month)
    refills = lookup(products.where("category = 'REFILL'").select("product_id"))
    bought = lines.where((F.col("quantity") > 0) & (F.col("invoice_date") < month)).join(refills, "product_id", "left_semi")
    # Dealt by shopper once: repeats, gaps and their median then stay in place. The median is read off the ranks of the gaps.
    days = bought.select("customer_id", "invoice_date").repartition("customer_id").distinct()
    shopper = Window.partitionBy("customer_id")
    gaps = days.select("customer_id", "invoice_date", F.datediff("invoice_date", F.lag("invoice_date").over(shopper.orderBy("invoice_date"))).alias("_gap"))
    ranked = gaps.where("_gap is not null").select("*", F.row_number().over(shopper.orderBy("_gap")).alias("_rank"), F.count("_gap").over(shopper).alias("_n"))
    middle = F.when(F.col("_rank").between(F.col("_n") / 2, F.col("_n") / 2 + 1), F.col("_gap"))
    rhythm = ranked.groupBy("customer_id").agg(F.max("invoice_date").alias("last_refill_date"), F.avg(middle).alias("usual_days"))
    due = rhythm.withColumn("due_date", F.date_add("last_refill_date", F.ceil("usual_days").cast("int"))) \
        .where((F.col("due_date") >= month) & (F.col("due_date") < F.add_months(month, 1)))
    due = written(due, "due_shoppers")
    # Only for those whose refill is due.
    favourite = bought.join(lookup(due.select("customer_id")), "customer_id", "left_semi") \
        .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("customer_id").agg(F.min_by("product_id", F.struct(-F.col("_n"), F.col("product_id"))).alias("product_id"))
    usable = {"email": well_formed_email(), **{c: strip_ws(F.col("phone")) != "" for c in ("sms", "call")}}
    channels = F.array_compact(F.array(*[F.when((F.col(f"{c}_opt_in") == 1) & ok, F.lit(c)) for c, ok in usable.items()]))
    people = shoppers.select(F.col("shopper_id").alias("customer_id"), channels.alias("channels")).where(F.size("channels") > 0)
    return due.join(people, "customer_id").join(favourite, "customer_id").select(
        F.col("customer_id").alias("shopper_id"), "last_refill_date", "usual_days", "due_date", "product_id", "channels")
