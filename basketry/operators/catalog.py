"""Variant catalog: expand attribute lists into product variants and tag sampling pools.

The catalog table carries, per row, the attribute it came from (template for
devices, accessories and spare parts; scent and grams for refills) and, for
bulk refills, an optional name suffix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.joins import lookup

UNIVERSE_COLUMNS = ["product_name", "brand", "category", "gramm_g", "is_bulk"]
# The four category codes the pools are built from, and their pool names.
NON_REFILL_POOLS = {"DEVICE": "device", "ACCESSORY": "accessory", "SPARE_PART": "spare_part"}
CATEGORY_CODES = ["DEVICE", "ACCESSORY", "SPARE_PART", "REFILL"]


def expand_variants(catalog: DataFrame) -> DataFrame:
    """Every (brand, template) per non-refill code and every (brand, scent, size) refill.

    Attribute lists are taken from the catalog as written, NULLs ignored:
    brands, templates per code, scents, and grams of regular refills. Each list
    is a distinct projection, so the only large relation is the brand list.
    """
    brands = catalog.select("brand").where(F.col("brand").isNotNull()).distinct()
    templates = (catalog.where(F.col("category").isin(*NON_REFILL_POOLS))
                 .where(F.col("template").isNotNull())
                 .select("category", "template").distinct())
    scents = catalog.select("scent").where(F.col("scent").isNotNull()).distinct()
    sizes = (catalog.where((F.col("category") == "REFILL") & ~F.col("is_bulk"))
             .where(F.col("gramm_g").isNotNull()).select("gramm_g").distinct())
    return variant_grid(brands, templates, brands, scents, sizes)


def variant_grid(brands: DataFrame, templates: DataFrame, refill_brands: DataFrame, scents: DataFrame,
                 sizes: DataFrame) -> DataFrame:
    """Every brand with every (category, template), and every refill brand with every scent and size."""
    # The variant grid is the product of the brand list with the attribute
    # vocabularies. Those are size-checked broadcasts, so each task pairs its
    # share of brands with them locally and no side is shuffled.
    refill_attrs = lookup(lookup(scents).crossJoin(lookup(sizes)))
    fixed = brands.crossJoin(lookup(templates)).select(
        F.concat_ws(" ", "brand", "template").alias("product_name"),
        "brand", "category",
        F.lit(None).cast("int").alias("gramm_g"),
        F.lit(False).alias("is_bulk"))
    refills = refill_brands.crossJoin(refill_attrs).select(
        F.format_string("%s Refill Liquid %s %d", "brand", "scent", "gramm_g").alias("product_name"),
        "brand", F.lit("REFILL").alias("category"),
        F.col("gramm_g").cast("int").alias("gramm_g"), F.lit(False).alias("is_bulk"))
    return fixed.unionByName(refills)


def strip_ws(c):
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def explicit_variants(catalog: DataFrame) -> DataFrame:
    """Bulk refill records (is_bulk, category exactly REFILL) as universe rows.

    Name: brand, 'Refill Liquid', scent and grams joined by single spaces with
    NULL parts left out, then the stripped suffix when it is not empty.
    """
    bulk = catalog.where(F.col("is_bulk") & (F.col("category") == "REFILL"))
    suffix = F.nullif(strip_ws(F.col("suffix")), F.lit(""))
    name = F.concat_ws(" ", F.col("brand"), F.lit("Refill Liquid"), F.col("scent"),
                       F.col("gramm_g").cast("string"), suffix)
    return bulk.select(name.alias("product_name"), "brand", F.lit("REFILL").alias("category"),
                       F.col("gramm_g").cast("int").alias("gramm_g"), F.lit(True).alias("is_bulk"))


def build_universe(catalog: DataFrame) -> DataFrame:
    """Multiset union of the generated variants and the listed bulk records."""
    return expand_variants(catalog).unionByName(explicit_variants(catalog))


def pool_of(category, is_bulk):
    """The sampling pool of a row; NULL for a category that is not exactly a code."""
    category, is_bulk = F.col(category), F.col(is_bulk)
    return (F.when(category == "DEVICE", F.lit("device"))
            .when(category == "ACCESSORY", F.lit("accessory"))
            .when(category == "SPARE_PART", F.lit("spare_part"))
            .when((category == "REFILL") & is_bulk, F.lit("bulk_refill"))
            .when(category == "REFILL", F.lit("refill")))


def tag_pools(catalog: DataFrame) -> DataFrame:
    """Add the pool column and drop rows whose category is not exactly a code."""
    return catalog.withColumn("pool", pool_of("category", "is_bulk")).where(F.col("pool").isNotNull())
