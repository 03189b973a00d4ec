"""Product universe from separate attribute lists, for users without a variant catalog table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.catalog import explicit_variants, variant_grid


@dataclass(frozen=True)
class AttributeLists:
    """What a shop can sell. Devices, accessories and spare parts have other brands than refills.

    A bulk refill is (brand, scent, grams, name suffix or None).
    """

    device_brands: tuple[str, ...] = ()
    refill_brands: tuple[str, ...] = ()
    devices: tuple[str, ...] = ()
    accessories: tuple[str, ...] = ()
    spare_parts: tuple[str, ...] = ()
    scents: tuple[str, ...] = ()
    refill_grams: tuple[int, ...] = ()
    bulk_refills: tuple[tuple, ...] = ()


def universe_of_lists(spark: SparkSession, lists: AttributeLists) -> DataFrame:
    """All variants that the lists allow, then the bulk refills.

    The rows can take the place of the variant catalog in ``generate_items``.
    An empty list leaves out the products that need it.
    """
    def column(name, kind, values):
        return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")

    templates = [(code, t) for code, names in [("DEVICE", lists.devices), ("ACCESSORY", lists.accessories),
                                               ("SPARE_PART", lists.spare_parts)] for t in names]
    grid = variant_grid(column("brand", "string", lists.device_brands),
                        spark.createDataFrame(templates, "category string, template string"),
                        column("brand", "string", lists.refill_brands),
                        column("scent", "string", lists.scents), column("gramm_g", "int", lists.refill_grams))
    bulk = spark.createDataFrame([("REFILL", True, *row) for row in lists.bulk_refills],
                                 "category string, is_bulk boolean, brand string, scent string, gramm_g int, suffix string")
    return grid.unionByName(explicit_variants(bulk))


# Lists that name a product after a device brand, and the category of that product.
TEMPLATE_LISTS = {"devices": "DEVICE", "accessories": "ACCESSORY", "spare_parts": "SPARE_PART"}


def universe_of_tables(entries: DataFrame, bulk_refills: DataFrame) -> DataFrame:
    """The same universe from a table of list entries and a table of bulk refills.

    ``entries`` has ``list_name``, ``value`` (text) and ``grams`` (for
    ``refill_sizes``). Other lists and entries without their value are ignored; an
    entry listed twice counts twice.
    """
    def texts(name, column):
        return entries.where((F.col("list_name") == name) & F.col("value").isNotNull()).select(F.col("value").alias(column))

    category = F.create_map(*[F.lit(x) for pair in TEMPLATE_LISTS.items() for x in pair])[F.col("list_name")]
    templates = entries.where(F.col("list_name").isin(*TEMPLATE_LISTS) & F.col("value").isNotNull()) \
        .select(category.alias("category"), F.col("value").alias("template"))
    sizes = entries.where((F.col("list_name") == "refill_sizes") & F.col("grams").isNotNull()) \
        .select(F.col("grams").alias("gramm_g"))
    grid = variant_grid(texts("device_brands", "brand"), templates, texts("refill_brands", "brand"),
                        texts("scents", "scent"), sizes)
    bulk = bulk_refills.withColumns({"category": F.lit("REFILL"), "is_bulk": F.lit(True)})
    return grid.unionByName(explicit_variants(bulk))
