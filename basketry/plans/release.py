"""Release of products, customers and sales to outsiders, with customers under stand-in ids."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.stand_ins import stand_in
from basketry.plans.customers import pseudonymize_customers
from basketry.sources.versions import publish_tables


def released_sales(lines: DataFrame, secret: str) -> DataFrame:
    """Repaired lines whose customer id, alone and at the head of the invoice id, is a stand-in."""
    rest = F.substr("invoice_id", F.length(F.col("customer_id").cast("string")) + 1)
    other = stand_in("customer_id", secret)
    return lines.withColumn("_other", other).withColumns(
        {"invoice_id": F.concat(F.col("_other").cast("string"), rest), "customer_id": F.col("_other")}).drop("_other")


def share_dataset(lines: DataFrame, shoppers: DataFrame, products: DataFrame, vocab: DataFrame, secret: str,
                  out_dir: str) -> dict[str, DataFrame]:
    """Publish ``products``, ``customers`` and ``sales`` under ``out_dir`` as one version.

    ``lines`` are repaired sales. Whoever holds the secret can turn stand-ins back with
    ``turned_back``. Invented contacts are drawn by a seed that follows from the
    secret too, or others could find an id by trying which one gives the contacts they see.
    """
    seed = int.from_bytes(hashlib.sha256(f"contacts {secret}".encode()).digest()[:7])
    customers = pseudonymize_customers(shoppers, vocab, seed).withColumn("shopper_id", stand_in("shopper_id", secret))
    return publish_tables({"products": products, "customers": customers, "sales": released_sales(lines, secret)}, out_dir)
