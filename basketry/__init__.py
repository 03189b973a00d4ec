"""basketry: build and check large retail datasets with Spark.

The library turns a variant catalog, pricing settings, a contact vocabulary and
behaviour menus into three related tables (a priced product master, a customer
master and an invoice-line fact), and offers the reports that check such a
fact against its masters and its behaviour profiles.

Every step is a plain function from DataFrames to DataFrames made of built-in
Spark expressions. Random choices are keyed hashes of the row, so results do
not depend on partitioning and can be checked against SQL.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
