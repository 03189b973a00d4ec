"""Exact duplicate groups by content-defined chunk recipes, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import written

# A chunk ends after the first "e " or line end past 512 characters, at 4,096 at the latest. The cut depends on
# the text around it alone, so shared passages give equal chunks wherever they stand.
CHUNK = r"(?s).{512,4095}?(?:e |\n)|.{1,4096}"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are identical; of each group the row with the largest id stays.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Null text counts as empty. A null id is
    smaller than all others. Rows that repeat an id and a text are all kept or
    all dropped, and each counts in ``group_size``.

    Each text becomes a recipe: the ordered list of its chunks' identifiers.
    An identifier is 64 bits; it is verified when all chunks that carry it have
    one SHA-256 digest. Documents are equal when their recipes are, and only
    recipes move between tasks. A document with a chunk whose identifier is
    not verified is compared by its whole digest as well.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    recipes = written(docs.select(
        F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"),
        F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("name"), F.unhex(F.sha2(c, 256)).alias("proof")))
        .alias("chunks")), "recipes")
    # A struct of fixed-size hashes per chunk: the dictionary never holds text.
    proofs = recipes.select(F.explode("chunks").alias("c")).groupBy("c.name", "c.proof").agg(F.lit(1).alias("one"))
    unsure = proofs.groupBy("name").count().where("count > 1").select("name")
    keyed = recipes.select("id", "digest", F.col("chunks.name").alias("recipe"), F.lit("").alias("doubt"))
    if not unsure.isEmpty():
        doubtful = (recipes.select("digest", F.explode("chunks.name").alias("name")).join(unsure, "name", "left_semi")
                    .select("digest").distinct())
        keyed = keyed.join(doubtful, "digest", "left_semi").withColumn("doubt", F.col("digest")) \
            .unionByName(keyed.join(doubtful, "digest", "left_anti"))
    # Written, so that the join reads both sides as they are and can split a recipe that very many documents have.
    groups = written(keyed.groupBy("recipe", "doubt").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")),
                     "groups")
    return keyed.join(groups, ["recipe", "doubt"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
