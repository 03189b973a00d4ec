"""Gap-free keys and occurrence numbers without a single-task window.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
leaves gaps. ``dense_number`` instead range-partitions on the order, numbers
rows inside each sorted partition, and adds the running total of the earlier
partitions' counts (a table with one row per partition). The placed rows are
written once to the shared folder, and both the counts and the numbers come
from that copy: a range exchange that ran twice could draw other boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.joins import lookup
from basketry.sources.tables import written

_POS_MASK = (1 << 33) - 1
# Rows that one task is meant to hold at a time.
TASK_ROWS = 1 << 20
# A group of up to so many rows may be left to one task.
GROUP_ROWS = 1 << 18


def _num_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _placed(df: DataFrame, order: list, partitions: int | None) -> DataFrame:
    """A written copy of ``df`` in the given order, each row with its partition and its position in it."""
    n = _num_partitions(df, partitions)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK))))
    return written(ranged, "numbered")


def dense_number(df: DataFrame, order: list, id_col: str,
                 partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows 1..N without gaps in the given order.

    The order must be total (end it with a unique key) for the numbers to be
    reproducible. ``order`` holds column names or sort expressions.
    """
    ranged = _placed(df, order, partitions)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("bigint")
    ).drop("_part", "_pos", "_offset")


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one task, and about ``TASK_ROWS`` rows at most in each task however many there are."""
    return df.repartition(max(df.count() // TASK_ROWS + 1, df.sparkSession.sparkContext.defaultParallelism), *keys)


def _by_size(df: DataFrame, group_cols: list[str], source: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``df`` without the groups that have over ``GROUP_ROWS`` rows in ``source``, and those alone (None if there are none)."""
    large = written(source.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > GROUP_ROWS)
                    .select(*group_cols), "large_groups")
    if large.isEmpty():
        return df, None
    return tuple(df.join(F.broadcast(large), group_cols, how) for how in ("left_anti", "left_semi"))


def null_marked(cols: list[str]) -> list[Column]:
    """String forms of columns, for keys over whole rows. ∅ stands for NULL and is doubled inside text."""
    return [F.coalesce(F.replace(F.col(c).cast("string"), F.lit("∅"), F.lit("∅∅")), F.lit("∅")) for c in cols]


def row_key(cols: list[str]) -> Column:
    """One string that identifies the values of all ``cols`` (NULL-aware)."""
    return F.concat_ws("␟", *null_marked(cols))


def with_occurrence(df: DataFrame, cols: list[str] | None = None,
                    occ_col: str = "occurrence", chunk: int = 1 << 16) -> DataFrame:
    """Give each row its 1-based position among the rows equal to it.

    A bag has no key; equal rows are told apart by their occurrence number.
    Rows are counted per distinct value (partial aggregation, so a value
    repeated a billion times costs one row per task), then re-expanded in
    chunks of at most ``chunk`` copies, which spreads a hot value over tasks.
    The result equals the input as a multiset.
    """
    cols = cols or df.columns
    return repeat_rows(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")), occ_col, chunk)


def repeat_rows(counted: DataFrame, occ_col: str, chunk: int = 1 << 16, most: str = "_copies") -> DataFrame:
    """Each row as often as its bigint column ``_copies`` says, numbered from 1 in ``occ_col``.

    A row with more than ``chunk`` copies is expanded by several tasks. If ``_copies`` is computed, ``most`` can name
    a stored column that is never below it: the search for such rows then skips files without any.
    """
    cols = [c for c in counted.columns if c not in ("_copies", most)]
    small = counted.filter(F.col("_copies") <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))).alias(occ_col))
    hot = (counted.filter((F.col(most) > chunk) & (F.col("_copies") > chunk))
           .withColumn("_chunk", F.explode(F.sequence(
               F.lit(0).cast("bigint"), ((F.col("_copies") - 1) / F.lit(chunk)).cast("bigint"))))
           .repartition("_chunk", *cols))
    first = F.col("_chunk") * F.lit(chunk) + 1
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * F.lit(chunk))
    hot = hot.select(*cols, F.explode(F.sequence(first, last)).alias(occ_col))
    return small.unionByName(hot)


def group_number(df: DataFrame, group_cols: list[str], order: list, id_col: str,
                 partitions: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """``row_number()`` within groups, without putting a large group in one task.

    If most groups are small, name a ``source`` that has at least as many rows of each group as ``df``
    and is cheap to count: then only its large groups are numbered as follows, the others each by one task.

    Rows are numbered globally in (group, order) order by ``dense_number``;
    each group's first number comes from a per-group minimum (partial
    aggregation, so a hot group costs one row per task) and is subtracted.
    """
    if source is not None:
        small, large = _by_size(df.dropna(subset=group_cols), group_cols, source)
        numbered = small.withColumn(id_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)).cast("bigint"))
        return numbered if large is None else numbered.unionByName(group_number(large, group_cols, order, id_col, partitions))
    numbered = dense_number(df, [F.col(c) for c in group_cols] + list(order), "_global", partitions)
    firsts = numbered.groupBy(*group_cols).agg(F.min("_global").alias("_first"))
    joined = numbered.join(lookup(firsts), group_cols)
    return joined.withColumn(id_col, (F.col("_global") - F.col("_first") + 1).cast("bigint")) \
        .drop("_global", "_first")


def running_total(df: DataFrame, group_cols: list[str], order: list, value: str, out: str,
                  partitions: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the earlier rows of the same group (0 for the first).

    With a ``source`` (see ``group_number``) small groups are summed by one task each. Otherwise rows are placed in (group, order) order over all tasks, so a large group
    spans several of them: each sums its own rows and adds what the group has
    in earlier ones.
    """
    if source is not None:
        small, large = _by_size(df, group_cols, source)
        before = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        summed = small.withColumn(out, F.coalesce(F.sum(value).over(before), F.lit(0)))
        return summed if large is None else summed.unionByName(running_total(large, group_cols, order, value, out, partitions))
    placed = _placed(df, [*group_cols, *order], partitions)
    before = Window.partitionBy("_part", *group_cols).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_part", *group_cols).agg(F.sum(value).alias("_sum"))
    # Only the first group of a partition can have begun in an earlier one: at most one row per partition.
    carried = sums.withColumn("_carried", F.sum("_sum").over(earlier)).where("_carried is not null").drop("_sum")
    totals = placed.withColumn(out, F.coalesce(F.sum(value).over(before), F.lit(0)))
    return totals.join(F.broadcast(carried), ["_part", *group_cols], "left") \
        .withColumn(out, F.col(out) + F.coalesce("_carried", F.lit(0))).drop("_part", "_pos", "_carried")


def keyed_in_place(df: DataFrame) -> DataFrame:
    """The rows and keys of ``keyed_rows``, without moving rows that occur once.

    Only a hash of each row is shuffled, to find the rows that repeat.
    """
    marked = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = written(marked.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"), "repeated_rows")
    repeated = lookup(repeated)
    single = marked.join(repeated, "_hash", "left_anti").drop("_hash").withColumn(
        "_row_key", F.concat_ws("␟", row_key(df.columns), F.lit("1")))
    return single.unionByName(keyed_rows(marked.join(repeated, "_hash", "left_semi").drop("_hash")))


def keyed_rows(df: DataFrame, key_col: str = "_row_key", cols: list[str] | None = None) -> DataFrame:
    """Give every row of a bag a unique string key: its values plus its occurrence number."""
    cols = cols or df.columns
    occ = with_occurrence(df, cols, "_occ")
    return occ.withColumn(key_col, F.concat_ws("␟", row_key(cols), F.col("_occ").cast("string"))) \
        .drop("_occ")
