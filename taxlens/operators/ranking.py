"""Ranking without single-task windows: global row numbers, running sums and top-k per group.

A window without ``partitionBy`` (or partitioned by a hot key) sorts
everything in one task. These helpers sort with range partitioning instead,
which spreads the rows over many tasks in global order, and then add
per-partition offsets computed from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row's position in its partition in the low 33 bits


def _ordered(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    s = s.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Fix partition boundaries and ids once, in the shared checkpoint folder.
    return s.checkpoint(eager=True)


def _offsets(s: DataFrame, value: Column) -> Column:
    """The total of ``value`` over all partitions before a row's own, looked up by partition id."""
    totals = {r["_pid"]: r["t"] for r in s.groupBy("_pid").agg(F.sum(value).alias("t")).collect()}
    before = [*accumulate((totals.get(pid) or 0 for pid in range(max(totals, default=0))), initial=0)]
    return F.get(F.lit(before), F.col("_pid"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in the global ``order`` (which should be unique)."""
    s = _ordered(df, order, partitions)
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _POS_BITS)
    return s.withColumn(name, (_offsets(s, F.lit(1)) + pos + 1).cast("long")).drop("_pid", "_mid")


def running_sum_before(df: DataFrame, order: Sequence[Column], value: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over all rows strictly before each row in the global ``order``."""
    s = _ordered(df, order, partitions)
    w = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value).over(w), F.lit(0))
    return s.withColumn(name, _offsets(s, F.col(value)) + within).drop("_pid", "_mid")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank", salt_buckets: int = 32, salt_key: str | None = None) -> DataFrame:
    """The first k rows of each group in ``order`` (unique within a group), numbered 1..k.

    With no ``group`` the result is the overall top k.

    Phase one keeps the top k of each (group, salt) slice, where the salt
    hashes ``salt_key``; phase two ranks the at most ``k * salt_buckets``
    survivors of each group. A group holding a large share of all rows is
    thereby sorted in many tasks, and only small remainders meet in one.
    """
    g = list(group)
    if not g:
        # Overall top k: Spark keeps the first k rows of each partition and
        # merges those, so only k rows per partition ever meet; the window
        # then numbers just the k survivors.
        top = df.orderBy(*order).limit(k)
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    if salt_key is not None and salt_buckets > 1:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets)))
        w1 = Window.partitionBy(*g, "_salt").orderBy(*order)
        df = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_salt", "_r1")
    w2 = Window.partitionBy(*g).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w2).cast("int")).where(F.col(name) <= k)


def positions_in_group(df: DataFrame, group: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based position of the row within its group, ascending ``value``),
    ``_tie_pos`` (the lowest position among rows of the group with the same value) and ``_n``.

    Positions come from one global range-partitioned ordering; group starts
    and sizes are a small per-group aggregate, and tie positions a per-value
    aggregate, so no task ever sorts or buffers a whole group.
    """
    # A hash of the whole row breaks ties in the ordering, so a group where
    # many rows share one value is still split over several range
    # partitions; tie positions are the minimum per value, so the order
    # among equal values does not matter.
    spread = F.xxhash64(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns])
    numbered = global_row_number(df, [*[F.col(g) for g in group], F.col(value), spread], "_r", partitions)
    starts = numbered.groupBy(*group).agg(F.min("_r").alias("_start"), F.count("*").alias("_n"))
    ties = numbered.groupBy(*group, value).agg(F.min("_r").alias("_tie_r"))
    # NULL is a group like any other.
    starts = starts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_start", "_n")
    ties = ties.select(*[F.col(g).alias(f"_h{i}") for i, g in enumerate([*group, value])], "_tie_r")
    j = (numbered.join(starts, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)])
         .join(ties, [F.col(g).eqNullSafe(F.col(f"_h{i}")) for i, g in enumerate([*group, value])])
         .select(*numbered.columns, "_start", "_n", "_tie_r"))
    return (j.withColumn("_pos", F.col("_r") - F.col("_start") + 1)
            .withColumn("_tie_pos", F.col("_tie_r") - F.col("_start") + 1)
            .drop("_r", "_start", "_tie_r"))


def exact_medians(df: DataFrame, group: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count), NULLs skipped."""
    vals = df.where(F.col(value).isNotNull()).select(*group, value)
    pos = positions_in_group(vals, group, value, partitions)
    n = F.col("_n")
    mid = (F.col("_pos") == F.floor((n + 1) / 2)) | (F.col("_pos") == F.floor((n + 2) / 2))
    return pos.where(mid).groupBy(*group).agg(F.avg(F.col(value).cast("double")).alias("median"))
