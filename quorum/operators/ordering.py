"""Order-dependent operators that stay balanced when one key is huge.

A running total over ``Window.partitionBy(key).orderBy(...)`` sends every row
of a key to one task, and a global row number sends the whole table to one
task. Here the rows are range-partitioned on ``(key, order...)`` instead, so a
hot key spans many partitions. Each partition computes its local running
values; a small table of per-(key, partition) totals (a few rows per
partition for keys that span partitions, one row per key otherwise) supplies
the offset contributed by earlier partitions.

The range-partitioned rows are checkpointed to the session's checkpoint
folder, so the partition index of every row is fixed once and survives lost
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.sources.storage import shared_root

_PID = "_range_part"


def range_partition_checkpoint(
    df: DataFrame, keys: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` on ``keys`` (sort-order columns allowed), tag
    each row with its partition index in ``_range_part`` and checkpoint it.

    Without ``num_partitions`` the session's shuffle partition count applies
    and adaptive execution may merge small neighbouring ranges; merged
    partitions still cover contiguous ranges in order, which is all the
    offset computation needs.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(int(num_partitions), *keys) if num_partitions else df.repartitionByRange(*keys)
    return ranged.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)


def running_sum(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    start: DataFrame | None = None,
    start_col: str = "initial",
    dedupe_on: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Per ``key``, the running sum of ``value`` in ``order`` (inclusive).

    * ``start``: optional ``(key, start_col)`` table of start values; a
      missing or null start is 0.
    * ``dedupe_on``: a column whose repeated values are exact copies of one
      row; only the first copy counts and is returned. It must be the last
      ``order`` column so that copies are adjacent.
    * Null ``value``s add 0.
    """
    ranged = range_partition_checkpoint(
        df, [F.col(key), *[F.col(c) for c in order]], num_partitions
    )
    w = Window.partitionBy(key, _PID).orderBy(*order)
    if dedupe_on is not None:
        first_copy = F.lag(dedupe_on).over(w).isNull() | (F.lag(dedupe_on).over(w) != F.col(dedupe_on))
        ranged = ranged.withColumn("_first_copy", first_copy).filter("_first_copy").drop("_first_copy")
    inc = F.coalesce(F.col(value), F.lit(0)).cast("bigint")
    local = ranged.withColumn(
        "_local", F.sum(inc).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # Totals per (key, partition); a key sits in one partition unless it is
    # big enough to span a range boundary, so this table has about one row per key.
    totals = ranged.groupBy(key, _PID).agg(F.sum(inc).alias("_part_total"))
    before = Window.partitionBy(key).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part_total").over(before), F.lit(0)))
    if start is not None:
        starts = start.select(F.col(key), F.coalesce(F.col(start_col), F.lit(0)).cast("bigint").alias("_start"))
        offsets = offsets.join(starts, key, "left").withColumn(
            "_offset", F.col("_offset") + F.coalesce(F.col("_start"), F.lit(0))
        )
    offsets = offsets.select(key, _PID, "_offset")
    joined = local.join(offsets, [key, _PID], "inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_offset", "_local", _PID
    )


def global_position(
    df: DataFrame, order: Sequence[Column], out: str = "position", num_partitions: int | None = None
) -> DataFrame:
    """Number every row 1..n in ``order`` without a single-partition window.

    Rows equal in every ``order`` column get consecutive positions in an
    arbitrary order among themselves.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(int(num_partitions), *order) if num_partitions else df.repartitionByRange(*order)
    # In a sorted partition the id is the partition's index and, in the low 33 bits, the row's.
    ranked = ranged.sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    ranked = ranked.checkpoint(eager=True).withColumn(_PID, F.shiftright("_id", 33))
    counts = ranked.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a proven, small size for a broadcast.
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ranked.join(F.broadcast(offsets), _PID).withColumn(out, position.cast("bigint")).drop("_offset", "_id", _PID)


def top_k_distinct(df: DataFrame, k: int, order: Sequence[Column], key: str, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` distinct ``key``s in ``order``, numbered 1..k.

    Rows with the same ``key`` must be exact copies. Instead of de-duplicating
    the whole table, it takes the first ``limit`` rows (a per-partition top-k
    and a small merge), and grows ``limit`` only while copies crowd out
    distinct keys.
    """
    limit = max(4 * k, 16)
    while True:
        head = df.orderBy(*order).limit(limit)
        stats = head.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d")).first()
        if stats["d"] >= k or stats["n"] < limit:
            break
        limit *= 4
    firsts = head.dropDuplicates([key]).orderBy(*order).limit(k)
    # At most k rows here, so an unpartitioned window is safe.
    return firsts.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
