"""Ordering helpers that stay distributed.

``ordered_positions`` numbers rows 1..n in a total order without a window
over the whole table: rows are range-partitioned and sorted, each partition
counts its rows, and a row's position is the rows in earlier partitions plus
its index inside its own.  The per-partition counts form a table with one
row per partition, which is the only thing broadcast.

``top_k_per_group`` keeps the first ``k`` rows of each group.  It first keeps
``k`` rows per (group, salt) and only then ranks per group, so a group holding
a large share of all rows is ranked by many tasks, not one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feelink.session import materialize

_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def asc_last(*cols: str) -> list[Column]:
    """Ascending order with NULL last, in binary string order."""
    return [F.col(c).asc_nulls_last() for c in cols]


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in the given total order.

    Rows that compare equal in ``order`` may take either of their positions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning reads its input twice, to sample it and to deal it out.  Its bounds differ from one run to the
    # next, so the dealt rows are stored too: the offsets and the numbering below must see the same partitions.
    local = materialize(
        materialize(df)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _PARTITION_BITS))
    )
    # One row per partition: a bounded, broadcastable table of offsets.
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("bigint"))
        .drop("_part", "_idx", "_off")
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_buckets: int = 16,
    salt_on: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (ties broken by ``order`` only)."""
    salt_cols = list(salt_on) if salt_on else [c for c in df.columns if c not in group]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    first = salted.withColumn(
        "_rk", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).filter(F.col("_rk") <= k)
    return (
        first.withColumn("_rk", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        .filter(F.col("_rk") <= k)
        .drop("_rk", "_salt")
    )
