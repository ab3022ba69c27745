"""Surrogate key assignment without a one-task global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

_ID_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def max_key(df: DataFrame, key: str) -> int:
    """The highest key of a table, 0 when it is empty (one scalar to the driver)."""
    row = df.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def assign_dense_keys(members: DataFrame, order_by: Sequence[str | Column], key: str,
                      base: int = 0, num_partitions: int | None = None,
                      key_type: str = "bigint", start: int = 1, step: int = 1) -> DataFrame:
    """Number rows ``base + start, base + start + step, ...`` in ascending ``order_by`` (NULL first).

    Equal to a global ``row_number()`` over that order, but distributed: the
    rows are range-partitioned and sorted within partitions, each row takes its
    index within its partition, and a partition's offset is the running total
    of the sizes of the partitions before it. The range bounds are sampled, so
    the numbered rows are checkpointed to the shared checkpoint folder before
    the sizes are counted; this also cuts lineage so a lost executor cannot
    renumber rows. ``order_by`` must be unique per row for the numbering to be
    repeatable.
    """
    spark = members.sparkSession
    checkpoint_root(spark)
    order = _order(order_by)
    # Without an explicit count AQE may merge adjacent small ranges, which keeps their order.
    if num_partitions:
        ranged = members.repartitionByRange(num_partitions, *order)
    else:
        ranged = members.repartitionByRange(*order)
    numbered = (ranged.sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    with_pos = (numbered
                .withColumn("_pid", F.shiftright("_mid", _ID_BITS))
                .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _ID_BITS) - 1))))
    sizes = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # offsets has one row per partition, so broadcasting it is bounded by the partition count
    out = with_pos.join(F.broadcast(offsets), "_pid")
    position = F.col("_off") + F.col("_idx")
    keyed = out.withColumn(key, (F.lit(base + start) + position * F.lit(step)).cast(key_type))
    return keyed.drop("_mid", "_pid", "_idx", "_off")


def assign_sparse_keys(members: DataFrame, key: str, base: int = 0) -> DataFrame:
    """Unique keys above ``base`` with gaps and no sort.

    ``base + 1 + monotonically_increasing_id()``. The ids depend on the
    partitioning, so the result is checkpointed before anyone reads the keys.
    """
    checkpoint_root(members.sparkSession)
    keyed = members.withColumn(key, F.lit(base) + F.lit(1) + F.monotonically_increasing_id())
    return keyed.checkpoint(eager=True)
