"""Reducing a DataFrame to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key (NULL equal to NULL): the greatest row by a total order.

    The order is ``order_by`` descending, then every remaining column in table
    order descending, with NULL lowest everywhere, so the pick never depends on
    partitioning or arrival order. Rows that tie on every column are copies.

    Runs as a hash-partitioned aggregate of ``max(struct(...))``: map-side
    partial aggregation collapses copies before the shuffle, and no key can
    hold more than its own versions, so a hot value in a non-key column does
    not skew it.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = list(order_by) + rest
    packed = F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(ranked)])).alias("_best")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_best._{i}").alias(c) for i, c in enumerate(ranked)]).select(*df.columns)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct tuples of ``cols`` (all columns by default); NULL equals NULL."""
    return (df.select(*cols) if cols else df).distinct()
