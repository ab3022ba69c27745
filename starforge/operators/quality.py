"""Row-level quality rules: keep, mark, match and flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_valid(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is true; NULL counts as false."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def mark_invalid(df: DataFrame, col: str, invalid: Column, sentinel) -> DataFrame:
    """Replace ``col`` with ``sentinel`` where ``invalid`` holds."""
    return df.withColumn(col, F.when(F.coalesce(invalid, F.lit(False)), F.lit(sentinel)).otherwise(F.col(col)))


def drop_marked(df: DataFrame, col: str, sentinel) -> DataFrame:
    """Remove rows carrying the sentinel, and rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != F.lit(sentinel)))


def keep_matching(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Rows whose ``col`` contains a match of ``regex``; NULL never matches."""
    return df.filter(F.col(col).rlike(regex))


def flag_rejects(df: DataFrame, required: Sequence[str], flag: str = "reject_flag") -> DataFrame:
    """Add a 0/1 flag that is 1 when any required column is NULL; rows stay."""
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return df.withColumn(flag, F.when(missing, 1).otherwise(0).cast("int"))
