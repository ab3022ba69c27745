"""Column mapping, derived columns and audit stamps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``source -> target`` columns in mapping order; a target named twice keeps its first source."""
    seen: set[str] = set()
    cols = []
    for src, dst in mapping.items():
        if dst in seen:
            continue
        seen.add(dst)
        cols.append(F.col(src).alias(dst))
    return df.select(*cols)


def derive(df: DataFrame, exprs: Mapping[str, str | Column]) -> DataFrame:
    """Add or replace columns from SQL expression strings or Columns."""
    return df.withColumns({k: (F.expr(v) if isinstance(v, str) else v) for k, v in exprs.items()})


def with_audit(df: DataFrame, user: str, at: Column | None = None, user_col: str = "_LoadUser",
               time_col: str = "_LoadTimestamp", date_col: str | None = None) -> DataFrame:
    """Stamp the loading user, the load time (default: now) and optionally the load date."""
    t = at if at is not None else F.current_timestamp()
    out = df.withColumn(user_col, F.lit(user)).withColumn(time_col, t)
    return out.withColumn(date_col, F.to_date(t)) if date_col else out
