"""Shared inputs of the ready-made jobs: where tables live and the load context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import apply_session_settings

# Default loading account and load time of the jobs (UTC); callers pass their own.
DEFAULT_USER = "loader"
DEFAULT_LOAD_TIME = "2025-07-01 00:00:00"
# Default players for the membership jobs.
DEFAULT_PLAYERS = ("Zorvath Emberquill", "Nobody Here")


def source_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan the source table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    apply_session_settings(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def load_time(at: str = DEFAULT_LOAD_TIME) -> Column:
    """A load time given as UTC text, as a timestamp literal."""
    return F.lit(at).cast("timestamp")
