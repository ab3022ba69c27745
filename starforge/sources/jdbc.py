"""Relational sources read in parallel over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` with ``num_partitions`` range queries on numeric ``column``.

    ``lower`` and ``upper`` only set the stride of the ranges; rows outside them
    land in the first and last range, so nothing is lost.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=dict(properties or {}))
