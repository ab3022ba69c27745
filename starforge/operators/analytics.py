"""Generic analytic operators: counts, statistics, top-k and global neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import join_on
from starforge.session import checkpoint_root


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_counts(df: DataFrame, by: Sequence[str], name: str = "rows", min_count: int = 1,
                 descending: bool = True) -> DataFrame:
    """Rows per group (NULL is a group of its own), most frequent first.

    ``min_count`` above 1 keeps only repeated values (a HAVING filter).
    """
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    if min_count > 1:
        out = out.filter(F.col(name) >= min_count)
    return out.orderBy(F.col(name).desc() if descending else F.col(name).asc())


def stats_by(df: DataFrame, by: Sequence[str], value: str, count_name: str = "rows",
             prefix: str = "") -> DataFrame:
    """Count of rows, and mean (double), minimum and maximum of non-NULL ``value``."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(F.col(value).cast("double")).alias(f"avg_{prefix or value}"),
        F.min(value).alias(f"min_{prefix or value}"),
        F.max(value).alias(f"max_{prefix or value}"),
    )


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, shares: dict[str, float], width: float) -> DataFrame:
    """For each group and each ``name -> share``: the smallest ``value`` that at least that share of the rows does not exceed.

    Never interpolated, and never all rows of a group in one task. Rows are first counted in
    buckets of ``width``; the running count tells the bucket that holds the answer, and only
    its distinct values are sorted.
    """
    by = list(by)
    bucket = F.floor(F.col(value) / width).alias("_bucket")
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, bucket, value).agg(F.count("*").alias("_n"))
    buckets = counts.groupBy(*by, "_bucket").agg(F.sum("_n").alias("_rows"))
    order = Window.partitionBy(*by).orderBy("_bucket")
    buckets = (buckets.withColumn("_until", F.sum("_rows").over(order))
               .withColumn("_all", F.sum("_rows").over(Window.partitionBy(*by))))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(share).alias("share")) for name, share in shares.items()]))
    rank = F.greatest(F.ceil(F.col("_wanted.share") * F.col("_all")), F.lit(1))
    hits = (buckets.withColumn("_wanted", wanted).withColumn("_rank", rank - (F.col("_until") - F.col("_rows")))
            .where(F.col("_rank").between(1, F.col("_rows"))).select(*by, "_bucket", "_wanted.name", "_rank"))
    inside = join_on(counts, hits, [*by, "_bucket"])
    so_far = F.sum("_n").over(Window.partitionBy(*by, "_bucket", "name").orderBy(value))
    found = inside.withColumn("_until", so_far).where(F.col("_until") >= F.col("_rank"))
    return found.groupBy(*by).agg(*[F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in shares])


def top_k(df: DataFrame, order_by: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` with their 1-based rank.

    Each partition keeps its own best ``n`` before the merge
    (TakeOrderedAndProject), so only ``n`` rows per partition move; the rank is
    then numbered over at most ``n`` rows. ``order_by`` should be a total order.
    """
    best = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return best.withColumn(rank, F.row_number().over(w).cast("int"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a top-n in that order, else any ``n`` rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def last_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The last ``n`` rows in ascending ``order_by``, kept as a DataFrame (reversed order, then limit)."""
    return df.orderBy(*[F.col(c).desc_nulls_first() for c in order_by]).limit(n)


def previous_in_order(df: DataFrame, order_by: Sequence[str], value: str, prev: str,
                      default: Column | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``prev``: ``value`` of the preceding row in a global order (``default`` for the first).

    A plain ``lag`` over an unpartitioned window would sort every row in one
    task. Instead rows are range-partitioned on the order and checkpointed (the
    bounds are sampled); ``lag`` runs within each range, and the first row of a
    range takes the last value of the nearest non-empty range before it, found
    from one summary row per range. ``order_by`` must be unique per row.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    spread = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (spread
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    last_of_range = ranged.groupBy("_pid").agg(
        F.max(F.struct(*[F.col(c) for c in order_by], F.col(value).alias("_v"))).alias("_last"))
    before = Window.orderBy("_pid")
    carry = last_of_range.select("_pid", F.lag(F.col("_last._v")).over(before).alias("_carry"))
    # carry has one row per range, so broadcasting it is bounded by the partition count
    w = Window.partitionBy("_pid").orderBy(*order)
    lagged = ranged.withColumn(prev, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    out = lagged.join(F.broadcast(carry), "_pid", "left")
    first_value = F.col("_carry") if default is None else F.coalesce(F.col("_carry"), default)
    out = out.withColumn(prev, F.when(F.col("_first"), first_value).otherwise(F.col(prev)))
    return out.drop("_pid", "_carry", "_first")
