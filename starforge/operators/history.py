"""Type-2 history: versions of tracked attributes with validity ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import join_on
from starforge.operators.keys import assign_dense_keys, max_key


def _changed(cur: Sequence[str], prev: Sequence[str]) -> F.Column:
    same = F.lit(True)
    for c, p in zip(cur, prev):
        same = same & F.col(c).eqNullSafe(F.col(p))
    return ~same


def version_starts(observations: DataFrame, entity: Sequence[str], tracked: Sequence[str], ts: str,
                   bucket: str = "minute") -> DataFrame:
    """The observations that open a version: each maximal run of equal tracked values.

    Observations of an entity are ordered by ``ts`` and then the tracked values.
    The runs are found in two passes so no entity's whole history is ever sorted
    in one task: first within (entity, time bucket; a minute by default), which keeps only the rows
    that change the value inside the bucket; then across the remaining rows of
    an entity, whose number is bounded by buckets plus changes, not by volume.
    Returning to an earlier value opens a new version.
    """
    entity, tracked = list(entity), list(tracked)
    order = [F.col(ts).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tracked]]
    prev = [f"_prev_{c}" for c in tracked]

    # A column, since windows over one expression would each shuffle the rows anew.
    w1 = Window.partitionBy(*entity, "_bucket").orderBy(*order)
    local = observations.select(*entity, *tracked, ts).withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    for c, p in zip(tracked, prev):
        local = local.withColumn(p, F.lag(c).over(w1))
    first_in_bucket = F.lag(F.lit(1)).over(w1).isNull()
    local = local.withColumn("_first", first_in_bucket)
    local = local.filter(F.col("_first") | _changed(tracked, prev)).select(*entity, *tracked, ts)

    w2 = Window.partitionBy(*entity).orderBy(*order)
    starts = local
    for c, p in zip(tracked, prev):
        starts = starts.withColumn(p, F.lag(c).over(w2))
    starts = starts.withColumn("_first", F.lag(F.lit(1)).over(w2).isNull())
    return starts.filter(F.col("_first") | _changed(tracked, prev)).select(*entity, *tracked, ts)


def _number_runs(df: DataFrame, within: Sequence[str], order: Sequence[F.Column], tracked: Sequence[str]) -> DataFrame:
    """Add ``_run``: how many times ``tracked`` has changed so far, in ``order`` within each group."""
    w = Window.partitionBy(*within).orderBy(*order)
    previous = F.lag(F.struct(*tracked)).over(w)
    changed = previous.isNull() | ~previous.eqNullSafe(F.struct(*tracked))
    return df.withColumn("_new", changed.cast("int")).withColumn("_run", F.sum("_new").over(w)).drop("_new")


def runs(observations: DataFrame, entity: Sequence[str], tracked: Sequence[str], ts: str, value: str,
         bucket: str = "minute") -> DataFrame:
    """Each maximal run of equal ``tracked`` values: its first ``ts``, its ``rows`` and the ``total`` of ``value``.

    Observations are ordered as in ``version_starts``, and runs are found in the same two
    passes: first within (entity, time bucket), where each run shrinks to one row, then
    across these rows of an entity, whose runs are joined where they meet. So the rows
    sorted together never grow with the volume of one entity. ``_run`` numbers an entity's runs.
    """
    entity, tracked = list(entity), list(tracked)
    order = [F.col(ts).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tracked]]
    local = observations.select(*entity, *tracked, ts, value).withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    local = (_number_runs(local, [*entity, "_bucket"], order, tracked).groupBy(*entity, "_bucket", "_run", *tracked)
             .agg(F.min(ts).alias(ts), F.count("*").alias("rows"), F.sum(value).alias("total")).drop("_run", "_bucket"))
    return (_number_runs(local, entity, order, tracked).groupBy(*entity, "_run", *tracked)
            .agg(F.min(ts).alias(ts), F.sum("rows").alias("rows"), F.sum("total").alias("total")))


def scd2(observations: DataFrame, entity: Sequence[str], tracked: Sequence[str], ts: str,
         key: str, from_col: str = "FromDate", to_col: str = "ToDate",
         current_col: str = "IsCurrent", bucket: str = "minute") -> DataFrame:
    """History from scratch: one row per version with a half-open range.

    ``to_col`` is the next version's start (NULL on the last version) and
    ``current_col`` is 1 on the last version of each entity. Keys are numbered
    1, 2, ... by (entity, start, tracked values).
    """
    starts = version_starts(observations.filter(F.col(ts).isNotNull()), entity, tracked, ts, bucket)
    order = [from_col, *[F.col(c).asc_nulls_first() for c in tracked]]
    versions = (starts.withColumnRenamed(ts, from_col)
                .withColumn(to_col, F.lead(from_col).over(Window.partitionBy(*entity).orderBy(*order)))
                .withColumn(current_col, F.when(F.col(to_col).isNull(), 1).otherwise(0).cast("int")))
    keyed = assign_dense_keys(versions, [*entity, from_col, *tracked], key, key_type="int")
    return keyed.select(key, *entity, *tracked, from_col, to_col, current_col)


def reload_history(existing: DataFrame, recomputed: DataFrame, touched: DataFrame, entity: Sequence[str],
                   tracked: Sequence[str], key: str, from_col: str = "FromDate") -> DataFrame:
    """Replace the versions of the ``touched`` entities, keeping keys of surviving versions.

    ``recomputed`` holds the full history of every touched entity that still has
    one. A version that starts at the same time with the same tracked values
    keeps its key; new versions get keys above the existing maximum; other
    entities stay as they are.
    """
    version = [*entity, from_col, *tracked]
    untouched = join_on(existing, touched.select(*entity).distinct(), list(entity), "left_anti")
    old_keys = existing.select(*version, F.col(key).alias("_old_key"))
    matched = join_on(recomputed.drop(key), old_keys, version, "left")
    kept = matched.filter(F.col("_old_key").isNotNull()).withColumnRenamed("_old_key", key)
    fresh = matched.filter(F.col("_old_key").isNull()).drop("_old_key")
    fresh = assign_dense_keys(fresh, version, key, base=max_key(existing, key),
                              key_type=existing.schema[key].dataType.simpleString())
    return untouched.unionByName(kept.select(*existing.columns)).unionByName(fresh.select(*existing.columns))
