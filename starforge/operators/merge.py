"""Merges and row mutations as DataFrame-to-DataFrame operators.

Each operator returns the next state of the target; ``starforge.sources.tables``
persists it. Keys match NULL-safely, and the source is expected to hold one
row per key (see ``latest_per_key``), so a target row never fans out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.dedupe import latest_per_key

_SRC = "__s_"


def source_col(name: str) -> Column:
    """Refer to a source column inside ``upsert_with_assignments`` expressions."""
    return F.col(_SRC + name)


def all_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, NULL equal to NULL."""
    out = F.lit(True)
    for a, b in zip(left, right):
        out = out & a.eqNullSafe(b)
    return out


# What stands in for a NULL key of these types; the flag beside it keeps NULL apart. Others take 0.
_STAND_INS = {"string": "", "binary": "", "date": "1970-01-01", "timestamp": "1970-01-01", "timestamp_ntz": "1970-01-01"}


def _encoded_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add NULL-free encodings of the keys, (coalesce(k, default), isnull(k)), for plain equi-joins.

    Joining and grouping on the same encoded columns lets a reduced source keep
    its hash partitioning into the join, and a NULL key still matches a NULL key.
    """
    cols = []
    out = df
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = F.lit(_STAND_INS.get(dtype.typeName(), 0)).cast(dtype)
        out = out.withColumn(f"__k{i}", F.coalesce(F.col(k), default)).withColumn(f"__n{i}", F.col(k).isNull())
        cols += [f"__k{i}", f"__n{i}"]
    return out, cols


def _reduced_source(source: DataFrame, keys: Sequence[str], version_order: Sequence[str] | None) -> DataFrame:
    """The source with encoded keys, one row per key when a version order is given.

    The reduction is a partial-then-final aggregate, so copies of one key
    collapse on the map side however many there are.
    """
    encoded, enc = _encoded_keys(source, keys)
    if version_order is None:
        return encoded
    return latest_per_key(encoded, enc, list(version_order))


def _target_keys(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    encoded, enc = _encoded_keys(target.select(*keys), keys)
    return encoded.select(*enc)


def _source_side(source: DataFrame, enc: Sequence[str]) -> DataFrame:
    return source.select(*enc, *[F.col(c).alias(_SRC + c) for c in source.columns if c not in enc],
                         F.lit(True).alias("__in_s"))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], compare: Sequence[str],
           version_order: Sequence[str] | None = None) -> DataFrame:
    """Insert new keys; replace a target row only when its ``compare`` columns differ.

    Each target row is judged alone against the source row of its key: it stays
    as it is (audit columns included) when the key is absent from the source or
    the compared columns are equal, and otherwise becomes the source row. Keys
    only in the source are added. Nothing is deleted. ``source`` must carry every
    target column (new audit stamps included).

    With ``version_order`` the source may hold several versions of a key; the
    greatest by that order, then by every other column (NULL lowest), is used.
    The order may name columns that the target lacks. Without it the source must
    hold one row per key.

    Plan: the source is reduced per key with map-side partial aggregation; target
    rows meet it in a LEFT join (AQE can split a key that holds a large share of
    the target), and new keys come from an anti join against the
    target keys. No full outer join, no window over a key group.
    """
    cols = list(target.columns)
    src = _reduced_source(source.select(*dict.fromkeys([*cols, *(version_order or [])])), keys, version_order)
    tgt, enc = _encoded_keys(target, keys)
    side = _source_side(src, enc)
    matched = tgt.join(side, list(enc), "left")
    same = all_equal([F.col(c) for c in compare], [source_col(c) for c in compare])
    take_source = F.col("__in_s").isNotNull() & ~same
    kept = matched.select(*[F.when(take_source, source_col(c)).otherwise(F.col(c)).alias(c) for c in cols])
    inserted = src.join(_target_keys(target, keys), list(enc), "left_anti").select(*cols)
    return kept.unionByName(inserted)


def upsert_with_assignments(target: DataFrame, source: DataFrame, keys: Sequence[str],
                            on_match: Mapping[str, Column], on_insert: Mapping[str, Column]) -> DataFrame:
    """Merge with explicit assignments per branch.

    Matched target rows get ``on_match`` (columns not assigned keep their value);
    source keys absent from the target are inserted with ``on_insert`` (columns
    not assigned are NULL); unmatched target rows stay. Refer to source values
    with ``source_col``. ``source`` holds one row per key.
    """
    cols = list(target.columns)
    src, enc = _encoded_keys(source, keys)
    tgt, _ = _encoded_keys(target, keys)
    matched = tgt.join(_source_side(src, enc), list(enc), "left")
    is_match = F.col("__in_s").isNotNull()
    updated = matched.select(*[F.when(is_match, on_match.get(c, F.col(c))).otherwise(F.col(c))
                               .cast(target.schema[c].dataType).alias(c) for c in cols])
    new = src.join(_target_keys(target, keys), list(enc), "left_anti")
    new = _source_side(new, enc)
    inserted = new.select(*[on_insert.get(c, F.lit(None)).cast(target.schema[c].dataType).alias(c) for c in cols])
    return updated.unionByName(inserted)


def new_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key the target lacks (NULL-safe anti join against the target keys)."""
    src, enc = _encoded_keys(source, keys)
    return src.join(_target_keys(target, keys), list(enc), "left_anti").select(*source.columns)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key the target lacks; existing rows never change."""
    return target.unionByName(new_rows(target, source, keys), allowMissingColumns=True)


def classify_actions(target: DataFrame, source: DataFrame, keys: Sequence[str],
                     compare: Sequence[str], action: str = "action") -> DataFrame:
    """Label each key of target or source: insert, target_only, unchanged or update.

    ``unchanged`` needs every target row of the key to equal the source row in
    ``compare``; one differing row makes it ``update``. ``source`` holds one row
    per key. Target rows meet the source in a LEFT join and are then reduced per
    key (partial aggregation), so a hot key never sits in one task.
    """
    cols = list(dict.fromkeys([*keys, *compare]))
    src, enc = _encoded_keys(source.select(*cols), keys)
    tgt, _ = _encoded_keys(target.select(*cols), keys)
    matched = tgt.join(_source_side(src, enc), list(enc), "left")
    same = all_equal([F.col(c) for c in compare], [source_col(c) for c in compare])
    per_key = matched.groupBy(*enc).agg(
        *[F.first(k).alias(k) for k in keys],
        F.max(F.col("__in_s").isNotNull()).alias("s"), F.min(same).alias("eq"))
    label = F.when(~F.col("s"), F.lit("target_only")).when(F.col("eq"), F.lit("unchanged")).otherwise(F.lit("update"))
    known = per_key.select(*keys, label.alias(action))
    new = src.join(_target_keys(target, keys), list(enc), "left_anti")
    return known.unionByName(new.select(*keys, F.lit("insert").alias(action)))


def tag_actions(df: DataFrame, insert_if: Column, update_if: Column, action: str = "action") -> DataFrame:
    """Label each row ``insert`` or ``update`` by predicate (insert wins); other rows get NULL."""
    return df.withColumn(action, F.when(F.coalesce(insert_if, F.lit(False)), F.lit("insert"))
                         .when(F.coalesce(update_if, F.lit(False)), F.lit("update")))


def apply_actions(target: DataFrame, tagged: DataFrame, keys: Sequence[str], allow: Sequence[str] = ("insert", "update"),
                  action: str = "action") -> DataFrame:
    """Keyed sink: apply only the permitted actions of tagged rows; deletes and upserts are never applied.

    ``insert`` rows are added when their key is new; ``update`` rows replace the
    target rows of their key (one tagged row per key). Rows with another or no
    action, or an action not in ``allow``, change nothing.
    """
    cols = list(target.columns)
    out = target
    if "update" in allow:
        updates = tagged.filter(F.col(action) == "update").select(*cols)
        src, enc = _encoded_keys(updates, keys)
        tgt, _ = _encoded_keys(target, keys)
        matched = tgt.join(_source_side(src, enc), list(enc), "left")
        hit = F.col("__in_s").isNotNull()
        out = matched.select(*[F.when(hit, source_col(c)).otherwise(F.col(c)).alias(c) for c in cols])
    if "insert" in allow:
        inserts = tagged.filter(F.col(action) == "insert").select(*cols)
        out = out.unionByName(new_rows(target, inserts, keys))
    return out


def merge_by_content(target: DataFrame, source: DataFrame, keys: Sequence[str],
                     stamps: Mapping[str, Column]) -> DataFrame:
    """Whole-row keyed load: one row per distinct key over target and source.

    Keys present in the source take the new ``stamps``; keys only in the target
    keep theirs (the greatest, if the target repeats a key). Nothing is deleted,
    so a changed record adds a row instead of replacing one.
    """
    names = list(stamps)
    tgt = target.select(*keys, F.lit(0).alias("__from_source"), *names)
    src = source.select(*keys).withColumn("__from_source", F.lit(1))
    for n, c in stamps.items():
        src = src.withColumn(n, c)
    both = tgt.unionByName(src)
    best = F.max(F.struct("__from_source", *names)).alias("__best")
    return both.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{n}").alias(n) for n in names])


def update_rows(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Set columns to new values, on all rows or only where ``where`` is true."""
    out = df
    for c, value in assignments.items():
        new = value if where is None else F.when(F.coalesce(where, F.lit(False)), value).otherwise(F.col(c))
        out = out.withColumn(c, new.cast(df.schema[c].dataType))
    return out


def delete_rows(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def truncate(df: DataFrame) -> DataFrame:
    """No rows, same schema."""
    return df.where(F.lit(False))
