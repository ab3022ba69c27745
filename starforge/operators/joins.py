"""Key lookups and membership joins.

All joins here are equi-joins, so Spark picks hash or sort-merge strategies and
AQE turns a side that is small at run time into a broadcast; nothing forces a
broadcast of a table whose size is not bounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(on: Sequence[str] | Mapping[str, str]) -> list[tuple[str, str]]:
    if isinstance(on, Mapping):
        return list(on.items())
    return [(c, c) for c in on]


def join_on(left: DataFrame, right: DataFrame, on: Sequence[str] | Mapping[str, str],
            how: str = "inner", null_safe: bool = True) -> DataFrame:
    """Join on ``left col -> right col`` pairs and drop the right-hand key columns.

    With ``null_safe`` NULL keys match each other (``<=>``), which Spark still
    plans as an equi-join.
    """
    pairs = _pairs(on)
    renamed = right
    for _, r in pairs:
        renamed = renamed.withColumnRenamed(r, f"_r_{r}")
    cond: Column | None = None
    for lc, rc in pairs:
        lcol, rcol = left[lc], renamed[f"_r_{rc}"]
        term = lcol.eqNullSafe(rcol) if null_safe else lcol == rcol
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_r_{rc}" for _, rc in pairs])


def spread_hot_keys(df: DataFrame, dim: DataFrame, on: Sequence[str] | Mapping[str, str],
                    share: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with a column ``_copy`` to join on as well, so that no key's rows meet in one task.

    A key with ``share`` or more of all rows of ``df`` is cut into parts of about that size,
    and its rows in ``dim`` are repeated for each part. At most 1 / ``share`` keys are hot, so their
    list is small enough to broadcast whatever the size of ``df``.
    """
    pairs = _pairs(on)
    enough = max(df.count() * share, 1)
    counts = df.groupBy(*[lc for lc, _ in pairs]).agg(F.count("*").alias("_rows")).where(F.col("_rows") >= enough)
    hot = F.broadcast(counts.withColumn("_parts", F.ceil(F.col("_rows") / enough)).drop("_rows"))
    parts = F.coalesce("_parts", F.lit(1))
    left = join_on(df, hot, [lc for lc, _ in pairs], "left").withColumn("_copy", F.pmod(F.xxhash64(*df.columns), parts))
    right = join_on(dim, hot, {rc: lc for lc, rc in pairs}, "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), parts - 1)))
    return left.drop("_parts"), right.drop("_parts")


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str] | Mapping[str, str], key: str,
           pick: str = "min", null_safe: bool = True, alias: str | None = None, spread: bool = False) -> DataFrame:
    """Attach one key per row from ``dim``; rows never multiply and unmatched rows stay.

    The dimension is first reduced to one key per natural key (the smallest or
    largest), then left-joined. With ``spread`` frequent values are spread over several
    tasks (``spread_hot_keys``), which costs one count of ``df``.
    """
    pairs = _pairs(on)
    agg = F.min(key) if pick == "min" else F.max(key)
    reduced = dim.groupBy(*[rc for _, rc in pairs]).agg(agg.alias(alias or key))
    if not spread:
        return join_on(df, reduced, on, "left", null_safe)
    left, right = spread_hot_keys(df, reduced, on)
    return join_on(left, right, {**dict(pairs), "_copy": "_copy"}, "left", null_safe).drop("_copy")


def attach_key(df: DataFrame, dim: DataFrame, on: Sequence[str] | Mapping[str, str],
               key_cols: Sequence[str], how: str = "inner", null_safe: bool = True) -> DataFrame:
    """Join a dimension whose natural keys are unique and keep its ``key_cols``."""
    pairs = _pairs(on)
    return join_on(df, dim.select(*[rc for _, rc in pairs], *key_cols), on, how, null_safe)


def resolve_keys(df: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str] | Mapping[str, str], Sequence[str]]],
                 on_missing: str = "keep", null_safe: bool = True) -> DataFrame:
    """Star or snowflake key resolution: attach each ``(dimension, on, key columns)`` in turn.

    Later entries may join on keys attached by earlier ones. ``on_missing``
    decides what happens to a row whose member is absent: ``keep`` it with NULL
    keys, ``drop`` it, or raise (``error``) after counting the rows left without
    a key.
    """
    if on_missing not in ("keep", "drop", "error"):
        raise ValueError(f"unknown on_missing {on_missing!r}")
    how = "inner" if on_missing == "drop" else "left"
    out = df
    for dim, on, key_cols in dims:
        out = attach_key(out, dim, on, key_cols, how, null_safe)
    if on_missing == "error":
        missing = None
        for _, _, key_cols in dims:
            for k in key_cols:
                missing = F.col(k).isNull() if missing is None else missing | F.col(k).isNull()
        if missing is not None and out.filter(missing).limit(1).count():
            raise ValueError("rows without a matching dimension member")
    return out


def keep_members(df: DataFrame, col: str, members: DataFrame, member_col: str | None = None) -> DataFrame:
    """Rows whose ``col`` is in ``members`` (semi join); NULL never matches."""
    return join_on(df, members, {col: member_col or col}, "left_semi", null_safe=False)


def drop_members(df: DataFrame, col: str, members: DataFrame, member_col: str | None = None) -> DataFrame:
    """Rows whose ``col`` is not in ``members`` (anti join); NULL rows stay."""
    return join_on(df, members, {col: member_col or col}, "left_anti", null_safe=False)


def combine(dfs: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates unless ``distinct``."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct() if distinct else out
