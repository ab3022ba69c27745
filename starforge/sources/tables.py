"""Storing layer tables as Parquet folders.

Parquet has no MERGE, UPDATE or DELETE, so a table's next state is computed as a
DataFrame and written with Spark's writer. Tables that take merges are
partitioned by a column derived from the merge key, so a merge rewrites only the
partitions its source touches (dynamic partition overwrite). This assumes one
writer per table and is not atomic across partitions; every merge here is
idempotent, so rerunning an interrupted one converges to the same state.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


# Tables that this process wrote in full, so that it may remove their older states.
_written: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table: its commit marker, a partition or a data file."""
    fs, p = file_system(spark, path)
    names = [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []
    return any(n == "_SUCCESS" or "=" in n or not n.startswith(("_", ".")) for n in names)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this process created in the same run."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def mark_done(spark: SparkSession, folder: str, name: str) -> None:
    """Record a finished step as an empty marker file (no Spark job)."""
    fs, p = file_system(spark, f"{folder.rstrip('/')}/{name}.done")
    fs.create(p, True).close()


def done_marks(spark: SparkSession, folder: str) -> set[str]:
    """Names of the steps recorded by ``mark_done`` in ``folder``."""
    fs, p = file_system(spark, folder)
    if not fs.exists(p):
        return set()
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return {n[: -len(".done")] for n in names if n.endswith(".done")}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored table: a Parquet folder by path, or a catalog table by name."""
    if "/" in path or ":" in path:
        return spark.read.parquet(path)
    return spark.table(path)


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "json",
                      schema: T.StructType | None = None) -> DataFrame:
    """Expose files to SQL as an external catalog table over ``path``."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.catalog.createTable(name, path=path, source=fmt, schema=schema)


def init_layer(spark: SparkSession, database: str, location: str | None = None, reset: bool = False) -> None:
    """Create (or with ``reset`` drop and recreate) a layer's database and make it current."""
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    spark.catalog.setCurrentDatabase(database)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of a layer's tables."""
    return sorted(t.name for t in spark.catalog.listTables(database))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None, only_written: bool = False) -> None:
    """Write a table; ``partition_by`` lays it out in ``col=value`` folders.

    An overwrite replaces the whole table, or with ``only_written`` the partitions that get rows.
    """
    w = df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if only_written else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    if mode == "overwrite" and not only_written:
        _written.add(path)


def create_empty(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str] | None = None) -> None:
    """Create an empty table with a fixed schema unless it already exists."""
    if not table_exists(spark, path):
        write_table(spark.createDataFrame([], schema), path, "overwrite", partition_by)


def _set_aside(spark: SparkSession, folder: str, table: str) -> str:
    """Move ``folder`` out of the table to a new folder beside it, and return that."""
    fs, source = file_system(spark, folder)
    aside = f"{table.rstrip('/')}__before_{uuid.uuid4().hex[:8]}"
    if not fs.rename(source, file_system(spark, aside)[1]):
        raise OSError(f"cannot move {folder} to {aside}")
    return aside


def replace_table(spark: SparkSession, df: DataFrame, path: str,
                  partition_by: Sequence[str] | None = None) -> DataFrame:
    """Full refresh: write the new state beside the table, then swap the folders.

    ``df`` may read the table itself, and a write that fails leaves the table as it was. An
    older state that this process did not write stays as ``<path>__before_<id>``, for its
    owner to remove.
    """
    staging = f"{path.rstrip('/')}__next_{uuid.uuid4().hex[:8]}"
    write_table(df, staging, "overwrite", partition_by)
    _written.discard(staging)
    fs, target = file_system(spark, path)
    aside = _set_aside(spark, path, path) if fs.exists(target) else None
    if not fs.rename(file_system(spark, staging)[1], target):
        if aside:
            fs.rename(file_system(spark, aside)[1], target)
        raise OSError(f"cannot move {staging} to {path}")
    if aside and path in _written:
        remove_own_path(spark, aside)
    _written.add(path)
    return read_table(spark, path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a stored table; a table left without files reads as no rows of ``schema``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def truncate_table(spark: SparkSession, path: str) -> DataFrame:
    """Remove all rows and keep the schema."""
    current = read_table(spark, path)
    return replace_table(spark, current.where(F.lit(False)), path)


def merge_partitions(spark: SparkSession, path: str, source: DataFrame, partition_col: str,
                     merge: Callable[[DataFrame, DataFrame], DataFrame],
                     touched: DataFrame | None = None, may_empty: bool = False,
                     initial: bool | None = None, derived: Mapping[str, Column] | None = None,
                     unstored: Sequence[str] = ()) -> None:
    """Apply ``merge(target_slice, source)`` to the partitions ``source`` touches.

    Only those partitions are read and rewritten: their distinct values (a list
    bounded by the number of partitions) select the target slice, and the merged
    slice is written back with dynamic partition overwrite, which stages the new
    files and swaps the partitions at commit, so a failed write leaves the table
    as it was. ``merge`` must never move a row to another partition. With
    ``may_empty`` (deletes), partitions left without rows are removed.
    ``initial`` forces the first-load path (True: the table is created from the
    source alone, replacing anything there) or the merge path (False: the table
    must exist); by default the table's existence decides. ``derived`` columns are
    functions of a row's other columns: ``merge`` does not see them, and they are
    computed as rows are written, so no shuffle carries them. ``unstored`` source
    columns only serve ``merge``; the table does not have them.
    """
    derived = dict(derived or {})
    schema, source = source.drop(*unstored).schema, source.drop(*derived)
    first = not table_exists(spark, path) if initial is None else initial
    if not first and not table_exists(spark, path):
        raise FileNotFoundError(f"no table at {path} to merge into")
    if first:
        merged = _balanced(merge(source.where(F.lit(False)).drop(*unstored), source), partition_col)
        write_table(merged.withColumns(derived), path, "overwrite", [partition_col])
        return
    values = [r[0] for r in (touched if touched is not None else source.select(partition_col).distinct()).collect()]
    if not values:
        return
    stored = read_or_empty(spark, path, schema)
    target = stored.drop(*derived)
    keep = F.col(partition_col).isin([v for v in values if v is not None])
    if any(v is None for v in values):
        keep = keep | F.col(partition_col).isNull()
    merged = merge(target.filter(keep), source).select(*target.columns)
    remaining = set(values)
    if may_empty:
        remaining = {r[0] for r in merged.select(partition_col).distinct().collect()}
    written = _balanced(merged, partition_col).withColumns(derived).select(*stored.columns)
    write_table(written, path, "overwrite", [partition_col], only_written=True)
    for v in values:
        if v not in remaining:
            _drop_partition(spark, path, partition_col, v)


def append_missing(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str],
                   partition_col: str | None = None) -> None:
    """Insert-only merge: append the source rows whose key the table lacks; stored rows are never rewritten.

    Only the keys of the partitions the source touches are read (partition
    pruning), new rows are found with an anti join on NULL-safe keys, and they
    are appended into their partitions. A rerun finds every key present and
    writes nothing. ``partition_col`` must be a function of the key; without
    one the whole key set is read.
    """
    from starforge.operators.merge import new_rows

    parts = [partition_col] if partition_col else None
    if not table_exists(spark, path):
        write_table(_balanced(source, partition_col), path, "overwrite", parts)
        return
    if partition_col is None:
        stored = read_or_empty(spark, path, source.schema)
        fresh = new_rows(stored.select(*keys), source, keys).select(*stored.columns)
        write_table(fresh, path, "append")
        return
    values = [r[0] for r in source.select(partition_col).distinct().collect()]
    if not values:
        return
    stored = read_or_empty(spark, path, source.schema)
    keep = F.col(partition_col).isin([v for v in values if v is not None])
    if any(v is None for v in values):
        keep = keep | F.col(partition_col).isNull()
    fresh = new_rows(stored.filter(keep).select(*keys), source, keys).select(*stored.columns)
    write_table(_balanced(fresh, partition_col), path, "append", [partition_col])


def _balanced(df: DataFrame, partition_col: str | None) -> DataFrame:
    """Group rows by output partition before writing, letting AQE split large ones and merge small ones."""
    return df.hint("rebalance", partition_col) if partition_col else df


def _drop_partition(spark: SparkSession, path: str, col: str, value) -> None:
    name = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    aside = _set_aside(spark, f"{path.rstrip('/')}/{col}={name}", path)
    if path in _written:
        remove_own_path(spark, aside)


def log_stage(spark: SparkSession, log_path: str, stage: str, at: str,
              slice_date: str | None = None, slice_hour: str | None = None) -> None:
    """Append one run-log row (time as UTC text, slice and stage); the log is created on first use."""
    row = spark.range(1).select(
        F.lit(at).cast("timestamp").alias("loaddate"),
        F.lit(slice_date).cast("string").alias("slice_date"),
        F.lit(slice_hour).cast("string").alias("loadhour"),
        F.lit(stage).alias("layer"),
    )
    row.write.mode("append").parquet(log_path)


def partition_value(col: str | Column, granularity: str = "day") -> Column:
    """The date (or date and hour) of an ISO event-time string, used to partition event tables.

    A pure function of the merge key, so a row never changes partition; NULL for
    text that is not a date. ``"hour"`` gives ``yyyy-MM-ddTHH`` text and keeps
    each partition, and so each merge rewrite, 24 times smaller on very large
    tables.
    """
    c = F.col(col) if isinstance(col, str) else col
    day = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(c, 1, 10).try_cast("date"))
    if granularity == "day":
        return day
    if granularity == "hour":
        hour = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}"), F.substring(c, 12, 2))
        return F.when(day.isNotNull(), F.concat(day.cast("string"), F.lit("T"), F.coalesce(hour, F.lit("xx"))))
    raise ValueError(f"unknown granularity {granularity!r}")
