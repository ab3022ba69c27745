"""Bronze and silver layer loads of the roll domain.

Stored event tables are partitioned by the event date taken from the raw event
time (part of the event identity), so an upsert never moves a row between
partitions and a batch rewrites only the dates it touches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.times import parse_iso_local, two_digit_hour, two_digit_minute
from starforge.operators.analytics import exact_quantiles
from starforge.operators.joins import join_on
from starforge.operators.merge import apply_actions, merge_by_content, tag_actions, upsert
from starforge.plans.rolls import EVENT_COLUMNS, IDENTITY, VERSION_ORDER, content_hash, family_name, first_name
from starforge.plans.rolls import is_valid_roll, latest_versions, with_roll_time
from starforge.sources.landing import LANDING_COLUMNS
from starforge.sources.tables import append_missing, merge_partitions, partition_value, read_or_empty, read_table
from starforge.sources.tables import table_exists, write_table

PARTITION = "_event_date"
BATCH = "_batch"
# Event tables are partitioned by day; "hour" suits tables whose daily partitions grow very large.
PARTITION_GRANULARITY = "day"
AUDIT = ["_MetaData", "_LoadUser", "_LoadTimestamp"]
BRONZE_COLUMNS = [*LANDING_COLUMNS, *AUDIT, "_RowHash"]
SILVER_COLUMNS = [*EVENT_COLUMNS, "RowHash"]


def file_metadata(path: str = "source_file", modified: str = "file_modification_time") -> Column:
    """The lineage struct of a record, from its relative source path and file time."""
    return F.struct(
        F.col(path).alias("file_path"),
        F.substring_index(F.col(path), "/", -1).alias("file_name"),
        F.lit(None).cast("bigint").alias("file_size"),
        F.col(modified).alias("file_modification_time"),
    )


def with_partition(df: DataFrame) -> DataFrame:
    """Add the partition column of event tables, derived from the event identity's time text."""
    return df.withColumn(PARTITION, partition_value("RollDateTime", PARTITION_GRANULARITY))


def bronze_source(landed: DataFrame, user: str, at: Column) -> DataFrame:
    """A landing batch as bronze rows with lineage, stamps and hash (every version, not yet reduced).

    ``landed`` carries the twelve landing columns plus either ``_MetaData``
    (from a file scan) or ``source_file`` and ``file_modification_time``.
    """
    meta = F.col("_MetaData") if "_MetaData" in landed.columns else file_metadata()
    out = landed.select(*LANDING_COLUMNS, meta.alias("_MetaData"), F.lit(user).alias("_LoadUser"),
                        at.alias("_LoadTimestamp"), content_hash().alias("_RowHash"))
    return with_partition(out)


def bronze_rows(bronze: DataFrame) -> DataFrame:
    """Existing bronze rows in the stored layout (hash and partition column added)."""
    return with_partition(bronze.select(*LANDING_COLUMNS, *AUDIT).withColumn("_RowHash", content_hash()))


def merge_bronze(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert the latest source version of each identity; a target row is replaced only when a landing column differs."""
    return upsert(target, source.select(*target.columns), IDENTITY, LANDING_COLUMNS, version_order=VERSION_ORDER)


def load_bronze(spark: SparkSession, path: str, landed: DataFrame, user: str, at: Column) -> None:
    """Create the bronze table on the first load, merge into it afterwards."""
    merge_partitions(spark, path, bronze_source(landed, user, at), PARTITION, merge_bronze, derived={"_RowHash": content_hash()})


def merge_batch(spark: SparkSession, changes: str, batch: str, landed: DataFrame, user: str, at: Column) -> None:
    """Merge one landing batch into the bronze changes stored at ``changes``.

    Its latest version of each event is stored under the name of the batch, and from then on replaces
    that event's rows in bronze and in batches of smaller names. So a merge writes no more than its
    batch, however many dates that touches, and merging a batch again only replaces its own rows.
    """
    rows = latest_versions(bronze_source(landed, user, at).drop("_RowHash")).withColumn(BATCH, F.lit(batch))
    write_table(rows, changes, "overwrite", [BATCH], only_written=True)


def apply_batches(spark: SparkSession, path: str, changes: str, existing: DataFrame) -> None:
    """Bring the bronze table at ``path`` to its state after all batches merged into ``changes``, in the order of their names.

    A table that is not there yet is created from the ``existing`` bronze rows.
    """
    target = None if table_exists(spark, path) else bronze_rows(existing).drop("_RowHash")
    rows = read_or_empty(spark, changes, with_partition(existing.select(*LANDING_COLUMNS, *AUDIT)).withColumn(BATCH, F.lit("")).schema)

    def merge(stored: DataFrame, source: DataFrame) -> DataFrame:
        return upsert(stored if target is None else target, source, IDENTITY, LANDING_COLUMNS, version_order=[BATCH])

    merge_partitions(spark, path, rows.withColumn("_RowHash", content_hash()), PARTITION, merge,
                     derived={"_RowHash": content_hash()}, unstored=[BATCH])


def read_layer(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A stored layer table without its partition column."""
    return read_table(spark, path).select(*columns)


CONTENT_STAMPS = ["LoadingUser", "LoadDate"]


def content_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows in the content-keyed layout: the twelve landing columns and the two stamps."""
    return bronze.select(*LANDING_COLUMNS, F.col("_LoadUser").alias("LoadingUser"),
                         F.col("_LoadTimestamp").alias("LoadDate"))


def merge_content(target: DataFrame, landed: DataFrame, user: str, at: Column) -> DataFrame:
    """Whole-record keyed merge: one row per distinct landing record, stamps refreshed on arrival."""
    return merge_by_content(target.select(*LANDING_COLUMNS, *CONTENT_STAMPS), landed.select(*LANDING_COLUMNS),
                            LANDING_COLUMNS, {"LoadingUser": F.lit(user), "LoadDate": at})


def bronze_by_content(bronze: DataFrame, landed: DataFrame, user: str, at: Column) -> DataFrame:
    """The content-keyed bronze of an existing bronze table after loading ``landed``."""
    return merge_content(content_rows(bronze), landed, user, at)


def load_bronze_by_content(spark: SparkSession, path: str, landed: DataFrame, user: str, at: Column) -> None:
    """Insert and update only, never delete: merge a landing batch into a stored content-keyed bronze."""
    merge_partitions(spark, path, with_partition(landed.select(*LANDING_COLUMNS)), PARTITION,
                     lambda t, s: with_partition(merge_content(t, s, user, at)))


def silver_source(bronze: DataFrame) -> DataFrame:
    """Bronze reduced to one row per identity, valid rolls only, without transport or audit columns."""
    valid = latest_versions(bronze.select(*LANDING_COLUMNS)).filter(is_valid_roll())
    return with_partition(valid.select(*EVENT_COLUMNS, content_hash().alias("RowHash")))


def merge_silver(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert on identity, replacing a row only when its change hash differs."""
    return upsert(target, source.select(*target.columns), IDENTITY, ["RowHash"])


def load_silver(spark: SparkSession, path: str, bronze: DataFrame) -> None:
    """Create silver on the first load, upsert afterwards; a later invalid roll leaves silver alone."""
    merge_partitions(spark, path, silver_source(bronze), PARTITION, merge_silver)


def enriched_silver(bronze: DataFrame) -> DataFrame:
    """Every bronze row with name parts, time parts and roll measures (validity filters off)."""
    timed = with_roll_time(bronze)
    return timed.select(
        *EVENT_COLUMNS,
        first_name().alias("first_name"), family_name().alias("family_name"),
        F.to_date("RollDT").alias("RollDate"), two_digit_hour("RollDT").alias("RollHour"),
        two_digit_minute("RollDT").alias("RollMin"), "RollDT",
        (F.col("Roll") - F.col("Dice")).alias("Bonus"),
        F.when(F.col("Roll") == F.col("Dice"), 1).otherwise(0).cast("int").alias("Critical_Hit"),
    )


def silver_by_content_source(bronze: DataFrame, sentinel: int = -999) -> DataFrame:
    """Non-positive rolls marked with the sentinel and removed (NULL rolls too), distinct event tuples."""
    marked = bronze.withColumn("Roll", F.when(F.col("Roll") <= 0, F.lit(sentinel)).otherwise(F.col("Roll")))
    kept = marked.filter(F.col("Roll").isNotNull() & (F.col("Roll") != sentinel))
    return with_partition(kept.select(*EVENT_COLUMNS).distinct())


def load_silver_by_content(spark: SparkSession, path: str, bronze: DataFrame) -> None:
    """Insert unseen event tuples only; a corrected event keeps both versions."""
    append_missing(spark, path, silver_by_content_source(bronze), EVENT_COLUMNS, PARTITION)


def tag_changes(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """Tag each change (one per identity) ``delete`` for an invalid roll, ``insert`` for an identity bronze lacks, else ``update``."""
    known = bronze.select(*IDENTITY).distinct().withColumn("_known", F.lit(True))
    valid = F.coalesce(is_valid_roll(), F.lit(False))
    tagged = tag_actions(join_on(changes, known, IDENTITY, "left"), valid & F.col("_known").isNull(), valid)
    return tagged.fillna("delete", ["action"]).drop("_known")


def apply_changes(spark: SparkSession, path: str, refused_path: str, tagged: DataFrame,
                  permitted: Sequence[str] = ("insert", "update")) -> None:
    """Keyed sink with two outputs: permitted changes go to the bronze table at ``path``, all others to ``refused_path``.

    The bronze table has a column ``action``, which tells how a change last wrote a row. Only the
    dates that permitted changes touch are rewritten. Applying the same changes again adds
    nothing to either table.
    """
    allowed = F.col("action").isin(*permitted)
    merge_partitions(spark, path, with_partition(tagged.where(allowed)), PARTITION,
                     lambda target, rows: apply_actions(target, rows, IDENTITY, permitted))
    append_missing(spark, refused_path, with_partition(tagged.where(~allowed)), [*LANDING_COLUMNS, "action"], PARTITION)


def merge_feeds(feeds: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """One row per key from several feeds of equal columns, taken whole from the first feed that has the key.

    Each feed holds one row per key (NULL matches NULL). ``feed`` names the only feed with the
    key, or is ``both`` when more than one has it.
    """
    ranked = None
    for place, (name, rows) in enumerate(feeds.items()):
        part = rows.select(*keys, F.struct(F.lit(-place).alias("_place"), F.lit(name).alias("_feed"), F.struct(
            *[c for c in rows.columns if c not in keys]).alias("_rest")).alias("_row"))
        ranked = part if ranked is None else ranked.unionByName(part)
    best = ranked.groupBy(*keys).agg(F.max("_row").alias("_row"), F.count("*").alias("_feeds"))
    return best.select(*keys, "_row._rest.*", F.when(F.col("_feeds") > 1, "both").otherwise(F.col("_row._feed")).alias("feed"))


def landing_account(landed: DataFrame) -> DataFrame:
    """What became of the landed records of each processing day; every record counts once.

    ``repeated`` records equal another in all landing columns, ``superseded`` ones lost to a
    later version of their event, and of the winners some are ``invalid_roll`` or ``undated``; the
    rest are ``loaded``. Losers are what is left of the distinct versions once the winners
    are counted, so no event's versions are ever compared in one task.
    """
    day = F.substring("EventProcessedUtcTime", 1, 10).alias("landing_date")
    versions = landed.groupBy(*LANDING_COLUMNS).agg(F.count("*").alias("copies"))
    winners = with_roll_time(latest_versions(versions))
    valid, dated = F.coalesce(is_valid_roll(), F.lit(False)), F.col("RollDT").isNotNull()
    won = winners.groupBy(day).agg(F.count("*").alias("won"), F.count_if(~valid).alias("invalid_roll"),
                                   F.count_if(valid & ~dated).alias("undated"), F.count_if(valid & dated).alias("loaded"))
    all_versions = versions.groupBy(day).agg(F.sum("copies").alias("landed"), F.count("*").alias("versions"))
    counts = join_on(all_versions, won, ["landing_date"], "left").fillna(0)
    return counts.select("landing_date", "landed", (F.col("landed") - F.col("versions")).alias("repeated"),
                         (F.col("versions") - F.col("won")).alias("superseded"), "invalid_roll", "undated", "loaded")


def withdraw_records(spark: SparkSession, path: str, landed: DataFrame, withdrawn: Column) -> None:
    """Take the ``withdrawn`` records back from the stored table of latest versions at ``path``.

    ``landed`` holds all records that were ever loaded. Events that the withdrawn records touched get their
    latest remaining version, marked ``restored`` where its values differ, or go if there is none.
    Only the dates of such events are rewritten, and a second withdrawal changes nothing.
    """
    touched = landed.where(withdrawn).select(*IDENTITY).distinct()
    dates = [row[0] for row in with_partition(touched).select(PARTITION).distinct().collect()]
    same_dates = F.col(PARTITION).isin([date for date in dates if date is not None]) | (F.col(PARTITION).isNull() & F.lit(None in dates))
    remaining = with_partition(landed.where(~withdrawn)).where(same_dates).select(*LANDING_COLUMNS)
    versions = latest_versions(join_on(remaining, touched, IDENTITY, "left_semi"))
    gone = join_on(touched, versions.select(*IDENTITY), IDENTITY, "left_anti")

    def repair(stored: DataFrame, rows: DataFrame) -> DataFrame:
        return join_on(upsert(stored, rows.select(*stored.columns), IDENTITY, LANDING_COLUMNS), gone, IDENTITY, "left_anti")

    merge_partitions(spark, path, with_partition(versions.withColumn("restored", F.lit(True))), PARTITION, repair,
                     touched=with_partition(touched).select(PARTITION).distinct(), may_empty=True)


def arrival_delays(landed: DataFrame) -> DataFrame:
    """How late the rolls of each day of play landed, and when the day was complete.

    An event arrives when its first record was processed, so repeats and corrections never
    make it late. Events without a readable time are left out.
    """
    timed = landed.select(*IDENTITY, parse_iso_local("RollDateTime").alias("rolled"), parse_iso_local("EventProcessedUtcTime").alias("landed"))
    events = timed.where("rolled IS NOT NULL AND landed IS NOT NULL").groupBy(*IDENTITY, "rolled").agg(F.min("landed").alias("arrived"))
    delay = (F.unix_micros("arrived") - F.unix_micros("rolled")) / 1e6
    events = events.select(F.to_date("rolled").alias("roll_date"), "arrived", delay.alias("delay"))
    days = events.groupBy("roll_date").agg(
        F.count("*").alias("rolls"), F.count_if(F.to_date("arrived") > F.col("roll_date")).alias("late_rolls"),
        F.max("delay").alias("max_delay"), F.max("arrived").alias("complete_at"))
    quantiles = exact_quantiles(events, ["roll_date"], "delay", {"median_delay": 0.5, "p99_delay": 0.99}, width=60)
    return join_on(days, quantiles, ["roll_date"]).select(
        "roll_date", "rolls", "late_rolls", "median_delay", "p99_delay", "max_delay", "complete_at")


def run_context(context: Mapping[str, str]) -> list[Column]:
    """Run-context strings as literal columns."""
    return [F.lit(v).alias(k) for k, v in context.items()]
