"""Jobs that bring feeds together and account for what they delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.common import source_table
from starforge.jobs.sql import LATEST_LANDING_CTE, MESSAGE_ROLLS_CTE, ROLL_DT_SQL, with_ctes
from starforge.operators.dedupe import latest_per_key
from starforge.operators.quality import keep_valid
from starforge.plans import layers
from starforge.plans.rolls import EVENT_COLUMNS, IDENTITY, is_valid_roll, latest_versions, message_rolls
from starforge.session import new_work_dir
from starforge.sources.landing import LANDING_COLUMNS
from starforge.sources.tables import read_table, replace_table, table_exists, write_table

_LANDING = ", ".join(LANDING_COLUMNS)
_SAME_KEY = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in IDENTITY)


def apply_tagged_actions(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Bronze after a feed of tagged changes; its deletes are refused and stored beside it.

    The tagged feed (``changes``), the refused rows (``refused``) and the table (``bronze``) are
    stored in ``work``. The first run creates the table from the source table.
    """
    work = work or new_work_dir(spark, "tagged-actions")
    path = f"{work}/bronze"
    if not table_exists(spark, path):
        initial = source_table(spark, tables_dir, "bronze_rolls").select(*LANDING_COLUMNS, F.lit(None).cast("string").alias("action"))
        write_table(layers.with_partition(initial), path, "overwrite", [layers.PARTITION])
    landed = latest_versions(source_table(spark, tables_dir, "roll_landing").select(*LANDING_COLUMNS))
    tagged = replace_table(spark, layers.tag_changes(read_table(spark, path), landed), f"{work}/changes")
    layers.apply_changes(spark, path, f"{work}/refused", tagged)
    return layers.read_layer(spark, path, [*LANDING_COLUMNS, "action"])


APPLY_TAGGED_ACTIONS_SQL = with_ctes(LATEST_LANDING_CTE, body=f"""
SELECT {_LANDING}, NULL::VARCHAR AS action FROM bronze_rolls t
WHERE NOT EXISTS (SELECT 1 FROM valid s WHERE {_SAME_KEY})
UNION ALL
SELECT {", ".join(f"s.{c}" for c in LANDING_COLUMNS)}, 'update' FROM bronze_rolls t JOIN valid s ON {_SAME_KEY}
UNION ALL
SELECT {_LANDING}, 'insert' FROM valid s WHERE NOT EXISTS (SELECT 1 FROM bronze_rolls t WHERE {_SAME_KEY})""")


def merge_feeds_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from landing files and broker messages: each fills the other's gaps, landing rows come first."""
    landed = latest_versions(source_table(spark, tables_dir, "roll_landing")).select(*EVENT_COLUMNS)
    arrived = latest_per_key(message_rolls(source_table(spark, tables_dir, "roll_messages")), IDENTITY,
                             ["offset", "partition", "topic"]).select(*EVENT_COLUMNS)
    silver = keep_valid(layers.merge_feeds({"landing": landed, "messages": arrived}, IDENTITY), is_valid_roll())
    path = f"{new_work_dir(spark, 'silver-feeds')}/silver"
    replace_table(spark, layers.with_partition(silver), path, [layers.PARTITION])
    return layers.read_layer(spark, path, [*EVENT_COLUMNS, "feed"])


_EVENT = ", ".join(EVENT_COLUMNS)
MERGE_FEEDS_TO_SILVER_SQL = with_ctes(LATEST_LANDING_CTE, MESSAGE_ROLLS_CTE, """
arrived AS (SELECT * FROM rolls QUALIFY row_number() OVER (
  PARTITION BY RollDateTime, GameID, SystemID ORDER BY "offset" DESC, "partition" DESC, topic DESC) = 1)""", body=f"""
SELECT {_EVENT}, CASE WHEN EXISTS (SELECT 1 FROM arrived s WHERE {_SAME_KEY}) THEN 'both' ELSE 'landing' END AS feed
FROM latest t WHERE Roll >= 1
UNION ALL
SELECT {_EVENT}, 'messages' FROM arrived t WHERE Roll >= 1 AND NOT EXISTS (SELECT 1 FROM latest s WHERE {_SAME_KEY})""")


def landing_to_gold_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records of each processing day: repeated, superseded, invalid, undated or loaded."""
    return layers.landing_account(source_table(spark, tables_dir, "roll_landing").select(*LANDING_COLUMNS))


LANDING_TO_GOLD_AUDIT_SQL = f"""
WITH counted AS (
  SELECT *, {ROLL_DT_SQL} AS RollDT,
    row_number() OVER (PARTITION BY {_LANDING}) AS copy,
    dense_rank() OVER (PARTITION BY RollDateTime, GameID, SystemID
      ORDER BY EventProcessedUtcTime DESC NULLS LAST, EventEnqueuedUtcTime DESC NULLS LAST, Roll DESC NULLS LAST,
               Class DESC NULLS LAST, Dice DESC NULLS LAST, Location DESC NULLS LAST, Name DESC NULLS LAST,
               PartitionId DESC NULLS LAST, Race DESC NULLS LAST) AS place
  FROM roll_landing),
labelled AS (
  SELECT substr(EventProcessedUtcTime, 1, 10) AS landing_date,
    CASE WHEN copy > 1 THEN 'repeated' WHEN place > 1 THEN 'superseded' WHEN Roll IS NULL OR Roll < 1 THEN 'invalid_roll'
         WHEN RollDT IS NULL THEN 'undated' ELSE 'loaded' END AS fate
  FROM counted)
SELECT landing_date, count(*)::BIGINT AS landed, {", ".join(
    f"count(*) FILTER (fate = '{fate}')::BIGINT AS {fate}" for fate in ("repeated", "superseded", "invalid_roll", "undated", "loaded"))}
FROM labelled GROUP BY landing_date"""


WITHDRAWN = "landing/2025-06-10/"


def withdraw_landing_files(spark: SparkSession, tables_dir: str, folder: str = WITHDRAWN, work: str | None = None) -> DataFrame:
    """Bronze without the records of a landing folder; the versions that they had replaced return."""
    work = work or new_work_dir(spark, "withdraw-files")
    path = f"{work}/bronze"
    landed = source_table(spark, tables_dir, "roll_landing").select(*LANDING_COLUMNS, "source_file")
    if not table_exists(spark, path):
        bronze = latest_versions(landed.select(*LANDING_COLUMNS)).withColumn("restored", F.lit(False))
        write_table(layers.with_partition(bronze), path, "overwrite", [layers.PARTITION])
    withdrawn = F.coalesce(F.col("source_file").startswith(folder), F.lit(False))
    layers.withdraw_records(spark, path, landed, withdrawn)
    return layers.read_layer(spark, path, [*LANDING_COLUMNS, "restored"])


_VERSION_ORDER = ("EventProcessedUtcTime DESC NULLS LAST, EventEnqueuedUtcTime DESC NULLS LAST, Roll DESC NULLS LAST, "
                  + ", ".join(f"{c} DESC NULLS LAST" for c in ["Class", "Dice", "Location", "Name", "PartitionId", "Race"]))
_LATEST = f"QUALIFY row_number() OVER (PARTITION BY RollDateTime, GameID, SystemID ORDER BY {_VERSION_ORDER}) = 1"
WITHDRAW_LANDING_FILES_SQL = f"""
WITH before AS (SELECT {_LANDING} FROM roll_landing {_LATEST}),
remaining AS (SELECT {_LANDING} FROM roll_landing WHERE NOT starts_with(source_file, '{WITHDRAWN}') {_LATEST})
SELECT {", ".join(f"t.{c}" for c in LANDING_COLUMNS)},
       NOT ({" AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in LANDING_COLUMNS)}) AS restored
FROM remaining t JOIN before s ON {_SAME_KEY}"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day of play, how late its rolls landed and when the day was complete."""
    return layers.arrival_delays(source_table(spark, tables_dir, "roll_landing"))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH timed AS (SELECT *, {ROLL_DT_SQL} AS rolled, {ROLL_DT_SQL.replace("RollDateTime", "EventProcessedUtcTime")} AS landed FROM roll_landing),
events AS (SELECT rolled::DATE AS roll_date, min(landed) AS arrived, (epoch_us(min(landed)) - epoch_us(rolled)) / 1e6 AS delay
           FROM timed WHERE rolled IS NOT NULL AND landed IS NOT NULL GROUP BY RollDateTime, GameID, SystemID, rolled)
SELECT roll_date, count(*)::BIGINT AS rolls, count(*) FILTER (arrived::DATE > roll_date)::BIGINT AS late_rolls,
       quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.99) AS p99_delay, max(delay) AS max_delay,
       max(arrived)::TIMESTAMP AS complete_at
FROM events GROUP BY roll_date"""
