"""Jobs over the rolls that arrived through the message broker.

Each reads the broker topic as stored (``roll_messages``), keeps one row per
message position (replays after a restart are copies) and decodes payloads that
are JSON objects into typed roll fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.common import source_table
from starforge.jobs.sql import MESSAGE_ROLLS_CTE, with_ctes
from starforge.operators.analytics import count_rows, group_counts, stats_by
from starforge.operators.merge import update_rows
from starforge.plans.rolls import message_rolls


def arrived_rolls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_rolls(source_table(spark, tables_dir, "roll_messages"))


def roll_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total number of rolls that arrived as messages."""
    return count_rows(arrived_rolls(spark, tables_dir), "rolls")


ROLL_COUNT_SQL = with_ctes(MESSAGE_ROLLS_CTE, body="SELECT count(*)::BIGINT AS rolls FROM rolls")


def player_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolls per class, race, name and location, most active first."""
    return group_counts(arrived_rolls(spark, tables_dir), ["Class", "Race", "Name", "Location"], "rolls")


PLAYER_ACTIVITY_SQL = with_ctes(MESSAGE_ROLLS_CTE, body="""
SELECT Class, Race, Name, Location, count(*)::BIGINT AS rolls
FROM rolls GROUP BY Class, Race, Name, Location ORDER BY rolls DESC""")


def dice_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum roll per die size (bad rolls count as they are)."""
    return stats_by(arrived_rolls(spark, tables_dir), ["Dice"], "Roll", "rolls", prefix="roll")


DICE_STATS_SQL = with_ctes(MESSAGE_ROLLS_CTE, body="""
SELECT Dice, count(*)::BIGINT AS rolls, avg(Roll)::DOUBLE AS avg_roll,
       min(Roll)::BIGINT AS min_roll, max(Roll)::BIGINT AS max_roll
FROM rolls GROUP BY Dice""")


def repeated_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player names seen in more than one roll, most frequent first."""
    return group_counts(arrived_rolls(spark, tables_dir), ["Name"], "rolls", min_count=2)


REPEATED_NAMES_SQL = with_ctes(MESSAGE_ROLLS_CTE, body="""
SELECT Name, count(*)::BIGINT AS rolls FROM rolls GROUP BY Name HAVING count(*) > 1 ORDER BY rolls DESC""")


def repeated_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations seen in more than one roll, most frequent first."""
    return group_counts(arrived_rolls(spark, tables_dir), ["Location"], "rolls", min_count=2)


REPEATED_LOCATIONS_SQL = with_ctes(MESSAGE_ROLLS_CTE, body="""
SELECT Location, count(*)::BIGINT AS rolls FROM rolls GROUP BY Location HAVING count(*) > 1
ORDER BY rolls DESC""")


def bump_all_rolls(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    """Bulk update of the arrived rolls: add one to every roll (or only where ``where`` holds)."""
    rolls = arrived_rolls(spark, tables_dir)
    bumped = update_rows(rolls, {"Roll": F.col("Roll") + 1}, where)
    return bumped.select("Class", "Dice", "GameID", "Location", "Name", "Race", "Roll", "RollDateTime",
                         "SystemID", "partition", "offset")


BUMP_ALL_ROLLS_SQL = with_ctes(MESSAGE_ROLLS_CTE, body="""
SELECT Class, Dice, GameID, Location, Name, Race, Roll + 1 AS Roll, RollDateTime, SystemID,
       "partition", "offset" FROM rolls""")
