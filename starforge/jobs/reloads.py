"""Second loads into stored gold tables: keys stay, late and corrected rolls arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.common import source_table
from starforge.jobs.gold import PLAYER_HISTORY_SCD2_SQL
from starforge.jobs.sql import LATEST_LANDING_CTE
from starforge.operators.dimensions import DimensionSpec, load_dimension
from starforge.operators.joins import join_on, lookup
from starforge.operators.merge import upsert
from starforge.plans import gold
from starforge.plans.rolls import IDENTITY, valid_rolls
from starforge.session import new_work_dir
from starforge.sources.tables import merge_partitions, partition_value, read_table, replace_table, table_exists

# Rolls processed before this text belong to the first load.
FIRST_LOAD_BEFORE = "2025-06-18"
STAR = {
    "class": DimensionSpec(("Class",), "ClassID"),
    "dice": DimensionSpec(("Dice",), "DiceID"),
    "game": DimensionSpec(("GameID", "SystemID"), "GameKey"),
    "character": DimensionSpec(("Class", "Race"), "CharacterID"),
    "user": DimensionSpec(("Name",), "UserID"),
}


def load_star(spark: SparkSession, landed: DataFrame, work: str, initial: dict[str, DataFrame]) -> DataFrame:
    """Add the unseen members of ``landed`` to the stored dimensions, then its rolls to the stored fact.

    ``initial`` holds dimensions to start from where none is stored yet. Keys never change; a roll whose
    values changed replaces its fact row; repeating a load changes nothing.
    """
    silver = gold.materialize(valid_rolls(landed))
    fact = silver
    for name, spec in STAR.items():
        path = f"{work}/{name}"
        existing = read_table(spark, path) if table_exists(spark, path) else initial.get(name)
        members = replace_table(spark, load_dimension(silver, spec, existing), path)
        fact = lookup(fact, members, spec.natural_keys, spec.key)
    fact = fact.select(*IDENTITY, *[s.key for s in STAR.values()], "Roll", partition_value("RollDateTime").alias("RollDate"))
    merge_partitions(spark, f"{work}/fact", fact, "RollDate",
                     lambda stored, rows: upsert(stored, rows, IDENTITY, [*[s.key for s in STAR.values()], "Roll"]))
    return read_table(spark, f"{work}/fact").drop("RollDate")


def reload_gold_star(spark: SparkSession, tables_dir: str, first_before: str = FIRST_LOAD_BEFORE) -> DataFrame:
    """The roll fact after two loads, first of the rolls processed before ``first_before``, then of all."""
    landed = source_table(spark, tables_dir, "roll_landing")
    initial = {name: source_table(spark, tables_dir, f"{name}_dim") for name in ("character", "user")}
    work = new_work_dir(spark, "reload-star")
    load_star(spark, landed.where(F.col("EventProcessedUtcTime") < first_before), work, initial)
    return load_star(spark, landed, work, initial)


def _loads_sql(before: str = FIRST_LOAD_BEFORE) -> str:
    early = LATEST_LANDING_CTE.replace("FROM roll_landing)", f"FROM roll_landing WHERE EventProcessedUtcTime < '{before}')")
    return early.replace("latest", "latest1").replace("valid", "valid1").strip() + "," + LATEST_LANDING_CTE.rstrip()


def _members_sql(name: str, spec: DimensionSpec, existing: str) -> str:
    """Members after both loads; ``existing`` selects the key and natural keys to start from."""
    cols, order = ", ".join(spec.natural_keys), ", ".join(f"{c} NULLS FIRST" for c in spec.natural_keys)

    def grown(start: str, rolls: str) -> str:
        return f"""SELECT {spec.key}, {cols} FROM {start} UNION ALL
  SELECT (SELECT coalesce(max({spec.key}), 0) FROM {start}) + row_number() OVER (ORDER BY {order}), {cols}
  FROM (SELECT {cols} FROM {rolls} EXCEPT SELECT {cols} FROM {start})"""

    return f"""{name}0 AS ({existing}),
{name}1 AS ({grown(name + '0', 'valid1')}),
{name}2 AS ({grown(name + '1', 'valid')}),
{name}_key AS (SELECT min({spec.key})::BIGINT AS {spec.key}, {cols} FROM {name}2 GROUP BY {cols})"""


def _reload_sql() -> str:
    empty = {n: "SELECT 0::BIGINT AS {}, {} FROM roll_landing WHERE false".format(s.key, ", ".join(s.natural_keys))
             for n, s in STAR.items()}
    starts = empty | {"character": "SELECT CharacterID, Class, Race FROM character_dim", "user": "SELECT UserID, Name FROM user_dim"}
    joins = "\n".join(f"LEFT JOIN {n}_key ON " + " AND ".join(f"{n}_key.{c} IS NOT DISTINCT FROM r.{c}" for c in s.natural_keys)
                      for n, s in STAR.items())
    return f"""WITH {_loads_sql()},
{", ".join(_members_sql(n, s, starts[n]) for n, s in STAR.items())},
rolls AS (SELECT * FROM valid UNION ALL SELECT o.* FROM valid1 o WHERE NOT EXISTS (
  SELECT 1 FROM valid v WHERE v.RollDateTime IS NOT DISTINCT FROM o.RollDateTime
    AND v.GameID IS NOT DISTINCT FROM o.GameID AND v.SystemID IS NOT DISTINCT FROM o.SystemID))
SELECT r.RollDateTime, r.GameID, r.SystemID, ClassID, DiceID, GameKey, CharacterID, UserID, r.Roll
FROM rolls r
{joins}"""


RELOAD_GOLD_STAR_SQL = _reload_sql()


def late_history_refresh(spark: SparkSession, tables_dir: str, first_before: str = FIRST_LOAD_BEFORE) -> DataFrame:
    """The stored player history of early rolls, refreshed with all later and late ones."""
    landed = source_table(spark, tables_dir, "roll_landing")
    path = f"{new_work_dir(spark, 'history')}/player_history"
    history = replace_table(spark, gold.player_history(valid_rolls(landed.where(F.col("EventProcessedUtcTime") < first_before))),
                            path)
    # A correction may move a roll to another player, so every version of the new events names players.
    arrived = landed.where(F.col("EventProcessedUtcTime") >= first_before).select(*IDENTITY).distinct()
    touched = join_on(landed, arrived, IDENTITY, "left_semi")
    return replace_table(spark, gold.refresh_player_history(history, valid_rolls(landed), touched), path)


LATE_HISTORY_REFRESH_SQL = f"""
WITH late AS ({PLAYER_HISTORY_SCD2_SQL}),
early AS ({PLAYER_HISTORY_SCD2_SQL.replace("FROM roll_landing)", f"FROM roll_landing WHERE EventProcessedUtcTime < '{FIRST_LOAD_BEFORE}')")}),
matched AS (
  SELECT e.player_ID AS old_ID, l.* FROM late l LEFT JOIN early e ON e.name IS NOT DISTINCT FROM l.name
    AND e.race IS NOT DISTINCT FROM l.race AND e.class IS NOT DISTINCT FROM l.class AND e.FromDate = l.FromDate)
SELECT coalesce(old_ID, (SELECT coalesce(max(player_ID), 0) FROM early) + row_number() OVER (
         PARTITION BY old_ID IS NULL ORDER BY name NULLS FIRST, FromDate, race NULLS FIRST, class NULLS FIRST))::INTEGER AS player_ID,
       name, race, class, FromDate, ToDate, IsCurrent
FROM matched"""
