"""Gold jobs: dimensions, bridge, facts, history and their reconciliation.

Every job starts from the silver rows of the landed records: the latest
version of each event identity, valid rolls only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.common import DEFAULT_LOAD_TIME, load_time, source_table
from starforge.jobs.sql import LATEST_LANDING_CTE, ROLL_DT_SQL, with_ctes
from starforge.operators.dimensions import members, new_members
from starforge.operators.keys import assign_sparse_keys, max_key
from starforge.plans import gold
from starforge.plans.rolls import IDENTITY, valid_rolls
from starforge.session import new_work_dir
from starforge.sources.tables import append_missing, read_table, replace_table, table_exists


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rolls, one per identity, computed once per job."""
    return gold.materialize(valid_rolls(source_table(spark, tables_dir, "roll_landing")))


def dim_character(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character dimension from scratch: distinct (Class, Race) with dense keys."""
    return gold.dim_character(silver_rows(spark, tables_dir)).select("CharacterID", "Class", "Race")


def _dense_sql(cols: str, key: str, src: str = "valid", key_type: str = "BIGINT") -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols.split(", "))
    return f"SELECT (row_number() OVER (ORDER BY {order}))::{key_type} AS {key}, {cols} FROM (SELECT DISTINCT {cols} FROM {src})"


DIM_CHARACTER_SQL = with_ctes(LATEST_LANDING_CTE, body=_dense_sql("Class, Race", "CharacterID"))


def dim_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class dimension: distinct classes with dense keys."""
    return gold.dim_class(silver_rows(spark, tables_dir)).select("ClassID", "ClassName")


DIM_CLASS_SQL = with_ctes(LATEST_LANDING_CTE, "cls AS (SELECT Class AS ClassName FROM valid)",
                          body=_dense_sql("ClassName", "ClassID", "cls"))


def dim_dice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dice dimension: distinct die sizes with a ``D<size>`` label and dense keys."""
    return gold.dim_dice(silver_rows(spark, tables_dir)).select("DiceID", "Dice", "DiceName")


DIM_DICE_SQL = with_ctes(LATEST_LANDING_CTE, f"d AS ({_dense_sql('Dice', 'DiceID')})",
                         body="SELECT DiceID, Dice, 'D' || CAST(Dice AS VARCHAR) AS DiceName FROM d")


def dim_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game dimension on (game, system id) pairs with dense keys."""
    return gold.dim_game(silver_rows(spark, tables_dir))


DIM_GAME_SQL = with_ctes(LATEST_LANDING_CTE, "g AS (SELECT GameID AS Game, SystemID FROM valid)",
                         body=_dense_sql("Game, SystemID", "GameID", "g"))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a job's table to a fresh folder and return the stored table."""
    return replace_table(spark, df, f"{new_work_dir(spark, name)}/{name}")


def dim_user(spark: SparkSession, tables_dir: str, at: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """The user dimension extended with unseen names, keys above its maximum; written as a table."""
    existing = source_table(spark, tables_dir, "user_dim")
    return _stored(spark, gold.dim_user(silver_rows(spark, tables_dir), existing, load_time(at)), "user_dim")


EXTENDED_USER_SQL = """
users AS (
  SELECT UserID, Name, Current_Date, LoadDate FROM user_dim
  UNION ALL
  SELECT (SELECT max(UserID) FROM user_dim) + row_number() OVER (ORDER BY Name ASC NULLS FIRST),
         Name, DATE '2025-07-01', TIMESTAMPTZ '2025-07-01 00:00:00+00'
  FROM (SELECT DISTINCT Name FROM valid) n
  WHERE NOT EXISTS (SELECT 1 FROM user_dim u WHERE u.Name IS NOT DISTINCT FROM n.Name)
)"""
DIM_USER_SQL = with_ctes(LATEST_LANDING_CTE, EXTENDED_USER_SQL,
                         body="SELECT UserID::BIGINT AS UserID, Name, Current_Date, LoadDate FROM users")

_EXTENDED_CHARACTER_SQL = """
characters AS (
  SELECT CharacterID, Class, Race, Current_Date, LoadDate FROM character_dim
  UNION ALL
  SELECT (SELECT coalesce(max(CharacterID), 0) FROM character_dim)
           + row_number() OVER (ORDER BY Class ASC NULLS FIRST, Race ASC NULLS FIRST),
         Class, Race, DATE '2025-07-01', TIMESTAMPTZ '2025-07-01 00:00:00+00'
  FROM (SELECT DISTINCT Class, Race FROM valid) n
  WHERE NOT EXISTS (SELECT 1 FROM character_dim c
                    WHERE c.Class IS NOT DISTINCT FROM n.Class AND c.Race IS NOT DISTINCT FROM n.Race)
)"""


def load_dimension_incremental(spark: SparkSession, tables_dir: str, at: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """The character dimension extended with unseen (Class, Race) members; old members never change."""
    existing = source_table(spark, tables_dir, "character_dim")
    return _stored(spark, gold.dim_character(silver_rows(spark, tables_dir), existing, load_time(at)),
                   "character_dim")


LOAD_DIMENSION_INCREMENTAL_SQL = with_ctes(
    LATEST_LANDING_CTE, _EXTENDED_CHARACTER_SQL,
    body="SELECT CharacterID::BIGINT AS CharacterID, Class, Race, Current_Date, LoadDate FROM characters")


def assign_sparse_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New (Class, Race) members with unique keys above the dimension's maximum, without a sort."""
    existing = source_table(spark, tables_dir, "character_dim")
    fresh = new_members(members(silver_rows(spark, tables_dir), ["Class", "Race"]), existing, ["Class", "Race"])
    keyed = assign_sparse_keys(fresh, "CharacterID", base=max_key(existing, "CharacterID"))
    return keyed.select("Class", "Race", "CharacterID")


def dim_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven one-column dimensions (name, first name, family name, race, location, class, dice)."""
    return gold.dim_attributes(silver_rows(spark, tables_dir))


_ATTRIBUTES_SQL = """
attrs AS (
  SELECT 'name' AS attribute, Name AS value, NULL::BIGINT AS number FROM valid
  UNION SELECT 'first_name', string_split(Name, ' ')[1], NULL FROM valid
  UNION SELECT 'family_name', CASE WHEN len(string_split(Name, ' ')) >= 2 THEN string_split(Name, ' ')[2] END, NULL
        FROM valid
  UNION SELECT 'race', Race, NULL FROM valid
  UNION SELECT 'location', Location, NULL FROM valid
  UNION SELECT 'class', Class, NULL FROM valid
  UNION SELECT 'dice', CAST(Dice AS VARCHAR), Dice FROM valid
),
dim_attr AS (
  SELECT attribute, value,
         (row_number() OVER (PARTITION BY attribute ORDER BY number ASC NULLS FIRST, value ASC NULLS FIRST))::INTEGER
           AS attr_id
  FROM attrs
)"""
DIM_ATTRIBUTES_SQL = with_ctes(LATEST_LANDING_CTE, _ATTRIBUTES_SQL, body="SELECT * FROM dim_attr")


def dim_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snowflaked person dimension: each name with its name, first-name and family-name keys."""
    silver = silver_rows(spark, tables_dir)
    return gold.dim_person(silver, gold.materialize(gold.dim_attributes(silver)))


def _attr_id(attribute: str, expr: str) -> str:
    return (f"(SELECT attr_id FROM dim_attr a WHERE a.attribute = '{attribute}' "
            f"AND a.value IS NOT DISTINCT FROM CAST({expr} AS VARCHAR))")


_FIRST_SQL = "string_split(Name, ' ')[1]"
_SECOND_SQL = "CASE WHEN len(string_split(Name, ' ')) >= 2 THEN string_split(Name, ' ')[2] END"

DIM_PERSON_SQL = with_ctes(LATEST_LANDING_CTE, _ATTRIBUTES_SQL, f"""
ids AS (
  SELECT {_attr_id('name', 'Name')} AS name_id, {_attr_id('first_name', _FIRST_SQL)} AS first_name_id,
         {_attr_id('family_name', _SECOND_SQL)} AS family_name_id
  FROM (SELECT DISTINCT Name FROM valid)
)""", body="""
SELECT (row_number() OVER (ORDER BY name_id, first_name_id NULLS FIRST, family_name_id NULLS FIRST))::INTEGER
         AS person_ID, name_id, first_name_id, family_name_id
FROM ids""")


def dim_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player dimension on (game, name, race, class) with dense keys."""
    return gold.dim_player(silver_rows(spark, tables_dir))


DIM_PLAYER_SQL = with_ctes(
    LATEST_LANDING_CTE, "p AS (SELECT GameID AS gameid, Name AS name, Race AS race, Class AS class FROM valid)",
    body=_dense_sql("gameid, name, race, class", "player_ID", "p", "INTEGER"))


def dim_player_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snowflaked player profile: distinct (name, race, class, location) key tuples."""
    silver = silver_rows(spark, tables_dir)
    return gold.dim_player_profile(silver, gold.materialize(gold.dim_attributes(silver)))


_PROFILE_SQL = f"""
prof AS (
  SELECT DISTINCT {_attr_id('name', 'Name')} AS name_id, {_attr_id('race', 'Race')} AS race_id,
         {_attr_id('class', 'Class')} AS class_id, {_attr_id('location', 'Location')} AS location_id
  FROM (SELECT DISTINCT Name, Race, Class, Location FROM valid)
),
profile AS (
  SELECT (row_number() OVER (ORDER BY name_id, race_id, class_id, location_id))::INTEGER AS dnd_player_ID,
         name_id, race_id, class_id, location_id
  FROM prof
)"""
DIM_PLAYER_PROFILE_SQL = with_ctes(LATEST_LANDING_CTE, _ATTRIBUTES_SQL, _PROFILE_SQL, body="SELECT * FROM profile")


def dim_observed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which valid rolls occur, keyed by yyyyMMdd."""
    return gold.dim_observed_dates(silver_rows(spark, tables_dir))


DIM_OBSERVED_DATES_SQL = with_ctes(LATEST_LANDING_CTE, f"t AS (SELECT {ROLL_DT_SQL} AS RollDT FROM valid)", body="""
SELECT DISTINCT CAST(strftime(RollDT, '%Y%m%d') AS INTEGER) AS DateID, CAST(RollDT AS DATE) AS Date
FROM t WHERE RollDT IS NOT NULL""")


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour and minute pairs occurring in any landed record, numbered in order."""
    return gold.dim_time(source_table(spark, tables_dir, "roll_landing"))


DIM_TIME_SQL = f"""
SELECT (row_number() OVER (ORDER BY Time_Hour, Time_min))::INTEGER AS time_ID, Time_Hour, Time_min
FROM (SELECT DISTINCT strftime(RollDT, '%H') AS Time_Hour, strftime(RollDT, '%M') AS Time_min
      FROM (SELECT {ROLL_DT_SQL} AS RollDT FROM roll_landing) WHERE RollDT IS NOT NULL)"""


def player_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of each player's race and class with validity ranges and a current flag."""
    return gold.player_history(silver_rows(spark, tables_dir))


PLAYER_HISTORY_SCD2_SQL = with_ctes(LATEST_LANDING_CTE, f"""
obs AS (SELECT Name AS name, Race AS race, Class AS class, {ROLL_DT_SQL} AS RollDT FROM valid),
marked AS (
  SELECT *, lag(race) OVER w AS prace, lag(class) OVER w AS pclass, row_number() OVER w AS rn
  FROM obs WHERE RollDT IS NOT NULL
  WINDOW w AS (PARTITION BY name ORDER BY RollDT, race NULLS FIRST, class NULLS FIRST)
),
starts AS (
  SELECT name, race, class, RollDT AS FromDate FROM marked
  WHERE rn = 1 OR race IS DISTINCT FROM prace OR class IS DISTINCT FROM pclass
),
versions AS (
  SELECT *, lead(FromDate) OVER (PARTITION BY name ORDER BY FromDate, race NULLS FIRST, class NULLS FIRST) AS ToDate FROM starts
)""", body="""
SELECT (row_number() OVER (ORDER BY name ASC NULLS FIRST, FromDate, race NULLS FIRST, class NULLS FIRST))::INTEGER AS player_ID, name, race, class,
       FromDate, ToDate, (CASE WHEN ToDate IS NULL THEN 1 ELSE 0 END)::INTEGER AS IsCurrent
FROM versions""")


def player_game_bridge(spark: SparkSession, tables_dir: str, at: str = DEFAULT_LOAD_TIME, work: str | None = None) -> DataFrame:
    """Bridge of users, games and locations with the user and game surrogates.

    Users, games and the bridge are stored in ``work``. A later run there keeps all keys and adds only new tuples.
    """
    work = work or new_work_dir(spark, "bridge")
    silver = silver_rows(spark, tables_dir)

    def previous(name: str) -> DataFrame | None:
        return read_table(spark, f"{work}/{name}") if table_exists(spark, f"{work}/{name}") else None

    known = previous("user") or source_table(spark, tables_dir, "user_dim")
    users = replace_table(spark, gold.dim_user(silver, known, load_time(at)), f"{work}/user")
    games = replace_table(spark, gold.dim_game(silver, previous("game")), f"{work}/game")
    bridge = gold.bridge(silver, users, games)
    append_missing(spark, f"{work}/bridge", bridge, bridge.columns)
    return read_table(spark, f"{work}/bridge")


PLAYER_GAME_BRIDGE_SQL = with_ctes(LATEST_LANDING_CTE, EXTENDED_USER_SQL, f"""
games AS ({_dense_sql('GameID, SystemID', 'GameKey')})""", body="""
SELECT u.UserID::BIGINT AS UserID, g.GameKey, t.SystemID, t.Location
FROM (SELECT DISTINCT Name, GameID, SystemID, Location FROM valid) t
LEFT JOIN users u ON u.Name IS NOT DISTINCT FROM t.Name
LEFT JOIN games g ON g.GameID IS NOT DISTINCT FROM t.GameID AND g.SystemID IS NOT DISTINCT FROM t.SystemID""")


def _lookup_fact(spark: SparkSession, tables_dir: str, at: str) -> DataFrame:
    silver = silver_rows(spark, tables_dir)
    t = load_time(at)
    characters = gold.dim_character(silver, source_table(spark, tables_dir, "character_dim"), t)
    users = gold.dim_user(silver, source_table(spark, tables_dir, "user_dim"), t)
    return gold.fact_by_lookup(silver, characters, users, gold.dim_class(silver), gold.dim_dice(silver))


def fact_rolls_by_lookup(spark: SparkSession, tables_dir: str, at: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Roll fact by key lookups; unmatched rows keep NULL keys. Merged insert-only into a date-partitioned table."""
    from starforge.jobs.star import merge_fact

    return merge_fact(spark, f"{new_work_dir(spark, 'fact-lookup')}/fact", _lookup_fact(spark, tables_dir, at))


_CLASS_DIM_SQL = "classes AS (" + _dense_sql("ClassName", "ClassID", "(SELECT Class AS ClassName FROM valid)") + ")"
_DICE_DIM_SQL = "dice AS (" + _dense_sql("Dice", "DiceID") + ")"
_FACT_LOOKUP_SQL = f"""
fact AS (
  SELECT v.RollDateTime, v.GameID, v.SystemID,
    (SELECT max(CharacterID) FROM characters c WHERE c.Class IS NOT DISTINCT FROM v.Class
       AND c.Race IS NOT DISTINCT FROM v.Race)::BIGINT AS CharacterID,
    (SELECT max(ClassID) FROM classes c WHERE c.ClassName IS NOT DISTINCT FROM v.Class)::BIGINT AS ClassID,
    CAST(strftime(v.RollDT, '%Y%m%d') AS INTEGER) AS DateID,
    (SELECT max(DiceID) FROM dice d WHERE d.Dice IS NOT DISTINCT FROM v.Dice)::BIGINT AS DiceID,
    (SELECT max(UserID) FROM users u WHERE u.Name IS NOT DISTINCT FROM v.Name)::BIGINT AS UserID,
    v.Location, strftime(v.RollDT, '%H:%M:%S') AS RollTime, v.Roll
  FROM (SELECT *, {ROLL_DT_SQL} AS RollDT FROM valid) v
)"""
FACT_ROLLS_BY_LOOKUP_SQL = with_ctes(LATEST_LANDING_CTE, _EXTENDED_CHARACTER_SQL, EXTENDED_USER_SQL,
                                     _CLASS_DIM_SQL, _DICE_DIM_SQL, _FACT_LOOKUP_SQL, body="SELECT * FROM fact")


def fact_rolls_by_join(spark: SparkSession, tables_dir: str, at: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Roll fact by inner joins to date, user, dice, character and game dimensions."""
    silver = silver_rows(spark, tables_dir)
    users = gold.dim_user(silver, source_table(spark, tables_dir, "user_dim"), load_time(at))
    return _stored(spark, gold.fact_by_join(silver, gold.dim_observed_dates(silver), users, gold.dim_dice(silver),
                                            gold.dim_character(silver), gold.dim_game(silver)), "fact_by_join")


FACT_ROLLS_BY_JOIN_SQL = with_ctes(
    LATEST_LANDING_CTE, EXTENDED_USER_SQL, _DICE_DIM_SQL,
    "chars AS (" + _dense_sql("Class, Race", "CharacterID") + ")",
    "games AS (" + _dense_sql("GameID, SystemID", "GameKey") + ")", body=f"""
SELECT v.RollDateTime, v.GameID AS Game, v.SystemID, CAST(strftime(v.RollDT, '%Y%m%d') AS INTEGER) AS DateID,
       u.UserID::BIGINT AS UserID, d.DiceID, c.CharacterID, g.GameKey AS GameID, v.Roll
FROM (SELECT *, {ROLL_DT_SQL} AS RollDT FROM valid) v
JOIN users u ON u.Name IS NOT DISTINCT FROM v.Name
JOIN dice d ON d.Dice IS NOT DISTINCT FROM v.Dice
JOIN chars c ON c.Class IS NOT DISTINCT FROM v.Class AND c.Race IS NOT DISTINCT FROM v.Race
JOIN games g ON g.GameID IS NOT DISTINCT FROM v.GameID AND g.SystemID IS NOT DISTINCT FROM v.SystemID
WHERE v.RollDT IS NOT NULL""")


def fact_rolls_any_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll fact with optional user, dice and character keys and a required game key."""
    silver = silver_rows(spark, tables_dir)
    return gold.fact_any_match(silver, source_table(spark, tables_dir, "character_dim"),
                               source_table(spark, tables_dir, "user_dim"), gold.dim_dice(silver),
                               gold.dim_game(silver))


FACT_ROLLS_ANY_MATCH_SQL = with_ctes(
    LATEST_LANDING_CTE, _DICE_DIM_SQL, "games AS (" + _dense_sql("GameID, SystemID", "GameKey") + ")", body=f"""
SELECT v.RollDateTime, v.GameID, v.SystemID, v.Location, v.Roll, strftime(v.RollDT, '%H:%M:%S') AS RollTime,
  (SELECT min(UserID) FROM user_dim u WHERE u.Name = v.Name)::BIGINT AS UserID,
  (SELECT min(DiceID) FROM dice d WHERE d.Dice IS NOT DISTINCT FROM v.Dice)::BIGINT AS DiceID,
  (SELECT min(CharacterID) FROM character_dim c WHERE c.Class = v.Class AND c.Race = v.Race)::BIGINT AS CharacterID,
  g.GameKey
FROM (SELECT *, {ROLL_DT_SQL} AS RollDT FROM valid) v
JOIN games g ON g.GameID IS NOT DISTINCT FROM v.GameID AND g.SystemID IS NOT DISTINCT FROM v.SystemID""")


def fact_rolls_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide roll fact: seven attribute keys, the player key, calendar key, hour and roll."""
    silver = silver_rows(spark, tables_dir)
    rolls = gold.with_attribute_keys(silver, gold.materialize(gold.dim_attributes(silver)), gold.wide_ids())
    return _stored(spark, gold.fact_wide(rolls, gold.dim_player(silver)), "fact_wide")


FACT_ROLLS_WIDE_SQL = with_ctes(
    LATEST_LANDING_CTE, _ATTRIBUTES_SQL,
    "players AS (" + _dense_sql("GameID, Name, Race, Class", "player_ID", key_type="INTEGER") + ")", body=f"""
SELECT v.RollDateTime, v.GameID, v.SystemID, {_attr_id('class', 'v.Class')} AS class_id,
  {_attr_id('location', 'v.Location')} AS location_id, {_attr_id('dice', 'v.Dice')} AS dice_id,
  {_attr_id('name', 'v.Name')} AS name_id, {_attr_id('first_name', _FIRST_SQL.replace('Name', 'v.Name'))}
    AS first_name_id,
  {_attr_id('family_name', _SECOND_SQL.replace('Name', 'v.Name'))} AS family_name_id,
  {_attr_id('race', 'v.Race')} AS race_id, p.player_ID,
  CAST(strftime(v.RollDT, '%Y%m%d') AS INTEGER) AS DateInt, strftime(v.RollDT, '%H') AS RollHour, v.Roll AS roll
FROM (SELECT *, {ROLL_DT_SQL} AS RollDT FROM valid) v
LEFT JOIN players p ON p.GameID IS NOT DISTINCT FROM v.GameID AND p.Name IS NOT DISTINCT FROM v.Name
  AND p.Race IS NOT DISTINCT FROM v.Race AND p.Class IS NOT DISTINCT FROM v.Class
WHERE v.RollDT IS NOT NULL""")


def fact_rolls_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact roll fact: ids, dice key, calendar key, hour, roll and the player-profile key."""
    silver = silver_rows(spark, tables_dir)
    attributes = gold.materialize(gold.dim_attributes(silver))
    profiles = gold.dim_player_profile(silver, attributes)
    return gold.fact_compact(gold.with_attribute_keys(silver, attributes, gold.compact_ids(), profiles))


FACT_ROLLS_COMPACT_SQL = with_ctes(LATEST_LANDING_CTE, _ATTRIBUTES_SQL, _PROFILE_SQL, body=f"""
SELECT v.RollDateTime, v.SystemID, v.GameID AS Gameid, {_attr_id('dice', 'v.Dice')} AS dice_id,
  CAST(strftime(v.RollDT, '%Y%m%d') AS INTEGER) AS DateInt, strftime(v.RollDT, '%H') AS RollHour, v.Roll AS roll,
  p.dnd_player_ID
FROM (SELECT *, {ROLL_DT_SQL} AS RollDT FROM valid) v
LEFT JOIN profile p ON p.name_id IS NOT DISTINCT FROM {_attr_id('name', 'v.Name')}
  AND p.race_id IS NOT DISTINCT FROM {_attr_id('race', 'v.Race')}
  AND p.class_id IS NOT DISTINCT FROM {_attr_id('class', 'v.Class')}
  AND p.location_id IS NOT DISTINCT FROM {_attr_id('location', 'v.Location')}
WHERE v.RollDT IS NOT NULL""")


def reconcile_fact_with_silver(spark: SparkSession, tables_dir: str, at: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """One row of reconciliation counts between silver and the lookup fact."""
    silver = silver_rows(spark, tables_dir)
    fact = _lookup_fact(spark, tables_dir, at)
    def flag(cond):
        return F.when(cond, 1).otherwise(0)

    from_fact = fact.select(*IDENTITY, F.lit(1).alias("f"), F.lit(0).alias("s"),
                            flag(F.col("CharacterID").isNull()).alias("mc"), flag(F.col("UserID").isNull()).alias("mu"),
                            flag(F.col("DateID").isNull()).alias("md"))
    from_silver = silver.select(*IDENTITY, F.lit(0).alias("f"), F.lit(1).alias("s"), F.lit(0).alias("mc"),
                                F.lit(0).alias("mu"), F.lit(0).alias("md"))
    # one shuffle on event identity, then one global aggregate of per-identity counts
    per_id = from_fact.unionByName(from_silver).groupBy(*IDENTITY).agg(
        *[F.sum(c).alias(c) for c in ("f", "s", "mc", "mu", "md")])

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_id.agg(total("s").alias("silver_rows"), total("f").alias("fact_rows"),
                      total("mc").alias("missing_character"), total("mu").alias("missing_user"),
                      total("md").alias("missing_date"),
                      F.count(F.when(F.col("f") > 1, 1)).alias("duplicate_identities"))


RECONCILE_FACT_WITH_SILVER_SQL = with_ctes(
    LATEST_LANDING_CTE, _EXTENDED_CHARACTER_SQL, EXTENDED_USER_SQL, _CLASS_DIM_SQL, _DICE_DIM_SQL,
    _FACT_LOOKUP_SQL, body="""
SELECT (SELECT count(*) FROM valid)::BIGINT AS silver_rows, count(*)::BIGINT AS fact_rows,
  count(*) FILTER (WHERE CharacterID IS NULL)::BIGINT AS missing_character,
  count(*) FILTER (WHERE UserID IS NULL)::BIGINT AS missing_user,
  count(*) FILTER (WHERE DateID IS NULL)::BIGINT AS missing_date,
  (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY RollDateTime, GameID, SystemID HAVING count(*) > 1))::BIGINT
    AS duplicate_identities
FROM fact""")


def load_gold_star(spark: SparkSession, tables_dir: str, at: str = DEFAULT_LOAD_TIME,
                   work: str | None = None) -> DataFrame:
    """Gold build: every dimension from one silver read, then the facts once all dimensions are stored.

    Dimensions are written first (the existing character and user dimensions are
    extended, the others built); the lookup fact is then merged insert-only on
    event identity into a fact table partitioned by date key, so a rerun adds
    nothing. Returns the stored fact.
    """
    from starforge.jobs.star import build_star

    return build_star(spark, tables_dir, at, work)


def landing_to_gold_end_to_end(spark: SparkSession, tables_dir: str, user: str = "loader",
                               at: str = DEFAULT_LOAD_TIME, work: str | None = None) -> DataFrame:
    """Landing to bronze, silver, character dimension and fact, ending in the average-roll report."""
    from starforge.jobs.star import run_end_to_end

    return run_end_to_end(spark, tables_dir, user, at, work)


def _end_to_end_sql() -> str:
    from starforge.jobs.layers import LOAD_BRONZE_SQL

    return f"""
WITH bronze AS ({LOAD_BRONZE_SQL}),
silver AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY RollDateTime, GameID, SystemID
      ORDER BY EventProcessedUtcTime DESC NULLS LAST, EventEnqueuedUtcTime DESC NULLS LAST, Roll DESC NULLS LAST,
               Class DESC NULLS LAST, Dice DESC NULLS LAST, Location DESC NULLS LAST, Name DESC NULLS LAST,
               PartitionId DESC NULLS LAST, Race DESC NULLS LAST) AS _rn
    FROM bronze) WHERE _rn = 1 AND Roll >= 1
)
SELECT Class, Race, avg(Roll)::DOUBLE AS AvgRoll, count(*)::BIGINT AS rolls
FROM silver GROUP BY Class, Race ORDER BY AvgRoll DESC"""


LANDING_TO_GOLD_END_TO_END_SQL = _end_to_end_sql()
