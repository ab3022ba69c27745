"""Additional reports over the star: critical hits, current player profiles and daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.common import DEFAULT_LOAD_TIME, load_time, source_table
from starforge.jobs.gold import PLAYER_HISTORY_SCD2_SQL, EXTENDED_USER_SQL, silver_rows
from starforge.jobs.sql import LATEST_LANDING_CTE, ROLL_DT_SQL, with_ctes
from starforge.operators.joins import attach_key
from starforge.plans import gold


def critical_hits_by_die(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per die size: valid rolls, critical hits (roll equal to the die size) and their share, most critical first."""
    silver = silver_rows(spark, tables_dir)
    crit = F.when(F.col("Roll") == F.col("Dice"), 1).otherwise(0)
    out = silver.groupBy("Dice").agg(F.count(F.lit(1)).alias("rolls"), F.sum(crit).cast("bigint").alias("critical_hits"))
    out = out.withColumn("critical_rate", F.col("critical_hits").cast("double") / F.col("rolls"))
    return out.orderBy(F.col("critical_rate").desc(), F.col("Dice").asc_nulls_first())


CRITICAL_HITS_BY_DIE_SQL = with_ctes(LATEST_LANDING_CTE, body="""
SELECT Dice, count(*)::BIGINT AS rolls, sum(CASE WHEN Roll = Dice THEN 1 ELSE 0 END)::BIGINT AS critical_hits,
       (sum(CASE WHEN Roll = Dice THEN 1 ELSE 0 END)::DOUBLE / count(*))::DOUBLE AS critical_rate
FROM valid GROUP BY Dice ORDER BY critical_rate DESC, Dice ASC NULLS FIRST""")


def player_current_profile(spark: SparkSession, tables_dir: str, at: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Each player's current race and class (from the type-2 history) with the player's user key and since when."""
    silver = silver_rows(spark, tables_dir)
    current = gold.player_history(silver).filter(F.col("IsCurrent") == 1)
    users = gold.dim_user(silver, source_table(spark, tables_dir, "user_dim"), load_time(at))
    named = attach_key(current.withColumnRenamed("name", "Name"), users, ["Name"], ["UserID"], "left")
    return named.select("UserID", "Name", F.col("race").alias("Race"), F.col("class").alias("Class"),
                        F.col("FromDate").alias("Since"))


PLAYER_CURRENT_PROFILE_SQL = f"""
WITH hist AS ({PLAYER_HISTORY_SCD2_SQL}),
{LATEST_LANDING_CTE.strip()},
{EXTENDED_USER_SQL.strip()}
SELECT u.UserID::BIGINT AS UserID, h.name AS Name, h.race AS Race, h.class AS Class, h.FromDate AS Since
FROM hist h LEFT JOIN users u ON u.Name IS NOT DISTINCT FROM h.name
WHERE h.IsCurrent = 1"""


def daily_roll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date (through the observed-date dimension): valid rolls, players, games and mean roll."""
    silver = silver_rows(spark, tables_dir)
    dates = gold.dim_observed_dates(silver)
    timed = gold.with_roll_time(silver).withColumn("DateID", gold.date_key("RollDT"))
    facts = attach_key(timed, dates, ["DateID"], ["Date"], "inner", null_safe=False)
    return facts.groupBy("DateID", "Date").agg(
        F.count(F.lit(1)).alias("rolls"), F.countDistinct("Name").alias("players"),
        F.countDistinct("GameID").alias("games"),
        (F.sum("Roll").cast("double") / F.count(F.lit(1))).alias("avg_roll")).orderBy("DateID")


DAILY_ROLL_SUMMARY_SQL = with_ctes(LATEST_LANDING_CTE, f"t AS (SELECT *, {ROLL_DT_SQL} AS RollDT FROM valid)", body="""
SELECT CAST(strftime(RollDT, '%Y%m%d') AS INTEGER) AS DateID, CAST(RollDT AS DATE) AS Date, count(*)::BIGINT AS rolls,
       count(DISTINCT Name)::BIGINT AS players, count(DISTINCT GameID)::BIGINT AS games,
       (sum(Roll)::DOUBLE / count(*))::DOUBLE AS avg_roll
FROM t WHERE RollDT IS NOT NULL GROUP BY 1, 2 ORDER BY 1""")


def dice_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per die size, how far the faces of valid in-range rolls are from uniform (Pearson chi-square).

    With n in-range rolls on a d-sided die and o_f rolls of face f, the statistic
    is sum over all d faces of (o_f - n/d)^2 / (n/d) = d * sum(o_f^2) / n - n, so
    faces never rolled need no rows of their own. Rolls above the die size are
    counted apart. Two aggregation levels, both partial on the map side.
    """
    silver = silver_rows(spark, tables_dir).filter(F.col("Dice").isNotNull() & (F.col("Dice") >= 1))
    faces = silver.groupBy("Dice", "Roll").agg(F.count(F.lit(1)).alias("o"))
    per_die = faces.groupBy("Dice").agg(
        F.sum(F.when(F.col("Roll") <= F.col("Dice"), F.col("o")).otherwise(0)).alias("rolls"),
        F.sum(F.when(F.col("Roll") > F.col("Dice"), F.col("o")).otherwise(0)).alias("over_size"),
        F.count(F.when(F.col("Roll") <= F.col("Dice"), 1)).alias("faces_seen"),
        F.sum(F.when(F.col("Roll") <= F.col("Dice"), F.col("o") * F.col("o")).otherwise(0)).alias("_s2"))
    chi = F.when(F.col("rolls") > 0,
                 F.col("Dice").cast("double") * F.col("_s2") / F.col("rolls") - F.col("rolls"))
    return (per_die.select("Dice", F.col("rolls").cast("bigint"), F.col("over_size").cast("bigint"),
                           F.col("faces_seen").cast("bigint"), chi.alias("chi_square"))
            .orderBy(F.col("chi_square").desc_nulls_last(), "Dice"))


DICE_FAIRNESS_SQL = with_ctes(LATEST_LANDING_CTE, """
faces AS (SELECT Dice, Roll, count(*) AS o FROM valid WHERE Dice IS NOT NULL AND Dice >= 1 GROUP BY Dice, Roll),
per_die AS (
  SELECT Dice, sum(CASE WHEN Roll <= Dice THEN o ELSE 0 END) AS rolls,
         sum(CASE WHEN Roll > Dice THEN o ELSE 0 END) AS over_size,
         count(CASE WHEN Roll <= Dice THEN 1 END) AS faces_seen,
         sum(CASE WHEN Roll <= Dice THEN o * o ELSE 0 END) AS s2
  FROM faces GROUP BY Dice
)""", body="""
SELECT Dice, rolls::BIGINT AS rolls, over_size::BIGINT AS over_size, faces_seen::BIGINT AS faces_seen,
       CASE WHEN rolls > 0 THEN (Dice::DOUBLE * s2 / rolls - rolls)::DOUBLE END AS chi_square
FROM per_die ORDER BY chi_square DESC NULLS LAST, Dice""")
