"""Jobs whose result is not fixed by check SQL, checked by brute force, round trips and laws."""

from __future__ import annotations

import json
import zlib

from pyspark.sql import functions as F

from helpers import assert_same, duck
from starforge.jobs import gold
from starforge.jobs.common import source_table
from starforge.plans import gold as gold_plan
from starforge.plans.rolls import valid_rolls


def test_sparse_keys_cover_exactly_the_new_members(spark, sf0001):
    out = gold.assign_sparse_keys_job(spark, sf0001).collect()
    con = duck(sf0001)
    want = con.sql(
        "WITH " + gold.LATEST_LANDING_CTE.strip() + """
        SELECT DISTINCT Class, Race FROM valid v WHERE NOT EXISTS (
          SELECT 1 FROM character_dim c WHERE c.Class IS NOT DISTINCT FROM v.Class
          AND c.Race IS NOT DISTINCT FROM v.Race)""").fetchall()
    top = con.sql("SELECT max(CharacterID) FROM character_dim").fetchall()[0][0]
    assert sorted(((r.Class, r.Race) for r in out), key=repr) == sorted(want, key=repr)
    keys = [r.CharacterID for r in out]
    assert len(set(keys)) == len(keys) and all(k > top for k in keys)


def test_gold_star_fact_and_rerun(spark, sf0001, tmp_path):
    work = str(tmp_path / "gold")
    fact = gold.load_gold_star(spark, sf0001, work=work)
    assert_same(fact, sf0001, gold.FACT_ROLLS_BY_LOOKUP_SQL)
    stored = {"any_match": gold.FACT_ROLLS_ANY_MATCH_SQL, "wide": gold.FACT_ROLLS_WIDE_SQL,
              "compact": gold.FACT_ROLLS_COMPACT_SQL}
    for name, sql in stored.items():
        assert_same(spark.read.parquet(f"{work}/facts/{name}"), sf0001, sql)
    # the star's join fact uses the star's extended character dimension, so only its rows are compared
    by_join = spark.read.parquet(f"{work}/facts/by_join")
    expected = duck(sf0001).sql(f"SELECT count(*) FROM ({gold.FACT_ROLLS_BY_JOIN_SQL})").fetchall()[0][0]
    assert by_join.count() == expected
    assert_same(spark.read.parquet(f"{work}/dims/player_history"), sf0001, gold.PLAYER_HISTORY_SCD2_SQL)
    rows = fact.count()
    # a rerun rewrites the touched partitions in place; the earlier DataFrame's file list is stale now
    again = gold.load_gold_star(spark, sf0001, work=work)
    assert again.count() == rows


def test_late_rows_reopen_history_and_keep_keys(spark, sf0001):
    silver = valid_rolls(source_table(spark, sf0001, "roll_landing"))
    cut = "2025-06-15"
    early = silver.filter(F.col("RollDateTime") < cut)
    late = silver.filter(~(F.col("RollDateTime") < cut) | F.col("RollDateTime").isNull())
    first = gold_plan.player_history(early)
    refreshed = gold_plan.refresh_player_history(first, silver, late)
    scratch = gold_plan.player_history(silver)

    def strip(df):
        return sorted(((r.name, r.race, r["class"], r.FromDate, r.ToDate, r.IsCurrent) for r in df.collect()),
                      key=repr)

    assert strip(refreshed) == strip(scratch)
    old = {(r.name, r.FromDate): r.player_ID for r in first.collect()}
    new = {(r.name, r.FromDate): r.player_ID for r in refreshed.collect()}
    assert all(new[k] == v for k, v in old.items() if k in new)
    assert len(set(new.values())) == len(new)


def test_dice_fairness_equals_textbook_chi_square(spark, sf0001):
    from collections import Counter

    from starforge.jobs import reports

    rows = valid_rolls(source_table(spark, sf0001, "roll_landing")).select("Dice", "Roll").collect()
    got = {r.Dice: r for r in reports.dice_fairness(spark, sf0001).collect()}
    for dice in {r.Dice for r in rows if r.Dice is not None and r.Dice >= 1}:
        rolls = [r.Roll for r in rows if r.Dice == dice and r.Roll <= dice]
        counts = Counter(rolls)
        n = len(rolls)
        chi = sum((counts.get(f, 0) - n / dice) ** 2 / (n / dice) for f in range(1, dice + 1)) if n else None
        assert got[dice].rolls == n
        assert (got[dice].chi_square is None and chi is None) or abs(got[dice].chi_square - chi) < 1e-6
