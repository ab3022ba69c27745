"""Second loads: stored keys stay, corrections arrive, repeats change nothing."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from starforge.jobs import reloads, star
from starforge.jobs.common import DEFAULT_LOAD_TIME, DEFAULT_USER, source_table
from starforge.operators.merge import insert_missing, upsert
from starforge.sources.tables import read_or_empty


def test_second_star_load_matches_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(reloads.reload_gold_star(spark, folder), folder, reloads.RELOAD_GOLD_STAR_SQL)


def test_late_history_matches_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(reloads.late_history_refresh(spark, folder), folder, reloads.LATE_HISTORY_REFRESH_SQL)


def test_full_star_keeps_facts_on_their_members(spark, sf0001):
    landed = source_table(spark, sf0001, "roll_landing")
    tables, work = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="star-")
    for name in ("character_dim", "user_dim"):
        source_table(spark, sf0001, name).write.parquet(f"{tables}/{name}.parquet")
    first = landed.agg(F.min("Class")).first()[0]
    landed.where(F.col("Class") != first).write.parquet(f"{tables}/roll_landing.parquet")
    star.build_star(spark, tables, DEFAULT_LOAD_TIME, work)
    fact = star.build_star(spark, sf0001, DEFAULT_LOAD_TIME, work)
    named = fact.join(spark.read.parquet(f"{work}/dims/class"), "ClassID").join(
        spark.read.parquet(f"{work}/dims/character").select("CharacterID", "Class"), "CharacterID")
    assert named.count() > 0
    assert named.where(~F.col("Class").eqNullSafe(F.col("ClassName"))).count() == 0


def test_corrections_reach_the_report(spark, sf0001):
    landed = source_table(spark, sf0001, "roll_landing")
    tables, work = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="chain-")
    for name in ("character_dim", "bronze_rolls"):
        source_table(spark, sf0001, name).write.parquet(f"{tables}/{name}.parquet")
    landed.where("EventProcessedUtcTime < '2025-06-20'").write.parquet(f"{tables}/roll_landing.parquet")
    star.run_end_to_end(spark, tables, DEFAULT_USER, DEFAULT_LOAD_TIME, work)
    report = star.run_end_to_end(spark, sf0001, DEFAULT_USER, DEFAULT_LOAD_TIME, work)
    silver = spark.read.parquet(f"{work}/silver").groupBy("Class", "Race").agg(F.avg("Roll").alias("mean"))
    rows = {(r.Class, r.Race): r.AvgRoll for r in report.collect()}
    assert rows == pytest.approx({(r.Class, r.Race): r["mean"] for r in silver.collect()})


@pytest.mark.parametrize("kind, a, b", [
    ("date", dt.date(1970, 1, 1), dt.date(2025, 1, 2)), ("timestamp", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)),
    ("binary", b"", b"x"), ("decimal(9,2)", None, None), ("bigint", 0, 5), ("string", "", "x")])
def test_merge_keys_of_every_type(spark, kind, a, b):
    target = spark.createDataFrame([(a, 1), (None, 2)], f"k {kind}, v int")
    source = spark.createDataFrame([(None, 3), (b, 4)] if b is not None else [(None, 3)], f"k {kind}, v int")
    merged = sorted(r.v for r in upsert(target, source, ["k"], ["v"]).collect())
    assert merged == ([1, 3, 4] if b is not None else [3, 3])
    assert insert_missing(target, source, ["k"]).count() == (3 if b is not None else 2)


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    schema = spark.range(0).schema
    assert read_or_empty(spark, f"{tmp_path}/none", schema).count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "x.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_or_empty(spark, f"{tmp_path}/bad", schema).count()
