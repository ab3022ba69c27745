"""Steps that move only what they need between tasks: fewer columns, fewer dates, each pair once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.jobs.common import DEFAULT_LOAD_TIME, load_time
from starforge.jobs.star import build_star
from starforge.operators.history import version_starts
from starforge.plans import gold, layers
from starforge.plans.rolls import content_hash
from starforge.sources.landing import LANDING_SCHEMA
from starforge.sources.tables import read_table, write_table


@pytest.fixture
def landed(spark):
    """Made-up landed records: 40 events on four dates, each with a second version from another folder."""
    own = {"RollDateTime": "concat('2025-06-1', id % 4, 'T10:00:00')", "GameID": "id % 40", "SystemID": "1L", "Roll": "1 + id",
           "Name": "concat('player ', id % 3)", "EventProcessedUtcTime": "concat('2025-06-2', id div 40)"}
    columns = [F.expr(own.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in LANDING_SCHEMA]
    return spark.range(80).select(*columns, F.expr("if(id = 41, 'landing/bad/', 'landing/good/')").alias("source_file"),
                                  F.lit("2025-07-01").cast("timestamp").alias("file_modification_time"))


def test_row_hashes_are_computed_after_the_merge(spark, landed, tmp_path, monkeypatch):
    merged, merge = [], layers.merge_bronze
    monkeypatch.setattr(layers, "merge_bronze", lambda t, s: merged.append([*t.columns, *s.columns]) or merge(t, s))
    for rows in (landed.where("Roll <= 40"), landed):
        layers.load_bronze(spark, f"{tmp_path}/bronze", rows, "loader", load_time())
    assert len(merged) == 2 and not any("_RowHash" in columns for columns in merged)
    stored = read_table(spark, f"{tmp_path}/bronze")
    assert stored.count() == 40 and stored.where(F.col("_RowHash").eqNullSafe(content_hash()) & (F.col("Roll") > 40)).count() == 40


def test_withdrawal_compares_versions_of_touched_dates_only(spark, landed, tmp_path, monkeypatch):
    latest, compared = layers.latest_versions, []
    path = f"{tmp_path}/bronze"
    write_table(layers.with_partition(latest(landed.select(*LANDING_SCHEMA.names)).withColumn("restored", F.lit(False))), path,
                partition_by=[layers.PARTITION])
    remaining = []
    join = layers.join_on
    monkeypatch.setattr(layers, "join_on", lambda left, *rest: remaining.append(left) or join(left, *rest))
    monkeypatch.setattr(layers, "latest_versions", lambda rows: compared.append(rows) or latest(rows))
    layers.withdraw_records(spark, path, landed, F.col("source_file") == "landing/bad/")
    assert len(compared) == 1 and {r.RollDateTime[:10] for r in remaining[0].collect()} == {"2025-06-11"}
    assert [(r.GameID, r.Roll) for r in read_table(spark, path).where("restored").collect()] == [(1, 2)]


def test_companions_count_each_pair_once(spark):
    seats = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("a", 2), ("c", 2), ("d", 3)], "Name string, GameID bigint")
    found = gold.companions(seats)
    assert "(player#" in (plan := found._jdf.queryExecution().optimizedPlan().toString()) and " < other#" in plan
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", 2, 2, "c", 2), ("b", 1, 2, "a", 1), ("c", 2, 2, "a", 2), ("d", 1, 0, None, 0)]


def test_a_batch_merge_writes_its_own_rows_only(spark, landed, tmp_path):
    bronze, changes = f"{tmp_path}/bronze", f"{tmp_path}/changes"
    rows = layers.bronze_source(landed, "before", load_time()).where("Roll <= 40")
    existing = rows.unionByName(rows.where("GameID = 0"))  # event 0 is stored twice
    batches = {"2025-06-20": landed.where("Roll BETWEEN 39 AND 42"), "2025-06-21": landed.where("Roll IN (1, 43)")}
    for name, batch in batches.items():
        layers.merge_batch(spark, changes, name, batch, "loader", load_time())
    assert read_table(spark, changes).groupBy(layers.BATCH).count().orderBy(layers.BATCH).toPandas()["count"].tolist() == [4, 2]
    for _ in range(2):  # again changes nothing
        layers.apply_batches(spark, bronze, changes, existing)
        stored = read_table(spark, bronze)
        assert stored.columns.count("_RowHash") == 1 and layers.BATCH not in stored.columns
        # The later batch counts, though its version of event 0 is the older one.
        assert sorted((r.GameID, r.Roll) for r in stored.where("GameID < 3").collect()) == [(0, 1), (0, 1), (1, 42), (2, 43)]
        assert stored.count() == 41 and stored.where("_LoadUser = 'loader'").count() == 2


def test_versions_are_found_in_two_shuffles(spark):
    seen = spark.createDataFrame([("a", "x", 1), ("a", "x", 2), ("a", "y", 70)], "name string, class string, s long")
    starts = version_starts(seen.withColumn("at", F.timestamp_seconds("s")), ["name"], ["class"], "at")
    assert starts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(r["class"] for r in starts.collect()) == ["x", "y"]


def test_two_facts_share_one_lookup_of_attributes(spark, sf0001, tmp_path, monkeypatch):
    looked_up, ids = [], gold.attribute_ids
    monkeypatch.setattr(gold, "attribute_ids", lambda rows, dims, wanted: looked_up.append([*wanted]) or ids(rows, dims, wanted))
    build_star(spark, sf0001, DEFAULT_LOAD_TIME, str(tmp_path))
    assert sum("dice_id" in wanted for wanted in looked_up) == 1
    wide, compact = (read_table(spark, f"{tmp_path}/facts/{name}") for name in ("wide", "compact"))
    assert wide.count() == compact.count() == compact.where("dnd_player_ID IS NOT NULL AND dice_id IS NOT NULL").count() > 0
