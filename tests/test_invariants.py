"""Laws of the loads: reruns change nothing, batches equal one load, restarts equal one run."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from helpers import rows_of_spark
from starforge.jobs.common import load_time, source_table
from starforge.plans import gold, layers
from starforge.plans.rolls import IDENTITY, valid_rolls
from starforge.sources.tables import read_table, write_table


def _rows(df):
    return sorted(rows_of_spark(df), key=repr)


def test_loading_bronze_twice_changes_nothing(spark, sf0001):
    path = tempfile.mkdtemp(prefix="bronze-") + "/t"
    write_table(layers.bronze_rows(source_table(spark, sf0001, "bronze_rolls")), path, "overwrite", [layers.PARTITION])
    landed = source_table(spark, sf0001, "roll_landing")
    layers.load_bronze(spark, path, landed, "loader", load_time())
    once = _rows(read_table(spark, path))
    layers.load_bronze(spark, path, landed, "other", load_time("2030-01-01 00:00:00"))
    assert _rows(read_table(spark, path)) == once


def test_silver_load_is_idempotent_and_keeps_rows_later_zeroed(spark, sf0001):
    path = tempfile.mkdtemp(prefix="silver-") + "/t"
    bronze = source_table(spark, sf0001, "bronze_rolls")
    layers.load_silver(spark, path, bronze)
    first = _rows(read_table(spark, path))
    layers.load_silver(spark, path, bronze)
    assert _rows(read_table(spark, path)) == first
    # a later correction of one event to roll 0 leaves its silver row in place
    some = read_table(spark, path).limit(1).collect()[0]
    zeroed = bronze.join(spark.createDataFrame([tuple(some[c] for c in IDENTITY)], bronze.select(*IDENTITY).schema),
                         IDENTITY).withColumn("Roll", F.lit(0)).withColumn("EventProcessedUtcTime", F.lit("9999"))
    layers.load_silver(spark, path, zeroed.select(*bronze.columns))
    assert _rows(read_table(spark, path)) == first


def test_existing_dimension_keys_never_change(spark, sf0001):
    existing = source_table(spark, sf0001, "character_dim")
    silver = valid_rolls(source_table(spark, sf0001, "roll_landing"))
    loaded = gold.dim_character(silver, existing, load_time())
    old = {r.CharacterID: (r.Class, r.Race) for r in existing.collect()}
    new = {r.CharacterID: (r.Class, r.Race) for r in loaded.collect()}
    assert all(new[k] == v for k, v in old.items())
    assert len(new) == loaded.count()
    again = gold.dim_character(silver, loaded, load_time())
    assert again.count() == loaded.count()


def test_fact_reconciles_with_silver(spark, sf0001):
    from starforge.jobs.gold import reconcile_fact_with_silver

    r = reconcile_fact_with_silver(spark, sf0001).first()
    assert r.fact_rows == r.silver_rows
    assert (r.missing_character, r.missing_user, r.duplicate_identities) == (0, 0, 0)


def test_history_ranges_do_not_overlap_and_one_current_row(spark, sf0001):
    from starforge.jobs.gold import player_history_scd2

    hist = player_history_scd2(spark, sf0001)
    current = hist.groupBy("name").agg(F.sum("IsCurrent").alias("c"))
    assert current.filter("c != 1").count() == 0
    prev_end = hist.alias("a").join(hist.alias("b"), (F.col("a.name").eqNullSafe(F.col("b.name")))
                                    & (F.col("a.ToDate") == F.col("b.FromDate")))
    assert prev_end.count() == hist.filter(F.col("ToDate").isNotNull()).count()


def test_attribute_dimensions_rerun_adds_nothing(spark, sf0001):
    silver = valid_rolls(source_table(spark, sf0001, "roll_landing"))
    early = silver.filter(F.col("RollDateTime") < "2025-06-15")
    first = gold.materialize(gold.dim_attributes(early))
    full = gold.materialize(gold.dim_attributes(silver, first))
    again = gold.dim_attributes(silver, full)
    assert again.count() == full.count()
    nulls = full.filter(F.col("value").isNull()).groupBy("attribute").count().filter("count > 1")
    assert nulls.count() == 0
    old = {(r.attribute, r.value): r.attr_id for r in first.collect()}
    new = {(r.attribute, r.value): r.attr_id for r in full.collect()}
    assert all(new[k] == v for k, v in old.items())
    per_attribute = full.groupBy("attribute").agg(F.count("*").alias("n"), F.max("attr_id").alias("m"))
    assert per_attribute.filter("n != m").count() == 0
    scratch = {(r.attribute, r.value) for r in gold.dim_attributes(silver).collect()}
    assert set(new) == scratch
