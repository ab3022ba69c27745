"""Stored end-to-end runs: bronze, silver, dimensions and facts written stage by stage.

Every stage reads the previous stage's stored table, appends a run-log row, and
is idempotent (merges keyed on event identity or natural keys), so rerunning a
failed chain, or the whole chain, duplicates nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.common import load_time, source_table
from starforge.operators.calendar import dim_calendar
from starforge.operators.joins import attach_key
from starforge.operators.merge import upsert
from starforge.plans import gold, layers
from starforge.plans.rolls import IDENTITY, valid_events
from starforge.session import new_work_dir
from starforge.sources.tables import append_missing, log_stage, merge_partitions, read_table, replace_table, table_exists
from starforge.sources.tables import write_table

FACT_PARTITION = "DateID"


def merge_fact(spark: SparkSession, path: str, fact: DataFrame) -> DataFrame:
    """Insert-only merge of fact rows on event identity into a date-partitioned fact table (appends only)."""
    append_missing(spark, path, fact, IDENTITY, FACT_PARTITION)
    return read_table(spark, path).select(*fact.columns)


def build_star(spark: SparkSession, tables_dir: str, at: str, work: str | None = None) -> DataFrame:
    """Every gold dimension from one silver read, then every fact from the stored dimensions.

    Every keyed dimension, the bridge and the history extend their stored state, so keys in
    stored facts stay right. The lookup fact is merged insert-only on event identity into a
    date-partitioned table; the other facts are refreshed. So after a correction the lookup
    fact keeps the old roll, while the others take the new one. Each stage appends a run-log row.
    """
    work = work or new_work_dir(spark, "gold-star")
    log = f"{work}/run_log"
    t = load_time(at)
    silver = gold.materialize(valid_events(source_table(spark, tables_dir, "roll_landing")))
    dims = f"{work}/dims"

    def store(df: DataFrame, name: str) -> DataFrame:
        return replace_table(spark, df, f"{dims}/{name}")

    def previous(name: str) -> DataFrame | None:
        path = f"{dims}/{name}"
        return read_table(spark, path) if table_exists(spark, path) else None

    characters = store(gold.dim_character(silver, previous("character") or source_table(
        spark, tables_dir, "character_dim"), t), "character")
    users = store(gold.dim_user(silver, previous("user") or source_table(spark, tables_dir, "user_dim"), t), "user")
    classes = store(gold.dim_class(silver, previous("class")), "class")
    dice = store(gold.dim_dice(silver, existing=previous("dice")), "dice")
    games = store(gold.dim_game(silver, previous("game")), "game")
    dates = store(gold.dim_observed_dates(silver), "date")
    store(gold.dim_time(silver, previous("time")), "time")
    attributes = store(gold.dim_attributes(silver, previous("attributes")), "attributes")
    store(gold.dim_person(silver, attributes, previous("person")), "person")
    players = store(gold.dim_player(silver, previous("player")), "player")
    profiles = store(gold.dim_player_profile(silver, attributes, previous("player_profile")), "player_profile")
    history = previous("player_history")
    everyone = silver if history is None else silver.select("Name").union(history.select("name"))
    store(gold.player_history(silver) if history is None else gold.refresh_player_history(history, silver, everyone),
          "player_history")
    bridge = gold.bridge(silver, users, games)
    append_missing(spark, f"{dims}/bridge", bridge, bridge.columns)
    span = dates.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi")).first()
    if span["lo"] is not None:
        store(dim_calendar(spark, span["lo"], span["hi"]), "calendar")
    log_stage(spark, log, "dimensions", at)

    facts = f"{work}/facts"
    out = merge_fact(spark, f"{facts}/by_lookup", gold.fact_by_lookup(silver, characters, users, classes, dice))
    replace_table(spark, gold.fact_by_join(silver, dates, users, dice, characters, games), f"{facts}/by_join")
    replace_table(spark, gold.fact_any_match(silver, source_table(spark, tables_dir, "character_dim"),
                                             source_table(spark, tables_dir, "user_dim"), dice, games),
                  f"{facts}/any_match")
    rolls = gold.materialize(gold.with_attribute_keys(silver, attributes, gold.wide_ids(), profiles))
    replace_table(spark, gold.fact_wide(rolls, players), f"{facts}/wide")
    replace_table(spark, gold.fact_compact(rolls), f"{facts}/compact")
    log_stage(spark, log, "facts", at)
    return out


def run_end_to_end(spark: SparkSession, tables_dir: str, user: str, at: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "end-to-end")
    log = f"{work}/run_log"
    t = load_time(at)
    bronze_path, silver_path = f"{work}/bronze", f"{work}/silver"
    if not table_exists(spark, bronze_path):
        write_table(layers.bronze_rows(source_table(spark, tables_dir, "bronze_rolls")), bronze_path, "overwrite",
                    [layers.PARTITION])
    layers.load_bronze(spark, bronze_path, source_table(spark, tables_dir, "roll_landing"), user, t)
    log_stage(spark, log, "bronze", at)
    layers.load_silver(spark, silver_path, read_table(spark, bronze_path).drop(layers.PARTITION))
    log_stage(spark, log, "silver", at)
    silver = layers.read_layer(spark, silver_path, layers.SILVER_COLUMNS)
    dim_path = f"{work}/character"
    existing = read_table(spark, dim_path) if table_exists(spark, dim_path) else source_table(
        spark, tables_dir, "character_dim")
    characters = replace_table(spark, gold.dim_character(silver, existing, t), dim_path)
    log_stage(spark, log, "character", at)
    fact = attach_key(silver, characters, ["Class", "Race"], ["CharacterID"], "left").select(
        *IDENTITY, "CharacterID", "Roll", layers.partition_value("RollDateTime").alias(layers.PARTITION))
    fact_path = f"{work}/fact"
    merge_partitions(spark, fact_path, fact, layers.PARTITION,
                     lambda stored, rows: upsert(stored, rows, IDENTITY, ["CharacterID", "Roll"]))
    log_stage(spark, log, "fact", at)
    stored_fact = read_table(spark, fact_path)
    return gold.average_roll_report(stored_fact, read_table(spark, dim_path))
