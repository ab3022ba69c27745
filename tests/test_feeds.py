"""Jobs over several feeds and about players: check SQL, and what they store beside their result."""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from starforge.jobs import feeds
from starforge.operators.analytics import exact_quantiles
from starforge.operators.history import runs
from starforge.plans import layers
from starforge.sources.landing import LANDING_COLUMNS, LANDING_SCHEMA
from starforge.sources.tables import write_table


def roll(game, value, name="A", processed="2025-06-02T10:00:00"):
    """A landed record made up for the test."""
    return ("Wizard", 20, processed, processed, game, "here", name, 0, "Elf", value, f"2025-06-0{1 + game % 3}T09:00:00", game)


def test_change_sink_updates_repeated_rows_and_stores_refused_ones(spark, tmp_path):
    path, refused = f"{tmp_path}/bronze", f"{tmp_path}/refused"
    bronze = spark.createDataFrame([roll(1, 5), roll(1, 6), roll(2, 7), roll(3, 8), roll(4, 9)], LANDING_SCHEMA)
    write_table(layers.with_partition(bronze.withColumn("action", F.lit(None).cast("string"))), path, "overwrite", [layers.PARTITION])
    changes = spark.createDataFrame([roll(1, 10), roll(2, 0), roll(3, None), roll(5, 11), roll(6, -1)], LANDING_SCHEMA)
    tagged = layers.tag_changes(bronze, changes)
    for _ in range(2):  # the second time changes nothing
        layers.apply_changes(spark, path, refused, tagged)
        rows = sorted((r.GameID, r.Roll, r.action) for r in spark.read.parquet(path).collect())
        want = [(1, 10, "update"), (1, 10, "update"), (2, 7, None), (3, 8, None), (4, 9, None), (5, 11, "insert")]
        assert rows == want
        assert sorted(r.GameID for r in spark.read.parquet(refused).collect()) == [2, 3, 6]


def test_rows_of_merged_feeds_come_whole_from_one_feed(spark):
    one = spark.createDataFrame([(1, None, "x"), (None, 2, None)], "k int, a int, b string")
    two = spark.createDataFrame([(1, 5, "y"), (None, 6, "z"), (3, 7, None)], "k int, a int, b string")
    got = sorted(((r.k or 0, r.a, r.b, r.feed) for r in layers.merge_feeds({"one": one, "two": two}, ["k"]).collect()), key=repr)
    assert got == [(0, 2, None, "both"), (1, None, "x", "both"), (3, 7, None, "two")]


def test_account_counts_every_record_once(spark, odd):
    counts = feeds.landing_to_gold_audit(spark, odd).collect()
    assert counts and all(r.landed == r.repeated + r.superseded + r.invalid_roll + r.undated + r.loaded for r in counts)


@pytest.mark.parametrize("bucket", ["minute", "hour", "year"])
def test_runs_match_a_single_pass(spark, bucket):
    rng = random.Random(3)
    start = dt.datetime(2025, 6, 1)
    rows = [(rng.choice("ab"), rng.choice(["x", "y", "y", None]), start + dt.timedelta(seconds=rng.randrange(0, 9000, 20)), rng.randint(1, 9))
            for _ in range(600)]
    got = runs(spark.createDataFrame(rows, "who string, what string, at timestamp, n int"), ["who"], ["what"], "at", "n", bucket)
    want = []
    for who in "ab":
        own = sorted((r for r in rows if r[0] == who), key=lambda r: (r[2], r[1] or ""))
        for what, part in groupby(own, key=lambda r: r[1]):
            part = list(part)
            want.append((who, what, part[0][2], len(part), sum(r[3] for r in part)))
    assert sorted(((r.who, r.what, r["at"], r.rows, r.total) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_account_of_an_empty_landing_table(spark):
    assert layers.landing_account(spark.createDataFrame([], LANDING_SCHEMA).select(*LANDING_COLUMNS)).collect() == []


def test_second_withdrawal_changes_nothing(spark, sf0001, tmp_path):
    for _ in range(2):
        assert_same(feeds.withdraw_landing_files(spark, sf0001, work=str(tmp_path)), sf0001, feeds.WITHDRAW_LANDING_FILES_SQL)


@pytest.mark.parametrize("width", [0.5, 60, 1e9])
def test_quantiles_match_sorted_values(spark, width):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), rng.choice([round(rng.uniform(-99, 99), 1), -7.0, None])) for _ in range(400)] + [("one", 3.5)]
    shares = {"low": 0.0, "half": 0.5, "most": 0.99, "all": 1.0}
    got = {r.k: tuple(r)[1:] for r in exact_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", shares, width).collect()}
    for key in ("a", "b", None, "one"):
        values = sorted(v for k, v in rows if k == key and v is not None)
        assert got[key] == tuple(min(v for v in values if sum(w <= v for w in values) >= share * len(values)) for share in shares.values())
