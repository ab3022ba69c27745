"""Stored tables: partition-scoped merges, refreshes, deletes, external tables and layers."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.operators.merge import delete_rows, insert_missing
from starforge.sources.tables import (
    init_layer,
    list_tables,
    merge_partitions,
    read_table,
    register_external,
    replace_table,
    table_exists,
    truncate_table,
    write_table,
)


def test_merge_rewrites_only_touched_partitions_and_drops_emptied_ones(spark):
    path = tempfile.mkdtemp(prefix="tbl-") + "/t"
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "id bigint, d int")
    write_table(df, path, "overwrite", ["d"])
    before = {p: sorted(os.listdir(f"{path}/{p}")) for p in os.listdir(path) if p.startswith("d=")}
    new = spark.createDataFrame([(100, 1)], "id bigint, d int")
    merge_partitions(spark, path, new, "d", lambda t, s: insert_missing(t, s, ["id"]))
    after = {p: sorted(os.listdir(f"{path}/{p}")) for p in os.listdir(path) if p.startswith("d=")}
    assert after["d=0"] == before["d=0"] and after["d=2"] == before["d=2"] and after["d=1"] != before["d=1"]
    assert read_table(spark, path).count() == 31
    doomed = spark.createDataFrame([(2,)], "d int")
    merge_partitions(spark, path, doomed, "d", lambda t, s: delete_rows(t, F.col("d") == 2), may_empty=True)
    assert "d=2" not in os.listdir(path)
    assert sorted(r.d for r in read_table(spark, path).select("d").distinct().collect()) == [0, 1]


def test_replace_and_truncate_keep_schema(spark):
    path = tempfile.mkdtemp(prefix="tbl-") + "/t"
    write_table(spark.createDataFrame([(1, "a")], "id bigint, v string"), path)
    replaced = replace_table(spark, read_table(spark, path).withColumn("id", F.col("id") + 1), path)
    assert [r.id for r in replaced.collect()] == [2]
    emptied = truncate_table(spark, path)
    assert emptied.count() == 0 and emptied.columns == ["id", "v"]


def test_external_table_and_layers(spark):
    folder = tempfile.mkdtemp(prefix="ext-")
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write(json.dumps({"Roll": 3}) + "\n")
    init_layer(spark, "bronze_layer_test", location=tempfile.mkdtemp(prefix="layer-"), reset=True)
    register_external(spark, "raw_rolls_test", folder, "json", schema=None)
    assert "raw_rolls_test" in list_tables(spark, "bronze_layer_test")
    assert spark.sql("SELECT Roll FROM raw_rolls_test").first()["Roll"] == 3
    spark.catalog.setCurrentDatabase("default")


def test_initial_flag_replaces_and_merge_flag_needs_a_table(spark):
    path = tempfile.mkdtemp(prefix="tbl-") + "/t"
    df = spark.createDataFrame([(i, i % 3) for i in range(9)], "id bigint, d int")
    write_table(df, path, "overwrite", ["d"])
    first = spark.createDataFrame([(100, 1)], "id bigint, d int")
    merge_partitions(spark, path, first, "d", lambda t, s: insert_missing(t, s, ["id"]), initial=True)
    assert [r.id for r in read_table(spark, path).collect()] == [100]
    with pytest.raises(FileNotFoundError):
        merge_partitions(spark, path + "_none", first, "d", lambda t, s: t, initial=False)


def test_failed_refresh_keeps_the_old_table(spark, tmp_path):
    path = f"{tmp_path}/t"
    replace_table(spark, spark.range(5), path)
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        replace_table(spark, broken, path)
    assert read_table(spark, path).count() == 5
    assert replace_table(spark, spark.range(3), path).count() == 3


def test_refresh_removes_only_states_of_its_own_process(spark, tmp_path):
    path = f"{tmp_path}/t"
    spark.range(4).write.parquet(path)
    replace_table(spark, spark.range(1), path)
    replace_table(spark, spark.range(2), path)
    older = [name for name in os.listdir(tmp_path) if "__before_" in name]
    assert len(older) == 1 and spark.read.parquet(f"{tmp_path}/{older[0]}").count() == 4
    assert read_table(spark, path).count() == 2


def test_only_written_tables_exist(spark, tmp_path):
    (tmp_path / "t" / "_temporary").mkdir(parents=True)
    assert not table_exists(spark, f"{tmp_path}/t") and not table_exists(spark, f"{tmp_path}/none")
    write_table(spark.range(2).withColumn("_d", F.lit(1)), f"{tmp_path}/t", "append", ["_d"])
    assert table_exists(spark, f"{tmp_path}/t")


def test_partition_value_day_and_hour(spark):
    from starforge.sources.tables import partition_value

    df = spark.createDataFrame([("2025-06-03T23:59:57.1",), ("2025-06-31T01:00:00",), ("junk",), (None,),
                                ("2025-06-03",)], "t string")
    got = [tuple(r) for r in df.select(partition_value("t").cast("string"), partition_value("t", "hour")).collect()]
    assert got == [("2025-06-03", "2025-06-03T23"), (None, None), (None, None), (None, None),
                   ("2025-06-03", "2025-06-03Txx")]
