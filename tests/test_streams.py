"""Stream positions kept as ranges, and joins that spread hot keys."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.operators.joins import lookup
from starforge.streaming.positions import first_seen, is_covered, with_offsets


def test_ranges_hold_exactly_the_offsets_seen():
    rng = random.Random(1)
    seen, firsts, lasts = set(), np.array([], int), np.array([], int)
    for _ in range(60):
        batch = np.array(rng.sample(range(200), rng.randint(0, 12)), int)
        known = is_covered(firsts, lasts, batch)
        assert known.tolist() == [o in seen for o in batch.tolist()]
        firsts, lasts = with_offsets(firsts, lasts, batch[~known])
        seen |= set(batch.tolist())
        assert [o for a, b in zip(firsts, lasts) for o in range(a, b + 1)] == sorted(seen)
        assert (firsts[1:] > lasts[:-1] + 1).all()  # neighbours are one range


def test_repeated_messages_pass_once(spark, tmp_path):
    inbox, out = f"{tmp_path}/in", f"{tmp_path}/out"
    rng = random.Random(2)
    # Two offsets lie in the next block of offsets. All messages are made up for the test.
    rows = [("t", p, o, f"{p}:{o}") for p in (0, 1) for o in [*range(40), (1 << 17) - 1, 1 << 17]]
    schema = "topic string, partition int, offset long, value string"
    for _ in range(3):
        spark.createDataFrame(rng.choices(rows, k=60), schema).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        (first_seen(stream).writeStream.option("checkpointLocation", f"{tmp_path}/progress").format("parquet")
         .trigger(availableNow=True).start(out).awaitTermination())
    got = [r.value for r in spark.read.parquet(out).collect()]
    assert sorted(got) == sorted({r.value for r in spark.read.parquet(inbox).collect()})


@pytest.mark.parametrize("null_safe", [True, False])
def test_hot_key_is_looked_up_in_several_tasks(spark, null_safe):
    names = ["hot"] * 500 + [None] * 200 + [f"n{i % 90}" for i in range(300)]
    facts = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    users = spark.createDataFrame([("hot", 1), ("hot", 5), (None, 2), ("n3", 3), ("idle", 4)], "name string, key int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = lookup(facts, users, ["name"], "key", null_safe=null_safe, spread=True)
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = {"hot": 1, None: 2 if null_safe else None, "n3": 3}
    assert sorted((r.id, r.key) for r in rows) == [(i, want.get(n)) for i, n in enumerate(names)]
    assert found.columns == ["id", "name", "key"]
    assert len({r.task for r in rows if r.name == "hot"}) > 1
