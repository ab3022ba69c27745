"""Generic operators checked against brute-force Python versions on small, odd inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starforge.operators import (
    assign_dense_keys,
    assign_sparse_keys,
    classify_actions,
    delete_rows,
    dim_calendar,
    drop_marked,
    insert_missing,
    keep_valid,
    latest_per_key,
    load_dimension,
    mark_invalid,
    merge_by_content,
    previous_in_order,
    scd2,
    top_k,
    upsert,
    upsert_with_assignments,
    source_col,
    DimensionSpec,
)


def _py_key(v):
    return (v is not None, v if v is not None else "")


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, 2, None]), rnd.choice([None, "x", "y", "z"]),
             rnd.randint(0, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k1 string, k2 bigint, o string, r bigint").repartition(5)
    got = {(r.k1, r.k2): (r.o, r.r) for r in latest_per_key(df, ["k1", "k2"], ["o"]).collect()}
    want = {}
    for k1, k2, o, r in rows:
        cur = want.get((k1, k2))
        cand = (o, r)
        if cur is None or (_py_key(cand[0]), cand[1]) > (_py_key(cur[0]), cur[1]):
            want[(k1, k2)] = cand
    assert got == want


def test_dense_keys_equal_a_global_row_number(spark):
    values = [None, "", "a", "B", "b", "é", "z", "Zorvath Emberquill", " lead", "a b"] + [f"n{i:03d}" for i in range(200)]
    random.Random(3).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(7)
    got = {r["name"]: r["k"] for r in assign_dense_keys(df, ["name"], "k", base=10, num_partitions=6).collect()}
    expected_order = [None] + sorted((v for v in values if v is not None), key=lambda s: s.encode("utf-8"))
    assert got == {v: 11 + i for i, v in enumerate(expected_order)}


def test_sparse_keys_are_unique_and_above_base(spark):
    df = spark.range(0, 500).repartition(9).withColumnRenamed("id", "m")
    keys = [r["k"] for r in assign_sparse_keys(df, "k", base=1000).collect()]
    assert len(keys) == len(set(keys)) == 500 and min(keys) > 1000


def test_keep_valid_and_sentinel_agree(spark):
    df = spark.createDataFrame([(0, 20), (-1, 20), (None, 20), (25, 20), (3, None)], "Roll bigint, Dice bigint")
    kept = sorted(r["Roll"] for r in keep_valid(df, F.col("Roll") >= 1).collect())
    marked = sorted(r["Roll"] for r in drop_marked(mark_invalid(df, "Roll", F.col("Roll") <= 0, -999), "Roll", -999)
                    .collect())
    assert kept == marked == [3, 25]


def _target_source(spark):
    schema = "k string, v bigint, stamp string"
    target = spark.createDataFrame([("same", 1, "old"), ("changed", 1, "old"), ("only_t", 1, "old"),
                                    (None, 1, "old"), ("dup", 1, "old"), ("dup", 2, "old")], schema)
    source = spark.createDataFrame([("same", 1, "new"), ("changed", 2, "new"), ("fresh", 5, "new"),
                                    (None, 1, "new"), ("dup", 2, "new")], schema)
    return target, source


def test_upsert_judges_each_target_row_alone(spark):
    target, source = _target_source(spark)
    got = sorted((r.k or "", r.v, r.stamp) for r in upsert(target, source, ["k"], ["k", "v"]).collect())
    assert got == sorted([("same", 1, "old"), ("changed", 2, "new"), ("only_t", 1, "old"), ("", 1, "old"),
                          ("dup", 2, "new"), ("dup", 2, "old"), ("fresh", 5, "new")])
    again = upsert(upsert(target, source, ["k"], ["k", "v"]), source, ["k"], ["k", "v"])
    assert sorted((r.k or "", r.v, r.stamp) for r in again.collect()) == got


def test_upsert_with_assignments(spark):
    target, source = _target_source(spark)
    not_dup = ~F.col("k").eqNullSafe("dup")
    out = upsert_with_assignments(target.filter(not_dup), source.filter(not_dup), ["k"],
                                  {"v": source_col("v"), "stamp": F.lit("upd")},
                                  {"k": source_col("k"), "v": source_col("v")})
    got = sorted((r.k or "", r.v, r.stamp) for r in out.collect())
    assert got == sorted([("same", 1, "upd"), ("changed", 2, "upd"), ("only_t", 1, "old"), ("", 1, "upd"),
                          ("fresh", 5, None)])


def test_insert_missing_is_idempotent(spark):
    target, source = _target_source(spark)
    once = insert_missing(target, source, ["k"])
    twice = insert_missing(once, source, ["k"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.count() == target.count() + 1


def test_classify_actions(spark):
    target, source = _target_source(spark)
    got = {r.k: r.action for r in classify_actions(target, source, ["k"], ["k", "v"]).collect()}
    assert got == {"same": "unchanged", "changed": "update", "only_t": "target_only", None: "unchanged",
                   "dup": "update", "fresh": "insert"}


def test_merge_by_content_keeps_versions_and_refreshes_stamps(spark):
    target = spark.createDataFrame([("a", 1, "u0"), ("b", 1, "u0")], "k string, v bigint, who string")
    source = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v bigint")
    got = sorted(tuple(r) for r in merge_by_content(target, source, ["k", "v"], {"who": F.lit("u1")}).collect())
    assert got == [("a", 1, "u1"), ("a", 2, "u1"), ("b", 1, "u0")]


def test_delete_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([("x",), (None,), ("y",)], "Name string")
    assert sorted(r.Name or "" for r in delete_rows(df, F.col("Name").isin("x")).collect()) == ["", "y"]


def test_load_dimension_keeps_old_keys_and_numbers_new_ones(spark):
    existing = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, name string")
    src = spark.createDataFrame([("b",), ("d",), (None,), ("a",)], "name string")
    spec = DimensionSpec(("name",), "id")
    out = load_dimension(src, spec, existing)
    got = {r["name"]: r["id"] for r in out.collect()}
    assert got == {"a": 1, "b": 2, "c": 3, None: 4, "d": 5}
    again = load_dimension(src, spec, out)
    assert again.count() == 5
    empty = load_dimension(src, spec, existing.where(F.lit(False)))
    assert sorted(r["id"] for r in empty.collect()) == [1, 2, 3, 4]


def test_history_late_change_and_return_to_old_value(spark):
    t = [dt.datetime(2024, 1, 1, h) for h in range(6)]
    rows = [("p", "A", t[1]), ("p", "A", t[3]), ("p", "B", t[2]),  # late B between two A rolls
            ("q", "X", t[0]), ("q", "X", t[5]), (None, "N", t[4])]
    df = spark.createDataFrame(rows, "name string, cls string, ts timestamp")
    hist = scd2(df, ["name"], ["cls"], "ts", "vid").orderBy("vid").collect()
    got = [(r.name, r.cls, r.FromDate, r.ToDate, r.IsCurrent) for r in hist]
    assert got == [(None, "N", t[4], None, 1), ("p", "A", t[1], t[2], 0), ("p", "B", t[2], t[3], 0),
                   ("p", "A", t[3], None, 1), ("q", "X", t[0], None, 1)]
    assert [r.vid for r in hist] == [1, 2, 3, 4, 5]


def test_previous_in_order_crosses_empty_ranges(spark):
    rnd = random.Random(11)
    stamps = sorted({dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 10**6)) for _ in range(400)})
    stamps = [s for s in stamps if not (dt.datetime(2024, 1, 4) <= s < dt.datetime(2024, 1, 7))]
    df = spark.createDataFrame([(s, i) for i, s in enumerate(stamps)], "ts timestamp, id bigint").repartition(5)
    default = dt.datetime(2030, 1, 1)
    out = previous_in_order(df, ["ts", "id"], "ts", "prev", default=F.lit(default), num_partitions=16)
    got = {r["id"]: r["prev"] for r in out.collect()}
    assert got == {i: (stamps[i - 1] if i else default) for i in range(len(stamps))}


def test_calendar_edges(spark):
    cal = {r.CalendarDate: r for r in dim_calendar(spark, "2020-12-30", "2024-03-01").collect()}
    leap = cal[dt.date(2024, 2, 29)]
    assert leap.IsLastDayOfMonth == "Y" and leap.DateInt == 20240229 and leap.CalendarMonth == "February"
    assert cal[dt.date(2021, 1, 1)].WeekOfYearIso == 53
    oct1 = cal[dt.date(2023, 10, 1)]
    assert (oct1.FiscalYearOctToSep, oct1.FiscalMonthOctToSep, oct1.FiscalYearJulToJun, oct1.FiscalMonthJulToJun) \
        == (2024, 1, 2024, 4)
    assert (oct1.CalendarDay, oct1.DayOfWeek, oct1.DayOfWeekStartMonday, oct1.IsWeekDay) == ("Sunday", 1, 7, "N")
    assert len(cal) == (dt.date(2024, 3, 1) - dt.date(2020, 12, 30)).days + 1


def test_top_k_ranks_a_total_order(spark):
    df = spark.range(0, 1000).repartition(8).withColumn("v", (F.col("id") * 7919) % 1000)
    best = top_k(df, [F.col("v").desc(), F.col("id").desc()], 5).collect()
    assert [r["rank"] for r in best] == [1, 2, 3, 4, 5]
    assert [r["v"] for r in best] == [999, 998, 997, 996, 995]


def test_keys_with_start_and_step(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "v string")
    got = {r.v: r.k for r in assign_dense_keys(df, ["v"], "k", base=100, start=5, step=10).collect()}
    assert got == {"a": 105, "b": 115, "c": 125}


def test_column_helpers_and_row_windows(spark):
    from starforge.operators import derive, last_rows, map_columns, preview, with_audit

    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "a bigint, b string")
    mapped = map_columns(df, {"a": "id", "b": "label"})
    assert mapped.columns == ["id", "label"]
    assert map_columns(df, {"a": "id", "b": "id"}).columns == ["id"]
    assert derive(df, {"c": "a * 2", "a": F.col("a") + 1}).orderBy("a").first()["c"] == 2
    stamped = with_audit(df, "me", F.lit("2025-07-01 00:00:00").cast("timestamp"), date_col="d").first()
    assert stamped["_LoadUser"] == "me" and str(stamped["d"]) == "2025-07-01"
    assert [r.a for r in last_rows(df, 2, ["a"]).collect()] == [3, 2]
    assert [r.a for r in preview(df, 2, [F.col("a").asc()]).collect()] == [1, 2]


def test_tag_and_apply_permitted_actions_only(spark):
    from starforge.operators import apply_actions, tag_actions

    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v bigint")
    batch = spark.createDataFrame([("a", 2, True), ("c", 3, False), (None, 9, True), ("b", 7, None)],
                                  "k string, v bigint, known boolean")
    tagged = tag_actions(batch, ~F.col("known"), F.col("known"))
    assert {r.k: r.action for r in tagged.collect()} == {"a": "update", "c": "insert", None: "update", "b": None}
    both = sorted((r.k or "", r.v) for r in apply_actions(target, tagged.drop("known"), ["k"]).collect())
    assert both == [("", 9), ("a", 2), ("b", 1), ("c", 3)]
    only_insert = sorted((r.k or "", r.v) for r in apply_actions(target, tagged.drop("known"), ["k"],
                                                                  allow=("insert",)).collect())
    assert only_insert == [("", 1), ("a", 1), ("b", 1), ("c", 3)]


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", None]), rnd.randint(0, 50)) for _ in range(400)]
    df = spark.createDataFrame(rows, "a string, b bigint").distinct()
    runs = []
    for parts in (1, 3, 11):
        keyed = assign_dense_keys(df.repartition(parts + 2), ["a", "b"], "k", num_partitions=parts)
        runs.append({(r.a, r.b): r.k for r in keyed.collect()})
    assert runs[0] == runs[1] == runs[2]
    assert sorted(runs[0].values()) == list(range(1, len(runs[0]) + 1))


def test_resolve_keys_policies_for_missing_members(spark):
    import pytest

    from starforge.operators import resolve_keys

    # an invented one-word player has no family name, so the person dimension misses them
    facts = spark.createDataFrame([("Ada", "Lee", 4), ("Bo", None, 2), ("Cy", "Zed", 1)], "first string, fam string, roll bigint")
    firsts = spark.createDataFrame([("Ada", 1), ("Bo", 2), ("Cy", 3)], "first string, first_id bigint")
    people = spark.createDataFrame([(1, "Lee", 10), (2, None, 20)], "first_id bigint, fam string, person_id bigint")
    dims = [(firsts, ["first"], ["first_id"]), (people, ["first_id", "fam"], ["person_id"])]
    kept = sorted((r.first, r.person_id) for r in resolve_keys(facts, dims).collect())
    assert kept == [("Ada", 10), ("Bo", 20), ("Cy", None)]
    assert sorted(r.first for r in resolve_keys(facts, dims, "drop").collect()) == ["Ada", "Bo"]
    with pytest.raises(ValueError):
        resolve_keys(facts, dims, "error")
