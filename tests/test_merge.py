"""Type 1 upserts and type 2 history, incremental and whole-history forms."""

import random
from datetime import datetime

import pytest

from strata.functions.clock import run_clock
from strata.operators import merge

DDL = "event_id string, event_time bigint, magnitude double"
TARGET = [("a", 10, 1.0), ("b", 10, 1.0), ("c", 10, 1.0), ("d", 10, 1.0), ("e", 10, 1.0),
          ("f", 10, 1.0), ("h", 10, 1.0)]
SOURCE = [("a", 20, 2.0), ("b", 10, 1.0), ("c", 5, 9.0), ("d", 10, 3.0), ("e", 10, None),
          ("g", 10, 4.0), ("h", None, 5.0)]
TYPE1 = {("a", 20, 2.0), ("b", 10, 1.0), ("c", 10, 1.0), ("d", 10, 3.0), ("e", 10, None),
         ("f", 10, 1.0), ("g", 10, 4.0), ("h", 10, 1.0)}


@pytest.mark.parametrize("source_rows", [None, 7])
def test_scd1_cases(spark, source_rows):
    t = spark.createDataFrame(TARGET, DDL)
    s = spark.createDataFrame(SOURCE, DDL)
    out = merge.scd1_upsert(t, s, "event_id", "event_time", source_rows=source_rows)
    assert {tuple(r) for r in out.collect()} == TYPE1
    again = merge.scd1_upsert(out, s, "event_id", "event_time", source_rows=source_rows)
    assert {tuple(r) for r in again.collect()} == TYPE1


def test_scd1_evolve_adds_source_columns(spark):
    t = spark.createDataFrame([("a", 1, 1.0)], DDL)
    s = spark.createDataFrame([("a", 2, 2.0, 0.5), ("b", 1, 1.0, 0.7)],
                              DDL + ", risk double")
    out = merge.scd1_upsert(t, s, "event_id", "event_time", evolve=True)
    assert out.columns == ["event_id", "event_time", "magnitude", "risk"]
    assert {tuple(r) for r in out.collect()} == {("a", 2, 2.0, 0.5), ("b", 1, 1.0, 0.7)}


@pytest.mark.parametrize("source_rows", [None, 7])
def test_scd2_cases(spark, source_rows):
    t0 = run_clock(datetime(2026, 1, 1))
    t1 = run_clock(datetime(2026, 1, 2))
    hist = merge.scd2_initialize(spark.createDataFrame(TARGET, DDL), t0)
    s = spark.createDataFrame(SOURCE, DDL)
    tracked = ["event_time", "magnitude"]
    out = merge.scd2_apply(hist, s, "event_id", "event_time", tracked, t1, source_rows=source_rows)
    rows = out.collect()
    assert len(rows) == 12
    assert sum(r["is_current"] for r in rows) == 8
    versions = {}
    for r in rows:
        versions[r["event_id"]] = versions.get(r["event_id"], 0) + 1
    assert versions == {"a": 2, "b": 1, "c": 1, "d": 2, "e": 2, "f": 1, "g": 1, "h": 2}
    for r in rows:
        if not r["is_current"]:
            assert r["valid_to"] == datetime(2026, 1, 2)
    again = merge.scd2_apply(out, s, "event_id", "event_time", tracked,
                             run_clock(datetime(2026, 1, 3)), source_rows=source_rows)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_detect_changes_is_null_safe(spark):
    cur = spark.createDataFrame([("a", 1, 1.0), ("b", 1, None), ("c", 1, None)], DDL)
    src = spark.createDataFrame([("a", 1, 1.0), ("b", 1, 2.0), ("c", 1, None), ("z", 1, 1.0)], DDL)
    out = merge.detect_changes(src, cur, "event_id", ["event_time", "magnitude"])
    assert [r["event_id"] for r in out.collect()] == ["b"]


def random_batches(seed, keys=6, batches=6):
    rng = random.Random(seed)
    rows = []
    for b in range(batches):
        for k in range(keys):
            if rng.random() < 0.7:
                et = rng.choice([None, 1, 2, 3, 4, 5])
                mag = rng.choice([None, 1.0, 2.0])
                rows.append((f"k{k}", et, mag, f"b{b}", b, datetime(2026, 2, 1 + b)))
    return rows


def test_merge_conditional(spark):
    t = spark.createDataFrame([("a", 1, 1.0), ("b", 5, 2.0), ("c", 1, 3.0)], DDL)
    s = spark.createDataFrame([("a", 2, 9.0), ("b", 4, 9.0), ("d", 7, 4.0)], DDL)
    out = merge.merge_conditional(
        t, s, "event_id", update_if="s.event_time >= t.event_time",
        update_set={"event_time": "s.event_time", "magnitude": "NULL"},
        insert_values={"event_id": "s.event_id", "event_time": "s.event_time"})
    assert {tuple(r) for r in out.collect()} == {("a", 2, None), ("b", 5, 2.0), ("c", 1, 3.0),
                                                 ("d", 7, None)}
    twice = spark.createDataFrame([("a", 2, 9.0), ("a", 3, 9.0)], DDL)
    with pytest.raises(merge.AmbiguousMerge):
        merge.merge_conditional(t, twice, "event_id", update_set={"magnitude": "s.magnitude"})


@pytest.mark.parametrize("seed", [11, 12])
def test_scd1_is_independent_of_batch_order_with_distinct_sequences(spark, seed):
    rng = random.Random(seed)
    keys = [f"k{i}" for i in range(5)]
    times = rng.sample(range(100), 15)
    batches = [[(k, times.pop(), float(rng.randint(0, 9))) for k in rng.sample(keys, 3)]
               for _ in range(5)]

    def run(order):
        state = spark.createDataFrame([], DDL)
        for i in order:
            src = spark.createDataFrame(batches[i], DDL)
            state = merge.scd1_upsert(state, src, "event_id", "event_time")
            state = spark.createDataFrame(state.collect(), DDL)
        return {tuple(r) for r in state.collect()}

    forward = run(range(5))
    assert forward == run(reversed(range(5))) == run(rng.sample(range(5), 5))


def test_merge_inserts_null_keys_and_unmatched_repeats(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([(None, 2), (None, 3), ("b", 4), ("b", 5), ("a", 6)], "k string, v int")
    merged = merge.merge_conditional(target, source, "k", update_set={"v": "s.v"}, insert_values={"k": "s.k", "v": "s.v"})
    assert sorted(map(tuple, merged.collect()), key=lambda r: r[1]) == [(None, 2), (None, 3), ("b", 4), ("b", 5), ("a", 6)]


def test_only_groups_that_differ_are_compared(spark):
    old = spark.range(1000).selectExpr("id as k", "if(id % 10 = 0, null, cast(id as string)) as v", "cast(id as double) as w")
    new = old.filter("k <> 7").selectExpr("k", "if(k = 20, '', v) as v", "if(k = 41, -1.0, w) as w").unionByName(
        spark.createDataFrame([(5000, "x", 0.0)], "k long, v string, w double"))
    a, b = merge.differing_groups(old, new, "k", ["v", "w"], groups=500)
    assert 3 <= a.count() < 30 and 3 <= b.count() < 30
    changed = {r.k for r in merge.detect_changes(b, a, "k", ["v", "w"]).collect()}
    assert changed == {r.k for r in merge.detect_changes(new, old, "k", ["v", "w"]).collect()} == {20, 41}
    assert {r.k for r in a.join(b, "k", "left_anti").collect()} == {7}
    assert all(side.isEmpty() for side in merge.differing_groups(old, old, "k", ["v", "w"]))
