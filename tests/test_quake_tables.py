"""Tables of the earthquake jobs: schemas from landing batches, compaction, layout, touched parts."""

import pytest
from pyspark.sql import functions as F

from strata.functions.clock import run_clock
from strata.plans import quake, quake_jobs, quake_schema
from strata.sources.store import FolderTable

EVENT = "event_id string, event_time long, magnitude double"


def test_readers_follow_compaction(spark, small):
    landing = quake.load_landing(spark, small)
    first, *later = quake_schema.landing_batches(landing)
    ws = quake_jobs.new_workspace(spark, "test_compact")
    quake_jobs.land(landing.filter(F.col("batch") == first.name), ws)
    quake_jobs.ingest(spark, ws, run_clock())
    before = quake_jobs.read_stored_bronze(spark, ws)
    rows, files = before.count(), len(before.inputFiles())
    assert quake_jobs.compact_bronze(spark, ws, 1 << 30) == (files > 1)
    assert len(quake_jobs.bronze_pieces(spark, ws)[0].inputFiles()) == 1
    assert quake_jobs.read_stored_bronze(spark, ws).count() == rows
    quake_jobs.land(landing.filter(F.col("batch") != first.name), ws)
    quake_jobs.ingest(spark, ws, run_clock())
    assert quake_jobs.read_stored_bronze(spark, ws).count() == landing.count()
    assert quake_jobs.compact_bronze(spark, ws, 1 << 30) and not quake_jobs.compact_bronze(spark, ws, 1 << 30)
    assert quake_jobs.read_stored_bronze(spark, ws).count() == landing.count()


def test_layout_is_written_once_and_read_by_all(spark, small):
    now, ws = run_clock(), quake_jobs.new_workspace(spark, "test_layout")
    quake_jobs.governed_run(spark, ws, quake_jobs.staged_bronze(spark, ws, small, now), now)
    silver = ws.table(spark, "silver")
    rows = silver.read().count()
    laid_out = quake_jobs.optimize_table(silver)
    place = silver.location()
    assert silver.read().inputFiles() == laid_out.inputFiles() and laid_out.count() == rows
    quake_jobs.optimize_table(silver)
    assert silver.location() == place


def upsert(spark, ws, rows):
    source = spark.createDataFrame(rows, EVENT).withColumns(
        {"place": F.lit("p"), "_source_file": F.lit("f"), "_ingested_at": F.current_timestamp()})
    return {tuple(r) for r in quake_jobs.governed_upsert(spark, ws, source, run_clock()).select(
        "event_id", "event_time", "magnitude").collect()}


def test_an_upsert_rewrites_only_the_parts_it_touches(spark):
    ws = quake_jobs.new_workspace(spark, "test_parts")
    stored = {(f"e{i}", 5, 1.0) for i in range(200)}
    assert upsert(spark, ws, sorted(stored)) == stored
    before = ws.table(spark, "silver").parts()
    state = upsert(spark, ws, [("e1", 6, 2.0), ("e2", 4, 2.0), ("new", 1, 3.0)])
    assert state == stored - {("e1", 5, 1.0)} | {("e1", 6, 2.0), ("new", 1, 3.0)}
    after = ws.table(spark, "silver").parts()
    assert len(before) == quake_jobs.SILVER_PARTS and 1 <= sum(before[p] != after[p] for p in before) <= 3
    with pytest.raises(ValueError, match="check_magnitude_range"):
        upsert(spark, ws, [("e3", 9, 11.0)])
    assert ws.table(spark, "silver").parts() == after


def test_an_upsert_renames_and_drops_stored_columns(spark):
    ws = quake_jobs.new_workspace(spark, "test_rename")
    old = spark.createDataFrame([("a", 5, 1.0, "here", 7), ("b", 5, 1.0, "there", 7)], EVENT + ", place string, _row_num int")
    ws.table(spark, "silver").replace(old)
    assert upsert(spark, ws, [("a", 6, 2.0)]) == {("a", 6, 2.0), ("b", 5, 1.0)}
    silver = ws.table(spark, "silver").read()
    assert "_row_num" not in silver.columns and "place" not in silver.columns
    assert {r.location_name for r in silver.collect()} == {"p", "there"}


def test_a_table_is_created_once(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "t"))
    schema = spark.createDataFrame([], "k int").schema
    table.create_if_missing(schema)
    assert table.read().schema == schema and table.read().isEmpty()
    table.replace(spark.range(3).selectExpr("cast(id as int) as k"))
    table.create_if_missing(schema)
    assert table.read().count() == 3


def test_of_changes_with_one_key_the_newest_counts(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "t"))
    state = {k: 0 for k in range(5)}
    rows = spark.createDataFrame(list(state.items()), "k int, v int")
    table.replace_parts(rows.withColumn(table.PART, F.lit("first")), whole=True, key="k", growing=("log",))
    for n in range(1, 18):
        new = {n % 5: n, 100 + n: n}
        source = spark.createDataFrame(list(new.items()), "k int, v int")
        kept = table.read_for_changes(source.select("k")).join(source, "k", "left_anti")
        table.add_changes(kept.unionByName(source).withColumn(table.PART, F.lit(table.CHANGES)))
        state |= new
    assert sorted(map(tuple, table.read().collect())) == sorted(state.items())
    # Two merged writes of eight, and the last one.
    assert len(table.parts()[table.CHANGES]) == 3
    assert FolderTable(spark, table.root).read().count() == len(state)


def test_a_batch_of_history_writes_only_its_own_events(spark):
    days = [[(f"e{i}", 1, 1.0) for i in range(100)], [("e1", 2, 2.0), ("new", 1, 1.0)], [("e1", 3, 2.0)]]
    bronze = spark.createDataFrame([(*row, f"b{n}", n) for n, rows in enumerate(days) for row in rows],
                                   EVENT + ", batch string, _day int").selectExpr(
        "* except (_day)", "1D AS depth_km", "CAST(NULL AS string) AS _rescued_data", "batch AS _source_file",
        "batch AS file_name", "timestamp_seconds(_day) AS landed_at", "timestamp_seconds(9) AS _ingested_at")
    ws = quake_jobs.new_workspace(spark, "test_history")
    history = quake_jobs.scd2_incremental(spark, ws, bronze, quake_schema.landing_batches(bronze))
    assert [(r.event_time, r.is_current) for r in history.filter("event_id = 'e1'").orderBy("event_time").collect()] == [
        (1, False), (2, False), (3, True)]
    assert history.count() == 103
    # 100 opened at first, then e1 closed and opened twice, and one new event.
    assert spark.read.parquet(f"{ws.root}/history/data/*/*").count() == 105


def test_an_upsert_of_most_parts_writes_only_its_own_events(spark):
    ws = quake_jobs.new_workspace(spark, "test_changes")
    state = {f"e{i}": (5, 1.0) for i in range(400)}
    upsert(spark, ws, [(k, *v) for k, v in state.items()])
    for n in range(3):
        new = {f"e{i}": (6 + n, 2.0) for i in range(n, 60)} | {f"new{n}": (1, 3.0)}
        late = {f"e{i}": (4, 9.0) for i in range(100, 110)}
        state |= new
        assert upsert(spark, ws, [(k, *v) for k, v in (new | late).items()]) == {(k, *v) for k, v in state.items()}
    assert upsert(spark, ws, [("e1", 99, 4.0)]) == {(k, *v) for k, v in (state | {"e1": (99, 4.0)}).items()}
    assert spark.read.parquet(f"{ws.root}/silver/data/*/*").count() == 400 + 71 + 70 + 69 + 1
