"""Earthquake pipeline laws on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

from strata.functions.clock import run_clock
from strata.plans import quake, quake_jobs, quake_schema

TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_bronze_keeps_every_line(spark, root):
    landing = quake.load_landing(spark, root)
    bronze = quake.load_bronze(spark, root)
    assert bronze.count() == landing.count()
    counts = quake.batch_counts_query(spark, root).collect()
    assert sum(r["rows"] for r in counts) == landing.count()
    for r in counts:
        assert r["rescued_rows"] <= r["violator_rows"] <= r["rows"]


def test_reconciliation_laws(spark, root):
    row = quake_jobs.reconciliation_query(spark, root).collect()[0]
    landing_rows = quake.load_landing(spark, root).count()
    assert row["bronze_rows"] == landing_rows
    assert row["quarantined_rows"] >= row["rescued_rows"]
    bronze = quake.load_bronze(spark, root)
    approved, rejected = quake.governed_rows(bronze)
    assert approved.count() + rejected.count() == landing_rows
    keys = approved.filter(F.col("event_id").isNotNull()).select("event_id").distinct().count()
    assert row["silver_rows"] == keys


def test_governed_silver_shape(spark, root):
    silver = quake_jobs.governed_silver_query(spark, root)
    assert "location_name" in silver.columns and "place" not in silver.columns
    for banned in ("_rescued_data", "UNAUTHORIZED_SENSOR_DATA", "_row_num", "_rank_in_key"):
        assert banned not in silver.columns
    assert silver.count() == silver.select("event_id").distinct().count()


def test_history_laws(spark, root):
    hist = quake.scd2_rows_query(spark, root)
    rows = hist.collect()
    current = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r["event_id"], []).append(r)
        if r["is_current"]:
            assert r["event_id"] not in current
            current[r["event_id"]] = r
    assert set(current) == set(by_key)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["valid_from"])
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]
    counts = quake.scd2_status_counts_query(spark, root).collect()[0]
    assert counts["total_versions"] == counts["current_versions"] + counts["expired_versions"]
    assert counts["current_versions"] == len(by_key)


def test_incremental_history_equals_whole_history(spark, root):
    whole = quake.scd2_rows_query(spark, root).drop("_ingested_at")
    incremental = quake_jobs.silver_scd2_query(spark, root).drop("_ingested_at")
    assert whole.exceptAll(incremental).count() == 0
    assert incremental.exceptAll(whole).count() == 0


def test_late_reports_law(spark, root):
    for r in quake.late_reports_query(spark, root).collect():
        assert r["candidates"] == r["inserted"] + r["replaced"] + r["late"] + r["undecided"]


def test_key_uniqueness(spark, root):
    rows = {r["table_name"]: r for r in quake.key_uniqueness_query(spark, root).collect()}
    assert rows["silver"]["is_unique"]
    assert rows["bronze"]["total_rows"] == quake.load_landing(spark, root).count()


def test_stream_bronze_equals_batch_bronze(spark, root):
    landing = quake.load_landing(spark, root)
    streamed = quake_jobs.bronze_ingest_query(spark, root)
    batch = quake.bronze_output(quake.load_bronze(spark, root))
    cols = [c for c in batch.columns if c not in ("_ingested_at", "_source_file", "_rescued_data")]
    norm = F.from_json("_rescued_data", "map<string,string>")
    a = streamed.select(*cols, F.to_json(norm).alias("r"))
    b = batch.select(*cols, F.to_json(norm).alias("r"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert streamed.count() == landing.count()
    names = [r["file_name"] for r in landing.select("file_name").distinct().collect()]
    assert all(any(p.endswith(n) for n in names)
               for p in [r["_source_file"] for r in streamed.select("_source_file").distinct().collect()])


def test_rerun_adds_nothing(spark, small):
    landing = quake.load_landing(spark, small)
    ws = quake_jobs.new_workspace(spark, "rerun")
    quake_jobs.land(landing, ws)
    quake_jobs.ingest(spark, ws, run_clock())
    first = quake_jobs.read_stored_bronze(spark, ws).count()
    assert quake_jobs.ingest(spark, ws, run_clock()) == 0
    assert quake_jobs.read_stored_bronze(spark, ws).count() == first == landing.count()


def test_layout_keeps_rows_and_disjoint_ranges(spark, small):
    silver_rows = quake_jobs.governed_silver_query(spark, small).drop("_updated_at", "_ingested_at")
    optimized = quake_jobs.table_optimize_query(spark, small).drop("_updated_at", "_ingested_at")
    assert optimized.exceptAll(silver_rows).count() == 0
    assert silver_rows.exceptAll(optimized).count() == 0
    stats = quake_jobs.file_stats_query(spark, small).orderBy("min_event_id", "min_event_time").collect()
    assert sum(r["rows"] for r in stats) == optimized.count()
    for a, b in zip(stats, stats[1:]):
        assert (a["max_event_id"], a["max_event_time"]) < (b["min_event_id"], b["min_event_time"])


def test_compaction_keeps_rows(spark, small):
    compacted = quake_jobs.compact_query(spark, small, target_bytes=1024)
    batch = quake.bronze_output(quake.load_bronze(spark, small))
    cols = [c for c in batch.columns if c not in ("_ingested_at", "_source_file")]
    assert compacted.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(compacted.select(*cols)).count() == 0


def test_distinct_events_matches_sql(spark, small):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW quake_landing AS SELECT * FROM '{small}/quake_landing.parquet'")
    expected = sorted(con.execute(quake.DISTINCT_EVENTS_SQL).fetchall(), key=str)
    got = sorted(map(tuple, quake.distinct_events_query(spark, small).collect()), key=str)
    assert got == expected


def test_medallion_restart_resumes(spark, small):
    landing = quake.load_landing(spark, small)
    batches = quake_schema.landing_batches(landing)
    ws = quake_jobs.new_workspace(spark, "medallion-restart")
    quake_jobs.medallion_run(spark, ws, landing, batches[:1])
    resumed = quake_jobs.medallion_run(spark, ws, landing, batches)
    fresh_ws = quake_jobs.new_workspace(spark, "medallion-full")
    full = quake_jobs.medallion_run(spark, fresh_ws, landing, batches)
    cols = ["event_id", "event_time", "magnitude", "depth_km", "location_name"]
    assert resumed.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(resumed.select(*cols)).count() == 0
    assert quake_jobs.ingest(spark, ws, run_clock()) == 0


def test_a_stop_between_quarantine_and_silver_adds_nothing_twice(spark, small, monkeypatch):
    landing = quake.load_landing(spark, small)
    batches = quake_schema.landing_batches(landing)[:2]
    whole = quake_jobs.new_workspace(spark, "medallion-unbroken")
    quake_jobs.medallion_run(spark, whole, landing, batches)
    broken = quake_jobs.new_workspace(spark, "medallion-broken")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(quake_jobs, "governed_upsert", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            quake_jobs.medallion_run(spark, broken, landing, batches)
    quake_jobs.medallion_run(spark, broken, landing, batches)
    for name in ("quarantine", "silver"):
        counts = [ws.table(spark, name).read().count() for ws in (whole, broken)]
        assert counts[0] == counts[1] > 0


def _desc_key(values):
    """Sort key for 'greater first, NULL last' over a tuple of values."""
    return tuple((v is None, _neg(v)) for v in values)


def _neg(v):
    if v is None:
        return 0
    if isinstance(v, (int, float)):
        return -v
    if isinstance(v, str):
        return tuple(-ord(c) for c in v) + (1,)
    return -v.timestamp()


def test_latest_per_event_brute_force(spark, root):
    bronze = quake.load_bronze(spark, root).filter(F.col("event_id").isNotNull()).collect()
    order = ["event_time", "landed_at", "file_name", "magnitude", "depth_km",
             "AFTERSHOCK_RISK_SCORE", "title", "place", "longitude", "latitude", "tsunami_flag",
             "UNAUTHORIZED_SENSOR_DATA", "_rescued_data"]
    best = {}
    for r in bronze:
        k = _desc_key([r[c] for c in order])
        if r["event_id"] not in best or k < best[r["event_id"]][0]:
            best[r["event_id"]] = (k, r)
    got = {r["event_id"]: r for r in quake.latest_per_event_query(spark, root).collect()}
    assert set(got) == set(best)
    for key, (_, r) in best.items():
        for c in ("event_time", "magnitude", "title", "_rescued_data"):
            assert got[key][c] == r[c] or (got[key][c] != got[key][c] and r[c] != r[c]), (key, c)


def test_infer_schema_matches_sql(spark, root):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW quake_landing AS SELECT * FROM '{root}/quake_landing.parquet'")
    got = [tuple(r) for r in quake_jobs.infer_schema_query(spark, root).orderBy("ordinal").collect()]
    assert got == con.execute(quake_jobs.INFER_SCHEMA_SQL + " ORDER BY ordinal").fetchall()


def test_enforce_schema_matches_sql(spark, root):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW quake_landing AS SELECT * FROM '{root}/quake_landing.parquet'")
    got = sorted(map(tuple, quake_jobs.enforce_schema_query(spark, root).collect()), key=str)
    assert got == sorted(con.execute(quake_jobs.ENFORCE_SCHEMA_SQL).fetchall(), key=str)
