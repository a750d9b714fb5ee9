"""Incremental CSV ingest of track exports."""

from datetime import datetime

from pyspark.sql import functions as F

from strata.plans import rankings, tracks
from strata.session import work_dir
from strata.streaming import csv_ingest


def test_header_change_and_rerun(spark):
    # Track exports made up for the test; the second adds a column.
    rows = [("tracks/a.csv", 0, datetime(2026, 3, 1), "Track Name,Duration (ms),Energy %"),
            ("tracks/a.csv", 1, datetime(2026, 3, 1), '"Song, the",1000,50'),
            ("tracks/a.csv", 2, datetime(2026, 3, 1), "Other,,7"),
            ("tracks/b.csv", 0, datetime(2026, 3, 2), "Track Name,Duration (ms),Energy %,Liveness %"),
            ("tracks/b.csv", 1, datetime(2026, 3, 2), "Third,3:45,1,9")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, line string")
    work = work_dir(spark, "tracks-test")
    bronze = tracks.bronze_ingest(spark, lines, work)
    got = {r["Track Name"]: r for r in bronze.collect()}
    assert set(got) == {"Song, the", "Other", "Third"}
    assert got["Other"]["Duration (ms)"] is None and got["Third"]["Liveness %"] == "9"
    assert got["Song, the"]["Liveness %"] is None and got["Song, the"]["source_filename"] == "a.csv"
    assert csv_ingest.run(spark, tracks.bronze_config(work), F.current_timestamp()) == 0
    counts = {r["source_filename"]: (r["rows"], r["liveness_rows"])
              for r in tracks.bronze_counts(csv_ingest.read_bronze(spark, tracks.bronze_config(work))).collect()}
    assert counts == {"a.csv": (2, 0), "b.csv": (1, 1)}


def test_counts_law(spark, small):
    total = sum(r["rows"] for r in tracks.track_bronze_counts_query(spark, small).collect())
    lines = spark.read.parquet(f"{small}/track_csv.parquet").filter("line_no > 0").count()
    assert total == lines


def test_incremental_file_counts(spark):
    # Exports made up for the test: two files of three rows, then one of two rows.
    def export(name, n, day):
        rows = [(name, 0, datetime(2026, 3, day), "Track Name,Energy %")]
        rows += [(name, i, datetime(2026, 3, day), f"t{name[-5]}{i},{i}") for i in range(1, n + 1)]
        return rows

    schema = "file_name string, line_no bigint, landed_at timestamp, line string"
    work = work_dir(spark, "tracks-incremental")
    cfg = tracks.bronze_config(work)
    first = spark.createDataFrame(export("tracks/a.csv", 3, 1) + export("tracks/b.csv", 3, 1), schema)
    assert tracks.bronze_ingest(spark, first, work).count() == 6
    assert csv_ingest.run(spark, cfg, F.current_timestamp()) == 0
    third = spark.createDataFrame(export("tracks/c.csv", 2, 2), schema)
    assert tracks.bronze_ingest(spark, third, work).count() == 8
    rewritten = spark.createDataFrame(export("tracks/a.csv", 3, 3), schema)
    assert tracks.bronze_ingest(spark, rewritten, work).count() == 8


def test_a_late_file_is_read(spark):
    # Exports made up for the test; the second is 26 days older than the first.
    schema = "file_name string, line_no bigint, landed_at timestamp, line string"
    work = work_dir(spark, "tracks-late")
    for name, day, rows in (("tracks/a.csv", 28, 1), ("tracks/old.csv", 2, 2)):
        lines = [(name, 0, datetime(2026, 3, day), "Track Name"), (name, 1, datetime(2026, 3, day), f"song {name}")]
        assert tracks.bronze_ingest(spark, spark.createDataFrame(lines, schema), work).count() == rows


def test_track_catalogue(spark):
    # Exports made up for the test: one landed twice, a newer one with another column, unusable rows.
    header = "Track Name,Artist Name(s),Album Release Date,Duration (ms),Popularity,Energy %,Danceability %,Explicit"
    old = [header, '" A, b ",X,2020-02-30,3:45,7,1,2,TRUE', "A,X,2020-01-02,12,x,1,2,no", ",X,2020-01-02,1,1,1,1,true", "C,  ,,,,,,"]
    new = [header + ",Liveness %", "A,X,2020-01-02,3:60,8,,2,false,55", "a,X,2020-01-02,,,,,,"]
    files = [("1.csv", 1, old), ("2.csv", 1, old), ("3.csv", 2, new)]
    lines = spark.createDataFrame([(name, i, at, line) for name, at, text in files for i, line in enumerate(text)],
                                  "file_name string, line_no long, at int, line string").select(
        "file_name", "line_no", F.timestamp_seconds("at").alias("landed_at"), "line")
    bronze = tracks.bronze_from_lines(lines)
    found = sorted((r.track_name, str(r.release_date), *tuple(r)[3:]) for r in tracks.track_catalogue(bronze).collect())
    assert found == [("A", "2020-01-02", None, 8, None, 2, 55, False), ("A, b", "None", 225000, 7, 1, 2, None, True),
                     ("a", "2020-01-02", None, None, None, None, None, None)]
    assert tracks.split_tracks(bronze)[1].count() == 4


def test_no_exports_give_no_rankings(spark):
    lines = spark.createDataFrame([], "file_name string, line_no long, line string")
    assert rankings.scan_rankings(lines).count() == 0
