"""Reports and jobs on a few rows, with the expected rows written by hand.  All rows are made up."""

import json
from datetime import datetime, timezone

import pytest

from strata.plans import quake, quake_jobs, rankings

BASE = {"event_id": "a", "event_time": 1000, "magnitude": 1.0, "depth_km": 5.5, "place": "p", "title": "t", "tsunami_flag": 0,
        "latitude": 1.5, "longitude": 2.5}
BATCHES = {
    (1, 10): [{}, {"event_id": "b", "magnitude": 2.0}, '{"event_id": "cut'],
    (2, 18): [{"event_time": 2000, "magnitude": 1.5, "AFTERSHOCK_RISK_SCORE": 3.5}, {"event_id": "b", "magnitude": 2.0},
              {"event_id": "c", "magnitude": "x"}, {"event_id": "d", "magnitude": None, "Magnitude": 3.0},
              {"event_id": "e", "UNAUTHORIZED_SENSOR_DATA": "z"}],
    (3, 21): [{"event_time": 3000, "magnitude": 1.7}],
}


def day(d):
    return datetime(2026, 3, d, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def save(name, rows, ddl):
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    save("quake_landing", [(f"landing/batch_{b}/part.json", i, f"batch_{b}", day(d), x if isinstance(x, str) else json.dumps({**BASE, **x}))
                           for (b, d), lines in BATCHES.items() for i, x in enumerate(lines)],
         "file_name string, line_no long, batch string, landed_at timestamp, line string")
    header = ("Institution_Name,RANK_2025,RANK_2024,Location,SIZE,Academic_Reputation_Score,Employer_Reputation_Score,Overall_Score")
    lines = [header, '"A, B",=12,601-650,Poland,L,10,1.5,', "C,1,,Poland,L,20.25,2,3", "C,1001+,2,Spain,,,2,3", "D,1,1,Poland,L,99,2,3"]
    save("ranking_csv", [("r.csv", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    entries = [{"name": "A, B", "domains": ["ab"]}, {"name": "C", "domains": []}, {"name": "C"}, {"name": None}]
    save("directory_feed", [(1, "Poland", 1, day(1), 200, json.dumps(entries)), (2, "Poland", 2, day(1), 500, "[]")],
         "response_id long, country string, page int, fetched_at timestamp, status int, body string")
    articles = ['{"id": 1, "headline": "h"}', '{"id": 2, "Headline": "H", "lang": null}', "", '{"id"', '{"id": 3, "headline": "i", "lang": "en"}']
    save("news_landing", [(f"landing/news/run_1/news_article_{i}.json", day(i + 1), text) for i, text in enumerate(articles)],
         "file_name string, landed_at timestamp, content string")
    save("tick_envelope", [(None, b'{"symbol": "A"}', "t", 0, i, day(1), 0) for i in range(3)],
         "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_bronze_reports(spark, root):
    assert rows(quake.rescued_keys_query(spark, root), "rescued_key", "rows") == [("Magnitude", 1), ("_corrupt_record", 1), ("magnitude", 1)]
    parsed = {r.event_id: r for r in quake.parse_rescue_query(spark, root).filter("event_time >= 2000 or event_id = 'e'").collect()}
    assert "AFTERSHOCK_RISK_SCORE" not in parsed["a"] and json.loads(parsed["e"]["_rescued_data"]) == {"UNAUTHORIZED_SENSOR_DATA": "z"}
    columns = [("depth_km", "DOUBLE"), ("event_id", "STRING"), ("event_time", "BIGINT"), ("latitude", "DOUBLE"), ("longitude", "DOUBLE"),
               ("magnitude", "DOUBLE"), ("place", "STRING"), ("title", "STRING"), ("tsunami_flag", "BIGINT")]
    added = [("AFTERSHOCK_RISK_SCORE", "DOUBLE"), ("UNAUTHORIZED_SENSOR_DATA", "STRING")]
    assert [tuple(r) for r in quake_jobs.schema_evolution_query(spark, root).orderBy("ordinal").collect()] == [
        (i + 1, *c, "batch_1" if c in columns else "batch_2") for i, c in enumerate(columns + added)]


def test_stored_schema_is_reused(spark, root, tmp_path):
    first = rows(quake_jobs.infer_schema_query(spark, root, str(tmp_path / "schema")), "*")
    later = str(tmp_path / "later")
    spark.createDataFrame([("f", 0, "b", day(1), '{"other": 1}')], "file_name string, line_no long, batch string, landed_at timestamp, line string") \
        .write.parquet(f"{later}/quake_landing.parquet")
    assert rows(quake_jobs.infer_schema_query(spark, later, str(tmp_path / "schema")), "*") == first and len(first) == 9


def test_silver_and_quarantine(spark, root):
    assert rows(quake_jobs.silver_scd1_query(spark, root), "event_id", "event_time", "magnitude") == [
        ("a", 3000, 1.7), ("b", 1000, 2.0), ("e", 1000, 1.0)]
    held = quake_jobs.quarantine_query(spark, root)
    assert rows(held, "event_id") == [("c",), ("d",), ("e",), (None,)] or rows(held, "event_id") == [(None,), ("c",), ("d",), ("e",)]
    assert held.select("_quarantine_reason", "_quarantined_at").distinct().count() == 1
    assert rows(quake_jobs.magnitude_check_query(spark, root), "constraint_name", "rows_checked", "violations") == [("check_magnitude_range", 2, 0)]
    assert rows(quake_jobs.time_range_lookup_query(spark, root, 1000, 3000), "event_id") == [("b",)]


def test_history_reports(spark, root):
    assert rows(quake.event_version_counts_query(spark, root), "*") == [("a", 3, 3000, 1.7, 5.5), ("b", 1, 1000, 2.0, 5.5)]
    assert rows(quake.history_as_of_query(spark, root), "event_id", "magnitude", "is_current") == [("a", 1.5, False), ("b", 2.0, True)]
    assert rows(quake.detect_changes_query(spark, root), "event_id", "magnitude", "prev_magnitude", "prev_event_time") == [("a", 1.7, 1.0, 1000)]


def test_ranking_reports(spark, root):
    ranked = rankings.ranking_csv_scan_query(spark, root)
    assert rows(ranked.filter("RANK_2025 = '=12'"), "*") == [("A, B", "=12", "601-650", "Poland", "L", 10.0, 1.5, None)]
    assert rows(rankings.ranking_summary_by_country_query(spark, root), "*") == [("Poland", "L", 16.83, 3), ("Spain", None, None, 2)]
