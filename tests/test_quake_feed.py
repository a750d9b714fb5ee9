"""Flattening seismic feed responses into event records."""

import json
from datetime import datetime

from strata.plans import quake_feed

DDL = "response_id bigint, fetched_at timestamp, min_magnitude double, status int, body string"


def feature(i, mag=2.5, place="P", tsunami=0, coords=(1.0, 2.0, 3.0)):
    props = {"mag": mag, "place": place, "time": 1000 + i, "title": f"M {i}"}
    if tsunami is not None:
        props["tsunami"] = tsunami
    return {"type": "Feature", "id": f"ev{i}", "properties": props,
            "geometry": {"type": "Point", "coordinates": list(coords)}}


def test_flatten_cases(spark):
    # Feed responses made up for the test.
    many = {"type": "FeatureCollection", "features": [feature(i) for i in range(101)]}
    odd = {"features": [feature(1, mag=None, place=None, tsunami=None, coords=(5.0, 6.0))]}
    rows = [(1, datetime(2026, 3, 1), 2.5, 200, json.dumps(many)),
            (2, datetime(2026, 3, 1), 2.5, 200, json.dumps(odd)),
            (3, datetime(2026, 3, 1), 2.5, 200, json.dumps({"type": "FeatureCollection"})),
            (4, datetime(2026, 3, 1), 2.5, 503, "<html>busy</html>"),
            (5, datetime(2026, 3, 1), 2.5, 200, json.dumps({"features": []}))]
    out = quake_feed.flatten_features(spark.createDataFrame(rows, DDL)).collect()
    first = [r for r in out if r["response_id"] == 1]
    assert len(first) == 100 and sorted(r["position"] for r in first) == list(range(1, 101))
    (r,) = [r for r in out if r["response_id"] == 2]
    assert (r["magnitude"], r["place"], r["tsunami_flag"]) == (0.0, None, 0)
    assert (r["longitude"], r["latitude"], r["depth_km"]) == (5.0, 6.0, None)
    assert r["event_id"] == "ev1" and r["event_time"] == 1001
    assert {x["response_id"] for x in out} == {1, 2}


def test_status_counts_match_sql(spark, odd):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW quake_feed AS SELECT * FROM '{odd}/quake_feed.parquet'")
    got = sorted(map(tuple, quake_feed.feed_status_counts_query(spark, odd).collect()), key=str)
    assert got == sorted(con.execute(quake_feed.FEED_STATUS_COUNTS_SQL).fetchall(), key=str)


def test_flatten_matches_sql(spark, odd):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW quake_feed AS SELECT * FROM '{odd}/quake_feed.parquet'")
    got = sorted(map(tuple, quake_feed.flatten_features(
        spark.read.parquet(f"{odd}/quake_feed.parquet")).collect()), key=str)
    assert got == sorted(con.execute(quake_feed.LANDING_FLATTEN_SQL).fetchall(), key=str)
