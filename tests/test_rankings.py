"""Rankings CSV, directory flattening, join and summary."""

import json
from datetime import datetime

from strata.plans import rankings

HEADER = ("Institution_Name,RANK_2025,RANK_2024,Location,SIZE,Academic_Reputation_Score,"
          "Employer_Reputation_Score,Overall_Score")


def test_example_summary(spark):
    # Institutions and directory entries made up for the test.
    lines = [HEADER, "Alpha,1,2,Poland,L,30.0,1,1", "Beta,=12,601-650,Poland,L,15.5,1,1",
             "Gamma,,,Poland,M,,1,1", "Epsilon,5,5,Poland,M,9.0,1,1", "Zeta,3,3,Spain,L,80.0,1,1",
             '"Quoted, ""Name""",1001+,,Poland ,S,1.0,,']
    csv_rows = spark.createDataFrame([("r.csv", i, x) for i, x in enumerate(lines)],
                                     "file_name string, line_no bigint, line string")
    body = json.dumps([
        {"name": "Alpha", "domains": ["a.edu", "b.edu"], "web_pages": ["http://a"]},
        {"name": "Beta", "domains": [], "web_pages": []},
        {"name": "Gamma"},
        {"name": "epsilon", "domains": ["e.edu"], "web_pages": ["http://e"]},
        {"name": "Zeta", "domains": ["z.edu"], "web_pages": ["http://z"]},
    ])
    feed = spark.createDataFrame([(1, "Poland", 1, datetime(2026, 3, 1), 200, body),
                                  (2, "Poland", 2, datetime(2026, 3, 1), 500, "oops")],
                                 "response_id bigint, country string, page int, fetched_at timestamp, "
                                 "status int, body string")
    scanned = rankings.scan_rankings(csv_rows)
    assert dict(scanned.dtypes)["Academic_Reputation_Score"] == "double"
    assert dict(scanned.dtypes)["RANK_2025"] == "string"
    quoted = scanned.filter("Location = 'Poland '").collect()[0]
    assert quoted["Institution_Name"] == 'Quoted, "Name"' and quoted["RANK_2024"] is None
    directory = rankings.flatten_directory(feed)
    flat = {r["Institution_Name_API"]: r for r in directory.collect()}
    assert flat["Alpha"]["domain"] == "a.edu" and flat["Beta"]["domain"] is None
    assert flat["Gamma"]["web_page"] is None
    summary = rankings.size_summary(rankings.country_join(scanned, directory, "Poland"), ["SIZE"])
    assert {tuple(r) for r in summary.collect()} == {("L", 22.75, 2), ("M", None, 1)}


def test_summary_job_on_tables(spark, small):
    out = rankings.ranking_summary_job_query(spark, small).collect()
    pairs = rankings.ranking_directory_join_query(spark, small).collect()
    assert sum(r["university_count"] for r in out) == len(pairs)


def test_csv_values_are_not_trimmed(spark):
    from strata.functions import csvline

    df = spark.createDataFrame([(" a ,,\"x, y\",\"\"", "c1,c2,c3,c4")], "line string, header string")
    row = csvline.parse_records(df, "line", "header", ["c1,c2,c3,c4"]).collect()[0]
    assert row["c1"] == " a " and row["c2"] is None and row["c3"] == "x, y"


def test_directory_flatten_matches_sql(spark, odd):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW directory_feed AS SELECT * FROM '{odd}/directory_feed.parquet'")
    got = sorted(map(tuple, rankings.flatten_directory(
        spark.read.parquet(f"{odd}/directory_feed.parquet")).collect()), key=str)
    assert got == sorted(con.execute(rankings.DIRECTORY_FLATTEN_SQL).fetchall(), key=str)
