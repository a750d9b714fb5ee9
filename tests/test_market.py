"""Quote normalisation, tick publishing, tick decoding and tick reports."""

import json
from datetime import datetime, timezone

import duckdb
from pyspark.sql import functions as F

from strata.plans import market

ENVELOPE = ("key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int")
T0 = datetime(2026, 3, 1, 12, 0, 0, tzinfo=timezone.utc)


def envelope(spark, values):
    rows = [(None, None if v is None else v.encode(), "t", 0, i, T0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_decode_dirty_messages(spark):
    # Messages made up for the test: good, quoted price, offsets, junk time, broken JSON.
    values = [
        '{"symbol":"ABC","current_price":1.5,"event_timestamp":"2026-01-01T10:00:00.123456+02:00"}',
        '{"symbol":" abc","current_price":"2.5","event_timestamp":"2026-01-01T10:00:00Z"}',
        '{"symbol":7,"high_price":3,"event_timestamp":"2026-01-01T10:00:00"}',
        '{"symbol":"X","event_timestamp":"junk"}',
        '{"symbol":"X","event_timestamp":""}',
        '{oops',
        None,
    ]
    out = market.decode_ticks(envelope(spark, values)).orderBy("offset").collect()
    assert out[0]["symbol"] == "ABC" and out[0]["current_price"] == 1.5
    assert out[0]["event_timestamp"] == datetime(2026, 1, 1, 8, 0, 0, 123456)
    assert out[1]["symbol"] == " abc" and out[1]["current_price"] is None
    assert out[1]["event_timestamp"] == datetime(2026, 1, 1, 10, 0, 0)
    assert out[2]["symbol"] == "7" and out[2]["high_price"] == 3.0
    assert out[2]["event_timestamp"] == datetime(2026, 1, 1, 10, 0, 0)
    assert out[3]["event_timestamp"] is None and out[4]["event_timestamp"] is None
    assert out[5]["symbol"] is None and out[5]["event_hub_enqueued_at"] == datetime(2026, 3, 1, 12)
    assert out[6]["symbol"] is None and len(out) == 7


def test_normalize_quotes_defaults(spark):
    # Quote responses made up for the test.
    rows = [("A", T0, 200, '{"c":1.0,"h":2,"l":0.5,"o":1.1}'),
            ("B", T0, 500, ""), ("C", T0, 200, '{"c":null,"h":"3","l":1,"o":1,"pc":0}'),
            ("D", T0, 429, '{"error":"limit"}'), ("E", T0, 200, "not json")]
    df = spark.createDataFrame(rows, "symbol string, requested_at timestamp, status int, body string")
    out = {r["symbol"]: r for r in market.normalize_quotes(df).collect()}
    assert set(out) == {"A", "C"}
    assert out["A"]["previous_close"] == 0.0 and out["A"]["high_price"] == 2.0
    assert out["C"]["current_price"] == 0.0 and out["C"]["high_price"] == 0.0
    assert out["A"]["event_timestamp"] == "2026-03-01T12:00:00.000000+00:00"


def test_stream_equals_batch_decode(spark, small):
    streamed = market.tick_bronze_ingest_query(spark, small).drop("_ingested_at")
    batch = market.tick_decode_query(spark, small).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_latest_per_symbol_brute_force(spark, odd):
    ticks = market.tick_decode_query(spark, odd).filter(
        F.col("symbol").isNotNull() & F.col("event_timestamp").isNotNull()).collect()
    best = {}
    for r in ticks:
        k = (r["event_timestamp"], r["event_hub_enqueued_at"], r["partition"], r["offset"])
        if r["symbol"] not in best or k > best[r["symbol"]][0]:
            best[r["symbol"]] = (k, r)
    got = {r["symbol"]: (r["partition"], r["offset"])
           for r in market.tick_latest_per_symbol_query(spark, odd).collect()}
    assert got == {s: (v[1]["partition"], v[1]["offset"]) for s, v in best.items()}


def test_recent_first_order(spark, small):
    rows = market.tick_recent_first_query(spark, small).collect()
    keys = [(r["event_hub_enqueued_at"], r["partition"], r["offset"]) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_sql_statements_agree(spark, odd):
    con = duckdb.connect()
    for t in ("quote_feed", "tick_envelope"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    got = sorted(map(tuple, market.quote_status_counts_query(spark, odd).collect()), key=str)
    assert got == sorted(con.execute(market.QUOTE_STATUS_COUNTS_SQL).fetchall(), key=str)
    assert market.tick_row_count_query(spark, odd).collect()[0][0] == \
        con.execute(market.TICK_ROW_COUNT_SQL).fetchone()[0]
    got = sorted(map(tuple, market.quote_normalize_query(spark, odd).collect()), key=str)
    assert got == sorted(con.execute(market.QUOTE_NORMALIZE_SQL).fetchall(), key=str)


def test_retry_copies_match_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tick_envelope AS SELECT * FROM '{odd}/tick_envelope.parquet'")
    got = sorted(map(tuple, market.tick_retry_copies_query(spark, odd).collect()), key=str)
    assert got == sorted(con.execute(market.TICK_RETRY_COPIES_SQL).fetchall(), key=str)


def test_decode_reports_match_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tick_envelope AS SELECT * FROM '{odd}/tick_envelope.parquet'")
    for sql, query in ((market.TICK_DECODE_SQL, market.tick_decode_query),
                       (market.TICK_LATEST_PER_SYMBOL_SQL, market.tick_latest_per_symbol_query),
                       (market.TICK_SYMBOL_DAILY_SUMMARY_SQL, market.tick_symbol_daily_summary_query),
                       (market.TICK_LAG_SUMMARY_SQL, market.tick_lag_summary_query)):
        got = sorted(map(tuple, query(spark, odd).collect()), key=str)
        assert got == sorted(con.execute(sql).fetchall(), key=str)
    ordered = [tuple(r) for r in market.tick_recent_first_query(spark, odd).collect()]
    assert ordered == con.execute(market.TICK_RECENT_FIRST_SQL).fetchall()


def test_symbol_variants_cover_every_symbol(spark, odd):
    variants = market.tick_symbol_variants_query(spark, odd).collect()
    decoded = market.tick_decode_query(spark, odd).filter(F.col("symbol").isNotNull())
    assert sum(r["ticks"] for r in variants) == decoded.count()
    assert all(r["canonical_symbol"] == r["spelling"].strip().upper() for r in variants)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tick_envelope AS SELECT * FROM '{odd}/tick_envelope.parquet'")
    assert sorted(map(tuple, variants), key=str) == \
        sorted(con.execute(market.TICK_SYMBOL_VARIANTS_SQL).fetchall(), key=str)
