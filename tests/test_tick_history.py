"""Silver price history, price reactions and trading days.  All messages and articles are made up."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from strata.operators.asof import latest_at
from strata.plans import market, tick_history
from strata.sources.tables import read_table

ENVELOPE = ("key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int")
T0 = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def message(offset, symbol="ABC", price=1.0, at="2026-03-01T10:00:00Z", late=0, **fields):
    value = json.dumps({"symbol": symbol, "current_price": price, "event_timestamp": at, **fields})
    return None, bytearray(value.encode()), "t", 0, offset, T0 + timedelta(seconds=late), 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stream_and_batch_give_the_same_silver(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    envelope = read_table(spark, root, "tick_envelope")
    streamed, whole = tick_history.tick_silver_query(spark, root), tick_history.tick_silver(envelope)
    assert streamed.count() == whole.count() > 0
    assert streamed.exceptAll(whole).isEmpty()
    accepted, rejected = tick_history.split_ticks(envelope)
    assert accepted.count() + rejected.count() == envelope.count()


def test_as_of_join_matches_brute_force(spark):
    draw = random.Random(4)
    start = datetime(2026, 3, 1)
    events = [(draw.choice("ab"), start + timedelta(minutes=draw.randrange(600)), draw.randrange(9)) for _ in range(60)]
    probes = [(i, draw.choice("abc"), start + timedelta(minutes=draw.randrange(-60, 700))) for i in range(80)] + [(99, "a", None)]
    found = latest_at(spark.createDataFrame(probes, "id int, k string, at timestamp"),
                      spark.createDataFrame(events + [("a", None, 1)], "k string, t timestamp, v int"),
                      "k", "at", "t", ["v"], "hit").collect()
    assert len(found) == len(probes)
    for row in found:
        best = max(((t, v) for k, t, v in events if k == row.k and row["at"] and t <= row["at"]), default=None)
        assert (row.hit and tuple(row.hit)) == best


def test_price_reactions(spark):
    ticks = spark.createDataFrame(
        [("ABC", datetime(2026, 3, 1, 8), 0.0), ("ABC", datetime(2026, 3, 1, 12), 10.0), ("ABC", datetime(2026, 3, 1, 12, 30), 11.0),
         ("ABC", datetime(2026, 3, 1, 13), 12.0), ("ABC", datetime(2026, 3, 1, 13, 0, 1), 99.0)],
        "symbol string, event_timestamp timestamp, current_price double")
    noon = int(T0.timestamp())
    articles = spark.createDataFrame(
        [(1, "h", str(noon), " abc,,ABC,new"), (2, "h", str(noon - 3 * 3600), "ABC"), (3, "h", "soon", "ABC"), (4, "h", str(noon), None),
         (5, "h", str(noon + 90000), "ABC"), (6, "h", "9" * 17, "ABC")], "article_id long, headline string, datetime string, related string")
    found = {(r.article_id, r.symbol): (r.price_before, r.price_after, r.change_pct)
             for r in tick_history.price_reactions(tick_history.article_symbols(articles), ticks).collect()}
    assert found == {(1, "ABC"): (10.0, 12.0, 20.0), (1, "NEW"): (None, None, None), (2, "ABC"): (0.0, None, None),
                     (5, "ABC"): (99.0, None, None)}


def test_trading_days(spark):
    ticks = spark.createDataFrame(
        [("A", datetime(2026, 3, 1, 8), 4.0), ("A", datetime(2026, 3, 1, 9), 9.0), ("A", datetime(2026, 3, 1, 23), 5.0),
         ("A", datetime(2026, 3, 4), 6.0)], "symbol string, event_timestamp timestamp, current_price double")
    articles = spark.createDataFrame(
        [("A", datetime(2026, 3, 2), "0.5"), ("A", datetime(2026, 3, 2, 5), "-1"), ("A", datetime(2026, 3, 2, 6), "good"),
         ("B", datetime(2026, 3, 2), None)], "symbol string, published_at timestamp, sentiment_hint string")
    days = [tuple(r)[:1] + (r.day.day, *tuple(r)[2:]) for r in tick_history.daily_market(ticks, articles).orderBy("symbol", "day").collect()]
    assert days == [("A", 1, 3, 4.0, 9.0, 4.0, 5.0, None, None, 0, None), ("A", 2, 0, None, None, None, None, 5.0, None, 3, -0.25),
                    ("A", 4, 1, 6.0, 6.0, 6.0, 6.0, 5.0, 20.0, 0, None), ("B", 2, 0, None, None, None, None, None, None, 1, None)]


def test_daily_table_covers_all_ticks_and_articles(spark, small):
    days = tick_history.market_daily_query(spark, small)
    reactions = tick_history.price_reaction_query(spark, small)
    silver = tick_history.tick_silver(read_table(spark, small, "tick_envelope"))
    assert days.agg(F.sum("ticks"), F.sum("articles")).collect()[0] == (silver.count(), reactions.count())
    assert days.count() == days.select("symbol", "day").distinct().count()
    assert reactions.filter("price_after is not null").count() > 0


def test_numbers_in_text_fields_stay_as_written(spark):
    rows = [(None, bytearray(v), "t", 0, i, T0, 0) for i, v in enumerate([b'{"symbol": 12.50}', b'{"symbol": 1e3}', b'{"symbol": 7}'])]
    assert [r.symbol for r in market.decode_ticks(spark.createDataFrame(rows, ENVELOPE)).orderBy("offset").collect()] == ["12.50", "1e3", "7"]
