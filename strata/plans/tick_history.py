"""Silver price history from tick messages, and what it says about news and trading days.

Silver holds one clean tick per symbol and event time, stored by day of event time.  Which of
several ticks stays depends on their broker coordinates only, never on the order of processing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.clock import utc_date
from strata.operators.asof import latest_at
from strata.operators.latest import latest_per_key
from strata.operators.upsert import upsert_latest
from strata.plans import market, news
from strata.session import work_dir
from strata.sources.messages import envelope_file_source
from strata.sources.store import FolderTable
from strata.sources.tables import read_table
from strata.streaming.json_ingest import BATCH_PARTITION

KEY = ("symbol", "event_timestamp")
SILVER_COLUMNS = (*KEY, *market.PRICE_FIELDS, "event_hub_enqueued_at")
#: Seconds after publication within which a price counts as a reaction.
HORIZON_SECONDS = 3600
#: The first and last second that a timestamp can show (years 1 to 9999).
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def clean_symbol(symbol: Column) -> Column:
    """Symbols without surrounding spaces, in upper case."""
    return F.upper(F.trim(symbol))


def newest_first() -> list[Column]:
    """Orders the ticks of one symbol and event time by broker time and coordinates."""
    return [F.col(c).desc() for c in ("event_hub_enqueued_at", "partition", "offset", "topic")]


def split_ticks(envelope: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) ticks; rejected ones lack a symbol, an event time or a price."""
    ticks = market.decode_ticks(envelope, keep=("value",))
    usable = F.coalesce(F.trim("symbol") != "", F.lit(False)) & F.col("event_timestamp").isNotNull() & \
        F.col("current_price").isNotNull()
    return ticks.filter(usable).withColumn("symbol", clean_symbol(F.col("symbol"))).drop("value"), ticks.filter(~usable)


def tick_silver(envelope: DataFrame) -> DataFrame:
    """The whole price history in one pass: the rows that the stream below stores."""
    return latest_per_key(split_ticks(envelope)[0], KEY, newest_first()).select(*SILVER_COLUMNS)


def ingest_ticks(spark: SparkSession, source: DataFrame, silver: FolderTable, quarantine: str, checkpoint: str) -> None:
    """Drain a message stream into silver and quarantine, then stop.

    A micro-batch rewrites the days it has ticks for.  Each one owns a folder of the quarantine, so
    a repeated micro-batch leaves both tables as they are.
    """

    def store(batch: DataFrame, epoch: int) -> None:
        accepted, rejected = split_ticks(batch)
        rejected.write.mode("overwrite").parquet(f"{quarantine}/{BATCH_PARTITION}={epoch}")
        upsert_latest(silver, accepted, KEY, newest_first(), utc_date(F.col("event_timestamp")))

    source.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()


def tick_silver_query(spark: SparkSession, root: str) -> DataFrame:
    """Tick messages streamed into the silver price history; unusable ones go to quarantine."""
    work = work_dir(spark, "tick_silver")
    topic = market.replay_topic(spark, read_table(spark, root, "tick_envelope"), f"{work}/topic")
    silver = FolderTable(spark, f"{work}/silver")
    ingest_ticks(spark, envelope_file_source(spark, topic), silver, f"{work}/quarantine", f"{work}/checkpoint")
    return silver.read().select(*SILVER_COLUMNS)


# ------------------------------------------------------------- news and prices

def article_symbols(articles: DataFrame) -> DataFrame:
    """One row per article and symbol it concerns, with the time of publication.

    ``datetime`` must be whole epoch seconds and ``related`` lists symbols between commas.
    """
    seconds = F.when(F.col("datetime").rlike(r"^[+-]?\d+\z"), F.col("datetime").try_cast("bigint"))
    published = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))
    symbols = F.array_distinct(F.transform(F.split("related", ","), clean_symbol))
    return articles.withColumns({"published_at": published, "symbol": F.explode(symbols)}).filter(
        F.col("published_at").isNotNull() & (F.col("symbol") != ""))


def price_reactions(articles: DataFrame, ticks: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """The price before each article and the latest one within the horizon after it."""
    until = F.expr(f"published_at + make_dt_interval(0, 0, 0, {horizon_seconds})")
    price = ["current_price"]
    known = latest_at(articles.withColumn("_until", until), ticks, "symbol", "published_at", "event_timestamp", price, "_old")
    known = latest_at(known, ticks, "symbol", "_until", "event_timestamp", price, "_new")
    new = F.when(F.col("_new.event_timestamp") > F.col("published_at"), F.col("_new"))
    out = known.withColumn("_new", new).select(
        "article_id", "symbol", "headline", "published_at",
        F.col("_old.current_price").alias("price_before"), F.col("_old.event_timestamp").alias("before_at"),
        F.col("_new.current_price").alias("price_after"), F.col("_new.event_timestamp").alias("after_at"))
    return out.withColumn("change_pct", percent_change("price_before", "price_after"))


def percent_change(old: str, new: str) -> Column:
    """The change in percent; NULL if either is missing or the old value is 0."""
    return F.when(F.col(old) != 0, 100 * (F.col(new) - F.col(old)) / F.col(old))


def load_article_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed copy of every article, once for each symbol it concerns."""
    latest = news.latest_articles(news.bronze_rows(spark, root), ("headline", "datetime", "related", "sentiment_hint"))
    return article_symbols(latest)


def price_reaction_query(spark: SparkSession, root: str, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """For each article and symbol: the price before publication, the one after, and the change."""
    return price_reactions(load_article_symbols(spark, root), tick_silver(read_table(spark, root, "tick_envelope")),
                           horizon_seconds)


# ------------------------------------------------------------- trading days

def daily_market(ticks: DataFrame, articles: DataFrame) -> DataFrame:
    """Per symbol and UTC day with a tick or an article: prices, change, articles and sentiment."""
    price, at = F.col("current_price"), F.col("event_timestamp")
    traded = ticks.groupBy("symbol", utc_date(at).alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"), F.min_by(price, at).alias("open_price"), F.max(price).alias("high_price"),
        F.min(price).alias("low_price"), F.max_by(price, at).alias("close_price"))
    number = F.when(F.col("sentiment_hint").rlike(r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"),
                    F.col("sentiment_hint").try_cast("double"))
    written = articles.groupBy("symbol", utc_date(F.col("published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("articles"), F.avg(number).alias("avg_sentiment"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = traded.join(written, ["symbol", "day"], "full_outer").fillna(0, ["ticks", "articles"]).withColumn(
        "previous_close", F.last("close_price", ignorenulls=True).over(earlier))
    return days.select("symbol", "day", "ticks", "open_price", "high_price", "low_price", "close_price", "previous_close",
                       percent_change("previous_close", "close_price").alias("change_pct"), "articles", "avg_sentiment")


def market_daily_query(spark: SparkSession, root: str) -> DataFrame:
    """The daily market table: price range, change, news count and sentiment per symbol and day."""
    days = daily_market(tick_silver(read_table(spark, root, "tick_envelope")), load_article_symbols(spark, root))
    return FolderTable(spark, work_dir(spark, "market_daily")).replace(days)
