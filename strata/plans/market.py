"""Market data jobs: quote responses to tick messages, tick messages to bronze, tick reports.

A quote poll returns ``{"c","h","l","o","pc",...}``; normalising it gives a tick
with named prices, which is published as one unkeyed JSON message.  Tick bronze
decodes the message value the same way in batch and in the stream, keeping the
broker coordinates (topic, partition, offset) and broker time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import jsonfit
from strata.functions.clock import iso_utc, run_clock, utc_date
from strata.functions.timeparse import parse_iso_instant
from strata.operators.latest import latest_per_key
from strata.session import work_dir
from strata.sources.messages import encode_messages, envelope_file_source
from strata.sources.tables import read_table
from strata.streaming.sinks import append_to_path

PRICE_FIELDS = ("current_price", "high_price", "low_price", "open_price", "previous_close")
# Quote response keys for each tick price, in tick order.
QUOTE_KEYS = {"current_price": "c", "high_price": "h", "low_price": "l", "open_price": "o",
              "previous_close": "pc"}
TICK_COLUMNS = ("symbol", *PRICE_FIELDS, "event_timestamp")
COORDINATES = ("topic", "partition", "offset")


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Successful quote responses as ticks; absent, null or non-numeric prices are 0.0."""
    obj = jsonfit.parse_object(F.col("body"))
    parsed = quotes.filter(F.col("status") == 200).select(
        "symbol", "requested_at", obj.alias("_obj")).filter(F.col("_obj").isNotNull())
    prices = [F.coalesce(jsonfit.fit(jsonfit.field_sql("_obj", key), "double",
                                     non_finite_strings=False), F.lit(0.0)).alias(name)
              for name, key in QUOTE_KEYS.items()]
    return parsed.select("symbol", *prices, iso_utc(F.col("requested_at")).alias("event_timestamp"))


def decode_ticks(envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tick fields from message values; bad values give NULL fields and keep the row."""
    text = F.col("value").cast("string")
    staged = envelope.select(*COORDINATES, F.col("timestamp").alias("event_hub_enqueued_at"), *keep,
                             text.alias("_text"), jsonfit.parse_object(text).alias("_obj"))
    o = "_obj"
    fields = jsonfit.typed_columns(o, [("symbol", "string")], "_text")
    fields += [jsonfit.fit(jsonfit.field_sql(o, p), "double", non_finite_strings=False).alias(p)
               for p in PRICE_FIELDS]
    ts_text = jsonfit.fit(jsonfit.field_sql(o, "event_timestamp"), "string", numbers_as_text=False)
    fields.append(parse_iso_instant(ts_text).alias("event_timestamp"))
    return staged.select(*COORDINATES, *fields, "event_hub_enqueued_at", *keep)


def tick_bronze(decoded: DataFrame, now: Column) -> DataFrame:
    """Decoded ticks as stored in bronze: tick fields, broker time and ingest time."""
    return decoded.select(*TICK_COLUMNS, "event_hub_enqueued_at", now.alias("_ingested_at"))


# ------------------------------------------------------------------ queries

# What quote_normalize returns: named prices of successful object responses, 0.0 for
# a price that is missing, null or not a JSON number, and the poll time as UTC text.
QUOTE_NORMALIZE_SQL = """
SELECT symbol,
""" + ",\n".join(
    f"  CASE WHEN json_type(body, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
    f"THEN CAST(json_extract(body, '$.{key}') AS DOUBLE) ELSE 0.0 END AS {name}"
    for name, key in QUOTE_KEYS.items()) + """,
  strftime(timezone('UTC', requested_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS event_timestamp
FROM quote_feed
WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
"""


def quote_normalize_query(spark: SparkSession, root: str) -> DataFrame:
    """Quote responses mapped to named tick prices with symbol and UTC time."""
    return normalize_quotes(read_table(spark, root, "quote_feed"))


# What quote_status_counts returns, stated over the raw table.
QUOTE_STATUS_COUNTS_SQL = """
SELECT symbol, status, count(*) AS responses,
       count(*) FILTER (WHERE body IS NULL OR body = '') AS empty_bodies
FROM quote_feed GROUP BY symbol, status
"""

# What tick_row_count returns: bronze keeps every delivered message.
TICK_ROW_COUNT_SQL = "SELECT count(*) AS total_ticks FROM tick_envelope"


def quote_status_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Quote responses per requested symbol and status, with empty bodies."""
    quotes = read_table(spark, root, "quote_feed")
    empty = F.col("body").isNull() | (F.col("body") == "")
    return quotes.groupBy("symbol", "status").agg(F.count(F.lit(1)).alias("responses"),
                                                  F.count_if(empty).alias("empty_bodies"))


def tick_publish_query(spark: SparkSession, root: str) -> DataFrame:
    """Each normalized quote published as one unkeyed JSON message to a file sink."""
    ticks = normalize_quotes(read_table(spark, root, "quote_feed"))
    messages = encode_messages(ticks, TICK_COLUMNS)
    dest = work_dir(spark, "tick_topic")
    messages.write.mode("error").parquet(dest)
    return spark.read.parquet(dest)


# What tick_decode returns, stated over the raw envelope table (times as UTC wall time).
TICK_DECODE_SQL = """
WITH messages AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
  FROM tick_envelope),
fields AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_type(v, '$.symbol') = 'VARCHAR' THEN json_extract_string(v, '$.symbol') WHEN json_type(v, '$.symbol') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(v, '$.symbol') AS VARCHAR) END AS symbol,
         CASE WHEN json_type(v, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(v, '$.current_price') AS DOUBLE) END AS current_price,
         CASE WHEN json_type(v, '$.high_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(v, '$.high_price') AS DOUBLE) END AS high_price,
         CASE WHEN json_type(v, '$.low_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(v, '$.low_price') AS DOUBLE) END AS low_price,
         CASE WHEN json_type(v, '$.open_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(v, '$.open_price') AS DOUBLE) END AS open_price,
         CASE WHEN json_type(v, '$.previous_close') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(v, '$.previous_close') AS DOUBLE) END AS previous_close,
         CASE WHEN json_type(v, '$.event_timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.event_timestamp') END AS ts_text
  FROM messages)
SELECT topic, "partition", "offset", symbol, current_price, high_price, low_price, open_price, previous_close,
       CASE WHEN regexp_matches(ts_text, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?$')
            THEN CAST(CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts_text
                                ELSE ts_text || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS event_timestamp,
       CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_hub_enqueued_at
FROM fields
"""

# What tick_latest_per_symbol returns, on top of the decoded ticks.
TICK_LATEST_PER_SYMBOL_SQL = """
WITH decoded AS (""" + TICK_DECODE_SQL + """),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp DESC,
                               event_hub_enqueued_at DESC, "partition" DESC, "offset" DESC) AS rn
  FROM decoded WHERE symbol IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT symbol, current_price, high_price, low_price, open_price, previous_close, event_timestamp,
       "partition", "offset"
FROM ranked WHERE rn = 1
"""

# What tick_recent_first returns, in its order.
TICK_RECENT_FIRST_SQL = """
WITH decoded AS (""" + TICK_DECODE_SQL + """)
SELECT * FROM decoded ORDER BY event_hub_enqueued_at DESC, "partition" DESC, "offset" DESC
"""


# What tick_symbol_daily_summary returns, on top of the decoded ticks.
TICK_SYMBOL_DAILY_SUMMARY_SQL = """
WITH decoded AS (""" + TICK_DECODE_SQL + """)
SELECT symbol, CAST(event_timestamp AS DATE) AS day, count(*) AS ticks,
       count(current_price) AS priced_ticks, avg(current_price) AS avg_price,
       min(current_price) AS min_price, max(current_price) AS max_price
FROM decoded WHERE symbol IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY symbol, CAST(event_timestamp AS DATE)
"""

# What tick_lag_summary returns, on top of the decoded ticks.
TICK_LAG_SUMMARY_SQL = """
WITH decoded AS (""" + TICK_DECODE_SQL + """),
lags AS (
  SELECT symbol, event_timestamp,
         (epoch_us(event_hub_enqueued_at) - epoch_us(event_timestamp)) / 1000.0 AS lag
  FROM decoded WHERE symbol IS NOT NULL)
SELECT symbol, count(*) AS ticks, count(event_timestamp) AS timed_ticks,
       min(lag) AS min_lag_ms, max(lag) AS max_lag_ms, avg(lag) AS avg_lag_ms
FROM lags GROUP BY symbol
"""


def tick_decode_query(spark: SparkSession, root: str) -> DataFrame:
    """Tick messages decoded in batch, with their broker coordinates."""
    return decode_ticks(read_table(spark, root, "tick_envelope"))


def tick_recent_first_query(spark: SparkSession, root: str) -> DataFrame:
    """Decoded ticks newest first by broker time, then partition and offset descending."""
    return tick_decode_query(spark, root).orderBy(
        F.col("event_hub_enqueued_at").desc(), F.col("partition").desc(), F.col("offset").desc())


def tick_latest_per_symbol_query(spark: SparkSession, root: str) -> DataFrame:
    """Latest tick per exact symbol by event time (ties: broker time, partition, offset)."""
    ticks = tick_decode_query(spark, root).filter(
        F.col("symbol").isNotNull() & F.col("event_timestamp").isNotNull())
    order = [F.col(c).desc() for c in ("event_timestamp", "event_hub_enqueued_at",
                                       "partition", "offset")]
    latest = latest_per_key(ticks, ["symbol"], order)
    return latest.select("symbol", *PRICE_FIELDS, "event_timestamp", "partition", "offset")


def tick_symbol_daily_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day of event time: ticks and current price summary."""
    ticks = tick_decode_query(spark, root).filter(
        F.col("symbol").isNotNull() & F.col("event_timestamp").isNotNull())
    price = F.col("current_price")
    return ticks.groupBy("symbol", utc_date(F.col("event_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"), F.count(price).alias("priced_ticks"),
        F.avg(price).alias("avg_price"), F.min(price).alias("min_price"),
        F.max(price).alias("max_price"))


def tick_lag_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the delay in milliseconds from event time to broker time."""
    ticks = tick_decode_query(spark, root).filter(F.col("symbol").isNotNull())
    lag = (F.unix_micros(F.col("event_hub_enqueued_at")) -
           F.unix_micros(F.col("event_timestamp"))) / F.lit(1000.0)
    return ticks.withColumn("_lag", lag).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"), F.count("event_timestamp").alias("timed_ticks"),
        F.min("_lag").alias("min_lag_ms"), F.max("_lag").alias("max_lag_ms"),
        F.avg("_lag").alias("avg_lag_ms"))


def replay_topic(spark: SparkSession, envelope: DataFrame, dest: str) -> str:
    """Write captured broker messages as envelope files a message stream can read."""
    envelope.write.mode("error").parquet(dest)
    return dest


def tick_stream_ingest(spark: SparkSession, source: DataFrame, target: str, checkpoint: str,
                       now: Column) -> None:
    """Append decoded ticks from a message stream to bronze; drain, then stop."""
    append_to_path(tick_bronze(decode_ticks(source), now), target, checkpoint).awaitTermination()


def tick_bronze_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """Tick messages streamed from the earliest offset into append-only bronze."""
    work = work_dir(spark, "tick_bronze")
    topic = replay_topic(spark, read_table(spark, root, "tick_envelope"), f"{work}/topic")
    target = f"{work}/bronze"
    tick_stream_ingest(spark, envelope_file_source(spark, topic), target, f"{work}/checkpoint",
                       run_clock())
    return spark.read.parquet(target)


def tick_row_count_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the tick bronze table after one run."""
    return tick_bronze_ingest_query(spark, root).agg(F.count(F.lit(1)).alias("total_ticks"))


# What tick_retry_copies returns, stated over the raw envelope table.
TICK_RETRY_COPIES_SQL = """
SELECT topic, "partition", sum(n) AS messages,
       count(*) FILTER (WHERE value IS NOT NULL) AS distinct_values,
       coalesce(sum(n - 1) FILTER (WHERE value IS NOT NULL), 0) AS retry_copies
FROM (SELECT topic, "partition", value, count(*) AS n FROM tick_envelope
      GROUP BY topic, "partition", value)
GROUP BY topic, "partition"
"""


def tick_retry_copies_query(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and partition: messages, distinct values and the extra copies that
    producer retries left (the same value again at a later offset)."""
    env = read_table(spark, root, "tick_envelope")
    per_value = env.groupBy("topic", "partition", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"),
        F.count_if(F.col("value").isNotNull()).alias("distinct_values"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n") - 1).otherwise(0)).alias("retry_copies"))


# What tick_symbol_variants returns, on top of the decoded ticks.
TICK_SYMBOL_VARIANTS_SQL = """
WITH decoded AS (""" + TICK_DECODE_SQL + """)
SELECT upper(trim(symbol)) AS canonical_symbol, symbol AS spelling, count(*) AS ticks
FROM decoded WHERE symbol IS NOT NULL
GROUP BY upper(trim(symbol)), symbol
"""


def tick_symbol_variants_query(spark: SparkSession, root: str) -> DataFrame:
    """Per canonical symbol (trimmed, upper case), each spelling seen in tick messages
    and its ticks, to size the case and white-space variants bronze keeps as written."""
    ticks = tick_decode_query(spark, root).filter(F.col("symbol").isNotNull())
    canonical = F.upper(F.trim(F.col("symbol")))
    return ticks.groupBy(canonical.alias("canonical_symbol"), F.col("symbol").alias("spelling")) \
        .agg(F.count(F.lit(1)).alias("ticks"))
