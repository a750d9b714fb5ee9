"""Seismic feed responses to flat event records and landed JSON-lines folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import jsonfit
from strata.session import work_dir
from strata.sources.landing import land_json_folders
from strata.sources.tables import read_table

MAX_FEATURES = 100
RECORD_FIELDS = ("event_id", "title", "magnitude", "place", "event_time", "longitude",
                 "latitude", "depth_km", "tsunami_flag")


def _at(v: str, path: str) -> str:
    return jsonfit.path_sql(v, path)


def flatten_features(feed: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """The first ``max_features`` features of each successful response as flat records.

    Missing magnitude is 0.0 and missing tsunami flag 0; a missing place stays
    NULL; coordinates are longitude, latitude and depth, NULL when absent.
    """
    body = F.try_parse_json(F.col("body"))
    features = F.try_variant_get(body, "$.features", "array<variant>")
    taken = feed.filter(F.col("status") == 200).select(
        "response_id", F.posexplode(F.slice(features, 1, max_features)).alias("_pos", "_f"))
    f = "_f"
    coords = [jsonfit.fit(_at(f, f"$.geometry.coordinates[{i}]"), "double",
                          non_finite_strings=False) for i in range(3)]
    return taken.select(
        "response_id", (F.col("_pos") + 1).cast("int").alias("position"),
        jsonfit.fit(_at(f, "$.id"), "string").alias("event_id"),
        jsonfit.fit(_at(f, "$.properties.title"), "string").alias("title"),
        F.coalesce(jsonfit.fit(_at(f, "$.properties.mag"), "double", non_finite_strings=False),
                   F.lit(0.0)).alias("magnitude"),
        jsonfit.fit(_at(f, "$.properties.place"), "string").alias("place"),
        jsonfit.fit(_at(f, "$.properties.time"), "bigint").alias("event_time"),
        coords[0].alias("longitude"), coords[1].alias("latitude"), coords[2].alias("depth_km"),
        F.coalesce(jsonfit.fit(_at(f, "$.properties.tsunami"), "bigint"),
                   F.lit(0).cast("bigint")).alias("tsunami_flag"))


# What landing_flatten returns, stated over the raw feed table.
LANDING_FLATTEN_SQL = """
WITH docs AS (
  SELECT response_id, CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc FROM quake_feed),
lists AS (
  SELECT response_id, json_extract(doc, '$.features[*]') AS arr FROM docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.features') = 'ARRAY'),
features AS (
  SELECT response_id, unnest(range(len(arr))) AS i, unnest(arr) AS f FROM lists)
SELECT response_id, CAST(i + 1 AS INTEGER) AS position,
       CASE WHEN json_type(f, '$.id') = 'VARCHAR' THEN json_extract_string(f, '$.id') WHEN json_type(f, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(f, '$.id') AS VARCHAR) END AS event_id,
       CASE WHEN json_type(f, '$.properties.title') = 'VARCHAR' THEN json_extract_string(f, '$.properties.title') WHEN json_type(f, '$.properties.title') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(f, '$.properties.title') AS VARCHAR) END AS title,
       CASE WHEN json_type(f, '$.properties.mag') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(f, '$.properties.mag') AS DOUBLE) ELSE 0.0 END AS magnitude,
       CASE WHEN json_type(f, '$.properties.place') = 'VARCHAR' THEN json_extract_string(f, '$.properties.place') WHEN json_type(f, '$.properties.place') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(f, '$.properties.place') AS VARCHAR) END AS place,
       CASE WHEN json_type(f, '$.properties.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(f, '$.properties.time') AS BIGINT) ELSE NULL END AS event_time,
       CASE WHEN json_type(f, '$.geometry.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(f, '$.geometry.coordinates[0]') AS DOUBLE) ELSE NULL END AS longitude,
       CASE WHEN json_type(f, '$.geometry.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(f, '$.geometry.coordinates[1]') AS DOUBLE) ELSE NULL END AS latitude,
       CASE WHEN json_type(f, '$.geometry.coordinates[2]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(f, '$.geometry.coordinates[2]') AS DOUBLE) ELSE NULL END AS depth_km,
       CASE WHEN json_type(f, '$.properties.tsunami') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(f, '$.properties.tsunami') AS BIGINT) ELSE 0 END AS tsunami_flag
FROM features WHERE i < 100
"""


def landing_flatten_query(spark: SparkSession, root: str) -> DataFrame:
    """Flatten feed responses and land each response's records as one JSON-lines folder."""
    records = flatten_features(read_table(spark, root, "quake_feed"))
    land_json_folders(records.select("response_id", *RECORD_FIELDS),
                      work_dir(spark, "quake_feed_landing"), "response_id")
    return records


# What feed_status_counts returns, stated over the raw feed table.
FEED_STATUS_COUNTS_SQL = """
WITH docs AS (
  SELECT status, CASE WHEN json_valid(body) THEN body END AS doc FROM quake_feed),
lists AS (
  SELECT status, CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.features') = 'ARRAY'
                      THEN json_array_length(doc, '$.features') END AS n
  FROM docs)
SELECT status, count(*) AS responses, count(n) AS with_features,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS features
FROM lists GROUP BY status
"""


def feed_status_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Seismic feed responses per status: how many held a features list and how many
    features they carried, to reconcile fetches with landed folders."""
    feed = read_table(spark, root, "quake_feed")
    features = F.try_variant_get(F.try_parse_json(F.col("body")), "$.features", "array<variant>")
    return feed.groupBy("status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(features).alias("with_features"),
        F.coalesce(F.sum(F.size(features)), F.lit(0)).cast("bigint").alias("features"))
