"""Rankings and institution directory: CSV and API load, filter, join, summarise.

The ranking CSV exports are read with their header and inferred types; the
directory API responses are flattened to name, first domain and first web page;
ranked institutions found in the directory (exact name match) are summarised by
size: average academic reputation and count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import csvline, jsonfit
from strata.operators.joins import join_checked
from strata.operators.latest import latest_per_key
from strata.operators.merge import merge_by_keys
from strata.session import work_dir
from strata.sources.store import FolderTable
from strata.sources.tables import read_table

DEFAULT_COUNTRY = "Poland"
#: What an export without any file would hold.
NO_RANKINGS = ("Institution_Name string, RANK_2025 string, RANK_2024 string, Location string, SIZE string, "
               "Academic_Reputation_Score double, Employer_Reputation_Score double, Overall_Score double")


def scan_rankings(lines: DataFrame) -> DataFrame:
    """Ranking export lines (file_name, line_no, line) as typed rows, one per record."""
    headers = lines.filter(F.col("line_no") == 0).select("file_name", F.col("line").alias("_header"))
    order = headers.groupBy("_header").agg(F.min("file_name").alias("_first")).orderBy("_first")
    header_texts = [r["_header"] for r in order.collect()]
    if not header_texts:
        return lines.sparkSession.createDataFrame([], NO_RANKINGS)
    records = join_checked(lines.filter(F.col("line_no") > 0), headers, "file_name")
    rows = csvline.parse_records(records, "line", "_header", header_texts)
    types = csvline.infer_types(rows, rows.columns)
    return rows.select(*[F.col(f"`{c}`").try_cast(t).alias(c) if t != "string" else F.col(f"`{c}`")
                         for c, t in types.items()])


def flatten_directory(feed: DataFrame) -> DataFrame:
    """Directory responses: one row per entry with name, first domain and first web page."""
    ok = feed.filter(F.col("status") == 200).select(
        "response_id", "country", F.posexplode(jsonfit.parse_array(F.col("body"))).alias("position", "_e"))

    def text(path: str) -> Column:
        return jsonfit.fit(jsonfit.path_sql("_e", path), "string", numbers_as_text=False)

    return ok.select(
        "response_id", F.col("position").cast("int").alias("position"), "country",
        text("$.name").alias("Institution_Name_API"), text("$.domains[0]").alias("domain"),
        text("$.web_pages[0]").alias("web_page"))


def country_join(rankings: DataFrame, directory: DataFrame, country: str) -> DataFrame:
    """One country's ranked institutions joined to its directory entries by exact name."""
    left = rankings.filter(F.col("Location") == country).select(
        "Institution_Name", "RANK_2025", "RANK_2024", "SIZE", "Academic_Reputation_Score")
    right = directory.filter(F.col("country") == country).select(
        "Institution_Name_API", "domain", "web_page")
    return left.join(right, left["Institution_Name"] == right["Institution_Name_API"], "inner")


def one_entry_per_name(directory: DataFrame) -> DataFrame:
    """The first entry of each country and name; entries without a name are all kept."""
    named = latest_per_key(directory.filter(F.col("Institution_Name_API").isNotNull()),
                           ["country", "Institution_Name_API"], [F.col("response_id"), F.col("position")])
    return named.unionByName(directory.filter(F.col("Institution_Name_API").isNull()))


def merge_registry(rankings: DataFrame, entries: DataFrame) -> DataFrame:
    """Rankings with the web addresses of their directory entries, and entries that have no rank.

    A ranked institution and an entry are the same if name and country are equal as written.
    """
    target = rankings.withColumns({"domain": F.lit(None).cast("string"), "web_page": F.lit(None).cast("string")})
    found = {"domain": "s.domain", "web_page": "s.web_page"}
    return merge_by_keys(target, entries, {"Institution_Name": "Institution_Name_API", "Location": "country"},
                         update_set=found, insert_values={
                             "Institution_Name": "s.Institution_Name_API", "Location": "s.country", **found})


def size_summary(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Average academic reputation (half up, 2 places) and institution count per group."""
    return pairs.groupBy(*keys).agg(
        F.round(F.avg("Academic_Reputation_Score"), 2).alias("avg_academic_score"),
        F.count("Institution_Name").alias("university_count"))


# ------------------------------------------------------------ queries

def ranking_csv_scan_query(spark: SparkSession, root: str) -> DataFrame:
    """Ranking exports as typed rows, stored as the rankings table."""
    rows = scan_rankings(read_table(spark, root, "ranking_csv"))
    return FolderTable(spark, work_dir(spark, "rankings")).replace(rows)


# What directory_flatten returns, stated over the raw directory responses.
DIRECTORY_FLATTEN_SQL = """
WITH arrays AS (
  SELECT response_id, country, json_extract(doc, '$[*]') AS arr
  FROM (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc FROM directory_feed)
  WHERE json_type(doc) = 'ARRAY'),
elements AS (
  SELECT response_id, country, unnest(range(len(arr))) AS position, unnest(arr) AS e FROM arrays)
SELECT response_id, CAST(position AS INTEGER) AS position, country,
       CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS Institution_Name_API,
       CASE WHEN json_type(e, '$.domains[0]') = 'VARCHAR' THEN json_extract_string(e, '$.domains[0]') END AS domain,
       CASE WHEN json_type(e, '$.web_pages[0]') = 'VARCHAR' THEN json_extract_string(e, '$.web_pages[0]') END AS web_page
FROM elements
"""


def directory_flatten_query(spark: SparkSession, root: str) -> DataFrame:
    """Directory entries flattened, stored as the directory table."""
    rows = flatten_directory(read_table(spark, root, "directory_feed"))
    return FolderTable(spark, work_dir(spark, "directory")).replace(rows)


def ranking_directory_join_query(spark: SparkSession, root: str,
                                 country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's ranked institutions joined to its directory entries by exact name."""
    rankings = scan_rankings(read_table(spark, root, "ranking_csv"))
    directory = flatten_directory(read_table(spark, root, "directory_feed"))
    return country_join(rankings, directory, country)


def ranking_summary_job_query(spark: SparkSession, root: str,
                              country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Load both sources into tables, keep one country's listed institutions, store the summary."""
    work = work_dir(spark, "ranking_summary")
    rankings = FolderTable(spark, f"{work}/rankings").replace(
        scan_rankings(read_table(spark, root, "ranking_csv")))
    directory = FolderTable(spark, f"{work}/directory").replace(
        flatten_directory(read_table(spark, root, "directory_feed")))
    summary = size_summary(country_join(rankings, directory, country), ["SIZE"])
    return FolderTable(spark, f"{work}/summary").replace(summary)


def registry_merge_query(spark: SparkSession, root: str) -> DataFrame:
    """Rankings of all countries merged with the institution directory, stored as one registry."""
    work = work_dir(spark, "registry")
    rankings = FolderTable(spark, f"{work}/rankings").replace(scan_rankings(read_table(spark, root, "ranking_csv")))
    entries = one_entry_per_name(flatten_directory(read_table(spark, root, "directory_feed")))
    # The merge reads its source twice: for rows that match and for those that do not.
    source = FolderTable(spark, f"{work}/entries").replace(entries)
    return FolderTable(spark, f"{work}/registry").replace(merge_registry(rankings, source))


def ranking_summary_by_country_query(spark: SparkSession, root: str) -> DataFrame:
    """Average reputation and count of listed institutions per location and size."""
    rankings = scan_rankings(read_table(spark, root, "ranking_csv"))
    directory = flatten_directory(read_table(spark, root, "directory_feed"))
    pairs = rankings.join(directory, rankings["Institution_Name"] == directory["Institution_Name_API"])
    return size_summary(pairs, ["Location", "SIZE"])
