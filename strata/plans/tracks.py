"""Track exports: landed CSV files ingested incrementally into bronze with audit columns.

Headers carry spaces, parentheses and ``%`` (``Duration (ms)``, ``Energy %``);
Parquet stores such names as they are, and every column lookup backtick-quotes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import csvline
from strata.functions.clock import run_clock
from strata.operators.joins import join_checked
from strata.operators.latest import latest_per_key
from strata.session import work_dir
from strata.sources.landing import land_files
from strata.sources.store import FolderTable
from strata.sources.tables import read_table
from strata.streaming import csv_ingest

LIVENESS = "Liveness %"
# Files per micro-batch, bounding the work of one batch.
FILES_PER_TRIGGER = 1000


def bronze_config(work: str) -> csv_ingest.CsvIngest:
    """Where the track bronze ingest under ``work`` reads, writes and keeps state."""
    return csv_ingest.CsvIngest(source=f"{work}/zone/tracks", target=f"{work}/bronze",
                                checkpoint=f"{work}/state/checkpoint",
                                schema_dir=f"{work}/state/schema",
                                max_files_per_trigger=FILES_PER_TRIGGER)


def bronze_ingest(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """Land the exports as files and drain them into bronze."""
    land_files(lines, f"{work}/zone", "file_name", "line", order_col="line_no",
               mtime_col="landed_at")
    cfg = bronze_config(work)
    csv_ingest.run(spark, cfg, run_clock())
    return csv_ingest.read_bronze(spark, cfg)


def bronze_counts(bronze: DataFrame) -> DataFrame:
    """Bronze rows per source file, and those with a liveness value."""
    live = F.col(f"`{LIVENESS}`").isNotNull() if LIVENESS in bronze.columns else F.lit(False)
    return bronze.groupBy("source_filename").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.count_if(live).alias("liveness_rows"))


def track_bronze_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Track bronze rows per source file after ingesting every landed export."""
    bronze = bronze_ingest(spark, read_table(spark, root, "track_csv"), work_dir(spark, "tracks"))
    return bronze_counts(bronze)


# ------------------------------------------------------------- silver catalogue

#: Where a bronze row came from; decides which of several exports of a track counts.
ORIGIN = ("landed_at", "file_name", "line_no")
KEY = ("track_name", "artist_names", "release_date")


def bronze_from_lines(lines: DataFrame) -> DataFrame:
    """Bronze rows of all exports in one pass, as the ingest stores them, with their origin."""
    headers = lines.filter("line_no = 0").select("file_name", F.col("line").alias("_header"))
    texts = [r["_header"] for r in headers.groupBy("_header").agg(F.min("file_name").alias("_first")).orderBy("_first").collect()]
    records = join_checked(lines.filter("line_no > 0"), headers, "file_name")
    return csvline.parse_records(records, "line", "_header", texts, keep=ORIGIN)


def catalogue_rows(bronze: DataFrame) -> DataFrame:
    """Typed track columns; text that is no value of its column gives NULL."""

    def text(name: str) -> Column:
        return F.trim(F.col(f"`{name}`")) if name in bronze.columns else F.lit(None).cast("string")

    def whole(value: Column) -> Column:
        return F.when(value.rlike(r"^[0-9]+\z"), value.try_cast("bigint"))

    length, date, explicit = text("Duration (ms)"), text("Album Release Date"), F.lower(text("Explicit"))
    minutes = F.when(length.rlike(r"^[0-9]+:[0-5][0-9]\z"), F.expr("try_add(try_multiply({0}, 60000), {1} * 1000)".format(
        *(f"try_cast(split(_length, ':')[{i}] as bigint)" for i in (0, 1)))))
    return bronze.withColumn("_length", length).select(
        text("Track Name").alias("track_name"), text("Artist Name(s)").alias("artist_names"),
        F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date.try_cast("date")).alias("release_date"),
        F.coalesce(whole(length), minutes).alias("duration_ms"), whole(text("Popularity")).alias("popularity"),
        whole(text("Energy %")).alias("energy_pct"), whole(text("Danceability %")).alias("danceability_pct"),
        whole(text(LIVENESS)).alias("liveness_pct"),
        F.when(explicit.isin("true", "false"), explicit == "true").alias("explicit"), *ORIGIN)


def split_tracks(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) bronze rows; rejected ones name no track or no artist."""
    named = F.lit(True)
    for column in ("Track Name", "Artist Name(s)"):
        named = named & (F.coalesce(F.trim(F.col(f"`{column}`")), F.lit("")) != "") if column in bronze.columns else F.lit(False)
    return bronze.filter(named), bronze.filter(~named)


def track_catalogue(bronze: DataFrame) -> DataFrame:
    """One row per track, artists and release date: that of the export landed last."""
    newest = [F.col(c).desc() for c in ORIGIN]
    return latest_per_key(catalogue_rows(split_tracks(bronze)[0]), KEY, newest).drop(*ORIGIN)


def track_silver_query(spark: SparkSession, root: str) -> DataFrame:
    """The silver track catalogue; rows without a track or an artist go to quarantine."""
    work = work_dir(spark, "track_silver")
    bronze = bronze_from_lines(read_table(spark, root, "track_csv"))
    FolderTable(spark, f"{work}/quarantine").replace(split_tracks(bronze)[1])
    return FolderTable(spark, f"{work}/silver").replace(track_catalogue(bronze))
