"""CSV files whose quoted text runs over several lines, read in parallel.

A line feed ends a record unless it stands inside quotes, which only the quotes before it can tell.
So the quotes of every piece of a file are counted first; a few numbers per piece then say whether
the next piece begins inside quotes, and all pieces find their records side by side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import csvline
from strata.operators.joins import join_checked
from strata.session import work_dir

PIECE = ["file", "piece"]


def find_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, record, is_header``: the records of all files under ``path`` as written.

    The first record of each file is its header.  Only a record that spans several lines has to fit
    in memory, never a file.
    """
    folder = work_dir(spark, "csv_records")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("at")).withColumn(
        "quotes", F.length("line") - F.length(F.replace("line", F.lit('"'))))
    pieces = lines.groupBy(*PIECE).agg(F.sum("quotes").alias("total"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0))).drop("total")

    within = Window.partitionBy(*PIECE).orderBy("at")
    above, so_far = within.rowsBetween(Window.unboundedPreceding, -1), within.rowsBetween(Window.unboundedPreceding, 0)
    inside = (F.col("before") + F.coalesce(F.sum("quotes").over(above), F.lit(0))) % 2 == 1
    marked = join_checked(lines, pieces, PIECE).withColumn("start", F.when(~inside, F.col("at")))
    marked.select(*PIECE, "at", "line", F.last("start", ignorenulls=True).over(so_far).alias("start")).write.parquet(f"{folder}/lines")
    marked = spark.read.parquet(f"{folder}/lines")

    # Lines before the first record of a piece belong to the last record of the pieces before it.
    ends = marked.groupBy(*PIECE).agg(F.max("start").alias("last"), F.min("start").alias("first"))
    ends = ends.select(*PIECE, F.last("last", ignorenulls=True).over(earlier).alias("open"),
                       F.first("first").over(Window.partitionBy("file").orderBy("piece")).alias("header"))
    whole = join_checked(marked, ends, PIECE).groupBy("file", F.coalesce("start", "open").alias("start"), "header").agg(
        F.array_sort(F.collect_list(F.struct("piece", "at", "line"))).alias("lines"))
    record = F.rtrim(F.array_join(F.col("lines.line"), "\n"), F.lit("\r"))
    return whole.select("file", record.alias("record"), (F.col("start") == F.col("header")).alias("is_header")).filter("record <> ''")


def read_quoted_csv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """One row per record with the columns in ``types``; each file maps them by its own header.

    Text stays as it is, line breaks and spaces included.  An empty field is NULL, a quoted empty
    one is empty text; a column that a file lacks is NULL there.
    """
    folder = work_dir(spark, "csv_rows")
    find_records(spark, path).write.parquet(folder)
    records = spark.read.parquet(folder)
    headers = records.filter("is_header").select("file", F.col("record").alias("header"))
    texts = [r["header"] for r in headers.groupBy("header").agg(F.min("file").alias("first")).orderBy("first").collect()]
    rows = csvline.parse_records(join_checked(records.filter("not is_header"), headers, "file"), "record", "header", texts,
                                 options=csvline.EXACT_OPTIONS)
    return rows.select(*[(F.col(f"`{name}`") if name in rows.columns else F.lit(None)).cast(dtype).alias(name)
                         for name, dtype in types.items()])
