"""Incremental CSV file ingest into an append-only, untyped bronze table.

Files are streamed as text lines; in each micro-batch the header of every file
is its first line (the lowest row id in the split that starts the file), so
each file's values are mapped by its own header names and never shift when an
export adds a column.  New header names join the stored schema; all columns are
text.  Audit columns carry the source file name, the run time and its UTC date.
Each micro-batch overwrites its own output folder, so a replay after a failure
writes the same rows and the checkpoint gives each file once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import csvline
from strata.functions.clock import utc_date
from strata.operators.joins import join_checked
from strata.streaming.json_ingest import BATCH_PARTITION
from strata.streaming.schema_store import SchemaStore
from strata.streaming.sinks import ANY_AGE


@dataclass
class CsvIngest:
    source: str
    target: str
    checkpoint: str
    schema_dir: str
    max_files_per_trigger: int | None = None
    file_name_col: str = "source_filename"
    ingested_at_col: str = "ingested_at"
    ingested_date_col: str = "ingested_date"


def stream_lines(spark: SparkSession, cfg: CsvIngest) -> DataFrame:
    """Unseen CSV files as a stream of lines with their file path, name and block."""
    reader = spark.readStream.format("text").option("maxFileAge", ANY_AGE)
    if cfg.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", cfg.max_files_per_trigger)
    return reader.load(cfg.source).select(
        F.col("value").alias("_line"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"))


def split_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers per file, record lines with their file's header text)."""
    firsts = lines.filter(F.col("_block") == 0).groupBy("_path").agg(
        F.min("_rid").alias("_header_rid"), F.min_by("_line", "_rid").alias("_header"),
        F.min("_mtime").alias("_mtime"))
    records = join_checked(lines, firsts.select("_path", "_header_rid", "_header"), "_path")
    return firsts, records.filter(F.col("_rid") != F.col("_header_rid"))


def process_batch(spark: SparkSession, cfg: CsvIngest, batch: DataFrame, epoch: int,
                  now: Column) -> None:
    """Map one micro-batch of lines through their files' headers and write it."""
    store = SchemaStore(spark, cfg.schema_dir)
    lines = batch.withColumn("_rid", F.monotonically_increasing_id()).persist()
    try:
        if lines.isEmpty():
            return
        headers, records = split_headers(lines)
        texts = [r["_header"] for r in
                 headers.groupBy("_header").agg(F.min(F.struct("_mtime", "_path")).alias("_f"))
                 .orderBy("_f").collect()]
        previous = [n for n, _ in (store.latest(before=epoch) or [])]
        names = previous + [n for n in csvline.union_names(texts) if n not in previous]
        store.save(epoch, [(n, "string") for n in names])
        rows = csvline.parse_records(records, "_line", "_header", texts, keep=["_name"])
        out = rows.select(*[F.col(f"`{n}`") if n in rows.columns else F.lit(None).cast("string").alias(n)
                            for n in names],
                          F.col("_name").alias(cfg.file_name_col),
                          now.alias(cfg.ingested_at_col), utc_date(now).alias(cfg.ingested_date_col))
        out.write.mode("overwrite").parquet(f"{cfg.target}/{BATCH_PARTITION}={epoch}")
    finally:
        lines.unpersist()


def run(spark: SparkSession, cfg: CsvIngest, now: Column) -> int:
    """Drain unseen CSV files into bronze, then stop; returns micro-batches run."""
    count = {"batches": 0}

    def each(batch: DataFrame, epoch: int) -> None:
        process_batch(spark, cfg, batch, epoch, now)
        count["batches"] += 1

    query = (stream_lines(spark, cfg).writeStream.foreachBatch(each)
             .option("checkpointLocation", cfg.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return count["batches"]


def read_bronze(spark: SparkSession, cfg: CsvIngest) -> DataFrame:
    """The CSV bronze table under its latest stored header names."""
    columns = SchemaStore(spark, cfg.schema_dir).latest() or []
    ddl = ", ".join([f"`{n}` string" for n, _ in columns] +
                    [f"`{cfg.file_name_col}` string", f"`{cfg.ingested_at_col}` timestamp",
                     f"`{cfg.ingested_date_col}` date"])
    return spark.read.schema(ddl).parquet(cfg.target).drop(BATCH_PARTITION)
