"""Incremental JSON file ingest into an append-only bronze table.

A file stream delivers only files its checkpoint has not seen.  A streaming plan
has a fixed schema, so files are streamed as text and parsed in ``foreachBatch``,
where each micro-batch:

1. reads the schema stored by the previous micro-batch, or infers the first one
   (typed: from the earliest landing folder; untyped: every key as text, in order of
   first appearance);
2. admits keys it has not seen as new nullable columns, unless they equal a known
   column ignoring case, which are rescued instead.  Types come from the whole landing
   folder that brings a key, so they do not depend on how many files a trigger takes;
3. parses every line with rescue and overwrites its own output folder ``ingest_batch=<id>``;
4. stores the schema under its batch id.

A micro-batch without new keys takes one pass over its files.  Steps 3 and 4 depend only on the batch's files and the previous schema, so a
micro-batch replayed after a failure writes the same rows again: with the
checkpoint this gives each file exactly once in the table.  Readers use the
latest stored schema, so older files read NULL in columns added later.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions import jsonfit
from strata.functions.inference import collect_profiles, infer_type, key_profile, merge_key_order
from strata.operators.parsing import RESCUE_COL, parse_with_rescue
from strata.streaming.schema_store import SchemaStore
from strata.streaming.sinks import ANY_AGE

BATCH_PARTITION = "ingest_batch"


@dataclass
class JsonIngest:
    """Where a JSON ingest reads, writes and keeps its state."""

    source: str
    target: str
    checkpoint: str
    schema_dir: str
    typed: bool = True
    evolve: bool = True
    whole_file: bool = False
    max_files_per_trigger: int | None = None
    source_file_col: str = "_source_file"
    ingested_at_col: str = "_ingested_at"
    rescue_col: str = RESCUE_COL
    extra_options: dict = field(default_factory=dict)


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _typed_profile(batch: DataFrame, parsed: Column) -> dict[str, str]:
    types = {}
    for p in collect_profiles(key_profile(batch, parsed, []), []):
        dtype = infer_type(p.counts)
        if dtype is not None:
            types[p.key] = dtype
    return types


def key_order(batch: DataFrame, parsed: Column, known: list[str]) -> list[str]:
    """Known keys plus the batch's new keys, each placed after its predecessor in the
    file where it first appears (files in landing-time, then path order)."""
    profile = key_profile(batch, parsed, [], order_cols=[F.col("_mtime"), F.col("_path")])
    lowered = {k.lower() for k in known}
    fresh = sorted((p for p in collect_profiles(profile, []) if p.key.lower() not in lowered),
                   key=lambda p: p.first)
    paths = sorted({p.first[:2] for p in fresh})
    if not paths:
        return list(known)
    listed = batch.filter(F.col("_path").isin([p for _, p in paths])).select(
        "_mtime", "_path", F.map_keys(parsed).alias("_keys")).collect()
    files = [r["_keys"] for r in sorted(listed, key=lambda r: (r["_mtime"], r["_path"]))]
    return merge_key_order(list(known), files)


def next_schema(cfg: JsonIngest, batch: DataFrame,
                previous: list[tuple[str, str]] | None) -> list[tuple[str, str]]:
    """The schema a micro-batch parses with, given the stored one."""
    parsed = F.col("_obj") if "_obj" in batch.columns else jsonfit.parse_object(F.col("_text"))
    columns = list(previous or [])
    if previous is not None and not cfg.evolve:
        return columns
    if cfg.typed:
        return typed_schema(cfg, batch, parsed, columns, previous is None)
    return [(name, "string") for name in key_order(batch, parsed, [n for n, _ in columns])]


def typed_schema(cfg: JsonIngest, batch: DataFrame, parsed: Column, columns: list[tuple[str, str]],
                 first: bool) -> list[tuple[str, str]]:
    """``columns`` and those that the landing folders of a micro-batch add, in landing order.

    Only a folder with an unknown key is read as a whole.
    """
    placed = batch.withColumn("_folder", _folder(F.col("_path")))
    folders = placed.groupBy("_folder").agg(F.min("_mtime").alias("_first")).orderBy("_first", "_folder").collect()
    keys: dict[str, set[str]] = {}
    for p in collect_profiles(key_profile(placed, parsed, ["_folder"]), ["_folder"]):
        keys.setdefault(p.group[0], set()).add(p.key.lower())
    for folder in (r["_folder"] for r in folders):
        known = {n.lower() for n, _ in columns}
        if not first and (not cfg.evolve or keys.get(folder, set()) <= known):
            continue
        # Spark gives file paths in URL form.
        whole = batch.sparkSession.read.option("wholetext", str(cfg.whole_file).lower()).text(unquote(folder))
        for name, dtype in sorted(_typed_profile(whole, jsonfit.parse_object(F.col("value"))).items()):
            if first or name.lower() not in known:
                columns.append((name, dtype))
                known.add(name.lower())
        first = False
    return columns


def parse_batch(cfg: JsonIngest, batch: DataFrame, columns: list[tuple[str, str]],
                now: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows of one batch of files (``_text``, ``_path``) under ``columns``."""
    parsed = parse_with_rescue(batch, "_text", columns, keep=["_path", *keep],
                               rescue_col=cfg.rescue_col, untyped=not cfg.typed,
                               parsed_col="_obj" if "_obj" in batch.columns else None)
    names = [n for n, _ in columns]
    lineage = {cfg.source_file_col: F.col("_path"), cfg.ingested_at_col: now}
    cols = [lineage.pop(n).alias(n) if n in lineage else F.col(f"`{n}`") for n in names]
    cols.append(F.col(cfg.rescue_col))
    cols += [c.alias(n) for n, c in lineage.items()]
    return parsed.select(*cols, *keep)


def _unknown_key(columns: list[tuple[str, str]]) -> Column:
    """True for an object with a key that equals none of ``columns``, ignoring case."""
    known = [F.lit(n.lower()) for n, _ in columns]
    return F.exists(F.map_keys("_obj"), lambda k: ~F.lower(k).isin(*known)) if known else F.size("_obj") > 0


def process_batch(spark: SparkSession, cfg: JsonIngest, batch: DataFrame, epoch: int,
                  now: Column, memo: dict | None = None) -> None:
    """Parse and write one micro-batch.

    Most micro-batches bring no new key, so the rows are written under the stored schema
    in one pass that also looks for such keys.  Only if there are any, the schema is
    extended and the folder written again.  ``memo`` carries the schema from one micro-batch
    to the next within a run; the stored schema is read only when it is missing.
    """
    store = SchemaStore(spark, cfg.schema_dir)
    if memo is not None and memo.get("epoch") == epoch - 1:
        previous = memo["columns"]
    else:
        previous = store.latest(before=epoch)
    target = f"{cfg.target}/{BATCH_PARTITION}={epoch}"
    parsed = batch.withColumn("_obj", jsonfit.parse_object(F.col("_text")))
    columns = previous
    if previous is not None:
        seen = Observation()
        watched = parsed.observe(seen, F.count_if(_unknown_key(previous)).alias("extended"))
        parse_batch(cfg, watched, previous, now).write.mode("overwrite").parquet(target)
        if cfg.evolve and seen.get.get("extended", 1):
            columns = None
    if columns is None:
        staged = parsed.persist()
        try:
            columns = next_schema(cfg, staged, previous)
            if columns != previous:
                parse_batch(cfg, staged, columns, now).write.mode("overwrite").parquet(target)
        finally:
            staged.unpersist()
    store.save(epoch, columns)
    if memo is not None:
        memo.update(epoch=epoch, columns=columns)


def stream_files(spark: SparkSession, cfg: JsonIngest) -> DataFrame:
    """Unseen files under the source as a stream of text, path and modification time."""
    reader = (spark.readStream.format("text").option("wholetext", str(cfg.whole_file).lower())
              .option("maxFileAge", ANY_AGE))
    if cfg.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", cfg.max_files_per_trigger)
    for k, v in cfg.extra_options.items():
        reader = reader.option(k, v)
    raw = reader.load(cfg.source)
    out = raw.select(F.col("value").alias("_text"), F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_modification_time").alias("_mtime"))
    if cfg.whole_file:
        out = out.filter(F.col("_text") != "")
    return out


def run(spark: SparkSession, cfg: JsonIngest, now: Column) -> int:
    """Drain the backlog of unseen files into bronze, then stop; returns batches run."""
    count = {"batches": 0}
    memo: dict = {}

    def each(batch: DataFrame, epoch: int) -> None:
        process_batch(spark, cfg, batch, epoch, now, memo)
        count["batches"] += 1

    query = (stream_files(spark, cfg).writeStream.foreachBatch(each)
             .option("checkpointLocation", cfg.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return count["batches"]


def read_bronze(spark: SparkSession, cfg: JsonIngest) -> DataFrame:
    """The bronze table under its latest stored schema; older files read NULL in new columns."""
    columns = SchemaStore(spark, cfg.schema_dir).latest()
    if columns is None:
        raise FileNotFoundError(f"no ingest has committed into {cfg.target}")
    names = [n for n, _ in columns]
    fixed = {cfg.source_file_col: "string", cfg.ingested_at_col: "timestamp"}
    ddl = [f"`{n}` {fixed.get(n, t)}" for n, t in columns]
    ddl.append(f"`{cfg.rescue_col}` string")
    ddl += [f"`{n}` {t}" for n, t in fixed.items() if n not in names]
    df = spark.read.schema(", ".join(ddl)).parquet(cfg.target)
    return df.drop(BATCH_PARTITION)
