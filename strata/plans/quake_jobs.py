"""Earthquake jobs that keep state: streaming bronze, governed silver, history, layout.

Every job writes under a work folder (see ``strata.session.work_dir``):

* ``zone/``        landing zone, files as they were landed;
* ``bronze/``      append-only bronze, one folder per micro-batch;
* ``state/``       stream checkpoint and stored schemas;
* ``quarantine/``, ``silver/``, ``history/``, ``bronze_compact/``  folder tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DoubleType, LongType, StringType,
                               StructField, StructType)

from strata.functions import jsonfit
from strata.functions.clock import run_clock
from strata.functions.inference import collect_profiles, infer_type, key_profile
from strata.operators import contracts, layout, merge
from strata.operators.joins import join_checked
from strata.operators.parsing import RESCUE_COL
from strata.plans import quake, quake_schema
from strata.session import setting, work_dir
from strata.sources.landing import land_files
from strata.sources.store import FolderTable
from strata.streaming import json_ingest
from strata.streaming.schema_store import SchemaStore

LAYOUT_COLS = ("event_id", "event_time")
# Files per micro-batch of the bronze stream, bounding the work of one batch.
FILES_PER_TRIGGER = 1000
# Up to so many folders are listed at once, without a Spark task for each: every run lists all landing folders.
LISTED_AT_ONCE = ("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
# Silver is stored in parts by a hash of the key; an upsert rewrites only those it touches.
SILVER_PARTS = 16
# The parts of type 2 history: versions that the first batch opened, and closed versions.
CURRENT, CLOSED = "current", "closed"
# Governed silver columns in report order.
SILVER_ORDER = ("event_id", "title", "magnitude", "location_name", "event_time", "longitude",
                "latitude", "depth_km", "tsunami_flag", "AFTERSHOCK_RISK_SCORE", "_source_file",
                "_ingested_at", "_updated_at")


@dataclass
class Workspace:
    """Folders of one earthquake pipeline."""

    root: str

    @property
    def zone(self) -> str:
        return f"{self.root}/zone"

    def ingest(self) -> json_ingest.JsonIngest:
        return json_ingest.JsonIngest(
            source=f"{self.zone}/landing/*", target=f"{self.root}/bronze",
            checkpoint=f"{self.root}/state/checkpoint", schema_dir=f"{self.root}/state/schema",
            typed=True, evolve=True, max_files_per_trigger=FILES_PER_TRIGGER)

    def table(self, spark: SparkSession, name: str) -> FolderTable:
        return FolderTable(spark, f"{self.root}/{name}")


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    """A fresh earthquake pipeline workspace under the shared folder."""
    return Workspace(work_dir(spark, job))


def land(landing: DataFrame, ws: Workspace) -> int:
    """Put landing rows back into the landing zone as the files they came from."""
    return land_files(landing, ws.zone, "file_name", "line", order_col="line_no",
                      mtime_col="landed_at")


def relative_file(ws: Workspace) -> Column:
    """The landed file name (relative to the landing zone) of a bronze row."""
    marker = ws.zone.rsplit("/", 2)[-2] + "/zone/"
    return F.substring_index(F.col("_source_file"), marker, -1)


def ingest(spark: SparkSession, ws: Workspace, now: Column) -> int:
    """Drain unseen landing files into bronze; returns the micro-batches run."""
    return json_ingest.run(spark, ws.ingest(), now)


def bronze_schema(spark: SparkSession, ws: Workspace) -> str:
    """The latest schema of stored bronze, with ``ingest_batch``."""
    columns = SchemaStore(spark, ws.ingest().schema_dir).latest()
    return ", ".join([f"`{n}` {t}" for n, t in columns] +
                     [f"`{RESCUE_COL}` string", "`_source_file` string", "`_ingested_at` timestamp",
                      f"`{json_ingest.BATCH_PARTITION}` int"])


def fresh_bronze(spark: SparkSession, ws: Workspace, delivered: DataFrame, files: int, after: int, through: int) -> DataFrame:
    """Bronze rows of the micro-batches ``after`` one and up to another, as ``read_bronze`` gives them.

    Only their own folders are listed, however many there are.  ``delivered`` holds the landing rows
    of as many ``files``.
    """
    target, part, ddl = ws.ingest().target, json_ingest.BATCH_PARTITION, bronze_schema(spark, ws)
    folders = [f"{target}/{part}={n}" for n in range(after + 1, through + 1)]
    stored = spark.read.schema(ddl).option("basePath", target).parquet(*folders) if folders else spark.createDataFrame([], ddl)
    names = delivered.select("file_name", "batch", "landed_at").distinct()
    return stored.withColumn("file_name", relative_file(ws)).join(merge.small_side(names, files), "file_name", "left")


def bronze_pieces(spark: SparkSession, ws: Workspace) -> list[DataFrame]:
    """Stored bronze under the latest schema (with ``ingest_batch``): the compacted part, if there is
    one, and the micro-batches after it."""
    cfg, ddl = ws.ingest(), bronze_schema(spark, ws)
    streamed = spark.read.schema(ddl).parquet(cfg.target)
    compacted = ws.table(spark, "bronze_compact")
    if not compacted.exists():
        return [streamed]
    old = spark.read.schema(ddl).parquet(compacted.location())
    return [old, streamed.filter(F.col(json_ingest.BATCH_PARTITION) > compacted.properties()["through"])]


def read_stored_bronze(spark: SparkSession, ws: Workspace) -> DataFrame:
    """All stored bronze rows, from few large files as far as it was compacted."""
    first, *rest = bronze_pieces(spark, ws)
    return first.unionByName(*rest) if rest else first


def read_bronze(spark: SparkSession, ws: Workspace, landing: DataFrame) -> DataFrame:
    """Stored bronze with the helper columns ``file_name``, ``batch`` and ``landed_at``.

    Landing time and batch come from the landing table's file list, joined on the
    landed file name; the file list is broadcast only under a counted size.
    """
    bronze = read_stored_bronze(spark, ws).withColumn("file_name", relative_file(ws))
    files = landing.select("file_name", "batch", "landed_at").distinct()
    return join_checked(bronze, files, "file_name", "left").drop(json_ingest.BATCH_PARTITION)


def staged_bronze(spark: SparkSession, ws: Workspace, root: str, now: Column) -> DataFrame:
    """Bronze parsed once from the landing table and written under the workspace.

    Jobs that act on bronze several times (quarantine, candidates, rule checks,
    counts) then read typed, column-pruned Parquet instead of parsing every
    landed line again; the written table also cuts the lineage.
    """
    path = f"{ws.root}/bronze_batch"
    quake.load_bronze(spark, root, now).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def bronze_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """Land the earthquake files, stream them into bronze, and return the bronze table."""
    landing = quake.load_landing(spark, root)
    ws = new_workspace(spark, "quake_bronze")
    land(landing, ws)
    ingest(spark, ws, run_clock())
    return quake.bronze_output(read_bronze(spark, ws, landing))


def _schema_rows(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


# What infer_schema returns, stated over the raw landing table.
INFER_SCHEMA_SQL = """
WITH first_batch AS (
  SELECT batch FROM quake_landing GROUP BY batch ORDER BY min(landed_at), batch LIMIT 1),
objects AS (
  SELECT line FROM quake_landing WHERE batch = (SELECT batch FROM first_batch)
    AND json_valid(line) AND json_type(line) = 'OBJECT'),
pairs AS (
  SELECT k, json_type(line, '$."' || replace(k, '"', '\\"') || '"') AS t
  FROM (SELECT line, unnest(json_keys(line)) AS k FROM objects)),
kinds AS (
  SELECT k,
         count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) AS n_int,
         count(*) FILTER (WHERE t = 'DOUBLE') AS n_num,
         count(*) FILTER (WHERE t = 'BOOLEAN') AS n_bool,
         count(*) FILTER (WHERE t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'NULL')) AS n_other
  FROM pairs GROUP BY k)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS ordinal, k AS column_name,
       CASE WHEN n_other = 0 AND n_bool = 0 AND n_num = 0 THEN 'BIGINT'
            WHEN n_other = 0 AND n_bool = 0 THEN 'DOUBLE'
            WHEN n_other = 0 AND n_int = 0 AND n_num = 0 THEN 'BOOLEAN'
            ELSE 'STRING' END AS data_type
FROM kinds WHERE n_int + n_num + n_bool + n_other > 0
"""


def infer_schema_query(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The landing schema inferred once from the first batch and stored for later runs.

    Runs that name the same ``state`` folder reuse the schema that the first of them stored.
    """
    landing = quake.load_landing(spark, root)
    store = SchemaStore(spark, state or f"{new_workspace(spark, 'quake_schema').root}/state/schema")
    cols = store.latest()
    if cols is None:
        cols = quake_schema.initial_schema(landing)
        store.save(0, cols)
    return _schema_rows(spark, [(i + 1, n, t.upper()) for i, (n, t) in enumerate(cols)],
                        "ordinal int, column_name string, data_type string")


def schema_evolution_query(spark: SparkSession, root: str) -> DataFrame:
    """Each final bronze column, its type and the landing batch that brought it."""
    cols = quake_schema.evolve_schema(quake.load_landing(spark, root))
    return _schema_rows(spark, [(i + 1, c.name, c.dtype.upper(), c.first_batch)
                                for i, c in enumerate(cols)],
                        "ordinal int, column_name string, data_type string, first_batch string")


# Spark types of the inferred column types.
SPARK_TYPES: dict[str, DataType] = {"bigint": LongType(), "double": DoubleType(),
                                    "boolean": BooleanType(), "string": StringType()}


# What enforce_schema reports, stated over the raw landing table.
ENFORCE_SCHEMA_SQL = """
WITH batches AS (
  SELECT batch, min(landed_at) AS first_landed_at FROM quake_landing GROUP BY batch),
first_batch AS (
  SELECT batch FROM batches ORDER BY first_landed_at, batch LIMIT 1),
pairs AS (
  SELECT batch, k, json_type(line, '$."' || replace(k, '"', '\\"') || '"') AS t
  FROM (SELECT batch, line, unnest(json_keys(line)) AS k FROM quake_landing
        WHERE json_valid(line) AND json_type(line) = 'OBJECT')),
kinds AS (
  SELECT batch, k,
         count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) AS n_int,
         count(*) FILTER (WHERE t = 'DOUBLE') AS n_num,
         count(*) FILTER (WHERE t = 'BOOLEAN') AS n_bool,
         count(*) FILTER (WHERE t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'NULL')) AS n_other
  FROM pairs GROUP BY batch, k),
typed AS (
  SELECT batch, k,
         CASE WHEN n_other = 0 AND n_bool = 0 AND n_num = 0 THEN 'BIGINT'
              WHEN n_other = 0 AND n_bool = 0 THEN 'DOUBLE'
              WHEN n_other = 0 AND n_int = 0 AND n_num = 0 THEN 'BOOLEAN'
              ELSE 'STRING' END AS dtype
  FROM kinds WHERE n_int + n_num + n_bool + n_other > 0),
target AS (
  SELECT k, dtype AS target_type FROM typed WHERE batch = (SELECT batch FROM first_batch)),
compared AS (
  SELECT typed.batch, typed.k, typed.dtype, target.target_type
  FROM typed LEFT JOIN target ON typed.k = target.k),
report AS (
  SELECT batches.batch,
         string_agg(compared.k, ',' ORDER BY compared.k)
           FILTER (WHERE compared.k IS NOT NULL AND compared.target_type IS NULL) AS extra_columns,
         string_agg(compared.k, ',' ORDER BY compared.k)
           FILTER (WHERE compared.target_type IS NOT NULL AND compared.dtype <> compared.target_type
                   AND NOT (compared.dtype = 'BIGINT' AND compared.target_type = 'DOUBLE')) AS retyped_columns
  FROM batches LEFT JOIN compared ON batches.batch = compared.batch
  GROUP BY batches.batch)
SELECT batch, extra_columns, retyped_columns,
       extra_columns IS NULL AND retyped_columns IS NULL AS accepted
FROM report
"""


def _struct(types: dict[str, str]) -> StructType:
    return StructType([StructField(n, SPARK_TYPES[t]) for n, t in sorted(types.items())])


def enforce_schema_query(spark: SparkSession, root: str) -> DataFrame:
    """Each landing batch checked against the stored schema; mismatched batches refused.

    A batch's own schema follows the inference rules on that batch alone; it is
    refused when it has columns the stored schema lacks or a different type
    (a bigint batch value into a double column is allowed).  Accepted batches are
    written to a table under the stored schema; a refused batch writes nothing.
    """
    landing = quake.load_landing(spark, root)
    batches = quake_schema.landing_batches(landing)
    profile = key_profile(landing, jsonfit.parse_object(F.col("line")), ["batch"])
    per_batch: dict[str, dict[str, str]] = {b.name: {} for b in batches}
    for p in collect_profiles(profile, ["batch"]):
        dtype = infer_type(p.counts)
        if dtype is not None:
            per_batch[p.group[0]][p.key] = dtype
    target = _struct(per_batch[batches[0].name]) if batches else StructType([])
    report = []
    for b in batches:
        extra, retyped = contracts.compare_schema(_struct(per_batch[b.name]), target,
                                                  widen={"double": {"bigint"}})
        report.append((b.name, ",".join(extra) or None, ",".join(retyped) or None,
                       not extra and not retyped))
    accepted = [name for name, _, _, ok in report if ok]
    columns = [(f.name, f.dataType.simpleString()) for f in target.fields]
    rows = quake.parse_lines(landing.filter(F.col("batch").isin(accepted)), columns, keep=())
    ws = new_workspace(spark, "quake_enforced")
    ws.table(spark, "bronze").replace(
        rows.select(*quake.ordered([n for n, _ in columns]), RESCUE_COL))
    return spark.createDataFrame(
        report, "batch string, extra_columns string, retyped_columns string, accepted boolean")


# ------------------------------------------------------------- governed silver

def write_quarantine(spark: SparkSession, ws: Workspace, bronze: DataFrame, now: Column) -> DataFrame:
    """Replace the quarantine table with every violating bronze row (also when none)."""
    return ws.table(spark, "quarantine").replace(quake.quarantine_rows(bronze, now))


def governed_upsert(spark: SparkSession, ws: Workspace, candidates: DataFrame,
                    now: Column, progress: dict | None = None) -> DataFrame:
    """Evolving type 1 upsert of per-event candidates into governed silver.

    Renames stored ``place`` to ``location_name`` once, drops a stored
    ``_row_num``, records the magnitude rule once, checks the rule before the
    write and fails the run (keeping the previous silver) if a row breaks it.
    ``progress`` is recorded with the new state (what the run has applied).
    """
    table = ws.table(spark, "silver")
    source = candidates.select(*quake.silver_columns(candidates), now.alias("_updated_at"))
    if quake.RISK not in source.columns:
        source = source.withColumn(quake.RISK, F.lit(None).cast("double"))
    for old, new in quake.RENAMES.items():
        source = contracts.rename_column(source, old, new)
    source = source.select(*quake.ordered(source.columns, SILVER_ORDER))
    part = F.pmod(F.xxhash64(quake.KEY), F.lit(SILVER_PARTS)).cast("string")
    props = {**contracts.add_rule(table.properties(), quake.MAGNITUDE_RULE), **(progress or {})}
    # New rows do not follow an earlier layout.
    props.pop("clustered_by", None)
    rules = contracts.rules_of(props)
    # One pass over the rows to be written: their count, their parts and each rule's violations.
    checks = source.agg(F.count(F.lit(1)).alias("n"), F.collect_set(part).alias("parts"),
                        *[F.count_if(~r.passes()).alias(f"v{i}") for i, r in enumerate(rules)]).collect()[0]
    for i, rule in enumerate(rules):
        if checks[f"v{i}"]:
            raise ValueError(f"{checks[f'v{i}']} rows break {rule.name}: {rule.predicate}")
    # A table without parts, or with a column under its old name, is written whole once.
    whole = table.exists() and (not table.parts() or bool({*quake.RENAMES, "_row_num"} & set(table.schema().names)))
    if table.exists():
        current = table.read(None if whole else checks["parts"])
        for old, new in quake.RENAMES.items():
            current = contracts.rename_column(current, old, new)
        current = contracts.drop_column(current, "_row_num")
    else:
        current = spark.createDataFrame([], source.schema)
    # An upsert that touches most parts writes changes; the parts are older than those, so later ones do too.
    small = not whole and table.takes_changes() and (
        table.CHANGES in table.parts() or 2 * len(checks["parts"]) > SILVER_PARTS)
    if small:
        current = table.read_for_changes(merge.small_side(source.select(quake.KEY), checks["n"]))
    state = merge.scd1_upsert(current, source, quake.KEY, quake.SEQUENCE, evolve=True,
                              source_rows=None if small else checks["n"])
    for rule in rules:
        state = rule.guard(state)
    if small:
        table.add_changes(state.withColumn(table.PART, F.lit(table.CHANGES)), props)
    else:
        whole = whole or not table.exists()
        table.replace_parts(state.withColumn(table.PART, part).hint("rebalance", table.PART), props, whole=whole, key=quake.KEY)
    return table.read()


def governed_run(spark: SparkSession, ws: Workspace, bronze: DataFrame,
                 now: Column) -> tuple[DataFrame, DataFrame]:
    """Quarantine violators and upsert approved rows; returns (silver, quarantine)."""
    quarantined = write_quarantine(spark, ws, bronze, now)
    candidates = quake.scd1_candidates(bronze, approved_only=True)
    silver = governed_upsert(spark, ws, candidates, now)
    return silver, quarantined


def governed_silver_query(spark: SparkSession, root: str) -> DataFrame:
    """Contract split of all bronze, quarantine, and governed type 1 silver."""
    now = run_clock()
    ws = new_workspace(spark, "quake_governed")
    silver, _ = governed_run(spark, ws, staged_bronze(spark, ws, root, now), now)
    return silver.select(*quake.ordered(silver.columns, SILVER_ORDER))


def magnitude_check_query(spark: SparkSession, root: str) -> DataFrame:
    """The magnitude rule checked against the rows bound for governed silver, before the write.

    The rule is stored with the table; rows that break it are reported and nothing is written.
    """
    now = run_clock()
    ws = new_workspace(spark, "quake_magnitude")
    candidates = ws.table(spark, "candidates").replace(
        quake.scd1_candidates(staged_bronze(spark, ws, root, now), approved_only=True))
    report = quake.MAGNITUDE_RULE.report(candidates).collect()[0]
    if not report["violations"]:
        governed_upsert(spark, ws, candidates, now)
    return spark.createDataFrame([report], "constraint_name string, predicate string, rows_checked bigint, violations bigint")


def quarantine_query(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows breaking the contract, stored with a fixed reason and the run time."""
    now = run_clock()
    ws = new_workspace(spark, "quake_quarantine")
    return write_quarantine(spark, ws, quake.load_bronze(spark, root, now), now)


def reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts of one governed run: bronze, rescued, quarantined, dropped NULL-key, silver."""
    now = run_clock()
    ws = new_workspace(spark, "quake_reconcile")
    bronze = staged_bronze(spark, ws, root, now)
    silver, quarantined = governed_run(spark, ws, bronze, now)
    return quake.reconciliation_rows(bronze, silver, quarantined)


def silver_scd1_query(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 silver upserted from all bronze into a table created empty first."""
    now = run_clock()
    ws = new_workspace(spark, "quake_scd1")
    bronze = staged_bronze(spark, ws, root, now)
    chosen = quake.scd1_candidates(bronze, approved_only=False)
    source = chosen.select(*quake.silver_columns(chosen), now.alias("_updated_at"))
    table = ws.table(spark, "silver")
    table.create_if_missing(source.schema)
    current = table.read()
    source = contracts.align_columns(source, current.columns, quake.RENAMES)
    staged = ws.table(spark, "staging").replace(source)
    state = merge.scd1_upsert(current, staged, quake.KEY, quake.SEQUENCE,
                              source_rows=staged.count())
    return table.replace(state)


# ------------------------------------------------------------------ history

def scd2_incremental(spark: SparkSession, ws: Workspace, bronze: DataFrame,
                     batches: list[quake_schema.Batch]) -> DataFrame:
    """Apply landing batches one at a time to type 2 history; one write per batch.

    The per-batch candidates of every batch are chosen in one pass and staged
    partitioned by batch order, so each step reads only its own partition.  A step
    looks up the current versions of its own events and writes what it closes and
    opens; versions that it closes are never written again.
    """
    table = ws.table(spark, "history")
    staged_at = f"{ws.root}/candidates"
    cand = quake.batch_candidates(bronze, quake_schema.batch_table(spark, batches),
                                  approved_only=True)
    cand.select(*quake.silver_columns(cand), "batch_order", "batch_run_time").hint("rebalance", "batch_order") \
        .write.mode("error").partitionBy("batch_order").parquet(staged_at)
    staged = spark.read.parquet(staged_at)
    sizes = {r["batch_order"]: r["count"] for r in staged.groupBy("batch_order").count().collect()}
    # A column, as Spark compiles the steps anew for every other literal.
    now = F.col("batch_run_time")

    def initialize(rows: DataFrame) -> None:
        opened = merge.scd2_initialize(rows, now).drop("batch_order", "batch_run_time")
        table.replace_parts(opened.withColumn(table.PART, F.lit(CURRENT)), growing=(CLOSED,), whole=True, key=quake.KEY)

    for b in batches:
        if b.order not in sizes:
            continue
        rows = staged.filter(F.col("batch_order") == b.order)
        if not table.exists():
            initialize(rows)
            continue
        current = table.read_for_changes(merge.small_side(rows.select(quake.KEY), sizes[b.order]))
        state = merge.scd2_apply(current, rows, quake.KEY, quake.SEQUENCE, quake.TRACKED, now)
        table.add_changes(state.withColumn(table.PART, F.when(F.col("is_current"), table.CHANGES).otherwise(CLOSED)))
    if not table.exists():
        initialize(staged)
    return table.read()


def silver_scd2_query(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history built batch by batch in landing order."""
    landing = quake.load_landing(spark, root)
    batches = quake_schema.landing_batches(landing)
    bronze = quake.bronze_from_landing(landing, run_clock(),
                                       quake_schema.evolve_schema(landing, batches))
    ws = new_workspace(spark, "quake_scd2")
    hist = scd2_incremental(spark, ws, bronze, batches)
    return hist.select(*quake.silver_columns(hist), "valid_from", "valid_to", "is_current")


# ------------------------------------------------------------------- layout

def compact_bronze(spark: SparkSession, ws: Workspace, target_bytes: int = layout.TARGET_FILE_BYTES) -> bool:
    """Rewrite the stream's many small files as few; readers take the new ones from then on.

    Returns whether it wrote anything: a table that is compact already is left alone.  The small
    files stay where the stream put them, and later micro-batches are read beside the new files.
    """
    sizes = [layout.table_size(piece) for piece in bronze_pieces(spark, ws)]
    n = layout.target_file_count(sum(size for _, size in sizes), target_bytes)
    if sum(files for files, _ in sizes) <= n:
        return False
    through = _last_epoch(SchemaStore(spark, ws.ingest().schema_dir))
    ws.table(spark, "bronze_compact").replace(layout.compact(read_stored_bronze(spark, ws), n), {"through": through})
    return True


def compact_query(spark: SparkSession, root: str,
                  target_bytes: int = layout.TARGET_FILE_BYTES) -> DataFrame:
    """Bronze after its many small files were rewritten as few, with the same rows."""
    landing = quake.load_landing(spark, root)
    ws = new_workspace(spark, "quake_compact")
    land(landing, ws)
    ingest(spark, ws, run_clock())
    compact_bronze(spark, ws, target_bytes)
    return quake.bronze_output(read_bronze(spark, ws, landing))


def optimize_table(table: FolderTable, target_bytes: int = layout.TARGET_FILE_BYTES) -> DataFrame:
    """Cluster a table by the layout columns, so that its readers skip files; a table that is laid
    out already is left alone."""
    df = table.read()
    files, size = layout.table_size(df)
    n = layout.target_file_count(size, target_bytes)
    props = table.properties()
    if props.get("clustered_by") == list(LAYOUT_COLS) and files <= n:
        return df
    return table.replace(layout.cluster(df, LAYOUT_COLS, n), properties={**props, "clustered_by": list(LAYOUT_COLS)})


def optimized_silver(spark: SparkSession, root: str) -> DataFrame:
    """Governed silver of the landing table, clustered by the layout columns."""
    now = run_clock()
    ws = new_workspace(spark, "quake_optimize")
    governed_run(spark, ws, staged_bronze(spark, ws, root, now), now)
    return optimize_table(ws.table(spark, "silver"))


def table_optimize_query(spark: SparkSession, root: str) -> DataFrame:
    """Governed silver rewritten into few files of disjoint, sorted (event_id, event_time) ranges."""
    return optimized_silver(spark, root)


def file_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Per data file of optimized silver: bytes, rows and the layout column ranges."""
    return layout.file_stats(optimized_silver(spark, root), LAYOUT_COLS)


def time_range_lookup_query(spark: SparkSession, root: str, start: int = 1773100800000,
                            end: int = 1773187200000) -> DataFrame:
    """Optimized silver rows with ``start <= event_time < end`` (epoch milliseconds)."""
    df = optimized_silver(spark, root)
    hit = df.filter((F.col("event_time") >= start) & (F.col("event_time") < end))
    skip = set(quake.LINEAGE) | {"_updated_at"}
    return hit.select(*[c for c in quake.ordered(hit.columns, SILVER_ORDER) if c not in skip])


# --------------------------------------------------------------- medallion

def medallion_run(spark: SparkSession, ws: Workspace, landing: DataFrame,
                  batches: list[quake_schema.Batch]) -> DataFrame:
    """One scheduled run per landing batch: land, ingest, quarantine, upsert.

    Bronze is append-only, so a run reads only the micro-batches appended since
    the last applied run (partition pruning on the batch id).  Silver records the
    last applied landing batch and bronze batch id, so a restart skips the runs
    already applied and a run that stopped between its bronze and silver writes
    is completed from bronze.  The quarantine of a run is every violating bronze
    row so far: the previous set, re-stamped with this run's time, plus the new
    violators, which reads the small quarantine table instead of all of bronze.  It
    records the bronze batch id too, so a run repeated after a stop adds none twice.
    """
    cfg = ws.ingest()
    store = SchemaStore(spark, cfg.schema_dir)
    quarantine = ws.table(spark, "quarantine")
    silver = ws.table(spark, "silver")
    done = silver.properties() if silver.exists() else {}
    for b in batches:
        if b.order <= done.get("applied_order", -1):
            continue
        now = run_clock()
        delivered = landing.filter(F.col("batch") == b.name)
        files = land(delivered, ws)
        ingest(spark, ws, now)
        after = _last_epoch(store)
        fresh = fresh_bronze(spark, ws, delivered, files, done.get("bronze_epoch", -1), after)
        held = quarantine.properties().get("bronze_epoch", -1) if quarantine.exists() else -1
        violators = quake.quarantine_rows(
            fresh.filter(F.col(json_ingest.BATCH_PARTITION) > held).drop(json_ingest.BATCH_PARTITION), now)
        fresh = fresh.drop(json_ingest.BATCH_PARTITION)
        if quarantine.exists():
            violators = quarantine.read().withColumn("_quarantined_at", now) \
                .unionByName(violators, allowMissingColumns=True)
        quarantine.replace(violators, {"bronze_epoch": after})
        done = {"applied_order": b.order, "applied_batch": b.name, "bronze_epoch": after}
        governed_upsert(spark, ws, quake.scd1_candidates(fresh, approved_only=True), now, done)
    state = silver.read()
    return state.select(*quake.ordered(state.columns, SILVER_ORDER))


def _last_epoch(store: SchemaStore) -> int:
    epoch = store.latest_epoch()
    return -1 if epoch is None else epoch


def medallion_run_query(spark: SparkSession, root: str) -> DataFrame:
    """Landing to bronze, quarantine and governed silver, one run per landing batch."""
    landing = quake.load_landing(spark, root)
    batches = quake_schema.landing_batches(landing)
    ws = new_workspace(spark, "quake_medallion")
    with setting(spark, *LISTED_AT_ONCE):
        return medallion_run(spark, ws, landing, batches)
