"""Earthquake medallion jobs: landing lines to bronze, quarantine, type 1 and type 2 silver.

Bronze is append-only and keeps every landed line, with typed columns, columns
admitted by schema evolution, rescued misfits and lineage.  Governed silver keeps
one row per event after a data contract removes rows with rescued data or an
unapproved sensor field.  Type 2 history records every tracked change.

The functions here take DataFrames; the query functions at the end take a
Spark session and the folder that holds the raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.clock import run_clock
from strata.operators import contracts, history, merge
from strata.operators.latest import desc_nulls_last, latest_per_key
from strata.operators.parsing import RESCUE_COL, parse_with_rescue
from strata.plans import quake_schema
from strata.sources.tables import read_table

KEY = "event_id"
SEQUENCE = "event_time"
TRACKED = ("magnitude", "depth_km", "event_time")
FORBIDDEN = ("UNAUTHORIZED_SENSOR_DATA",)
RISK = "AFTERSHOCK_RISK_SCORE"
# Business columns in the order reports show them; other admitted columns follow.
BUSINESS_ORDER = ("event_id", "title", "magnitude", "place", "event_time", "longitude",
                  "latitude", "depth_km", "tsunami_flag", "AFTERSHOCK_RISK_SCORE",
                  "UNAUTHORIZED_SENSOR_DATA")
LINEAGE = ("_source_file", "_ingested_at")
QUARANTINE_REASON = "Contract Violation: Type corruption or unapproved schema attributes detected"
MAGNITUDE_RULE = contracts.RowRule(
    "check_magnitude_range", "magnitude IS NULL OR (magnitude >= 0.0 AND magnitude <= 10.0)")
RENAMES = {"place": "location_name"}
# Tie-breakers after event time and landing order, all greater first, NULLs last.
TIE_BREAKERS = ("magnitude", "depth_km", "AFTERSHOCK_RISK_SCORE", "title", "place",
                "longitude", "latitude", "tsunami_flag")
# Helper columns the batch bronze frame carries for ordering and grouping.
HELPERS = ("file_name", "batch", "landed_at")


def ordered(columns: list[str], order: tuple[str, ...] = BUSINESS_ORDER) -> list[str]:
    """``columns`` with the known business columns first, in report order."""
    first = [c for c in order if c in columns]
    return first + [c for c in columns if c not in first]


def business_columns(df: DataFrame) -> list[str]:
    """Columns of a frame that carry event data, in report order."""
    skip = set(LINEAGE) | set(HELPERS) | {RESCUE_COL, "_updated_at", "valid_from",
                                          "valid_to", "is_current", "batch_order",
                                          "batch_run_time", "batch_landed_at"}
    return ordered([c for c in df.columns if c not in skip])


def parse_lines(landing: DataFrame, columns: list[tuple[str, str]],
                keep: tuple[str, ...] = HELPERS) -> DataFrame:
    """Landing lines parsed with the given schema; misfits and unknown keys rescued."""
    return parse_with_rescue(landing, "line", columns, keep=keep)


def bronze_from_landing(landing: DataFrame, now: Column,
                        schema: list[quake_schema.Column] | None = None) -> DataFrame:
    """Bronze rows for every landing line, computed in one batch pass.

    Gives the rows the incremental ingest appends (same parser, same evolved
    schema), plus the helper columns ``file_name``, ``batch`` and ``landed_at``.
    """
    schema = schema if schema is not None else quake_schema.evolve_schema(landing)
    cols = [(c.name, c.dtype) for c in schema]
    parsed = parse_lines(landing, cols)
    names = ordered([c.name for c in schema])
    return parsed.select(*names, RESCUE_COL, F.col("file_name").alias("_source_file"),
                         now.alias("_ingested_at"), *HELPERS)


def bronze_output(bronze: DataFrame) -> DataFrame:
    """Bronze as stored: business columns, rescue column and lineage."""
    return bronze.select(*business_columns(bronze), RESCUE_COL, *LINEAGE)


def _present(df: DataFrame, cols: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(c for c in cols if c in df.columns)


def latest_order(df: DataFrame, extra: tuple[str, ...] = ()) -> list[Column]:
    """Greatest event time first (NULL last), then later landing, greater file name,
    then the tie-breakers the frame has, greater first, NULLs last."""
    return [F.col(SEQUENCE).desc_nulls_last(), F.col("landed_at").desc_nulls_last(),
            F.col("file_name").desc_nulls_last(),
            *desc_nulls_last(*_present(df, TIE_BREAKERS + extra))]


def scd1_candidates(bronze: DataFrame, approved_only: bool, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per event (and per ``per`` group): the latest clean report."""
    rows = bronze.filter(F.col(RESCUE_COL).isNull() & F.col(KEY).isNotNull())
    if approved_only:
        rows = rows.filter(~contracts.violation(rows, RESCUE_COL, FORBIDDEN))
    return latest_per_key(rows, [*per, KEY], latest_order(rows))


def silver_columns(df: DataFrame) -> list[str]:
    """Silver keeps business columns without the forbidden field, and lineage."""
    return [c for c in business_columns(df) if c not in FORBIDDEN] + list(LINEAGE)


def scd1_silver(bronze: DataFrame, now: Column) -> DataFrame:
    """Type 1 silver from all bronze at once: one row per event, stamped ``_updated_at``."""
    chosen = scd1_candidates(bronze, approved_only=False)
    return chosen.select(*silver_columns(chosen), now.alias("_updated_at"))


def governed_rows(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(approved, rejected) under the contract."""
    return contracts.contract_split(bronze, RESCUE_COL, FORBIDDEN)


def quarantine_rows(bronze: DataFrame, now: Column) -> DataFrame:
    """Bronze rows that break the contract, with the fixed reason and the run time."""
    _, rejected = governed_rows(bronze)
    return contracts.quarantine(bronze_output(rejected), QUARANTINE_REASON, now)


def governed_silver_rows(bronze: DataFrame, now: Column) -> DataFrame:
    """Governed silver from all bronze: approved rows, latest per event, renamed, evolved."""
    chosen = scd1_candidates(bronze, approved_only=True)
    if RISK not in chosen.columns:
        chosen = chosen.withColumn(RISK, F.lit(None).cast("double"))
    out = chosen.select(*silver_columns(chosen), now.alias("_updated_at"))
    for old, new in RENAMES.items():
        out = contracts.rename_column(out, old, new)
    return out


def batch_candidates(bronze: DataFrame, batches: DataFrame, approved_only: bool) -> DataFrame:
    """Per landing batch and event, the batch's candidate, with batch order and run time."""
    chosen = scd1_candidates(bronze, approved_only=approved_only, per=("batch",))
    # The batch table is built from the batch list already on the driver: one row
    # per landing delivery, so its size is known before it is broadcast.
    return chosen.join(F.broadcast(batches), "batch")


def scd2_rows(bronze: DataFrame, batches: DataFrame) -> DataFrame:
    """Type 2 history after applying every landing batch in order (whole-history form)."""
    cand = batch_candidates(bronze, batches, approved_only=True)
    hist = history.scd2_history(cand, KEY, SEQUENCE, TRACKED, "batch_order", "batch_run_time")
    return hist.select(*silver_columns(hist), "valid_from", "valid_to", "is_current")


# ---------------------------------------------------------------- queries

def load_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landed earthquake lines under ``root``."""
    return read_table(spark, root, "quake_landing")


def load_bronze(spark: SparkSession, root: str, now: Column | None = None) -> DataFrame:
    """Bronze (with helper columns) for the landing table under ``root``."""
    return bronze_from_landing(load_landing(spark, root), now if now is not None else run_clock())


def parse_rescue_query(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines under the fixed first-batch schema, evolution off."""
    landing = load_landing(spark, root)
    cols = quake_schema.initial_schema(landing)
    parsed = parse_lines(landing, cols, keep=())
    return parsed.select(*ordered([n for n, _ in cols]), RESCUE_COL)


# What distinct_events returns: event_id is text when the line is a JSON object
# and the value a string or number, else NULL.
DISTINCT_EVENTS_SQL = """
WITH lines AS (
  SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
  FROM quake_landing)
SELECT CASE WHEN json_type(obj, '$."event_id"') = 'VARCHAR' THEN json_extract_string(obj, '$."event_id"')
            WHEN json_type(obj, '$."event_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract(obj, '$."event_id"')::VARCHAR END AS event_id,
       count(*) AS reports
FROM lines GROUP BY 1
"""


def distinct_events_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct event ids in bronze, NULL being one, with the number of reports each."""
    bronze = load_bronze(spark, root)
    return bronze.groupBy(KEY).agg(F.count(F.lit(1)).alias("reports"))


def rescued_keys_query(spark: SparkSession, root: str) -> DataFrame:
    """Rescued bronze data broken down by the top-level key that failed."""
    bronze = load_bronze(spark, root).filter(F.col(RESCUE_COL).isNotNull())
    keys = F.array_distinct(F.map_keys(F.from_json(RESCUE_COL, "map<string,string>")))
    return (bronze.select(F.explode(keys).alias("rescued_key"))
            .groupBy("rescued_key").agg(F.count(F.lit(1)).alias("rows")))


def batch_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Per landing batch: bronze, rescued, contract-violating and risk-scored rows."""
    bronze = load_bronze(spark, root)
    violator = contracts.violation(bronze, RESCUE_COL, FORBIDDEN)
    risk = F.col(RISK).isNotNull() if RISK in bronze.columns else F.lit(False)
    return bronze.groupBy("batch").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(RESCUE_COL).isNotNull()).alias("rescued_rows"),
        F.count_if(violator).alias("violator_rows"),
        F.count_if(risk).alias("with_risk_score"),
    )


def latest_per_event_query(spark: SparkSession, root: str) -> DataFrame:
    """Latest report of each event over all bronze rows, rescued rows included."""
    bronze = load_bronze(spark, root).filter(F.col(KEY).isNotNull())
    chosen = latest_per_key(bronze, [KEY], latest_order(bronze, FORBIDDEN + (RESCUE_COL,)))
    return chosen.select(*business_columns(chosen), RESCUE_COL)


def detect_changes_query(spark: SparkSession, root: str,
                         cutoff: str = "2026-03-16 00:00:00") -> DataFrame:
    """Events whose tracked values changed between silver as of ``cutoff`` (UTC) and later batches."""
    landing = load_landing(spark, root)
    batches = quake_schema.landing_batches(landing)
    bronze = bronze_from_landing(landing, run_clock(), quake_schema.evolve_schema(landing, batches))
    cut = F.to_timestamp(F.lit(cutoff + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    table = quake_schema.batch_table(spark, batches)
    # One row per landing delivery, built from the list already on the driver.
    tagged = bronze.join(F.broadcast(table.select("batch", "batch_landed_at")), "batch")
    before = tagged.filter(F.col("batch_landed_at") < cut)
    after = tagged.filter(F.col("batch_landed_at") >= cut)
    current = scd1_candidates(before, approved_only=False)
    source = scd1_candidates(after, approved_only=False)
    found = merge.detect_changes(source.select(*business_columns(source)),
                           current.select(KEY, *TRACKED), KEY, TRACKED)
    cols = [c for c in business_columns(source) if c not in FORBIDDEN]
    return found.select(*cols, "prev_magnitude", "prev_depth_km", "prev_event_time")


def scd2_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of the landing table after every batch (whole-history form)."""
    landing = load_landing(spark, root)
    batches = quake_schema.landing_batches(landing)
    bronze = bronze_from_landing(landing, run_clock(), quake_schema.evolve_schema(landing, batches))
    return scd2_rows(bronze, quake_schema.batch_table(spark, batches))


def scd2_status_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Total, current and expired versions in the type 2 history."""
    hist = scd2_rows_query(spark, root)
    return hist.agg(F.count(F.lit(1)).alias("total_versions"),
                    F.count_if(F.col("is_current")).alias("current_versions"),
                    F.count_if(~F.col("is_current")).alias("expired_versions"))


def event_version_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Per event: number of type 2 versions and the current tracked values."""
    hist = scd2_rows_query(spark, root)
    cur = F.col("is_current")
    return hist.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.when(cur, F.col("event_time"))).alias("current_event_time"),
        F.max(F.when(cur, F.col("magnitude"))).alias("current_magnitude"),
        F.max(F.when(cur, F.col("depth_km"))).alias("current_depth_km"),
    )


def history_as_of_query(spark: SparkSession, root: str,
                        as_of: str = "2026-03-20 00:00:00") -> DataFrame:
    """Each event's version valid at ``as_of`` (UTC); intervals are half-open."""
    hist = scd2_rows_query(spark, root)
    t = F.to_timestamp(F.lit(as_of + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    out = hist.filter(valid)
    return out.select(*business_columns(out), "valid_from", "valid_to", "is_current")


def late_reports_query(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: candidates the type 1 upsert inserts, replaces, ignores as late, or cannot decide."""
    landing = load_landing(spark, root)
    batches = quake_schema.landing_batches(landing)
    bronze = bronze_from_landing(landing, run_clock(), quake_schema.evolve_schema(landing, batches))
    cand = batch_candidates(bronze, quake_schema.batch_table(spark, batches), approved_only=True)
    labelled = history.scd1_outcomes(cand, KEY, SEQUENCE, "batch_order")
    o = F.col("outcome")
    return labelled.groupBy("batch").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(o == "inserted").alias("inserted"),
        F.count_if(o == "replaced").alias("replaced"),
        F.count_if(o == "late").alias("late"),
        F.count_if(o == "undecided").alias("undecided"),
    )


def key_uniqueness_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows against distinct event ids (NULL counted once) for bronze and type 1 silver."""
    now = run_clock()
    bronze = load_bronze(spark, root, now)
    silver = scd1_silver(bronze, now)

    def summary(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("total_rows"),
                      F.count_distinct(F.struct(KEY)).alias("distinct_keys")) \
            .select(F.lit(name).alias("table_name"), "total_rows", "distinct_keys",
                    (F.col("total_rows") == F.col("distinct_keys")).alias("is_unique"))

    return summary(bronze, "bronze").unionByName(summary(silver, "silver"))


def reconciliation_rows(bronze: DataFrame, silver: DataFrame, quarantined: DataFrame) -> DataFrame:
    """One row of counts: bronze, rescued, quarantined, dropped NULL-key and silver rows.

    Each table is counted in its own aggregate; the one-row results are stacked
    and summed, so no join is needed.
    """
    names = ["bronze_rows", "rescued_rows", "quarantined_rows", "null_key_rows", "silver_rows"]
    approved, _ = governed_rows(bronze)

    def part(df: DataFrame, **aggs: Column) -> DataFrame:
        return df.agg(*[aggs[n].alias(n) if n in aggs else F.lit(0).cast("bigint").alias(n)
                        for n in names])

    stacked = (part(bronze, bronze_rows=F.count(F.lit(1)),
                    rescued_rows=F.count_if(F.col(RESCUE_COL).isNotNull()))
               .unionByName(part(quarantined, quarantined_rows=F.count(F.lit(1))))
               .unionByName(part(approved, null_key_rows=F.count_if(F.col(KEY).isNull())))
               .unionByName(part(silver, silver_rows=F.count(F.lit(1)))))
    return stacked.agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
