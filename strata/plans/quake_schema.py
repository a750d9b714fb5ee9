"""Earthquake landing schema: inference from the first batch and batch-by-batch evolution.

Landing rows are lines of landed JSON files, each in a landing batch (its folder).
Batches are ordered by the earliest landing time of their files, then by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import jsonfit
from strata.functions.inference import collect_profiles, infer_type, key_profile


@dataclass(frozen=True)
class Batch:
    name: str
    first_landed_at: object
    last_landed_at: object
    order: int


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    first_batch: str


def landing_batches(landing: DataFrame, batch_col: str = "batch",
                    time_col: str = "landed_at") -> list[Batch]:
    """Landing batches in landing order (one row per batch reaches the driver)."""
    rows = (landing.groupBy(batch_col)
            .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
            .orderBy("first", batch_col).collect())
    return [Batch(r[batch_col], r["first"], r["last"], i) for i, r in enumerate(rows)]


def batch_table(spark, batches: list[Batch]) -> DataFrame:
    """The batch list as a small frame: batch, batch_order, batch_landed_at, batch_run_time."""
    return spark.createDataFrame(
        [(b.name, b.order, b.first_landed_at, b.last_landed_at) for b in batches],
        "batch string, batch_order int, batch_landed_at timestamp, batch_run_time timestamp")


def infer_batch_schema(lines: DataFrame, text_col: str = "line") -> list[tuple[str, str]]:
    """Schema of one batch: every top-level key with a non-null value, sorted by code point.

    ``bigint`` when all values are integer literals, ``double`` when all are numbers,
    ``boolean`` when all are booleans, ``string`` otherwise.  Lines that are not
    JSON objects are ignored; keys differing only in case are separate.
    """
    profile = key_profile(lines, jsonfit.parse_object(F.col(text_col)), [])
    out = []
    for p in collect_profiles(profile, []):
        dtype = infer_type(p.counts)
        if dtype is not None:
            out.append((p.key, dtype))
    return sorted(out)


def initial_schema(landing: DataFrame, batches: list[Batch] | None = None) -> list[tuple[str, str]]:
    """The stored schema: inferred once from the first landing batch."""
    batches = batches or landing_batches(landing)
    if not batches:
        return []
    return infer_batch_schema(landing.filter(F.col("batch") == batches[0].name))


def evolve_schema(landing: DataFrame, batches: list[Batch] | None = None,
                  text_col: str = "line") -> list[Column]:
    """Columns after every batch: initial columns, then keys added batch by batch.

    A later batch adds each key that is not yet a column and not equal, ignoring
    case, to one, typed from that batch's values; a key whose values are all null
    waits.  Known columns keep their type.  The profile that drives this is one
    aggregate over all lines, with a row per batch and key.
    """
    batches = batches or landing_batches(landing)
    if not batches:
        return []
    profile = key_profile(landing, jsonfit.parse_object(F.col(text_col)), ["batch"])
    by_batch: dict[str, list[tuple[str, str]]] = {}
    for p in collect_profiles(profile, ["batch"]):
        dtype = infer_type(p.counts)
        if dtype is not None:
            by_batch.setdefault(p.group[0], []).append((p.key, dtype))
    columns = [Column(n, t, batches[0].name) for n, t in sorted(by_batch.get(batches[0].name, []))]
    for b in batches[1:]:
        known = {c.name.lower() for c in columns}
        for name, dtype in sorted(by_batch.get(b.name, [])):
            if name.lower() not in known:
                columns.append(Column(name, dtype, b.name))
                known.add(name.lower())
    return columns
