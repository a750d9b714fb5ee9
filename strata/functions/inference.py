"""Schema inference over parsed JSON objects.

The work is a distributed aggregate: every object is exploded into its keys, each
value is classified by JSON type, and counts per key (and per group, such as a
landing batch) are combined map-side before the shuffle.  Only the small profile,
one row per key and group, reaches the driver, where the type rule is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.jsonfit import kind

KINDS = ("integer", "number", "boolean", "string", "array", "object")


@dataclass(frozen=True)
class KeyProfile:
    """How often each JSON type occurs under one key within one group."""

    group: tuple
    key: str
    counts: dict
    first: tuple

    def inferred_type(self, allow_boolean: bool = True) -> str | None:
        return infer_type(self.counts, allow_boolean)


def infer_type(counts: dict, allow_boolean: bool = True) -> str | None:
    """Column type from JSON type counts; None when every value is null.

    All integer literals give ``bigint``; numbers, some not integers, ``double``;
    all booleans ``boolean`` (when allowed); anything else or any mix ``string``.
    """
    present = {k for k in KINDS if (counts.get(k) or 0) > 0}
    if not present:
        return None
    if present == {"integer"}:
        return "bigint"
    if present <= {"integer", "number"}:
        return "double"
    if present == {"boolean"} and allow_boolean:
        return "boolean"
    return "string"


def key_profile(df: DataFrame, parsed: Column, group_cols: list[str],
                order_cols: list[Column] | None = None) -> DataFrame:
    """Per group and exact key: row count per JSON type and the first occurrence.

    ``order_cols`` orders the objects (for example landing time, then file name);
    ``first`` is the smallest ``(order..., position in the object)`` where the key
    occurs, so keys can be listed in order of first appearance.
    """
    order_cols = order_cols or []
    exploded = df.select(
        *group_cols,
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.posexplode(parsed).alias("_pos", "_key", "_value"),
    ).withColumn("_kind", kind("_value"))
    aggs = [F.count_if(F.col("_kind") == k).alias(k) for k in KINDS]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    if not order_cols:
        # Counts only: a plain hash aggregate with map-side combine.
        profile = exploded.groupBy(*group_cols, "_key").agg(*aggs)
        return profile.withColumn("_first", F.lit(None).cast("struct<_pos:int>"))
    first = F.min(F.struct(*[F.col(f"_o{i}") for i in range(len(order_cols))], F.col("_pos")))
    return exploded.groupBy(*group_cols, "_key").agg(*aggs, first.alias("_first"))


def collect_profiles(profile: DataFrame, group_cols: list[str]) -> list[KeyProfile]:
    """Bring a key profile to the driver; its size is keys times groups."""
    out = []
    for row in profile.collect():
        first = tuple(row["_first"]) if row["_first"] is not None else ()
        out.append(KeyProfile(
            group=tuple(row[g] for g in group_cols),
            key=row["_key"],
            counts={**{k: row[k] for k in KINDS}, "rows": row["_rows"]},
            first=first,
        ))
    return out


def merge_key_order(known: list[str], files: list[list[str]]) -> list[str]:
    """Columns after meeting ``files`` (key lists in landing order) with ``known`` ones.

    A key not yet known, ignoring case, is placed right after the key that
    precedes it in the file where it first appears (or first, when nothing
    precedes it), so every file's own key order is kept.
    """
    order = list(known)
    lower = [k.lower() for k in order]
    for keys in files:
        prev = None
        for key in keys:
            low = key.lower()
            if low not in lower:
                at = lower.index(prev) + 1 if prev is not None else 0
                order.insert(at, key)
                lower.insert(at, low)
            prev = low
    return order
