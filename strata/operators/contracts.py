"""Data contracts, quarantine, named row rules and schema changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def violation(df: DataFrame, rescue_col: str, forbidden_cols: Sequence[str]) -> Column:
    """True for rows with rescued data or a non-NULL forbidden column.

    A forbidden column the frame does not have is no violation.
    """
    test = F.col(rescue_col).isNotNull() if rescue_col in df.columns else F.lit(False)
    for c in forbidden_cols:
        if c in df.columns:
            test = test | F.col(f"`{c}`").isNotNull()
    return test


def contract_split(df: DataFrame, rescue_col: str,
                   forbidden_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(approved, rejected): one predicate and its negation, so no row is lost or doubled."""
    bad = violation(df, rescue_col, forbidden_cols)
    return df.filter(~bad), df.filter(bad)


def quarantine(rejected: DataFrame, reason: str, now: Column,
               reason_col: str = "_quarantine_reason",
               time_col: str = "_quarantined_at") -> DataFrame:
    """Rejected rows, whole, with one fixed reason and the run time."""
    return rejected.withColumns({reason_col: F.lit(reason), time_col: now.cast("timestamp")})


@dataclass(frozen=True)
class RowRule:
    """A named row rule; a row passes unless the predicate is false (NULL passes)."""

    name: str
    predicate: str

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(True))

    def report(self, df: DataFrame) -> DataFrame:
        """One row: rule name, predicate, rows checked and violations."""
        return df.agg(F.count(F.lit(1)).alias("rows_checked"),
                      F.count_if(~self.passes()).alias("violations")) \
            .select(F.lit(self.name).alias("constraint_name"),
                    F.lit(self.predicate).alias("predicate"), "rows_checked", "violations")

    def guard(self, df: DataFrame) -> DataFrame:
        """``df`` with a check that fails the job on the first violating row."""
        message = f"row rule {self.name} violated: {self.predicate}"
        return df.filter(F.when(self.passes(), F.lit(True))
                         .otherwise(F.raise_error(F.lit(message)).cast("boolean")))


def add_rule(properties: dict, rule: RowRule) -> dict:
    """Table properties with ``rule`` recorded; adding the same rule again is a no-op."""
    rules = dict(properties.get("constraints", {}))
    rules[rule.name] = rule.predicate
    return {**properties, "constraints": rules}


def rules_of(properties: dict) -> list[RowRule]:
    return [RowRule(n, p) for n, p in sorted(properties.get("constraints", {}).items())]


class SchemaMismatch(ValueError):
    """A write whose columns do not match the stored table."""


def compare_schema(incoming: StructType, stored: StructType,
                   widen: dict[str, set[str]] | None = None) -> tuple[list[str], list[str]]:
    """(extra columns, retyped columns), each sorted; names compare exactly.

    ``widen`` lists allowed type changes, as stored type name to incoming type
    names (for example a ``bigint`` batch value into a ``double`` column).
    """
    widen = widen or {}
    stored_types = {f.name: f.dataType for f in stored.fields}
    extra, retyped = [], []
    for f in incoming.fields:
        if f.name not in stored_types:
            extra.append(f.name)
            continue
        target: DataType = stored_types[f.name]
        if f.dataType != target and f.dataType.simpleString() not in widen.get(target.simpleString(), set()):
            retyped.append(f.name)
    return sorted(extra), sorted(retyped)


def enforce_schema(df: DataFrame, stored: StructType,
                   widen: dict[str, set[str]] | None = None) -> DataFrame:
    """Refuse extra or retyped columns; otherwise conform ``df`` to the stored schema."""
    extra, retyped = compare_schema(df.schema, stored, widen)
    if extra or retyped:
        raise SchemaMismatch(f"extra columns {extra}, retyped columns {retyped}")
    return df.to(stored)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename only when ``old`` exists and ``new`` does not."""
    if old in df.columns and new not in df.columns:
        return df.withColumnRenamed(old, new)
    return df


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Drop a column if present."""
    return df.drop(name)


def align_columns(source: DataFrame, target_cols: Sequence[str],
                  renames: dict[str, str]) -> DataFrame:
    """Rename a source column only where the target already has the new name."""
    mapping = {old: new for old, new in renames.items()
               if new in target_cols and old in source.columns and new not in source.columns}
    return source.withColumnsRenamed(mapping) if mapping else source
