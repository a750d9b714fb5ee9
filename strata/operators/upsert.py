"""Upserts that rewrite only the parts of a table that a batch touches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from strata.operators.latest import latest_per_key
from strata.sources.store import FolderTable


def upsert_latest(table: FolderTable, rows: DataFrame, key: Sequence[str], order: Sequence[Column],
                  part: Column) -> list[str]:
    """Keep the first row of each key under ``order``, whether stored or new; returns the parts written.

    ``order`` must order all rows of a key, so neither the order of batches nor a repeated batch
    changes the table.  ``part`` may depend on the key columns only; the names of the touched parts,
    never rows, reach the driver.
    """
    new = latest_per_key(rows.withColumn(table.PART, part.cast("string")), key, order)
    if table.exists():
        touched = [r[0] for r in rows.select(part.cast("string")).distinct().collect()]
        stored = table.read(touched).withColumn(table.PART, part.cast("string"))
        new = latest_per_key(stored.unionByName(new, allowMissingColumns=True), key, order)
    # Files of even size: small parts share a task, a large one is split over several.
    return table.replace_parts(new.hint("rebalance", table.PART))
