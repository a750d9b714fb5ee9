"""One row per key: latest per key and top N per group.

``latest_per_key`` keeps the ``row_number() == 1`` shape on purpose: Catalyst turns
it into a partial ``WindowGroupLimit`` before the shuffle and a final one after,
so a hot key is cut to one row per map partition before it moves.

``top_n_per_group`` spreads each group over salted sub-groups first, keeps the
top N of every sub-group, and only then ranks the survivors of the whole group,
so a group holding a large share of all rows never sorts in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def desc_nulls_last(*cols: ColumnLike) -> list[Column]:
    return [_col(c).desc_nulls_last() for c in cols]


def asc_nulls_last(*cols: ColumnLike) -> list[Column]:
    return [_col(c).asc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``; helper columns never leak."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank_in_key", F.row_number().over(w)) \
        .filter(F.col("_rank_in_key") == 1).drop("_rank_in_key")


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    salt_source: Column, salt_buckets: int = 64,
                    rank_col: str = "_rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order`` with their 0-based rank.

    ``order`` must be a total order within a group.  ``salt_source`` picks the
    sub-group of a row (any column that spreads rows, such as a row id).
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_source), F.lit(salt_buckets)))
    w_sub = Window.partitionBy(*group, "_salt").orderBy(*order)
    partial = salted.withColumn("_sub_rank", F.row_number().over(w_sub)) \
        .filter(F.col("_sub_rank") <= n).drop("_sub_rank", "_salt")
    w = Window.partitionBy(*group).orderBy(*order)
    return partial.withColumn(rank_col, F.row_number().over(w) - 1) \
        .filter(F.col(rank_col) < n)
