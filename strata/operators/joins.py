"""Joins whose strategy follows a measured size, never an assumed one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join sends whole to every executor.
BROADCAST_ROWS = 1_000_000


def join_checked(big: DataFrame, small: DataFrame, on: str | list[str] | Column,
                 how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only after counting it under ``max_rows``.

    Above the limit the join is left to the planner (a shuffle join, with the
    adaptive skew-join split for hot keys).  The broadcast side must be the right
    side of the join type (inner, left, left semi or left anti).
    """
    if how in ("inner", "left", "left_outer", "left_semi", "semi", "left_anti", "anti"):
        if small.count() <= max_rows:
            return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
