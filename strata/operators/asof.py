"""As-of join: the latest event at or before a time, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Events of one key are spread over tasks by slots of this many seconds.
SLOT_SECONDS = 3600


def latest_at(probes: DataFrame, events: DataFrame, key: str, at: str, event_at: str,
              values: Sequence[str], out: str, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """``probes`` with a struct ``out`` of ``event_at`` and ``values`` of the latest event of their key
    that is not after ``at``; NULL if there is none.

    Each key is cut into slots of time, so a busy key is not the work of one task.  A probe finds its
    event within its slot, or takes the last one of the slots before, of which each leaves one row.
    Of events at the same time, the one with the greatest values counts.
    """
    found = F.struct(event_at, *values)
    parts = (events.filter(F.col(event_at).isNotNull())
             .select(F.col(key).alias("_key"), F.col(event_at).alias("_at"), found.alias("_event"), F.lit(False).alias("_asks"))
             .unionByName(probes.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(True).alias("_asks"),
                                        F.struct(*[F.col(f"`{c}`") for c in probes.columns]).alias("_probe")),
                          allowMissingColumns=True)
             .withColumn("_slot", F.expr(f"floor(unix_micros(_at) / {slot_seconds * 1_000_000})")))
    so_far = Window.partitionBy("_key", "_slot").orderBy("_at", "_asks", "_event") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = parts.withColumn("_within", F.last("_event", ignorenulls=True).over(so_far)).filter("_asks")
    slots = parts.groupBy("_key", "_slot").agg(F.max("_event").alias("_last"))
    before = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.withColumn("_before", F.last("_last", ignorenulls=True).over(before)).drop("_last")
    return within.join(carried, ["_key", "_slot"], "left").select(
        "_probe.*", F.coalesce("_within", "_before").alias(out))
