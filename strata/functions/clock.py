"""One processing time per run, shared by every job of the run."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_clock(now: datetime | None = None) -> Column:
    """A timestamp literal fixed for one run (``now`` or the current UTC time).

    ``current_timestamp()`` is fixed only within one query; a run that writes
    quarantine, bronze and silver in several queries needs one value for all.
    """
    value = now or datetime.now(timezone.utc)
    # A naive value is local time, as PySpark returns collected timestamps.
    return F.lit(value.astimezone(timezone.utc)).cast("timestamp")


def utc_wall(ts: Column) -> Column:
    """A timestamp as its UTC wall-clock time (``timestamp_ntz``), whatever the session zone."""
    # Local wall time repeats an hour each autumn, so this counts from the epoch instead.
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall(ts))


def iso_utc(ts: Column) -> Column:
    """Timestamp as ISO-8601 UTC text with microseconds: ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``."""
    return F.concat(F.date_format(utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
