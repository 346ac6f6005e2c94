"""Arithmetic on zone-free times that doesn't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_micros(at: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free time, every day counting 24 hours."""
    seconds = F.extract(F.lit("SECOND"), at)  # with its fraction, as an exact decimal
    whole = F.unix_date(at.cast("date")).cast("bigint") * 86_400 + F.hour(at) * 3_600 + F.minute(at) * 60
    return whole * 1_000_000 + (seconds * 1_000_000).cast("bigint")


def hour_start(at: Column) -> Column:
    """The full hour that a zone-free time lies in."""
    return at - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(at), F.extract(F.lit("SECOND"), at))
