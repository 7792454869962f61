"""Calendar rules on epoch seconds, in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of epoch seconds."""
    return F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).cast("int"))


def utc_year(ts: Column) -> Column:
    """Calendar year (UTC) of epoch seconds."""
    return F.year(utc_date(ts))


def epoch_seconds(timestamp: Column) -> Column:
    """Seconds since the epoch of a timestamp, fractions kept."""
    return F.unix_micros(timestamp) / F.lit(1_000_000.0)
