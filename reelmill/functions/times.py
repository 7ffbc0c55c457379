"""Arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

``date_trunc`` and ``timestampdiff`` use the session time zone and give incorrect results around daylight saving
transitions. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, window


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since the Unix epoch, as an exact decimal."""
    return seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp)


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional milliseconds."""
    return (seconds_between(start, end) * 1000).cast("double")


def interval_start(timestamp: Column, window_seconds: int) -> Column:
    """Return the start of the clock-aligned tumbling window that contains ``timestamp``."""
    return window(timestamp, f"{window_seconds} seconds")["start"]
