"""Time parsing and rendering that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_zoned(text: Column, pattern: str) -> Column:
    """Parse text whose pattern carries its own zone offset; null when the
    text is not a real calendar time."""
    return F.try_to_timestamp(text, F.lit(pattern))


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse zone-less text as a UTC wall-clock time; null when unreal."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def wall_clock(ts: Column, zone: str = "UTC") -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` text in ``zone``.

    Counted in seconds from the epoch, so that the session zone (and its hours
    that daylight saving skips or repeats) plays no part."""
    utc = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=F.unix_seconds(ts))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("string")


def digits_of(time: Column) -> Column:
    """A wall-clock text without its separators."""
    return F.translate(time, "-: ", "")
