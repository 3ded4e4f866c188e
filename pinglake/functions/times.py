"""Arithmetic and formatting for TIMESTAMP_NTZ values in UTC.

`date_format`, `date_trunc` and `timestampdiff` first cast these values to the session time zone,
which shifts them around DST transitions. These functions use intervals and strings instead.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; `lit` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def interval_seconds(seconds: int) -> Column:
    """Build an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from start to end, truncated toward zero."""
    return (end - start).cast("bigint")


def _exact_seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from start to end, including the fractional part."""
    return _exact_seconds_between(start, end).cast("double")


def window_number(time: Column, width_seconds: int) -> Column:
    """Return the index of the tumbling window containing the timestamp."""
    elapsed = whole_seconds_between(timestamp_literal(datetime.min), time)
    return F.call_function("div", elapsed, F.lit(width_seconds))


def window_start(window_index: Column, width_seconds: int) -> Column:
    """Return the start of the tumbling window with the given index."""
    return (
        timestamp_literal(datetime.min) + interval_seconds(width_seconds) * window_index
    )


def floor_time(time: Column, width_seconds: int) -> Column:
    """Round a timestamp down to the start of its tumbling window."""
    return window_start(window_number(time, width_seconds), width_seconds)


def to_event_time(time: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP, the only type that supports watermarks."""
    return F.timestamp_seconds(_exact_seconds_between(timestamp_literal(EPOCH), time))


def from_event_time(event_time: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return timestamp_literal(EPOCH) + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.unix_micros(event_time)


def to_zone(time: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in `zone`, using the zone's rules at that instant."""
    return (
        time if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), time)
    )


def from_zone(time: Column, zone: str) -> Column:
    """Convert a local time in `zone` to UTC."""
    return (
        time if zone == "UTC" else F.convert_timezone(F.lit(zone), F.lit("UTC"), time)
    )


def iso_text(time: Column) -> Column:
    """Format a timestamp like 2024-03-01T10:05:31.250000, omitting a zero fraction."""
    text = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def iso_text_in_zone(time: Column, zone: str) -> Column:
    """Format a timestamp like 2024-03-01T07:05:09-03:00, with the zone's offset at that instant."""
    local_time = to_zone(time, zone)
    offset_seconds = whole_seconds_between(time, local_time)
    offset_text = (
        timestamp_literal(EPOCH) + interval_seconds(1) * F.abs(offset_seconds)
    ).cast("string")
    sign = F.when(offset_seconds < 0, "-").otherwise("+")
    return F.concat(iso_text(local_time), sign, F.substring(offset_text, 12, 5))


def compact_stamp(time: Column) -> Column:
    """Format a timestamp like 20240301_100531, for file names."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " -:", "_")


def is_weekend(time: Column) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(time.cast("date")) >= 5
