"""Safe casts from strings to typed values. Invalid input becomes null and never fails a job.

Spark's own casts are too permissive ('1.5d', 'NaN', a bare date as a timestamp), so each cast is
guarded by a regex for the exact format it accepts.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinglake.functions.times import interval_seconds

_INTEGER = r"\A\s*[+-]?\d+\s*\z"
_INTEGER_WITH_ZERO_FRACTION = r"\A\s*[+-]?\d+(\.0+)?\s*\z"
_DECIMAL = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"
_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FRACTION = r"(\.\d{1,6})?"
_OFFSET = r"[+-]((0\d|1[0-7]):[0-5]\d|18:00)"


def is_finite(number: Column) -> Column:
    """Return false for NaN, which Spark orders above infinity, and for both infinities."""
    return F.abs(number) < math.inf


def non_finite_to_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def to_bigint(text: Column, allow_zero_fraction: bool = False) -> Column:
    """Parse a signed 64-bit integer, optionally accepting a zero fraction as in 38.0."""
    if allow_zero_fraction:
        digits = F.when(
            text.rlike(_INTEGER_WITH_ZERO_FRACTION), F.substring_index(text, ".", 1)
        )
    else:
        digits = F.when(text.rlike(_INTEGER), text)
    return digits.try_cast("bigint")


def to_double(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    number = F.when(text.rlike(_DECIMAL), text).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def offset_time_to_utc(text: Column, allow_fraction: bool = False) -> Column:
    """Parse a timestamp like 2024-03-01T07:05:09-03:00 and convert it to UTC."""
    pattern = _DATE_AND_TIME + (_FRACTION if allow_fraction else "") + _OFFSET + r"\z"
    local_time = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    hours = F.substring(text, -5, 2).try_cast("int")
    minutes = F.substring(text, -2, 2).try_cast("int")
    return F.when(
        text.rlike(pattern),
        local_time - interval_seconds(60) * (sign * (hours * 60 + minutes)),
    )


def to_wall_time(text: Column) -> Column:
    """Parse a timestamp like 2024-03-01T10:05:31.25 (up to six fractional digits, no offset)."""
    return F.when(text.rlike(_DATE_AND_TIME + _FRACTION + r"\z"), text).try_cast(
        "timestamp_ntz"
    )
