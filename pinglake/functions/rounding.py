"""Means and percentages rounded to two decimals, independent of partitioning.

A floating-point sum depends on the order of its terms, which can flip the last digit of a mean at
a rounding tie. These functions use integer arithmetic and round half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

MEAN_STATE_SCHEMA = (
    StructType()
    .add("count", "long")
    .add("exact_count", "long")
    .add("millionths", DecimalType(38, 0))
    .add("rough", "double")
)

_MILLION = 1_000_000

# Below this magnitude, a value in millionths fits a bigint, which is much faster than a decimal.
_SMALL = 1e12
# Above this magnitude, a double lacks the precision for two decimal places.
_ROUNDED_LIMIT = 1e15


def _divide_to_two_decimals(numerator: Column, denominator: Column) -> Column:
    hundredths = F.call_function(
        "div", F.abs(numerator) * 200 + denominator, denominator * 2
    )
    return F.when(denominator > 0, hundredths * F.signum(numerator).cast("int") / 100)


def rounded_mean(value: Column) -> Column:
    """Aggregate values, each rounded to six decimals, to their exact mean; null if there are none.

    The sum has 38 digits. Falls back to doubles only if a value reaches 1e24 or the sum 1e32.
    """
    return finalize_mean(mean_state(value))


def mean_state(value: Column) -> Column:
    """Aggregate values into the partial aggregation state for `rounded_mean`."""
    number = value.cast("double")
    integer_part = number.cast("bigint")
    scaled_bigint = integer_part * _MILLION + (
        (number - integer_part) * _MILLION + F.signum(number) / 2
    ).cast("bigint")
    scaled_decimal = value.try_cast("decimal(30,6)") * F.lit(_MILLION).cast(
        "decimal(7,0)"
    )
    millionths = F.when(F.abs(number) < _SMALL, scaled_bigint).otherwise(
        scaled_decimal.cast("decimal(38,0)")
    )
    return _build_mean_state(
        F.count(value), F.count(millionths), F.try_sum(millionths), F.sum(number)
    )


def merge_mean_states(state: Column) -> Column:
    """Aggregate several partial `mean_state` values into one."""
    counts = F.sum(state["count"]), F.sum(state["exact_count"])
    has_overflow = F.bool_or(state["millionths"].isNull() & (state["exact_count"] > 0))
    return _build_mean_state(
        *counts,
        F.when(~has_overflow, F.try_sum(state["millionths"])),
        F.sum(state["rough"]),
    )


def finalize_mean(state: Column) -> Column:
    """Compute the `rounded_mean` from a `mean_state`."""
    total = state["millionths"]
    divisor = state["count"] * _MILLION
    mean = (total / F.nullif(divisor, F.lit(0))).cast("double")
    exact_mean = F.when(
        F.abs(mean) < _ROUNDED_LIMIT, _divide_to_two_decimals(total, divisor)
    ).otherwise(mean)
    approx_mean = F.round(F.try_divide(state["rough"], state["count"]), 2)
    return F.coalesce(
        F.when(state["exact_count"] == state["count"], exact_mean), approx_mean
    )


def _build_mean_state(*columns: Column) -> Column:
    return F.struct(
        *[column.alias(name) for name, column in zip(MEAN_STATE_SCHEMA.names, columns)]
    )


def rounded_percentage(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, or null if the total is zero."""
    return _divide_to_two_decimals(count * 100, total)
