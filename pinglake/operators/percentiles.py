"""Exact percentiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module counts
the occurrences of each value first, then ranks the values within slices of the value range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.operators.ordered import with_row_positions

# Slices are about 1% wide on a logarithmic scale, which suits values of any magnitude.
_SLICES_PER_LOG_UNIT = 100


def ranked_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the `count`, first `position` and group `total` for each group and non-null value."""
    value = F.col(value_col).cast("double")
    slice_by = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _SLICES_PER_LOG_UNIT)
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    return with_row_positions(
        counts, keys, [value_col], slice_by, weight=F.col("count")
    )


def exact_percentile(value: Column, fraction: float) -> Column:
    """Aggregate `ranked_value_counts` to the value interpolated at position fraction * (n - 1)."""
    rank = (F.col("total") - 1) * fraction

    def value_at(position: Column) -> Column:
        offset = position - F.col("position")
        return F.max(
            F.when((offset >= 0) & (offset < F.col("count")), value.cast("double"))
        )

    lower = value_at(F.floor(rank))
    upper = value_at(F.ceil(rank))
    return lower + (upper - lower) * F.max(
        F.when(value.isNotNull(), rank - F.floor(rank))
    )


def weighted_mean(value: Column) -> Column:
    """Aggregate `ranked_value_counts` to the count-weighted mean of the non-null values."""
    return F.sum(value * F.col("count")) / F.sum(
        F.when(value.isNotNull(), F.col("count"))
    )


def weighted_count(condition: Column) -> Column:
    """Aggregate `ranked_value_counts` to the number of original rows matching the condition."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
