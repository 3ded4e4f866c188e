"""Ordered window functions for skewed keys that may be too large for one task.

A standard window sorts all rows of a key in one task. Here each key is split into consecutive
slices. The window runs within each slice, a second window runs over one summary row per slice, and
the summaries are joined back using the existing partitioning. The rows are shuffled once, and the
results match those of a standard window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pinglake.functions.times import window_number
from pinglake.operators.rows import all_of

SLICE_SECONDS = 3600


def time_slice(time_col: str) -> Column:
    """Return the index of a row's time slice, or 0 for a null timestamp."""
    return F.coalesce(window_number(F.col(time_col), SLICE_SECONDS), F.lit(0))


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_previous(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add `previous`, a struct of the preceding row's non-key columns (null on a key's first row).

    Keys and timestamps must not be null.
    """
    row_struct = F.struct(*[name for name in df.columns if name not in keys])
    # Filter up front, or Catalyst adds this to only one side of the join and breaks shuffle reuse.
    non_null_df = df.filter(all_of(F.col(key).isNotNull() for key in keys))
    sliced_df = non_null_df.withColumn("_slice", time_slice(time_col)).repartition(
        *keys, "_slice"
    )

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(F.max_by(row_struct, time_col).alias("_last"))
        .select(*keys, "_slice", F.lag("_last").over(key_window).alias("_carried"))
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    return (
        sliced_df.withColumn("previous", F.lag(row_struct).over(slice_window))
        .join(carryover_df, [*keys, "_slice"])
        .select(*df.columns, F.coalesce("previous", "_carried").alias("previous"))
    )


def with_row_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Add each row's zero-based `position` within its key, and the key's `total` row count.

    `slice_by` must be non-decreasing when sorted by `order_by`. If `weight` is given, each row
    counts that many times. Null keys compare equal.
    """
    weight = F.lit(1) if weight is None else weight
    sliced_df = df.withColumn("_slice", F.struct(*keys, slice_by.alias("_no")))

    key_window = Window.partitionBy(*[f"_slice.{key}" for key in keys]).orderBy(
        "_slice._no"
    )
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy("_slice")
        .agg(F.sum(weight).alias("_size"))
        .select(
            "_slice",
            (F.sum("_size").over(cumulative_window(key_window)) - F.col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(unbounded_window).alias("total"),
        )
    )

    slice_window = Window.partitionBy("_slice").orderBy(*order_by)
    return (
        sliced_df.withColumn(
            "_before", F.sum(weight).over(cumulative_window(slice_window)) - weight
        )
        .join(offsets_df, "_slice")
        .select(
            *df.columns,
            (F.col("_offset") + F.col("_before")).alias("position"),
            "total",
        )
    )
