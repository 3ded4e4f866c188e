"""DataFrame helpers for filtering, deduplication, upserts and unions."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pinglake.functions.times import timestamp_literal


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def filter_time_range(
    df: DataFrame, time_col: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to the time range [start, end); a bound of None leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col(time_col) >= timestamp_literal(start))
    if end is not None:
        df = df.filter(F.col(time_col) < timestamp_literal(end))
    return df


def filter_days(df: DataFrame, time_col: str, epoch_days: Iterable[int]) -> DataFrame:
    """Filter to the given epoch days, using time range predicates to enable data skipping."""
    day_ranges: list[range] = []
    for day in sorted(epoch_days):
        start_day = (
            day_ranges.pop().start if day_ranges and day_ranges[-1].stop == day else day
        )
        day_ranges.append(range(start_day, day + 1))

    def midnight(day: int) -> Column:
        return F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz")

    def in_any_range(ranges: Sequence[range]) -> Column:
        if len(ranges) > 1:
            return in_any_range(ranges[: len(ranges) // 2]) | in_any_range(
                ranges[len(ranges) // 2 :]
            )
        return (F.col(time_col) >= midnight(ranges[0].start)) & (
            F.col(time_col) < midnight(ranges[0].stop)
        )

    return df.filter(in_any_range(day_ranges)) if day_ranges else df.limit(0)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order; null keys compare equal.

    Catalyst limits each group to one row before the shuffle, so a hot key sends one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all updates plus the target rows with no matching key; null keys compare equal."""
    keys_match = all_of(
        F.col(f"stored.{key}").eqNullSafe(F.col(f"change.{key}")) for key in keys
    )
    unmatched_df = target_df.alias("stored").join(
        updates_df.alias("change"), keys_match, "left_anti"
    )
    return unmatched_df.unionByName(updates_df)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it. Wrapping
    the column in a generator prevents this.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
