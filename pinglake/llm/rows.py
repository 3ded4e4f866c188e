"""Helpers for preserving input rows through an operator and for skew-resistant prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.operators.ordered import cumulative_window, with_row_positions
from pinglake.operators.skew import get_num_salt_buckets
from pinglake.session import Steps, materialize, setting

# Spark derives range partition boundaries by sampling the sort keys, which may contain texts.
# A small sample is enough because it only affects partition sizes.
_RANGE_SAMPLE_CONF = "spark.sql.execution.rangeExchange.sampleSizePerPartition", "10"


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(df: DataFrame, *added_cols: str | Column) -> DataFrame:
    """Flatten the `row` struct and append `added_cols`, dropping fields with the same names."""
    added_names = {name.lower() for name in df.select(*added_cols).columns}
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(*[F.col("row")[name].alias(name) for name in names], *added_cols)


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(col_name, F.lit(""))


def row_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids; equal rows share it."""
    return F.struct("doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash"))


def row_hash() -> Column:
    """Hash the `row` struct from `pack_rows`, as a deterministic tie-breaker within a key."""
    return F.xxhash64(F.col("row").cast("string"))


def with_prefix_sum(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each `key`.

    The first `order_by` column must be a 64-bit hash, and the key must be non-null. Each key is
    split into hash ranges, so only its per-range subtotals are processed in a single task.
    """
    range_bits = (get_num_salt_buckets(df) - 1).bit_length()
    bucketed = df.withColumn("hash_range", F.shiftright(order_by[0], 64 - range_bits))

    def sum_preceding(window: Window) -> Column:
        return F.sum(value_col).over(cumulative_window(window)) - F.col(value_col)

    range_offsets = (
        bucketed.groupBy(key, "hash_range")
        .agg(F.sum(value_col).alias(value_col))
        .withColumn(
            "before", sum_preceding(Window.partitionBy(key).orderBy("hash_range"))
        )
        .drop(value_col)
    )
    local_sum = sum_preceding(Window.partitionBy(key, "hash_range").orderBy(*order_by))
    joined = bucketed.join(range_offsets, [key, "hash_range"])
    return joined.withColumn("before", F.col("before") + local_sum).drop("hash_range")


def with_ranged_positions(
    df: DataFrame, key: str, order_by: str, weight: Column | None = None
) -> DataFrame:
    """Add `position`, the count (or total `weight`) of preceding rows with the same `key`.

    Any fraction of the rows may share a key and sort value; ties are ordered arbitrarily. Unique
    row ids let Spark range-partition even tied rows, with the partition id recorded in `range`.
    Both ids are materialized so they stay stable across task retries. This costs two writes, so it
    is intended for hot-key rows.
    """
    with Steps(df.sparkSession) as steps, setting(df.sparkSession, *_RANGE_SAMPLE_CONF):
        with_ids = steps.store(df.withColumn("serial", F.monotonically_increasing_id()))
        partitioned = with_ids.repartitionByRange(key, order_by, "serial")
        partitioned = materialize(
            partitioned.withColumn("range", F.spark_partition_id())
        )
    ranked = with_row_positions(
        partitioned, [key], [order_by, "serial"], F.col("range"), weight
    )
    return ranked.drop("serial", "total")
