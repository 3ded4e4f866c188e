"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinglake.operators.ordered import cumulative_window
from pinglake.operators.skew import join_lookup
from pinglake.session import materialize

# Each stratum's rows are counted in 2 ** _RANGE_BITS hash ranges.
_RANGE_BITS = 10


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    row_key: Sequence[str],
    one_in_n: int,
    seed: int,
) -> DataFrame:
    """Sample 1 / `one_in_n` of each stratum's rows, rounded up, adding `stratum_rows` and `weight`.

    The rows with the lowest seeded hash of their unique key are selected, so the sample is
    independent of input order and partitioning, and deterministic across task retries. Row counts
    per hash range identify the ranges containing the sample, and only their rows are shuffled.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(F.lit(seed), *row_key))
    range_no = F.shiftright("_hash", 64 - _RANGE_BITS).alias("_no")
    hashed_df = hashed_df.withColumn("_range", F.struct(*strata, range_no))

    stratum_window = Window.partitionBy(*[f"_range.{name}" for name in strata])
    offset = F.sum("count").over(
        cumulative_window(stratum_window.orderBy("_range._no"))
    ) - F.col("count")
    sample_size = F.call_function(
        "div", F.col("stratum_rows") + (one_in_n - 1), F.lit(one_in_n)
    )
    ranges_df = materialize(
        hashed_df.groupBy("_range")
        .count()
        .withColumns(
            {"_before": offset, "stratum_rows": F.sum("count").over(stratum_window)}
        )
        .filter(F.col("_before") < sample_size)
        .drop("count")
    )

    rank_in_range = F.row_number().over(
        Window.partitionBy("_range").orderBy("_hash", *row_key)
    )
    return (
        join_lookup(hashed_df, ranges_df, ["_range"], ranges_df.count())
        .withColumn("_place", F.col("_before") + rank_in_range)
        .filter(F.col("_place") <= sample_size)
        .select(
            *df.columns,
            "stratum_rows",
            (F.col("stratum_rows") / sample_size).alias("weight"),
        )
    )
