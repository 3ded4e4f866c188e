"""Audit landing files and profile their raw string values before casting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.casts import empty_to_null
from pinglake.functions.times import whole_seconds_between
from pinglake.operators.skew import with_group_totals
from pinglake.plans.staging import CONVERTED_COLUMNS, STRICT, Reading, typed_value
from pinglake.schema import LANDING_COLUMNS
from pinglake.session import materialize
from pinglake.sources.landing import RUN_DATE_OFFSET, folder_date, folder_name_column

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_PRECISION = 14


def audit_landing_folders(files: DataFrame) -> DataFrame:
    """Classify files as on time, early or missed by runs that read only their run date's folder."""
    landed_at = F.col("landed_at")
    offset = F.lit(RUN_DATE_OFFSET)
    run_date = (landed_at + offset).cast("date")
    path_date = folder_date()
    timing = F.when(run_date < path_date, "early").when(run_date > path_date, "missed")
    wait_seconds = whole_seconds_between(
        landed_at, path_date.cast("timestamp_ntz") - offset
    )
    return files.select(
        "file_id",
        path_date.alias("folder_date"),
        folder_name_column(run_date).alias("run_folder"),
        timing.otherwise("on_time").alias("timing"),
        F.when(run_date <= path_date, F.greatest(wait_seconds, F.lit(0))).alias(
            "wait_seconds"
        ),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find duplicate files by content hash and pair each with the copy that landed first."""
    digest = F.sha2("csv_text", 256).alias("digest")
    digests = materialize(files.select("file_id", "file_path", "landed_at", digest))
    first_file = F.min(F.struct("landed_at", "file_id", "file_path")).alias("first")
    return (
        with_group_totals(digests, ["digest"], [first_file], min_rows=2)
        .filter("file_id <> first.file_id")
        .select(
            "file_id",
            "file_path",
            F.col("first.file_id").alias("original_id"),
            F.col("first.file_path").alias("original_path"),
        )
    )


def summarize_cast_failures(raw: DataFrame, options: Reading = STRICT) -> DataFrame:
    """Count missing values, successful casts and failed casts per converted column.

    Also reports the value that most often fails to cast.
    """

    def build_cast_result(name: str) -> Column:
        text = empty_to_null(F.col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            text.isNull().alias("is_missing"),
            F.when(typed_value(name, options).isNull(), text).alias("lost_text"),
        )

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    cast_results = raw.select(
        F.inline(F.array(*map(build_cast_result, CONVERTED_COLUMNS)))
    )
    all_columns = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(CONVERTED_COLUMNS))).alias("column_name")
    )
    cast_failed = F.col("lost_text").isNotNull()
    top_failure = F.min(F.when(cast_failed, F.struct(-F.col("count"), "lost_text")))
    return (
        cast_results.groupBy(*cast_results.columns)
        .count()
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(row_count_if(F.col("is_missing"))).alias("missing"),
            F.sum(row_count_if(~F.col("is_missing") & ~cast_failed)).alias("typed"),
            F.sum(row_count_if(cast_failed)).alias("lost"),
            F.count("lost_text").alias("distinct_lost"),
            top_failure["lost_text"].alias("top_lost_value"),
            F.max(row_count_if(cast_failed)).alias("top_lost_count"),
        )
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each string column's missing values, lengths and approximate distinct count."""

    def profile_column(name: str) -> Column:
        text = F.col(name)
        non_empty = empty_to_null(text)
        sketch = F.hll_sketch_agg(non_empty, SKETCH_PRECISION)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(text.isNull()).alias("null_values"),
            F.count_if(text == "").alias("empty_values"),
            F.count(non_empty).alias("filled_values"),
            F.min(F.length(non_empty)).cast("bigint").alias("min_length"),
            F.max(F.length(non_empty)).cast("bigint").alias("max_length"),
            F.hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    profiles = raw.agg(F.array(*map(profile_column, LANDING_COLUMNS)).alias("profiles"))
    return profiles.select(F.inline("profiles"))
