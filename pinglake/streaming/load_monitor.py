"""Streaming data quality checks on staged rows, aggregated by load hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.functions.times import floor_time, interval_seconds
from pinglake.operators.rows import all_of
from pinglake.plans.base import with_finite_numbers
from pinglake.plans.tables import STAGING
from pinglake.sources.warehouse import Table, Warehouse, column
from pinglake.streaming.fresh_feed import MAX_LATENESS_SECONDS
from pinglake.streaming.runtime import DEFAULT_TRIGGER_INTERVAL, start_upsert_stream

# The staged columns that the monitor reads.
INPUT_COLUMNS = ("loaded_at", *(check.column for check in STAGING.checks))

LOAD_HOURS = Table(
    layer="quality",
    name="load_hours",
    description="Staged rows per hour of loading, with those that fail a check or came late.",
    columns=(
        column("load_hour", "timestamp_ntz", "Start of the hour, in UTC."),
        column("rows_loaded", "bigint", "Rows loaded, repeats included."),
        *(
            column(f"null_{check.column}", "bigint", f"Rows without {check.column}.")
            for check in STAGING.checks
        ),
        column("failing_rows", "bigint", "Rows that fail at least one check."),
        column(
            "late_rows",
            "bigint",
            "Rows loaded over twenty minutes after their capture.",
        ),
        column(
            "load_day",
            "string",
            "UTC date of the hour; `unknown` for rows without a time.",
        ),
    ),
    partition_by="load_day",
)


def start_load_monitor(
    staged: DataFrame,
    warehouse: Warehouse,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Count total, failing and late rows. State is one row per hour, so no watermark is needed."""
    is_late = F.col("loaded_at") > F.col("etl_update_date") + interval_seconds(
        MAX_LATENESS_SECONDS
    )
    hourly_counts = (
        with_finite_numbers(staged)
        .groupBy(floor_time(F.col("loaded_at"), 3600).alias("load_hour"))
        .agg(
            F.count("*").alias("rows_loaded"),
            *[
                F.count_if(check.fails()).alias(f"null_{check.column}")
                for check in STAGING.checks
            ],
            F.count_if(~all_of(~check.fails() for check in STAGING.checks)).alias(
                "failing_rows"
            ),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    day = F.coalesce(F.col("load_hour").cast("date").cast("string"), F.lit("unknown"))
    hourly_counts = hourly_counts.withColumn("load_day", day)
    return start_upsert_stream(hourly_counts, warehouse, LOAD_HOURS, "load_hour", every)
