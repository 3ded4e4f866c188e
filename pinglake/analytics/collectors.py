"""Health metrics for the collectors that poll the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import seconds_between, window_number
from pinglake.operators.ordered import with_previous
from pinglake.plans.collection import batch_polls, validate_polls

_STATUSES = ("usable", "empty", "malformed", "failed")


def compute_collector_uptime(polls: DataFrame) -> DataFrame:
    """Compute poll counts by status, expired polls and the longest outage per collector and day."""
    group_cols = ["collector_id", "capture_date"]
    capture_ts = F.col("timestamp_captura")
    capture_date = capture_ts.cast("date").alias("capture_date")
    validated_polls = validate_polls(polls).select("*", capture_date)

    status_counts = validated_polls.groupBy(*group_cols).agg(
        F.count("*").alias("polls"),
        *[F.count_if(F.col("status") == status).alias(status) for status in _STATUSES],
    )
    expired_counts = (
        batch_polls(validated_polls)
        .groupBy("collector_id", capture_date)
        .agg(F.count_if(F.col("outcome") == "expired").alias("expired"))
    )
    usable_polls = validated_polls.filter(F.col("status") == "usable").select(
        *group_cols, capture_ts
    )
    previous_ts = F.col("previous.timestamp_captura")
    is_new_minute = ~window_number(capture_ts, 60).eqNullSafe(
        window_number(previous_ts, 60)
    )
    coverage = (
        with_previous(usable_polls, group_cols, "timestamp_captura")
        .groupBy(*group_cols)
        .agg(
            F.count_if(is_new_minute).alias("minutes_covered"),
            F.max(seconds_between(previous_ts, capture_ts)).alias(
                "longest_gap_seconds"
            ),
        )
    )
    health = status_counts.join(expired_counts, group_cols, "left").join(
        coverage, group_cols, "left"
    )
    return health.fillna(0, ["expired", "minutes_covered"])
