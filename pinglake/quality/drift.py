"""Detect input schema drift that the declared schemas would silently ignore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.operators.skew import with_group_totals
from pinglake.schema import FEED_KEYS, LANDING_COLUMNS
from pinglake.session import materialize
from pinglake.sources.csv_records import with_header_names
from pinglake.sources.feed import extract_vehicle_keys
from pinglake.sources.landing import folder_date


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Count files by the missing, moved and unknown columns in their headers.

    Each column list is comma-separated. Files with moved columns are misparsed if read by position.
    """
    actual = F.coalesce("names", F.array())
    expected = F.lit(list(LANDING_COLUMNS))

    def is_moved(name: Column, index: Column) -> Column:
        return ~F.array_position(actual, name).isin(0, index + 1)

    differences = {
        "missing_columns": F.array_except(expected, actual),
        "moved_columns": F.filter(expected, is_moved),
        "unknown_columns": F.sort_array(F.array_except(actual, expected)),
    }
    return (
        with_header_names(files)
        .groupBy(
            *[
                F.array_join(columns, ",").alias(kind)
                for kind, columns in differences.items()
            ]
        )
        .agg(
            F.count("*").alias("files"),
            F.min(folder_date()).alias("first_folder"),
            F.max(folder_date()).alias("last_folder"),
        )
    )


def profile_feed_keys(polls: DataFrame) -> DataFrame:
    """Return the count and share of vehicle entries that contain each JSON key, per capture date.

    Known keys are included even on dates when no vehicle has them. Vehicles are pre-aggregated by
    key set, since a feed has few distinct key sets.
    """
    known_keys = F.lit(list(FEED_KEYS.values()))
    key = F.col("feed_key")
    capture_date = F.col("timestamp_captura").cast("date").alias("capture_date")
    key_sets = materialize(
        extract_vehicle_keys(polls).groupBy(capture_date, "keys").count()
    )
    vehicle_count = F.sum(
        F.when(F.array_contains("keys", key), F.col("count")).otherwise(0)
    )
    return (
        with_group_totals(key_sets, ["capture_date"], [F.sum("count").alias("listed")])
        .withColumn("feed_key", F.explode(F.array_union("keys", known_keys)))
        .groupBy("capture_date", "feed_key")
        .agg(
            F.array_contains(known_keys, key).alias("is_known"),
            vehicle_count.alias("vehicles"),
            (vehicle_count / F.max("listed")).alias("share"),
        )
    )
