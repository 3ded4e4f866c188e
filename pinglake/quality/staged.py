"""Report rejected records, row counts and duplicate keys between the staging and base layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.operators.rows import all_of
from pinglake.operators.skew import with_group_totals
from pinglake.plans import base
from pinglake.schema import PING_FIELDS, PING_KEY, REQUIRED_FIELDS


def find_rejected_records(staged: DataFrame) -> DataFrame:
    """Return the records the base layer drops, with `reason`, `kept_record_id` and `copies`."""
    reason = F.coalesce(
        *[F.when(base.is_missing(c), f"missing_{c}") for c in REQUIRED_FIELDS]
    )
    incomplete = staged.filter(~base.is_complete()).withColumn("reason", reason)
    # Null struct fields sort first, so a version without a capture time is treated as the oldest.
    latest_id = F.max(F.struct("etl_update_date", "record_id"))["record_id"]
    duplicates = with_group_totals(
        staged.filter(base.is_complete()),
        PING_KEY,
        [latest_id.alias("kept_record_id")],
        min_rows=2,
    )
    superseded = duplicates.filter("record_id <> kept_record_id")
    return (
        superseded.withColumn("reason", F.lit("superseded"))
        .unionByName(incomplete, allowMissingColumns=True)
        .groupBy(*staged.columns, "reason", "kept_record_id")
        .agg(F.count("*").alias("copies"))
    )


def reconcile_row_counts(staged: DataFrame) -> DataFrame:
    """Count the staged rows dropped at each step and those reaching the metrics, per load date."""
    load_date = F.col("loaded_at").cast("date").alias("load_date")
    is_complete = base.is_complete().alias("is_complete")
    record_counts = staged.groupBy(load_date, "record_id", is_complete).count()
    staged_counts = record_counts.groupBy("load_date").agg(
        F.sum("count").alias("staged_rows"),
        F.sum(F.col("count") - 1).alias("repeated"),
        F.count_if(~F.col("is_complete")).alias("incomplete"),
        F.count_if("is_complete").alias("complete"),
    )
    base_counts = (
        base.get_latest_versions(staged)
        .groupBy(load_date)
        .agg(
            F.count_if(~base.in_service_area()).alias("outside_box"),
            F.count_if(base.in_service_area()).alias("counted"),
        )
    )
    return (
        staged_counts.join(base_counts, "load_date", "left")
        .fillna(0)
        .withColumn(
            "complete", F.col("complete") - F.col("outside_box") - F.col("counted")
        )
        .withColumnRenamed("complete", "superseded")
    )


def find_duplicate_keys(staged: DataFrame) -> DataFrame:
    """Find duplicate (vehicle, GPS timestamp) keys; `versions` > 1 indicates conflicting values."""
    non_key_fields = F.struct(*[name for name in PING_FIELDS if name not in PING_KEY])
    keyed_rows = staged.filter(all_of(F.col(name).isNotNull() for name in PING_KEY))
    return (
        base.with_finite_numbers(with_group_totals(keyed_rows, PING_KEY, min_rows=2))
        .groupBy(*PING_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("record_id").alias("records"),
            F.count_distinct("etl_update_date").alias("captures"),
            F.count_distinct(non_key_fields).alias("versions"),
            F.min("etl_update_date").alias("first_capture"),
            F.max("etl_update_date").alias("last_capture"),
        )
    )
