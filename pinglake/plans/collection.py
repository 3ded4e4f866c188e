"""Collection: group feed polls into batches of ten and land each batch as one CSV file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import compact_stamp, iso_text, iso_text_in_zone
from pinglake.operators.batching import assign_batches
from pinglake.operators.rows import keep_first_per_key
from pinglake.plans.tables import REJECTED_POLLS
from pinglake.schema import LANDING_COLUMNS, PING_KEY
from pinglake.session import materialize
from pinglake.sources import csv_records
from pinglake.sources.feed import (
    POLL_COLUMNS,
    flatten_polls,
    classify_polls,
    filter_rejected_polls,
)
from pinglake.sources.landing import LandingFolders, folder_name_column
from pinglake.sources.warehouse import Warehouse

POLLS_PER_BATCH = 10
MAX_HOLD_SECONDS = 600

# Time zone of the GPS timestamps in landing files.
FEED_ZONE = "America/Sao_Paulo"

_BATCH_FILE_PATTERN = r"\A(.+)/(\d{8}_\d{6})_collector(-?\d+)_batch(-?\d+)\.csv\z"


def validate_polls(
    polls_df: DataFrame, quarantine: Warehouse | None = None
) -> DataFrame:
    """Return each poll's status, materialized so that later steps need not reread the payloads.

    If `quarantine` is given, its rejected polls are overwritten with the failed and malformed ones.
    """
    invalid_payload = F.when(F.col("vehicles").isNull(), F.col("payload"))
    status_df = materialize(
        classify_polls(polls_df).withColumn("payload", invalid_payload)
    )
    if quarantine:
        quarantine.replace(REJECTED_POLLS, filter_rejected_polls(status_df))
    return status_df.select(*POLL_COLUMNS, "status", "shape", "vehicles")


def batch_polls(status_df: DataFrame) -> DataFrame:
    """Batch usable polls per collector and mark each as batched, expired or pending."""
    return assign_batches(
        status_df.filter(F.col("status") == "usable"),
        key="collector_id",
        time="timestamp_captura",
        event_id="poll_id",
        size=POLLS_PER_BATCH,
        max_wait_seconds=MAX_HOLD_SECONDS,
    )


def build_batch_files(polls_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Build one CSV file per complete batch, as a row of file_id, file_path and csv_text.

    Pings are deduplicated within a batch, keeping the version from the latest poll. A batch has
    only ten polls, so collecting it into one row is safe regardless of the collector's volume.
    """
    batch_keys = ["batch_id", "batch_start", "collector_id"]
    assignments_df = outcomes_df.filter(F.col("outcome") == "batched")
    batched_df = polls_df.join(
        assignments_df.select("poll_id", "batch_id", "batch_start"), "poll_id"
    )
    latest_first = [F.desc("timestamp_captura"), F.desc("poll_id")]
    # Spark loses track of partitioning during parsing; repartition once after it for all later steps.
    pings_df = flatten_polls(batched_df).repartition("batch_id")
    records_df = keep_first_per_key(
        pings_df, ["batch_id", *PING_KEY], latest_first
    ).withColumns(
        {
            "place": F.struct("timestamp_captura", "poll_id", "pos"),
            "timestamp_gps": iso_text_in_zone(F.col("timestamp_gps"), FEED_ZONE),
            "timestamp_captura": iso_text(F.col("timestamp_captura")),
        }
    )
    lines = F.sort_array(
        F.collect_list(F.struct("place", csv_records.to_csv_record().alias("text")))
    )
    batch_start = F.col("batch_start")
    path = F.format_string(
        "%s/%s_collector%d_batch%d.csv",
        folder_name_column(batch_start),
        compact_stamp(batch_start),
        "collector_id",
        "batch_id",
    )
    csv_text = F.concat_ws("\n", F.lit(csv_records.HEADER), "lines.text", F.lit(""))
    return (
        records_df.groupBy(*batch_keys)
        .agg(lines.alias("lines"))
        .select(
            F.col("batch_id").alias("file_id"),
            path.alias("file_path"),
            csv_text.alias("csv_text"),
        )
    )


def collect_polls(
    polls_df: DataFrame, landing: LandingFolders, quarantine: Warehouse | None = None
) -> int:
    """Write the complete batches not yet in the landing zone, and return the number written."""
    outcomes_df = batch_polls(validate_polls(polls_df, quarantine))
    return landing.land(build_batch_files(polls_df, outcomes_df))


def parse_landed_batches(files_df: DataFrame) -> DataFrame:
    """Parse landed batch files into records, adding batch metadata from each file's path."""

    def extract_path_group(index: int) -> Column:
        return F.regexp_extract("file_path", _BATCH_FILE_PATTERN, index)

    metadata_cols = {
        "collector_id": extract_path_group(3).try_cast("bigint"),
        "batch_id": extract_path_group(4).try_cast("bigint"),
        "folder": extract_path_group(1),
        "batch_stamp": extract_path_group(2),
    }
    batch_files_df = files_df.filter(
        F.col("file_path").rlike(_BATCH_FILE_PATTERN)
    ).withColumns(metadata_cols)
    return csv_records.scan_by_position(batch_files_df).select(
        *metadata_cols, *LANDING_COLUMNS
    )
