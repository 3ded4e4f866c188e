"""Streaming jobs that update the warehouse layers from polls, landed files or staged pings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.plans import base, collection, tables
from pinglake.plans.staging import STRICT, Reading, stage_files
from pinglake.session import Steps, cached
from pinglake.sources import feed
from pinglake.sources.csv_records import bad_record_count
from pinglake.sources.landing import LandingFolders, file_id
from pinglake.sources.warehouse import Table, Warehouse, column
from pinglake.streaming.hourly_merge import apply_increment
from pinglake.streaming.runtime import (
    DEFAULT_TRIGGER_INTERVAL,
    partition_by_increment,
    list_increment_files,
    start_foreach_batch,
    write_increment,
)

STAGING = partition_by_increment(tables.STAGING_FROM_FILES)
LOADED_PINGS = replace(STAGING, name="loaded_pings")
REJECTED_POLLS = partition_by_increment(tables.REJECTED_POLLS)

# An increment is a single table partition, so rebalancing would concentrate it in a few tasks.
_STAGING_NO_REBALANCE = replace(STAGING, rebalances=False)

LEDGER = partition_by_increment(
    Table(
        layer="staging",
        name="load_ledger",
        description="One row per landed file that was loaded into staging.",
        columns=(
            tables.FILE_ID,
            column("staged_rows", "bigint", "Rows of the file in the staging table."),
            column("bad_records", "bigint", "Records left out for broken quoting."),
            column("complete_rows", "bigint", "Staged rows with all required fields."),
            column(
                "first_capture",
                "timestamp_ntz",
                "Earliest capture among the staged rows.",
            ),
            column(
                "last_capture", "timestamp_ntz", "Latest capture among the staged rows."
            ),
        ),
    )
)

_POLL_OUTCOMES = Table(
    layer="_state",
    name="poll_outcomes",
    description="What became of the polls that one increment brought or inherited.",
    columns=(
        *tables.REJECTED_POLLS.pick(*feed.POLL_COLUMNS),
        column("outcome", "string", "batched, expired or pending."),
        column("batch_id", "bigint", "Id of the first poll of the batch."),
        column(
            "batch_start",
            "timestamp_ntz",
            "Capture time of the first poll of the batch.",
        ),
    ),
)
_HELD_POLLS = Table(
    layer="_state",
    name="held_polls",
    description="Usable polls that were still waiting for their batch after one increment.",
    columns=tables.REJECTED_POLLS.pick(*feed.POLL_COLUMNS, "status", "payload"),
)


def get_held_polls_table(batch_id: int) -> Table:
    """Return one of two alternating state tables, so a retried micro-batch reads the same input."""
    return replace(_HELD_POLLS, name=f"{_HELD_POLLS.name}_{batch_id % 2}")


def start_feed_service(
    polls: DataFrame,
    landing: LandingFolders,
    warehouse: Warehouse,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    read_options: Reading = STRICT,
) -> StreamingQuery:
    """Batch polls as they arrive in capture order, land each batch and refresh all layers.

    Pending polls are stored in a table rather than in per-collector state. This lets each
    micro-batch reuse the batch job's operator, which spreads even a hot collector over many tasks.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(feed.classify_polls(_repartition_evenly(batch_df))) as classified:
            write_increment(
                warehouse,
                REJECTED_POLLS,
                feed.filter_rejected_polls(classified),
                batch_id,
            )
            previous_pending = warehouse.read(get_held_polls_table(batch_id - 1))
            candidates = previous_pending.unionByName(
                classified, allowMissingColumns=True
            )
            outcomes = warehouse.replace(
                _POLL_OUTCOMES, collection.batch_polls(candidates)
            )
            pending = outcomes.filter(F.col("outcome") == "pending")
            warehouse.replace(
                get_held_polls_table(batch_id),
                candidates.join(pending, "poll_id", "semi"),
            )
            with Steps(warehouse.spark) as steps:
                files = steps.store(collection.build_batch_files(candidates, outcomes))
                landing.land(files)
                records = stage_files(files, read_options)
                staged = write_increment(
                    warehouse, _STAGING_NO_REBALANCE, records, batch_id
                )
        apply_increment(warehouse, staged, batch_id, base.TIE_BREAK_BY_FILE_POSITION)

    return start_foreach_batch(polls, process_batch, warehouse, "feed_service", every)


def _repartition_evenly(polls: DataFrame) -> DataFrame:
    """Spread polls evenly across cores. Payloads compress too well for file size to reflect load."""
    cores = polls.sparkSession.sparkContext.defaultParallelism
    return polls.repartition(
        cores * (polls.rdd.getNumPartitions() // cores + 1), "poll_id"
    )


def start_file_loader(
    files: DataFrame,
    warehouse: Warehouse,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    read_options: Reading = STRICT,
) -> StreamingQuery:
    """Append each landed file to staging once, regardless of folder, and record it in the ledger."""
    job = "file_loader"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = write_increment(
            warehouse, LOADED_PINGS, stage_files(batch_df, read_options), batch_id
        )
        file_stats = staged.groupBy("file_id").agg(
            F.count("*").alias("staged_rows"),
            F.count_if(base.is_complete()).alias("complete_rows"),
            F.min("etl_update_date").alias("first_capture"),
            F.max("etl_update_date").alias("last_capture"),
        )
        # Zero-byte files produce no rows, so they appear only in the stream's source log.
        source_files = list_increment_files(warehouse, job, batch_id).filter(
            "endswith(path, '.csv')"
        )
        entries = (
            batch_df.select("file_id", bad_record_count().alias("bad_records"))
            .union(source_files.select(file_id(F.col("path")), F.lit(0)))
            .groupBy("file_id")
            .agg(F.sum("bad_records").alias("bad_records"))
            .join(file_stats, "file_id", "left")
            .fillna(0, ["staged_rows", "complete_rows"])
        )
        write_increment(warehouse, LEDGER, entries, batch_id)

    return start_foreach_batch(files, process_batch, warehouse, job, every)


def start_metrics_service(
    staged: DataFrame,
    warehouse: Warehouse,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Incrementally update base and metrics to match a full rebuild from all staged pings.

    There is no watermark: the base table is the state, so arbitrarily late corrections are applied.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_increment(warehouse, batch_df, batch_id)

    return start_foreach_batch(
        staged, process_batch, warehouse, "metrics_service", every
    )
