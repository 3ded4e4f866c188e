"""Layer jobs exposed as queries over a data directory. Each writes to its own scratch warehouse."""

from collections.abc import Iterator
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.operators.rows import filter_time_range, union_all
from pinglake.plans import (
    base,
    collection,
    incremental,
    jobs,
    staging,
    stored,
    tables,
    withdrawal,
)
from pinglake.plans.inputs import read_base
from pinglake.plans.metrics import build_metrics
from pinglake.plans.register import merge_register
from pinglake.schema import LANDING_COLUMNS
from pinglake.session import materialize, new_scratch_path
from pinglake.sources import csv_records, feed
from pinglake.sources.catalog import summarize_published_partitions
from pinglake.sources.datasets import read_dataset, read_for_parsing
from pinglake.sources.landing import LandingArchive, LandingFolders
from pinglake.sources.warehouse import Warehouse

RUN_START = datetime(2024, 3, 1, 2, 30)

# The incremental queries split the staged pings into three loads at these `loaded_at` values.
LOAD_BOUNDARIES = (datetime(2024, 2, 28, 12), datetime(2024, 3, 1, 20))


def _read_landing_archive(spark: SparkSession, data_dir: str) -> LandingArchive:
    return LandingArchive(read_for_parsing(spark, data_dir, "landing_files"))


def _iter_loads(spark: SparkSession, data_dir: str) -> Iterator[tuple[int, DataFrame]]:
    staged_df = read_dataset(spark, data_dir, "staged_pings")
    for load_no, (start, end) in enumerate(
        pairwise((None, *LOAD_BOUNDARIES, None)), start=1
    ):
        yield load_no, filter_time_range(staged_df, "loaded_at", start, end)


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    jobs.run_models(read_dataset(spark, data_dir, "staged_pings"), warehouse)
    return warehouse


def poll_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every poll. Failed and malformed polls are quarantined."""
    polls_df = read_dataset(spark, data_dir, "feed_polls")
    return collection.validate_polls(polls_df, Warehouse.scratch(spark))


def poll_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each poll into one row per ping."""
    pings_df = feed.flatten_polls(read_for_parsing(spark, data_dir, "feed_polls"))
    return pings_df.select("poll_id", "pos", "collector_id", *LANDING_COLUMNS)


def poll_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable poll to a batch, or mark it as expired or pending."""
    polls_df = read_dataset(spark, data_dir, "feed_polls")
    return collection.batch_polls(collection.validate_polls(polls_df))


def collect_polls_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the polls as CSV batches, and return the records read back from the files."""
    landing = LandingFolders(spark, new_scratch_path(spark, "landing"))
    collection.collect_polls(read_dataset(spark, data_dir, "feed_polls"), landing)
    return collection.parse_landed_batches(landing.files())


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records of all landing files as strings, mapping columns by position."""
    files_df = read_for_parsing(spark, data_dir, "landing_files")
    csv_records.enforce_bad_record_budget(files_df)
    return csv_records.scan_by_position(files_df.select("file_id", "csv_text"))


def csv_realign_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records of all landing files as strings, mapping columns by header name."""
    records_df = csv_records.scan_by_header(
        read_for_parsing(spark, data_dir, "landing_files")
    )
    return records_df.select("file_id", "record_no", "header_ok", *LANDING_COLUMNS)


def safe_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw pings in strict mode."""
    return staging.cast_pings(read_for_parsing(spark, data_dir, "raw_pings"))


def lenient_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw pings in lenient mode, and count the values this recovers in each row."""
    return staging.cast_and_count_recovered(
        read_for_parsing(spark, data_dir, "raw_pings")
    )


def staging_load(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Run one staging load and return the staging table."""
    return jobs.load_staging(
        _read_landing_archive(spark, data_dir), Warehouse.scratch(spark), started_at
    )


def staging_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all landing files into one table partitioned by capture date."""
    return jobs.backfill_staging(
        _read_landing_archive(spark, data_dir), Warehouse.scratch(spark)
    )


def base_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build of the base table and return it."""
    return Warehouse.scratch(spark).replace(tables.BASE, read_base(spark, data_dir))


def base_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to `rows` arbitrary rows of the base layer."""
    return base.preview_base(read_dataset(spark, data_dir, "staged_pings"), rows)


def service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build of the metrics table and return it."""
    metrics_df = build_metrics(read_base(spark, data_dir))
    return Warehouse.scratch(spark).replace(tables.METRICS, metrics_df)


def layers_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers from all landing files, and return the metrics table."""
    return jobs.build_layers(
        _read_landing_archive(spark, data_dir), Warehouse.scratch(spark)
    )


def layers_tolerant_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics table after a full build with header-based mapping and lenient casts."""
    return jobs.build_layers(
        _read_landing_archive(spark, data_dir),
        Warehouse.scratch(spark),
        staging.TOLERANT,
    )


def daily_layer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job once per landing folder, and return the metrics table."""
    archive = LandingArchive(read_dataset(spark, data_dir, "landing_files"))
    return jobs.catch_up_daily_runs(archive, Warehouse.scratch(spark))


def feed_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from polls through landed CSV and all layers, and return the metrics."""
    landing = LandingFolders(spark, new_scratch_path(spark, "landing"))
    polls_df = read_dataset(spark, data_dir, "feed_polls")
    return jobs.process_feed(polls_df, landing, Warehouse.scratch(spark))


def metrics_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics table after three runs that each upsert only newly captured groups."""
    staged_df = read_dataset(spark, data_dir, "staged_pings")
    warehouse = Warehouse.scratch(spark)
    for run_no, end in enumerate((*LOAD_BOUNDARIES, None), start=1):
        incremental.upsert_metrics(
            warehouse, filter_time_range(staged_df, "loaded_at", None, end), run_no
        )
    return warehouse.read(tables.METRICS_BY_RUN)


def base_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three loads into the base table and return it."""
    warehouse = Warehouse.scratch(spark)
    for load_no, load_df in _iter_loads(spark, data_dir):
        incremental.merge_into_base(warehouse, load_df, load_no)
    return warehouse.read(incremental.merged_base_table())


def metrics_day_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics table after three loads that each recompute the affected dates."""
    warehouse = Warehouse.scratch(spark)
    for load_no, load_df in _iter_loads(spark, data_dir):
        incremental.apply_load(warehouse, load_df, load_no)
    return warehouse.read(tables.METRICS_BY_LOAD)


def fleet_register_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet register after upserting each vehicle's latest report."""
    register_df = read_dataset(spark, data_dir, "fleet_register")
    merged_df = merge_register(register_df, read_base(spark, data_dir))
    return Warehouse.scratch(spark).replace(tables.FLEET_REGISTER, merged_df)


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish the three layers, and return their column metadata from the catalog."""
    return jobs.publish_layers(_build_warehouse(spark, data_dir))


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three layers, reopen the warehouse and return up to ten arbitrary staging rows."""
    return stored.staging_preview(
        Warehouse(spark, _build_warehouse(spark, data_dir).root)
    )


def catalog_after_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each layer by date, as read through the catalog after each of three runs."""
    staged_df = read_dataset(spark, data_dir, "staged_pings")
    warehouse = Warehouse.scratch(spark, publishing=True)
    summaries = []
    aggregates = F.count("*").alias("stored_rows"), F.max("etl_update_date").alias(
        "latest_etl"
    )
    for run_no, end in enumerate((*LOAD_BOUNDARIES, None), start=1):
        jobs.run_models(filter_time_range(staged_df, "loaded_at", None, end), warehouse)
        summary_df = union_all(
            summarize_published_partitions(spark, table, *aggregates)
            for table in jobs.LAYERS
        )
        summaries.append(
            materialize(summary_df.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return union_all(summaries)


def layers_file_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build, withdraw the files with an invalid header, and return the metrics table."""
    archive = _read_landing_archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    group_key = F.struct(*tables.METRICS_KEY).alias("group")
    metrics_df = jobs.build_layers(archive, warehouse)
    before_df = materialize(
        metrics_df.select(group_key, F.col("total_registros").alias("pings_before"))
    )
    withdrawal.withdraw_files(
        warehouse, withdrawal.files_with_wrong_header(archive.files())
    )
    after_df = warehouse.read(tables.METRICS).select("*", group_key)
    return (
        after_df.join(before_df, "group", "left")
        .drop("group")
        .fillna(0, ["pings_before"])
    )
