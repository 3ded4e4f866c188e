"""Batch jobs started by a scheduler. A failed step stops all downstream steps."""

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import timestamp_literal
from pinglake.operators.checks import run_checks
from pinglake.operators.rows import union_all
from pinglake.plans import incremental, tables
from pinglake.plans.base import (
    TIE_BREAK_BY_FILE_POSITION,
    build_base,
    with_finite_numbers,
)
from pinglake.plans.collection import collect_polls
from pinglake.plans.metrics import build_metrics
from pinglake.plans.staging import STRICT, Reading, stage_files
from pinglake.sources.catalog import publish, describe_published_columns
from pinglake.sources.csv_records import enforce_bad_record_budget
from pinglake.sources.landing import (
    LandingFolders,
    LandingZone,
    folder_date,
    last_run_start,
    get_run_date,
)
from pinglake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

LAYERS = (tables.STAGING, tables.BASE, tables.METRICS)

# Transformations that build each layer from the previous one; staging is built from typed pings.
LAYER_BUILDERS = (with_finite_numbers, build_base, build_metrics)


def load_staging(
    landing: LandingZone,
    warehouse: Warehouse,
    started_at: datetime | None = None,
    reading: Reading = STRICT,
) -> DataFrame:
    """Overwrite the staging table and return it.

    If `started_at` is given, read only the files that had landed in the run date's folder by that
    time. Otherwise, read all files.
    """
    if started_at is None:
        files_df = landing.files()
    else:
        files_df = landing.files(get_run_date(started_at))
        files_df = files_df.filter(F.col("landed_at") <= timestamp_literal(started_at))
    enforce_bad_record_budget(files_df, reading.bad_record_budget)
    return warehouse.replace(tables.STAGING_FROM_FILES, stage_files(files_df, reading))


def backfill_staging(
    landing: LandingZone, warehouse: Warehouse, reading: Reading = STRICT
) -> DataFrame:
    """Compact all landing files into the staging history, overwriting affected date partitions."""
    files_df = landing.files()
    enforce_bad_record_budget(files_df, reading.bad_record_budget)
    capture_date = F.coalesce(F.col("etl_update_date").cast("date"), folder_date())
    staged_df = stage_files(files_df, reading).withColumn("capture_date", capture_date)
    warehouse.replace_partitions(tables.STAGING_HISTORY, staged_df)
    return warehouse.read(tables.STAGING_HISTORY)


def build_layers(
    landing: LandingZone, warehouse: Warehouse, reading: Reading = STRICT
) -> DataFrame:
    """Rebuild staging, base and metrics from all landing files, and return the metrics table."""
    staged_df = load_staging(landing, warehouse, reading=reading)
    base_df = warehouse.replace(
        tables.BASE, build_base(staged_df, TIE_BREAK_BY_FILE_POSITION)
    )
    return warehouse.replace(tables.METRICS, build_metrics(base_df))


def refresh_layers(
    staged_df: DataFrame,
    warehouse: Warehouse,
    builders: Sequence[Callable[[DataFrame], DataFrame]] = LAYER_BUILDERS,
) -> dict[str, str]:
    """Rebuild each layer in order from the stored upstream layer, and return their statuses.

    A status is `replaced`, `failed`, or `skipped` after an upstream failure. Failed and skipped
    layers keep their existing data.
    """
    statuses = {table.layer: "skipped" for table in LAYERS}
    df = staged_df
    for table, build in zip(
        (tables.STAGING.plus(tables.RECORD_ID), *LAYERS[1:]), builders
    ):
        try:
            df = warehouse.replace(table, build(df))
        except (Py4JJavaError, PySparkException) as error:
            log.error("%s failed and keeps its old rows: %.500s", table.layer, error)
            return statuses | {table.layer: "failed"}
        statuses[table.layer] = "replaced"
    return statuses


def run_models(staged_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite staging and base from typed pings, and upsert metrics newer than the watermark."""
    warehouse.replace(tables.STAGING, with_finite_numbers(staged_df))
    base_df = warehouse.replace(tables.BASE, build_base(staged_df))
    watermark = incremental.get_latest_capture_time(warehouse, tables.METRICS)
    incremental.upsert_newer_groups(
        warehouse, tables.METRICS, build_metrics(base_df), watermark
    )


def run_daily(
    landing: LandingZone,
    warehouse: Warehouse,
    started_at: datetime,
    reading: Reading = STRICT,
) -> None:
    """Rebuild staging and base from the scheduled run's date folder, and upsert newer metrics."""
    run_date = get_run_date(started_at)
    log.info("building the layers from the folder of %s", run_date)
    staged_df = load_staging(landing, warehouse, started_at, reading)
    base_df = warehouse.replace(
        tables.BASE, build_base(staged_df, TIE_BREAK_BY_FILE_POSITION)
    )
    metrics_df = build_metrics(base_df).withColumn(
        "folder_date", F.lit(run_date.isoformat()).cast("date")
    )
    watermark = incremental.get_latest_capture_time(warehouse, tables.METRICS_BY_FOLDER)
    incremental.upsert_newer_groups(
        warehouse, tables.METRICS_BY_FOLDER, metrics_df, watermark
    )


def catch_up_daily_runs(
    landing: LandingZone, warehouse: Warehouse, reading: Reading = STRICT
) -> DataFrame:
    """Execute each day's final run for folders newer than the last one that updated the metrics."""
    warehouse.recover(tables.METRICS_BY_FOLDER)
    last_folder_date = (
        warehouse.read(tables.METRICS_BY_FOLDER).agg(F.max("folder_date")).first()[0]
    )
    for run_date, folder in landing.by_day(after=last_folder_date):
        run_daily(folder, warehouse, last_run_start(run_date), reading)
    return warehouse.read(tables.METRICS_BY_FOLDER)


def check_layers(layers: Iterable[tuple[Table, DataFrame]]) -> DataFrame:
    """Run each table's declared data quality checks on its DataFrame, and return the results."""
    return union_all(
        run_checks(df, table.checks).select(F.lit(table.layer).alias("layer"), "*")
        for table, df in layers
    )


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run data quality checks on the three stored layers and save the results."""
    results_df = check_layers((table, warehouse.read(table)) for table in LAYERS)
    return warehouse.replace(tables.CHECK_RESULTS, results_df)


def publish_layers(warehouse: Warehouse) -> DataFrame:
    """Register the three stored layers in the catalog, and return its metadata for their columns."""
    for table in LAYERS:
        publish(warehouse, table)
    return union_all(
        describe_published_columns(warehouse.spark, table) for table in LAYERS
    )


def process_feed(
    polls_df: DataFrame,
    landing: LandingFolders,
    warehouse: Warehouse,
    reading: Reading = STRICT,
) -> DataFrame:
    """Run the full pipeline: land the polls, build and check the layers, and return the metrics."""
    num_batches = collect_polls(polls_df, landing, quarantine=warehouse)
    log.info("landed %d new batches", num_batches)
    metrics_df = build_layers(landing, warehouse, reading)
    check_warehouse(warehouse)
    return metrics_df
