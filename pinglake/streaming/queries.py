"""Streaming jobs exposed as queries over a data directory.

Each query replays an input table in increments. The job is restarted for every increment and stops
after processing it, so state carries over only through its checkpoint and tables.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pinglake.plans.tables import METRICS
from pinglake.session import new_scratch_path
from pinglake.sources.datasets import read_dataset
from pinglake.sources.landing import LandingFolders
from pinglake.sources.warehouse import Warehouse
from pinglake.streaming import (
    alerts,
    fresh_feed,
    layers,
    load_monitor,
    monitors,
    poll_windows,
)
from pinglake.streaming.replay import replay
from pinglake.streaming.runtime import await_queries

_ARRIVAL_TIME_COLUMNS = {
    "feed_polls": "timestamp_captura",
    "landing_files": "landed_at",
    "staged_pings": "loaded_at",
}


def _replay_dataset(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] = ("*",)
) -> Iterator[DataFrame]:
    return replay(
        read_dataset(spark, data_dir, name).select(*columns),
        _ARRIVAL_TIME_COLUMNS[name],
    )


def _run_on_fresh_feed(
    spark: SparkSession,
    data_dir: str,
    start_monitor: Callable[..., StreamingQuery] | None = None,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    for staged in _replay_dataset(
        spark, data_dir, "staged_pings", fresh_feed.INPUT_COLUMNS
    ):
        await_queries(fresh_feed.start_fresh_feed(staged, warehouse, every=None))
        if start_monitor:
            await_queries(start_monitor(warehouse, every=None))
    return warehouse


def stream_feed_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch, land and load the polls with the feed service, and return the metrics table."""
    landing = LandingFolders(spark, new_scratch_path(spark, "landing"))
    warehouse = Warehouse.scratch(spark)
    for polls in _replay_dataset(spark, data_dir, "feed_polls"):
        await_queries(layers.start_feed_service(polls, landing, warehouse, every=None))
    return warehouse.read(METRICS)


def stream_window_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each ping per collector and ten-minute window."""
    warehouse = Warehouse.scratch(spark)
    for polls in _replay_dataset(spark, data_dir, "feed_polls"):
        await_queries(*poll_windows.start_poll_windows(polls, warehouse, every=None))
    return poll_windows.read_poll_windows(warehouse)


def stream_landing_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file into staging as it lands, and return the load ledger."""
    warehouse = Warehouse.scratch(spark)
    for files in _replay_dataset(spark, data_dir, "landing_files"):
        await_queries(layers.start_file_loader(files, warehouse, every=None))
    return warehouse.read(layers.LEDGER).drop("increment")


def stream_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally updated metrics table, including late rows and corrections."""
    warehouse = Warehouse.scratch(spark)
    for staged in _replay_dataset(spark, data_dir, "staged_pings"):
        await_queries(layers.start_metrics_service(staged, warehouse, every=None))
    return warehouse.read(METRICS)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of failing and late rows per load hour."""
    warehouse = Warehouse.scratch(spark)
    for staged in _replay_dataset(
        spark, data_dir, "staged_pings", load_monitor.INPUT_COLUMNS
    ):
        await_queries(load_monitor.start_load_monitor(staged, warehouse, every=None))
    return warehouse.read(load_monitor.LOAD_HOURS).drop("load_day")


def stream_fresh_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, on-time pings, deduplicated to the first version received."""
    return (
        _run_on_fresh_feed(spark, data_dir)
        .read(fresh_feed.FRESH_PINGS)
        .drop("increment")
    )


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known position and state of every vehicle."""
    warehouse = _run_on_fresh_feed(spark, data_dir, monitors.start_fleet_board)
    return warehouse.read(monitors.FLEET_BOARD).drop("last_day")


def stream_line_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle count and speed per line over 30-minute windows sliding every 10 minutes."""
    return monitors.read_line_speeds(
        _run_on_fresh_feed(spark, data_dir, monitors.start_line_speeds)
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's operating sessions, split on gaps in reporting."""
    return monitors.read_sessions(
        _run_on_fresh_feed(spark, data_dir, monitors.start_sessions)
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for vehicles that sent no pings for over ten minutes with the ignition on."""
    return alerts.read_silence_alerts(
        _run_on_fresh_feed(spark, data_dir, alerts.start_silence_alerts)
    )
