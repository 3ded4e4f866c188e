"""Windowed poll batches: the latest version of each ping per collector and ten-minute window."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.functions.times import compact_stamp, from_event_time, to_event_time
from pinglake.operators.rows import create_empty_df
from pinglake.plans.tables import REJECTED_POLLS, STAGING
from pinglake.schema import PING_FIELDS, PING_KEY
from pinglake.sources import feed
from pinglake.sources.warehouse import Table, Warehouse, column
from pinglake.streaming import runtime

WINDOW_DURATION = "10 minutes"
WATERMARK_DELAY = "10 minutes"

POLL_WINDOWS = Table(
    layer="staging",
    name="poll_windows",
    description="The last version of each ping per collector and finished ten-minute window.",
    columns=(
        *REJECTED_POLLS.pick("collector_id"),
        column("window_start", "timestamp_ntz", "Start of the capture window, in UTC."),
        column("batch_stamp", "string", "The window's start as yyyyMMdd_HHmmss."),
        *REJECTED_POLLS.pick("poll_id"),
        *(
            (
                field
                if field.name in PING_KEY
                else column(field.name, "string", "The feed's text.")
            )
            for field in STAGING.pick(*PING_FIELDS)
        ),
        *REJECTED_POLLS.pick("timestamp_captura"),
        column("window_date", "date", "UTC date of the window."),
    ),
    partition_by="window_date",
)
REJECTED_WINDOW_POLLS = replace(REJECTED_POLLS, name="window_polls")

_GROUP_KEYS = ("window", "collector_id", *PING_KEY)


def start_poll_windows(
    polls: DataFrame,
    warehouse: Warehouse,
    every: str | None = runtime.DEFAULT_TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """Append each window once it is finalized, and quarantine unparseable polls."""
    windowed = _flatten_window_groups(
        _latest_versions_per_window(feed.flatten_polls(polls))
    )
    rejected = feed.filter_rejected_polls(feed.classify_polls(polls))
    return [
        runtime.start_append_stream(windowed, warehouse, POLL_WINDOWS, every),
        runtime.start_append_stream(rejected, warehouse, REJECTED_WINDOW_POLLS, every),
    ]


def read_poll_windows(warehouse: Warehouse) -> DataFrame:
    """Return the rows of both finalized and open windows."""
    schema = _latest_versions_per_window(
        create_empty_df(warehouse.spark, POLL_WINDOWS.schema)
    ).schema
    open_windows = _flatten_window_groups(
        runtime.read_open_groups(warehouse, POLL_WINDOWS, schema, _GROUP_KEYS)
    )
    combined = runtime.union_finished_and_open(
        warehouse.read(POLL_WINDOWS), open_windows, "window_start"
    )
    return combined.drop("window_date")


def _latest_versions_per_window(pings: DataFrame) -> DataFrame:
    value_columns = [name for name in PING_FIELDS if name not in PING_KEY]
    return (
        pings.withColumn("event_time", to_event_time(F.col("timestamp_captura")))
        .withWatermark("event_time", WATERMARK_DELAY)
        .groupBy(F.window("event_time", WINDOW_DURATION), *_GROUP_KEYS[1:])
        .agg(
            F.max(F.struct("timestamp_captura", "poll_id", *value_columns)).alias(
                "last"
            )
        )
    )


def _flatten_window_groups(groups: DataFrame) -> DataFrame:
    start = from_event_time(F.col("window.start"))
    window_columns = {
        "window_start": start,
        "batch_stamp": compact_stamp(start),
        "window_date": start.cast("date"),
    }
    return (
        groups.select(*_GROUP_KEYS, "last.*")
        .withColumns(window_columns)
        .select(*POLL_WINDOWS.column_names)
    )
