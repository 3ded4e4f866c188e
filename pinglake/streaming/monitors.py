"""Live monitors on the fresh feed: the fleet board, line speeds and operating sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.analytics.tracks import MAX_GAP_SECONDS
from pinglake.functions.times import from_event_time
from pinglake.operators.rows import create_empty_df
from pinglake.session import setting
from pinglake.sources.warehouse import Table, Warehouse, column
from pinglake.streaming import runtime
from pinglake.streaming.fresh_feed import FRESH_PINGS, with_gps_watermark
from pinglake.streaming.runtime import DEFAULT_TRIGGER_INTERVAL

SPEED_WINDOW = "30 minutes"
SPEED_WINDOW_SLIDE = "10 minutes"

# Merges a vehicle's pings into sessions before the shuffle, reducing skew from hot vehicle IDs.
_PREMERGE_SESSIONS_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

_LATEST_STATE_COLUMNS = (
    "timestamp_gps",
    "linha",
    "latitude",
    "longitude",
    "velocidade",
    "ignicao",
)

FLEET_BOARD = Table(
    layer="live",
    name="fleet_board",
    description="The latest known position and state of every vehicle.",
    columns=(
        *FRESH_PINGS.pick("id_veiculo", *_LATEST_STATE_COLUMNS),
        column("pings", "bigint", "All pings of the vehicle so far."),
        column("last_day", "date", "UTC date of the latest ping."),
    ),
    partition_by="last_day",
)
LINE_SPEEDS = Table(
    layer="live",
    name="line_speeds",
    description="Fleet and speed per line in finished half-hour windows.",
    columns=(
        column("window_start", "timestamp_ntz", "Start of the window, in UTC."),
        *FRESH_PINGS.pick("linha"),
        column("pings", "bigint", "Pings in the window."),
        column("vehicles", "bigint", "Different vehicles among them."),
        column("stopped", "bigint", "Pings with a speed of zero."),
        column("mean_speed", "double", "Mean speed in km/h."),
    ),
)
SESSIONS = Table(
    layer="live",
    name="vehicle_sessions",
    description="Finished stretches in which a vehicle kept reporting.",
    columns=(
        *FRESH_PINGS.pick("id_veiculo"),
        column("started_at", "timestamp_ntz", "Time of the first ping, in UTC."),
        column("ended_at", "timestamp_ntz", "Time of the last ping, in UTC."),
        column("pings", "bigint", "Pings in the session."),
        column("moving_pings", "bigint", "Pings with a speed above zero."),
        column("top_speed", "double", "Highest speed in km/h."),
    ),
)


def start_fleet_board(
    warehouse: Warehouse, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Maintain the latest row for each vehicle. State is bounded by the fleet size.

    Rows are partitioned by last ping date, so out-of-service vehicles are not rewritten.
    """
    board = (
        warehouse.read_stream(FRESH_PINGS)
        .groupBy("id_veiculo")
        .agg(
            F.max(F.struct(*_LATEST_STATE_COLUMNS)).alias("latest"),
            F.count("*").alias("pings"),
        )
        .select("id_veiculo", "latest.*", "pings")
        .withColumn("last_day", F.col("timestamp_gps").cast("date"))
    )
    return runtime.start_upsert_stream(
        board, warehouse, FLEET_BOARD, "id_veiculo", every
    )


def start_line_speeds(
    warehouse: Warehouse, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append the line speeds for each sliding window once it is finalized.

    Streaming does not support exact distinct counts, so this aggregates by vehicle, then by line.
    """
    windows = _aggregate_by_line(
        _aggregate_by_vehicle_and_window(warehouse.read_stream(FRESH_PINGS))
    )
    return runtime.start_append_stream(windows, warehouse, LINE_SPEEDS, every)


def read_line_speeds(warehouse: Warehouse) -> DataFrame:
    """Return the line speeds for both finalized and open windows."""
    schema = _aggregate_by_vehicle_and_window(
        create_empty_df(warehouse.spark, FRESH_PINGS.schema)
    ).schema
    keys = ["window", "linha", "id_veiculo"]
    open_windows = _aggregate_by_line(
        runtime.read_open_groups(warehouse, LINE_SPEEDS, schema, keys, operator=1)
    )
    return runtime.union_finished_and_open(
        warehouse.read(LINE_SPEEDS), open_windows, "window_start"
    )


def _aggregate_by_vehicle_and_window(pings: DataFrame) -> DataFrame:
    return (
        with_gps_watermark(pings)
        .groupBy(
            F.window("event_time", SPEED_WINDOW, SPEED_WINDOW_SLIDE),
            "linha",
            "id_veiculo",
        )
        .agg(
            F.count("*").alias("pings"),
            F.count_if(F.col("velocidade") == 0).alias("stopped"),
            F.sum("velocidade").alias("speed"),
            F.count("velocidade").alias("speeds"),
        )
    )


def _aggregate_by_line(per_vehicle: DataFrame) -> DataFrame:
    per_line = per_vehicle.groupBy("window", "linha").agg(
        F.sum("pings").alias("pings"),
        F.count("*").alias("vehicles"),
        F.sum("stopped").alias("stopped"),
        F.try_divide(F.sum("speed"), F.sum("speeds")).alias("mean_speed"),
    )
    start = from_event_time(F.col("window.start"))
    return per_line.select(start.alias("window_start"), "*").drop("window")


def start_sessions(
    warehouse: Warehouse, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append each vehicle session once the watermark closes it."""
    sessions = _sessionize(warehouse.read_stream(FRESH_PINGS))
    with setting(warehouse.spark, _PREMERGE_SESSIONS_SETTING, "true"):
        return runtime.start_append_stream(sessions, warehouse, SESSIONS, every)


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Return both finalized and open vehicle sessions."""
    schema = _sessionize(create_empty_df(warehouse.spark, FRESH_PINGS.schema)).schema
    state = runtime.read_open_groups(
        warehouse, SESSIONS, schema, ["id_veiculo", "session_window"]
    )
    open_sessions = state.drop("session_window")
    return runtime.union_finished_and_open(
        warehouse.read(SESSIONS), open_sessions, "ended_at"
    )


def _sessionize(pings: DataFrame) -> DataFrame:
    return (
        with_gps_watermark(pings)
        .groupBy(
            "id_veiculo", F.session_window("event_time", f"{MAX_GAP_SECONDS} seconds")
        )
        .agg(
            F.min("timestamp_gps").alias("started_at"),
            F.max("timestamp_gps").alias("ended_at"),
            F.count("*").alias("pings"),
            F.count_if(F.col("velocidade") > 0).alias("moving_pings"),
            F.max("velocidade").alias("top_speed"),
        )
    )
