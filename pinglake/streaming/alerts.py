"""Alerts for vehicles that stop reporting while the ignition is on.

The latest ping across the fleet serves as the current time, so an alert is raised as soon as a
silence exceeds the threshold. Out-of-order pings can still shorten the silence or retract the
alert, so alerts are kept in an updatable table rather than emitted once from streaming state.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.functions.times import interval_seconds, timestamp_literal, window_number
from pinglake.operators.rows import filter_time_range
from pinglake.sources.warehouse import Table, Warehouse, column, distinct_partitions
from pinglake.streaming.fresh_feed import FRESH_PINGS, read_pings_since
from pinglake.streaming.runtime import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch

SILENCE_SECONDS = 600

_LOCATION_COLUMNS = ("linha", "latitude", "longitude")
_OPEN_ALERTS_PARTITION = date.max.isoformat()

SILENCES = Table(
    layer="live",
    name="silences",
    description="Pings with the ignition on that no other followed within ten minutes, or yet.",
    columns=(
        *FRESH_PINGS.pick("id_veiculo"),
        column("last_seen", "timestamp_ntz", "Time of the ping, in UTC."),
        *FRESH_PINGS.pick(*_LOCATION_COLUMNS),
        column(
            "resumed_at",
            "timestamp_ntz",
            "Time of the vehicle's next ping, if one came.",
        ),
        column(
            "is_alert",
            "boolean",
            "Whether the silence has lasted long enough to be raised.",
        ),
        column(
            "resumed_on",
            "date",
            f"Date of the next ping, or {_OPEN_ALERTS_PARTITION} without one.",
        ),
    ),
    partition_by="resumed_on",
)


def start_silence_alerts(
    warehouse: Warehouse, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a stream that raises, closes and retracts alerts as fresh pings arrive."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        since = batch_df.agg(F.min("timestamp_gps")).first()[0]
        if since is not None:
            _recompute_silences(warehouse, since)

    feed = warehouse.read_stream(FRESH_PINGS)
    return start_foreach_batch(feed, process_batch, warehouse, SILENCES.name, every)


def read_silence_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alerts raised so far. Open alerts have a null `resumed_at`."""
    return warehouse.read(SILENCES).filter("is_alert").drop("is_alert", "resumed_on")


def _recompute_silences(warehouse: Warehouse, since: datetime) -> None:
    """Recompute silences affected by pings at or after `since`, keeping any that ended earlier."""
    warehouse.recover(SILENCES)
    pings = read_pings_since(warehouse, since).withColumnRenamed(
        "timestamp_gps", "last_seen"
    )

    def update_silences(existing_silences: DataFrame) -> DataFrame:
        earlier_silences = filter_time_range(
            existing_silences, "last_seen", None, since
        )
        is_final = F.coalesce(
            F.col("resumed_at") < timestamp_literal(since), F.lit(False)
        )
        pending_silences = earlier_silences.filter(~is_final).withColumn(
            "ignicao", F.lit(1)
        )
        combined_pings = pings.unionByName(pending_silences, allowMissingColumns=True)
        max_event_time = pings.agg(F.max("last_seen")).scalar()
        return earlier_silences.filter(is_final).unionByName(
            _detect_silences(combined_pings, max_event_time)
        )

    feed_days = distinct_partitions(pings, F.col("last_seen").cast("date"))
    stored_days = [
        day for day in warehouse.partitions(SILENCES) if day >= since.date().isoformat()
    ]
    warehouse.revise_partitions(
        SILENCES, {*feed_days, *stored_days, _OPEN_ALERTS_PARTITION}, update_silences
    )


def _detect_silences(pings: DataFrame, max_event_time: Column) -> DataFrame:
    """Find ignition-on pings with no following ping within `SILENCE_SECONDS`.

    A silence cannot fit inside a tumbling window of that length, so only each window's last ping
    is compared with the next window's first.
    """
    last_seen = F.col("last_seen")
    resumed_at = F.col("resumed_at")
    deadline = last_seen + interval_seconds(SILENCE_SECONDS)
    open_partition = F.lit(_OPEN_ALERTS_PARTITION).cast("date")
    next_first_seen = F.lead("first_seen").over(
        Window.partitionBy("id_veiculo").orderBy("window")
    )
    return (
        pings.groupBy(
            "id_veiculo", window_number(last_seen, SILENCE_SECONDS).alias("window")
        )
        .agg(
            F.min(last_seen).alias("first_seen"),
            F.max(F.struct(last_seen, *_LOCATION_COLUMNS, "ignicao")).alias("last"),
        )
        .select("id_veiculo", "last.*", next_first_seen.alias("resumed_at"))
        .filter(
            (F.col("ignicao") == 1) & (resumed_at.isNull() | (resumed_at > deadline))
        )
        .withColumn("is_alert", max_event_time > deadline)
        .withColumn("resumed_on", F.coalesce(resumed_at.cast("date"), open_partition))
        .drop("ignicao")
    )
