"""The input feed for the live monitors: valid, on-time pings, deduplicated by first arrival.

Each increment is one folder, staged and then moved into the table atomically. A monitor therefore
never sees an increment's later pings before its earlier ones, which its watermark would then drop.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.functions.times import interval_seconds, to_event_time
from pinglake.operators.rows import filter_time_range
from pinglake.plans import base, tables
from pinglake.schema import PING_KEY
from pinglake.sources.warehouse import Table, Warehouse, column
from pinglake.streaming.runtime import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch

# A ping is on time if its GPS time is at most this long before or after its load time.
MAX_LATENESS_SECONDS = 20 * 60

# In load order, on-time pings are out of order by at most twice the maximum lateness. An extra ten
# minutes allows for loads that complete out of order.
WATERMARK_SECONDS = 2 * MAX_LATENESS_SECONDS + 10 * 60

FRESH_PINGS = Table(
    layer="live",
    name="fresh_pings",
    description="Each timely ping inside the service area, in the version that arrived first.",
    columns=(
        *tables.BASE.pick(*PING_KEY),
        tables.RECORD_ID,
        *tables.BASE.pick("linha", "latitude", "longitude", "velocidade", "ignicao"),
        tables.LOADED_AT,
        column(
            "increment",
            "string",
            "Latest GPS time and number of the writing micro-batch.",
        ),
    ),
    partition_by="increment",
)

# The staged columns that the feed reads.
INPUT_COLUMNS = tuple(name for name in FRESH_PINGS.column_names if name != "increment")


def filter_fresh_rows(staged: DataFrame) -> DataFrame:
    """Return the on-time staged rows that have a vehicle ID and are inside the service area."""
    is_on_time = F.abs(F.col("loaded_at") - F.col("timestamp_gps")) <= interval_seconds(
        MAX_LATENESS_SECONDS
    )
    fresh_pings = staged.filter(
        F.col("id_veiculo").isNotNull() & base.in_service_area() & is_on_time
    )
    return base.with_finite_numbers(fresh_pings.select(*INPUT_COLUMNS))


def read_pings_since(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Read pings with a GPS time at or after `since`, pruning partitions that end before it."""
    recent_partitions = [
        name
        for name in warehouse.partitions(FRESH_PINGS)
        if name >= _format_timestamp(since)
    ]
    return filter_time_range(
        warehouse.read(FRESH_PINGS, recent_partitions), "timestamp_gps", since, None
    )


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="seconds").replace(":", "")


def start_fresh_feed(
    staged: DataFrame,
    warehouse: Warehouse,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a stream that appends pings not already in the feed.

    `dropDuplicates` would keep an arbitrary version within a micro-batch, so the first arrival is
    selected explicitly and anti-joined with the feed's recent pings. This also makes retries
    idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fresh_pings = filter_fresh_rows(batch_df)
        earliest, latest = fresh_pings.agg(
            F.min("timestamp_gps"), F.max("timestamp_gps")
        ).first()
        if earliest is None:
            return
        deduplicated = base.deduplicate_pings(fresh_pings, ["loaded_at", "record_id"])
        new_pings = deduplicated.join(
            read_pings_since(warehouse, earliest), list(PING_KEY), "left_anti"
        )
        increment = F.lit(f"{_format_timestamp(latest)}_{batch_id}")
        warehouse.replace_partitions(
            FRESH_PINGS, new_pings.withColumn("increment", increment)
        )

    return start_foreach_batch(
        staged, process_batch, warehouse, FRESH_PINGS.name, every
    )


def with_gps_watermark(pings: DataFrame) -> DataFrame:
    """Add the GPS time as `event_time`, with a watermark long enough to drop no feed pings."""
    timestamped_pings = pings.withColumn(
        "event_time", to_event_time(F.col("timestamp_gps"))
    )
    return timestamped_pings.withWatermark("event_time", f"{WATERMARK_SECONDS} seconds")
