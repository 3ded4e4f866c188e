"""Entry point for starting all live monitors on a stream of staged pings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pinglake.sources.warehouse import Warehouse
from pinglake.streaming.alerts import start_silence_alerts
from pinglake.streaming.fresh_feed import start_fresh_feed
from pinglake.streaming.load_monitor import start_load_monitor
from pinglake.streaming.monitors import (
    start_fleet_board,
    start_line_speeds,
    start_sessions,
)
from pinglake.streaming.runtime import DEFAULT_TRIGGER_INTERVAL, await_queries

_MONITOR_STARTERS = (
    start_fleet_board,
    start_line_speeds,
    start_sessions,
    start_silence_alerts,
)


def start_live_monitors(
    staged: DataFrame,
    warehouse: Warehouse,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """Start the load monitor, the fresh feed and its downstream monitors.

    If `every` is None, the feed runs to completion first so that the monitors see all its output.
    """
    feed_query = start_fresh_feed(staged, warehouse, every)
    if every is None:
        await_queries(feed_query)
    monitor_queries = [start(warehouse, every) for start in _MONITOR_STARTERS]
    return [feed_query, *monitor_queries, start_load_monitor(staged, warehouse, every)]
