"""Reports comparing observed trips with planned stops. `pings` are inside the service area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.analytics.network import (
    OFF_ROUTE_M,
    detect_station_visits,
    with_nearby_segments,
)
from pinglake.analytics.tracks import filter_in_service, sessionize_trips
from pinglake.functions import geo
from pinglake.functions.times import window_number
from pinglake.operators.ordered import cumulative_window, with_previous
from pinglake.operators.skew import join_lookup
from pinglake.schema import PING_KEY
from pinglake.session import materialize

# Directions of travel. VOLTA (the return direction) serves the stops in reverse order.
DIRECTIONS = ("IDA", "VOLTA", "CIRCULAR")

# Minimum route progress between consecutive pings, and the stop matching tolerance at either end.
MIN_PROGRESS_M = 1
STOP_TOLERANCE_M = 0.001

# Distances within this tolerance are treated as tied, to allow for floating-point error.
_TIE_TOLERANCE_M = 1e-9

_ROUTE_KEY = ["linha", "sentido"]
_TRIP_KEY = ["id_veiculo", "trip_no"]


def compute_trip_completion(
    pings: DataFrame, line_stops: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compare the planned and visited stations of each trip on a known route."""
    pings = _materialize_tracks(pings)
    route_plans = (
        _expand_stops_by_direction(line_stops)
        .groupBy(*_ROUTE_KEY)
        .agg(_collect_ordered_stations("order").alias("plan"))
    )
    lookup_size = line_stops.count() * len(DIRECTIONS)
    trips = materialize(
        join_lookup(sessionize_trips(pings), route_plans, _ROUTE_KEY, lookup_size)
    )

    # Match overlapping intervals only in their first shared minute to avoid duplicate pairs.
    overlap_start = F.greatest("started_at", "arrived_at")
    visit_minutes = _explode_by_minute(
        detect_station_visits(pings, stations).drop("pings"), "arrived_at", "left_at"
    )
    trip_visits = (
        _explode_by_minute(trips, "started_at", "ended_at")
        .join(visit_minutes, ["id_veiculo", "minute"])
        .filter(overlap_start <= F.least("ended_at", "left_at"))
        .filter(window_number(overlap_start, 60) == F.col("minute"))
        .groupBy(*_TRIP_KEY)
        .agg(_collect_ordered_stations("arrived_at").alias("visited"))
    )

    planned = F.col("plan")
    visited = F.coalesce("visited", F.array())
    origin_pos = F.array_position(visited, planned[0])
    terminus_pos_from_end = F.array_position(
        F.reverse(visited), F.element_at(planned, -1)
    )

    def is_downstream_visit(station: Column, index: Column) -> Column:
        return (
            (index >= origin_pos)
            & (index <= F.size(visited) - terminus_pos_from_end)
            & (station != planned[0])
        )

    counts = {
        "planned_stops": F.size(planned),
        "visits": F.size(visited),
        "stops_served": _lcs_length(planned, visited),
        "foreign_visits": F.size(
            F.filter(visited, lambda station: ~F.array_contains(planned, station))
        ),
    }
    is_completed = (
        (origin_pos > 0)
        & (terminus_pos_from_end > 0)
        & (F.size(F.filter(visited, is_downstream_visit)) > 0)
    )
    return trips.join(trip_visits, _TRIP_KEY, "left").select(
        *_TRIP_KEY,
        *_ROUTE_KEY,
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
        is_completed.alias("completed"),
    )


def interpolate_stop_times(
    pings: DataFrame, line_stops: DataFrame, stations: DataFrame
) -> DataFrame:
    """Linearly interpolate between on-route pings to find when each trip first passed each stop."""
    pings = _materialize_tracks(pings)
    stops = _build_route_stops(line_stops, stations)
    lookup_size = line_stops.count() * len(DIRECTIONS)
    trip_minutes = _explode_by_minute(
        sessionize_trips(pings).drop(*_ROUTE_KEY), "started_at", "ended_at"
    )
    trip_pings = (
        _with_route_progress(filter_in_service(pings), stops)
        .join(trip_minutes, ["id_veiculo", "minute"])
        .filter("timestamp_gps BETWEEN started_at AND ended_at")
        .select(*PING_KEY, "trip_no", *_ROUTE_KEY, "progress")
    )

    start_m = F.col("previous.progress")
    end_m = F.col("progress")
    previous_ts = F.col("previous.timestamp_gps")
    ping_pairs = with_previous(trip_pings, ["id_veiculo"], "timestamp_gps")
    ping_pairs = ping_pairs.filter("previous.trip_no = trip_no").filter(
        end_m - start_m >= MIN_PROGRESS_M
    )
    stop_offset_m = F.col("mark")
    is_in_range = stop_offset_m.between(
        start_m - STOP_TOLERANCE_M, end_m + STOP_TOLERANCE_M
    )
    passes_stop = is_in_range & (end_m - start_m < F.col("route_length") / 2)
    fraction = (F.least(F.greatest(stop_offset_m, start_m), end_m) - start_m) / (
        end_m - start_m
    )
    return (
        join_lookup(ping_pairs, stops, _ROUTE_KEY, lookup_size, where=passes_stop)
        .groupBy(*_TRIP_KEY, *_ROUTE_KEY, "stop_seq", "station_id")
        .agg(
            F.min(
                previous_ts + (F.col("timestamp_gps") - previous_ts) * fraction
            ).alias("passed_at")
        )
    )


def _materialize_tracks(pings: DataFrame) -> DataFrame:
    return materialize(
        pings.select(*PING_KEY, *_ROUTE_KEY, "latitude", "longitude", "velocidade")
    )


def _expand_stops_by_direction(line_stops: DataFrame) -> DataFrame:
    """Explode each stop into one row per direction, with its sort `order` in that direction."""
    sign = F.when(F.col("sentido") == DIRECTIONS[1], -1).otherwise(1)
    directed_stops = line_stops.withColumn(
        "sentido", F.explode(F.lit(list(DIRECTIONS)))
    )
    return directed_stops.withColumn("order", sign * F.col("stop_seq").cast("bigint"))


def _collect_ordered_stations(sort_col: str) -> Column:
    """Aggregate station ids into an array ordered by `sort_col`."""
    return F.sort_array(F.collect_list(F.struct(sort_col, "station_id")))["station_id"]


def _explode_by_minute(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode intervals to one row per `minute`, a join key that reduces skew from hot vehicles."""
    minutes = F.sequence(
        window_number(F.col(start_col), 60), window_number(F.col(end_col), 60)
    )
    return intervals.withColumn("minute", F.explode(minutes))


def _lcs_length(planned: Column, visited: Column) -> Column:
    """Compute the longest common subsequence length by dynamic programming on `planned` prefixes."""

    def find_match_indices(station: Column) -> Column:
        return F.array_compact(
            F.transform(planned, lambda stop, i: F.when(stop == station, i))
        )

    def update_lengths(lengths: Column, match_indices: Column) -> Column:
        def update_prefix(length: Column, prefix_size: Column) -> Column:
            candidates = F.transform(
                match_indices, lambda i: F.when(i < prefix_size, lengths[i] + 1)
            )
            return F.greatest(length, F.array_max(candidates))

        return F.transform(lengths, update_prefix)

    initial_lengths = F.array_repeat(F.lit(0), F.size(planned) + 1)
    return F.array_max(
        F.aggregate(
            F.transform(visited, find_match_indices), initial_lengths, update_lengths
        )
    )


def _build_route_stops(line_stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each known stop with its outgoing segment and distance along the route (`mark`)."""
    route_window = Window.partitionBy(*_ROUTE_KEY)
    ordered_window = route_window.orderBy("order")
    return materialize(
        _expand_stops_by_direction(line_stops)
        .join(stations, "station_id")
        .select(
            *_ROUTE_KEY,
            "order",
            "stop_seq",
            "station_id",
            geo.position().alias("start"),
        )
        .withColumn("end", F.coalesce(F.lead("start").over(ordered_window), "start"))
        .withColumn("length", geo.planar_distance_m(F.col("start"), F.col("end")))
        .withColumn("arrival", F.lag("length", default=0.0).over(ordered_window))
        .withColumn("mark", F.sum("arrival").over(cumulative_window(ordered_window)))
        .withColumn("route_length", F.max("mark").over(route_window))
    )


def _with_route_progress(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Return pings near their route, with their `minute` and `progress` at the nearest route point.

    Ties resolve to the minimum progress. Each ping is compared only with nearby segments,
    regardless of route length. Selecting the nearest segment shares its shuffle with a downstream
    join on vehicle and minute.
    """
    point_and_segment = geo.position(), F.col("start"), F.col("end")
    ping_key_cols = ["id_veiculo", "minute", "timestamp_gps"]
    segments = stops.select(*_ROUTE_KEY, "start", "end", "length", "mark")
    return (
        with_nearby_segments(pings, segments, *_ROUTE_KEY)
        .select(
            *PING_KEY,
            *_ROUTE_KEY,
            window_number(F.col("timestamp_gps"), 60).alias("minute"),
            geo.distance_to_segment_m(*point_and_segment).alias("off"),
            (
                F.col("mark")
                + geo.fraction_along_segment(*point_and_segment) * F.col("length")
            ).alias("progress"),
        )
        .filter(F.col("off") <= OFF_ROUTE_M + _TIE_TOLERANCE_M)
        .repartition("id_veiculo", "minute")
        .withColumn(
            "nearest", F.min("off").over(Window.partitionBy(*reversed(ping_key_cols)))
        )
        .filter(
            (F.col("nearest") <= OFF_ROUTE_M)
            & (F.col("off") <= F.col("nearest") + _TIE_TOLERANCE_M)
        )
        .groupBy(*ping_key_cols, *_ROUTE_KEY)
        .agg(F.min("progress").alias("progress"))
    )
