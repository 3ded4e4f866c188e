"""Reports that match pings to stations and routes. `pings` are inside the service area."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.analytics.tracks import MAX_GAP_SECONDS
from pinglake.functions import geo
from pinglake.functions.text import normalise
from pinglake.functions.times import seconds_between
from pinglake.operators import percentiles
from pinglake.operators.graphs import shortest_paths
from pinglake.operators.ordered import with_previous
from pinglake.operators.rows import with_column_evaluated_once
from pinglake.operators.runs import Runs, earliest
from pinglake.operators.skew import join_lookup
from pinglake.plans.base import LATITUDE_RANGE, LONGITUDE_RANGE, day_period
from pinglake.schema import PING_KEY
from pinglake.session import materialize

STATION_RADIUS_M = 100
OFF_ROUTE_M = 150
BUNCHED_SECONDS = 120
MAX_LEG_SECONDS = 1800

_CELL_KEY = ("cell_y", "cell_x")

# Grid cells per degree. A station's buffer is narrower than a cell, so it spans at most 2x2 cells.
_ROUTE_GRID = 100
_STATION_GRID = 500
_CELLS_PER_STATION = 4

# Medians of microsecond durations are multiples of 0.5 microseconds, so integer ticks sum exactly.
_TICKS_PER_SECOND = 2_000_000


def with_nearest_station(pings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the `station_id` of the nearest station within `STATION_RADIUS_M`, or null.

    Stations are indexed by every grid cell their buffer overlaps, so each ping needs one lookup.
    """
    station_locations = stations.groupBy("latitude", "longitude").agg(
        F.min("station_id").alias("id")
    )
    grid_index = (
        _explode_to_grid_cells(
            station_locations,
            geo.position(),
            geo.position(),
            STATION_RADIUS_M,
            _STATION_GRID,
        )
        .groupBy(*_CELL_KEY)
        .agg(F.collect_list(F.struct("id", "latitude", "longitude")).alias("nearby"))
    )

    def to_distance_struct(station: Column) -> Column:
        distance_m = geo.great_circle_m(geo.position(), station)
        return F.struct(distance_m.alias("metres"), station["id"].alias("id"))

    pings_with_cell = pings.select("*", *geo.grid_cell(_STATION_GRID))
    lookup_size = stations.count() * _CELLS_PER_STATION
    candidates = join_lookup(
        pings_with_cell, grid_index, _CELL_KEY, lookup_size, "left"
    )
    nearest = with_column_evaluated_once(
        candidates, "nearest", F.array_min(F.transform("nearby", to_distance_struct))
    )
    station_id = F.when(
        F.col("nearest.metres") <= STATION_RADIUS_M, F.col("nearest.id")
    )
    return nearest.select(*pings.columns, station_id.alias("station_id"))


def detect_station_visits(
    pings: DataFrame, stations: DataFrame, *first_ping_cols: str
) -> DataFrame:
    """Return one row per vehicle visit to a station, with `first_ping_cols` from its first ping."""
    pings_with_station = with_nearest_station(
        pings.select(*PING_KEY, "latitude", "longitude", *first_ping_cols), stations
    )
    runs = Runs(
        *PING_KEY,
        constant=["station_id"],
        max_gap_seconds=MAX_GAP_SECONDS,
        figures=dict.fromkeys(first_ping_cols, earliest),
    )
    return runs.summarise(
        pings_with_station, where=F.col("station_id").isNotNull()
    ).select(
        "id_veiculo",
        F.col("started_at").alias("arrived_at"),
        F.col("ended_at").alias("left_at"),
        "station_id",
        *first_ping_cols,
        F.col("rows").alias("pings"),
    )


def compute_headways(pings: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize the time between consecutive arrivals per day, line, direction and station."""
    group_cols = ["data", "linha", "sentido", "station_id"]
    arrivals = (
        detect_station_visits(pings, stations, "linha", "sentido")
        .withColumn("data", F.col("arrived_at").cast("date"))
        .withColumn("sentido", normalise(F.col("sentido")))
        .select(*group_cols, "arrived_at")
        .dropna()
    )
    headway = seconds_between(F.col("previous.arrived_at"), F.col("arrived_at"))
    return (
        with_previous(arrivals, group_cols, "arrived_at")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("arrivals"),
            F.avg(headway).alias("mean_headway"),
            F.max(headway).alias("max_headway"),
            F.count_if(headway < BUNCHED_SECONDS).alias("bunched"),
        )
    )


def build_legs(pings: DataFrame, stations: DataFrame) -> DataFrame:
    """Build each vehicle's legs between consecutive stations, with the duration in `seconds`.

    After filtering to a vehicle's pings at stations, consecutive pings at different stations are
    the last of one visit and the first of the next, so there is no need to sessionize visits.
    """
    pings_with_station = with_nearest_station(
        pings.select(*PING_KEY, "latitude", "longitude"), stations
    )
    matched_pings = pings_with_station.select(*PING_KEY, "station_id").filter(
        F.col("station_id").isNotNull()
    )
    departed_at = F.col("previous.timestamp_gps")
    return (
        with_previous(matched_pings, ["id_veiculo"], "timestamp_gps")
        .select(
            "id_veiculo",
            departed_at.alias("departed_at"),
            F.col("timestamp_gps").alias("arrived_at"),
            F.col("previous.station_id").alias("from_station"),
            F.col("station_id").alias("to_station"),
            seconds_between(departed_at, F.col("timestamp_gps")).alias("seconds"),
        )
        .filter(F.col("from_station") != F.col("to_station"))
        .filter(F.col("seconds") <= MAX_LEG_SECONDS)
    )


def _aggregate_leg_times(legs: DataFrame, *group_cols: str) -> DataFrame:
    seconds = F.col("seconds")
    return (
        percentiles.ranked_value_counts(legs, group_cols, "seconds")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("legs"),
            percentiles.weighted_mean(seconds).alias("mean_seconds"),
            percentiles.exact_percentile(seconds, 0.5).alias("median_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )


def compute_segment_times(legs: DataFrame) -> DataFrame:
    """Summarize leg durations per station pair and day period of departure."""
    legs_with_period = legs.withColumn("periodo_dia", day_period(F.col("departed_at")))
    return _aggregate_leg_times(
        legs_with_period, "from_station", "to_station", "periodo_dia"
    )


def find_fastest_connections(legs: DataFrame) -> DataFrame:
    """Find the shortest travel times between stations, weighting edges by median leg duration."""
    edges = _aggregate_leg_times(legs, "from_station", "to_station").select(
        F.col("from_station").alias("source"),
        F.col("to_station").alias("target"),
        F.rint(F.col("median_seconds") * _TICKS_PER_SECOND)
        .cast("bigint")
        .alias("cost"),
    )
    return shortest_paths(edges).select(
        F.col("source").alias("from_station"),
        F.col("target").alias("to_station"),
        (F.col("cost") / _TICKS_PER_SECOND).alias("travel_seconds"),
        "links",
    )


def build_route_segments(line_stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a segment from each known stop on a line to the next; the last has zero length."""
    next_stop = F.lead(geo.position()).over(
        Window.partitionBy("linha").orderBy("stop_seq")
    )
    return line_stops.join(stations, "station_id").select(
        "linha",
        geo.position().alias("start"),
        F.coalesce(next_stop, geo.position()).alias("end"),
    )


def find_off_route_pings(
    pings: DataFrame, line_stops: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return pings more than `OFF_ROUTE_M` from their line's route, with the distance to it.

    An anti join on grid cell drops pings that have a nearby segment. Only the few remaining pings
    are compared with their whole route and shuffled.
    """
    output_cols = [*PING_KEY, "linha", "latitude", "longitude"]
    distance_m = geo.distance_to_segment_m(geo.position(), F.col("start"), F.col("end"))
    segments = materialize(build_route_segments(line_stops, stations))
    grid_index = _explode_to_grid_cells(
        segments, F.col("start"), F.col("end"), OFF_ROUTE_M, _ROUTE_GRID
    )
    pings_with_cell = pings.select(*output_cols, *geo.grid_cell(_ROUTE_GRID))
    off_route_pings = join_lookup(
        pings_with_cell,
        grid_index,
        ["linha", *_CELL_KEY],
        grid_index.count(),
        "left_anti",
        distance_m <= OFF_ROUTE_M,
    )
    ping_segment_pairs = join_lookup(
        off_route_pings, segments, ["linha"], segments.count()
    )
    return ping_segment_pairs.groupBy(*output_cols).agg(
        F.min(distance_m).alias("distance_m")
    )


def with_nearby_segments(
    pings: DataFrame, segments: DataFrame, *route_cols: str
) -> DataFrame:
    """Join each ping by grid cell to the segments of its route that may be within `OFF_ROUTE_M`."""
    grid_index = materialize(
        _explode_to_grid_cells(
            segments, F.col("start"), F.col("end"), OFF_ROUTE_M, _ROUTE_GRID
        )
    )
    pings_with_cell = pings.select("*", *geo.grid_cell(_ROUTE_GRID))
    return join_lookup(
        pings_with_cell, grid_index, [*route_cols, *_CELL_KEY], grid_index.count()
    ).drop(*_CELL_KEY)


def _explode_to_grid_cells(
    df: DataFrame, start: Column, end: Column, buffer_m: float, cells_per_degree: int
) -> DataFrame:
    """Explode rows to the service area cells in the buffered bounding box of `start` and `end`."""
    min_cos_latitude = math.cos(math.radians(max(map(abs, LATITUDE_RANGE))))
    buffer_deg = 1.01 * math.degrees(buffer_m / geo.EARTH_RADIUS_M) / min_cos_latitude
    axes = zip(_CELL_KEY, ("latitude", "longitude"), (LATITUDE_RANGE, LONGITUDE_RANGE))
    for cell_col, axis, (area_min, area_max) in axes:
        low = F.greatest(F.least(start[axis], end[axis]) - buffer_deg, F.lit(area_min))
        high = F.least(F.greatest(start[axis], end[axis]) + buffer_deg, F.lit(area_max))
        cells = F.sequence(
            F.floor(low * cells_per_degree), F.floor(high * cells_per_degree)
        )
        df = df.withColumn(cell_col, F.explode(F.when(low <= high, cells)))
    return df
