"""Query entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.analytics import (
    collectors,
    estimates,
    fleet,
    lines,
    network,
    places,
    timetable,
    tracks,
)
from pinglake.plans.inputs import read_base, read_valid_pings
from pinglake.plans.metrics import build_metrics
from pinglake.sources.datasets import read_dataset
from pinglake.sources.warehouse import Warehouse


def _read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stations")


def _load_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.build_legs(
        read_valid_pings(spark, data_dir), _read_stations(spark, data_dir)
    )


def metrics_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest metric rows, largest fleets first."""
    return lines.get_latest_metrics(build_metrics(read_base(spark, data_dir)))


def metrics_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute odometer distance per day, line and day period."""
    return lines.compute_odometer_distance(read_valid_pings(spark, data_dir))


def metrics_ignition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and vehicles with the ignition on, per day, line and day period."""
    return lines.compute_ignition_shares(read_valid_pings(spark, data_dir))


def metrics_local_time(
    spark: SparkSession, data_dir: str, report_zone: str = "America/Sao_Paulo"
) -> DataFrame:
    """Compute service metrics by local calendar day and local peak hours."""
    return build_metrics(read_base(spark, data_dir), report_zone)


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service KPIs with subtotals over day, line and day period."""
    return lines.build_kpi_cube(read_valid_pings(spark, data_dir))


def line_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fleet size and speed trends per line."""
    return lines.compute_daily_trend(read_valid_pings(spark, data_dir))


def speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of moving speed per line, weekday and hour."""
    return lines.compute_speed_distribution(read_valid_pings(spark, data_dir))


def line_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle count and capacity per line and 10-minute window, flagging the daily peak."""
    return lines.compute_service_supply(read_valid_pings(spark, data_dir))


def approx_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts at four grains from stored daily sketches."""
    sketches = estimates.build_fleet_sketches(read_valid_pings(spark, data_dir))
    stored_sketches = Warehouse.scratch(spark).replace(
        estimates.FLEET_SKETCHES, sketches
    )
    return estimates.estimate_fleet_counts(stored_sketches)


def approx_speed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 of speed and capture delay per day and line."""
    return estimates.estimate_speed_and_delay_quantiles(
        read_valid_pings(spark, data_dir)
    )


def stratified_ping_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted 1% sample that covers every line and day period."""
    return estimates.draw_stratified_sample(read_valid_pings(spark, data_dir), seed)


def collector_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed health metrics per collector."""
    return collectors.compute_collector_uptime(
        read_dataset(spark, data_dir, "feed_polls")
    )


def vehicle_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tracked time, stationary time, lines served and distance per vehicle and day."""
    return tracks.compute_daily_usage(read_valid_pings(spark, data_dir))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's pings into trips by line and direction."""
    return tracks.sessionize_trips(read_valid_pings(spark, data_dir))


def speed_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes where a vehicle remains stationary or stays above 60 km/h."""
    return tracks.detect_speed_episodes(read_valid_pings(spark, data_dir))


def tracker_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signal gaps, position jumps and decreasing odometer readings."""
    return tracks.detect_tracker_faults(read_valid_pings(spark, data_dir))


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each ping is retained when its daily track is simplified to a 50 m tolerance."""
    return tracks.simplify_tracks(read_valid_pings(spark, data_dir))


def tracker_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily capture delays per vehicle to identify tracker clock drift."""
    return fleet.compute_clock_drift(read_base(spark, data_dir))


def vehicle_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's license plate and capacity history, with validity periods."""
    return fleet.build_attribute_history(read_base(spark, data_dir))


def vehicle_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicle codes linked by shared plates to trace trackers moved between buses."""
    return fleet.resolve_vehicle_identities(read_base(spark, data_dir))


def station_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station arrivals and departures."""
    return network.detect_station_visits(
        read_valid_pings(spark, data_dir), _read_stations(spark, data_dir), "linha"
    )


def station_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway statistics for each line at each station."""
    return network.compute_headways(
        read_valid_pings(spark, data_dir), _read_stations(spark, data_dir)
    )


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times between consecutively visited stations, per day period."""
    return network.compute_segment_times(_load_legs(spark, data_dir))


def network_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest travel time between all pairs of connected stations."""
    return network.find_fastest_connections(_load_legs(spark, data_dir))


def off_route_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pings more than 150 m from the route of their reported line."""
    stops = read_dataset(spark, data_dir, "line_stops")
    return network.find_off_route_pings(
        read_valid_pings(spark, data_dir), stops, _read_stations(spark, data_dir)
    )


def trip_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip with its line's stop list: stops served, unplanned visits and completion."""
    stops = read_dataset(spark, data_dir, "line_stops")
    pings = read_valid_pings(spark, data_dir)
    return timetable.compute_trip_completion(
        pings, stops, _read_stations(spark, data_dir)
    )


def trip_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the observed timetable by interpolating when each trip passed each stop on its line."""
    stops = read_dataset(spark, data_dir, "line_stops")
    pings = read_valid_pings(spark, data_dir)
    return timetable.interpolate_stop_times(
        pings, stops, _read_stations(spark, data_dir)
    )


def fleet_minute_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks to one position per vehicle at each minute boundary."""
    return tracks.interpolate_minute_positions(read_valid_pings(spark, data_dir))


def bottleneck_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grid cells by the share of moving pings that are slow."""
    return places.rank_bottlenecks(read_valid_pings(spark, data_dir))


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations where buses are often stationary, using only ping data."""
    return places.find_stationary_clusters(read_valid_pings(spark, data_dir))


def congestion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge slow grid cells that are adjacent in space and time into congestion events."""
    return places.detect_congestion_events(read_valid_pings(spark, data_dir))
