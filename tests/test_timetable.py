"""Compare trip completion, stop times and resampled tracks with brute-force Python implementations."""

import math
from collections import defaultdict
from datetime import timedelta
from functools import cache
from itertools import accumulate, combinations, pairwise
from operator import itemgetter

import pytest

from pinglake.analytics import queries
from pinglake.analytics.timetable import interpolate_stop_times
from tests.support import (
    after_noon,
    make_dataframe,
    make_pings,
    fetch_statement_rows,
    run_sql,
    values,
)


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def group_and_sort_rows(
    rows: list[dict], group_key: str, sort_key: str
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=itemgetter(sort_key)):
        groups[row[group_key]].append(row)
    return groups


def load_vehicle_tracks(data_dir: str) -> dict[str, list[dict]]:
    valid_pings = [
        ping
        for ping in fetch_statement_rows(data_dir, "base_build")
        if ping["coordenadas_validas"]
    ]
    return group_and_sort_rows(valid_pings, "id_veiculo", "timestamp_gps")


def load_planned_trips(data_dir: str):
    """Yield each trip on a known route, its key (the first four result columns) and its stops in travel order."""
    stops = run_sql(
        data_dir, "FROM line_stops LEFT JOIN stations USING (station_id)"
    ).to_pylist()
    stops_by_line = group_and_sort_rows(stops, "linha", "stop_seq")
    for trip in fetch_statement_rows(data_dir, "vehicle_trips"):
        if trip["sentido"] in ("IDA", "VOLTA", "CIRCULAR") and (
            planned_stops := stops_by_line[trip["linha"]]
        ):
            trip_key = itemgetter("id_veiculo", "trip_no", "linha", "sentido")(trip)
            yield trip, trip_key, (
                planned_stops[::-1] if trip["sentido"] == "VOLTA" else planned_stops
            )


@cache
def common_length(one: tuple, other: tuple) -> int:
    if not one or not other:
        return 0
    if one[0] == other[0]:
        return 1 + common_length(one[1:], other[1:])
    return max(common_length(one[1:], other), common_length(one, other[1:]))


def test_trip_completion_compares_visited_and_planned_stops(spark, folder):
    visits_by_vehicle = group_and_sort_rows(
        fetch_statement_rows(folder, "station_visits"), "id_veiculo", "arrived_at"
    )
    expected = []
    for trip, trip_key, stops in load_planned_trips(folder):
        planned = tuple(stop["station_id"] for stop in stops)
        visited = tuple(
            visit["station_id"]
            for visit in visits_by_vehicle[trip["id_veiculo"]]
            if visit["arrived_at"] <= trip["ended_at"]
            and visit["left_at"] >= trip["started_at"]
        )
        is_completed = any(
            (visited[i], visited[j]) == (planned[0], planned[-1])
            and len(set(visited[i : j + 1])) > 1
            for i, j in combinations(range(len(visited)), 2)
        )
        counts = (
            len(planned),
            len(visited),
            common_length(planned, visited),
            sum(s not in planned for s in visited),
        )
        expected.append((*trip_key, *counts, is_completed))
    assert values(queries.trip_completion(spark, folder)) == sorted(expected)


def on_map(row: dict) -> complex:
    return complex((row["longitude"] + 43) * 102_430, (row["latitude"] + 23) * 111_195)


def project_onto_route(
    point: complex, route: list[complex], offsets: list[float]
) -> tuple:
    projections = []
    for (start, end), offset in zip(pairwise(route), offsets):
        fraction = (
            min(1, max(0, ((point - start) / (end - start)).real))
            if end != start
            else 0
        )
        distance = abs(point - start - fraction * (end - start))
        projections.append((distance, offset + fraction * abs(end - start)))
    min_distance, _ = min(projections, default=(math.inf, 0))
    return min_distance, min(
        (
            position
            for distance, position in projections
            if distance <= min_distance + 1e-9
        ),
        default=0,
    )


def test_stop_times_are_linearly_interpolated_between_pings(spark, folder):
    tracks, expected = load_vehicle_tracks(folder), {}
    for trip, trip_key, stops in load_planned_trips(folder):
        stops = [stop for stop in stops if stop["latitude"] is not None]
        route = list(map(on_map, stops))
        offsets = list(accumulate((abs(b - a) for a, b in pairwise(route)), initial=0))
        projected_pings = [
            (ping["timestamp_gps"], *project_onto_route(on_map(ping), route, offsets))
            for ping in tracks[trip["id_veiculo"]]
            if trip["started_at"] <= ping["timestamp_gps"] <= trip["ended_at"]
            if ping["linha"] is not None and (ping["sentido"] or "").strip(" \t\r\n")
        ]
        for (start_time, _, start), (end_time, _, end) in pairwise(
            p for p in projected_pings if p[1] <= 150
        ):
            for stop, offset in zip(stops, offsets):
                if (
                    1 <= end - start < offsets[-1] / 2
                    and start - 0.001 <= offset <= end + 0.001
                ):
                    passed_at = start_time + (end_time - start_time) * (
                        offset - start
                    ) / (end - start)
                    expected.setdefault(
                        (*trip_key, stop["stop_seq"], stop["station_id"]), passed_at
                    )
    actual = values(queries.trip_stop_times(spark, folder))
    assert [row[:-1] for row in actual] == sorted(expected)
    for *stop, passed_at in actual:
        assert abs(passed_at - expected[tuple(stop)]) < timedelta(seconds=1), stop


def test_interpolation_avoids_full_route_scan_per_ping(spark, capsys):
    stations_df = make_dataframe(
        spark, "stations", [(n, "stop", -22.9, -43.7 + n / 1000) for n in range(500)]
    )
    stops_df = make_dataframe(spark, "line_stops", [(10, n + 1, n) for n in range(500)])
    route_fields = {"linha": 10, "sentido": "ida", "latitude": -22.9005}
    track = make_pings(
        {"timestamp_gps": after_noon(0), "longitude": -43.5005, **route_fields},
        {"timestamp_gps": after_noon(60), "longitude": -43.4985, **route_fields},
    )
    stop_times_df = interpolate_stop_times(
        make_dataframe(spark, "staged_pings", track), stops_df, stations_df
    )
    actual = values(stop_times_df, "station_id", "passed_at")
    assert [
        (n, round((passed_at - after_noon(0)).total_seconds()))
        for n, passed_at in actual
    ] == [
        (200, 15),
        (201, 45),
    ]
    stop_times_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out


def test_minute_positions_are_not_interpolated_across_signal_gaps(spark, folder):
    expected = {}
    for vehicle_id, track in load_vehicle_tracks(folder).items():
        for ping, next_ping in zip(track, [*track[1:], track[-1]]):
            start = ping["timestamp_gps"]
            end = next_ping["timestamp_gps"]
            gap_seconds = (end - start).total_seconds()
            minute = start.replace(second=0, microsecond=0)
            if minute == start:
                expected[vehicle_id, minute] = (
                    ping["linha"],
                    ping["latitude"],
                    ping["longitude"],
                    0,
                )
            while gap_seconds <= 600 and end - minute > timedelta(minutes=1):
                minute += timedelta(minutes=1)
                fraction = (minute - start) / (end - start)
                endpoints = [
                    (ping[axis], next_ping[axis]) for axis in ("latitude", "longitude")
                ]
                position = [
                    before + fraction * (after - before) for before, after in endpoints
                ]
                expected[vehicle_id, minute] = ping["linha"], *position, gap_seconds
    actual = values(queries.fleet_minute_positions(spark, folder))
    assert [row[:2] for row in actual] == sorted(expected)
    assert all(row[2:] == pytest.approx(expected[row[:2]], abs=1e-9) for row in actual)
