"""Test that sketches, samples and simplified tracks stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from pinglake.analytics import estimates, queries, tracks
from pinglake.plans.base import build_base
from pinglake.plans.inputs import read_valid_pings
from pinglake.quality.queries import approx_raw_profile
from pinglake.schema import LANDING_COLUMNS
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


@pytest.fixture(scope="module")
def valid(folder) -> list[dict]:
    return fetch_statement_rows(folder, "valid_pings")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_fleet_counts_from_sketches(spark, folder, valid):
    groups = defaultdict(list)
    for ping in valid:
        day, line = ping["data_gps"], ping["linha"]
        grains = {"data+linha": (day, line), "data": (day, None), "linha": (None, line)}
        for grain, key in (grains | {"total": (None, None)}).items():
            groups[grain, *key].append(ping["id_veiculo"])
    actual = {
        row[:3]: row[3:] for row in values(queries.approx_fleet_counts(spark, folder))
    }
    assert actual == {
        key: (len(vehicle_ids), approx_count(len(set(vehicle_ids))))
        for key, vehicle_ids in groups.items()
    }


def test_large_fleet_sketches_are_compact_and_mergeable(spark):
    pings_df = spark.range(300_000).selectExpr(
        "DATE '2024-03-01' AS data_gps",
        "id % 3 AS linha",
        "string(id % 200000) AS id_veiculo",
    )
    sketches_df = estimates.build_fleet_sketches(pings_df)
    assert max(map(len, values(sketches_df, "sketch"))) < 17_000
    total_df = estimates.estimate_fleet_counts(sketches_df).filter("grain = 'total'")
    assert values(total_df, "pings", "vehicles") == [(300_000, approx_count(200_000))]


def test_quantile_rank_error_is_at_most_one_percent(spark, folder, valid):
    groups = defaultdict(list)
    for measure in ("velocidade", "delay_segundos"):
        for ping in valid:
            if ping[measure] is not None:
                groups[ping["data_gps"], ping["linha"], measure].append(ping[measure])
    actual = values(queries.approx_speed_delay_quantiles(spark, folder))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(observations) for key, observations in groups.items()
    }
    for row in actual:
        observations = np.array(groups[row[:3]])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            assert np.mean(observations < estimate) <= quantile + 0.01
            assert np.mean(observations <= estimate) >= quantile - 0.01


def test_raw_profile(spark, folder):
    raw = run_sql(folder, "FROM raw_pings").to_pydict()
    expected = []
    for name in sorted(LANDING_COLUMNS):
        non_empty_values = list(filter(None, raw[name]))
        counts = (raw[name].count(None), raw[name].count(""), len(non_empty_values))
        lengths = [
            agg_func(map(len, non_empty_values), default=None)
            for agg_func in (min, max)
        ]
        expected.append(
            (name, *counts, *lengths, approx_count(len(set(non_empty_values))))
        )
    assert values(approx_raw_profile(spark, folder)) == expected


def test_sample_contains_one_percent_of_each_stratum(spark, folder, valid):
    stratum_sizes = Counter((ping["linha"], ping["periodo_dia"]) for ping in valid)
    sample = values(queries.stratified_ping_sample(spark, folder))
    assert Counter(row[:4] for row in sample) == {
        (*stratum, size, size / math.ceil(size / 100)): math.ceil(size / 100)
        for stratum, size in stratum_sizes.items()
    }
    columns = ("linha", "periodo_dia", "id_veiculo", "timestamp_gps", "velocidade")
    population = Counter(tuple(ping[name] for name in columns) for ping in valid)
    assert Counter(row[:2] + row[4:] for row in sample) <= population


def test_sample_depends_on_seed_but_not_partitioning(spark, data_dir):
    pings_df = read_valid_pings(spark, data_dir)
    sample = values(estimates.draw_stratified_sample(pings_df, seed=1))
    assert sample == values(
        estimates.draw_stratified_sample(pings_df.repartition(5), seed=1)
    )
    assert sample != values(estimates.draw_stratified_sample(pings_df, seed=2))


def compute_deviations_m(points: list[tuple]) -> list[float]:
    """Return each interior point's distance in metres from the segment joining the endpoints."""
    (ax, ay), (bx, by) = points[0], points[-1]
    dx, dy, deviations = bx - ax, by - ay, []
    for x, y in points[1:-1]:
        fraction = min(
            1, max(0, ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy or 1))
        )
        deviations.append(math.hypot(x - ax - fraction * dx, y - ay - fraction * dy))
    return deviations


def kept_by_recursion(points: list[tuple]) -> int:
    deviations = compute_deviations_m(points)
    if max(deviations, default=0) <= 50:
        return min(len(points), 2)
    split_index = 1 + deviations.index(max(deviations))
    return (
        kept_by_recursion(points[: split_index + 1])
        + kept_by_recursion(points[split_index:])
        - 1
    )


def validate_thinned_tracks(simplified_rows: list[tuple]) -> list[list[tuple]]:
    """Assert that simplification preserves endpoints and deviates by at most 50 m.

    Return the full tracks projected to metres.
    """
    tracks_by_vehicle_day = defaultdict(list)
    for vehicle_id, event_time, lat, lon, kept in simplified_rows:
        tracks_by_vehicle_day[vehicle_id, event_time.date()].append(
            ((lon * 102_430, lat * 111_195), kept)
        )
    projected_tracks = []
    for track in tracks_by_vehicle_day.values():
        points, kept = zip(*track)
        assert kept[0] and kept[-1]
        for start, end in pairwise(np.flatnonzero(kept)):
            assert max(compute_deviations_m(points[start : end + 1]), default=0) <= 50
        projected_tracks.append(points)
    return projected_tracks


def test_simplified_tracks_meet_deviation_and_point_count_bounds(spark, folder, valid):
    simplified_rows = values(queries.track_simplification(spark, folder))
    assert [row[:2] for row in simplified_rows] == sorted(
        (ping["id_veiculo"], ping["timestamp_gps"]) for ping in valid
    )
    reference_count = sum(
        map(kept_by_recursion, validate_thinned_tracks(simplified_rows))
    )
    assert sum(row[-1] for row in simplified_rows) <= 1.1 * reference_count


def test_zigzag_point_count_matches_recursive_douglas_peucker(spark):
    zigzag = [
        {
            "timestamp_gps": after_noon(n),
            "latitude": -22.9 + n // 5 % 2 / 100,
            "longitude": -43.7 + n / 4e3,
        }
        for n in range(2000)
    ]
    simplified_rows = values(
        tracks.simplify_tracks(
            build_base(make_dataframe(spark, "staged_pings", make_pings(*zigzag)))
        )
    )
    [track] = validate_thinned_tracks(simplified_rows)
    assert len(track) == 2000
    assert sum(row[-1] for row in simplified_rows) == kept_by_recursion(track)


def test_simplification_is_independent_of_task_size(spark):
    sine_tracks_df = spark.range(600).selectExpr(
        "string(id % 3 = 0) AS id_veiculo",
        "TIMESTAMP_NTZ '2024-03-01' + id * INTERVAL 1 SECOND AS timestamp_gps",
        "date(timestamp_gps) AS data_gps",
        "-22.9 + greatest(sin(id / 60), 0) / 50 AS latitude",
        "-43.7 + id / 4e3 AS longitude",
    )
    simplified_rows = values(tracks.simplify_tracks(sine_tracks_df))
    assert sum(row[-1] for row in simplified_rows) == sum(
        map(kept_by_recursion, validate_thinned_tracks(simplified_rows))
    )
    assert (
        values(tracks.simplify_tracks(sine_tracks_df, points_per_task=100))
        == simplified_rows
    )


def test_straight_track_exceeding_task_size_keeps_only_endpoints(spark):
    straight_track_df = spark.range(250_000).selectExpr(
        "'A' AS id_veiculo",
        "TIMESTAMP_NTZ '2024-03-01' + id * INTERVAL '0.1' SECOND AS timestamp_gps",
        "date(timestamp_gps) AS data_gps",
        "-22.9D AS latitude",
        "-43.7 + id / 1e6 AS longitude",
    )
    assert values(
        tracks.simplify_tracks(straight_track_df).groupBy("kept").count()
    ) == [(False, 249_998), (True, 2)]
