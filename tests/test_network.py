"""Test station and route grid lookups at their boundaries, and travel times against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from pinglake.analytics import queries
from pinglake.statements import load_statement
from tests.support import after_noon, make_pings, run_sql, values, write_data_dir

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def make_ping_ring(
    lat: float, lon: float, radius_m: float, degrees_per_metre: tuple
) -> list[dict]:
    """Return ping overrides on a circle around a point, each with a unique vehicle ID."""
    return [
        {
            "id_veiculo": f"{radius_m} m from {lat} at {angle}",
            "latitude": lat
            + radius_m * math.cos(math.radians(angle)) * degrees_per_metre[0],
            "longitude": lon
            + radius_m * math.sin(math.radians(angle)) * degrees_per_metre[1],
        }
        for angle in range(0, 360, 15)
    ]


def test_station_visit_radius_is_100_metres_in_every_direction(spark, tmp_path):
    stations = [
        (n, "Centro", -23.09 + 0.0103 * n, -43.7 + 0.0101 * n) for n in range(20)
    ]
    overrides = []
    for (_, _, lat, lon), radius_m in product(stations, (99.9, 100.1)):
        overrides += make_ping_ring(
            lat,
            lon,
            radius_m,
            (DEGREES_PER_METRE, DEGREES_PER_METRE / math.cos(math.radians(lat))),
        )
    input_dir = write_data_dir(
        tmp_path, staged_pings=make_pings(*overrides), stations=stations
    )
    vehicle_ids = values(queries.station_visits(spark, input_dir), "id_veiculo")
    assert vehicle_ids == sorted(
        ping["id_veiculo"] for ping in overrides if ping["id_veiculo"].startswith("99")
    )


def test_single_stop_route_is_treated_as_point(spark, tmp_path):
    planar_scale = (1 / 111_195, 1 / 102_430)
    overrides = [
        *make_ping_ring(-22.9, -43.4, 149.9, planar_scale),
        *make_ping_ring(-22.9, -43.4, 150.1, planar_scale),
    ]
    overrides.append({"linha": 999, "latitude": -23.0, "timestamp_gps": after_noon(1)})
    input_dir = write_data_dir(
        tmp_path,
        staged_pings=make_pings(*overrides),
        stations=[(1, "Centro", -22.9, -43.4)],
        line_stops=[(10, 1, 1)],
    )
    distances = values(queries.off_route_pings(spark, input_dir), "distance_m")
    assert distances == pytest.approx([150.1] * 24)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_network_travel_times_match_floyd_warshall(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    legs_pdf = run_sql(input_dir, load_statement("station_legs")).to_pandas()
    stations = sorted({*legs_pdf.from_station, *legs_pdf.to_station})
    # NumPy orders complex numbers by real part first, so paths compare by seconds, then hop count.
    min_costs = np.full((len(stations),) * 2, complex(math.inf))
    for pair, seconds in (
        legs_pdf.groupby(["from_station", "to_station"]).elapsed.median().items()
    ):
        min_costs[*map(stations.index, pair)] = seconds + 1j
    for via in range(len(stations)):
        min_costs = np.minimum(min_costs, min_costs[:, [via]] + min_costs[[via], :])
    assert values(queries.network_travel_times(spark, input_dir)) == [
        (stations[src], stations[dst], cost.real, cost.imag)
        for (src, dst), cost in np.ndenumerate(min_costs)
        if src != dst and math.isfinite(cost.real)
    ]
