"""Boundary tests for report queries, using small inputs and hand-computed results.

Each case maps a query name to its input tables, the result columns to check and the expected rows.
Malformed input values are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from pinglake.queries import QUERIES
from pinglake.sources.csv_records import HEADER
from tests.support import (
    NOON,
    after_noon,
    make_pings,
    make_poll,
    values,
    write_data_dir,
)

DAY, MIDNIGHT = 86_400, 43_200
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
STATIONS = [(1, "West", -22.9, -43.4), (2, "East", -22.9, -43.3)]


def staged(columns: str, *rows: tuple, **extra_tables: list) -> dict[str, list]:
    """Build input tables from ping rows of the form (seconds after noon, *values for `columns`)."""
    column_names = columns.split()
    overrides = [
        {"timestamp_gps": after_noon(seconds), **dict(zip(column_names, row))}
        for seconds, *row in rows
    ]
    return {
        "staged_pings": make_pings(*overrides),
        "stations": STATIONS,
        **extra_tables,
    }


def make_landing_tables(*files: tuple) -> dict[str, list]:
    rows = [
        (file_id, f"staging/2024/03/01/{file_id}.csv", *file)
        for file_id, file in enumerate(files)
    ]
    return {"landing_files": rows}


PING_VERSIONS = staged(
    "etl_update_date latitude",
    *[
        (0, after_noon(20), -22.9),
        (0, after_noon(20), 0.0),
        (0, None, -22.9),
        (0, after_noon(99), None),
        (5, None, -23.1),
    ],
)
PING_VERSIONS["staged_pings"] += PING_VERSIONS["staged_pings"][:2]

CASES = {
    "vehicle_trips": (
        staged(
            "linha sentido",
            *[(0, 1, "ida"), (5, None, "ida"), (600, 1, " IDA"), (1201, 1, "ida")],
            *[
                (MIDNIGHT - 1, 1, "volta"),
                (MIDNIGHT + 1, 1, "volta"),
                (MIDNIGHT + 2, 2, "volta"),
            ],
        ),
        "trip_no linha sentido pings",
        [(1, 1, "IDA", 2), (2, 1, "IDA", 1), (3, 1, "VOLTA", 2), (4, 2, "VOLTA", 1)],
    ),
    "speed_episodes": (
        staged(
            "velocidade",
            (0, 0),
            (600, 0),
            (1201, 0),
            (1210, 60),
            (1220, 61),
            (1230, 70),
        ),
        "started_at ended_at categoria_velocidade top_speed",
        [
            (after_noon(0), after_noon(600), "parado", 0),
            (after_noon(1220), after_noon(1230), "rapido", 70),
        ],
    ),
    "vehicle_daily_usage": (
        staged(
            "velocidade",
            (0, 0),
            (600, 0),
            (1201, 0),
            (1211, 5),
            (MIDNIGHT - 1,),
            (MIDNIGHT,),
        ),
        "data_gps pings tracked_seconds standing_seconds",
        [(FIRST, 5, 610, 600), (SECOND, 1, 0, 0)],
    ),
    # Covering 0.01 degrees of latitude takes 26.7 seconds at 150 km/h.
    "tracker_faults": (
        staged(
            "latitude hodometro",
            *[
                (0, -22.9, 5),
                (600, -22.9, 5),
                (1201, -22.9, 4),
                (1228, -22.91),
                (1254,),
                (DAY,),
            ],
        ),
        "timestamp_gps fault",
        [
            (after_noon(1201), "gap"),
            (after_noon(1201), "odometer_back"),
            (after_noon(1254), "jump"),
        ],
    ),
    "tracker_clock_drift": (
        staged(
            "etl_update_date",
            *[(seconds, NOON) for seconds in (1, 0.5, -600, -601)],
            (9, None),
        ),
        "pings min_delay median_delay max_delay ahead_pings late_pings",
        [(4, -1, 300, 601, 1, 1)],
    ),
    "vehicle_attribute_history": (
        staged(
            "placa capacidade_pe capacidade_sentado",
            *[
                (0, "a", 1, 1),
                (1, " A", 1, 1),
                (2, "b", 0, 1),
                (3, "a", 2, 1),
                (DAY, "a", 1, 1),
            ],
        ),
        "version_no valid_from valid_to pings",
        [
            (1, after_noon(0), after_noon(3), 2),
            (2, after_noon(3), after_noon(DAY), 1),
            (3, after_noon(DAY), None, 1),
        ],
    ),
    "vehicle_identity_groups": (
        staged(
            "id_veiculo placa",
            *[(0, "a", "x"), (0, "c", "X "), (1, "c", "y"), (0, "B", "Y")],
            *[(0, "d", ""), (1, "a", "")],
        ),
        "id_veiculo group_id group_codes group_plates",
        [("B", "B", 3, 2), ("a", "B", 3, 2), ("c", "B", 3, 2), ("d", "d", 1, 0)],
    ),
    "station_headways": (
        staged(
            "id_veiculo", (0, "A"), (0, "B"), (120, "C"), (239, "D"), (MIDNIGHT, "E")
        ),
        "data arrivals max_headway bunched",
        [(FIRST, 4, 120, 2), (SECOND, 1, None, 0)],
    ),
    "segment_travel_times": (
        staged(
            "longitude", (-9,), (0,), (1800, -43.3), (3601,), (17_900,), (18_000, -43.3)
        ),
        "from_station to_station periodo_dia legs median_seconds",
        [(1, 2, "fora_pico", 2, 950)],
    ),
    "bottleneck_cells": (
        staged(
            "velocidade longitude",
            *[(n, 20 + n % 2, -43.401) for n in range(10)],
            *[(10 + n, n, -43.301) for n in range(10)],
        ),
        "cell_x pings slow_pings place",
        [(-21701, 10, 5, 1), (-21651, 9, 9, None)],
    ),
    "stop_clusters": (
        staged(
            "velocidade latitude longitude",
            *[
                (seconds, 0, -22.90025 + cell / 2000, -43.40025 + cell / 2000)
                for seconds, cell in enumerate([0, 0, 1, 1, 2, 3, 3])
            ],
        ),
        "cell_y cells pings",
        [(-45801, 2, 4), (-45798, 1, 2)],
    ),
    "congestion_events": (
        staged(
            "velocidade",
            (599, 20),
            (600, 1),
            (1200, 5),
            (1201, 21),
            (1202, 0),
            (1800, 5),
        ),
        "started_at ended_at blocks",
        [(after_noon(0), after_noon(1200), 2), (after_noon(1800), after_noon(2400), 1)],
    ),
    "metrics_distance": (
        staged(
            "id_veiculo hodometro linha",
            *[
                (0, "A", 9),
                (1, "A", -1),
                (0, "B", 7),
                (0, "C", None),
                (0, "D", None, None),
            ],
        ),
        "linha vehicles_measured distance_km longest_km",
        [(None, 0, None, None), (10, 2, 10, 10)],
    ),
    "metrics_ignition": (
        staged(
            "id_veiculo ignicao linha",
            *[(0, "A", 1), (1, "A", 0), (0, "B", 2), (1, "B", 0), (0, "C", None, None)],
        ),
        "linha pings_known pct_pings_on pct_vehicles_on",
        [(None, 0, None, None), (10, 4, 25, 50)],
    ),
    # In January 2018 the time zone observed daylight saving time (UTC-2 instead of UTC-3).
    "metrics_local_time": (
        staged(
            "timestamp_gps",
            (0, datetime(2018, 1, 1, 8)),
            (-4 * 3600,),
            (-9 * 3600 - 1,),
        ),
        "data periodo_dia",
        [
            (date(2018, 1, 1), "pico_manha"),
            (date(2024, 2, 29), "fora_pico"),
            (FIRST, "fora_pico"),
        ],
    ),
    "kpi_rollup": (
        staged("linha velocidade", (0, None, 0), (1, 10, 30)),
        "grain linha vehicles pct_stopped",
        [
            ("total", None, 1, 50),
            *[
                (grain, None, 1, 50)
                for grain in ("data", "periodo_dia", "data+periodo_dia")
            ],
            *[
                (grain, *group)
                for grain in (
                    "linha",
                    "data+linha",
                    "linha+periodo_dia",
                    "data+linha+periodo_dia",
                )
                for group in ((None, 1, 100), (10, 1, 0))
            ],
        ],
    ),
    "line_daily_trend": (
        staged(
            "velocidade id_veiculo", (0, 10), (0, 10, "B"), (6 * DAY, 40), (7 * DAY, 60)
        ),
        "data vehicles_change mean_speed_7d",
        [(FIRST, 2, 10), (date(2024, 3, 7), 1, 20), (date(2024, 3, 8), 0, 50)],
    ),
    "speed_profile": (
        staged("velocidade", (0, -1), (1, 0), (2, 10), (3599, 30), (3600, 0)),
        "dia_semana hora_gps stopped moving p15 p50",
        [(6, 12, 1, 2, pytest.approx(13), 20), (6, 13, 1, 0, None, None)],
    ),
    "line_supply": (
        staged("linha", (0, 2), (599, 1), (600, 1), (1200, None)),
        "window_start linha is_peak",
        [
            (after_noon(0), 1, True),
            (after_noon(600), 1, False),
            (after_noon(1200), None, True),
        ],
    ),
    "range_checks": (
        staged("direcao", (0, 0), (1, 360), (2, 360.5), (3, -0.5), (4, None)),
        "column_name checked too_low too_high",
        [
            ("direcao", 4, 1, 1),
            *[
                (name, 5, 0, 0)
                for name in ("latitude", "longitude", "ignicao", "velocidade")
            ],
            *[
                (name, 0, 0, 0)
                for name in ("hodometro", "capacidade_pe", "capacidade_sentado")
            ],
            ("delay_segundos", 5, 0, 0),
        ],
    ),
    "relationship_checks": (
        staged(
            "id_veiculo linha",
            *[(0, "A", 10), (1, "a", None), (2, "A", 7), (3, "a", 7)],
            fleet_register=[("A",)],
            line_stops=[(10, 1, 1), (10, 2, 2)],
        ),
        "column_name orphan_value pings first_seen",
        [("id_veiculo", "a", 2, after_noon(1)), ("linha", "7", 2, after_noon(2))],
    ),
    "fleet_register_merge": (
        staged(
            "id_veiculo placa",
            *[(0, vehicle_id, " new") for vehicle_id in "ABCD"],
            fleet_register=[
                ("A", "old", 1, 2, after_noon(20)),
                ("B", "old", 1, 2, after_noon(19)),
                ("C",),
            ],
        ),
        "id_veiculo placa capacidade_pe action",
        [
            *[("A", "old", 1, "kept"), ("B", "NEW", 1, "updated")],
            *[("C", "NEW", None, "updated"), ("D", "NEW", None, "inserted")],
        ],
    ),
    "base_rejects": (
        PING_VERSIONS,
        "record_id reason kept_record_id copies",
        [
            (1, "superseded", 2, 2),
            (3, "superseded", 2, 1),
            (4, "missing_latitude", None, 1),
        ],
    ),
    "layer_reconciliation": (
        PING_VERSIONS,
        "staged_rows repeated incomplete superseded outside_box counted",
        [(7, 2, 1, 2, 1, 1)],
    ),
    "duplicate_key_report": (
        PING_VERSIONS,
        "copies records captures versions",
        [(6, 4, 2, 3)],
    ),
    "metrics_drift_audit": (
        staged(
            "linha etl_update_date loaded_at",
            *[
                (0, 1, after_noon(60)),
                (1, 2, after_noon(60)),
                (0, 3, after_noon(61), after_noon(DAY)),
            ],
            *[
                (2, 2, after_noon(60), after_noon(DAY)),
                (3, None, after_noon(60), after_noon(DAY)),
            ],
        ),
        "linha state",
        [(None, "missing"), (1, "orphan"), (2, "stale"), (3, "equal")],
    ),
    "collector_uptime": (
        {
            "feed_polls": [
                make_poll(1, 0),
                make_poll(2, 1),
                make_poll(3, 601),
                (4, 1, after_noon(9), "[]", None),
            ]
        },
        "polls usable empty expired minutes_covered longest_gap_seconds",
        [(4, 3, 1, 1, 2, 600)],
    ),
    "feed_key_drift": (
        {
            "feed_polls": [
                (1, 1, NOON, '[{"codigo":1,"new":1,"new":2},{"codigo":null}]', None)
            ]
        },
        "is_known vehicles share",
        [(False, 1, 0.5), (True, 2, 1), *[(True, 0, 0)] * 14],
    ),
    "landing_folder_audit": (
        make_landing_tables(
            *[
                (after_noon(hours * 3600 + seconds), "")
                for hours in (-9, 15)
                for seconds in (-1, 0)
            ]
        ),
        "file_id timing wait_seconds",
        [(0, "early", 1), (1, "on_time", 0), (2, "on_time", 0), (3, "missed", None)],
    ),
    "landing_copies": (
        make_landing_tables(
            (after_noon(1), "a"),
            (after_noon(0), "a"),
            (after_noon(0), "a"),
            (after_noon(0), "A"),
        ),
        "file_id original_id",
        [(0, 1), (2, 1)],
    ),
    "csv_header_drift": (
        make_landing_tables(
            (NOON, HEADER),
            (NOON, ""),
            (NOON, HEADER.replace("id_veiculo,linha", "linha,new")),
        ),
        "missing_columns moved_columns unknown_columns files",
        [("", "", "", 1), ("id_veiculo", "linha", "new", 1)],
    ),
    "cast_loss_report": (
        {
            "raw_pings": [
                (n, "A", line) for n, line in enumerate(["7", "", "L7", " ", "L7", " "])
            ]
        },
        "missing typed lost top_lost_value",
        [(1, 1, 4, " "), *[(6, 0, 0, None)] * 11],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates on small tables."""

    def run_query(name: str, data_dir) -> list[tuple]:
        tables, columns, _ = CASES[name]
        return values(
            QUERIES[name](spark, write_data_dir(data_dir, **tables)), *columns.split()
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    unmatched_rows = results[name].result()
    for expected_row in CASES[name][2]:
        assert expected_row in unmatched_rows
        unmatched_rows.remove(expected_row)
    assert unmatched_rows == []
