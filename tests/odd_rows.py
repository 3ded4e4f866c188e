"""Small tables of edge-case rows. All values, including corrupted text, are synthetic."""

import json
import math
from datetime import datetime, timedelta
from random import Random

from pinglake.schema import LANDING_COLUMNS
from pinglake.sources.csv_records import HEADER
from tests.support import make_pings

# Tracks start just before midnight, a Sao Paulo DST transition, the Unix epoch and a load cutoff.
START_TIMES = (
    datetime(2024, 2, 27, 23, 30),
    datetime(2024, 2, 28, 11, 20),
    datetime(2024, 3, 1, 19, 30),
    datetime(2018, 11, 4, 2, 40),
    datetime(1969, 12, 31, 23, 40),
)
VEHICLE_IDS = ("00000000", "00000000", "A", "a", "A ", "", "ônibus 🚌", None)
STATIONS = [(n, "Centro", -22.9, -43.4 + 0.008 * n) for n in range(5)]
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
HEADSIGNS = (
    "Centro",
    'a "b", c',
    "two\nlines",
    "back\\slash",
    " padded ",
    "é🚌",
    "",
    None,
)
NUMERIC_STRINGS = (
    "38",
    " 38 ",
    "+38",
    "038",
    "38.0",
    "1,5",
    "1.5d",
    "4.2e+01",
    "NaN",
    "9" * 20,
    "",
    None,
)


def make_edge_case_tables() -> dict[str, list]:
    rng = Random(1)
    raw_pings = [
        {"record_id": n} | _make_text_ping(rng, rng.choice(START_TIMES))
        for n in range(200)
    ]
    return {
        "staged_pings": _make_staged_pings(rng),
        "raw_pings": raw_pings + raw_pings[:5],
        "feed_polls": _make_feed_polls(rng),
        "landing_files": _make_landing_files(rng),
        "fleet_register": [
            ("A", "old", 1, None, None),
            ("a", None, None, 2, datetime(2030, 1, 1)),
            ("", "X", 3, 4, datetime(2000, 1, 1)),
            ("silent", "Y", 5, 6, datetime(2000, 1, 1)),
        ],
        "stations": [
            *STATIONS,
            (7, "Twin", -22.9, -43.4),
            (8, "Near", -22.9005, -43.392),
        ],
        "line_stops": [
            (10, 1, 0),
            (10, 2, 99),
            (10, 3, 2),
            (10, 5, 0),
            (135, 1, 1),
            (20, 1, 99),
        ],
    }


def _sample_value(rng: Random, default, *edge_cases):
    return default if rng.random() < 0.85 else rng.choice(edge_cases)


def _make_staged_pings(rng: Random) -> list[dict]:
    rows = []
    for vehicle_id in VEHICLE_IDS:
        for event_time in START_TIMES:
            station_index = 0
            for _ in range(25):
                event_time += timedelta(
                    seconds=rng.choice((0, 0.25, 30, 60, 60, 300, 600, 601, 1500))
                )
                station_index = (station_index + rng.choice((0, 0, 1))) % len(STATIONS)
                rows.append(
                    _make_staged_ping(
                        rng, vehicle_id, event_time, *STATIONS[station_index][2:]
                    )
                )
    for event_time in (
        datetime(1000, 1, 1),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 23, 59),
    ):
        rows.append(make_pings({})[0] | {"timestamp_gps": event_time})
    rng.shuffle(rows)
    rows = [row | {"record_id": n} for n, row in enumerate(rows)]
    return rows + rows[:20] + rows[:1] * 100


def _make_staged_ping(
    rng: Random, vehicle_id, event_time: datetime, lat: float, lon: float
) -> dict:
    delay = _sample_value(rng, 20, -0.9, -3600.5, 601, 86400)
    captured_at = max(event_time, START_TIMES[0]) + timedelta(seconds=delay)
    speed = rng.choice((0.0, 0.0, 20.0, 60.5))
    return {
        "id_veiculo": vehicle_id,
        "linha": _sample_value(rng, 10, 135, 20, -1, None),
        "latitude": _sample_value(
            rng, lat, -23.1, -22.7, -22.69, -22.9004, 0.0, *NON_FINITE_VALUES[:3]
        ),
        "longitude": _sample_value(
            rng, lon, lon + 0.002, lon + 0.0005, -43.8, -43.1, math.nan
        ),
        "timestamp_gps": _sample_value(rng, event_time, event_time, event_time, None),
        "velocidade": _sample_value(
            rng, speed, -0.0, -5.0, 1.005, 60.0, *NON_FINITE_VALUES
        ),
        "sentido": _sample_value(rng, "ida", " IDA\t", "volta", "", " ", None),
        "vista": rng.choice(HEADSIGNS),
        "placa": _sample_value(rng, f"P{vehicle_id}", f" p{vehicle_id}\r\n", "", None),
        "direcao": _sample_value(rng, 90.0, -1.0, 360.0, 1e9, *NON_FINITE_VALUES),
        "ignicao": _sample_value(rng, 1, 0, 7, None),
        "hodometro": _sample_value(
            rng, 1000.125 + event_time.minute, 0.0, -1.0, 9e9, *NON_FINITE_VALUES
        ),
        "capacidade_pe": _sample_value(rng, 100, 0, -3, 10**12, None),
        "capacidade_sentado": _sample_value(rng, 40, 41, None),
        "etl_update_date": _sample_value(rng, captured_at, captured_at, None),
        "loaded_at": captured_at
        + timedelta(seconds=_sample_value(rng, 60, 1180, 1181, 900, 2 * 86400)),
    }


def _make_text_ping(rng: Random, start: datetime) -> dict:
    event_time = start + timedelta(seconds=rng.randrange(6) * 600)
    local_iso = (event_time - timedelta(hours=3)).isoformat()
    return {
        name: _sample_value(rng, "1", *NUMERIC_STRINGS) for name in LANDING_COLUMNS
    } | {
        "id_veiculo": rng.choice(VEHICLE_IDS),
        "latitude": _sample_value(rng, "-22.9", "-2.29E1", "-23.2", "Infinity", ""),
        "longitude": "-43.4",
        "vista": rng.choice(HEADSIGNS),
        "timestamp_gps": _sample_value(
            rng,
            f"{local_iso}-03:00",
            *(local_iso + suffix for suffix in (".5-03:00", "+05:30", "Z", "")),
            "2024-02-30T00:00:00-03:00",
        ),
        "timestamp_captura": event_time.isoformat()
        + _sample_value(rng, ".25", "", ".1234567", "-03:00"),
    }


def _make_feed_polls(rng: Random) -> list[tuple]:
    polls = []
    for collector_id, polled_at in enumerate(START_TIMES[:4]):
        for _ in range(60):
            polled_at += timedelta(
                seconds=_sample_value(rng, 60, 0, 0.5, 120, 121, 200)
            )
            vehicles = [
                _make_feed_vehicle(rng, polled_at) for _ in range(rng.randint(1, 5))
            ]
            body = json.dumps(rng.choice((vehicles, {"note": 1, "veiculos": vehicles})))
            edge_case_bodies = (
                None,
                "",
                "[]",
                body[:-3],
                "<html>",
                '{"veiculos": null}',
                "[{}, 1]",
                "[{}]",
            )
            error = _sample_value(rng, None, None, None, "timeout")
            polls.append(
                (
                    collector_id % 3,
                    polled_at,
                    _sample_value(rng, body, *edge_case_bodies),
                    error,
                )
            )
    rng.shuffle(polls)
    return [(n - 5, *poll) for n, poll in enumerate(polls)]


def _make_feed_vehicle(rng: Random, polled_at: datetime) -> dict:
    epoch_ms = (polled_at - datetime(1970, 1, 1)) // timedelta(minutes=3) * 180_000
    return {
        "codigo": rng.choice(VEHICLE_IDS),
        "linha": _sample_value(rng, 10, "L10", "20", None),
        "latitude": _sample_value(rng, -22.9, 0, "x", None),
        "longitude": -43.4,
        "dataHora": _sample_value(
            rng, epoch_ms, epoch_ms + 123, str(epoch_ms), -1, "ontem"
        ),
        "velocidade": rng.randrange(80),
        "trajeto": rng.choice(HEADSIGNS),
        _sample_value(rng, "ignicao", "Ignicao", "extra"): _sample_value(
            rng, 1, True, [1]
        ),
    }


def _make_landing_files(rng: Random) -> list[tuple]:
    files = []
    for file_id in range(24):
        start = START_TIMES[file_id % 3]
        columns = list(LANDING_COLUMNS)
        if file_id % 5 == 4:
            columns = rng.choice(
                (columns[::-1], columns[2:], ["extra", *columns, "linha"])
            )
        lines = [",".join(columns)]
        for _ in range(15):
            ping = _make_text_ping(rng, start)
            line = ",".join(_escape_csv_field(ping.get(name) or "") for name in columns)
            malformed_lines = (
                line + ",more",
                line.rpartition(",")[0],
                "",
                f'"x"y{line}',
                f'x"y{line}',
            )
            lines.append(_sample_value(rng, line, *malformed_lines))
        text = rng.choice(("\n", "\r\n")).join(lines) + rng.choice(
            ("", "\n", '\n"open\n')
        )
        text = {20: "", 21: HEADER, 22: HEADER, 23: f'"bad"{text}'}.get(file_id, text)
        landed_at = start + timedelta(hours=_sample_value(rng, 0.2, -23, 48))
        files.append(
            (file_id, f"staging/{start:%Y/%m/%d}/{file_id}.csv", landed_at, text)
        )
    return files


def _escape_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\n') else text
