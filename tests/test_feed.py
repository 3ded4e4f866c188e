"""Test poll response parsing against Python's JSON parser. The malformed bodies are synthetic."""

import json
from random import Random

from pinglake.sources import feed
from pinglake.sources.poll_files import read_poll_files
from tests.support import NOON, after_noon, make_dataframe, values


def make_polls_df(spark, *bodies):
    return make_dataframe(
        spark, "feed_polls", [(n, 1, NOON, body, None) for n, body in enumerate(bodies)]
    )


def classify_body_reference(body: str) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "malformed", None, None
    vehicles = parsed.get("veiculos") if isinstance(parsed, dict) else parsed
    if not isinstance(vehicles, list) or not all(
        isinstance(entry, dict) for entry in vehicles
    ):
        return "malformed", None, None
    return (
        "usable" if vehicles else "empty",
        "bare" if vehicles is parsed else "wrapped",
        len(vehicles),
    )


def make_malformed_bodies() -> list[str]:
    rng = Random(1)
    vehicles = (
        '[{"codigo":"a\\"b","latitude":-22.50,"x":{"y":[1,null]}}, {"linha":1e3}, {}]'
    )
    valid_bodies = [
        vehicles,
        f' {{"n":true,"veiculos":{vehicles}}}\n',
        "[]",
        '{"veiculos":[]}',
        "[{}]",
    ]
    valid_bodies += [
        '{"veiculos":5,"veiculos":[{"codigo":"a"}]}',
        '[{"trajeto":[1.50,{"a":2}]}]',
    ]
    insertions = [
        "",
        "",
        *"{}[],:\"' \n\t\\0.-e",
        "null",
        "NaN",
        "[]",
        "{}",
        '""',
        ",1",
        ",{}",
    ]
    bodies = [
        *valid_bodies,
        "",
        "null",
        "1",
        '"[]"',
        '{"Veiculos":[{}]}',
        '{"veiculos":{}}',
        "[{}] [{}]",
    ]
    bodies += [
        '{"veiculos":null}',
        '{"veiculos":""}',
        '{"veiculos":"[]"}',
        "[{}],[{}]",
        "[[{}]]",
    ]
    bodies += [
        '[{"codigo":"a"}],[{"codigo":"<end of body>"}]',
        '{"veiculos":[{}],"veiculos":5}',
    ]
    for _ in range(6000):
        body = rng.choice(valid_bodies)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(insertions)
                + body[offset + rng.randrange(3) :]
            )
        bodies.append(body)
    return bodies


def test_poll_statuses_match_strict_json_parser(spark):
    bodies = make_malformed_bodies()
    statuses_df = feed.classify_polls(make_polls_df(spark, *bodies))
    actual = values(statuses_df, "poll_id", "payload", "status", "shape", "vehicles")
    assert len(actual) == len(bodies)
    assert [row for row in actual if row[2:] != classify_body_reference(row[1])] == []


def test_only_usable_polls_produce_pings(spark):
    bodies = make_malformed_bodies()
    poll_ids_with_pings = values(
        feed.flatten_polls(make_polls_df(spark, *bodies)), "poll_id"
    )
    usable_bodies = {
        body for body in bodies if classify_body_reference(body)[0] == "usable"
    }
    assert {bodies[n] for n in poll_ids_with_pings} == usable_bodies


def test_failed_and_malformed_polls_are_rejected_with_a_reason(spark):
    responses = [("[{}]", "timeout"), (None, None), ("<html>", None), ("[]", None)]
    polls_df = make_dataframe(
        spark,
        "feed_polls",
        [(n, 1, NOON, *response) for n, response in enumerate(responses)],
    )
    assert values(
        feed.filter_rejected_polls(feed.classify_polls(polls_df)), "poll_id", "reason"
    ) == [
        (0, "timeout"),
        (1, "no response body"),
        (2, "not a JSON list of vehicles"),
    ]
    assert feed.flatten_polls(polls_df).isEmpty()


def test_values_preserve_raw_json_text(spark):
    body = (
        '[{"codigo": 7, "linha": 1, "linha": 2, "latitude": -22.90, "longitude": -4.3E+1,'
        ' "velocidade": -0, "sentido": "", "trajeto": "\\u00e9 \\"latitude\\":1.50", "Placa": "x",'
        ' "direcao": null, "ignicao": true, "hodometro": 123456789012345678901.5}]'
    )
    ping = (
        feed.flatten_polls(make_polls_df(spark, body))
        .drop(*feed.POLL_COLUMNS, "pos")
        .first()
    )
    assert {name: text for name, text in ping.asDict().items() if text is not None} == {
        "id_veiculo": "7",
        "linha": "2",
        "latitude": "-22.90",
        "longitude": "-4.3E+1",
        "velocidade": "-0",
        "vista": 'é "latitude":1.50',
        "ignicao": "true",
        "hodometro": "123456789012345678901.5",
    }


def test_raw_text_is_preserved_for_nested_values_and_escaped_keys(spark):
    rng = Random(3)
    json_values = [
        '{"latitude": 1.50, "x": 2.50}',
        "[1.50, 1e3]",
        "-22.90",
        '[ "]\\"", {"é":-0} ]',
        "{}",
    ]
    key_to_column = {
        "trajeto": "vista",
        "latitude": "latitude",
        "l\\u0061titude": "latitude",
        "x": None,
    }
    bodies, expected = [], []
    for n in range(500):
        entries = [
            (rng.choice(list(key_to_column)), rng.choice(json_values))
            for _ in range(1 + n % 3)
        ]
        separator = rng.choice((":", ": ", " \n:\t"))
        bodies.append(
            "[{" + ",".join(f'"{key}"{separator}{text}' for key, text in entries) + "}]"
        )
        fields = {key_to_column[key]: text for key, text in entries}
        expected.append((n, fields.get("vista"), fields.get("latitude")))
    pings_df = feed.flatten_polls(make_polls_df(spark, *bodies))
    assert values(pings_df, "poll_id", "vista", "latitude") == expected


def test_fields_match_json_parser_with_numbers_as_strings(spark):
    rng = Random(2)
    keys = ["linha", "latitude", "placa", "other", 'a\\"linha', "a:linha"]
    json_values = [
        "1.50",
        "-0",
        "-0.0",
        "2E3",
        "17",
        "1e-07",
        "false",
        "null",
        '"a:1.50"',
        '"\\":1.0"',
    ]

    def make_vehicle_json() -> str:
        separator = rng.choice((":", ": ", " \n:\t"))
        entries = [
            f'"{rng.choice(keys)}"{separator}{rng.choice(json_values)}'
            for _ in range(5)
        ]
        return "{" + ",".join(entries) + "}"

    def parse_expected_values(body: str) -> list[str | None]:
        [vehicle] = json.loads(body, parse_float=str, parse_int=str)
        return [
            "false" if vehicle.get(key) is False else vehicle.get(key)
            for key in keys[:3]
        ]

    bodies = [f"[{make_vehicle_json()}]" for _ in range(1000)]
    expected = [(n, *parse_expected_values(body)) for n, body in enumerate(bodies)]
    assert (
        values(feed.flatten_polls(make_polls_df(spark, *bodies)), "poll_id", *keys[:3])
        == expected
    )


def test_large_poll_is_not_truncated(spark):
    body = json.dumps([*({"codigo": n} for n in range(50_000)), {"latitude": 1e-07}])
    pings_df = feed.flatten_polls(make_polls_df(spark, body))
    assert values(pings_df.selectExpr("count(*) AS n", "max(latitude) AS y")) == [
        (50_001, "1e-07")
    ]


def test_poll_deduplication_keeps_first_ping_per_vehicle_and_timestamp(spark):
    noon_ms = 1_709_294_400_000
    entries = [
        ("A", noon_ms),
        ("A", str(noon_ms)),
        ("a", noon_ms),
        ("A", noon_ms + 1),
        (None, -1),
        ("", "now"),
    ]
    body = json.dumps(
        [
            {"codigo": vehicle_id, "dataHora": event_time}
            for vehicle_id, event_time in entries
        ]
    )
    pings_df = feed.flatten_polls(make_polls_df(spark, body))
    assert values(pings_df, "pos", "id_veiculo", "timestamp_gps") == [
        (0, "A", NOON),
        (2, "a", NOON),
        (3, "A", after_noon(0.001)),
        (4, None, None),
    ]


def test_poll_metadata_is_parsed_from_file_names(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "20240301_120000_collector7.json").write_text("[{}]")
    (tmp_path / "20240301_120100_collector7.error").write_text("timeout")
    (tmp_path / "20240230_120000_collector7.json").write_text("[{}]")
    (tmp_path / "settings.json").write_text("{}")
    polls_df = read_poll_files(spark, str(tmp_path))
    assert polls_df.dtypes == make_dataframe(spark, "feed_polls", []).dtypes
    assert values(polls_df.drop("poll_id")) == [
        (7, NOON, "[{}]", None),
        (7, after_noon(60), None, "timeout"),
    ]
