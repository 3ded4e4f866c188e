"""Normalise the rare poll bodies that Spark's JSON reader would reformat or parse incorrectly."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from pinglake.schema import FEED_KEYS

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIST_KEY = "veiculos"

_KNOWN_KEYS = frozenset(FEED_KEYS.values())
# Match an array or object that may be a known key's value: not after another key's closing quote.
_NESTED_VALUE_PATTERN = (
    rf':(?=\s*+[\[{{])(?<=\s:|"(?:{"|".join(FEED_KEYS.values())})":)'
)
_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")


def normalise_body(body: Column) -> Column:
    """Rewrite an irregular body so that each known field is a string of its original JSON text.

    Only bodies with a nested value under a known key, an escaped letter or a duplicate list key are
    sent to the Python UDF, which returns an empty string for any that is not a valid vehicle list.
    All other bodies pass through unchanged.
    """

    @F.arrow_udf("string")
    def flatten_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [text and _flatten_body(text) for text in bodies.to_pylist()], pa.string()
        )

    after_list_key = F.substring(body, F.instr(body, LIST_KEY) + 1, F.lit(2**31 - 1))
    has_escape = body.contains("\\u00") & body.rlike(r"\\u00[4-7]")
    is_irregular = (
        after_list_key.contains(LIST_KEY)
        | has_escape
        | body.rlike(_NESTED_VALUE_PATTERN)
    )
    return F.coalesce(flatten_bodies(F.when(is_irregular, body)), body)


def _flatten_body(body: str) -> str:
    body = body.strip(" \t\r\n")
    try:
        _get_json_decoder().decode(body)
        raw_vehicles = (
            _parse_object_members(body).get(LIST_KEY, "")
            if body.startswith("{")
            else body
        )
        if not raw_vehicles.startswith("["):
            return ""
        vehicles = (
            f"[{','.join(map(_flatten_vehicle, _split_json_elements(raw_vehicles)))}]"
        )
    except (ValueError, RecursionError):
        return ""
    return vehicles if raw_vehicles is body else f'{{"{LIST_KEY}":{vehicles}}}'


def _flatten_vehicle(vehicle: str) -> str:
    if not vehicle.startswith("{"):
        raise ValueError("a vehicle must be an object")
    fields = [
        f'"{key}":' + (text if text.startswith(('"', "null")) else json.dumps(text))
        for key, text in _parse_object_members(vehicle).items()
        if key in _KNOWN_KEYS
    ]
    return f"{{{','.join(fields)}}}"


def _get_json_decoder() -> json.JSONDecoder:
    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    return json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=reject_constant
    )


def _split_json_elements(container: str) -> list[str]:
    """Split a valid JSON array or object into raw elements; object keys and values alternate."""
    elements = []
    end = 1
    decoder = _get_json_decoder()
    while (start := _SEPARATOR_PATTERN.match(container, end).end()) < len(
        container
    ) - 1:
        _, end = decoder.raw_decode(container, start)
        elements.append(container[start:end])
    return elements


def _parse_object_members(text: str) -> dict[str, str]:
    elements = _split_json_elements(text)
    return dict(zip(map(json.loads, elements[::2]), elements[1::2]))
