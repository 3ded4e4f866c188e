"""Parse stored polls of the position feed from JSON response bodies into ping rows.

A body is either `{"veiculos": [...]}` (wrapped) or a top-level array (bare), with one object per
vehicle. These transformations do not shuffle, so they work in both batch and streaming jobs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.casts import empty_to_null
from pinglake.functions.times import from_event_time
from pinglake.operators.rows import with_column_evaluated_once
from pinglake.schema import FEED_KEYS, PING_FIELDS, PING_KEY
from pinglake.sources.irregular_bodies import LIST_KEY, normalise_body

POLL_COLUMNS = ("poll_id", "collector_id", "timestamp_captura")

_ID_KEY = FEED_KEYS["id_veiculo"]
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# The JSON reader reformats these numbers (e.g. 1.50 becomes 1.5), so they are quoted first.
_FLOAT_PATTERN = r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)"

# Capture the text before the next such number under a known key, then the number itself. Scanning
# from colon to colon is about twice as fast as matching the keys at every character.
_THROUGH_COLON_PATTERN = r"(?>[^:]*):"
_KNOWN_KEY_SUFFIX_PATTERN = rf'[^:]*"(?:{"|".join(FEED_KEYS.values())})"\s*+:'
_SKIPPED_TEXT_PATTERN = rf"(?:{_THROUGH_COLON_PATTERN}(?!\s*+{_FLOAT_PATTERN})|(?!{_KNOWN_KEY_SUFFIX_PATTERN}){_THROUGH_COLON_PATTERN})*+"
_KNOWN_KEY_FLOAT_PATTERN = (
    rf"\G({_SKIPPED_TEXT_PATTERN}{_THROUGH_COLON_PATTERN}\s*+)({_FLOAT_PATTERN})"
)


def classify_polls(polls: DataFrame) -> DataFrame:
    """Add `status` (failed, malformed, empty or usable), `shape` and `vehicles` to each poll."""
    parsed = _with_vehicle_list(polls, normalise_body(F.col("payload")), [_ID_KEY])
    vehicle_count = F.array_size("vehicle_list").cast("bigint")
    status = (
        F.when(F.col("fetch_error").isNotNull() | F.col("payload").isNull(), "failed")
        .when(vehicle_count.isNull(), "malformed")
        .when(vehicle_count == 0, "empty")
        .otherwise("usable")
    )
    shape = F.when(
        vehicle_count.isNotNull(),
        F.when(_is_top_level_array(), "bare").otherwise("wrapped"),
    )
    return parsed.select(
        *polls.columns,
        status.alias("status"),
        shape.alias("shape"),
        vehicle_count.alias("vehicles"),
    )


def filter_rejected_polls(classified_polls: DataFrame) -> DataFrame:
    """Return the failed and malformed polls from `classify_polls`, each with a `reason`."""
    error_message = F.coalesce("fetch_error", F.lit("no response body"))
    reason = F.when(F.col("status") == "failed", error_message).otherwise(
        "not a JSON list of vehicles"
    )
    return classified_polls.filter(
        F.col("status").isin("failed", "malformed")
    ).withColumn("reason", reason)


def flatten_polls(polls: DataFrame) -> DataFrame:
    """Explode each usable poll into one row per vehicle and GPS time, keeping the first occurrence.

    Fields remain strings, except `timestamp_gps`. `pos` is the index in the poll's vehicle list.
    All poll columns except `payload` and `fetch_error` are passed through.
    """
    passthrough_columns = [
        name for name in polls.columns if name not in ("payload", "fetch_error")
    ]
    quoted_body = F.regexp_replace(
        normalise_body(F.col("payload")), _KNOWN_KEY_FLOAT_PATTERN, '$1"$2"'
    )
    parsed = _with_vehicle_list(polls, quoted_body, FEED_KEYS.values())

    def to_keyed_entry(vehicle: Column, pos: Column) -> Column:
        key = F.struct(*[_extract_field(vehicle, name) for name in PING_KEY])
        return F.struct(key.alias("key"), pos.alias("pos"), vehicle.alias("vehicle"))

    def is_first_occurrence(entry: Column, index: Column) -> Column:
        return ~entry["key"].eqNullSafe(F.get("by_key", index - 1)["key"])

    return (
        with_column_evaluated_once(
            parsed, "by_key", F.sort_array(F.transform("vehicle_list", to_keyed_entry))
        )
        .select(*passthrough_columns, F.inline(F.filter("by_key", is_first_occurrence)))
        .select(
            *passthrough_columns,
            "pos",
            *[_extract_field(F.col("vehicle"), name) for name in PING_FIELDS],
        )
    )


def extract_vehicle_keys(polls: DataFrame) -> DataFrame:
    """Return one row per vehicle in each usable poll, with all its JSON `keys`, known or not."""
    vehicles_schema = "array<map<string, string>>"
    bare = F.from_json("payload", vehicles_schema)
    wrapped = F.from_json("payload", f"{LIST_KEY} {vehicles_schema}")[LIST_KEY]
    return (
        classify_polls(polls)
        .filter(F.col("status") == "usable")
        .withColumn(
            "vehicle", F.explode(F.when(_is_top_level_array(), bare).otherwise(wrapped))
        )
        .select(*POLL_COLUMNS, F.array_distinct(F.map_keys("vehicle")).alias("keys"))
    )


def _extract_field(vehicle: Column, name: str) -> Column:
    raw_value = vehicle[FEED_KEYS[name]]
    if name != "timestamp_gps":
        return empty_to_null(raw_value).alias(name)
    epoch_millis = F.when(raw_value.rlike(r"\A\d{1,13}\z"), raw_value).cast("bigint")
    return from_event_time(F.timestamp_millis(epoch_millis)).alias(name)


def _is_top_level_array() -> Column:
    return F.col("payload").rlike(r"\A\s*\[")


def _with_vehicle_list(
    polls: DataFrame, body: Column, keys: Iterable[str]
) -> DataFrame:
    """Add `vehicle_list` with the given keys of each vehicle as strings, or null if unparseable.

    The body is wrapped in an envelope so that one schema handles both shapes. `from_json` ignores
    trailing content, so the envelope ends with a sentinel list, which parses as the second element
    only if the body is exactly one JSON value. The sentinel ID is a hash of the body, so the body
    cannot contain it.
    """
    vehicles_schema = f"array<struct<{', '.join(f'{key}: string' for key in keys)}>>"
    schema = f"bare array<{vehicles_schema}>, wrapped array<struct<{LIST_KEY}: {vehicles_schema}>>, unreadable string"
    sentinel_id = F.xxhash64("payload").cast("string")
    sentinel = F.concat(F.lit(f'[{{"{_ID_KEY}":"'), sentinel_id, F.lit('"}]'))
    prefix = F.when(_is_top_level_array(), '{"bare":[').otherwise('{"wrapped":[')
    trailer = F.when(_is_top_level_array(), sentinel).otherwise(
        F.concat(F.lit(f'{{"{LIST_KEY}":'), sentinel, F.lit("}"))
    )
    envelope = F.concat(prefix, body, F.lit(","), trailer, F.lit("]}"))
    parsed = F.from_json(
        F.when(F.col("fetch_error").isNull(), envelope), schema, _STRICT_JSON_OPTIONS
    )

    vehicle_lists = F.coalesce("envelope.bare", f"envelope.wrapped.{LIST_KEY}")
    is_valid = (
        F.col("envelope.unreadable").isNull()
        & (F.get(F.get(vehicle_lists, 1), 0)[_ID_KEY] == sentinel_id)
        & F.forall(F.get(vehicle_lists, 0), lambda vehicle: vehicle.isNotNull())
    )
    return (
        with_column_evaluated_once(polls, "envelope", parsed)
        .withColumn("vehicle_list", F.when(is_valid, F.get(vehicle_lists, 0)))
        .drop("envelope")
    )
