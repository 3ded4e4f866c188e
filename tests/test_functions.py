"""Test column expressions against plain Python results. Malformed values are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from pinglake.functions import casts, geo, times
from pinglake.functions.rounding import rounded_mean, rounded_percentage
from pinglake.functions.text import normalise
from tests.support import NOON, after_noon, make_dataframe, values

# In the session time zone, the first timestamp falls in a DST gap and the second in an overlap.
EDGE_CASE_TIMESTAMPS = (
    datetime(2018, 11, 4, 0, 30),
    datetime(2018, 2, 17, 23, 30, 0, 250000),
    datetime(2018, 11, 4, 3),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 29, 23, 59, 59),
)


def assert_maps(spark, function, expected: dict, input_type: str = "string") -> None:
    df = make_dataframe(spark, f"given {input_type}", [(value,) for value in expected])
    assert dict(df.select("given", function(F.col("given"))).collect()) == expected


def test_to_bigint_accepts_only_signed_ascii_digits_within_64_bits(spark):
    valid = {"38": 38, "+38": 38, "038": 38, " \t-38\r\n": -38, str(-(2**63)): -(2**63)}
    invalid = [
        "38.0",
        "1e3",
        "L50",
        "",
        " ",
        "+",
        "1 5",
        "٣٨",
        "\x0138",
        str(2**63),
        None,
    ]
    assert_maps(spark, casts.to_bigint, valid | dict.fromkeys(invalid))


def test_to_bigint_accepts_zero_fraction_when_enabled(spark):
    expected = {
        "38.0": 38,
        " -38.000 ": -38,
        "38": 38,
        "38.": None,
        "38.5": None,
        ".0": None,
    }
    assert_maps(
        spark, lambda text: casts.to_bigint(text, allow_zero_fraction=True), expected
    )


def test_to_double_accepts_only_finite_decimals(spark):
    valid = {"1.5": 1.5, " -.5 ": -0.5, "5.": 5.0, "4.2e+01": 42.0, "9" * 20: 1e20}
    invalid = [
        "1,5",
        "1.5d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "0x1p3",
        ".",
        "",
        None,
    ]
    assert_maps(spark, casts.to_double, valid | dict.fromkeys(invalid))


def test_gps_timestamps_require_whole_seconds_and_utc_offset(spark):
    expected = {
        "2024-03-01T09:00:00-03:00": NOON,
        "2024-03-01T17:30:00+05:30": NOON,
        "2018-11-04T00:30:00+00:00": EDGE_CASE_TIMESTAMPS[0],
        "2024-03-01T09:00:00.5-03:00": None,
        "2024-03-01T12:00:00Z": None,
        "2024-03-01T12:00:00": None,
        "2024-02-30T12:00:00-03:00": None,
        "2024-03-01T24:00:00-03:00": None,
        "2024-03-01T09:00:00-03:00\n": None,
    }
    assert_maps(spark, casts.offset_time_to_utc, expected)


def test_capture_timestamps_allow_microseconds_and_reject_utc_offset(spark):
    suffixes = {
        "": NOON,
        ".25": after_noon(0.25),
        ".1234567": None,
        ".": None,
        "-03:00": None,
        "Z": None,
    }
    expected = {f"2024-03-01T12:00:00{suffix}": ts for suffix, ts in suffixes.items()}
    assert_maps(spark, casts.to_wall_time, expected | {"2024-03-01": None})


def test_whole_seconds_between_truncates_toward_zero(spark):
    start = times.timestamp_literal(after_noon(0.9))
    expected = {after_noon(2.1): 1, after_noon(-0.3): -1, after_noon(0): 0, None: None}
    assert_maps(
        spark,
        lambda end: times.whole_seconds_between(start, end),
        expected,
        "timestamp_ntz",
    )


@pytest.mark.parametrize(
    "function, in_python",
    [
        (times.iso_text, datetime.isoformat),
        (times.compact_stamp, lambda ts: f"{ts:%Y%m%d_%H%M%S}"),
        (lambda ts: times.from_event_time(times.to_event_time(ts)), lambda ts: ts),
        (
            lambda ts: times.floor_time(ts, 600),
            lambda ts: ts - (ts - NOON) % timedelta(minutes=10),
        ),
        (
            lambda ts: times.iso_text_in_zone(ts, "America/Sao_Paulo"),
            lambda ts: ts.replace(tzinfo=UTC)
            .astimezone(ZoneInfo("America/Sao_Paulo"))
            .isoformat(),
        ),
    ],
    ids=["iso", "stamp", "event_time", "floor", "zoned_iso"],
)
def test_time_functions_ignore_session_time_zone(spark, function, in_python):
    assert_maps(
        spark,
        function,
        {ts: in_python(ts) for ts in EDGE_CASE_TIMESTAMPS},
        "timestamp_ntz",
    )


def test_normalise_trims_uppercases_and_is_idempotent(spark):
    expected = {
        " ida\t\r\n": "IDA",
        "a b-ç": "A B-Ç",
        "ß": "SS",
        "\u00a0a": "\u00a0A",
        " ": None,
    }
    assert_maps(spark, normalise, expected)
    assert_maps(spark, lambda text: normalise(normalise(text)), expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_rounded_mean_is_exact_regardless_of_partitioning(spark, partitions):
    rng = Random(1)
    groups = [
        ["1.005"],
        ["-1.005"],
        ["0.01", "0.02"],
        ["900000000.125"] * 20_000,
        ["1e20"],
    ]
    groups += [["1e16", "1", "-1e16"], ["9e14"] * 20_000 + ["-9e14"] * 20_000 + ["700"]]
    groups += [[f"{rng.uniform(-90, 90):.2f}" for _ in range(4)] for _ in range(200)]
    rows = [(n, float(text)) for n, group in enumerate(groups) for text in group]
    df = make_dataframe(
        spark, "n int, x double", [*rows, (0, None), (-1, None)]
    ).repartition(partitions)
    means = [sum(map(Decimal, group)) / len(group) for group in groups]
    expected = [float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)) for mean in means]
    result_df = df.groupBy("n").agg(rounded_mean(F.col("x")).alias("mean"))
    assert values(result_df) == [(-1, None), *enumerate(expected)]


def test_normalise_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class("tr", "TR"))
    try:
        assert_maps(spark, normalise, {"ida é": "IDA É", "straße i": "STRASSE I"})
    finally:
        locale_class.setDefault(original_locale)
    assert spark.range(1).select(normalise(F.lit("é")).alias("text")).dtypes == [
        ("text", "string")
    ]


def test_rounded_percentage_rounds_half_up(spark):
    expected = {3: 33.33, 32: 3.13, 1: 100.0, 0: None}
    assert_maps(
        spark, lambda total: rounded_percentage(F.lit(1), total), expected, "bigint"
    )


def test_great_circle_and_point_to_segment_distances(spark):
    def make_point(lat: float, lon: float):
        return F.struct(F.lit(lat).alias("latitude"), F.lit(lon).alias("longitude"))

    origin = make_point(0.0, 0.0)
    east_point = make_point(0.0, 2.0)
    result_df = spark.range(1).select(
        geo.great_circle_m(origin, make_point(90.0, 0.0)),
        geo.distance_to_segment_m(make_point(1.0, 1.0), origin, east_point),
        geo.distance_to_segment_m(make_point(0.0, 3.0), origin, east_point),
        geo.distance_to_segment_m(east_point, origin, origin),
    )
    assert result_df.first() == pytest.approx(
        (math.pi / 2 * 6_371_000, 111_195, 102_430, 204_860)
    )
