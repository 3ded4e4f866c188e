"""Staging layer: cast raw landing records to typed pings, without filtering or deduplication."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions import casts
from pinglake.functions.times import from_zone
from pinglake.schema import LANDING_COLUMNS, PING_TYPES, STAGING_COLUMNS
from pinglake.sources import csv_records

# Landing columns that are cast to a non-string type.
CONVERTED_COLUMNS = tuple(
    name for name in LANDING_COLUMNS if PING_TYPES.get(name) != "string"
)


@dataclass(frozen=True)
class Reading:
    """Options for reading landing files. The defaults are strict."""

    # Map columns by header name instead of by position.
    by_header: bool = False
    # Also accept GPS timestamps with fractional seconds, and integers formatted like 38.0.
    lenient: bool = False
    # Time zone of the collectors' clocks.
    capture_zone: str = "UTC"
    bad_record_budget: int = csv_records.BAD_RECORD_BUDGET


STRICT = Reading()
LENIENT = Reading(lenient=True)
TOLERANT = Reading(by_header=True, lenient=True)


@cache
def typed_value(name: str, reading: Reading = STRICT) -> Column:
    """Cast one landing column to its staging type; unparseable values become null."""
    raw_col = F.col(name)
    if name == "timestamp_captura":
        return from_zone(casts.to_wall_time(raw_col), reading.capture_zone)
    match PING_TYPES[name]:
        case "bigint":
            return casts.to_bigint(raw_col, allow_zero_fraction=reading.lenient)
        case "double":
            return casts.to_double(raw_col)
        case "timestamp_ntz":
            return casts.offset_time_to_utc(raw_col, allow_fraction=reading.lenient)
        case _:
            return casts.empty_to_null(raw_col)


def cast_pings(raw_df: DataFrame, reading: Reading = STRICT) -> DataFrame:
    """Replace the 16 string columns with the typed staging columns; other columns come first."""
    passthrough_cols = [name for name in raw_df.columns if name not in LANDING_COLUMNS]
    typed_cols = [
        typed_value(source, reading).alias(target)
        for source, target in zip(LANDING_COLUMNS, STAGING_COLUMNS)
    ]
    return raw_df.select(*passthrough_cols, *typed_cols)


def cast_and_count_recovered(raw_df: DataFrame) -> DataFrame:
    """Cast in lenient mode and add `recovered`, the per-row count of values strict mode rejects."""
    recovered_flags = [
        (
            typed_value(name, STRICT).isNull() & typed_value(name, LENIENT).isNotNull()
        ).cast("int")
        for name, dtype in PING_TYPES.items()
        if dtype in ("bigint", "timestamp_ntz")
    ]
    typed_df = cast_pings(
        raw_df.withColumn("_recovered", sum(recovered_flags)), LENIENT
    )
    return typed_df.withColumn("recovered", F.col("_recovered")).drop("_recovered")


def stage_files(files_df: DataFrame, reading: Reading = STRICT) -> DataFrame:
    """Parse and cast the valid records of landing files, with file metadata and `record_no`."""
    scan = (
        csv_records.scan_by_header
        if reading.by_header
        else csv_records.scan_by_position
    )
    return cast_pings(scan(files_df), reading)
