"""Base layer: one complete, enriched row per vehicle and GPS timestamp."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.casts import non_finite_to_null, is_finite
from pinglake.functions.times import timestamp_literal, to_zone, whole_seconds_between
from pinglake.operators.rows import all_of, keep_first_per_key
from pinglake.plans.tables import BASE
from pinglake.schema import PING_TYPES, REQUIRED_FIELDS

# Bounding box of the service area in degrees (inclusive).
LATITUDE_RANGE = (-23.1, -22.7)
LONGITUDE_RANGE = (-43.8, -43.1)

# Inclusive upper bounds, in km/h, of the slow and moderate speed categories.
SLOW_LIMIT = 20
MODERATE_LIMIT = 60

# First and last hour of each peak period (inclusive).
MORNING_PEAK = (6, 9)
EVENING_PEAK = (17, 20)

WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Tie-break columns for versions of a ping with the same capture time; the highest value wins.
TIE_BREAK_BY_RECORD_ID = ("record_id",)
TIE_BREAK_BY_FILE_POSITION = ("file_id", "record_no")


def is_missing(col_name: str) -> Column:
    """Check whether a staged column is null or, for doubles, NaN or infinite."""
    value = F.col(col_name)
    if PING_TYPES.get(col_name) == "double":
        return value.isNull() | ~is_finite(value)
    return value.isNull()


@cache
def is_complete() -> Column:
    """Check whether a staged row has all required fields."""
    return all_of(~is_missing(name) for name in REQUIRED_FIELDS)


def in_service_area() -> Column:
    """Check whether a row's coordinates are inside the service area."""
    return F.col("latitude").between(*LATITUDE_RANGE) & F.col("longitude").between(
        *LONGITUDE_RANGE
    )


def speed_category(speed: Column) -> Column:
    """Map a speed to its category; null and negative speeds map to unknown."""
    return (
        F.when(speed > MODERATE_LIMIT, "rapido")
        .when(speed > SLOW_LIMIT, "moderado")
        .when(speed > 0, "lento")
        .when(speed == 0, "parado")
        .otherwise("desconhecido")
    )


def day_period(local_time: Column) -> Column:
    """Classify a local timestamp by hour as morning peak, evening peak or off-peak."""
    hour = F.hour(local_time)
    return (
        F.when(hour.between(*MORNING_PEAK), "pico_manha")
        .when(hour.between(*EVENING_PEAK), "pico_tarde")
        .otherwise("fora_pico")
    )


def with_finite_numbers(staged: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in ping fields with null."""
    double_cols = [name for name in staged.columns if PING_TYPES.get(name) == "double"]
    return staged.withColumns(
        {name: non_finite_to_null(F.col(name)) for name in double_cols}
    )


def filter_complete_pings(staged: DataFrame) -> DataFrame:
    """Keep the staged rows that have all required fields, and set non-finite values to null."""
    return with_finite_numbers(staged.filter(is_complete()))


def version_ordering(tie_break: Sequence[str] = TIE_BREAK_BY_RECORD_ID) -> list[Column]:
    """Return the descending sort order for ping versions: capture time, then tie-break columns."""
    return [F.desc_nulls_last(name) for name in ("etl_update_date", *tie_break)]


def deduplicate_pings(
    df: DataFrame, order_by: Sequence[Column | str], *partition_cols: str
) -> DataFrame:
    """Keep each ping's first version by `order_by`. The key starts with time for faster sorting.

    If `df` is already partitioned by columns that are constant across a ping's versions, pass
    them as `partition_cols` to avoid another shuffle.
    """
    return keep_first_per_key(
        df, ["timestamp_gps", "id_veiculo", *partition_cols], order_by
    )


def get_latest_versions(
    staged: DataFrame, tie_break: Sequence[str] = TIE_BREAK_BY_RECORD_ID
) -> DataFrame:
    """Return the latest complete version of each ping."""
    return deduplicate_pings(filter_complete_pings(staged), version_ordering(tie_break))


@cache
def calendar_columns(zone: str = "UTC") -> dict[str, Column]:
    """Return expressions for a ping's date, hour, weekday and day period in a time zone."""
    local_time = to_zone(F.col("timestamp_gps"), zone)
    local_date = local_time.cast("date")
    return {
        "data_gps": local_date,
        "hora_gps": F.hour(local_time).cast("bigint"),
        "dia_semana": F.dayofweek(local_date).cast("bigint"),
        "nome_dia_semana": F.element_at(F.lit(list(WEEKDAYS)), F.dayofweek(local_date)),
        "periodo_dia": day_period(local_time),
    }


@cache
def _derived_columns() -> dict[str, Column]:
    return calendar_columns() | {
        "coordenadas_validas": in_service_area(),
        "delay_segundos": whole_seconds_between(
            F.col("timestamp_gps"), F.col("etl_update_date")
        ),
        "capacidade_total": F.try_add("capacidade_pe", "capacidade_sentado"),
        "categoria_velocidade": speed_category(F.col("velocidade")),
    }


def enrich(pings_df: DataFrame) -> DataFrame:
    """Add the base layer's derived columns to complete pings."""
    return pings_df.withColumns(_derived_columns())


def build_base(
    staged: DataFrame, tie_break: Sequence[str] = TIE_BREAK_BY_RECORD_ID
) -> DataFrame:
    """Build the base layer from staged pings."""
    return enrich(get_latest_versions(staged, tie_break)).selectExpr(*BASE.column_names)


def preview_base(staged: DataFrame, num_rows: int) -> DataFrame:
    """Return up to `num_rows` arbitrary base rows.

    All versions of a ping share its GPS timestamp, so only a few timestamps need processing.
    """
    timestamps = (
        staged.filter(is_complete()).select("timestamp_gps").distinct().take(num_rows)
    )
    in_preview = F.col("timestamp_gps").isin(
        [timestamp_literal(ts) for (ts,) in timestamps]
    )
    return build_base(staged.filter(in_preview)).limit(num_rows)


def valid_pings(base_df: DataFrame) -> DataFrame:
    """Keep the base rows inside the service area.

    This runs after deduplication, so a ping whose latest version is outside is excluded entirely.
    """
    return base_df.filter("coordenadas_validas")
