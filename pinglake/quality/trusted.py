"""Checks and audits of the base and metrics layers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.text import normalise
from pinglake.operators.checks import InRange
from pinglake.operators.rows import union_all
from pinglake.plans.tables import METRICS, METRICS_KEY
from pinglake.schema import PING_KEY

PLAUSIBLE_RANGES = (
    InRange("latitude", -90, 90),
    InRange("longitude", -180, 180),
    InRange("direcao", 0, 360),
    InRange("ignicao", 0, 1),
    InRange("velocidade", low=0),
    InRange("hodometro", low=0),
    InRange("capacidade_pe", low=0),
    InRange("capacidade_sentado", low=0),
    InRange("delay_segundos", low=0),
)


def check_daily_ranges(
    base: DataFrame, ranges: Sequence[InRange] = PLAUSIBLE_RANGES
) -> DataFrame:
    """Report the observed range and out-of-range counts per day and column."""

    def summarize_check(check: InRange) -> Column:
        return F.struct(
            F.lit(check.column).alias("column_name"),
            F.count(check.column).alias("checked"),
            F.count_if(check.too_low()).alias("too_low"),
            F.count_if(check.too_high()).alias("too_high"),
            F.min(check.column).cast("double").alias("lowest"),
            F.max(check.column).cast("double").alias("highest"),
        )

    return (
        base.groupBy("data_gps")
        .agg(F.array(*map(summarize_check, ranges)).alias("summaries"))
        .select("data_gps", F.inline("summaries"))
        .withColumn("passed", F.col("too_low") + F.col("too_high") == 0)
    )


def find_orphan_values(base: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Find non-null foreign key values missing from the parent table's column of the same name."""

    def to_entry(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("orphan_value"),
        )

    parent_keys = union_all(
        df.select(to_entry(name).alias("entry")) for name, df in parents.items()
    )
    return (
        base.select("timestamp_gps", F.inline(F.array(*map(to_entry, parents))))
        .filter(F.col("orphan_value").isNotNull())
        .groupBy("column_name", "orphan_value")
        .agg(
            F.count("*").alias("pings"),
            F.min("timestamp_gps").alias("first_seen"),
            F.max("timestamp_gps").alias("last_seen"),
        )
        .join(
            parent_keys.select("entry.*"), ["column_name", "orphan_value"], "left_anti"
        )
    )


def normalise_text_columns(
    base: DataFrame, columns: Sequence[str] = ("sentido", "placa")
) -> DataFrame:
    """Normalise each ping's text columns and set `changed` if any value was modified."""
    normalised = [normalise(F.col(name)).alias(name) for name in columns]
    changed = F.struct(*normalised) != F.struct(*columns)
    return base.select(*PING_KEY, *normalised, changed.alias("changed"))


def compare_metrics(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare stored and rebuilt metrics, labelling each key equal, stale, missing or orphan."""
    value_cols = [name for name in METRICS.column_names if name not in METRICS_KEY]

    def to_key_value(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*METRICS_KEY).alias("key"), F.struct(*value_cols).alias(alias)
        )

    state = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("rebuilt").isNull(), "orphan")
        .when(F.col("stored") != F.col("rebuilt"), "stale")
        .otherwise("equal")
    )
    joined = to_key_value(stored, "stored").join(
        to_key_value(rebuilt, "rebuilt"), "key", "full"
    )
    return joined.select(
        "key.*",
        state.alias("state"),
        F.col("stored.total_registros").alias("stored_pings"),
        F.col("rebuilt.total_registros").alias("rebuilt_pings"),
        F.col("stored.etl_update_date").alias("stored_etl"),
        F.col("rebuilt.etl_update_date").alias("rebuilt_etl"),
    )
