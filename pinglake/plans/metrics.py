"""Metrics layer: service metrics aggregated by date, line and day period."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions import rounding
from pinglake.plans.base import calendar_columns, valid_pings
from pinglake.plans.tables import MEAN_SOURCE_COLUMNS, METRICS, METRICS_KEY
from pinglake.schema import SPEED_CATEGORIES


def build_metrics(base: DataFrame, report_zone: str = "UTC") -> DataFrame:
    """Build the metrics layer from base pings, with dates and peak periods in `report_zone`."""
    if report_zone != "UTC":
        base = base.withColumns(calendar_columns(report_zone))
    return (
        aggregate_by_vehicle(base)
        .groupBy(*METRICS_KEY)
        .agg(*_metric_aggregates(F.count))
    )


def aggregate_by_vehicle(base: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute partial aggregates of valid pings by metrics key, vehicle and any `extra_keys`."""
    pings_df = valid_pings(base).withColumnRenamed("data_gps", "data")
    return pings_df.groupBy(*METRICS_KEY, "id_veiculo", *extra_keys).agg(
        *_partial_aggregates()
    )


def roll_up_metrics(partials_df: DataFrame) -> DataFrame:
    """Roll up `aggregate_by_vehicle` output, which may have several rows per vehicle, to metrics."""
    return partials_df.groupBy(*METRICS_KEY).agg(*_metric_aggregates(F.count_distinct))


@cache
def _partial_aggregates() -> list[Column]:
    category = F.col("categoria_velocidade")
    aggregates = {
        "total_registros": F.count("*"),
        "velocidade_minima": F.min("velocidade"),
        "velocidade_maxima": F.max("velocidade"),
        "delay_maximo_segundos": F.max("delay_segundos"),
        "etl_update_date": F.max("etl_update_date"),
        "places": F.sum(F.col("capacidade_total").cast("decimal(28,0)")),
        "pings_with_places": F.count("capacidade_total"),
        **{
            f"veiculos_{name}s": F.count_if(category == name)
            for name in SPEED_CATEGORIES
        },
        **{
            name: rounding.mean_state(F.col(name))
            for name in MEAN_SOURCE_COLUMNS.values()
        },
    }
    return [expr.alias(name) for name, expr in aggregates.items()]


@cache
def _metric_aggregates(count_vehicles: Callable[[str], Column]) -> list[Column]:
    """Return the final aggregate expressions in the metrics table's column order."""
    ping_count = F.sum("total_registros")
    total_capacity = F.sum("places")
    aggregates = {
        "qtd_veiculos": count_vehicles("id_veiculo"),
        "total_registros": ping_count,
        "velocidade_minima": F.min("velocidade_minima"),
        "capacidade_media_frota": F.try_divide(
            total_capacity.cast("double"), F.sum("pings_with_places")
        ),
        "capacidade_total_frota": total_capacity.try_cast("bigint"),
    }
    for name in ("velocidade_maxima", "delay_maximo_segundos", "etl_update_date"):
        aggregates[name] = F.max(name)
    for name, source_col in MEAN_SOURCE_COLUMNS.items():
        aggregates[name] = rounding.finalize_mean(
            rounding.merge_mean_states(F.col(source_col))
        )
    for category in SPEED_CATEGORIES:
        category_count = aggregates[f"veiculos_{category}s"] = F.sum(
            f"veiculos_{category}s"
        )
        aggregates[f"pct_{category}s"] = rounding.rounded_percentage(
            category_count, ping_count
        )
    return [
        aggregates[name].alias(name)
        for name in METRICS.column_names
        if name not in METRICS_KEY
    ]
