"""Stop and congestion hotspot reports. `pings` are the base rows inside the service area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.functions.geo import grid_cell
from pinglake.functions.times import window_number, window_start
from pinglake.operators.graphs import label_connected_cells
from pinglake.plans.base import SLOW_LIMIT
from pinglake.session import materialize


def _count_slow_pings() -> Column:
    return F.count_if(F.col("velocidade") <= SLOW_LIMIT).alias("slow_pings")


def rank_bottlenecks(
    pings: DataFrame, cells_per_degree: int = 500, min_pings: int = 10
) -> DataFrame:
    """Rank grid cells within each day period by the share of moving pings that are slow.

    The service area bounds the number of cells, and therefore the window partition size.
    """
    has_min_pings = F.col("pings") >= min_pings
    rank_window = Window.partitionBy("periodo_dia").orderBy(
        has_min_pings.desc(), F.desc("slow_share"), F.desc("pings"), "cell_y", "cell_x"
    )
    return (
        pings.filter("velocidade > 0")
        .groupBy("periodo_dia", *grid_cell(cells_per_degree))
        .agg(
            F.count("*").alias("pings"),
            F.count_distinct("id_veiculo").alias("vehicles"),
            _count_slow_pings(),
            (_count_slow_pings() / F.count("*")).alias("slow_share"),
            F.avg("velocidade").alias("mean_speed"),
        )
        .withColumn(
            "place",
            F.when(has_min_pings, F.row_number().over(rank_window)).cast("bigint"),
        )
    )


def find_stationary_clusters(
    pings: DataFrame,
    cells_per_degree: int = 2000,
    min_pings: int = 2,
    min_share_denominator: int = 20_000,
) -> DataFrame:
    """Cluster adjacent grid cells with a high density of stationary pings.

    A cell needs at least `min_pings` of them and at least 1 / `min_share_denominator` of the total.
    """
    cell_cols = ["cell_y", "cell_x"]
    vehicle_totals = materialize(
        pings.filter("velocidade = 0")
        .groupBy(*grid_cell(cells_per_degree), "id_veiculo")
        .agg(
            F.count("*").alias("pings"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
        )
    )
    total_stationary = vehicle_totals.agg(F.sum("pings")).scalar()
    dense_cells = (
        vehicle_totals.groupBy(*cell_cols)
        .agg(F.sum("pings").alias("pings"))
        .filter(
            (F.col("pings") >= min_pings)
            & (F.col("pings") * min_share_denominator >= total_stationary)
        )
    )
    centroid = [
        (F.sum("latitudes") / F.sum("pings")).alias("latitude"),
        (F.sum("longitudes") / F.sum("pings")).alias("longitude"),
    ]
    return _aggregate_clusters(
        vehicle_totals, dense_cells.select(*cell_cols), centroid
    ).select("lowest.*", "cells", "pings", "vehicles", "latitude", "longitude")


def detect_congestion_events(
    pings: DataFrame, cells_per_degree: int = 200, window_seconds: int = 600
) -> DataFrame:
    """Merge adjacent space-time blocks where most moving pings are slow into congestion events."""
    block_cols = ["window", "cell_y", "cell_x"]
    time_window = window_number(F.col("timestamp_gps"), window_seconds).alias("window")
    vehicle_totals = materialize(
        pings.filter("velocidade > 0")
        .groupBy(time_window, *grid_cell(cells_per_degree), "id_veiculo")
        .agg(F.count("*").alias("pings"), _count_slow_pings())
    )
    is_slow = F.sum("slow_pings") * 2 > F.sum("pings")
    slow_blocks = (
        vehicle_totals.groupBy(*block_cols)
        .agg(is_slow.alias("is_slow"))
        .filter("is_slow")
    )
    return _aggregate_clusters(
        vehicle_totals, slow_blocks.select(*block_cols), [F.max("window").alias("last")]
    ).select(
        window_start(F.col("lowest.window"), window_seconds).alias("started_at"),
        "lowest.cell_y",
        "lowest.cell_x",
        window_start(F.col("last") + 1, window_seconds).alias("ended_at"),
        F.col("cells").alias("blocks"),
        "pings",
        "vehicles",
    )


def _aggregate_clusters(
    vehicle_totals: DataFrame, cells: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate `vehicle_totals` (one row per cell and vehicle) by cluster of adjacent cells."""
    cell_key = F.struct(*cells.columns)
    return (
        vehicle_totals.join(label_connected_cells(cells), cells.columns)
        .groupBy("group")
        .agg(
            F.min(cell_key).alias("lowest"),
            F.count_distinct(cell_key).alias("cells"),
            F.sum("pings").alias("pings"),
            F.count_distinct("id_veiculo").alias("vehicles"),
            *agg_exprs,
        )
    )
