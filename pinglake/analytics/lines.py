"""Service reports per line. `pings` are always the base rows inside the service area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.functions.times import floor_time
from pinglake.operators import percentiles
from pinglake.operators.rows import keep_first_per_key
from pinglake.plans.tables import METRICS_KEY

SUPPLY_WINDOW_SECONDS = 600


def grain_name(*dimensions: str) -> Column:
    """Label a cube row with its grouping dimensions joined by '+', or 'total' if there are none."""
    label = F.concat_ws(
        "+", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    return F.when(label == "", "total").otherwise(label).alias("grain")


def _aggregate_per_vehicle(pings: DataFrame, /, **agg_exprs: Column) -> DataFrame:
    grouped = pings.withColumnRenamed("data_gps", "data").groupBy(
        *METRICS_KEY, "id_veiculo"
    )
    return grouped.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])


def get_latest_metrics(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest metric rows, largest fleets first, with the row number in `place`."""
    sort_cols = [
        F.desc("data"),
        F.desc("qtd_veiculos"),
        F.asc_nulls_last("linha"),
        "periodo_dia",
    ]
    row_number = F.row_number().over(Window.orderBy(*sort_cols))
    return (
        metrics.orderBy(*sort_cols).limit(limit).select(row_number.alias("place"), "*")
    )


def compute_odometer_distance(pings: DataFrame) -> DataFrame:
    """Compute distance per metrics group from each vehicle's odometer range (max - min)."""
    vehicle_distances = _aggregate_per_vehicle(
        pings, km=F.max("hodometro") - F.min("hodometro")
    )
    return vehicle_distances.groupBy(*METRICS_KEY).agg(
        F.count("km").alias("vehicles_measured"),
        F.sum("km").alias("distance_km"),
        F.max("km").alias("longest_km"),
    )


def compute_ignition_shares(pings: DataFrame) -> DataFrame:
    """Compute the ignition-on share of pings and vehicles per metrics group, ignoring nulls."""
    vehicle_counts = _aggregate_per_vehicle(
        pings, known=F.count("ignicao"), on=F.count_if(F.col("ignicao") == 1)
    )
    group_counts = vehicle_counts.groupBy(*METRICS_KEY).agg(
        F.sum("known").alias("pings_known"),
        F.sum("on").alias("pings_on"),
        F.count_if(F.col("known") > 0).alias("vehicles_known"),
        F.count_if(F.col("on") > 0).alias("vehicles_on"),
    )
    return group_counts.withColumns(
        {
            f"pct_{unit}_on": F.try_divide(F.col(f"{unit}_on") * 100, f"{unit}_known")
            for unit in ("pings", "vehicles")
        }
    )


def build_kpi_cube(pings: DataFrame) -> DataFrame:
    """Build a cube of service KPIs over day, line and day period, with exact vehicle counts.

    Pings are pre-aggregated per vehicle and group, so the cube expands far fewer rows.
    """
    vehicle_totals = _aggregate_per_vehicle(
        pings,
        pings=F.count("*"),
        stopped=F.count_if(F.col("velocidade") == 0),
        speed=F.sum("velocidade"),
        speeds=F.count("velocidade"),
        delay=F.sum(F.col("delay_segundos").cast("double")),
        delays=F.count("delay_segundos"),
    )
    kpis = {
        "pings": F.sum("pings"),
        "vehicles": F.count_distinct("id_veiculo"),
        "mean_speed": F.try_divide(F.sum("speed"), F.sum("speeds")),
        "mean_delay": F.try_divide(F.sum("delay"), F.sum("delays")),
        "pct_stopped": F.sum("stopped") * 100 / F.sum("pings"),
    }
    return (
        vehicle_totals.cube(*METRICS_KEY)
        .agg(
            grain_name(*METRICS_KEY), *[expr.alias(name) for name, expr in kpis.items()]
        )
        .select("grain", *METRICS_KEY, *kpis)
    )


def compute_daily_trend(pings: DataFrame) -> DataFrame:
    """Compute daily fleet size and speed per line, with fleet change, rank and 7-day mean speed."""
    daily_totals = (
        pings.filter(F.col("linha").isNotNull())
        .groupBy("linha", F.col("data_gps").alias("data"))
        .agg(
            F.count_distinct("id_veiculo").alias("vehicles"),
            F.sum("velocidade").alias("speed"),
            F.count("velocidade").alias("speeds"),
        )
    )
    line_window = Window.partitionBy("linha").orderBy(F.unix_date("data"))
    window_7d = line_window.rangeBetween(-6, 0)
    previous_day_vehicles = F.coalesce(
        F.sum("vehicles").over(line_window.rangeBetween(-1, -1)), F.lit(0)
    )
    rank_window = Window.partitionBy("data").orderBy(F.desc("vehicles"))
    return daily_totals.select(
        "linha",
        "data",
        "vehicles",
        (F.col("vehicles") - previous_day_vehicles).alias("vehicles_change"),
        F.try_divide("speed", "speeds").alias("mean_speed"),
        F.try_divide(
            F.sum("speed").over(window_7d), F.sum("speeds").over(window_7d)
        ).alias("mean_speed_7d"),
        F.rank().over(rank_window).cast("bigint").alias("fleet_rank"),
    )


def compute_speed_distribution(pings: DataFrame) -> DataFrame:
    """Compute stationary ping counts and exact moving-speed percentiles by line, weekday and hour."""
    group_cols = ["linha", "dia_semana", "hora_gps"]
    valid_speed_pings = pings.filter("velocidade >= 0").withColumn(
        "is_moving", F.col("velocidade") > 0
    )
    moving_speed = F.when(F.col("is_moving"), F.col("velocidade"))
    return (
        percentiles.ranked_value_counts(
            valid_speed_pings, [*group_cols, "is_moving"], "velocidade"
        )
        .groupBy(*group_cols)
        .agg(
            percentiles.weighted_count(~F.col("is_moving")).alias("stopped"),
            percentiles.weighted_count(F.col("is_moving")).alias("moving"),
            percentiles.weighted_mean(moving_speed).alias("mean_speed"),
            percentiles.exact_percentile(moving_speed, 0.15).alias("p15"),
            percentiles.exact_percentile(moving_speed, 0.50).alias("p50"),
            percentiles.exact_percentile(moving_speed, 0.85).alias("p85"),
        )
    )


def compute_service_supply(pings: DataFrame) -> DataFrame:
    """Compute vehicle count and passenger capacity per line and 10-minute window.

    Each vehicle is attributed to the line of its latest ping in the window.
    """
    window_start = floor_time(F.col("timestamp_gps"), SUPPLY_WINDOW_SECONDS)
    latest_pings = keep_first_per_key(
        pings.withColumn("window_start", window_start),
        ["id_veiculo", "window_start"],
        [F.desc("timestamp_gps")],
    )
    line_day_window = Window.partitionBy("linha", F.col("window_start").cast("date"))
    rank_window = line_day_window.orderBy(F.desc("vehicles"), "window_start")
    return (
        latest_pings.groupBy("window_start", "linha")
        .agg(
            F.count("*").alias("vehicles"),
            F.try_sum("capacidade_total").alias("places"),
            F.count_if(F.col("capacidade_total").isNull()).alias("unknown_capacity"),
        )
        .withColumn("is_peak", F.row_number().over(rank_window) == 1)
    )
