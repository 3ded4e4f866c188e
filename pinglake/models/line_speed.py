"""Forecast each line's hourly moving speed from its history and the time of week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import floor_time
from pinglake.models import factors

MODEL = factors.model_table(
    "line_speed", "Moving speed in km/h by line and time of week."
)


def compute_hourly_speeds(pings: DataFrame) -> DataFrame:
    """Compute the mean speed of moving pings per line and hour."""
    return (
        pings.filter("linha IS NOT NULL AND velocidade > 0")
        .groupBy("linha", floor_time(F.col("timestamp_gps"), 3600).alias("hour_start"))
        .agg(F.count("*").alias("pings"), F.avg("velocidade").alias("actual_speed"))
    )


def fit(hourly_speeds: DataFrame) -> DataFrame:
    """Fit the model on the output of `compute_hourly_speeds`."""
    line = F.col("linha").cast("string")
    return factors.fit(hourly_speeds, F.col("actual_speed"), line, F.col("hour_start"))


def predict(line_hours: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_speed`, using only `linha` and `hour_start`."""
    scored = factors.predict(
        line_hours, model, F.col("linha").cast("string"), F.col("hour_start")
    )
    return scored.withColumnRenamed("prediction", "predicted_speed")
