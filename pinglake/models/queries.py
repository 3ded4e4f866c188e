"""Queries that fit models on a data directory, save them, and predict with the saved models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.analytics import network
from pinglake.functions.times import timestamp_literal
from pinglake.models import (
    driving_profiles,
    leg_time,
    line_guess,
    line_speed,
    tracker_anomalies,
)
from pinglake.models.route_shapes import infer_route_shapes
from pinglake.operators.rows import filter_time_range
from pinglake.plans.inputs import read_valid_pings
from pinglake.schema import PING_KEY
from pinglake.session import materialize
from pinglake.sources.datasets import read_dataset
from pinglake.sources.warehouse import Warehouse

# Train/test cutoff: models are trained on data before this time and evaluated on the rest.
TRAINING_END = datetime(2024, 3, 1)


def line_speed_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return each line's actual and forecast hourly moving speed after the training period."""
    hourly_speeds = materialize(
        line_speed.compute_hourly_speeds(read_valid_pings(spark, data_dir))
    )
    fitted = line_speed.fit(
        filter_time_range(hourly_speeds, "hour_start", None, training_end)
    )
    model = Warehouse.scratch(spark).replace(line_speed.MODEL, fitted)
    return line_speed.predict(
        filter_time_range(hourly_speeds, "hour_start", training_end, None), model
    )


def segment_time_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return the actual and predicted duration of each leg departing after the training period."""
    stations = read_dataset(spark, data_dir, "stations")
    legs = materialize(network.build_legs(read_valid_pings(spark, data_dir), stations))
    fitted = leg_time.fit(
        filter_time_range(legs, "arrived_at", None, training_end), stations
    )
    model = Warehouse.scratch(spark).replace(leg_time.MODEL, fitted)
    test_legs = filter_time_range(legs, "departed_at", training_end, None).drop(
        "arrived_at"
    )
    return leg_time.predict(test_legs, stations, model).withColumnRenamed(
        "seconds", "actual_seconds"
    )


def line_imputation(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the line for pings that have a null line or fall after the training period."""
    pings = read_valid_pings(spark, data_dir)
    pings = pings.select(*PING_KEY, "linha", "latitude", "longitude", "direcao")
    is_train = F.col("linha").isNotNull() & (
        F.col("timestamp_gps") < timestamp_literal(training_end)
    )
    model = Warehouse.scratch(spark).replace(
        line_guess.MODEL, line_guess.fit(pings.filter(is_train))
    )
    scored = line_guess.predict(pings.filter(~is_train), model)
    return scored.select(*PING_KEY, "linha", "predicted_linha")


def driving_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicle-days into four clusters by speed category distribution."""
    profiles = driving_profiles.build_daily_profiles(read_valid_pings(spark, data_dir))
    return driving_profiles.cluster_profiles(profiles)


def tracker_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vehicle-day for anomalous delays, repeats, position jumps and missing fields."""
    staged_pings = read_dataset(spark, data_dir, "staged_pings")
    vehicle_days = materialize(tracker_anomalies.compute_daily_symptoms(staged_pings))
    baselines = Warehouse.scratch(spark).replace(
        tracker_anomalies.MODEL, tracker_anomalies.fit(vehicle_days)
    )
    return tracker_anomalies.score(vehicle_days, baselines)


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the route of each line and direction as an ordered sequence of points."""
    return infer_route_shapes(read_valid_pings(spark, data_dir))
