"""Evaluate models on held-out data and on synthetic data with known patterns."""

import math
from collections import Counter
from datetime import datetime
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pinglake.analytics.network import build_route_segments
from pinglake.functions import geo
from pinglake.models import driving_profiles, line_speed, queries
from pinglake.models.queries import TRAINING_END
from pinglake.session import materialize
from pinglake.sources.datasets import read_dataset
from pinglake.statements import load_statement
from tests.support import (
    after_noon,
    make_dataframe,
    make_pings,
    run_sql,
    values,
    write_data_dir,
)

PREDICTION_COLUMNS = {
    queries.line_speed_forecast: "predicted_speed",
    queries.segment_time_model: "predicted_seconds",
    queries.line_imputation: "predicted_linha",
}
UNSUPERVISED_QUERIES = (
    queries.driving_profile_clusters,
    queries.tracker_anomaly_scores,
    queries.route_shape_inference,
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def valid(large_dir) -> pd.DataFrame:
    return run_sql(large_dir, load_statement("valid_pings")).to_pandas()


def mean_absolute_error(actual: pd.Series, predicted) -> float:
    return (actual - predicted).abs().mean(skipna=False)


def test_speed_forecast_beats_mean_baseline(spark, large_dir, valid):
    moving_pdf = valid[valid.velocidade > 0]
    hourly_speeds = moving_pdf.groupby(
        ["linha", moving_pdf.timestamp_gps.dt.floor("h")]
    ).velocidade.mean()
    train_mask = hourly_speeds.index.get_level_values(1) < TRAINING_END
    result_pdf = (
        queries.line_speed_forecast(spark, large_dir)
        .orderBy("linha", "hour_start")
        .toPandas()
    )
    assert list(result_pdf.actual_speed) == pytest.approx(
        list(hourly_speeds[~train_mask])
    )
    baseline_mae = mean_absolute_error(
        result_pdf.actual_speed, hourly_speeds[train_mask].mean()
    )
    assert (
        mean_absolute_error(result_pdf.actual_speed, result_pdf.predicted_speed)
        <= 0.8 * baseline_mae
    )


def test_speed_forecast_ignores_outliers_and_handles_unseen_lines(spark):
    schema = "linha bigint, hour_start timestamp_ntz, actual_speed double"
    history = [
        (line, after_noon(3600 * n), line * 10.0)
        for line in (1, 2, 3)
        for n in range(40)
    ]
    model = line_speed.fit(
        make_dataframe(spark, schema, [*history, (1, after_noon(-3600), 1e9)])
    )
    test_df = make_dataframe(
        spark, schema, [(line, after_noon(10**7), 1.0) for line in (1, 3, 99)]
    )
    predictions = values(line_speed.predict(test_df, model), "linha", "predicted_speed")
    assert dict(predictions) == pytest.approx({1: 10, 3: 30, 99: 20}, rel=0.05)


def test_segment_time_model_beats_median_baseline(spark, large_dir):
    legs_pdf = run_sql(large_dir, load_statement("station_legs")).to_pandas()
    result_pdf = queries.segment_time_model(spark, large_dir).toPandas()
    assert sorted(result_pdf.actual_seconds) == sorted(
        legs_pdf.elapsed[legs_pdf.departed_at >= TRAINING_END]
    )
    baseline_mae = mean_absolute_error(
        result_pdf.actual_seconds,
        legs_pdf.elapsed[legs_pdf.reached_at < TRAINING_END].median(),
    )
    assert (
        mean_absolute_error(result_pdf.actual_seconds, result_pdf.predicted_seconds)
        <= 0.8 * baseline_mae
    )


def test_line_imputation_beats_majority_class_baseline(spark, large_dir, valid):
    train_labels = valid.linha[valid.timestamp_gps < TRAINING_END].dropna()
    result_pdf = queries.line_imputation(spark, large_dir).toArrow().to_pandas()
    assert len(result_pdf) == len(valid) - len(train_labels)
    assert set(result_pdf.predicted_linha) <= set(train_labels)
    labelled_pdf = result_pdf.dropna()
    baseline_accuracy = (labelled_pdf.linha == train_labels.mode()[0]).mean()
    assert (labelled_pdf.linha == labelled_pdf.predicted_linha).mean() >= max(
        0.2, 2 * baseline_accuracy
    )


@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_predictions_are_null_only_without_training_rows(spark, odd_dir, query):
    predictions = values(query(spark, odd_dir), PREDICTION_COLUMNS[query])
    assert predictions and all(map(math.isfinite, predictions))
    assert set(
        values(query(spark, odd_dir, datetime.min), PREDICTION_COLUMNS[query])
    ) == {None}


@pytest.mark.parametrize("query", [*PREDICTION_COLUMNS, *UNSUPERVISED_QUERIES])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert values(query(spark, empty_dir)) == []


@pytest.mark.parametrize("query", UNSUPERVISED_QUERIES)
def test_edge_case_input_returns_finite_values(spark, odd_dir, query):
    float_values = [
        x for row in values(query(spark, odd_dir)) for x in row if isinstance(x, float)
    ]
    assert float_values and all(map(math.isfinite, float_values))


def test_profiles_are_assigned_to_nearest_centroid(spark, data_dir):
    result_pdf = queries.driving_profile_clusters(spark, data_dir).toPandas()
    shares = result_pdf[list(driving_profiles.SHARE_COLUMNS)].to_numpy()
    centroids = np.array(
        [shares[result_pdf.cluster == n].mean(axis=0) for n in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert shares.sum(axis=1) == pytest.approx(1)
    assert list(result_pdf.distance) == pytest.approx(
        distances[result_pdf.index, result_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.98
    assert (result_pdf.distance**2).sum() <= 0.6 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("different", [1, 2, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, different):
    rows = [(n / 10, 1 - n / 10, 0.0, 0.0) for n in [0] * 500 + list(range(different))]
    schema = ", ".join(f"{column} double" for column in driving_profiles.SHARE_COLUMNS)
    clustered_df = driving_profiles.cluster_profiles(
        make_dataframe(spark, schema, rows)
    ).distinct()
    assert values(clustered_df, "cluster") == list(range(different))


def test_injected_tracker_faults_are_flagged_with_matching_symptom(spark, tmp_path):
    faults = {
        "delay_seconds": lambda n: {"etl_update_date": after_noon(60 * n + 7200)},
        "repeat_share": lambda n: {"timestamp_gps": after_noon(60 * (n // 3))},
        "jump_share": lambda n: {"latitude": -22.9 + n % 2 / 10},
        "missing_share": lambda n: {
            "linha": None,
            "velocidade": math.nan,
            "sentido": None,
        },
    }
    healthy = {f"bus {n}": lambda n: {} for n in range(30)}
    overrides = [
        {"id_veiculo": vehicle, "timestamp_gps": after_noon(60 * n)} | inject_fault(n)
        for vehicle, inject_fault in (healthy | faults).items()
        for n in range(60)
    ]
    input_dir = write_data_dir(tmp_path, staged_pings=make_pings(*overrides))
    anomalies_df = queries.tracker_anomaly_scores(spark, input_dir).where("is_anomaly")
    assert values(anomalies_df, "id_veiculo", "main_symptom") == sorted(
        zip(faults, faults)
    )


def test_route_shape_is_inferred_in_driving_order_despite_noise(spark, tmp_path):
    rng, overrides = Random(1), []
    for bus in range(30):
        for minute, km in enumerate(np.arange(rng.uniform(0, 0.4), 10, 0.4)):
            noise_std = 0.01 if rng.random() < 0.02 else 0.0001
            lat = -22.9 + max(km - 5, 0) / 111.195 + rng.gauss(0, noise_std)
            lon = -43.5 + min(km, 5) / 102.43 + rng.gauss(0, noise_std)
            position = {"latitude": lat, "longitude": lon}
            overrides.append(
                {
                    "id_veiculo": str(bus),
                    "timestamp_gps": after_noon(60 * minute),
                    **position,
                }
            )
    shape = queries.route_shape_inference(
        spark, write_data_dir(tmp_path, staged_pings=make_pings(*overrides))
    )
    shape = shape.orderBy("point_no").toPandas()
    x = (shape.longitude + 43.5) * 102.43
    y = (shape.latitude + 22.9) * 111.195
    assert (x + y).is_monotonic_increasing
    assert (x + y).min() < 0.5 and (x + y).max() > 9.5
    assert np.minimum(y.abs(), (x - 5).abs()).max() < 0.05


def test_route_shape_is_complete_with_three_minute_ping_interval(spark, tmp_path):
    overrides = [
        {
            "id_veiculo": str(bus),
            "timestamp_gps": after_noon(180 * n),
            "longitude": -43.5 + km / 102.43,
        }
        for bus in range(30)
        for n, km in enumerate(np.arange(bus / 25, 20, 1.2))
    ]
    shape_df = queries.route_shape_inference(
        spark, write_data_dir(tmp_path, staged_pings=make_pings(*overrides))
    )
    km = (shape_df.orderBy("point_no").toPandas().longitude + 43.5) * 102.43
    assert km.is_monotonic_increasing and km.min() < 1.3 and km.max() > 18.7


def test_inferred_routes_match_scheduled_routes(spark, large_dir):
    shapes_df = materialize(queries.route_shape_inference(spark, large_dir))
    network_dfs = [
        read_dataset(spark, large_dir, name) for name in ("line_stops", "stations")
    ]
    distance_m = geo.distance_to_segment_m(geo.position(), F.col("start"), F.col("end"))
    by_point = shapes_df.join(build_route_segments(*network_dfs), "linha").groupBy(
        *shapes_df.columns
    )
    on_route_counts = Counter(
        values(by_point.agg((F.min(distance_m) < 100).alias("near")), "near")
    )
    assert on_route_counts[True] >= 0.95 * on_route_counts.total() > 0

    route_window = Window.partitionBy("linha", "sentido")
    endpoints = {
        "start": geo.position(),
        "end": F.lead(geo.position()).over(route_window.orderBy("point_no")),
    }
    busy_routes_df = shapes_df.withColumns(
        endpoints | {"all": F.sum("pings").over(route_window)}
    ).where("all > 100")
    stops_df = network_dfs[0].join(network_dfs[1], "station_id")
    segment_stops_df = busy_routes_df.drop("latitude", "longitude").join(
        stops_df, "linha"
    )
    is_near = (F.min(distance_m) < 300).alias("near")
    stop_coverage_df = segment_stops_df.groupBy("linha", "sentido", "stop_seq").agg(
        is_near
    )
    coverage_counts = Counter(values(stop_coverage_df, "near"))
    assert coverage_counts[True] >= 0.9 * coverage_counts.total() > 0
