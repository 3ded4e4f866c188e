"""Predict bus travel time between consecutive stations.

The model learns pace, in seconds per metre, so a station pair unseen in training still gets a
prediction that scales with its distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions import geo
from pinglake.models import factors
from pinglake.operators.skew import join_lookup

MODEL = factors.model_table(
    "leg_time", "Seconds per metre by station pair and time of week."
)

# Approximate acceleration and braking overhead, expressed as an equivalent extra distance.
START_AND_STOP_M = 200


def fit(legs: DataFrame, stations: DataFrame) -> DataFrame:
    """Fit the pace model on observed legs."""
    pace = F.col("seconds") / F.col("metres")
    return factors.fit(
        _with_distance(legs, stations), pace, _station_pair_key(), F.col("departed_at")
    )


def predict(legs: DataFrame, stations: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_seconds`, using only the station pair and the departure time."""
    with_pace = factors.predict(
        _with_distance(legs, stations), model, _station_pair_key(), F.col("departed_at")
    )
    seconds = F.col("prediction") * F.col("metres")
    return with_pace.select(*legs.columns, seconds.alias("predicted_seconds"))


def _station_pair_key() -> Column:
    return F.concat_ws(">", "from_station", "to_station")


def _with_distance(legs: DataFrame, stations: DataFrame) -> DataFrame:
    with_positions = legs
    n_stations = stations.count()
    for endpoint in ("from", "to"):
        join_key = f"{endpoint}_station"
        positions = stations.select("station_id", geo.position()).toDF(
            join_key, f"{endpoint}_place"
        )
        with_positions = join_lookup(with_positions, positions, [join_key], n_stations)
    metres = (
        geo.great_circle_m(F.col("from_place"), F.col("to_place")) + START_AND_STOP_M
    )
    return with_positions.select(*legs.columns, metres.alias("metres"))
