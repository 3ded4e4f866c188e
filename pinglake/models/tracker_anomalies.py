"""Score each tracker's daily behaviour against the fleet baseline.

The baseline for each symptom is a median and a robust spread, so faulty trackers in the training
data do not inflate it. Scoring is one-sided: only values above the median contribute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.analytics.tracks import MAX_PLAUSIBLE_SPEED, implied_speed, steps
from pinglake.functions.times import whole_seconds_between
from pinglake.plans import base
from pinglake.schema import STAGING_COLUMNS
from pinglake.sources.warehouse import Table, column

# Minimum spread per symptom. Without this floor, a small value of a symptom that is almost
# always zero would get an unbounded z-score.
SYMPTOMS = {
    "delay_seconds": 10.0,
    "repeat_share": 0.02,
    "jump_share": 0.01,
    "missing_share": 0.01,
}

# Days scoring above this threshold, in robust z-score units, are flagged.
ANOMALY_THRESHOLD = 6.0

# Pseudocount of valid rows added to each rate's denominator, to smooth days with very few rows.
_PRIOR_ROWS = 10

_MEDIAN_ACCURACY = 1000

MODEL = Table(
    layer="models",
    name="tracker_norms",
    description="The usual level and spread of each tracker symptom.",
    columns=(
        column("symptom", "string", "Name of the symptom."),
        column("usual", "double", "Its median over vehicle days."),
        column("spread", "double", "Distance from the median to the 84th percentile."),
    ),
)

_EXPECTED_FIELDS = [
    c for c in STAGING_COLUMNS if c not in ("id_veiculo", "id_migracao_trajeto")
]


def compute_daily_symptoms(staging_df: DataFrame) -> DataFrame:
    """Compute the median clock offset and fault rates per vehicle and capture date.

    A GPS fix outside the service area counts as one jump, when the track re-enters the area.
    """
    group_keys = ["id_veiculo", "capture_date"]
    dated_df = staging_df.filter(F.col("id_veiculo").isNotNull()).withColumn(
        "capture_date", F.coalesce("etl_update_date", "loaded_at").cast("date")
    )

    offset = F.abs(
        whole_seconds_between(F.col("timestamp_gps"), F.col("etl_update_date"))
    )
    missing_count = sum(base.is_missing(name).cast("int") for name in _EXPECTED_FIELDS)
    record_stats = dated_df.groupBy(*group_keys).agg(
        F.count("*").alias("staged_rows"),
        F.count_if(base.is_complete()).alias("complete_rows"),
        F.sum(missing_count).alias("gaps"),
        F.percentile_approx(offset.cast("double"), 0.5, _MEDIAN_ACCURACY).alias(
            "delay_seconds"
        ),
    )
    is_jump = base.in_service_area() & (implied_speed() > MAX_PLAUSIBLE_SPEED)
    track_stats = (
        steps(base.get_latest_versions(dated_df), "capture_date")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("pings"), F.count_if(is_jump).alias("jumps"))
    )

    def smoothed_rate(fault_count: Column, total_col: str) -> Column:
        return fault_count / (F.col(total_col) + _PRIOR_ROWS)

    rates = {
        "repeat_share": smoothed_rate(
            F.col("complete_rows") - F.col("pings"), "complete_rows"
        ),
        "jump_share": smoothed_rate(F.col("jumps"), "pings"),
        "missing_share": smoothed_rate(
            F.col("gaps") / len(_EXPECTED_FIELDS), "staged_rows"
        ),
    }
    daily_stats = record_stats.join(track_stats, group_keys, "left").fillna(
        0, ["pings", "jumps"]
    )
    return daily_stats.withColumns(rates).select(*group_keys, "staged_rows", *SYMPTOMS)


def fit(daily_df: DataFrame) -> DataFrame:
    """Fit baselines to the output of `compute_daily_symptoms`, returning one row per symptom."""

    def baseline(symptom: str) -> Column:
        quantiles = F.percentile_approx(symptom, [0.5, 0.84])
        return F.struct(
            F.lit(symptom).alias("symptom"),
            quantiles[0].alias("usual"),
            F.greatest(quantiles[1] - quantiles[0], F.lit(SYMPTOMS[symptom])).alias(
                "spread"
            ),
        )

    return daily_df.agg(F.array(*map(baseline, SYMPTOMS)).alias("norms")).select(
        F.inline("norms")
    )


def score(daily_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add each day's `score`, `main_symptom` (the largest contributor) and `is_anomaly`."""
    z_scores = {
        symptom: F.greatest((F.col(symptom) - F.lit(median)) / spread, F.lit(0.0))
        for symptom, median, spread in model.take(len(SYMPTOMS))
    }
    anomaly_score = F.sqrt(sum(z * z for z in z_scores.values()))
    top_symptom = F.greatest(
        *[F.struct(z.alias("z"), F.lit(n).alias("name")) for n, z in z_scores.items()]
    )
    return daily_df.withColumns(
        {
            "score": anomaly_score,
            "main_symptom": F.when(anomaly_score > 0, top_symptom["name"]),
            "is_anomaly": anomaly_score > ANOMALY_THRESHOLD,
        }
    )
