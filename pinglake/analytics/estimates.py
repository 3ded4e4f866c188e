"""Approximate analytics for exploring long histories, using bounded-size summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.analytics.lines import grain_name
from pinglake.operators.sampling import stratified_sample
from pinglake.plans.tables import METRICS
from pinglake.schema import PING_KEY
from pinglake.sources.warehouse import Table, column

# 2 ** 14 registers: at most 16 kB per sketch, and a standard error of about 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

FLEET_SKETCHES = Table(
    layer="trusted_processed",
    name="fleet_sketches",
    description="One mergeable summary of the vehicles seen per day and line.",
    columns=(
        *METRICS.pick("data", "linha"),
        column("pings", "bigint", "Pings inside the service area."),
        column("sketch", "binary", "HyperLogLog sketch of the vehicle codes."),
    ),
    partition_by="data",
)


def build_fleet_sketches(pings: DataFrame) -> DataFrame:
    """Build an HLL sketch per day and line. Codes are hashed since sketches skip empty strings."""
    return pings.groupBy(F.col("data_gps").alias("data"), "linha").agg(
        F.count("*").alias("pings"),
        F.hll_sketch_agg(F.xxhash64("id_veiculo"), SKETCH_PRECISION).alias("sketch"),
    )


def estimate_fleet_counts(sketches: DataFrame) -> DataFrame:
    """Count pings and estimate distinct vehicles by day and line, by day, by line and overall."""
    return (
        sketches.cube("data", "linha")
        .agg(
            grain_name("data", "linha"),
            F.sum("pings").alias("pings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicles"),
        )
        .select("grain", "data", "linha", "pings", "vehicles")
    )


def estimate_speed_and_delay_quantiles(pings: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 of speed and capture delay per day and line."""

    def summarize_measure(measure: str) -> Column:
        values = F.col(measure).cast("double")
        quantiles = F.percentile_approx(values, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(values).alias("n"),
            *[
                F.get(quantiles, i).alias(name)
                for i, name in enumerate(("p50", "p95", "p99"))
            ],
        )

    return (
        pings.groupBy(F.col("data_gps").alias("data"), "linha")
        .agg(
            F.array(
                summarize_measure("velocidade"), summarize_measure("delay_segundos")
            ).alias("summaries")
        )
        .select("data", "linha", F.inline("summaries"))
        .filter("n > 0")
    )


def draw_stratified_sample(
    pings: DataFrame, seed: int, downsample_factor: int = 100
) -> DataFrame:
    """Draw a reproducible sample per line and day period, with weights that sum to total pings."""
    strata = ["linha", "periodo_dia"]
    output_cols = [*PING_KEY, "velocidade"]
    sample = stratified_sample(
        pings.select(*strata, *output_cols), strata, PING_KEY, downsample_factor, seed
    )
    return sample.select(
        *strata, F.col("stratum_rows").alias("stratum_pings"), "weight", *output_cols
    )
