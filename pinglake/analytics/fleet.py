"""Tracker, license plate and capacity reports over all base rows, regardless of position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.text import normalise
from pinglake.operators import percentiles
from pinglake.operators.graphs import connected_components
from pinglake.operators.runs import Runs
from pinglake.operators.skew import with_group_totals
from pinglake.schema import PING_KEY
from pinglake.session import materialize

# A GPS fix is late if its capture delay exceeds this threshold.
LATE_SECONDS = 600


def compute_clock_drift(base: DataFrame) -> DataFrame:
    """Summarize delays per vehicle and capture date, which is independent of the tracker clock."""
    group_cols = ["id_veiculo", "capture_date"]
    delay = F.col("delay_segundos")
    dated_pings = base.withColumn("capture_date", F.col("etl_update_date").cast("date"))
    return (
        percentiles.ranked_value_counts(dated_pings, group_cols, "delay_segundos")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("pings"),
            F.min(delay).alias("min_delay"),
            percentiles.exact_percentile(delay, 0.5).alias("median_delay"),
            F.max(delay).alias("max_delay"),
            percentiles.weighted_count(delay < 0).alias("ahead_pings"),
            percentiles.weighted_count(delay > LATE_SECONDS).alias("late_pings"),
        )
    )


def build_attribute_history(base: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's license plate and capacities."""
    runs = Runs(*PING_KEY, constant=["placa", "capacidade_pe", "capacidade_sentado"])
    pings_with_attributes = base.withColumn("placa", normalise(F.col("placa"))).filter(
        "placa IS NOT NULL AND capacidade_pe > 0 AND capacidade_sentado > 0"
    )
    return runs.number(pings_with_attributes).select(
        "id_veiculo",
        F.col("run_no").alias("version_no"),
        *runs.constant,
        F.col("started_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("rows").alias("pings"),
    )


def resolve_vehicle_identities(base: DataFrame) -> DataFrame:
    """Assign each vehicle code to a connected component of codes linked by shared plates.

    The code-plate graph is bipartite, so a plate shared by many codes adds only one edge per code.
    """
    code_node = F.concat(F.lit("code "), "id_veiculo")
    plate_node = F.concat(F.lit("plate "), normalise(F.col("placa")))
    code_plate_pairs = materialize(
        base.select("id_veiculo", plate_node.alias("plate")).distinct()
    )
    edges = code_plate_pairs.dropna().select(
        code_node.alias("a"), F.col("plate").alias("b")
    )
    nodes = (
        code_plate_pairs.select("id_veiculo", code_node.alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "full")
        .withColumn("component", F.coalesce("component", "node"))
    )
    is_code = F.col("id_veiculo").isNotNull()
    agg_exprs = [
        F.min("id_veiculo").alias("group_id"),
        F.count_if(is_code).alias("group_codes"),
        F.count_if(~is_code).alias("group_plates"),
    ]
    nodes_with_totals = with_group_totals(materialize(nodes), ["component"], agg_exprs)
    return nodes_with_totals.filter(is_code).drop("node", "component")
