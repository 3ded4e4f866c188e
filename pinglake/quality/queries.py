"""Data quality reports exposed as queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.plans import jobs, tables
from pinglake.plans.base import build_base, with_finite_numbers
from pinglake.plans.inputs import read_base
from pinglake.plans.metrics import build_metrics
from pinglake.plans.queries import metrics_incremental_upsert
from pinglake.quality import drift, raw, staged, trusted
from pinglake.schema import REQUIRED_FIELDS
from pinglake.session import materialize
from pinglake.sources.csv_records import build_bad_record_report
from pinglake.sources.datasets import read_dataset, read_for_parsing
from pinglake.sources.warehouse import Warehouse

# Base columns required by the base layer's checks and the metrics aggregation.
_CHECKED_OR_MEASURED = (
    *REQUIRED_FIELDS,
    *tables.MEAN_SOURCE_COLUMNS.values(),
    *(
        "data_gps",
        "linha",
        "periodo_dia",
        "coordenadas_validas",
        "categoria_velocidade",
    ),
    *("capacidade_total", "etl_update_date"),
)


def csv_bad_record_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, ragged and malformed CSV records per landing folder and check the budget."""
    return build_bad_record_report(read_for_parsing(spark, data_dir, "landing_files"))


def landing_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landing files the scheduled runs pick up late or miss."""
    return raw.audit_landing_folders(read_dataset(spark, data_dir, "landing_files"))


def landing_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate an earlier file under a different name."""
    return raw.find_duplicate_files(read_dataset(spark, data_dir, "landing_files"))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how CSV headers differ from the landing schema and count the affected files."""
    return drift.detect_header_drift(read_dataset(spark, data_dir, "landing_files"))


def feed_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily share of the feed's vehicles that have each known or unknown JSON key."""
    return drift.profile_feed_keys(read_for_parsing(spark, data_dir, "feed_polls"))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw values that strict casting turns into null, per column."""
    return raw.summarize_cast_failures(read_for_parsing(spark, data_dir, "raw_pings"))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, lengths and approximate distinct count."""
    return raw.profile_columns(read_for_parsing(spark, data_dir, "raw_pings"))


def base_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that the base layer drops and return them with the reason."""
    rejected = staged.find_rejected_records(
        read_dataset(spark, data_dir, "staged_pings")
    )
    quarantined = Warehouse.scratch(spark).replace(tables.REJECTED_PINGS, rejected)
    return quarantined.select("record_id", "reason", "kept_record_id", "copies")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged row counts with the downstream layers, per load date."""
    return staged.reconcile_row_counts(read_dataset(spark, data_dir, "staged_pings"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (vehicle, GPS timestamp) keys in staging."""
    return staged.find_duplicate_keys(read_dataset(spark, data_dir, "staged_pings"))


def layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the staging, base and metrics layers."""
    pings = read_dataset(spark, data_dir, "staged_pings")
    base = materialize(build_base(pings).select(*_CHECKED_OR_MEASURED))
    layer_dfs = (with_finite_numbers(pings), base, build_metrics(base))
    return jobs.check_layers(zip(jobs.LAYERS, layer_dfs))


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the base layer's numeric columns against their allowed ranges, per day."""
    return trusted.check_daily_ranges(read_base(spark, data_dir))


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles and lines that are missing from the fleet register or line stops table."""
    parents = {
        "id_veiculo": read_dataset(spark, data_dir, "fleet_register"),
        "linha": read_dataset(spark, data_dir, "line_stops"),
    }
    return trusted.find_orphan_values(read_base(spark, data_dir), parents)


def text_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each ping's direction and number plate."""
    return trusted.normalise_text_columns(read_base(spark, data_dir))


def metrics_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incrementally upserted metrics with a full rebuild."""
    rebuilt = build_metrics(read_base(spark, data_dir))
    return trusted.compare_metrics(metrics_incremental_upsert(spark, data_dir), rebuilt)
