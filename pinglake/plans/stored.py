"""Read-only queries over the layers written by an earlier run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.analytics.lines import get_latest_metrics
from pinglake.operators.rows import union_all
from pinglake.plans import tables
from pinglake.plans.jobs import LAYERS
from pinglake.sources.warehouse import Table, Warehouse


def staging_preview(warehouse: Warehouse, rows: int = 10) -> DataFrame:
    """Return up to `rows` arbitrary rows of the staging table."""
    return warehouse.read(tables.STAGING).limit(rows)


def base_preview(warehouse: Warehouse, rows: int = 10) -> DataFrame:
    """Return up to `rows` arbitrary rows of the base table."""
    return warehouse.read(tables.BASE).limit(rows)


def metrics_top10(warehouse: Warehouse) -> DataFrame:
    """Return the ten latest rows of the metrics table, largest fleets first."""
    return get_latest_metrics(warehouse.read(tables.METRICS))


def layer_summary(warehouse: Warehouse) -> DataFrame:
    """Return each layer's row count, latest capture time and documentation status.

    `described` is true if the table and all of its columns have descriptions.
    """

    def summarize_table(table: Table) -> DataFrame:
        metadata = warehouse.describe(table)
        descriptions = [
            metadata.get("description"),
            *map(metadata.get("columns", {}).get, table.column_names),
        ]
        return warehouse.read(table).agg(
            F.lit(table.layer).alias("layer"),
            F.count("*").alias("table_rows"),
            F.max("etl_update_date").alias("latest_etl"),
            F.lit(all(descriptions)).alias("described"),
        )

    return union_all(map(summarize_table, LAYERS))


STORED_QUERIES = {
    query.__name__: query
    for query in (staging_preview, base_preview, metrics_top10, layer_summary)
}
