"""Incremental updates that refresh stored layers without a full rebuild.

There are two strategies. `upsert_metrics` is cheaper: it only upserts groups captured after the
table's high watermark, so late or corrected pings can leave rows stale. `apply_load` is exact: it
merges a load into the base table and recomputes every affected date partition.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import timestamp_literal
from pinglake.operators.rows import filter_days, upsert
from pinglake.plans import base, tables
from pinglake.plans.metrics import build_metrics
from pinglake.session import cached
from pinglake.sources.warehouse import Table, Warehouse, distinct_partitions


def _captured_after(watermark: datetime) -> Column:
    return F.col("etl_update_date") > timestamp_literal(watermark)


def _gps_day() -> Column:
    return F.col("timestamp_gps").cast("date")


def get_latest_capture_time(warehouse: Warehouse, table: Table) -> datetime | None:
    """Return the latest capture time in a stored metrics table, or None if it has none."""
    warehouse.recover(table)
    return warehouse.read(table).agg(F.max("etl_update_date")).first()[0]


def upsert_newer_groups(
    warehouse: Warehouse,
    table: Table,
    metrics_df: DataFrame,
    watermark: datetime | None,
) -> None:
    """Upsert the groups captured after `watermark`, or all groups if it is None.

    Other date partitions are left unchanged.
    """
    if watermark is not None:
        metrics_df = metrics_df.filter(_captured_after(watermark))
    with cached(metrics_df):
        affected_days = distinct_partitions(metrics_df, F.col("data"))
        warehouse.revise_partitions(
            table,
            affected_days,
            lambda existing_df: upsert(existing_df, metrics_df, tables.METRICS_KEY),
        )


def upsert_metrics(warehouse: Warehouse, staged_df: DataFrame, run_no: int) -> None:
    """Run one incremental metrics upsert over all pings staged so far.

    Only days with a capture after the watermark can have newer groups, so only those are aggregated.
    """
    watermark = get_latest_capture_time(warehouse, tables.METRICS_BY_RUN)
    if watermark is not None:
        new_pings_df = staged_df.filter(_captured_after(watermark) & base.is_complete())
        affected_days = distinct_partitions(new_pings_df, F.unix_date(_gps_day()))
        staged_df = filter_days(staged_df, "timestamp_gps", map(int, affected_days))
    metrics_df = build_metrics(base.build_base(staged_df)).withColumn(
        "run_no", F.lit(run_no)
    )
    upsert_newer_groups(warehouse, tables.METRICS_BY_RUN, metrics_df, watermark)


def merged_base_table(tie_break: Sequence[str] = base.TIE_BREAK_BY_RECORD_ID) -> Table:
    """Return the base table definition plus the columns later loads need to compare versions."""
    lineage_cols = (tables.RECORD_ID, tables.FILE_ID, tables.RECORD_NO)
    return tables.BASE.plus(
        *[c for c in lineage_cols if c.name in tie_break], tables.LOAD_NO
    )


def merge_into_base(
    warehouse: Warehouse,
    staged_df: DataFrame,
    load_no: int,
    tie_break: Sequence[str] = base.TIE_BREAK_BY_RECORD_ID,
) -> list[str]:
    """Merge one load into the base table, and return the affected date partitions."""
    table = merged_base_table(tie_break)
    affected_days = distinct_partitions(
        staged_df.filter(base.is_complete()), _gps_day()
    )
    incoming_df = base.enrich(base.filter_complete_pings(staged_df)).withColumn(
        "load_no", F.lit(load_no)
    )

    def merge_versions(existing_df: DataFrame) -> DataFrame:
        versions_df = existing_df.unionByName(incoming_df.to(table.schema))
        return base.deduplicate_pings(
            versions_df, [*base.version_ordering(tie_break), "load_no"]
        )

    warehouse.revise_partitions(table, affected_days, merge_versions)
    return affected_days


def apply_load(
    warehouse: Warehouse,
    staged_df: DataFrame,
    load_no: int,
    tie_break: Sequence[str] = base.TIE_BREAK_BY_RECORD_ID,
) -> None:
    """Apply one load to the base and metrics tables. This operation is idempotent."""
    affected_days = merge_into_base(warehouse, staged_df, load_no, tie_break)
    pings_df = warehouse.read(merged_base_table(tie_break), affected_days)
    metrics_df = build_metrics(pings_df).withColumn("load_no", F.lit(load_no))
    warehouse.replace_partitions(tables.METRICS_BY_LOAD, metrics_df, affected_days)
