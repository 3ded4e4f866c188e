"""Roll back faulty landing files from the layers of a full build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.operators.rows import filter_days
from pinglake.operators.skew import join_lookup
from pinglake.plans import base, tables
from pinglake.plans.metrics import build_metrics
from pinglake.schema import LANDING_COLUMNS
from pinglake.session import materialize
from pinglake.sources.csv_records import with_header_names
from pinglake.sources.warehouse import Warehouse


def files_with_wrong_header(files: DataFrame) -> DataFrame:
    """Return the files whose header does not match the landing columns in name and order."""
    return with_header_names(files).filter(
        ~F.col("names").eqNullSafe(F.lit(list(LANDING_COLUMNS)))
    )


def withdraw_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Delete rows with the given `file_id`s and rebuild the affected base and metrics partitions.

    Staging is overwritten last, so retrying an interrupted run finds the same affected dates.
    """
    file_ids = materialize(files.select("file_id").distinct())
    staged = warehouse.read(tables.STAGING_FROM_FILES)
    file_count = file_ids.count()
    gps_date = F.when(base.is_complete(), F.col("timestamp_gps").cast("date"))
    withdrawn = join_lookup(staged, file_ids, ["file_id"], file_count, "left_semi")
    dates = dict(
        withdrawn.select(gps_date.cast("string"), F.unix_date(gps_date))
        .distinct()
        .collect()
    )
    if not dates:
        return
    dates.pop(None, None)

    remaining = join_lookup(staged, file_ids, ["file_id"], file_count, "left_anti")
    affected_rows = filter_days(remaining, "timestamp_gps", dates.values())
    pings = base.build_base(affected_rows, base.TIE_BREAK_BY_FILE_POSITION)
    warehouse.replace_partitions(tables.BASE, pings, dates)
    metrics = build_metrics(warehouse.read(tables.BASE, dates))
    warehouse.replace_partitions(tables.METRICS, metrics, dates)
    warehouse.replace(tables.STAGING_FROM_FILES, remaining)
