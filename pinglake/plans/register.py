"""Fleet register updates from the latest vehicle reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.text import normalise
from pinglake.operators.rows import keep_first_per_key

_VALUE_COLUMNS = ("placa", "capacidade_pe", "capacidade_sentado", "updated_at")


def merge_register(register_df: DataFrame, base_df: DataFrame) -> DataFrame:
    """Upsert each vehicle's last captured plate and capacities, recording the `action` taken.

    A report is applied only if it is newer than the register entry. Nulls in a report never
    overwrite existing values.
    """
    latest_df = keep_first_per_key(
        base_df.filter(F.col("etl_update_date").isNotNull()),
        ["id_veiculo"],
        [F.desc("etl_update_date"), F.desc("timestamp_gps")],
    )
    reports_df = latest_df.withColumns(
        {"placa": normalise(F.col("placa")), "updated_at": F.col("etl_update_date")}
    ).select("id_veiculo", F.struct(*_VALUE_COLUMNS).alias("report"))
    entries_df = register_df.select(
        "id_veiculo", F.struct(*_VALUE_COLUMNS).alias("entry")
    )

    report, entry = F.col("report"), F.col("entry")
    is_newer = report.isNotNull() & (
        entry["updated_at"].isNull() | (entry["updated_at"] < report["updated_at"])
    )
    merged_cols = [
        F.coalesce(F.when(is_newer, report[c]), entry[c]).alias(c)
        for c in _VALUE_COLUMNS
    ]
    action = (
        F.when(entry.isNull(), "inserted").when(is_newer, "updated").otherwise("kept")
    )
    joined_df = entries_df.join(reports_df, "id_veiculo", "full")
    return joined_df.select("id_veiculo", *merged_cols, action.alias("action"))
