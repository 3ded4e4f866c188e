"""Schemas and readers for the input tables, each a Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.schema import LANDING_COLUMNS, PING_TYPES

_TYPED_PING_DDL = ", ".join(f"{name} {dtype}" for name, dtype in PING_TYPES.items())
_RAW_PING_DDL = ", ".join(f"{name} string" for name in LANDING_COLUMNS)

SCHEMAS = {
    "feed_polls": (
        "poll_id bigint, collector_id bigint, timestamp_captura timestamp_ntz, payload string, "
        "fetch_error string"
    ),
    "landing_files": "file_id bigint, file_path string, landed_at timestamp_ntz, csv_text string",
    "raw_pings": f"record_id bigint, {_RAW_PING_DDL}",
    "staged_pings": (
        f"record_id bigint, {_TYPED_PING_DDL}, etl_update_date timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "fleet_register": (
        "id_veiculo string, placa string, capacidade_pe bigint, capacidade_sentado bigint, "
        "updated_at timestamp_ntz"
    ),
    "stations": "station_id bigint, station_name string, latitude double, longitude double",
    "line_stops": "linha bigint, stop_seq int, station_id bigint",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw text with enough partitions to parse it in parallel."""
    return ensure_min_partitions(read_dataset(spark, data_dir, name))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has at most half that many partitions.

    Text compresses so well that a table that is expensive to parse may have only a few input
    splits. Rows are shuffled only in that case.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])
