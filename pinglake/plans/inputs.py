"""Readers that compute the base layer of a data directory on the fly for downstream queries."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.plans.base import build_base, valid_pings
from pinglake.sources.datasets import read_dataset


def read_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base rows from the staged pings in `data_dir`."""
    return build_base(read_dataset(spark, data_dir, "staged_pings"))


def read_valid_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base rows inside the service area."""
    return valid_pings(read_base(spark, data_dir))
