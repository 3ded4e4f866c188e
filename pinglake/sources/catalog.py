"""Register warehouse tables in the Spark catalog for SQL access as <layer>.<table>."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.sources.folders import Folder

if TYPE_CHECKING:
    from pinglake.sources.warehouse import Table, Warehouse

# Table property identifying the warehouse that owns a catalog entry.
_OWNER_PROPERTY = "pinglake.warehouse"


def _qualified_table_name(table: Table) -> str:
    return f"`{table.layer}`.`{table.name}`"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_published(warehouse: Warehouse, table: Table) -> bool:
    """Return whether the table is registered in the catalog and owned by this warehouse."""
    spark = warehouse.spark
    name = _qualified_table_name(table)
    if not spark.catalog.tableExists(name):
        return False
    owner = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_OWNER_PROPERTY)
    return owner == Folder(spark, warehouse.root).uri


def publish(warehouse: Warehouse, table: Table) -> None:
    """Register a stored table with its descriptions and its current partitions.

    An existing table is replaced only if it is external, since dropping it deletes no data files.
    """
    spark = warehouse.spark
    name = _qualified_table_name(table)
    layer_folder = Folder(spark, f"{warehouse.root}/{table.layer}").uri
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{table.layer}` LOCATION {_sql_string_literal(layer_folder)}"
    )
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} already exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    partition_clause = (
        f"PARTITIONED BY (`{table.partition_by}`)" if table.partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet {partition_clause} "
        f"COMMENT {_sql_string_literal(table.description)} "
        f"LOCATION {_sql_string_literal(Folder(spark, warehouse.path(table)).uri)} "
        f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_sql_string_literal(Folder(spark, warehouse.root).uri)})"
    )
    if table.partition_by:
        spark.catalog.recoverPartitions(name)


def describe_published_columns(spark: SparkSession, table: Table) -> DataFrame:
    """Return one row of catalog metadata per column of a published table."""
    name = _qualified_table_name(table)
    catalog_table = spark.catalog.getTable(name)
    columns = [
        F.struct(
            F.lit(column.name).alias("column_name"),
            F.lit(column.dataType).alias("data_type"),
            F.lit(column.isPartition).alias("is_partition"),
            F.lit(column.description).alias("column_comment"),
        )
        for column in spark.catalog.listColumns(name)
    ]
    return (
        spark.table(name)
        .agg(F.count("*").alias("table_rows"))
        .select("table_rows", F.inline(F.array(*columns)))
        .select(
            F.lit(catalog_table.database).alias("layer"),
            "column_name",
            "data_type",
            "is_partition",
            "table_rows",
            F.lit(catalog_table.name).alias("table_name"),
            F.lit(catalog_table.description).alias("table_comment"),
            "column_comment",
        )
    )


def summarize_published_partitions(
    spark: SparkSession, table: Table, *aggs: Column
) -> DataFrame:
    """Aggregate a published table by `partition_date` and add its catalog metadata."""
    name = _qualified_table_name(table)
    catalog_table = spark.catalog.getTable(name)
    columns = spark.catalog.listColumns(name)
    partition = next(
        (F.col(column.name) for column in columns if column.isPartition), F.lit(None)
    )
    return (
        spark.table(name)
        .groupBy(partition.cast("date").alias("partition_date"))
        .agg(*aggs)
        .select(
            F.lit(catalog_table.database).alias("layer"),
            "*",
            F.lit(sum(bool(column.description) for column in columns)).alias(
                "described_columns"
            ),
            F.lit(catalog_table.name).alias("table_name"),
            F.lit(catalog_table.description).alias("table_comment"),
        )
    )
