"""Declared Parquet tables under one root, laid out as <root>/<layer>/<table>/<side>.

Each table is double-buffered across sides `a` and `b`; readers see the side with the higher
generation. A full refresh writes the standby side and sets its generation last, making it atomic.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pinglake.operators.checks import Check
from pinglake.operators.rows import create_empty_df
from pinglake.session import new_scratch_path
from pinglake.sources import catalog
from pinglake.sources.folders import Folder, create_file_reader

DESCRIPTION_FILE = "_description.json"
_GENERATION_FILE = "_generation.json"
_PENDING_FILE = "pending.json"


def column(name: str, data_type: str, description: str) -> StructField:
    """Create a field of a primitive SQL type, with the description as its comment."""
    type_name = {"bigint": "long", "int": "integer"}.get(data_type, data_type)
    return StructField.fromJson(
        {"name": name, "type": type_name, "metadata": {"comment": description}}
    )


@dataclass(frozen=True)
class Table:
    """A table definition: schema, file layout and data quality checks."""

    layer: str
    name: str
    description: str
    columns: tuple[StructField, ...]
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    # Whether writes split each partition into files by the first cluster column. This enables file
    # skipping, but creates many small files for tables with frequent small writes.
    clusters_files: bool = True
    # Whether writes shuffle rows by partition. Disable this if the job has already done so.
    rebalances: bool = True

    @property
    def schema(self) -> StructType:
        return StructType(list(self.columns))

    @property
    def column_names(self) -> list[str]:
        return [field.name for field in self.columns]

    def pick(self, *names: str) -> tuple[StructField, ...]:
        """Return the named columns for reuse in another table definition."""
        return tuple(self.schema[name] for name in names)

    def plus(self, *columns: StructField) -> "Table":
        """Return a copy of this table definition with the given columns appended."""
        return replace(self, columns=(*self.columns, *columns))


def distinct_partitions(df: DataFrame, partition_col: Column) -> list[str]:
    """Collect the distinct partition values as strings. The result is small: one value per day."""
    return sorted(
        row[0] for row in df.select(partition_col.cast("string")).distinct().collect()
    )


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes declared tables. Each table must have one writer at a time.

    Every write updates the table's catalog entry. With `publishing`, a missing entry is created.
    """

    spark: SparkSession
    root: str
    publishing: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession, publishing: bool = False) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"), publishing)

    def path(self, table: Table) -> str:
        """Return the path of the table's active folder."""
        return self._folder(table).path

    def partitions(self, table: Table) -> list[str]:
        """List the table's existing partition values as strings."""
        prefix = f"{table.partition_by}="
        names = self._folder(table).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def has_any(self, table: Table, partitions: Collection[str]) -> bool:
        """Return whether any of the given partitions exists."""
        return bool(_list_existing_partitions(self._folder(table), table, partitions))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has not been written yet.

        If `partitions` is given, file listing is limited to those partitions.
        """
        folder = self._folder(table)
        if partitions is None:
            paths = [folder.path] if folder.exists() else []
        else:
            paths = [
                f"{folder.path}/{name}"
                for name in _list_existing_partitions(folder, table, partitions)
            ]
        if not paths:
            return create_empty_df(self.spark, table.schema)
        reader = self.spark.read.schema(table.schema).option("basePath", folder.path)
        return reader.parquet(*paths).selectExpr(*table.column_names)

    def read_stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a stream."""
        self._folder(table).create()
        reader = create_file_reader(self.spark, as_stream=True)
        return reader.schema(table.schema).parquet(self.path(table))

    def declare(self, table: Table) -> None:
        """Write the description file for a table that another writer will populate."""
        _write_description(self._folder(table), table)

    def describe(self, table: Table) -> dict:
        """Return the descriptions and partition column stored with the table's files."""
        return _read_metadata_file(self._folder(table), DESCRIPTION_FILE)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Atomically overwrite the whole table and return the stored result.

        Readers see the old rows and descriptions unless and until the write succeeds. Readers that
        already opened the old version can keep using it until the next replacement begins.
        """
        self.recover(table)
        (generation, _), (_, standby) = self._sides(table)
        _save_table(standby, table, _create_writer(table, df).mode("overwrite"))
        standby.write_text(_GENERATION_FILE, json.dumps({"generation": generation + 1}))
        self._announce(table)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table."""
        _save_table(
            self._folder_to_change(table),
            table,
            _create_writer(table, df).mode("append"),
        )
        self._announce(table)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `partitions`.

        Use this for data that a rerun can recompute without reading the table.
        """
        folder = self._folder_to_change(table)
        # Every write uses new file names, so a partition that keeps its old file received no rows.
        old_files = {
            name: folder.any_file_in(name)
            for name in _list_existing_partitions(folder, table, partitions)
        }
        writer = (
            _create_writer(table, df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        _save_table(folder, table, writer)
        for name, old_file in old_files.items():
            if old_file and folder.has(old_file):
                empty_df = create_empty_df(self.spark, table.schema).drop(
                    table.partition_by
                )
                empty_df.write.mode("overwrite").parquet(f"{folder.uri}/{name}")
        self._announce(table)

    def revise_partitions(
        self,
        table: Table,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions by applying `transform`, as an all-or-nothing update.

        Spark commits partitions one at a time, so an interruption could lose rows that exist
        nowhere else. They are first backed up to a journal, from which `recover` restores them.
        """
        self.recover(table)
        if not partitions:
            return
        journal = self._journal(table)
        needs_backup = bool(
            _list_existing_partitions(self._folder(table), table, partitions)
        )
        if needs_backup:
            self.read(table, partitions).write.mode("overwrite").parquet(
                f"{journal.uri}/rows"
            )
        pending = {"partitions": sorted(partitions), "saved": needs_backup}
        journal.write_text(_PENDING_FILE, json.dumps(pending))
        self.replace_partitions(
            table, transform(self._saved_rows(table, needs_backup)), partitions
        )
        self._close_journal(table)

    def recover(self, table: Table) -> None:
        """Roll back the table's last `revise_partitions` call if it was interrupted."""
        pending = _read_metadata_file(self._journal(table), _PENDING_FILE)
        if pending:
            backup_df = self._saved_rows(table, pending["saved"])
            self.replace_partitions(table, backup_df, pending["partitions"])
            self._close_journal(table)

    def _sides(self, table: Table) -> list[tuple[int, Folder]]:
        """Return (generation, folder) for the active side, followed by the standby side."""
        folders = [
            Folder(self.spark, f"{self.root}/{table.layer}/{table.name}/{s}")
            for s in "ab"
        ]
        sides = [
            (_read_metadata_file(f, _GENERATION_FILE).get("generation", 0), f)
            for f in folders
        ]
        return sorted(sides, key=lambda side: -side[0])

    def _folder(self, table: Table) -> Folder:
        return self._sides(table)[0][1]

    def _folder_to_change(self, table: Table) -> Folder:
        folder = self._folder(table)
        stored_partition_by = _read_metadata_file(folder, DESCRIPTION_FILE).get(
            "partition_by", table.partition_by
        )
        if stored_partition_by != table.partition_by:
            raise ValueError(
                f"another job keeps {folder.path}, partitioned by {stored_partition_by}"
            )
        return folder

    def _announce(self, table: Table) -> None:
        if self.publishing or catalog.is_published(self, table):
            catalog.publish(self, table)

    def _journal(self, table: Table) -> Folder:
        return Folder(self.spark, f"{self.root}/_journal/{table.layer}/{table.name}")

    def _saved_rows(self, table: Table, has_backup: bool) -> DataFrame:
        if not has_backup:
            return create_empty_df(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(
            f"{self._journal(table).uri}/rows"
        )

    def _close_journal(self, table: Table) -> None:
        journal = self._journal(table)
        if journal.has(_PENDING_FILE):
            journal.write_text(_PENDING_FILE, "")


def _list_existing_partitions(
    folder: Folder, table: Table, partitions: Collection[str]
) -> list[str]:
    """Return the folder names of the given partitions, omitting any that do not exist."""
    return list(
        filter(folder.has, [f"{table.partition_by}={value}" for value in partitions])
    )


def _save_table(folder: Folder, table: Table, writer: DataFrameWriter) -> None:
    writer.parquet(folder.path)
    _write_description(folder, table)


def _write_description(folder: Folder, table: Table) -> None:
    metadata = {
        "description": table.description,
        "partition_by": table.partition_by,
        "columns": {field.name: field.metadata["comment"] for field in table.columns},
    }
    if metadata != _read_metadata_file(folder, DESCRIPTION_FILE):
        folder.write_text(DESCRIPTION_FILE, json.dumps(metadata, indent=2))


def _read_metadata_file(folder: Folder, name: str) -> dict:
    """Read a small JSON file, returning `{}` if it is missing, empty or partially written."""
    try:
        return json.loads(folder.read_text(name))
    except json.JSONDecodeError:
        return {}


@cache
def _cast_with_metadata(field: StructField) -> Column:
    return (
        F.col(field.name)
        .cast(field.dataType)
        .alias(field.name, metadata=field.metadata)
    )


def _create_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    """Create a writer that produces a small number of large, sorted files.

    Rebalancing splits a skewed day or transit line across tasks.
    """
    df = df.select(*map(_cast_with_metadata, table.columns))
    partition_columns = [table.partition_by] if table.partition_by else []
    if partition_columns and table.rebalances:
        distribution_columns = table.cluster_by[:1] if table.clusters_files else ()
        df = df.hint("rebalance", *partition_columns, *distribution_columns)
    if table.cluster_by:
        df = df.sortWithinPartitions(*partition_columns, *table.cluster_by)
    return df.write.partitionBy(*partition_columns).option(
        "partitionOverwriteMode", "static"
    )
