"""Shared streaming utilities: triggers, checkpoints and reading open windows from state.

Every `start_...` function takes a trigger interval, `every`. With None, the job processes all
available data and stops, which suits scheduled runs; on restart, it resumes from its checkpoint.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pinglake.operators.rows import create_empty_df, upsert
from pinglake.session import Steps, setting
from pinglake.sources.folders import Folder
from pinglake.sources.warehouse import Table, Warehouse, column, distinct_partitions

DEFAULT_TRIGGER_INTERVAL = "1 minute"

# State is stored off-heap in RocksDB, and each micro-batch uploads only its changelog.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# A query copies the session config on start, so config changes are serialized across threads.
_QUERY_START_LOCK = threading.Lock()


def partition_by_increment(table: Table) -> Table:
    """Return the table partitioned by micro-batch, so that a retry overwrites its own rows."""
    increment = column("increment", "bigint", "Micro-batch that wrote the row.")
    return replace(table.plus(increment), partition_by="increment")


def write_increment(
    warehouse: Warehouse, table: Table, df: DataFrame, batch_id: int
) -> DataFrame:
    """Write a micro-batch to a `partition_by_increment` table and return the rows as stored."""
    warehouse.replace_partitions(table, df.withColumn("increment", F.lit(batch_id)))
    return warehouse.read(table, [str(batch_id)])


def get_checkpoint_path(warehouse: Warehouse, job: str) -> str:
    """Return a job's checkpoint location, under the same warehouse root as its output tables."""
    return f"{warehouse.root}/_checkpoints/{job}"


def list_increment_files(warehouse: Warehouse, job: str, batch_id: int) -> DataFrame:
    """Return the `path` of each file in a micro-batch, from the log of the job's only source."""
    spark = warehouse.spark
    source_log = Folder(spark, f"{get_checkpoint_path(warehouse, job)}/sources/0")
    log_files = filter(source_log.has, [str(batch_id), f"{batch_id}.compact"])
    reader = spark.read.schema("path string, batchId bigint")
    entries = reader.json([f"{source_log.uri}/{name}" for name in log_files])
    decoded = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return entries.filter(F.col("batchId") == batch_id).select(decoded.alias("path"))


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, job: str, every: str | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", get_checkpoint_path(warehouse, job))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with (
        _QUERY_START_LOCK,
        setting(warehouse.spark, _STATE_STORE_SETTING, _ROCKSDB),
        setting(warehouse.spark, _CHANGELOG_SETTING, "true"),
    ):
        return writer.start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    job: str,
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID. A restart may replay the last one."""
    return _start_query(
        stream.writeStream.foreachBatch(process_batch), warehouse, job, every
    )


def start_upsert_stream(
    aggregates: DataFrame,
    warehouse: Warehouse,
    table: Table,
    key: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a partitioned table. The job is named after the table.

    A micro-batch rewrites only the old and new partitions of its updated groups. Each group
    carries its running totals, so retries are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.recover(table)
        with Steps(warehouse.spark) as steps:
            updates = steps.store(batch_df)
            outdated = warehouse.read(table).join(updates, key, "left_semi")
            affected_partitions = distinct_partitions(
                updates.unionByName(outdated), F.col(table.partition_by)
            )
            warehouse.revise_partitions(
                table,
                affected_partitions,
                lambda existing: upsert(existing, updates, [key]),
            )

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start_query(writer, warehouse, table.name, every)


def start_append_stream(
    stream: DataFrame, warehouse: Warehouse, table: Table, every: str | None
) -> StreamingQuery:
    """Append a stream's rows to a table exactly once. The job is named after the table."""
    writer = stream.select(*table.column_names).writeStream.format("parquet")
    if table.partition_by:
        writer = writer.partitionBy(table.partition_by)
    warehouse.declare(table)
    return _start_query(
        writer.option("path", warehouse.path(table)), warehouse, table.name, every
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def read_open_groups(
    warehouse: Warehouse,
    table: Table,
    schema: StructType,
    keys: Sequence[str],
    operator: int = 0,
) -> DataFrame:
    """Read the open groups from the state store of a table's job, using its aggregation schema.

    The aggregation must use only count, sum, min and max, whose state equals their result. Stateful
    operators are numbered from the sink backwards.
    """
    spark = warehouse.spark
    checkpoint = get_checkpoint_path(warehouse, table.name)
    if not any(
        name.isdigit() for name in Folder(spark, f"{checkpoint}/commits").names()
    ):
        return create_empty_df(spark, schema)
    state = (
        spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    )
    # Session windows repeat their keys in the value; other aggregations do not.
    if len(state.schema["value"].dataType) == len(schema):
        keys = []
    expected_schema = StructType(
        [field for field in schema if field.name not in keys]
    ).toNullable()
    key_schema = state.schema["key"].dataType
    value_schema = state.schema["value"].dataType
    if _field_types(value_schema) != _field_types(expected_schema) or (
        keys and set(keys) != set(key_schema.names)
    ):
        raise ValueError(
            f"the state of {table.name} has another layout: {state.schema.toDDL()}"
        )
    renamed = state.withColumn("value", F.col("value").cast(expected_schema))
    return renamed.select(*[f"key.{name}" for name in keys], "value.*")


def _field_types(schema: StructType) -> list[str]:
    return [field.dataType.simpleString() for field in schema]


def union_finished_and_open(
    finalized: DataFrame, open_windows: DataFrame, time_column: str
) -> DataFrame:
    """Union finalized and open windows without duplicating any finalized after state was read."""
    max_finalized_time = finalized.agg(F.max(time_column)).scalar()
    is_later = F.coalesce(F.col(time_column) > max_finalized_time, F.lit(True))
    return finalized.select(*open_windows.columns).unionByName(
        open_windows.filter(is_later)
    )
