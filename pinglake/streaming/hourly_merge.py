"""Incremental updates that keep the base and metrics tables exact across many micro-batches.

The base table is partitioned by hour. New pings are appended, and a partition is rewritten only if
one of its rows is superseded. Daily metrics are rolled up from hourly aggregates per line and
vehicle, so an increment never reads or writes pings in unaffected hours.

Full ping rows are shuffled once per increment: the same task deduplicates and writes them.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from pinglake.functions.rounding import MEAN_STATE_SCHEMA
from pinglake.functions.times import iso_text
from pinglake.operators.skew import MAX_BROADCAST_ROWS
from pinglake.plans import base, tables
from pinglake.plans.incremental import merged_base_table
from pinglake.plans.metrics import roll_up_metrics, aggregate_by_vehicle
from pinglake.schema import PING_KEY, SPEED_CATEGORIES
from pinglake.sources.warehouse import Table, Warehouse, column

# Hours with more pings than this are split across tasks so that each task can sort in memory.
PINGS_PER_SHARE = 200_000

_HOUR_COLUMN = column(
    "gps_hour", "string", "UTC date and hour of the fix, like 2024-03-01T07."
)

HOURLY_SUMS = Table(
    layer="_state",
    name="hourly_sums",
    description="Per hour, line and vehicle, the sums and extremes behind the service metrics.",
    columns=(
        *tables.METRICS.pick(*tables.METRICS_KEY, "total_registros", "etl_update_date"),
        *tables.METRICS.pick(
            "velocidade_minima", "velocidade_maxima", "delay_maximo_segundos"
        ),
        *tables.METRICS.pick(*[f"veiculos_{name}s" for name in SPEED_CATEGORIES]),
        *tables.BASE.pick("id_veiculo"),
        column("places", "decimal(38,0)", "Places summed over pings."),
        column("pings_with_places", "bigint", "Pings that state their places."),
        *(
            StructField(
                name,
                MEAN_STATE_SCHEMA,
                metadata={"comment": f"Count and sum of {name}."},
            )
            for name in tables.MEAN_SOURCE_COLUMNS.values()
        ),
        _HOUR_COLUMN,
    ),
    partition_by="data",
)


def hourly_base_table(tie_break: Sequence[str] = base.TIE_BREAK_BY_RECORD_ID) -> Table:
    """Return the streaming base table, partitioned by hour. Writes split only large hours."""
    table = merged_base_table(tie_break).plus(_HOUR_COLUMN)
    return replace(table, partition_by=_HOUR_COLUMN.name, clusters_files=False)


def apply_increment(
    warehouse: Warehouse,
    staged: DataFrame,
    batch_id: int,
    tie_break: Sequence[str] = base.TIE_BREAK_BY_RECORD_ID,
) -> None:
    """Upsert staged pings into the base table and refresh the affected metrics. Idempotent."""
    table = hourly_base_table(tie_break)
    hour = F.substring_index(iso_text(F.col("timestamp_gps")), ":", 1)
    incoming = base.filter_complete_pings(staged).withColumns(
        {_HOUR_COLUMN.name: hour, "load_no": F.lit(batch_id)}
    )
    incoming_counts = _count_pings_per_hour(incoming)
    if not incoming_counts:
        return
    _merge(warehouse, table, incoming, incoming_counts, tie_break)

    hours = sorted(incoming_counts)
    sums = aggregate_by_vehicle(warehouse.read(table, hours), _HOUR_COLUMN.name)
    days = {hour.partition("T")[0] for hour in hours}
    is_unaffected = ~F.col(_HOUR_COLUMN.name).isin(hours)
    warehouse.revise_partitions(
        HOURLY_SUMS,
        days,
        lambda existing: existing.filter(is_unaffected).unionByName(sums),
    )
    metrics = roll_up_metrics(warehouse.read(HOURLY_SUMS, days)).withColumn(
        "load_no", F.lit(batch_id)
    )
    warehouse.replace_partitions(tables.METRICS_BY_LOAD, metrics, days)


def _count_pings_per_hour(pings: DataFrame) -> Counter[str]:
    return Counter(dict(pings.groupBy(_HOUR_COLUMN.name).count().collect()))


def _merge(
    warehouse: Warehouse,
    table: Table,
    incoming: DataFrame,
    incoming_counts: Counter[str],
    tie_break: Sequence[str],
) -> None:
    warehouse.recover(table)
    hour = F.col(_HOUR_COLUMN.name)
    table_no_rebalance = replace(table, rebalances=False)
    if max(incoming_counts.values()) > PINGS_PER_SHARE:
        incoming = _deduplicate_skewed_hours(incoming, tie_break)
    # Derived columns are left out of the shuffle and computed after it.
    source_columns = [name for name in table.column_names if name in incoming.columns]
    stored = warehouse.read(table, sorted(incoming_counts))
    stored_counts = _count_pings_per_hour(stored)
    sizes, rewrite_hours = incoming_counts + stored_counts, []
    if stored_counts:
        late = incoming.filter(hour.isin(*stored_counts))
        late_count = sum(incoming_counts[name] for name in stored_counts)
        rewrite_hours = _find_superseded_hours(stored, late, late_count, tie_break)

    def merge_and_deduplicate(existing: DataFrame, hours: list[str]) -> DataFrame:
        new = incoming.select(*source_columns, F.lit(True).alias("is_new"))
        combined = new.unionByName(
            existing.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        repartitioned = _dealt(
            combined.filter(hour.isin(hours)), {name: sizes[name] for name in hours}
        )
        order = [*base.version_ordering(tie_break), "is_new"]
        return base.enrich(base.deduplicate_pings(repartitioned, order, "share"))

    warehouse.revise_partitions(
        table_no_rebalance,
        rewrite_hours,
        lambda existing: merge_and_deduplicate(
            existing.select(*source_columns), rewrite_hours
        ),
    )
    if append_hours := sorted(incoming_counts.keys() - rewrite_hours):
        stored_versions = stored.select(*PING_KEY, "etl_update_date", *tie_break, hour)
        warehouse.append(
            table_no_rebalance,
            merge_and_deduplicate(stored_versions, append_hours).filter("is_new"),
        )


def _deduplicate_skewed_hours(
    incoming: DataFrame, tie_break: Sequence[str]
) -> DataFrame:
    """Deduplicate the hours in which the versions of a single ping could exceed PINGS_PER_SHARE."""
    timestamp_counts = incoming.groupBy(_HOUR_COLUMN.name, "timestamp_gps").count()
    skewed_hours = list(
        _count_pings_per_hour(timestamp_counts.filter(F.col("count") > PINGS_PER_SHARE))
    )
    if not skewed_hours:
        return incoming
    is_skewed = F.col(_HOUR_COLUMN.name).isin(skewed_hours)
    deduplicated = base.deduplicate_pings(
        incoming.filter(is_skewed), base.version_ordering(tie_break)
    )
    return incoming.filter(~is_skewed).unionByName(deduplicated)


def _find_superseded_hours(
    stored: DataFrame, late: DataFrame, late_count: int, tie_break: Sequence[str]
) -> list[str]:
    """Return the hours where a late ping supersedes a stored one, using only keys and versions."""
    version = F.struct("etl_update_date", *tie_break)
    late_versions = base.deduplicate_pings(late, base.version_ordering(tie_break))
    late_versions = late_versions.select(*PING_KEY, version.alias("rival"))
    if late_count <= MAX_BROADCAST_ROWS:
        late_versions = F.broadcast(late_versions)
    superseded = stored.join(late_versions, list(PING_KEY)).filter(
        F.col("rival") > version
    )
    return sorted(_count_pings_per_hour(superseded))


def _dealt(pings: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Repartition pings by `share`, a hash of the hour that is salted by key for large hours."""
    large_hours = [name for name, size in sizes.items() if size > PINGS_PER_SHARE]
    num_salts = math.ceil(max(sizes.values()) / PINGS_PER_SHARE)
    salt = F.when(
        F.col(_HOUR_COLUMN.name).isin(large_hours),
        F.pmod(F.xxhash64(*PING_KEY), F.lit(num_salts)),
    )
    # Several buckets can hash to one partition, so use twice as many partitions as full buckets.
    num_partitions = math.ceil(2 * sum(sizes.values()) / PINGS_PER_SHARE)
    cores = pings.sparkSession.sparkContext.defaultParallelism
    salted = pings.withColumn("share", F.xxhash64(_HOUR_COLUMN.name, salt))
    return salted.repartition(max(num_partitions, min(cores, len(sizes))), "share")
