"""Build size-balanced shards using Karmarkar-Karp differencing over groups of identical texts.

Each task processes a bounded number of groups. Unusually large groups are assigned first. The rest
are assigned in parallel, with each task starting from its share of the current imbalance. A final
task starts from the actual shard loads and corrects the remaining imbalance.
"""

import heapq
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinglake.llm.rows import (
    null_to_empty,
    pack_rows,
    row_hash,
    unpack_rows,
    with_ranged_positions,
    with_prefix_sum,
)
from pinglake.operators.skew import HOT_ROWS, MAX_HOT_GROUPS, salted_join
from pinglake.session import Steps, intermediate_steps, materialize

# Storage overhead per row, in addition to its text.
ROW_OVERHEAD_BYTES = 16

# A group is heavy if it exceeds N times the mean size, so fewer than 1 in N groups can be heavy.
_HEAVY_GROUP_FACTOR = 16


def assign_shards(
    docs: DataFrame, shards: int, groups_per_shard: int = 128
) -> DataFrame:
    """Add `size` and zero-based `shard` and `slot` columns to documents (`doc_id`, `text`).

    The size is the text's UTF-8 byte length plus a fixed overhead. Identical texts go to the same
    shard, with null treated as empty. A group larger than the average shard therefore gets its own
    shard, and some shards stay empty if there are fewer groups than shards. Every row gets its own
    slot, including duplicates and rows with null ids. Slots are contiguous and ordered by hash,
    which spreads duplicate texts across their shard.

    Each task assigns about `groups_per_shard` groups per shard. The result is independent of row
    order and partitioning. Texts are shuffled once, except for hot keys (many rows with the same id
    and text), which are distributed across many tasks.
    """
    if shards < 1 or groups_per_shard < 1:
        raise ValueError("shards and groups_per_shard must be at least 1")
    text = null_to_empty("text")
    rows = pack_rows(
        docs,
        key=F.struct(F.unhex(F.sha2(text, 256)).alias("digest"), "doc_id"),
        size=F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES,
    )
    with intermediate_steps(docs.sparkSession) as steps:
        keys = steps.store(rows.groupBy("key", "size").count())
        keys = keys.withColumns(
            {"digest": F.col("key.digest"), "place": F.xxhash64("key")}
        )
        groups = keys.groupBy("digest").agg(
            F.sum(F.col("size") * F.col("count")).alias("bytes")
        )
        assigned = _assign_groups_to_shards(
            steps.store(groups), shards, shards * groups_per_shard, steps
        )
        keys = steps.store(
            salted_join(keys, assigned, ["digest"], by="place").drop("digest")
        )
        key_offsets = with_prefix_sum(keys, "shard", ["place", "key"], "count")
        slots = materialize(key_offsets.select("key", "shard", "before", "count"))

    slot = (F.col("before") + F.col("position")).alias("slot")
    return unpack_rows(_with_key_slots(rows, slots), "size", "shard", slot)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write `assign_shards` output as Parquet, sorted by slot within `shard=S/part=P` partitions."""
    parts = sharded.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def largest_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return a shard index for each item in `sizes`, given the existing shard `loads`.

    Each item starts as a partial partition with one subset, and the existing loads form another.
    The two partitions with the largest spread are merged, pairing the largest subset of one with
    the smallest of the other, until one remains. A partial partition is a heap of its non-empty
    subsets. A subset's id is its lowest member id, and shards are numbered first, so each final
    subset's id is its shard index.
    """
    shards = len(loads)

    def make_entry(max_load: int, subsets: list[tuple[int, int]]) -> tuple:
        min_load = subsets[0][0] if len(subsets) == shards else 0
        return min_load - max_load, max_load, subsets

    heap = [
        make_entry(size, [(size, set_id)])
        for set_id, size in enumerate(sizes, start=shards)
    ]
    heap.append(make_entry(max(loads), sorted(zip(loads, range(shards)))))
    heapq.heapify(heap)
    parents = list(range(shards + len(sizes)))
    while len(heap) > 1:
        top_two = heapq.heappop(heap), heapq.heappop(heap)
        (_, _, smaller), (_, max_load, larger) = sorted(
            top_two, key=lambda entry: len(entry[2])
        )
        smaller.sort(reverse=True)
        num_empty = shards - len(larger)
        for i in range(num_empty, len(smaller)):
            (size, set_id), (other_size, other_id) = smaller[i], heapq.heappop(larger)
            parents[max(set_id, other_id)] = min(set_id, other_id)
            smaller[i] = size + other_size, min(set_id, other_id)
        for subset in smaller:
            heapq.heappush(larger, subset)
        heapq.heappush(heap, make_entry(max(max_load, max(smaller)[0]), larger))

    for set_id, parent_id in enumerate(parents):
        parents[set_id] = parents[parent_id]
    return parents[shards:]


def _with_key_slots(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Join `rows` to `slots` on `key` and add each row's `position` within its key."""

    def with_window_positions(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy("key").orderBy(
            F.when(F.col("count") > 1, row_hash())
        )
        joined = df.join(slots.hint("shuffle_hash"), "key")
        return joined.withColumn("position", F.row_number().over(key_window) - 1)

    total_rows, max_key_rows = (
        slots.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    hot_threshold = max(HOT_ROWS, total_rows // MAX_HOT_GROUPS)
    if max_key_rows <= hot_threshold:
        return with_window_positions(rows)

    # Safe to broadcast: fewer than MAX_HOT_GROUPS keys can exceed the threshold.
    hot_keys = F.broadcast(slots.filter(F.col("count") > hot_threshold))
    hot_rows = rows.join(hot_keys, "key").withColumn("value", row_hash())
    cold_rows = with_window_positions(rows.join(hot_keys, "key", "left_anti"))
    return cold_rows.unionByName(
        with_ranged_positions(hot_rows, "key", "value").select(*cold_rows.columns)
    )


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, groups_per_task: int, steps: Steps
) -> DataFrame:
    """Assign a `shard` to each group (`digest`, `bytes`)."""
    num_groups, total_bytes = groups.agg(F.count("*"), F.sum("bytes")).first()
    num_tasks = max(1, ceil(num_groups / groups_per_task))
    bucketed = groups.withColumn("task", F.pmod(F.xxhash64("digest"), num_tasks))
    if num_tasks == 1:
        return steps.store(
            _apply_largest_differencing(bucketed, np.zeros(shards, np.int64))
        )

    is_heavy = F.col("bytes") > _HEAVY_GROUP_FACTOR * total_bytes / num_groups
    assigned = _assign_groups_to_shards(
        steps.store(groups.filter(is_heavy)), shards, groups_per_task, steps
    )
    for task_filter, load_divisor in (("task > 0", num_tasks), ("task = 0", 1)):
        loads = dict(assigned.groupBy("shard").sum("bytes").collect())
        initial_loads = np.array(
            [loads.get(shard, 0) // load_divisor for shard in range(shards)]
        )
        light_groups = _apply_largest_differencing(
            bucketed.filter(~is_heavy).filter(task_filter), initial_loads
        )
        assigned = assigned.union(steps.store(light_groups))
    return assigned


def _apply_largest_differencing(groups: DataFrame, loads: np.ndarray) -> DataFrame:
    def assign(table: pa.Table) -> pa.Table:
        # Rotate shard indices by task id so that ties do not always favor the same shards.
        offset = table["task"][0].as_py()
        table = table.sort_by("digest").select(["digest", "bytes"])
        rotated = largest_differencing(
            table["bytes"].to_pylist(), np.roll(loads, -offset).tolist()
        )
        shard_ids = [(shard + offset) % len(loads) for shard in rotated]
        return table.append_column("shard", pa.array(shard_ids, pa.int32()))

    return groups.groupBy("task").applyInArrow(
        assign, "digest binary, bytes bigint, shard int"
    )
