"""Group events into fixed-size batches, expiring events that exceed a maximum wait.

The rule is sequential: each event joins its key's queue, events that exceed the maximum wait are
evicted, and a full queue becomes a batch. Equivalently, a batch opens at the first unassigned event
whose next `size - 1` events arrive within the maximum wait. The only state carried forward is
therefore the number of remaining slots in the open batch (the `debt` column). Each key is split
into fixed-length chunks, each chunk computes its outgoing state for every possible incoming state,
and only these small transition tables are processed sequentially.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import interval_seconds
from pinglake.operators.ordered import time_slice, with_row_positions
from pinglake.operators.rows import with_column_evaluated_once

CHUNK_EVENTS = 512


def assign_batches(
    events: DataFrame,
    key: str,
    time: str,
    event_id: str,
    size: int,
    max_wait_seconds: int,
    chunk_size: int = CHUNK_EVENTS,
) -> DataFrame:
    """Assign each event an `outcome` (batched, expired or pending), `batch_id` and `batch_start`.

    Events are ordered by time, then id. A batch takes the id and time of its first event.
    """
    chunk_size = max(chunk_size, size)
    max_wait = interval_seconds(max_wait_seconds)
    renamed_df = events.select(key, time, event_id).toDF("key", "time", "id")
    chunks = _build_chunks(renamed_df, size, max_wait, chunk_size)
    chunks = chunks.join(
        _compute_carryover_slots(chunks, size, chunk_size), ["key", "chunk"], "left"
    )
    return _resolve_outcomes(
        chunks.fillna({"debt": 0}), size, max_wait, chunk_size
    ).toDF(event_id, key, time, "outcome", "batch_id", "batch_start")


def _remaining_slots_after(slots: Column, can_open: Column, size: int) -> Column:
    return F.when(slots > 0, slots - 1).when(can_open, size - 1).otherwise(0)


def _build_chunks(
    events: DataFrame, size: int, max_wait: Column, chunk_size: int
) -> DataFrame:
    """Collect each chunk's `events` with `size - 1` lookahead and flag which `can_open` a batch."""
    position = F.col("position")
    chunk_id = F.call_function("div", position, F.lit(chunk_size))
    in_overlap = (chunk_id > 0) & (position % chunk_size < size - 1)

    def can_open(event: Column, index: Column) -> Column:
        last_event = F.get("events", index + (size - 1))
        within_max_wait = F.coalesce(
            last_event["time"] <= event["time"] + max_wait, F.lit(False)
        )
        return (index < chunk_size) & within_max_wait

    return (
        with_row_positions(events, ["key"], ["time", "id"], time_slice("time"))
        .withColumn(
            "chunk", F.explode(F.sequence(chunk_id - in_overlap.cast("int"), chunk_id))
        )
        .groupBy("key", "chunk")
        .agg(F.sort_array(F.collect_list(F.struct("time", "id"))).alias("events"))
        .withColumn("can_open", F.transform("events", can_open))
    )


def _compute_carryover_slots(
    chunks: DataFrame, size: int, chunk_size: int
) -> DataFrame:
    """Compute the remaining batch slots (`debt`) carried into each chunk after a key's first."""

    def propagate_carryover(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = 0
        for pdf in pdfs:
            carryovers = []
            for chunk_id, transitions in zip(pdf["chunk"], pdf["passes_on"]):
                slots = transitions[slots if chunk_id else 0]
                carryovers.append(slots)
            yield pd.DataFrame(
                {"key": pdf["key"], "chunk": pdf["chunk"] + 1, "debt": carryovers}
            )

    open_flags = F.slice("can_open", 1, chunk_size)
    transitions = F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda initial: F.aggregate(
            open_flags,
            initial,
            lambda acc, flag: _remaining_slots_after(acc, flag, size),
        ),
    )
    key_type = chunks.schema["key"].dataType.simpleString()
    return (
        chunks.where(F.size("events") > chunk_size)
        .select("key", "chunk", transitions.alias("passes_on"))
        .repartition("key")
        .sortWithinPartitions("key", "chunk")
        .mapInPandas(propagate_carryover, f"key {key_type}, chunk bigint, debt int")
    )


def _resolve_outcomes(
    chunks: DataFrame, size: int, max_wait: Column, chunk_size: int
) -> DataFrame:
    """Return one row per event. A batch spanning two chunks is emitted by the first of them."""
    slots_per_event = F.aggregate(
        "can_open",
        F.array("debt"),
        lambda acc, flag: F.concat(
            acc, F.array(_remaining_slots_after(F.element_at(acc, -1), flag, size))
        ),
    )

    def classify_event(event: Column, index: Column) -> Column:
        slots = F.get("debts", index)
        start_index = F.when(slots > 0, index - (size - slots)).when(
            F.get("can_open", index), index
        )
        timed_out = F.element_at("events", -1)["time"] > event["time"] + max_wait
        outcome = F.when(start_index.isNotNull(), "batched").when(timed_out, "expired")
        return F.struct(
            event.alias("event"),
            outcome.otherwise("pending").alias("outcome"),
            F.get("events", start_index).alias("opener"),
            ((index >= F.col("debt")) & ((index < chunk_size) | (slots > 0))).alias(
                "reported"
            ),
        )

    return (
        with_column_evaluated_once(chunks, "debts", slots_per_event)
        .select("key", F.inline(F.transform("events", classify_event)))
        .where("reported")
        .select("event.id", "key", "event.time", "outcome", "opener.id", "opener.time")
    )
