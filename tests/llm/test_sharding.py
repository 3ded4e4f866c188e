import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pinglake.llm import sharding
from pinglake.llm.queries import shard_places
from pinglake.llm.sharding import assign_shards, largest_differencing, write_shards
from pinglake.session import setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_text,
    read_parquet_rows,
)
from tests.support import make_dataframe, values


def get_shard_loads(sizes: list[int], shards: list[int]) -> list[int]:
    loads = Counter()
    for size, shard in zip(sizes, shards, strict=True):
        loads[shard] += size
    return sorted(loads.values())


def validate_and_get_shard_loads(
    rows: list[dict], texts: list[str | None]
) -> list[int]:
    """Check row sizes, duplicate co-location and slot numbering, then return sorted shard sizes in bytes."""
    shard_by_text = {}
    slots_by_shard = defaultdict(list)
    for row, text in zip(rows, texts, strict=True):
        assert row["size"] == len((text or "").encode()) + 16
        assert shard_by_text.setdefault(text or "", row["shard"]) == row["shard"]
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return get_shard_loads(
        [row["size"] for row in rows], [row["shard"] for row in rows]
    )


def test_largest_differencing_matches_reference_implementation():
    rng = random.Random(1)
    for n_shards in (1, 2, 3, 7):
        for n_items in (7, 8, 30, 100):
            sizes = rng.sample(range(1, 10**12), n_items)
            partials = [[0] * (n_shards - 1) + [size] for size in sizes]
            while len(partials) > 1:
                *partials, left, right = sorted(
                    partials, key=lambda sums: sums[-1] - sums[0]
                )
                partials.append(sorted(map(sum, zip(left, reversed(right)))))
            assert (
                get_shard_loads(sizes, largest_differencing(sizes, [0] * n_shards))
                == partials[0]
            )


def test_largest_differencing_beats_greedy_packing_and_balances_initial_loads():
    assert get_shard_loads(
        [8, 7, 6, 5, 4], largest_differencing([8, 7, 6, 5, 4], [0, 0])
    ) == [14, 16]
    assert largest_differencing([3, 9, 1], [9, 1, 7]) == [2, 1, 0]


def test_shards_stay_balanced_across_tasks_with_skewed_group(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(n, 1 + n % 90) for n in range(4000)],
        *[generate_text(0, 10)] * 2000,
    ]
    sharded_df = assign_shards(
        make_documents(spark, texts), shards=6, groups_per_shard=50
    )
    loads = validate_and_get_shard_loads(rows := collect_sorted(sharded_df), texts)
    assert len(loads) == 6 and loads[-1] - loads[0] <= 25
    assert (
        collect_sorted(
            assign_shards(make_documents(spark, texts).repartition(7), 6, 50)
        )
        == rows
    )


def test_oversized_group_gets_dedicated_shard(spark):
    rows = [(None, "same")] * 300 + [(n % 50, f"{n:04}") for n in range(90)]
    sharded_df = assign_shards(
        make_dataframe(spark, "doc_id bigint, text string", rows), 4, groups_per_shard=5
    )
    sharded_rows = sharded_df.toArrow().to_pylist()
    assert validate_and_get_shard_loads(
        sharded_rows, [row["text"] for row in sharded_rows]
    ) == [600, 600, 600, 6000]


def test_hot_key_is_spread_across_partitions_without_changing_slots(spark, monkeypatch):
    rows = [(None, None, f"src{n % 3}") for n in range(12_000)]
    rows += [(n % 40, f"{n % 80}", None) for n in range(100)]
    docs = make_dataframe(spark, "doc_id bigint, text string, source string", rows)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        sharded_df = assign_shards(docs, 4)
        sharded_rows = (
            sharded_df.withColumn("task", F.spark_partition_id()).toArrow().to_pylist()
        )
    validate_and_get_shard_loads(sharded_rows, [row["text"] for row in sharded_rows])
    assert len({row["task"] for row in sharded_rows if row["text"] is None}) > 3
    monkeypatch.setattr(sharding, "HOT_ROWS", len(rows))
    assert values(sharded_df) == values(assign_shards(docs, 4))


def test_shard_places_query_assigns_every_document(spark, data_dir):
    docs = sorted(
        read_parquet_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    rows = collect_sorted(shard_places(spark, data_dir))
    texts = [doc["text"] for doc in docs]
    loads = validate_and_get_shard_loads(rows, texts)
    assert {row["shard"] for row in rows} == set(range(40)) and loads[-1] - loads[
        0
    ] < 50
    assert [row["text_crc32"] for row in rows] == [
        zlib.crc32(text.encode()) for text in texts
    ]


def test_output_files_are_ordered_by_slot(spark, tmp_path):
    docs = make_documents(spark, [f"{n:03}" for n in range(50)])
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"), rows_per_file=10)
    files = sorted((tmp_path / "shards" / "shard=1").rglob("*.parquet"))
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]
    assert values(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == values(docs)
