"""Test time-sliced, salted and iterative operators against single-task reference versions."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise, product
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pinglake.operators import checks, graphs, ordered, percentiles, skew
from pinglake.operators.batching import assign_batches
from pinglake.operators.rows import upsert
from pinglake.operators.runs import Runs, earliest
from tests.support import after_noon, make_dataframe, values


def batch_events_reference(
    events: list[tuple], batch_size: int, max_wait_seconds: int
) -> list[tuple]:
    buffers, outcomes = defaultdict(list), {}
    for key, ts, event_id in sorted(events):
        outcomes[event_id] = ("pending", None, None)
        buffers[key].append((event_id, ts))
        while ts - buffers[key][0][1] > timedelta(seconds=max_wait_seconds):
            outcomes[buffers[key].pop(0)[0]] = ("expired", None, None)
        if len(buffers[key]) == batch_size:
            batch = buffers.pop(key)
            outcomes |= {member_id: ("batched", *batch[0]) for member_id, _ in batch}
    return sorted((event_id, *outcome) for event_id, outcome in outcomes.items())


@pytest.mark.parametrize("size, chunk_events", [(10, 512), (10, 10), (10, 13), (3, 4)])
def test_assign_batches_matches_sequential_reference(spark, size, chunk_events):
    rng = Random(size)
    elapsed_by_key = Counter()
    events = []
    for event_id in rng.sample(range(3000), 3000):
        key = rng.choice((0, 0, rng.randrange(60)))
        gap_seconds = rng.choice((1, 600, 601))
        elapsed_by_key[key] += rng.choice(
            (0, 0.5, 60, 60, 60, 60, 60, 120, gap_seconds)
        )
        events.append((key, after_noon(elapsed_by_key[key]), event_id))
    events_df = make_dataframe(spark, "k bigint, t timestamp_ntz, n bigint", events)
    batched_df = assign_batches(events_df, "k", "t", "n", size, 600, chunk_events)
    actual = values(batched_df, "n", "outcome", "batch_id", "batch_start")
    assert actual == batch_events_reference(events, size, 600)
    assert {row[1] for row in actual} == {"batched", "expired", "pending"}


@pytest.fixture(scope="module")
def readings(spark):
    """Return skewed readings: one key has half the rows, and some keys skip many time slices."""
    rng = Random(2)
    rows = [
        (
            rng.choice((0, rng.randrange(40))),
            after_noon(second),
            rng.choice((1, 1, 1, 2, None)),
        )
        for second in rng.sample(range(0, 200_000, 30), 2000)
    ]
    return make_dataframe(spark, "k bigint, t timestamp_ntz, x bigint", rows)


def test_with_previous_matches_window_lag(readings):
    lag_col = F.lag(F.struct("t", "x")).over(Window.partitionBy("k").orderBy("t"))
    result_df = ordered.with_previous(readings, ["k"], "t")
    assert values(result_df) == values(readings.withColumn("previous", lag_col))


@pytest.mark.parametrize("max_gap_seconds", [None, 600])
def test_runs_match_sequential_reference(readings, max_gap_seconds):
    expected = []
    for key, key_rows in groupby(
        values(readings.withColumn("y", F.minute("t"))), itemgetter(0)
    ):
        key_runs = []
        max_gap = timedelta(seconds=max_gap_seconds or 10**9)
        for _, ts, x, y in key_rows:
            if (
                not key_runs
                or x != key_runs[-1][-1][1]
                or ts - key_runs[-1][-1][0] > max_gap
            ):
                key_runs.append([])
            key_runs[-1].append((ts, x, y))
        for run_no, run in enumerate(key_runs, start=1):
            timestamps, xs, ys = zip(*run)
            total_distance = sum(abs(b - a) for a, b in pairwise(ys))
            next_start = key_runs[run_no][0][0] if run_no < len(key_runs) else None
            summary = (
                timestamps[0],
                timestamps[-1],
                len(run),
                total_distance,
                next_start,
                ys[0],
                max(ys),
            )
            expected.append((key, xs[0], *summary, run_no))

    def distance(a, b):
        return F.abs(b["y"] - a["y"])

    aggregations = {"first": earliest, "top": F.max}
    runs = Runs("k", "t", ["x"], max_gap_seconds, aggregations, ["y"], distance)
    df = readings.withColumns(dict.fromkeys(["y", *aggregations], F.minute("t")))
    assert Counter(values(runs.number(df))) == Counter(expected)
    filtered_df = runs.summarise(df, where=F.col("x") == 2)
    assert Counter(values(filtered_df)) == Counter(
        run[:-1] for run in expected if run[1] == 2
    )


def test_row_positions_match_row_number_including_null_keys(readings):
    window = Window.partitionBy("x")
    expected_df = readings.withColumns(
        {
            "position": F.row_number().over(window.orderBy("t")) - 1,
            "total": F.count("*").over(window),
        }
    )
    result_df = ordered.with_row_positions(
        readings, ["x"], ["t"], ordered.time_slice("t")
    )
    assert values(result_df) == values(expected_df)


def test_percentiles_are_exact(spark):
    rng, quantiles = Random(3), [0, 0.15, 0.5, 1]
    groups = {None: [5.0], 1: [-1.0, 1e12], 2: [0.0] * 9 + [-0.0]}
    groups[3] = [round(rng.gauss(0, 40), 1) for _ in range(2001)]
    rows = [(key, x) for key, group in groups.items() for x in [*group, None]]
    ranked_df = percentiles.ranked_value_counts(
        make_dataframe(spark, "k int, x double", rows), ["k"], "x"
    )
    percentiles_col = F.array(
        *[percentiles.exact_percentile(F.col("x"), p) for p in quantiles]
    )
    assert dict(ranked_df.groupBy("k").agg(percentiles_col).collect()) == {
        key: pytest.approx(list(np.quantile(group, quantiles)))
        for key, group in groups.items()
    }


@pytest.mark.parametrize("hot_rows", [skew.HOT_ROWS, 100, 0])
def test_group_totals_match_window_aggregation(readings, hot_rows):
    window = Window.partitionBy("k", "x")
    expected_df = readings.withColumns(
        {"last": F.max("t").over(window), "n": F.count("*").over(window)}
    )
    aggregations = [F.max("t").alias("last")]
    result_df = skew.with_group_totals(
        readings, ["k", "x"], aggregations, min_rows=5, hot_rows=hot_rows
    )
    assert values(result_df) == values(expected_df.filter("n >= 5").drop("n"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("entries", [3, skew.MAX_BROADCAST_ROWS + 1])
def test_broadcast_and_salted_lookups_match_standard_join(
    spark, readings, how, entries
):
    lookup_df = make_dataframe(
        spark, "k bigint, label string", [(0, "a"), (0, "b"), (7, "c")]
    )
    result_df = skew.join_lookup(readings, lookup_df, ["k"], entries, how)
    assert values(result_df) == values(readings.join(lookup_df, "k", how))


def test_upsert_matches_null_keys(spark):
    target_df = make_dataframe(
        spark, "k int, v string", [(None, "old"), (1, "old"), (2, "old")]
    )
    updates_df = make_dataframe(
        spark, "k int, v string", [(None, "new"), (2, "new"), (3, "new")]
    )
    merged_df = upsert(target_df, updates_df, ["k"])
    assert values(merged_df) == [(None, "new"), (1, "old"), (2, "new"), (3, "new")]


@pytest.mark.parametrize("edges_per_task", [graphs.EDGES_PER_TASK, 20])
def test_connected_components_handles_long_chains_and_stars(spark, edges_per_task):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges_df = make_dataframe(
        spark, "a bigint, b bigint", [*chain, *star, (-1, -2), (-2, -1), (-9, -9)]
    )
    components_df = graphs.connected_components(edges_df, edges_per_task)
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(members_df, "nodes") == [
        [-2, -1],
        list(range(301)),
        list(range(1000, 1200)),
    ]


@pytest.mark.parametrize("edges_per_task", [graphs.EDGES_PER_TASK, 0])
def test_shortest_paths_match_floyd_warshall(spark, edges_per_task):
    rng, nodes = Random(4), range(12)
    costs = {tuple(rng.sample(nodes, 2)): rng.randrange(4) for _ in range(30)}
    shortest = {pair: (cost, 1) for pair, cost in costs.items()}
    for via, src, dst in product(nodes, repeat=3):
        if src != dst and (src, via) in shortest and (via, dst) in shortest:
            candidate = tuple(map(sum, zip(shortest[src, via], shortest[via, dst])))
            shortest[src, dst] = min(candidate, shortest.get((src, dst), candidate))
    edges = [(*pair, cost) for pair, cost in costs.items()]
    edges = make_dataframe(spark, "source bigint, target bigint, cost bigint", edges)
    result_df = graphs.shortest_paths(edges, edges_per_task)
    assert values(result_df) == sorted(
        (*pair, *path) for pair, path in shortest.items()
    )


def test_run_checks_reports_failure_count_per_check(spark):
    rows = [(1, "x"), (1, "y"), (None, None), (None, "z"), (9, "x")]
    df = make_dataframe(spark, "a int, b string", rows)
    quality_checks = [
        checks.NotNull("a"),
        checks.AcceptedValues("b", ("x", "y")),
        checks.InRange("a", 1, 9),
        checks.Unique(("a",)),
        checks.Unique(("a", "b")),
    ]
    assert values(checks.run_checks(df, quality_checks)) == [
        ("accepted_values", "b", 1, False),
        ("in_range", "a", 0, True),
        ("not_null", "a", 2, False),
        ("unique_combination", "a", 2, False),
        ("unique_combination", "a,b", 0, True),
    ]
