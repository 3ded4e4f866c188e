"""Test that graph queries return the same rows when the graph exceeds the single-task limit."""

import pytest

from pinglake.operators import graphs
from pinglake.queries import QUERIES
from tests.support import assert_same_table

GRAPH_QUERIES = (
    "stop_clusters",
    "congestion_events",
    "vehicle_identity_groups",
    "network_travel_times",
)


@pytest.mark.parametrize("name", GRAPH_QUERIES)
def test_distributed_joins_match_single_task_result(spark, data_dir, monkeypatch, name):
    expected = QUERIES[name](spark, data_dir).toArrow()
    assert expected.num_rows > 0
    for algorithm in (graphs.connected_components, graphs.shortest_paths):
        monkeypatch.setattr(algorithm, "__defaults__", (0,))
    assert_same_table(QUERIES[name](spark, data_dir).toArrow(), expected)
