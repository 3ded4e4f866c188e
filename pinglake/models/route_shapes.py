"""Infer the route shape of each line and direction from vehicle tracks.

Spark aggregates all tracks into transition counts between grid cells. A route's transitions form a
graph whose size is bounded by the grid, and its shape is the path of short, frequent transitions
that covers the most traffic. Rare and long transitions stay in the graph at a higher cost.
"""

import math
import sys
from collections import Counter, defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.analytics.tracks import (
    MAX_GAP_SECONDS,
    MAX_PLAUSIBLE_SPEED,
    implied_speed,
    filter_in_service,
    steps,
)
from pinglake.operators.graphs import single_source_dijkstra, build_adjacency_list

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_PER_DEGREE = 400

# Shorter steps are GPS jitter from a stationary bus.
MIN_STEP_KM = 0.1

# A cell extends a shape only if it has this fraction of the route's mean traffic per cell.
MIN_RELATIVE_TRAFFIC = 0.25

_ROUTE_KEY = ("linha", "sentido")
_SHAPE_SCHEMA = "linha bigint, sentido string, point_no int, latitude double, longitude double, pings bigint"


def infer_route_shapes(pings: DataFrame) -> DataFrame:
    """Return the shape points of each line and direction in travel order, with ping counts."""
    return (
        _count_cell_transitions(pings)
        .groupBy(*_ROUTE_KEY)
        .applyInPandas(_trace_route, _SHAPE_SCHEMA)
    )


def _count_cell_transitions(pings: DataFrame) -> DataFrame:
    """Count the steps within trips by route, source cell and target cell."""

    def cell_id(prefix: str) -> Column:
        grid_coords = [
            F.col(prefix + axis) * CELLS_PER_DEGREE
            for axis in ("latitude", "longitude")
        ]
        return F.xxhash64(*map(F.floor, grid_coords))

    return (
        steps(filter_in_service(pings), *_ROUTE_KEY)
        .where("previous.linha = linha AND previous.sentido = sentido")
        .where((F.col("seconds") <= MAX_GAP_SECONDS) & (F.col("km") >= MIN_STEP_KM))
        .where(implied_speed() <= MAX_PLAUSIBLE_SPEED)
        .groupBy(
            *_ROUTE_KEY,
            cell_id("previous.").alias("source"),
            cell_id("").alias("target"),
        )
        .agg(
            F.count("*").alias("steps"),
            F.avg("km").alias("km"),
            F.array(F.avg("previous.latitude"), F.avg("previous.longitude")).alias(
                "start"
            ),
            F.array(F.avg("latitude"), F.avg("longitude")).alias("end"),
        )
    )


def _trace_route(route: tuple, moves: pd.DataFrame) -> pd.DataFrame:
    traffic = Counter()
    position_sums = defaultdict(float)
    edges = []
    for move in moves.sort_values(["source", "target"]).itertuples():
        for cell, position in ((move.source, move.start), (move.target, move.end)):
            traffic[cell] += move.steps
            position_sums[cell] += position * move.steps
        edges.append((move.source, move.target, move.km**2 / math.sqrt(move.steps)))

    min_traffic = MIN_RELATIVE_TRAFFIC * traffic.total() / len(traffic)
    scores = {cell: ping_count - min_traffic for cell, ping_count in traffic.items()}
    graph = build_adjacency_list(edges)
    reverse_graph = build_adjacency_list(
        (target, source, cost) for source, target, cost in edges
    )
    # Search from every unvisited high-traffic cell to cover each connected component.
    ends, visited = set(), set()
    for cell, ping_count in traffic.most_common():
        if ping_count > min_traffic and cell not in visited:
            paths = single_source_dijkstra(graph, cell)
            visited.update(paths)
            ends.add(_select_best_path(paths, scores)[0])
    starts = {
        _select_best_path(single_source_dijkstra(reverse_graph, end), scores)[0]
        for end in ends
    }
    candidates = [
        _select_best_path(single_source_dijkstra(graph, start), scores)[::-1]
        for start in sorted(starts)
    ]
    shape = max(candidates, key=lambda path: sum(scores[cell] for cell in path))
    return pd.DataFrame(
        (*route, point_no, *(position_sums[cell] / traffic[cell]), traffic[cell])
        for point_no, cell in enumerate(shape, start=1)
    )


def _select_best_path(
    paths: dict[int, tuple], cell_scores: dict[int, float]
) -> list[int]:
    """Return the highest-scoring shortest path from a single source, in reverse order."""
    path_scores = {}
    for cell, (_, _, predecessor) in paths.items():
        path_scores[cell] = path_scores.get(predecessor, 0) + cell_scores[cell]
    path = [max(path_scores, key=path_scores.get)]
    while (predecessor := paths[path[-1]][2]) != path[-1]:
        path.append(predecessor)
    return path
