"""Connected components and shortest paths.

Both use iterative joins, salted to avoid skew from high-degree nodes or giant components, and
truncate lineage after every iteration. Both switch to an in-memory algorithm when the edge count
is, or has become, small enough for a single task.
"""

import heapq
import sys
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from itertools import product

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.operators.skew import salted_join
from pinglake.session import Steps, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000

AdjacencyList = Mapping[Hashable, Sequence[tuple[Hashable, float]]]


def build_adjacency_list(
    links: Iterable[tuple[Hashable, Hashable, float]],
) -> AdjacencyList:
    """Map each node to the (target, cost) pairs of its outgoing edges."""
    adjacency = defaultdict(list)
    for source, target, cost in links:
        adjacency[source].append((target, cost))
    return adjacency


def single_source_dijkstra(
    adjacency: AdjacencyList, source: Hashable
) -> dict[Hashable, tuple]:
    """Return (minimum cost, hops, predecessor) per reachable node, breaking ties by fewest hops."""
    settled, queue = {}, [(0, 0, source, source)]
    while queue:
        cost, hops, node, predecessor = heapq.heappop(queue)
        if node in settled:
            continue
        settled[node] = (cost, hops, predecessor)
        for target, edge_cost in adjacency.get(node, ()):
            if target not in settled:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target, node))
    return settled


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (a, b), label each non-isolated `node` with its `component` (a member's id).

    Each iteration contracts every node into its lowest-hash neighbour, which removes a constant
    fraction of the nodes even on long paths (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    with Steps(edges.sparkSession) as steps:
        edges, contractions = steps.store(_normalize_edges(edges)), []
        while edges.count() > edges_per_task:
            parents = steps.store(_find_min_neighbours(edges, seed=len(contractions)))
            contractions.append(parents)
            for endpoint, other in (("a", "b"), ("b", "a")):
                remapped = salted_join(
                    edges, parents.toDF(endpoint, "parent"), [endpoint], by=other
                )
                remapped = remapped.select(F.col("parent").alias(endpoint), other)
                previous_edges = edges
                edges = steps.store(
                    remapped.distinct()
                    if endpoint == "a"
                    else _normalize_edges(remapped)
                )
                steps.free(previous_edges)

        labels = _label_small_graph(edges)
        for parents in reversed(contractions):
            parent_labels = steps.store(labels).toDF("parent", "component")
            component = F.coalesce("component", "parent").alias("component")
            labels = salted_join(
                parents, parent_labels, ["parent"], by="node", how="left"
            )
            labels = labels.select("node", component)
        return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where("a <> b").distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    return (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.min(F.least(sort_key("a"), sort_key("b")))["node"].alias("parent"))
    )


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Label each node with its component's minimum node id, so task retries are deterministic."""

    def union_find(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent = {}

        def find_root(node: Hashable) -> Hashable:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for pdf in pdfs:
            for a, b in zip(pdf["a"], pdf["b"]):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        if parent:
            yield pd.DataFrame(
                {"node": list(parent), "component": list(map(find_root, parent))}
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInPandas(
        union_find, f"node {node_type}, component {node_type}"
    )


def label_connected_cells(cells: DataFrame) -> DataFrame:
    """Add a `group` label to distinct cells of an integer grid with one column per dimension.

    Cells at most one step apart in every dimension are adjacent; groups are connected components.
    """
    dimensions = cells.columns

    def node_id(offset: Sequence[int]) -> Column:
        return F.concat_ws(
            ",", *[F.col(name) + delta for name, delta in zip(dimensions, offset)]
        )

    origin = (0,) * len(dimensions)
    offsets = [
        offset
        for offset in product((-1, 0, 1), repeat=len(dimensions))
        if offset > origin
    ]
    nodes = materialize(cells.withColumn("node", node_id(origin)))
    edges = nodes.select("node", F.explode(F.array(*map(node_id, offsets)))).toDF(
        "a", "b"
    )
    edges = edges.join(nodes.select(F.col("node").alias("b")), "b", "left_semi")
    labelled_df = nodes.join(connected_components(edges), "node", "left")
    return labelled_df.select(
        *dimensions, F.coalesce("component", "node").alias("group")
    )


def shortest_paths(links: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return the minimum `cost` and its hop count (`links`) for each reachable pair of nodes.

    The input is directed edges (source, target, cost). Nodes must be integers and costs must be
    non-negative integers. Ties on cost are broken by fewest hops.
    """
    links = materialize(links.select("source", "target", "cost"))
    algorithm = (
        _run_dijkstra_per_source
        if links.count() <= edges_per_task
        else _relax_until_convergence
    )
    return algorithm(links).where("source <> target")


def _run_dijkstra_per_source(links: DataFrame) -> DataFrame:
    sc = links.sparkSession.sparkContext
    broadcast_adjacency = sc.broadcast(build_adjacency_list(links.collect()))

    def find_paths(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            for source in pdf["source"]:
                reachable = single_source_dijkstra(broadcast_adjacency.value, source)
                paths = [
                    (source, target, cost, hops)
                    for target, (cost, hops, _) in reachable.items()
                ]
                yield pd.DataFrame(paths, columns=["source", "target", "cost", "links"])

    sources = (
        links.select("source").repartition(sc.defaultParallelism, "source").distinct()
    )
    return sources.mapInPandas(
        find_paths, "source bigint, target bigint, cost bigint, links bigint"
    )


def _relax_until_convergence(links: DataFrame) -> DataFrame:
    """Extend the paths improved in the previous iteration by one edge until no path improves."""
    next_edges = links.toDF("target", "next", "step")
    candidates = links.withColumns(
        {"links": F.lit(1).cast("bigint"), "is_new": F.lit(True)}
    )
    best_path = F.min(F.struct("cost", "links", "is_new")).alias("best")
    with Steps(links.sparkSession) as steps:
        previous_paths = []
        while True:
            paths = candidates.groupBy("source", "target").agg(best_path)
            paths = steps.store(paths.select("source", "target", "best.*"))
            steps.free(*previous_paths)
            previous_paths = [paths]
            frontier = paths.where("is_new")
            if frontier.isEmpty():
                return materialize(paths.drop("is_new"))
            extended = salted_join(
                frontier, next_edges, ["target"], by="source"
            ).selectExpr(
                "source",
                "next AS target",
                "cost + step AS cost",
                "links + 1 AS links",
                "is_new",
            )
            candidates = paths.withColumn("is_new", F.lit(False)).unionByName(extended)
