"""Batched shortest-path searches over a graph of grid cells."""

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    explode,
    lit,
    reverse,
    rint,
    size,
    stack,
    struct,
)

from wakeline.operators.distribution import (
    has_at_most_rows,
    get_min_row_per_key,
    skew_join,
)
from wakeline.scratch import materialize
from wakeline.tasks import runs_in_tasks

# Maximum number of edges to broadcast, at 48 bytes per edge.
BROADCAST_LINKS = 2_000_000

# Costs are rounded to multiples of this, so that sums are exact and ties do not depend on summation order.
_COST_STEP = 2.0**-36

_PATH_SCHEMA = "search BIGINT, node BIGINT, cost DOUBLE, path ARRAY<BIGINT>"
_PATH_ARROW_SCHEMA = pa.schema(
    {
        "search": pa.int64(),
        "node": pa.int64(),
        "cost": pa.float64(),
        "path": pa.list_(pa.int64()),
    }
)


def find_shortest_paths(
    edges: DataFrame, searches: DataFrame, broadcast_links: int = BROADCAST_LINKS
) -> DataFrame:
    """Return ``search, node, cost, path`` for the lowest-cost path to each reachable target of each search.

    ``edges`` holds undirected ``a, b, cost`` rows and ``searches`` holds ``search, sources, targets``, the last
    two being arrays of nodes. Both are read more than once. A cell graph scales with the sea area rather than
    the report count, so it normally has at most ``broadcast_links`` edges and is broadcast, with each task
    running one partition of the searches. A larger graph stays a DataFrame and is traversed by iterative joins.

    Both strategies return the same paths. Cost ties are broken by fewest hops, and then by the lower node ID
    at the first difference, comparing backwards from the target.
    """
    rounded_cost = rint(col("cost") / _COST_STEP) * _COST_STEP
    directed_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "next"),
        rounded_cost.alias("step"),
    )
    if not has_at_most_rows(edges, broadcast_links):
        return _bellman_ford(directed_edges, searches)
    sc = edges.sparkSession.sparkContext
    network = sc.broadcast(
        [
            column.to_numpy()
            for column in directed_edges.toArrow().sort_by("node").columns
        ]
    )
    partitioned_searches = searches.repartition(sc.defaultParallelism, "search")
    return partitioned_searches.mapInArrow(
        partial(_run_searches, network), _PATH_SCHEMA
    )


def _bellman_ford(directed_edges: DataFrame, searches: DataFrame) -> DataFrame:
    """Run Bellman-Ford, extending the paths improved in the previous iteration by one edge until convergence."""
    keys = ["search", "node"]
    sources = searches.select(
        "search", explode(array_distinct("sources")).alias("node")
    )
    best = sources.select(
        *keys,
        lit(0.0).alias("cost"),
        array("node").alias("path"),
        lit(True).alias("is_new"),
    )
    while not best.filter("is_new").isEmpty():
        candidates = skew_join(best.filter("is_new"), directed_edges, ["node"]).select(
            "search",
            "next",
            col("cost") + col("step"),
            array_append("path", col("next")),
            "is_new",
        )
        previous_best = best.withColumn("is_new", lit(False))
        sort_key = struct("cost", size("path"), reverse("path"), "is_new")
        best = materialize(
            get_min_row_per_key(previous_best.union(candidates), keys, sort_key)
        )
    targets = searches.select("search", explode("targets").alias("node"))
    return best.join(targets.hint("merge"), keys, "left_semi").drop("is_new")


@runs_in_tasks
def _run_searches(
    network: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    src_nodes, dst_nodes, edge_costs = network.value
    nodes, starts, counts = np.unique(src_nodes, return_index=True, return_counts=True)
    edge_slices = {
        node: slice(start, start + count)
        for node, start, count in zip(nodes.tolist(), starts.tolist(), counts.tolist())
    }

    def get_out_edges(node: int) -> Iterator[tuple[int, float]]:
        edge_slice = edge_slices.get(node, slice(0))
        return zip(dst_nodes[edge_slice].tolist(), edge_costs[edge_slice].tolist())

    for batch in batches:
        for search_id, sources, targets in zip(
            batch["search"].to_pylist(), batch["sources"], batch["targets"]
        ):
            results = _dijkstra(get_out_edges, sources.as_py(), set(targets.as_py()))
            yield pa.RecordBatch.from_pylist(
                [{"search": search_id, **row} for row in results], _PATH_ARROW_SCHEMA
            )


def _dijkstra(get_out_edges, sources: list[int], targets: set[int]) -> Iterator[dict]:
    best = {node: (0.0, 0, node) for node in sources}
    queue = sorted((0.0, 0, node) for node in best)
    while queue and targets:
        cost, hops, node = heapq.heappop(queue)
        if (cost, hops) > best[node][:2]:
            continue
        if node in targets:
            targets.remove(node)
            path = [node]
            for _ in range(hops):
                path.append(best[path[-1]][2])
            yield {"node": node, "cost": cost, "path": path[::-1]}
        for neighbor, edge_cost in get_out_edges(node):
            previous_best = best.get(neighbor, (np.inf,))
            candidate = (cost + edge_cost, hops + 1, node)
            if candidate < previous_best:
                best[neighbor] = candidate
                if candidate[:2] != previous_best[:2]:
                    heapq.heappush(queue, (*candidate[:2], neighbor))
