"""Connected components by iterative local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018). Each
task merges the nodes connected by its partition's edges, and the next iteration runs on the much smaller
contracted graph. The iteration count is logarithmic in the number of nodes, regardless of graph diameter.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
)

from wakeline.operators.distribution import skew_join
from wakeline.scratch import materialize
from wakeline.tasks import runs_in_tasks


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, component_size`` for undirected edges with bigint endpoints ``a`` and ``b``.

    A component is identified by its smallest node ID. Add a self-loop to include an isolated node.
    ``edges`` is read more than once, so pass a scan or a materialised result.
    """
    roots = find_component_roots(edges)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return skew_join(roots, components, ["root"]).drop("root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root``, where two nodes share a ``root`` if and only if they are connected."""
    root_mappings = []
    edges = edges.select("a", "b")
    while True:
        root_mappings.append(
            materialize(_find_local_roots(edges, seed=len(root_mappings)))
        )
        edges = materialize(_contract_edges(edges, root_mappings[-1]))
        if edges.isEmpty():
            break
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = roots.select(
            col("node").alias("root"), col("root").alias("later")
        )
        roots = skew_join(mapping, final_roots, ["root"], "left").select(
            "node", coalesce("later", "root").alias("root")
        )
    return materialize(roots) if root_mappings else roots


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    bidirectional_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    # Rebalancing evens out partition sizes and splits a high-degree node's edges across tasks.
    rebalanced = bidirectional_edges.hint("rebalance", "a")
    partition_roots = rebalanced.mapInArrow(
        partial(_find_partition_roots, seed), "node BIGINT, root BIGINT, rank BIGINT"
    )
    return partition_roots.groupBy("node").agg(min_by("root", "rank").alias("root"))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            skew_join(edges, roots.withColumnRenamed("node", endpoint), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("root", endpoint)
        )
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


@runs_in_tasks
def _find_partition_roots(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum-rank node reachable through this partition's edges."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    ranks, first_indices, inverse_indices = np.unique(
        _hash_rank(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes, (a, b) = endpoints[first_indices], inverse_indices.reshape(2, -1)

    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent], "rank": ranks[parent]})


def _hash_rank(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Rank nodes with a bijective hash (SplitMix64). Ranking by ID would converge slowly on a path of sorted IDs."""
    mixed = nodes.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)
