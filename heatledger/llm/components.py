"""Connected components of a graph given as an edge list over integer nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.session import checkpointed

EDGE_SCHEMA = "node bigint, root bigint"


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``n_nodes - 1`` to the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, omitting the roots.

    ``edges`` has the same two columns and is undirected. Each task first contracts its partition
    into stars. Rounds of large-star and small-star (Kiveris et al., 2014) then merge the stars
    using aggregations and joins, so there is no limit on component size.
    """
    edges = checkpointed(edges)
    partitioned = edges.repartition(edges.count() // links_per_task + 1)
    stars = checkpointed(partitioned.mapInArrow(_contract_partition, EDGE_SCHEMA))
    while not _are_disjoint_stars(stars):
        stars = checkpointed(_small_star(_large_star(stars)))
    return stars


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        [batch["node"].to_numpy(), batch["root"].to_numpy()] for batch in batches
    ]:
        nodes, node_idx = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *node_idx.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints = stars.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_leaf)"
    )
    conflicts = endpoints.groupBy("vertex").agg(
        (F.max("is_leaf") & (F.count("*") > 1)).alias("tangled")
    )
    return conflicts.filter("tangled").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(F.least("node", "root")).alias("least")
    )
    # Rebalancing adds a separate shuffle, so Spark can split a join skewed by high-degree nodes.
    return edges.join(min_neighbours.hint("rebalance"), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, root)"
    )
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("root > node")
        .selectExpr("root AS node", "least AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    new_edges = _with_min_neighbour(edges).selectExpr(
        "explode(array(node, root)) AS node", "least AS root"
    )
    return new_edges.filter("node != root").distinct()
