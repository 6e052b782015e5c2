"""Connected components, each labeled with its smallest node id.

Nodes are hash-partitioned, and every edge points from its larger endpoint to its smaller. Two steps
alternate, based on the small-star and large-star of Kiveris et al. (2014): a partition *merges* the
edges of its nodes into trees, then uses *pointer jumping* to redirect incoming edges to their
ancestors. Neither step adds edges. Each tree has one leader per partition (Park et al., 2016), so
a giant component is never concentrated in the partition of its root.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmap.functions.arrays import hashed_uniform, indices_by_key, to_numpy
from flockmap.operators.blocks import Columns, block_count, map_slots
from flockmap.session import checkpoint

EDGES_PER_PARTITION = 1_000_000
_EDGE_SCHEMA = "graph int, slot int, node bigint, other bigint"


def find_edge_roots(nodes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each edge from ``nodes`` to ``others``."""
    node_ids, roots = find_node_roots(nodes, others)
    return roots[np.searchsorted(node_ids, nodes)]


def find_node_roots(
    nodes: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct node ids and the smallest node id in each one's component."""
    node_ids, endpoints = np.unique(
        np.concatenate([nodes, others]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, len(nodes))
    root = np.arange(len(node_ids))
    while not np.array_equal(*(endpoint_roots := root[endpoints])):
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        root = _resolve_roots(root)
    return node_ids, node_ids[root]


def connected_components(
    links: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return ``graph, node, component`` rows for an edge list of ``graph, node, other``.

    The smallest node of each component is omitted from the result.
    """
    ordered_endpoints = ("greatest(node, other) AS node", "least(node, other) AS other")
    edges = checkpoint(
        links.selectExpr("graph", *ordered_endpoints).filter("node != other").distinct()
    )
    n_parts = block_count(edges.count(), edges_per_partition)
    edges = edges.withColumn("slot", F.expr(f"int(pmod(xxhash64(node), {n_parts}))"))
    merge, jump = (
        partial(_apply_per_graph, step, n_parts)
        for step in (_merge_local_components, _jump_pointers)
    )
    while True:
        trees = map_slots(edges, n_parts, merge, _EDGE_SCHEMA)
        edges = checkpoint(
            map_slots(trees, n_parts, jump, f"{_EDGE_SCHEMA}, settled boolean")
        )
        if not edges.filter("NOT settled").count():
            return edges.selectExpr("graph", "node", "other AS component")


def label_components(
    links: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Add a ``component`` column to an edge list of ``graph, node, other``."""
    labeled = links.join(
        connected_components(links, edges_per_partition), ["graph", "node"], "left"
    )
    return labeled.withColumn("component", F.coalesce("component", "node"))


def _apply_per_graph(
    step: Callable[..., Columns], n_parts: int, slot: int, links: pa.Table
) -> Columns:
    nodes = to_numpy(links["node"])
    others = to_numpy(links["other"])
    results = []
    for graph, indices in indices_by_key(to_numpy(links["graph"])).items():
        columns = step(nodes[indices], others[indices], slot, n_parts)
        results.append([np.full(len(columns[0]), graph), *columns])
    return [np.concatenate(column) for column in zip(*results)]


def _merge_local_components(
    nodes: np.ndarray, others: np.ndarray, _: int, n_parts: int
) -> Columns:
    """Build root-leader-member trees and emit each tree edge to both endpoints' partitions."""
    node_ids, roots = find_node_roots(nodes, others)
    group_keys = np.searchsorted(node_ids, roots) * n_parts + _hash_partition(
        node_ids, n_parts
    )
    _, first_indices, group_indices = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    leaders = node_ids[first_indices[group_indices]]
    parents = np.where(node_ids == leaders, roots, leaders)
    nodes = node_ids[node_ids != roots]
    others = parents[node_ids != roots]
    src_partition = _hash_partition(nodes, n_parts)
    dst_partition = _hash_partition(others, n_parts)
    is_cross_partition = src_partition != dst_partition
    column_pairs = ((src_partition, dst_partition), (nodes, nodes), (others, others))
    return [np.concatenate([src, dst[is_cross_partition]]) for src, dst in column_pairs]


def _jump_pointers(
    nodes: np.ndarray, others: np.ndarray, slot: int, n_parts: int
) -> Columns:
    """Redirect edges that point into this partition to the highest locally known ancestor.

    The partition has converged when its nodes have one parent each and other partitions point
    only at roots.
    """
    nodes, others = np.unique(np.stack([nodes, others]), axis=1)
    node_ids, endpoints = np.unique(
        np.concatenate([nodes, others]), return_inverse=True
    )
    children, parents = endpoints.reshape(2, -1)
    src_is_local, dst_is_local = (
        _hash_partition(side, n_parts) == slot for side in (nodes, others)
    )
    parent = np.arange(len(node_ids))
    np.minimum.at(parent, children[src_is_local], parents[src_is_local])
    roots = node_ids[_resolve_roots(parent)[parents]]
    has_single_parent = len(np.unique(nodes[src_is_local])) == src_is_local.sum()
    converged = has_single_parent and np.array_equal(
        roots[~src_is_local], others[~src_is_local]
    )
    nodes, roots = nodes[dst_is_local], roots[dst_is_local]
    return [
        _hash_partition(nodes, n_parts),
        nodes,
        roots,
        np.full(len(nodes), converged),
    ]


def _resolve_roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def _hash_partition(nodes: np.ndarray, n_parts: int) -> np.ndarray:
    return (hashed_uniform(nodes, 1, 0)[:, 0] * n_parts).astype(np.int64) % n_parts
