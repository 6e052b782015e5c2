import numpy as np
import pytest

from flockmap.operators.components import label_components


def reference_component_labels(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("links_per_part", [40, 1_000_000])
def test_connected_components_are_labeled_by_min_node_id(spark, links_per_part):
    rng = np.random.default_rng(0)
    chain = rng.permutation(60).tolist()
    graphs = [
        [*zip(chain, chain[1:]), (70, 70)],
        rng.integers(-100, 100, (110, 2)).tolist(),
        [(hub, spoke) for hub in (-5, 2**62) for spoke in range(40)],
    ]
    edge_rows = [
        (graph_id, *edge) for graph_id, edges in enumerate(graphs) for edge in edges
    ]
    edges_df = spark.createDataFrame(edge_rows, "graph int, node long, other long")
    labels = [reference_component_labels(edges) for edges in graphs]
    expected = [
        (graph_id, src, dst, labels[graph_id][src]) for graph_id, src, dst in edge_rows
    ]
    assert sorted(
        map(tuple, label_components(edges_df, links_per_part).collect())
    ) == sorted(expected)


def test_empty_edge_list_returns_no_rows(spark):
    assert label_components(
        spark.createDataFrame([], "graph int, node long, other long")
    ).isEmpty()
