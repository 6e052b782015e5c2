from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from flockmap.llm import queries
from flockmap.llm.learned_partitions import (
    partition_graph,
    normalize_vectors,
    fit_router,
    build_neighbor_graph,
)
from flockmap.llm.vector_search import PartitionIndex, select_valid_vectors
from flockmap.queries.tables import read_table
from flockmap.sources.models import create_small_dataframe


def generate_clustered_vectors(n_rows, n_clusters, width=12):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(n_clusters, width))
    return centers[np.arange(n_rows) % n_clusters] + 0.2 * rng.normal(
        size=(n_rows, width)
    )


def create_embeddings_df(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    extra_columns = dict.fromkeys(["id", "vector", "score"], F.lit(0))
    return select_valid_vectors(df.withColumns(extra_columns), "vec_id", "embedding")


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    expected = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        expected += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return expected


def recall(actual, expected):
    pairs = [{(row[0], row[2], row[3]) for row in rows} for rows in (actual, expected)]
    assert len(actual) == len(expected)
    return len(pairs[0] & pairs[1]) / len(pairs[1])


@pytest.mark.parametrize("n_parts", [5, 8])
def test_partitions_are_balanced_and_learnable_with_low_edge_cut(n_parts):
    points = normalize_vectors(generate_clustered_vectors(2001, 40))
    neighbors = build_neighbor_graph(points, 12)
    partition_ids = partition_graph(points, neighbors, n_parts)
    assert np.ptp(np.bincount(partition_ids, minlength=n_parts)) <= 1
    predicted_ids = fit_router(points, n_parts).ranking(points)[:, 0]
    assert np.mean(partition_ids[neighbors] == partition_ids[:, None]) > 0.9
    assert np.mean(predicted_ids[neighbors] == predicted_ids[:, None]) > 0.8


def test_few_probes_reach_target_recall_on_clustered_vectors(spark):
    points = generate_clustered_vectors(3000, 30) * np.random.default_rng(1).uniform(
        0.8, 1.2, (3000, 1)
    )
    vectors_df = create_embeddings_df(spark, list(enumerate(points.tolist())))
    index = PartitionIndex.build(vectors_df, 16, sample_rows=1000)
    n_probes = index.probes_for(10)
    assert n_probes <= 6 and index.sizes.sum() == 3000
    actual = index.search(vectors_df.filter("id < 200"), 10, n_probes).collect()
    assert (
        recall(actual, brute_force_knn(dict(enumerate(points)), range(200), 10)) >= 0.9
    )


def test_probing_all_partitions_is_exact_with_ties_skew_and_edge_cases(spark):
    points = generate_clustered_vectors(150, 6, width=4)
    points[::3] = points[0]
    valid_vectors = dict(enumerate(points.tolist())) | {
        -5: [1e150, 0, 0, 0],
        200: [1.0, 2.0, 0.0, 0.0],
    }
    rows = list((valid_vectors | {200: [1.0, 2.0]}).items())
    rows += [(7, valid_vectors[7]), (8, [99.0] * 4), (None, valid_vectors[1])]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf")] * 9,
    ]
    vectors_df = create_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 300)])
    index = replace(PartitionIndex.build(vectors_df, 5), tile_rows=32)
    actual = index.search(vectors_df, 7, n_probes=5).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_knn(valid_vectors, valid_vectors, 7)
    )


@pytest.mark.parametrize("n_rows", [0, 1, 12])
def test_small_tables_return_all_candidates(spark, n_rows):
    points = dict(enumerate(generate_clustered_vectors(n_rows, 4).tolist()))
    vectors_df = create_embeddings_df(spark, points.items())
    index = PartitionIndex.build(vectors_df, 4)
    actual = index.search(vectors_df, 20, index.probes_for(20, recall=0.1)).collect()
    assert sorted(map(tuple, actual)) == brute_force_knn(points, points, 20)


def test_job_reaches_90_percent_recall(spark, study):
    rows = read_table(spark, study, "embeddings").collect()
    vectors = {row.vec_id: row.embedding for row in rows if row.embedding}
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    result_df = queries.nearest_embeddings(spark, study)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert recall(result_df.collect(), expected) >= 0.9
