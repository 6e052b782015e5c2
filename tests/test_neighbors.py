"""Tests for the k-NN join against brute force, covering ties, duplicates and skewed cells."""

import re
import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from flockmap.functions.arrays import matrix_to_list_array
from flockmap.functions.distances import NAN_EUCLIDEAN, METRICS, Metric, right_factor
from flockmap.functions.vectors import vectors_from_array
from flockmap.operators.blocks import deal_slots
from flockmap.operators.embedding import EmbeddingModel
from flockmap.operators.neighbors import (
    NeighborIndex,
    SearchSizes,
    nearest_neighbors,
    ranked_neighbors,
    search,
    search_donors,
    search_index,
)
from flockmap.operators.neighbors.scan import BlockScan, MissingPositions, Hits
from flockmap.session import checkpoint, shared_folder
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    generate_blobs,
    to_sorted_pandas,
    generate_ids,
    shuffle_and_repartition,
    create_vectors_df,
)

SMALL_SEARCH_SIZES = SearchSizes(cell_rows=80, block_rows=60, query_rows=400)


def generate_edge_case_points():
    """Return tie-prone signed integer points with zero, constant, outlier and duplicate vectors."""
    rng = np.random.default_rng(0)
    points = generate_blobs(1500, 5, spread=3.0)[0].round() * (
        rng.random((1500, 5)) < 0.8
    )
    points[rng.random(1500) < 1 / 3] = [1, 0, 2, 0, -1]
    points[10:14], points[20:23], points[30] = 0.0, 0.1, 1e6
    return points


def assert_matches_brute_force(neighbors_df, points, k, metric="euclidean"):
    actual = to_sorted_pandas(ranked_neighbors(neighbors_df), "id", "neighbor_rank")
    indices, distances = brute_force.find_nearest_neighbors(points, k, metric)
    assert np.array_equal(
        actual.neighbor_id, generate_ids(len(points))[indices].ravel()
    )
    np.testing.assert_allclose(
        actual.distance, distances.ravel(), rtol=1e-12, atol=1.1e-9
    )


@pytest.mark.parametrize("name", METRICS)
def test_neighbors_match_brute_force(spark, name):
    points = generate_edge_case_points()
    neighbors_df = nearest_neighbors(
        create_vectors_df(spark, points), 7, Metric(name, p=3), sizes=SMALL_SEARCH_SIZES
    )
    assert_matches_brute_force(neighbors_df, points, 7, name)


def test_neighbors_are_exact_with_large_offset_and_large_blocks(spark):
    points = 1e7 + generate_blobs(6000, 3)[0]
    assert_matches_brute_force(
        nearest_neighbors(create_vectors_df(spark, points), 15), points, 15
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 9])
def test_neighbor_count_is_capped_by_available_rows(spark, n_rows):
    rows = nearest_neighbors(
        create_vectors_df(spark, np.ones((n_rows, 3))), 15
    ).collect()
    assert [len(row.neighbors) for row in rows] == [n_rows - 1] * n_rows


def test_queries_return_corpus_neighbors_with_passthrough_columns(spark):
    corpus, groups = generate_blobs(900, 4)
    queries = np.vstack(
        [generate_blobs(50, 4, seed=1)[0], np.tile(corpus[5], (900, 1))]
    )
    neighbors_df = nearest_neighbors(
        create_vectors_df(spark, corpus, group=groups),
        3,
        queries=create_vectors_df(spark, queries),
        carry=["group"],
        sizes=SMALL_SEARCH_SIZES,
    )
    actual = to_sorted_pandas(
        neighbors_df.selectExpr(
            "id", "neighbors.id AS ids", "neighbors.group AS groups"
        )
    )
    expected = np.argsort(brute_force.distances(queries, corpus), axis=1)[:, :3]
    assert np.array_equal(np.stack(actual.ids), generate_ids(900)[expected])
    assert np.array_equal(np.stack(actual.groups), groups[expected])


def test_saved_index_shuffles_only_required_blocks_for_small_batch(
    spark, tmp_path, monkeypatch
):
    # With only two top-level cells, the blocks come from trees fitted on the executors.
    monkeypatch.setattr("flockmap.operators.neighbors.index.MAX_CELLS", 2)
    corpus = generate_blobs(4000, 3)[0]
    built_index = NeighborIndex.build(
        create_vectors_df(spark, corpus), 5, sizes=SearchSizes(100, 200)
    )
    built_index.save(spark, str(tmp_path))
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    block_dfs, rows_of = [], NeighborIndex.rows_of

    def spy_rows_of(index, requested_blocks):
        block_dfs.append(rows_of(index, requested_blocks))
        return block_dfs[-1]

    monkeypatch.setattr(NeighborIndex, "rows_of", spy_rows_of)
    queries = corpus[:2] + 0.01
    neighbors_df = search_index(
        NeighborIndex.load(spark, str(tmp_path)), create_vectors_df(spark, queries)
    )
    expected = np.argsort(brute_force.distances(queries, corpus), axis=1)[:, :5]
    actual = to_sorted_pandas(ranked_neighbors(neighbors_df), "id", "neighbor_rank")
    assert np.array_equal(actual.neighbor_id, generate_ids(4000)[expected].ravel())
    assert built_index.blocks.n_slots > 30 and max(df.count() for df in block_dfs) < 800
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    }


def parse_shuffle_input_columns(capsys):
    """Return the input columns of each Exchange in the formatted plans captured from stdout."""
    return re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)


def test_index_build_shuffles_vectors_once(spark, monkeypatch, capsys):
    def explain_and_checkpoint(df, **kwargs):
        df.explain("formatted")
        return checkpoint(df, **kwargs)

    monkeypatch.setattr(
        "flockmap.operators.neighbors.index.checkpoint", explain_and_checkpoint
    )
    NeighborIndex.build(create_vectors_df(spark, generate_blobs(1000, 3)[0]), 5)
    (vector_shuffle_input,) = [
        columns
        for columns in parse_shuffle_input_columns(capsys)
        if "vector#" in columns
    ]
    assert "slot#" in vector_shuffle_input


def test_duplicate_vectors_do_not_cause_task_skew(spark, monkeypatch):
    max_slot_sizes = []

    def spy_deal_slots(df, *args):
        max_slot_sizes.append(
            df.groupBy("slot").count().selectExpr("max(count)").first()[0]
        )
        return deal_slots(df, *args)

    monkeypatch.setattr("flockmap.operators.neighbors.index.deal_slots", spy_deal_slots)
    points = generate_blobs(1500, 3)[0]
    points[::3] = points[0]
    index = NeighborIndex.build(
        create_vectors_df(spark, points), 5, sizes=SearchSizes(100, 400)
    )
    assert max_slot_sizes[0] <= 400 and index.rows.count() == 1005


@pytest.mark.parametrize("most_cells", [2, 100])
def test_search_does_not_shuffle_built_index_rows(
    spark, monkeypatch, capsys, most_cells
):
    monkeypatch.setattr("flockmap.operators.neighbors.index.MAX_CELLS", most_cells)
    corpus, groups = generate_blobs(2000, 3)
    corpus_df = create_vectors_df(spark, corpus, group=groups)
    sizes = SearchSizes(250, 600)
    index = NeighborIndex.build(corpus_df, 5, carry=["group"], sizes=sizes)
    search_index(index, create_vectors_df(spark, corpus[:50]), carry=["group"]).explain(
        "formatted"
    )
    shuffle_inputs = parse_shuffle_input_columns(capsys)
    assert shuffle_inputs and not any("group#" in columns for columns in shuffle_inputs)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_built_and_loaded_index_donors_match_with_skew_and_null_or_duplicate_ids(
    spark, folder
):
    values = generate_points_with_missing(300)
    donors_df = create_vectors_df(spark, values)
    null_id_df = create_vectors_df(spark, values[5:6] + 0.01).selectExpr(
        "bigint(NULL) AS id", "vector"
    )
    donors_df = donors_df.union(donors_df.where("id % 4 = 0")).union(null_id_df)
    queries_df = create_vectors_df(spark, [*values[-50:], *[values[5]] * 300]).union(
        null_id_df
    )
    built_index = NeighborIndex.build(
        donors_df, 5, Metric(NAN_EUCLIDEAN), sizes=SearchSizes(80, 400, 90)
    )
    built_index.save(spark, folder)
    built_results, loaded_results = (
        sorted(map(str, search_donors(index, queries_df, range(6)).collect()))
        for index in (built_index, NeighborIndex.load(spark, folder))
    )
    assert built_results == loaded_results and any(
        "id=None" in row for row in built_results
    )


def generate_separated_points():
    """Return points at four well-separated levels on the first axis, with noise on the others."""
    points = np.random.default_rng(0).normal(0, 0.1, (1200, 3)).round(2)
    points[:, 0] = 10 * (np.arange(1200) % 4)
    return points


@pytest.mark.parametrize("most_cells", [1, 100])
def test_search_radius_stays_small_for_queries_just_above_discrete_level(
    spark, monkeypatch, most_cells
):
    monkeypatch.setattr("flockmap.operators.neighbors.index.MAX_CELLS", most_cells)
    max_radii = []
    blocks_in_reach = NeighborIndex.blocks_in_reach

    def spy_blocks_in_reach(index, probes_df, slack):
        max_radii.append(probes_df.selectExpr("max(limit)").first()[0])
        return blocks_in_reach(index, probes_df, slack)

    monkeypatch.setattr(NeighborIndex, "blocks_in_reach", spy_blocks_in_reach)
    points_df = create_vectors_df(spark, generate_separated_points())
    index = NeighborIndex.build(points_df, 5, sizes=SearchSizes(100, 400))
    queries_df = create_vectors_df(
        spark, generate_separated_points()[:40] + [1e-3, 0, 0]
    )
    EmbeddingModel(points_df, 5, saved_index=index).neighbors(queries_df, carry=())
    assert max_radii[0] < 1


def test_midpoint_splits_preserve_neighbors_with_null_or_duplicate_ids(spark):
    points_df = create_vectors_df(spark, generate_separated_points())
    null_id_df = points_df.where("id % 50 = 0").selectExpr(
        "bigint(NULL) AS id", "vector"
    )
    corpus_df = points_df.union(points_df.where("id % 4 = 0")).union(null_id_df)
    index = NeighborIndex.build(corpus_df, 5, sizes=SearchSizes(100))
    offsets = np.tile([0, 1e-9, 5, -5, 1e6], 20)[:, None] * [1, 0, 0]
    queries_df = create_vectors_df(spark, generate_separated_points()[:100] + offsets)
    original_results, midpoint_results = (
        sorted(search_index(variant, queries_df).select("id", "neighbors").collect())
        for variant in (index, index.cut_midway())
    )
    assert original_results == midpoint_results and len(midpoint_results) == 100
    assert search_index(index.cut_midway(), queries_df.limit(0)).isEmpty()


@pytest.mark.parametrize("name", ["jaccard", "cosine", "correlation"])
def test_index_keeps_at_most_k_metric_equivalent_vectors(spark, name):
    multiples = np.arange(1, 200)[:, None] * [1.0, 0.0, 4.0]
    index = NeighborIndex.build(
        create_vectors_df(spark, [*multiples, [1, 1, 0]]), 3, Metric(name)
    )
    assert sorted(row.id for row in index.rows.collect()) == list(
        generate_ids(200)[[0, 1, 2, -1]]
    )


@pytest.mark.parametrize("name", ["jaccard", "braycurtis"])
def test_count_vector_candidate_fraction_decreases_with_corpus_size(name):
    rng = np.random.default_rng(0)
    metric = Metric(name)
    candidate_fractions = []
    profiles = rng.dirichlet(np.full(40, 0.5), 8)[rng.integers(0, 8, 32_000)]
    points = metric.prepare(rng.poisson(profiles * rng.lognormal(5, 0.7, (32_000, 1))))
    for n_rows in (2_000, 32_000):
        block = BlockScan(points[:, :n_rows], 15, metric, slack=1.0)
        limits = np.sort(metric.estimates(points[:, :50], block.points))[:, 15]
        query_indices, _, _ = block.boxes.in_reach(points[:, :50], limits, metric)
        candidate_fractions.append(len(query_indices) / 50 / len(block.patches))
    assert candidate_fractions[1] < 0.6 * candidate_fractions[0]


def test_approximate_search_is_bounded_by_slack_and_independent_of_input_order(spark):
    points = generate_blobs(1500, 8)[0]
    points_df = create_vectors_df(spark, points)
    result_df, shuffled_result_df = (
        ranked_neighbors(nearest_neighbors(df, 10, slack=3.0, sizes=SMALL_SEARCH_SIZES))
        for df in (points_df, shuffle_and_repartition(points_df))
    )
    assert_same_rows(result_df, shuffled_result_df)
    distances = (
        to_sorted_pandas(result_df, "id", "neighbor_rank")
        .distance.to_numpy()
        .reshape(-1, 10)
    )
    assert (distances <= 3.0 * brute_force.find_nearest_neighbors(points, 10)[1]).all()


def test_vectors_from_array_drops_invalid_vectors(spark):
    arrays_ = [
        [1.0, 2.0],
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0] * 3,
    ]
    df = spark.createDataFrame(enumerate(arrays_), "n int, values array<double>")
    assert vectors_from_array(df, "n", "values", 2).collect() == [(0, [1.0, 2.0])]


def test_unknown_metric_raises():
    with pytest.raises(ValueError, match="Unknown metric 'mahalanobis'"):
        Metric("mahalanobis")


@settings(max_examples=400, deadline=None, database=None)
@given(
    name=st.sampled_from([*METRICS, NAN_EUCLIDEAN]),
    rows=arrays(
        float, (5, 3), elements=st.integers(-3, 3) | st.floats(-1e3, 1e3, width=32)
    ),
)
def test_distance_bounds_never_prune_true_neighbors(name, rows):
    metric = Metric(name, p=3)
    query, candidates = np.split(metric.prepare(rows), [1], axis=1)
    distances = metric.between(query, candidates)
    bounding_box = candidates.min(axis=1, keepdims=True), candidates.max(
        axis=1, keepdims=True
    )
    assert metric.within(metric.to_box(query, *bounding_box), distances).all()
    assert metric.within(metric.estimates(query, candidates)[0], distances).all()
    assert (
        metric.screen(query.repeat(len(distances), axis=1), candidates, distances)
        .diagonal()
        .all()
    )


def generate_points_with_missing(n_rows):
    """Return points rounded to force ties, with one sparse feature and one set in only 3 rows."""
    rng = np.random.default_rng(8)
    values = (rng.normal(size=(n_rows, 6)) * [1, 5, 2, 1, 3, 1]).round(1)
    values[rng.random(values.shape) < [0.05, 0.1, 0.3, 0.5, 0.99, 0]] = np.nan
    values[3:, 5] = values[-1] = np.nan
    return values


def test_single_scan_finds_exact_donors_for_all_missing_values():
    values = generate_points_with_missing(3000)
    metric = Metric(NAN_EUCLIDEAN, decimals=6)
    queries = values[-300:]
    missing = MissingPositions(*np.nonzero(np.isnan(queries)))
    block = BlockScan(metric.prepare(values), 5, metric, slack=1.0)
    hits = block.donors(
        metric.prepare(queries), np.full(len(missing.query), np.inf), missing
    )
    distances = brute_force.distances(queries, values, NAN_EUCLIDEAN).round(6)
    for missing_idx, (query_idx, feature_idx) in enumerate(zip(*missing)):
        order = np.argsort(distances[query_idx], kind="stable")
        valid_donors = order[
            ~np.isnan(distances[query_idx, order] + values[order, feature_idx])
        ]
        assert hits.row[hits.query == missing_idx].tolist() == valid_donors[:5].tolist()


def test_batched_search_matches_unbatched_and_removes_intermediate_files(
    spark, monkeypatch
):
    df = create_vectors_df(spark, generate_points_with_missing(400))
    index = NeighborIndex.build(df, 5, Metric(NAN_EUCLIDEAN), sizes=SearchSizes(80))
    unbatched_df = search_donors(index, df, range(6), slack=3.0)
    monkeypatch.setattr("flockmap.operators.neighbors.search.QUERIES_PER_TURN", 210)
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    paths_before = set(shared_dir.iterdir())
    assert_same_rows(search_donors(index, df, range(6), slack=3.0), unbatched_df)
    new_prefixes = [
        path.name.partition("-")[0] for path in set(shared_dir.iterdir()) - paths_before
    ]
    assert new_prefixes == ["neighbors"] * 2


def assert_few_distances_computed(metric_name, monkeypatch):
    rng = np.random.default_rng(0)
    metric = Metric(metric_name)
    element_counts, unrounded = [], Metric._unrounded
    rows = rng.poisson(rng.lognormal(1, 1.5, 40) * rng.lognormal(0, 1, (1500, 1))) * 1.0
    rows[:, 0], rows[:, 1], rows[:9] = rng.normal(size=1500), -rows[:, 1], 0.0
    points = metric.prepare(rows)
    distances = np.array([metric.between(query[:, None], points) for query in points.T])

    def spy_unrounded(metric, x, y):
        element_counts.append(np.broadcast(x, y).size)
        return unrounded(metric, x, y)

    monkeypatch.setattr(Metric, "_unrounded", spy_unrounded)
    hits = BlockScan(points, 7, metric, slack=1.0).nearest(
        points, np.full(1500, np.inf)
    )
    assert np.array_equal(hits.row, np.argsort(distances, kind="stable")[:, :7].ravel())
    assert sum(element_counts) < 0.1 * 40 * distances.size


def test_canberra_neighbors_are_exact_with_few_distance_computations(monkeypatch):
    assert_few_distances_computed("canberra", monkeypatch)


def test_hamming_neighbors_are_exact_with_few_distance_computations(monkeypatch):
    assert_few_distances_computed("hamming", monkeypatch)


def test_scan_memory_is_bounded_when_all_distances_tie():
    metric = Metric("braycurtis")
    points = metric.prepare(np.eye(256)[:, :80])
    block = BlockScan(points, 15, metric, slack=1.0)
    queries = metric.prepare(np.zeros((512, 80)))
    tracemalloc.start()
    hits = block.nearest(queries, np.ones(512))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        np.array_equal(hits.row, np.tile(np.arange(80, 95), 512)) and peak_bytes < 30e6
    )


@pytest.mark.parametrize("name", ["euclidean", "jaccard", "braycurtis"])
def test_task_peak_memory_does_not_scale_with_query_count(monkeypatch, name):
    monkeypatch.setattr(search, "QUERIES_PER_BATCH", 1000)
    counts = np.random.default_rng(0).poisson(0.7, (12_000, 40))
    rows = pa.table(
        {
            "id": np.arange(12_000),
            "cell": np.zeros(12_000, np.int32),
            "vector": matrix_to_list_array(counts),
            "limits": matrix_to_list_array(np.zeros((12_000, 1))),
        }
    )
    task = search._SearchTask(3, Metric(name), 1.0, search._FIELDS)
    peak_bytes = []
    for n_queries in (3000, 12_000):
        tracemalloc.start()
        ids, _, neighbors = task.visit(0, rows[:n_queries], rows[::100])
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        nearest_ids = [neighbor["id"] for (neighbor,) in neighbors.to_pylist()]
        assert ids.to_pylist() == nearest_ids == list(range(0, n_queries, 100))
    assert peak_bytes[1] < 1.2 * peak_bytes[0]


def test_donor_search_reuses_right_factors_across_queries(monkeypatch):
    rng = np.random.default_rng(0)
    metric = Metric(NAN_EUCLIDEAN, decimals=6)
    factor_sizes = []
    points = rng.normal(1e6, 1, (6, 3000)).round(1)
    points[:, 0] = 1e9
    points[rng.random(points.shape) < 0.2] = np.nan
    queries = points[:, np.isnan(points).any(axis=0)][:, :300]
    missing = MissingPositions(*np.nonzero(np.isnan(queries.T)))
    distances = metric.between(queries[:, missing.query, None], points[:, None])
    distances[np.isnan(points[missing.position])] = np.nan
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :5]
    expected = nearest[~np.isnan(np.take_along_axis(distances, nearest, axis=1))]

    def spy_right_factor(offsets):
        factor_sizes.append(offsets.shape[1])
        return right_factor(offsets)

    monkeypatch.setattr(
        "flockmap.operators.neighbors.scan.right_factor", spy_right_factor
    )
    block = BlockScan(points, 5, metric, 1.0)
    for _ in range(2):
        hits = block.donors(queries, np.full(len(missing.query), np.inf), missing)
        assert np.array_equal(hits.row, expected)
    assert sum(factor_sizes) == 3000


def test_large_blocks_are_searched_in_separate_tasks(spark, monkeypatch):
    map_slot_pairs = search.map_slot_pairs
    slots_per_task = []

    def spy_map_slot_pairs(left, right, n_slots, *args, **kwargs):
        result_df = map_slot_pairs(left, right, n_slots, *args, **kwargs)
        slots_per_task.append(n_slots / result_df.rdd.getNumPartitions())
        return result_df

    monkeypatch.setattr(search, "map_slot_pairs", spy_map_slot_pairs)
    points = generate_blobs(1000, 5)[0]
    neighbors_df = nearest_neighbors(
        create_vectors_df(spark, points), 5, sizes=SearchSizes(query_rows=50)
    )
    assert_matches_brute_force(neighbors_df, points, 5)
    assert slots_per_task == [1, 1]


@pytest.mark.parametrize("name", ["euclidean", "cosine"])
def test_neighbor_search_reuses_right_factors_across_queries(monkeypatch, name):
    metric, factor_sizes = Metric(name), []
    points = metric.prepare(generate_blobs(3000, n_blobs=1)[0])
    distances = metric.between(points[:, :600, None], points[:, None])

    def spy_right_factor(offsets):
        factor_sizes.append(offsets.shape[1])
        return right_factor(offsets)

    for module in ("operators.neighbors.scan", "functions.distances"):
        monkeypatch.setattr(f"flockmap.{module}.right_factor", spy_right_factor)
    block = BlockScan(points, 5, metric, 1.0)
    for _ in range(2):
        hits = block.nearest(points[:, :600], np.sort(distances)[:, 9])
        assert np.array_equal(
            hits.row, np.argsort(distances, kind="stable")[:, :5].ravel()
        )
    assert sum(factor_sizes) == 3000


def assert_prefilter_is_tight_and_low_memory(metric_name, scale):
    metric = Metric(metric_name)
    counts = (
        np.random.default_rng(0).poisson(np.geomspace(0.1, 30, 40), (800, 40)) * scale
    )
    counts[[0, 700]] = 0
    x = metric.prepare(counts[:512])
    y = metric.prepare(counts)
    distances = np.stack([metric.between(query[:, None], y) for query in x.T])
    limits = np.sort(distances)[:, 15]
    tracemalloc.start()
    candidate_mask = metric.screen(x, y, limits)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert candidate_mask[distances <= limits[:, None]].all()
    assert not candidate_mask[distances > limits[:, None] + 1e-5].any()
    assert peak_bytes < 2.5 * distances.nbytes


@pytest.mark.parametrize("scale", [1, 1000, 0.37])
def test_bray_curtis_prefilter_is_tight_and_low_memory(scale):
    assert_prefilter_is_tight_and_low_memory("braycurtis", scale)


def test_bray_curtis_scan_compares_small_fraction_of_block(monkeypatch):
    rng = np.random.default_rng(0)
    metric = Metric("braycurtis")
    pair_counts, screen = [], Metric.screen
    profiles = rng.dirichlet(np.full(40, 0.5), 8)[rng.integers(0, 8, 8000)]
    points = metric.prepare(rng.poisson(profiles * rng.lognormal(5, 0.7, (8000, 1))))
    limits = np.sort(metric.estimates(points[:, :200], points))[:, 15]

    def spy_screen(metric, x, y, limits):
        pair_counts.append(x.shape[1] * y.shape[1])
        return screen(metric, x, y, limits)

    monkeypatch.setattr(Metric, "screen", spy_screen)
    BlockScan(points, 15, metric, slack=1.0).nearest(points[:, :200], limits)
    assert sum(pair_counts) / (200 * 8000) < 0.35


@pytest.mark.parametrize("scale", [1, 0.37, 5000, 1e9, -1])
def test_bray_curtis_neighbors_are_exact_with_zero_duplicate_and_extreme_counts(scale):
    rng = np.random.default_rng(0)
    metric = Metric("braycurtis")
    counts = rng.poisson(rng.lognormal(0, 1.5, (2500, 20))) * 1.0
    counts[::7] *= scale
    counts[:20], counts[20:50] = 0, counts[56]
    queries = metric.prepare(counts[:200])
    for points in map(metric.prepare, (counts, np.abs(counts))):
        distances = metric.between(queries[:, :, None], points[:, None])
        hits = BlockScan(points, 7, metric, slack=1.0).nearest(
            queries, np.full(200, np.inf)
        )
        assert np.array_equal(
            hits.row, np.argsort(distances, kind="stable")[:, :7].ravel()
        )


def test_jaccard_prefilter_is_tight_and_low_memory():
    assert_prefilter_is_tight_and_low_memory("jaccard", 1)


def test_block_partitioning_keeps_single_copy_in_memory():
    metric = Metric("jaccard")
    counts = np.random.default_rng(0).poisson(0.7, (20_000, 40))
    tracemalloc.start()
    block = BlockScan(metric.prepare(counts), 15, metric, slack=1.0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.7 * block.points.nbytes


def test_hits_are_ordered_by_query_then_distance_then_row():
    rng = np.random.default_rng(0)
    query = rng.choice([0, 1, 16_383], 5000)
    row = rng.permutation(262_144)[:5000]
    hits = Hits(query, row, rng.choice([0.0, 1e-9, 0.5, 1e300, np.inf], 5000))
    assert np.array_equal(
        hits.in_order(), hits.take(np.lexsort((row, hits.distance, query)))
    )
    assert not len(hits.take(row[:0]).in_order().row)
