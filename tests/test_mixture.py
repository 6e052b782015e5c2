"""Tests for Gaussian mixture fitting, prediction and model selection."""

import numpy as np
import pytest

from flockmap.functions.checks import ConvergenceError
from flockmap.operators.blocks import FAN_IN, RowBlocks
from flockmap.operators.mixture import (
    COVARIANCE_TYPES,
    Mixture,
    MixtureSettings,
    fit_mixture,
    fit_restarts,
    information_criteria,
    kmeans,
    kmeans_grouping,
    refit_mixtures,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    generate_blobs,
    to_sorted_pandas,
    shuffle_and_repartition,
    is_same_clustering,
    create_vectors_df,
)


def make_isotropic_mixture(covariance_type, *centers):
    k, n_dims = np.shape(centers)
    covariances = np.tile(np.eye(n_dims), (k, 1, 1))
    return Mixture(
        covariance_type, np.full(k, 1 / k), np.array(centers, float), covariances
    )


@pytest.mark.parametrize("covariance_type", COVARIANCE_TYPES)
def test_fit_recovers_true_clusters(spark, covariance_type):
    points, true_labels = generate_blobs(300)
    df = create_vectors_df(spark, points)
    fit = fit_mixture(df, 3, covariance_type)
    predictions = to_sorted_pandas(fit.mixture.predict(df))
    responsibilities, log_likelihood = brute_force.expectation(fit.mixture, points)
    assert fit.converged and is_same_clustering(predictions.cluster, true_labels)
    np.testing.assert_allclose(
        np.stack(predictions.probabilities), responsibilities, atol=1e-12
    )
    assert (
        fit.mean_log_likelihood
        == pytest.approx(log_likelihood)
        == predictions.log_likelihood.mean()
    )


@pytest.mark.parametrize("init", ["kmeans", "random"])
def test_fit_is_independent_of_row_order(spark, init):
    df = create_vectors_df(spark, generate_blobs(2000, 3)[0])
    settings = MixtureSettings(init, 3, max_iter=8)
    fit, shuffled_fit = (
        fit_mixture(input_df, 4, "full", settings)
        for input_df in (df, shuffle_and_repartition(df))
    )
    for expected, actual in zip(
        fit.mixture.flat_parameters(), shuffled_fit.mixture.flat_parameters()
    ):
        assert np.array_equal(expected, actual)


def test_fit_is_independent_of_block_count(spark):
    df = create_vectors_df(spark, generate_blobs(1200, 3)[0])
    default_blocks = RowBlocks.pack(df)
    small_blocks = RowBlocks.pack(df, most_rows=20)
    assert small_blocks.n_blocks > FAN_IN
    (default_fit,), (small_block_fit,) = (
        fit_restarts(blocks, [3], ["full"], MixtureSettings(n_init=1))
        for blocks in (default_blocks, small_blocks)
    )
    np.testing.assert_allclose(
        default_fit.mixture.covariances, small_block_fit.mixture.covariances, atol=1e-10
    )


def test_refit_matches_brute_force_with_empty_and_distant_components(spark):
    points = np.vstack([generate_blobs(900, 2, spread=2.0)[0], np.full((3, 2), 1e7)])
    initial_centers = ([0, 0], [1, 1], [1e7, 1e7 + 1], [-500, 500])
    models = {
        i: make_isotropic_mixture(cov_type, *initial_centers)
        for i, cov_type in enumerate(COVARIANCE_TYPES)
    }
    for model_id, fit in refit_mixtures(
        create_vectors_df(spark, points), models
    ).items():
        reference, n_iter, converged = brute_force.refit(models[model_id], points)
        assert (fit.n_iter, fit.converged) == (n_iter, converged)
        for actual, expected in zip(
            fit.mixture.flat_parameters(), reference.flat_parameters()
        ):
            np.testing.assert_allclose(actual, expected, rtol=1e-8, atol=1e-9)


def test_single_outlier_component_has_regularized_covariance(spark):
    points = np.vstack([generate_blobs(500, 3, n_blobs=2)[0], [[3e8, -1e8, 2e8]]])
    mixture = fit_mixture(create_vectors_df(spark, points)).mixture
    outlier_component = mixture.weights.argmin()
    np.testing.assert_allclose(
        mixture.covariances[outlier_component], 1e-6 * np.eye(3), atol=1e-10
    )


def test_kmeans_has_no_empty_clusters_when_sample_misses_rare_points(spark):
    points = np.zeros((40_000, 2))
    points[123], points[20_456] = (1, 0), (0, -2)
    cluster_sizes_df = (
        kmeans_grouping(create_vectors_df(spark, points)).groupBy("cluster").count()
    )
    assert sorted(row["count"] for row in cluster_sizes_df.collect()) == [1, 1, 39_998]


def test_predict_is_numerically_stable_for_distant_points(spark):
    mixture = make_isotropic_mixture("full", [0, 0], [1, 0], [1, 0])
    predictions = to_sorted_pandas(
        mixture.predict(create_vectors_df(spark, [[1e6, 0], [-1e6, 0], [0.5, 1e4]]))
    )
    assert list(predictions.cluster) == [1, 0, 0]
    expected = [[0, 0.5, 0.5], [1, 0, 0], [1 / 3] * 3]
    np.testing.assert_allclose(np.stack(predictions.probabilities), expected)
    assert np.isfinite(predictions.log_likelihood).all()


def test_save_and_load_preserves_predictions(spark, folder):
    df = create_vectors_df(spark, generate_blobs(60, 4)[0])
    mixture = fit_mixture(df, 2, "tied").mixture
    mixture.save(spark, folder)
    assert_same_rows(Mixture.load(spark, folder).predict(df), mixture.predict(df))


def test_fit_rejects_invalid_arguments(spark):
    df = create_vectors_df(spark, np.eye(2))
    with pytest.raises(ValueError, match="Unknown covariance type"):
        fit_mixture(df, 2, "banded")
    with pytest.raises(ValueError, match="Could not fit 3 components to 2 points"):
        fit_mixture(df, 3)


def test_kmeans_init_finds_small_outlier_clusters(spark):
    points = generate_blobs(30_000, 2, n_blobs=1)[0]
    points[-4:] = [[4000, 0], [4001, 0], [0, -3000], [0, -3001]]
    labels = to_sorted_pandas(kmeans_grouping(create_vectors_df(spark, points))).cluster
    assert is_same_clustering(labels, [0] * 29_996 + [1, 1, 2, 2])


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("flockmap.operators.mixture.kmeans.MAX_PASSES", 1)
    with pytest.raises(ConvergenceError, match="k-means"):
        kmeans_grouping(create_vectors_df(spark, generate_blobs(3000, 5, n_blobs=1)[0]))


def test_kmeans_init_sorts_only_top_k_candidates(monkeypatch):
    block = {"id": np.arange(5000), "vector": generate_blobs(5000)[0]}
    all_candidates = kmeans._sample_candidates({}, 5000, 3, (42, 0), 0, block)
    argsort, sort_lengths = np.argsort, []

    def argsort_spy(values, **kwargs):
        sort_lengths.append(values.shape[-1])
        return argsort(values, **kwargs)

    monkeypatch.setattr(np, "argsort", argsort_spy)
    assert np.array_equal(
        kmeans._sample_candidates({}, 35, 3, (42, 0), 0, block), all_candidates[:, :35]
    )
    assert (np.diff(all_candidates[..., 0]) >= 0).all() and max(sort_lengths) == 35


@pytest.mark.parametrize("n_distinct", [20_000, 30])
def test_kmeans_init_computes_distances_only_for_viable_candidates(
    monkeypatch, n_distinct
):
    points = np.resize(generate_blobs(n_distinct, 8, spread=2.0)[0], (20_000, 8))
    block = {"id": np.arange(20_000), "vector": points}
    centers = points[:35]
    weights = np.square(points[:, None] - centers).sum(axis=2).min(axis=1)
    with np.errstate(divide="ignore"):
        sampling_keys = (
            -np.log(kmeans.hashed_uniform(block["id"], 1, 42, 1))[:, 0] / weights
        )
    top_k = np.argsort(sampling_keys, kind="stable")[:35]

    evaluated_batches, nearest = [], kmeans._nearest
    monkeypatch.setattr(
        kmeans,
        "_nearest",
        lambda *args: evaluated_batches.append(args[1]) or nearest(*args),
    )
    (actual,) = kmeans._sample_candidates({0: centers[None]}, 35, 1, (42, 1), 0, block)
    np.testing.assert_allclose(
        actual, np.column_stack([sampling_keys, points])[top_k], rtol=1e-14
    )
    assert sum(map(len, evaluated_batches)) < 4000 or not weights.any()
