"""Tests that mixture jobs converge under expectation-maximization and report correct scores."""

import numpy as np
import pytest

from flockmap.operators.mixture import COVARIANCE_TYPES, Mixture
from flockmap.queries import mixtures, reports, tables
from tests.support import brute_force
from tests.support.frames import (
    to_sorted_pandas,
    collect_feature_matrix,
    collect_vectors,
)


@pytest.fixture(scope="module")
def points(spark, study):
    return collect_vectors(tables.layout_vectors(spark, study))


def mixture_from_row(row, covariance_type):
    centers = row.centers.reshape(-1, 3)
    covariances = row.covariances.reshape(-1, 3, 3)
    return Mixture(covariance_type, row.weights, centers, covariances)


def compute_next_iteration_gain(mixture, points):
    responsibilities, log_likelihood = brute_force.expectation(mixture, points)
    updated_mixture = brute_force.maximization(
        mixture.covariance_type, points, responsibilities
    )
    return brute_force.expectation(updated_mixture, points)[1] - log_likelihood


def assert_converged_memberships(predictions, covariance_type, points):
    responsibilities = predictions.filter(like="prob_cluster_").to_numpy()
    np.testing.assert_allclose(responsibilities.sum(axis=1), 1)
    assert np.array_equal(predictions.cluster, responsibilities.argmax(axis=1))
    updated_mixture = brute_force.maximization(
        covariance_type, points, responsibilities
    )
    updated_responsibilities, log_likelihood = brute_force.expectation(
        updated_mixture, points
    )
    assert abs(updated_responsibilities - responsibilities).mean() < 0.01
    single_gaussian = brute_force.maximization(
        covariance_type, points, np.ones((len(points), 1))
    )
    assert log_likelihood > brute_force.expectation(single_gaussian, points)[1]


def assert_scores_match_reference(row, points):
    mixture = mixture_from_row(row, row.covariance_type)
    responsibilities, log_likelihood = brute_force.expectation(mixture, points)
    silhouette = brute_force.silhouette(points, responsibilities.argmax(axis=1))
    assert row.silhouette_score == pytest.approx(silhouette, abs=1e-9)
    n_free_params = brute_force.count_free_parameters(
        row.covariance_type, len(row.weights)
    )
    deviance = -2 * log_likelihood * len(points)
    assert row.bic == pytest.approx(
        deviance + n_free_params * np.log(len(points)), rel=1e-9
    )
    if hasattr(row, "aic"):
        assert row.aic == pytest.approx(deviance + 2 * n_free_params, rel=1e-9)


@pytest.mark.parametrize(
    ("job", "covariance_type"),
    [
        (mixtures.mixture_fit_full, "full"),
        (mixtures.mixture_fit_tied, "tied"),
        (mixtures.mixture_fit_diag, "diag"),
        (mixtures.mixture_fit_spherical, "spherical"),
    ],
)
def test_membership_probabilities_converge(spark, study, points, job, covariance_type):
    assert_converged_memberships(
        to_sorted_pandas(job(spark, study)), covariance_type, points
    )


def test_direct_clustering_converges_on_standardized_features(spark, study):
    samples_df = tables.sample_features(spark, study)
    values = collect_feature_matrix(samples_df, "sample_id", mixtures.DIRECT_FEATURES)
    centered = np.nan_to_num(values - np.nanmean(values, axis=0))
    predictions = to_sorted_pandas(mixtures.cluster_samples_directly(spark, study))
    assert_converged_memberships(predictions, "full", centered / centered.std(axis=0))


def test_kmeans_centers_converge(spark, study, points):
    assignments = to_sorted_pandas(mixtures.kmeans_start(spark, study))
    centers = (
        assignments.drop(columns="sample_id")
        .drop_duplicates()
        .set_index("cluster")
        .sort_index()
    )
    assert list(centers.index) == [0, 1, 2]
    nearest = brute_force.distances(centers.to_numpy(), points).argmin(axis=0)
    assert np.array_equal(assignments.cluster, nearest)
    means = [points[nearest == cluster].mean(axis=0) for cluster in range(3)]
    assert (
        np.square(centers.to_numpy() - means).sum() <= 1e-3 * points.var(axis=0).mean()
    )


def test_restart_log_likelihoods_match_brute_force(spark, study, points):
    restarts = to_sorted_pandas(mixtures.mixture_restarts(spark, study))
    assert list(restarts.restart_no) == list(range(10))
    assert list(np.flatnonzero(restarts.is_best)) == [
        restarts.mean_log_likelihood.argmax()
    ]
    for row in restarts.itertuples():
        mixture = mixture_from_row(row, "full")
        assert row.mean_log_likelihood == pytest.approx(
            brute_force.expectation(mixture, points)[1]
        )
        assert row.converged and compute_next_iteration_gain(mixture, points) < 0.01


def test_parameters_satisfy_covariance_type_constraints(spark, study, points):
    result = to_sorted_pandas(
        mixtures.mixture_parameters(spark, study), "covariance_type", "component"
    )
    models = {
        cov_type: Mixture(
            cov_type,
            rows.weight.to_numpy(),
            np.stack(rows.center),
            np.stack(rows.covariance).reshape(3, 3, 3),
        )
        for cov_type, rows in result.groupby("covariance_type")
    }
    assert sorted(models) == sorted(COVARIANCE_TYPES)
    for mixture in models.values():
        assert mixture.weights.sum() == pytest.approx(1)
        assert np.array_equal(mixture.covariances, mixture.covariances.swapaxes(1, 2))
        assert compute_next_iteration_gain(mixture, points) < 0.01
    tied, diag, spherical = (
        models[cov_type].covariances for cov_type in COVARIANCE_TYPES[1:]
    )
    assert (tied == tied[0]).all()
    assert (diag == diag * np.eye(3)).all()
    assert (spherical == spherical[:, :1, :1] * np.eye(3)).all()


def test_refitted_mixtures_match_brute_force(spark, study, points):
    result = to_sorted_pandas(
        mixtures.mixture_refit_saved(spark, study), "model_id", "component"
    )
    for model_id, saved_mixture in tables.saved_mixtures(spark, study).items():
        mixture, n_iter, converged = brute_force.refit(saved_mixture, points)
        rows = result[result.model_id == model_id]
        upper_triangle = mixture.covariances[:, *np.triu_indices(3)]
        expected = np.column_stack([mixture.weights, mixture.centers, upper_triangle])
        np.testing.assert_allclose(rows.loc[:, "weight":"cov33"], expected, atol=1e-8)
        assert set(zip(rows.n_iter, rows.converged)) == {(n_iter, converged)}


def test_scores_match_brute_force_for_both_init_methods(spark, study, points):
    result = to_sorted_pandas(mixtures.compare_init_methods(spark, study))
    assert sorted(result.covariance_type[result.init_method == "kmeans"]) == sorted(
        COVARIANCE_TYPES
    )
    assert set(result.init_method) == {"kmeans", "random"}
    for row in result.itertuples():
        assert_scores_match_reference(row, points)


def test_approximate_silhouette_is_close_to_exact(spark, study):
    exact_df = reports.silhouette_exact(spark, study)
    approx_df = reports.silhouette_approx(spark, study)
    assert tuple(approx_df.first()) == pytest.approx(tuple(exact_df.first()), abs=0.005)
