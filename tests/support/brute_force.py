"""Brute-force NumPy reference implementations that apply each operator's formulas over all pairs."""

import numpy as np

from flockmap.operators.mixture import Mixture


def _safe_divide(numerator, denominator, otherwise=0.0):
    safe_denominator = np.where(denominator == 0, 1, denominator)
    return np.where(denominator == 0, otherwise, numerator / safe_denominator)


def _cosine_distance(x, rows):
    row_norms = np.linalg.norm(rows, axis=1)
    x_norm = np.linalg.norm(x)
    return 1 - _safe_divide(
        rows @ x, row_norms * x_norm, otherwise=(row_norms == 0) & (x_norm == 0)
    )


def _center_rows(rows):
    return (rows - rows.mean(axis=-1, keepdims=True)) * (
        np.ptp(rows, axis=-1, keepdims=True) > 0
    )


def _nan_euclidean_distance(x, rows):
    n_observed = (~np.isnan(rows - x)).sum(axis=1)
    return np.sqrt(
        _safe_divide(len(x) * np.nansum((rows - x) ** 2, axis=1), n_observed, np.nan)
    )


DISTANCE_FUNCTIONS = {
    "euclidean": lambda x, rows: np.linalg.norm(rows - x, axis=1),
    "manhattan": lambda x, rows: np.linalg.norm(rows - x, 1, axis=1),
    "chebyshev": lambda x, rows: np.linalg.norm(rows - x, np.inf, axis=1),
    "minkowski": lambda x, rows: np.linalg.norm(rows - x, 3, axis=1),
    "cosine": _cosine_distance,
    "correlation": lambda x, rows: _cosine_distance(
        _center_rows(x), _center_rows(rows)
    ),
    "hamming": lambda x, rows: (rows != x).mean(axis=1),
    "jaccard": lambda x, rows: _safe_divide(
        ((rows != 0) ^ (x != 0)).sum(axis=1), ((rows != 0) | (x != 0)).sum(axis=1)
    ),
    "braycurtis": lambda x, rows: _safe_divide(
        abs(rows - x).sum(axis=1), abs(rows + x).sum(axis=1)
    ),
    "canberra": lambda x, rows: _safe_divide(abs(rows - x), abs(rows) + abs(x)).sum(
        axis=1
    ),
    "gappy_euclidean": _nan_euclidean_distance,
}


def distances(queries, corpus, metric="euclidean"):
    return np.array([DISTANCE_FUNCTIONS[metric](x, corpus) for x in queries])


def find_nearest_neighbors(points, k, metric="euclidean"):
    """Return indices and distances of each row's ``k`` nearest other rows, breaking ties by lowest index."""
    matrix = distances(points, points, metric).round(9)
    np.fill_diagonal(matrix, np.inf)
    indices = np.argsort(matrix, axis=1, kind="stable")[:, : min(k, len(points) - 1)]
    return indices, np.take_along_axis(matrix, indices, axis=1)


def trustworthiness(inputs, outputs, metric="euclidean", k=15):
    """Compute trustworthiness (Venna and Kaski, 2001): 1 if all output neighbors are input neighbors."""
    n = len(inputs)
    input_neighbors, _ = find_nearest_neighbors(inputs, n, metric)
    ranks = np.zeros((n, n), dtype=np.int32)
    np.put_along_axis(ranks, input_neighbors, np.arange(1, n), axis=1)
    excess_ranks = (
        np.take_along_axis(ranks, find_nearest_neighbors(outputs, k)[0], axis=1) - k
    )
    return 1 - 2 * excess_ranks.clip(min=0).sum() / (k * n * (2 * n - 3 * k - 1))


def silhouette(points, labels):
    clusters, assignments, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if not 2 <= len(clusters) < len(points):
        return None
    scores = []
    for point, cluster in zip(points, assignments):
        sums = np.bincount(assignments, np.linalg.norm(points - point, axis=1))
        a = sums[cluster] / max(sizes[cluster] - 1, 1)
        b = np.delete(sums / sizes, cluster).min()
        scores.append((b - a) / max(a, b) if sizes[cluster] > 1 and max(a, b) else 0.0)
    return np.mean(scores)


def expectation(mixture, points):
    """Return the responsibilities per point and component, and the mean log-likelihood (E-step)."""
    log_probs = []
    for weight, center, covariance in zip(
        mixture.weights, mixture.centers, mixture.covariances
    ):
        centered = (points - center).T
        mahalanobis_sq = (centered * np.linalg.solve(covariance, centered)).sum(axis=0)
        log_probs.append(
            np.log(weight)
            - (np.linalg.slogdet(2 * np.pi * covariance)[1] + mahalanobis_sq) / 2
        )
    log_likelihoods = np.logaddexp.reduce(log_probs)
    return np.exp(log_probs - log_likelihoods).T, log_likelihoods.mean()


def maximization(covariance_type, points, responsibilities):
    soft_counts = responsibilities.sum(axis=0) + 2.2e-15
    centers = responsibilities.T @ points / soft_counts[:, None]
    identity = np.eye(points.shape[1])
    full_covariances = np.array(
        [
            (weights * (points - center).T) @ (points - center) / soft_count
            for weights, center, soft_count in zip(
                responsibilities.T, centers, soft_counts
            )
        ]
    )
    covariances_by_type = {
        "full": full_covariances,
        "tied": [np.average(full_covariances, axis=0, weights=soft_counts)]
        * len(soft_counts),
        "diag": full_covariances * identity,
        "spherical": [
            matrix.diagonal().mean() * identity for matrix in full_covariances
        ],
    }
    covariances = np.array(covariances_by_type[covariance_type]) + 1e-6 * identity
    return Mixture(
        covariance_type, soft_counts / soft_counts.sum(), centers, covariances
    )


def refit(mixture, points):
    """Run expectation-maximization and return the mixture, iteration count and convergence flag."""
    prev_log_likelihood = -np.inf
    for n_iter in range(1, 101):
        responsibilities, log_likelihood = expectation(mixture, points)
        mixture = maximization(mixture.covariance_type, points, responsibilities)
        if abs(log_likelihood - prev_log_likelihood) < 1e-3:
            return mixture, n_iter, True
        prev_log_likelihood = log_likelihood
    return mixture, n_iter, False


def count_free_parameters(covariance_type, n_components):
    """Count a 3D mixture's free parameters: three per mean, all weights but one, and covariances."""
    covariance_params = {
        "full": (6, 0),
        "tied": (0, 6),
        "diag": (3, 0),
        "spherical": (1, 0),
    }
    per_component, shared = covariance_params[covariance_type]
    return n_components * (3 + 1 + per_component) - 1 + shared
