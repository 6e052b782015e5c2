"""Sufficient statistics for many k-means and mixture runs in a single pass over the data.

Each point is expanded once into the polynomial terms ``1, x, x x^T``. Both the log-densities and
the sums used for parameter updates are linear in these terms, so both steps are matrix products.
Each block returns a few values per component, regardless of its row count.

Parameter arrays are indexed by run and then by component.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from flockmap.functions.arrays import hashed_uniform, chunk_slices
from flockmap.operators.blocks import Block, RowBlocks

VARIANCE_FLOOR = 1e-6
# Prevents division by zero for empty components.
MASS_FLOOR = 2.2e-15

# Terms are centered on a shared origin. A component whose squared offset from it, relative to its
# own variance, exceeds this limit is centered on its own origin to avoid loss of precision.
_MAX_SQUARED_OFFSET = 1e7
# Log-responsibilities are clipped to this minimum to keep subnormal numbers out of the products.
_LOG_FLOOR = -200.0
_TERMS_PER_CHUNK = 1 << 15

_upper_triangle = cache(np.triu_indices)


@dataclass(frozen=True)
class StatsRequest:
    """A request for the sufficient statistics of runs that share a dataset and component count.

    With ``weights`` and ``covariances``, responsibilities are based on density. With ``seeds``, one
    per run, they are random. With neither, each point is assigned to its nearest center.
    """

    dataset: int
    centers: np.ndarray
    weights: np.ndarray | None = None
    covariances: np.ndarray | None = None
    seeds: Sequence[tuple[int, ...]] | None = None


class SufficientStats(NamedTuple):
    """Each component's mass, mean and scatter matrix, and each run's mean log-likelihood."""

    mass: np.ndarray
    centers: np.ndarray
    scatter: np.ndarray
    mean_log_likelihood: np.ndarray


def compute_sufficient_stats(
    blocks: RowBlocks, requests: Sequence[StatsRequest]
) -> list[SufficientStats]:
    """Compute the statistics for all requests in a single Spark job, preserving request order."""
    indices_by_dataset = defaultdict(list)
    for idx, request in enumerate(requests):
        indices_by_dataset[request.dataset].append(idx)
    work = {}
    for dataset, indices in indices_by_dataset.items():
        centers = [np.concatenate(requests[idx].centers) for idx in indices]
        origin = np.median(np.concatenate(centers), axis=0)
        work[dataset] = origin, [
            _PreparedRequest.of(requests[idx], origin) for idx in indices
        ]

    results = {}
    for dataset, sums in blocks.total(partial(_add_up, work)).items():
        _, prepared_requests = work[dataset]
        sums_by_request = np.split(
            sums, np.cumsum([prepared.n_sums for prepared in prepared_requests])
        )
        for idx, prepared, request_sums in zip(
            indices_by_dataset[dataset], prepared_requests, sums_by_request
        ):
            results[idx] = prepared.read(request_sums, blocks.n_rows)
    return [results[idx] for idx in range(len(requests))]


@dataclass(frozen=True)
class _PreparedRequest:
    """A request with each component's origin and term coefficients precomputed for Spark tasks."""

    origins: np.ndarray
    coefficients: np.ndarray
    remote: list[tuple[int, int]]
    by_density: bool
    seeds: Sequence[tuple[int, ...]] | None

    @classmethod
    def of(cls, request: StatsRequest, origin: np.ndarray) -> _PreparedRequest:
        centers = request.centers
        by_density = request.covariances is not None
        if by_density:
            variances, eigenvectors = np.linalg.eigh(request.covariances)
            precisions = (
                eigenvectors / variances[..., None, :]
            ) @ eigenvectors.swapaxes(-1, -2)
            peak_log_densities = (
                np.log(request.weights) - np.log(2 * np.pi * variances).sum(axis=-1) / 2
            )
            min_variances = variances[..., 0]
        else:
            precisions = np.broadcast_to(
                np.eye(len(origin)), (*centers.shape, len(origin))
            )
            peak_log_densities = 0.0
            min_variances = np.sqrt(VARIANCE_FLOOR)
        needs_local_origin = (
            np.square(centers - origin).sum(axis=-1)
            > _MAX_SQUARED_OFFSET * min_variances
        )
        origins = np.where(needs_local_origin[..., None], centers, origin)
        offsets = centers - origins
        linear = (precisions @ offsets[..., None])[..., 0]
        constant = peak_log_densities - (linear * offsets).sum(axis=-1) / 2
        i, j = _upper_triangle(len(origin))
        quadratic = precisions[..., i, j] * np.where(i == j, -0.5, -1.0)
        coefficients = np.concatenate([constant[..., None], linear, quadratic], axis=-1)
        return cls(
            origins,
            coefficients,
            list(zip(*needs_local_origin.nonzero())),
            by_density,
            request.seeds,
        )

    @property
    def n_sums(self) -> int:
        return self.coefficients.size + len(self.coefficients)

    def add_up(
        self, ids: np.ndarray, points: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        """Return the responsibility-weighted term sums, followed by each run's log-likelihood."""
        n_runs, k, n_terms = self.coefficients.shape
        scores = (self.coefficients.reshape(-1, n_terms) @ terms).reshape(n_runs, k, -1)
        local_terms = {
            idx: _polynomial_terms(points, self.origins[idx]) for idx in self.remote
        }
        for idx, component_terms in local_terms.items():
            scores[idx] = self.coefficients[idx] @ component_terms
        responsibilities, log_likelihood = self._share_out(ids, scores)
        sums = (responsibilities.reshape(n_runs * k, -1) @ terms.T).reshape(
            n_runs, k, n_terms
        )
        for idx, component_terms in local_terms.items():
            sums[idx] = component_terms @ responsibilities[idx]
        return np.concatenate([sums.ravel(), log_likelihood])

    def _share_out(
        self, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_runs, k, _ = scores.shape
        if self.seeds is not None:
            responsibilities = np.stack(
                [hashed_uniform(ids, k, *seed).T for seed in self.seeds]
            )
            return responsibilities / responsibilities.sum(
                axis=1, keepdims=True
            ), np.zeros(n_runs)
        max_scores = scores.max(axis=1, keepdims=True)
        if not self.by_density:
            is_assigned = scores == max_scores
            for component in range(1, k):
                is_assigned[:, component:] &= ~is_assigned[:, component - 1, None]
            return is_assigned.astype(np.float64), np.zeros(n_runs)
        scores -= max_scores
        responsibilities = np.exp(
            np.maximum(scores, _LOG_FLOOR, out=scores), out=scores
        )
        total = responsibilities.sum(axis=1, keepdims=True)
        responsibilities *= 1 / total
        return responsibilities, (max_scores + np.log(total)).sum(axis=(1, 2))

    def read(self, sums: np.ndarray, n_rows: int) -> SufficientStats:
        """Convert the origin-centered sums into means and mean-centered scatter matrices."""
        n_features = self.origins.shape[-1]
        component_sums = sums[: self.coefficients.size].reshape(self.coefficients.shape)
        count, linear_sums, upper_triangle_sums = np.split(
            component_sums, [1, 1 + n_features], axis=-1
        )
        i, j = _upper_triangle(n_features)
        quadratic_sums = np.empty((*linear_sums.shape, n_features))
        quadratic_sums[..., i, j] = quadratic_sums[..., j, i] = upper_triangle_sums

        mass = count + MASS_FLOOR
        centers = (linear_sums + count * self.origins) / mass
        shift = centers - self.origins
        cross_terms = (
            shift[..., :, None] * (linear_sums - count * shift / 2)[..., None, :]
        )
        scatter = (
            quadratic_sums - (cross_terms + cross_terms.swapaxes(-1, -2))
        ) / mass[..., None]
        return SufficientStats(
            mass[..., 0], centers, scatter, sums[self.coefficients.size :] / n_rows
        )


def _polynomial_terms(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    n_features = len(origin)
    terms = np.empty(((n_features + 1) * (n_features + 2) // 2, len(points)))
    terms[0], start = 1.0, 1 + n_features
    offsets = np.subtract(points.T, origin[:, None], out=terms[1:start])
    for axis in range(n_features):
        np.multiply(
            offsets[axis], offsets[axis:], out=terms[start : start + n_features - axis]
        )
        start += n_features - axis
    return terms


def _add_up(
    work: dict[int, tuple[np.ndarray, list[_PreparedRequest]]],
    dataset: int,
    block: Block,
) -> np.ndarray | None:
    if dataset not in work:
        return None
    origin, prepared_requests = work[dataset]
    chunk_size = max(
        256, _TERMS_PER_CHUNK // max(prepared_requests[0].coefficients.shape[-1], 16)
    )
    total = 0.0
    for rows in chunk_slices(len(block["id"]), chunk_size):
        ids, points = block["id"][rows], block["vector"][rows]
        terms = _polynomial_terms(points, origin)
        total += np.concatenate(
            [prepared.add_up(ids, points, terms) for prepared in prepared_requests]
        )
    return total
