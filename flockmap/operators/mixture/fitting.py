"""Mixture fitting by expectation-maximization (EM), with one Spark job per iteration for all runs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from flockmap.functions.checks import require_choice
from flockmap.operators.blocks import RowBlocks
from flockmap.operators.mixture import scoring
from flockmap.operators.mixture.kmeans import KMeansRuns, fit_kmeans
from flockmap.operators.mixture.model import COVARIANCE_TYPES, Mixture
from flockmap.operators.mixture.passes import (
    VARIANCE_FLOOR,
    StatsRequest,
    SufficientStats,
    compute_sufficient_stats,
)

INIT_METHODS = ("kmeans", "random")


@dataclass(frozen=True)
class MixtureSettings:
    """EM settings. A fit converges when its mean log-likelihood changes by less than ``tolerance``."""

    init: str = "kmeans"
    n_init: int = 10
    max_iter: int = 100
    tolerance: float = 1e-3
    seed: int = 42

    def __post_init__(self) -> None:
        require_choice("mixture start", self.init, INIT_METHODS)
        if self.n_init < 1 or self.max_iter < 1:
            raise ValueError("A mixture needs at least one start and one iteration")


@dataclass(frozen=True)
class MixtureFit:
    """A fitted mixture with its mean training log-likelihood and run metadata."""

    mixture: Mixture
    mean_log_likelihood: float
    n_points: int
    n_iter: int
    converged: bool
    dataset: int = 0
    restart: int = 0

    @property
    def bic(self) -> float:
        return scoring.bic(
            self.mixture, self.mean_log_likelihood * self.n_points, self.n_points
        )

    @property
    def aic(self) -> float:
        return scoring.aic(self.mixture, self.mean_log_likelihood * self.n_points)


def fit_mixture(
    vectors: DataFrame,
    n_components: int = 3,
    covariance_type: str = "full",
    settings: MixtureSettings = MixtureSettings(),
) -> MixtureFit:
    """Fit ``settings.n_init`` restarts to ``vectors`` and return the highest-likelihood fit."""
    with RowBlocks.pack(vectors.select("id", "vector")) as blocks:
        fits = likeliest(
            fit_restarts(blocks, [n_components], [covariance_type], settings)
        )
    if not fits:
        raise ValueError(
            f"Could not fit {n_components} components to {blocks.n_rows} points"
        )
    return fits[0]


def fit_restarts(
    blocks: RowBlocks,
    component_counts: Sequence[int],
    covariance_types: Sequence[str],
    settings: MixtureSettings = MixtureSettings(),
) -> list[MixtureFit]:
    """Fit all restarts for each component count, covariance type and dataset in ``blocks``.

    Fits with fewer points than components or a degenerate covariance are omitted.
    """
    for covariance_type in covariance_types:
        require_choice("covariance type", covariance_type, COVARIANCE_TYPES)
    valid_counts = [count for count in component_counts if 1 <= count <= blocks.n_rows]
    if not valid_counts:
        return []
    initialize = fit_kmeans if settings.init == "kmeans" else _init_random
    run_pairs = [
        (
            init_runs,
            _EMRuns(
                init_runs.dataset,
                cov_type,
                *_estimate_parameters(cov_type, init_runs.found),
            ),
        )
        for init_runs in initialize(
            blocks, valid_counts, settings.n_init, settings.seed
        )
        for cov_type in covariance_types
    ]
    _run_em(blocks, [em_runs for _, em_runs in run_pairs], settings)
    return [
        em_runs.result(run, blocks.n_rows, restart)
        for init_runs, em_runs in run_pairs
        for restart, run in enumerate(init_runs.run_of_restart)
        if not em_runs.failed[run]
    ]


def likeliest(fits: Iterable[MixtureFit]) -> list[MixtureFit]:
    """Return the highest-likelihood restart per dataset, component count and covariance type.
    Ties go to the earliest fit."""
    best: dict[tuple, MixtureFit] = {}
    for fit in fits:
        key = (fit.dataset, fit.mixture.n_components, fit.mixture.covariance_type)
        if key not in best or fit.mean_log_likelihood > best[key].mean_log_likelihood:
            best[key] = fit
    return list(best.values())


def refit_mixtures(
    vectors: DataFrame,
    mixtures: Mapping[int, Mixture],
    settings: MixtureSettings = MixtureSettings(),
) -> dict[int, MixtureFit]:
    """Refit each mixture, warm-starting from its current parameters to keep cluster labels stable."""
    runs_by_model = {
        model_id: _EMRuns(
            0,
            mixture.covariance_type,
            [mixture.weights],
            [mixture.centers],
            [mixture.covariances],
        )
        for model_id, mixture in mixtures.items()
    }
    with RowBlocks.pack(vectors.select("id", "vector")) as blocks:
        if not blocks.n_rows:
            raise ValueError("There are no points to refit the mixtures on")
        _run_em(blocks, list(runs_by_model.values()), settings)
    failed_ids = [
        str(model_id) for model_id, runs in runs_by_model.items() if runs.failed[0]
    ]
    if failed_ids:
        raise ValueError(
            f"These mixtures degenerated on the new points: {', '.join(failed_ids)}"
        )
    return {
        model_id: runs.result(0, blocks.n_rows)
        for model_id, runs in runs_by_model.items()
    }


class _EMRuns:
    """State of the EM runs that share a dataset, component count and covariance type. A finished
    run stays active for one more pass to compute the log-likelihood of its final parameters.
    """

    def __init__(
        self,
        dataset: int,
        covariance_type: str,
        weights: ArrayLike,
        centers: ArrayLike,
        covariances: ArrayLike,
    ):
        self.dataset = dataset
        self.covariance_type = covariance_type
        self.weights = np.array(weights)
        self.centers = np.array(centers)
        self.covariances = np.array(covariances)
        n_runs = len(self.weights)
        self.likelihood = np.full(n_runs, -np.inf)
        self.n_iter = np.zeros(n_runs, dtype=np.int64)
        self.converged = np.zeros(n_runs, dtype=bool)
        self.failed = ~_is_positive_definite(self.covariances)
        self.active = np.flatnonzero(~self.failed)

    def request(self) -> StatsRequest:
        runs = self.active
        return StatsRequest(
            self.dataset, self.centers[runs], self.weights[runs], self.covariances[runs]
        )

    def update(self, stats: SufficientStats, settings: MixtureSettings) -> None:
        change = np.abs(stats.mean_log_likelihood - self.likelihood[self.active])
        self.likelihood[self.active] = stats.mean_log_likelihood
        needs_update = ~self.converged[self.active] & (
            self.n_iter[self.active] < settings.max_iter
        )
        runs = self.active[needs_update]
        parameters = _estimate_parameters(
            self.covariance_type,
            SufficientStats(*(stat[needs_update] for stat in stats)),
        )
        self.weights[runs], self.centers[runs], self.covariances[runs] = parameters
        self.n_iter[runs] += 1
        self.converged[runs] = change[needs_update] < settings.tolerance
        self.failed[runs] = ~_is_positive_definite(self.covariances[runs])
        self.active = runs[~self.failed[runs]]

    def result(self, run: int, n_points: int, restart: int = 0) -> MixtureFit:
        parameters = (self.weights[run], self.centers[run], self.covariances[run])
        return MixtureFit(
            Mixture(self.covariance_type, *parameters),
            float(self.likelihood[run]),
            n_points,
            int(self.n_iter[run]),
            bool(self.converged[run]),
            self.dataset,
            restart,
        )


def _run_em(
    blocks: RowBlocks, run_groups: list[_EMRuns], settings: MixtureSettings
) -> None:
    while active := [runs for runs in run_groups if len(runs.active)]:
        for runs, stats in zip(
            active,
            compute_sufficient_stats(blocks, [runs.request() for runs in active]),
        ):
            runs.update(stats, settings)


def _estimate_parameters(
    covariance_type: str, stats: SufficientStats
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """M-step: estimate maximum-likelihood weights, centers and covariances of the given type."""
    weights = stats.mass / stats.mass.sum(axis=1, keepdims=True)
    identity = np.eye(stats.centers.shape[-1])
    scatter = stats.scatter
    if covariance_type == "tied":
        pooled = (weights[..., None, None] * scatter).sum(axis=1, keepdims=True)
        scatter = np.broadcast_to(pooled, scatter.shape)
    elif covariance_type == "diag":
        scatter = scatter * identity
    elif covariance_type == "spherical":
        scatter = (
            scatter.trace(axis1=-2, axis2=-1)[..., None, None]
            / len(identity)
            * identity
        )
    return weights, stats.centers, scatter + VARIANCE_FLOOR * identity


def _is_positive_definite(covariances: np.ndarray) -> np.ndarray:
    sanitized = np.nan_to_num(covariances, nan=0.0, posinf=0.0, neginf=0.0)
    is_finite = (sanitized == covariances).all(axis=(1, 2, 3))
    return is_finite & (np.linalg.eigvalsh(sanitized) > 0).all(axis=(1, 2))


def _init_random(
    blocks: RowBlocks, cluster_counts: Sequence[int], n_restarts: int, seed: int
) -> list[KMeansRuns]:
    """Initialize from random responsibilities, which puts all centers near the dataset mean."""
    sums = blocks.total(lambda _, block: block["vector"].sum(axis=0))
    seeds = [(seed, restart) for restart in range(n_restarts)]
    requests = [
        StatsRequest(
            dataset, np.tile(total / blocks.n_rows, (n_restarts, count, 1)), seeds=seeds
        )
        for dataset, total in sums.items()
        for count in cluster_counts
    ]
    return [
        KMeansRuns(request.dataset, np.arange(n_restarts), stats.centers, stats)
        for request, stats in zip(requests, compute_sufficient_stats(blocks, requests))
    ]
