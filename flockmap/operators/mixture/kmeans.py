"""K-means clustering, used to initialize mixtures.

Each restart samples its own candidates from all points with k-means|| (Bahmani et al., 2012), using
hashes of the row IDs as random numbers. K-means++ picks the initial centers from the size-weighted
centroids of the candidates' clusters, and Lloyd's algorithm then refines them on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmap.functions.arrays import hashed_uniform, chunk_slices, unpack_all
from flockmap.functions.checks import ConvergenceError
from flockmap.functions.columns import double_sql
from flockmap.functions.vectors import squared_distance_sql
from flockmap.operators.blocks import Block, Columns, RowBlocks, as_columns, map_batches
from flockmap.operators.mixture.passes import (
    StatsRequest,
    SufficientStats,
    compute_sufficient_stats,
)

# Convergence threshold for the sum of squared center shifts, relative to the data's mean variance.
TOLERANCE = 1e-4
MAX_PASSES = 2000
SEEDING_PASSES = 3
EXTRA_CANDIDATES = 32
_ROWS_PER_CHUNK = 1024
# Per draw, this many of the most promising rows are evaluated first to set the pruning threshold.
_PROBE_ROWS_PER_DRAW = 32
# Distances below this fraction of the largest coordinate are treated as zero.
_ROUNDING_ERROR = 1e-13


@dataclass
class KMeansRuns:
    """The k-means runs for one dataset and cluster count. Restarts with identical centers share a
    run. ``found`` holds the sufficient statistics of the clusters around the final ``centers``.
    """

    dataset: int
    run_of_restart: np.ndarray
    centers: np.ndarray
    found: SufficientStats | None = None

    @property
    def n_clusters(self) -> int:
        return self.centers.shape[1]

    def merged(self) -> KMeansRuns:
        """Return a copy in which runs with identical centers are deduplicated."""
        centers, unique_indices, inverse = np.unique(
            self.centers, axis=0, return_index=True, return_inverse=True
        )
        stats = self.found and SufficientStats(
            *(stat[unique_indices] for stat in self.found)
        )
        return KMeansRuns(
            self.dataset, inverse.ravel()[self.run_of_restart], centers, stats
        )


def kmeans_grouping(
    vectors: DataFrame, n_clusters: int = 3, seed: int = 42
) -> DataFrame:
    """Fit k-means and return each point's ``id``, nearest ``cluster`` (lowest on ties) and ``center``."""
    with RowBlocks.pack(vectors.select("id", "vector")) as blocks:
        if not blocks.n_rows:
            raise ValueError("There are no points to group")
        (run_group,) = fit_kmeans(blocks, [n_clusters], 1, seed)
    centers_sql = ", ".join(
        f"array({', '.join(map(double_sql, center))})"
        for center in run_group.centers[0]
    )
    distance_sql = squared_distance_sql("vector", "at")
    return (
        vectors.selectExpr(
            "id", f"transform(array({centers_sql}), at -> {distance_sql}) AS distances"
        )
        .selectExpr(
            "id", "int(array_position(distances, array_min(distances))) - 1 AS cluster"
        )
        .selectExpr("*", f"array({centers_sql})[cluster] AS center")
    )


def fit_kmeans(
    blocks: RowBlocks, cluster_counts: Sequence[int], n_restarts: int, seed: int
) -> list[KMeansRuns]:
    """Run k-means for every dataset, cluster count and restart, sharing each pass over the data."""
    run_groups = _init_centers(blocks, cluster_counts, n_restarts, seed)
    active = [
        (run_group, np.arange(len(run_group.centers))) for run_group in run_groups
    ]
    for _ in range(MAX_PASSES):
        requests = [
            StatsRequest(run_group.dataset, run_group.centers[runs])
            for run_group, runs in active
        ]
        updated = [
            (run_group, _update_centers(blocks, run_group, runs, stats))
            for (run_group, runs), stats in zip(
                active, compute_sufficient_stats(blocks, requests)
            )
        ]
        if not (
            active := [(run_group, runs) for run_group, runs in updated if len(runs)]
        ):
            return [run_group.merged() for run_group in run_groups]
    raise ConvergenceError(f"k-means did not settle in {MAX_PASSES} passes")


def _update_centers(
    blocks: RowBlocks, run_group: KMeansRuns, runs: np.ndarray, stats: SufficientStats
) -> np.ndarray:
    """Update ``run_group`` in place from one pass and return the indices of unconverged runs."""
    if run_group.found is None:
        run_group.found = stats
    for stored_stat, new_stat in zip(run_group.found, stats):
        stored_stat[runs] = new_stat
    squared_shifts = np.square(stats.centers - run_group.centers[runs]).sum(axis=-1)
    within_variance = stats.scatter.trace(axis1=-2, axis2=-1)
    weights = stats.mass / blocks.n_rows
    is_empty = stats.mass < 0.5
    mean = weights[0] @ stats.centers[0]
    variance = (
        weights[0]
        @ (within_variance[0] + np.square(stats.centers[0] - mean).sum(axis=-1))
        / len(mean)
    )
    epsilon = (_ROUNDING_ERROR * np.abs(stats.centers).max()) ** 2
    needs_update = (squared_shifts * ~is_empty).sum(
        axis=1
    ) > TOLERANCE * variance + epsilon

    centers = np.where(is_empty[..., None], run_group.centers[runs], stats.centers)
    has_off_center_points = (
        (squared_shifts + within_variance) * ~is_empty > epsilon
    ).any(axis=1)
    for idx in np.flatnonzero(is_empty.any(axis=1) & has_off_center_points):
        distance, point = _find_farthest_point(
            blocks, run_group.dataset, run_group.centers[runs[idx]]
        )
        if distance > epsilon:
            centers[idx, is_empty[idx].argmax()], needs_update[idx] = point, True
    run_group.centers[runs[needs_update]] = centers[needs_update]
    return runs[needs_update]


def _find_farthest_point(
    blocks: RowBlocks, dataset: int, centers: np.ndarray
) -> tuple[float, list[float]]:
    """Find the point farthest from its nearest center, used to reinitialize an empty cluster."""

    def find_farthest_per_block(batch: pa.RecordBatch) -> Columns:
        farthest_points = []
        for block in unpack_all(batch["payload"]):
            distances = _squared_distances(centers, block["vector"]).min(axis=0)
            farthest_points.append(
                (distances.max(), block["vector"][distances.argmax()])
            )
        return as_columns(farthest_points)

    dataset_df = blocks.frame.filter(F.col("dataset") == dataset)
    candidates = map_batches(
        dataset_df, find_farthest_per_block, "distance double, point array<double>"
    )
    return candidates.selectExpr("max(struct(distance, point))").first()[0]


def _init_centers(
    blocks: RowBlocks, cluster_counts: Sequence[int], n_restarts: int, seed: int
) -> list[KMeansRuns]:
    n_draws, candidates = EXTRA_CANDIDATES + max(cluster_counts), {}
    for pass_idx in range(SEEDING_PASSES):
        sample_block = partial(
            _sample_candidates, candidates, n_draws, n_restarts, (seed, pass_idx)
        )
        candidates = {
            dataset: (
                np.hstack([candidates[dataset], samples[..., 1:]])
                if pass_idx
                else samples[..., 1:]
            )
            for dataset, samples in blocks.total(
                sample_block, partial(_merge_samples, n_draws)
            ).items()
        }
    run_groups = []
    for dataset, sums in blocks.total(
        partial(_aggregate_by_candidate, candidates)
    ).items():
        sizes = sums[..., 0]
        means = candidates[dataset] + sums[..., 1:] / np.maximum(sizes, 1)[..., None]
        for n_clusters in cluster_counts:
            initial_centers = _kmeans_plus_plus(
                means, sizes, n_clusters, np.random.default_rng(seed)
            )
            centers = [
                run_centers[np.lexsort(run_centers.T[::-1])]
                for run_centers in _run_lloyd(means, sizes, initial_centers)
            ]
            run_groups.append(
                KMeansRuns(dataset, np.arange(n_restarts), np.array(centers)).merged()
            )
    return run_groups


def _sample_candidates(
    candidates: dict[int, np.ndarray],
    n_draws: int,
    n_restarts: int,
    seeds: tuple[int, int],
    dataset: int,
    block: Block,
) -> np.ndarray:
    """Draw a weighted sample without replacement from the block for each restart.

    A point's sampling key is an exponential variate divided by its squared distance to the nearest
    existing candidate, if any. The smallest keys are selected, and each output row holds the key
    followed by the point.
    """
    points = np.asfortranarray(block["vector"])
    exp_variates = -np.log(hashed_uniform(block["id"], n_restarts, *seeds)).T
    samples = []
    for restart, sampling_keys in enumerate(exp_variates):
        rows = slice(None)
        if dataset in candidates:
            rows, sampling_keys = _prune_by_distance_bound(
                n_draws, candidates[dataset][restart], points, sampling_keys
            )
        selected = _argsort_smallest(n_draws, sampling_keys)
        samples.append(
            np.column_stack([sampling_keys[selected], points[rows][selected]])
        )
    return np.stack(samples)


def _prune_by_distance_bound(
    n_draws: int, candidates: np.ndarray, points: np.ndarray, exp_variates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and sampling keys of the rows that could still be selected.

    The distance to any one candidate gives a lower bound on a point's key, so few points need
    distances to all candidates.
    """

    def compute_keys(rows: np.ndarray) -> np.ndarray:
        subset = np.ascontiguousarray(points[rows])
        return exp_variates[rows] / np.square(
            subset - candidates[_nearest(candidates, subset)]
        ).sum(axis=1)

    with np.errstate(divide="ignore", over="ignore"):
        # Halve the bound to leave a safe margin for rounding error.
        lower_bounds = exp_variates / _squared_distances(candidates[:1], points)[0] / 2
        threshold = np.sort(
            compute_keys(
                _argsort_smallest(_PROBE_ROWS_PER_DRAW * n_draws, lower_bounds)
            )
        )[:n_draws][-1]
        rows = np.flatnonzero(~(lower_bounds > threshold))
        return rows, compute_keys(rows)


def _argsort_smallest(n_draws: int, values: np.ndarray) -> np.ndarray:
    """Return the indices of the ``n_draws`` smallest values in stable sorted order, without a full sort."""
    kth = min(n_draws, len(values)) - 1
    indices = np.flatnonzero(~(values > np.partition(values, kth)[kth]))
    return indices[np.argsort(values[indices], kind="stable")[:n_draws]]


def _merge_samples(n_draws: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    combined = np.hstack([first, second])
    selected = np.argsort(combined[..., :1], axis=1, kind="stable")[:, :n_draws]
    return np.take_along_axis(combined, selected, axis=1)


def _aggregate_by_candidate(
    candidates: dict[int, np.ndarray], dataset: int, block: Block
) -> np.ndarray:
    """Count the points nearest to each candidate and sum their offsets from it, per restart."""
    points, sums = block["vector"], []
    for restart_candidates in candidates[dataset]:
        labels = _nearest(restart_candidates, points)
        bincount_weights = [None, *(points - restart_candidates[labels]).T]
        sums.append(
            [
                np.bincount(labels, weights, len(restart_candidates))
                for weights in bincount_weights
            ]
        )
    return np.swapaxes(sums, 1, 2)


def _nearest(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    origin = centers[0]
    labels = np.empty(len(points), np.int64)
    centers = centers - origin
    # Augment the points with a column of ones so the matrix product includes each center's bias term.
    coefficients = np.vstack([centers.T, -np.square(centers).sum(axis=1) / 2])
    augmented = np.ones((_ROWS_PER_CHUNK, len(coefficients)))
    for rows in chunk_slices(len(points), _ROWS_PER_CHUNK):
        chunk = augmented[: rows.stop - rows.start]
        np.subtract(points[rows], origin, out=chunk[:, :-1])
        labels[rows] = (chunk @ coefficients).argmax(axis=1)
    return labels


def _squared_distances(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared distances of shape ``(..., n_centers, n_points)``, keeping shared batch axes."""
    coords_by_axis = zip(np.moveaxis(centers, -1, 0), np.moveaxis(points, -1, 0))
    return sum(
        np.square(point_coords[..., None, :] - center_coords[..., None])
        for center_coords, point_coords in coords_by_axis
    )


def _kmeans_plus_plus(
    points: np.ndarray, sizes: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ per restart, keeping the lowest-cost of a few weighted draws at each step."""
    restarts = np.arange(len(points))
    min_distances = np.full(sizes.shape, np.inf)
    centers = []
    for center_idx in range(n_clusters):
        cum_weights = np.cumsum(sizes * min_distances if center_idx else sizes, axis=1)[
            :, None
        ]
        uniform_draws = rng.random(
            (len(points), 2 + int(np.log(n_clusters)) if center_idx else 1, 1)
        )
        candidates = points[
            restarts[:, None],
            (cum_weights < uniform_draws * cum_weights[..., -1:]).sum(axis=-1),
        ]
        trial_distances = np.minimum(
            min_distances[:, None], _squared_distances(candidates, points)
        )
        best = (trial_distances * sizes[:, None]).sum(axis=-1).argmin(axis=1)
        centers.append(candidates[restarts, best])
        min_distances = trial_distances[restarts, best]
    return np.stack(centers, axis=1)


def _run_lloyd(
    points: np.ndarray, sizes: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on each restart's weighted points until the total cost stops decreasing."""
    cost = np.inf
    while True:
        distances = _squared_distances(centers, points)
        previous_cost = cost
        cost = (sizes * distances.min(axis=1)).sum()
        if not cost < previous_cost:
            return centers
        is_assigned = (
            distances.argmin(axis=1)[:, None] == np.arange(centers.shape[1])[:, None]
        )
        weights = is_assigned * sizes[:, None]
        mass = weights.sum(axis=-1, keepdims=True)
        centers = np.where(mass > 0, weights @ points / np.maximum(mass, 1), centers)
