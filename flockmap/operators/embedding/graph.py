"""Build a weighted graph from neighbor distances, normalized for local density.

``n_neighbors`` includes the sample itself, so a sample has ``n_neighbors - 1`` neighbors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmap.functions.arrays import to_numpy
from flockmap.functions.checks import ConvergenceError
from flockmap.functions.distances import Metric
from flockmap.operators.blocks import Columns, map_batches
from flockmap.operators.neighbors import nearest_neighbors

MIN_WEIGHT = 1e-12
# Bandwidth used when the target is unreachable, as a fraction of the mean neighbor distance.
FALLBACK_BANDWIDTH = 1e-3
MAX_NEWTON_STEPS = 2000


def calibrate_neighbors(
    vectors: DataFrame, n_neighbors: int = 15, metric: Metric = Metric()
) -> DataFrame:
    """Compute ``rho`` and ``sigma`` for each sample.

    ``rho`` is the distance to its nearest distinct neighbor, and ``sigma`` the bandwidth at which
    ``exp(-max(0, d - rho) / sigma)`` sums to ``log2(n_neighbors)`` over its neighbors.
    """
    knn = nearest_neighbors(vectors, n_neighbors - 1, metric).select(
        "id", "neighbors.distance"
    )
    return map_batches(
        knn,
        lambda batch: [
            batch["id"],
            *_calibrate(to_numpy(batch["distance"]), n_neighbors),
        ],
        "id bigint, rho double, sigma double",
    )


def fuzzy_graph(
    vectors: DataFrame, n_neighbors: int = 15, metric: Metric = Metric()
) -> DataFrame:
    """Return the symmetrized neighbor graph as edges with ``id_a < id_b`` and a ``weight``."""
    knn = nearest_neighbors(vectors, n_neighbors - 1, metric)
    return build_weighted_edges(knn, [n_neighbors]).select("id_a", "id_b", "weight")


def build_weighted_edges(
    knn: DataFrame, neighborhood_sizes: Sequence[int]
) -> DataFrame:
    """Build the weighted edges of one ``graph`` per neighborhood size.

    The neighbor lists in ``knn`` must be long enough for the largest size. Each edge also records
    the cell of each endpoint and whether that endpoint lists the other as a neighbor.
    """

    def build_directed_edges(batch: pa.RecordBatch) -> Columns:
        ids, cells, neighbor_ids, neighbor_cells, distances = map(
            to_numpy, batch.columns
        )
        graphs = []
        for graph, size in enumerate(neighborhood_sizes):
            strength = _membership_strengths(distances[:, : size - 1], size)
            row, rank = np.indices(strength.shape).reshape(2, -1)
            forward = ids[row] < neighbor_ids[row, rank]
            endpoints = np.stack([ids[row], neighbor_ids[row, rank]])
            endpoint_cells = np.stack([cells[row], neighbor_cells[row, rank]])
            endpoints = np.where(forward, endpoints, endpoints[::-1])
            endpoint_cells = np.where(forward, endpoint_cells, endpoint_cells[::-1])
            graphs.append(
                (
                    np.full(len(row), graph),
                    *endpoints,
                    *endpoint_cells,
                    forward,
                    strength.ravel(),
                )
            )
        return [np.concatenate(column) for column in zip(*graphs)]

    directed_edges = map_batches(
        knn.selectExpr(
            "id",
            "cell",
            "neighbors.id AS ids",
            "neighbors.cell AS cells",
            "neighbors.distance",
        ),
        build_directed_edges,
        "graph int, id_a bigint, id_b bigint, cell_a int, cell_b int, forward boolean, "
        "strength double",
    )
    a = "coalesce(from_a, 0D)"
    b = "coalesce(from_b, 0D)"
    fuzzy_union = f"least({a} + {b} - {a} * {b}, 1D)"
    return (
        directed_edges.groupBy("graph", "id_a", "id_b", "cell_a", "cell_b")
        .agg(
            F.expr("max(IF(forward, strength, NULL)) AS from_a"),
            F.expr("max(IF(forward, NULL, strength)) AS from_b"),
        )
        .selectExpr(
            "* EXCEPT (from_a, from_b)",
            f"IF({fuzzy_union} < {MIN_WEIGHT}, 0D, {fuzzy_union}) AS weight",
            "from_a IS NOT NULL AS a_chose",
            "from_b IS NOT NULL AS b_chose",
        )
    )


def solve_decay_rates(distances: np.ndarray, target: float) -> np.ndarray:
    """Solve ``sum(exp(-rate * distances)) = target`` per row, returning 0 if there is no solution.

    The log of the sum is convex in the rate, so Newton's method converges monotonically from 0.
    """
    rates = np.zeros(len(distances))
    active_rows = np.flatnonzero(
        ((distances == 0).sum(axis=1) < target) & (target < distances.shape[1])
    )
    for _ in range(MAX_NEWTON_STEPS):
        if not active_rows.size:
            return rates
        terms = np.exp(-rates[active_rows, None] * distances[active_rows])
        total = terms.sum(axis=1)
        step = (
            np.log(total / target)
            * total
            / (terms * distances[active_rows]).sum(axis=1)
        )
        rates[active_rows] += step
        active_rows = active_rows[step > 1e-13 * rates[active_rows]]
    raise ConvergenceError(
        f"The bandwidths of {active_rows.size} samples did not settle"
    )


def _calibrate(
    distances: np.ndarray, n_neighbors: int
) -> tuple[np.ndarray, np.ndarray]:
    rho = distances.min(axis=1, where=distances > 0, initial=np.inf)
    rho[np.isinf(rho)] = 0.0
    rates = solve_decay_rates(
        np.maximum(distances - rho[:, None], 0.0), np.log2(n_neighbors)
    )
    sigma = FALLBACK_BANDWIDTH * distances.sum(axis=1) / max(distances.shape[1], 1)
    return rho, np.divide(1.0, rates, out=sigma, where=rates > 0)


def _membership_strengths(distances: np.ndarray, n_neighbors: int) -> np.ndarray:
    rho, sigma = _calibrate(distances, n_neighbors)
    excess = distances - rho[:, None]
    return np.exp(
        -np.divide(excess, sigma[:, None], out=np.zeros_like(excess), where=excess > 0)
    )
