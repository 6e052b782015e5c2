"""Vector distance metrics.

Arrays here hold one vector per column (dimensions run along the first axis) and broadcast, so the
same formula handles paired vectors, pairwise matrices and the distance to a bounding box.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from flockmap.functions.arrays import indices_within_groups, chunk_slices
from flockmap.functions.checks import require_choice

METRICS = (
    "euclidean",
    "manhattan",
    "cosine",
    "correlation",
    "hamming",
    "jaccard",
    "braycurtis",
    "canberra",
    "chebyshev",
    "minkowski",
)
# Euclidean distance over the dimensions present in both vectors, scaled up to all dimensions.
NAN_EUCLIDEAN = "gappy_euclidean"

_ANGULAR_METRICS = ("cosine", "correlation")
# Metrics for which very different vector totals imply a large distance.
_OVERLAP_METRICS = ("jaccard", "braycurtis")
# Metrics that sum one term in [0, 1] per dimension.
_ELEMENTWISE_METRICS = ("canberra", "hamming")
# Metrics that can be computed with a matrix product.
_DOT_PRODUCT_METRICS = ("euclidean", NAN_EUCLIDEAN, *_ANGULAR_METRICS)
_CACHE_BYTES = 1 << 19
# Shrinks squared norms by far more than a matrix product's rounding error.
_FLOAT64_SAFETY_FACTOR = 1 - 1e-12
_FLOAT32_SAFETY_FACTOR = 1 - 1e-6


@dataclass(frozen=True)
class Metric:
    """A distance metric, rounded to ``decimals`` so ties do not depend on floating-point error."""

    name: str = "euclidean"
    p: float = 2.0
    decimals: int = 9

    def __post_init__(self) -> None:
        if self.name != NAN_EUCLIDEAN:
            require_choice("metric", self.name, METRICS)
        if not self.p > 0:
            raise ValueError(f"The Minkowski order must be positive, not {self.p}")

    def prepare(self, rows: np.ndarray) -> np.ndarray:
        """Convert row vectors to the representation that the other methods expect.

        Cosine and correlation use unit vectors, for which they equal half the squared Euclidean
        distance. Zero-norm vectors are mapped to an extra dimension, which puts them at distance 0
        from each other and 1 from all others. Jaccard and Bray-Curtis append the vector total as a
        last dimension, which is excluded from the distance but used for spatial partitioning and
        bounding-box pruning.
        """
        if self.name in _OVERLAP_METRICS:
            points = np.empty((rows.shape[1] + 1, len(rows)))
            points[:-1] = rows.T != 0 if self.name == "jaccard" else rows.T
            points[-1] = points[:-1].sum(axis=0)
            return points
        points = np.ascontiguousarray(rows.T, dtype=np.float64)
        if self.name == "correlation":
            points = np.where(
                np.ptp(points, axis=0) > 0, points - points.mean(axis=0), 0.0
            )
        if self.name in _ANGULAR_METRICS:
            points = _safe_divide(points, np.abs(points).max(axis=0))
            norm = np.sqrt(np.square(points).sum(axis=0))
            return np.vstack([_safe_divide(points, norm), norm == 0])
        return points

    def essence_sql(self, vector: str) -> str:
        """Return SQL for a canonical key shared by vectors that are equal after :meth:`prepare`."""
        low = f"array_min({vector})"
        high = f"array_max({vector})"

        def rescale_sql(origin: str, scale: str) -> str:
            scaling_params = f"array_repeat(struct({origin} AS origin, {scale} AS unit), size({vector}))"
            return f"zip_with({vector}, {scaling_params}, (x, at) -> try_divide(x - at.origin, at.unit))"

        match self.name:
            case "jaccard":
                return f"transform({vector}, x -> x != 0)"
            case "cosine":
                return rescale_sql("0D", f"greatest(-{low}, {high})")
            case "correlation":
                return rescale_sql(low, f"{high} - {low}")
            case _:
                return vector

    def between(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the rounded distances between paired vectors."""
        scale = 10.0**self.decimals
        return np.floor(self._unrounded(x, y) * scale + 0.5) / scale

    def within(self, lower_bounds: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Check whether a distance of at least ``lower_bounds`` can round to at most ``limits``."""
        return lower_bounds <= self.reach(limits)

    def reach(self, limits: np.ndarray) -> np.ndarray:
        """Return a search radius covering every distance that rounds to at most ``limits``."""
        return limits / _FLOAT64_SAFETY_FACTOR + 10.0**-self.decimals

    @property
    def by_overlap(self) -> bool:
        """Whether the distance is determined by the overlap and totals of the two vectors."""
        return self.name in _OVERLAP_METRICS

    @property
    def has_factors(self) -> bool:
        """Whether :meth:`screen_factors` can be used instead of :meth:`screen`."""
        return self.name in _DOT_PRODUCT_METRICS

    @property
    def has_terms(self) -> bool:
        """Whether the distance is proportional to the sum of the per-dimension :meth:`terms`."""
        return self.name in _ELEMENTWISE_METRICS

    def terms(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the elementwise contributions to the distance, each in [0, 1]."""
        return np.fmax(self._unrounded(x[None], y[None]), 0.0)

    def term_steps(self, n_dims: int) -> tuple[int, float]:
        """Return the number of quantization steps per term and the distance per step.

        The step count is chosen to keep the integer sums small.
        """
        if self.name == "hamming":
            return 1, 1 / n_dims
        steps = max(np.iinfo(np.uint16).max // n_dims, 64)
        return steps, 1 / steps

    def to_box(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance to any vector in a box, using its nearest point."""
        nearest = np.minimum(np.maximum(x, low), high)
        if self.name not in _OVERLAP_METRICS:
            return self._unrounded(x, nearest)
        overlap = np.minimum(x, nearest)[:-1].sum(axis=0)
        excess = nearest[:-1].sum(axis=0) - overlap
        min_diff, overlap = _overlap_bounds(x[-1], overlap, excess, low[-1], high[-1])
        if self.name == "jaccard":
            return _safe_divide(min_diff, min_diff + overlap)
        # With negative values, Bray-Curtis can decrease back towards 1, and is 0 at -x.
        contains_negation = ((low <= -x) & (-x <= high))[:-1].all(axis=0)
        signed_bound = np.minimum(self._unrounded(x, nearest), 1.0) * ~contains_negation
        unsigned_bound = _safe_divide(min_diff, min_diff + 2 * overlap)
        return np.where(
            np.minimum(x, low).min(axis=0) < 0, signed_bound, unsigned_bound
        )

    def estimates(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return a matrix of tight lower bounds on pairwise distances; NaN if not comparable."""
        if self.name in _DOT_PRODUCT_METRICS:
            left, right = _centered_factors(x, y)
            squared_distances = np.fmax(left.T @ right, 0.0)
            if self.name in _ANGULAR_METRICS:
                return squared_distances / 2
            return _scaled_euclidean(
                squared_distances, left[: len(x)].T @ right[-len(y) :], len(x)
            )
        if self.name == "jaccard":
            intersection = x[:-1].T @ y[:-1]
            union = x[-1, :, None] + y[-1] - intersection
            return _safe_divide(union - intersection, union)
        if self.name == "braycurtis" and min(x.min(), y.min()) >= 0:
            totals = x[-1, :, None] + y[-1]
            return _safe_divide(
                totals * _FLOAT64_SAFETY_FACTOR
                - 2.0 * _pairwise_min_sum(x[:-1], y[:-1]),
                totals,
            )
        return _pairwise_chunked(
            self._unrounded,
            *(_downcast_if_exact(x, y) if self.name == "hamming" else (x, y)),
        )

    def screen(self, x: np.ndarray, y: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return a pairwise candidate mask, given a finite distance limit for each ``x``.

        An entry is false only if ``y`` is guaranteed to be beyond that limit.
        """
        if self.name == "jaccard":
            min_similarity = np.maximum(
                _FLOAT64_SAFETY_FACTOR - self.reach(limits), 0.0
            )
            intersection = x[:-1].T.astype(np.float32) @ y[:-1].astype(np.float32)
            return _overlap_candidate_mask(
                intersection, min_similarity / (1 + min_similarity), x[-1], y[-1]
            )
        if self.name == "braycurtis" and min(x.min(), y.min()) >= 0:
            min_fraction = (_FLOAT64_SAFETY_FACTOR - self.reach(limits)) / 2
            return _overlap_candidate_mask(
                _pairwise_min_sum(x[:-1], y[:-1]), min_fraction, x[-1], y[-1]
            )
        if self.name not in _DOT_PRODUCT_METRICS:
            return self.within(self.estimates(x, y), limits[:, None])
        return self.screen_factors(*_centered_factors(x, y), limits)

    def screen_factors(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute the :meth:`screen` mask from factors centered on the same origin.

        Modifies ``left``, the :func:`left_factor`, in place.
        """
        radius = self.reach(limits)
        n_dims = len(left) // 3
        squared_radius = (
            2 * radius if self.name in _ANGULAR_METRICS else np.square(radius)
        )
        # Subtract the per-dimension limit up front so only one product and one comparison remain.
        left[-n_dims:] -= left[:n_dims] * (squared_radius / n_dims)
        return ~(left.T @ right >= 0)

    def _unrounded(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        if self.name == "hamming":
            return (x != y).sum(axis=0, dtype=np.int32) / len(x)
        if self.name in _OVERLAP_METRICS:
            x, y = x[:-1], y[:-1]
        diffs = np.subtract(x, y)
        np.abs(diffs, out=diffs)
        match self.name:
            case "euclidean":
                return np.sqrt(np.square(diffs).sum(axis=0))
            case "manhattan":
                return diffs.sum(axis=0)
            case "cosine" | "correlation":
                return np.square(diffs).sum(axis=0) / 2
            case "jaccard":
                return _safe_divide(diffs.sum(axis=0), np.maximum(x, y).sum(axis=0))
            case "braycurtis":
                return _safe_divide(diffs.sum(axis=0), np.abs(x + y).sum(axis=0))
            case "canberra":
                # Adding the smallest float turns 0 / 0 into 0 without affecting other denominators.
                diffs /= (np.abs(x) + np.finfo(float).tiny) + np.abs(y)
                return diffs.sum(axis=0)
            case "chebyshev":
                return diffs.max(axis=0)
            case "minkowski":
                return (diffs**self.p).sum(axis=0) ** (1 / self.p)
            case _:
                n_shared = (diffs == diffs).sum(axis=0, dtype=np.int32)
                return _scaled_euclidean(
                    np.square(np.fmax(diffs, 0.0)).sum(axis=0), n_shared, len(x)
                )


def left_factor(offsets: np.ndarray) -> np.ndarray:
    """Build the left factor of the squared-distance matrix product.

    Multiplying it by a :func:`right_factor` gives a tight lower bound on the squared distance over
    the dimensions present in both vectors.
    """
    present = offsets == offsets
    offsets = np.where(present, offsets, 0.0)
    return np.concatenate(
        [present, -2 * offsets, _FLOAT64_SAFETY_FACTOR * np.square(offsets)]
    )


def right_factor(offsets: np.ndarray) -> np.ndarray:
    """Build the counterpart of a :func:`left_factor` from offsets relative to the same origin."""
    present = offsets == offsets
    offsets = np.where(present, offsets, 0.0)
    return np.concatenate(
        [_FLOAT64_SAFETY_FACTOR * np.square(offsets), offsets, present]
    )


def bray_curtis_to_boxes(
    x: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Compute :meth:`Metric.to_box` from each ``x`` to each box. Inputs must be non-negative.

    A box costs no more than two vectors, as only the overlaps with ``low`` and ``high`` are needed.
    """
    low_overlap, high_overlap = np.hsplit(
        _pairwise_min_sum(x[:-1], np.hstack([low, high])[:-1]), 2
    )
    excess = low[:-1].sum(axis=0) - low_overlap
    min_diff, overlap = _overlap_bounds(
        x[-1, :, None], high_overlap, excess, low[-1], high[-1]
    )
    return _safe_divide(min_diff, min_diff + 2 * overlap)


def _overlap_bounds(
    total: np.ndarray,
    overlap: np.ndarray,
    excess: np.ndarray,
    min_total: np.ndarray,
    max_total: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum difference and maximum overlap between a query vector and a box.

    ``total`` is the sum of the query vector. The box's range of totals gives an upper bound on the
    overlap and a lower bound on the non-overlapping excess.
    """
    overlap = np.minimum(overlap, max_total - excess)
    return (
        total * _FLOAT64_SAFETY_FACTOR
        - overlap
        + np.maximum(excess, min_total - overlap),
        overlap,
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the denominator is 0."""
    return numerator / np.where(denominator == 0, np.inf, denominator)


def _scaled_euclidean(
    squared_distances: np.ndarray, n_shared: np.ndarray, n_dims: int
) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        return np.sqrt(squared_distances / n_shared * n_dims)


def _centered_factors(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right factors, centered on the first vector in ``y``."""
    origin = np.nan_to_num(y[:, :1])
    return left_factor(x - origin), right_factor(y - origin)


def _downcast_if_exact(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Downcast integer-valued inputs to float32 for speed, provided all their sums stay exact."""
    is_integral = np.array_equal(x, np.rint(x)) and np.array_equal(y, np.rint(y))
    if (
        is_integral
        and max(np.abs(x).sum(axis=0).max(), np.abs(y).sum(axis=0).max()) < 1 << 24
    ):
        return x.astype(np.float32), y.astype(np.float32)
    return x, y


def _pairwise_min_sum(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sum the elementwise minima of each ``x`` and each ``y``. Inputs must be non-negative.

    Small counts repeat often, so their minima against every ``y`` are precomputed in a lookup table.
    """
    x, y = _downcast_if_exact(x, y)
    max_counts = np.minimum(x.max(axis=1), y.max(axis=1))
    if x.dtype != np.float32 or max_counts.sum() > np.iinfo(np.uint16).max:
        return _pairwise_chunked(lambda a, b: np.minimum(a, b).sum(axis=0), x, y)
    x_clipped, y_clipped = (
        np.minimum(side, max_counts[:, None]).astype(np.uint16) for side in (x, y)
    )
    n_counts = max_counts.astype(np.int64) + 1
    offsets = np.cumsum(n_counts) - n_counts
    lookup_keys = offsets[:, None] + x_clipped
    is_used = np.bincount(lookup_keys.ravel(), minlength=n_counts.sum()) > 0
    lookup = y_clipped.take(np.repeat(np.arange(len(x)), n_counts)[is_used], axis=0)
    counts = indices_within_groups(n_counts)[is_used].astype(np.uint16)
    np.minimum(lookup, np.full(lookup.shape, counts[:, None]), out=lookup)

    indices = (np.cumsum(is_used) - 1)[lookup_keys]
    overlap = np.empty((x.shape[1], y.shape[1]), np.uint16)
    for rows in chunk_slices(len(overlap), _CACHE_BYTES // y_clipped.nbytes):
        lookup.take(indices[:, rows], axis=0).sum(
            axis=0, dtype=np.uint16, out=overlap[rows]
        )
    return overlap


def _overlap_candidate_mask(
    overlap: np.ndarray, min_fraction: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return a pairwise candidate mask from the overlaps and the vector totals ``x`` and ``y``.

    An entry is false only if ``overlap`` is guaranteed to be below that row's ``min_fraction`` of
    the combined totals.
    """
    dtype = np.result_type(overlap, np.float32)
    min_fraction = _FLOAT32_SAFETY_FACTOR * min_fraction
    left = np.column_stack([min_fraction * x, min_fraction])
    right = np.stack([np.ones_like(y), y])
    return ~(overlap < left.astype(dtype) @ right.astype(dtype))


def _pairwise_chunked(
    func: Callable[..., np.ndarray], x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to each ``x`` and each ``y``, in row chunks sized to fit the CPU cache."""
    chunks = chunk_slices(x.shape[1], _CACHE_BYTES // y.nbytes)
    return np.concatenate([func(x[:, chunk, None], y[:, None, :]) for chunk in chunks])
