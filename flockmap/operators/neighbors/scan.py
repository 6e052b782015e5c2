"""Task-local nearest-neighbor search of a batch of queries against a single block."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np

from flockmap.functions.arrays import (
    indices_by_key,
    indices_within_groups,
    run_starts,
    chunk_slices,
    slices_by_size,
    take_columns,
)
from flockmap.functions.distances import (
    Metric,
    bray_curtis_to_boxes,
    left_factor,
    right_factor,
)
from flockmap.operators.neighbors.cells import BoundingBoxes, PartitionTree
from flockmap.operators.neighbors.terms import QueryRanges

_PATCH_ROWS = 256
# A lookup table of distance terms pays off from this many queries, and makes comparing a pair
# cheap relative to computing a bounding-box distance.
_QUERIES_PER_TABLE = 64
_TABLED_PATCH_VALUES = 1 << 15
# Small enough that a hit's query index, distance rank and row index fit in one 64-bit sort key.
_QUERIES_PER_BATCH = 16_384
_QUERIES_PER_SCREEN = 512
_BOUNDS_PER_CHUNK = 1 << 17
_PAIRS_PER_CHUNK = 1_000_000
_HITS_PER_CHUNK = 1 << 18
_VALUES_PER_CHUNK = 1 << 15
# Scan patches within this fraction of the search radius first, as their hits prune many others.
_CLOSE_FRACTION = 0.25


class Hits(NamedTuple):
    """Matched pairs as parallel arrays of query index, block row index and distance."""

    query: np.ndarray
    row: np.ndarray
    distance: np.ndarray

    @classmethod
    def joined(cls, parts: list[Hits]) -> Hits:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indexer: np.ndarray) -> Hits:
        return Hits(*(column[indexer] for column in self))

    def in_order(self) -> Hits:
        """Sort by query, distance and row. Two numeric sorts are faster than a three-key sort."""
        distances, rank = np.unique(self.distance, return_inverse=True)
        n_rows = self.row.max(initial=0) + 1
        return self.take(
            np.argsort((self.query * len(distances) + rank) * n_rows + self.row)
        )


class MissingPositions(NamedTuple):
    """Vector positions to impute, sorted by query index. Every query has at least one."""

    query: np.ndarray
    position: np.ndarray


class _DonorPatch(NamedTuple):
    """A patch prepared for matrix-product search. ``serves`` flags positions present in any row."""

    points: np.ndarray
    has_value: np.ndarray
    serves: np.ndarray
    factor: np.ndarray


class BlockScan:
    """A block split into small patches, so each query scans only those within its search radius.

    The block's points must be sorted by id, because ties resolve to the earlier row.
    """

    def __init__(self, points: np.ndarray, k: int, metric: Metric, slack: float):
        self.points = points
        self.k = k
        self.metric = metric
        self.slack = slack
        has_cheap_pairs = metric.has_terms or metric.by_overlap
        lookup_patch_rows = (
            min(len(points) * 32, _TABLED_PATCH_VALUES // len(points)) * has_cheap_pairs
        )
        # When box distances are as cheap as pairwise ones, small patches pay off by pruning more
        # rows. Approximate results depend on the patches, so that mode keeps the large size.
        self.has_cheap_boxes = (
            metric.name == "braycurtis" and slack == 1 and points.min() >= 0
        )
        small_size = max(_PATCH_ROWS, 4 * k)
        large_size = max(_PATCH_ROWS, 4 * k, lookup_patch_rows)
        patch_rows = small_size if self.has_cheap_boxes else large_size
        self.queries_per_screen = _QUERIES_PER_SCREEN * (large_size // patch_rows)
        cells = PartitionTree.fit(points, max(1, points.shape[1] // patch_rows))
        self.patches = list(indices_by_key(cells.locate(points)).values())
        patch_points = (points.take(rows, axis=1) for rows in self.patches)
        aggregates = (np.min, np.max, np.nansum, _count_non_missing)
        patch_stats = [
            [agg(values, axis=1) for agg in aggregates] for values in patch_points
        ]
        low, high, total, self.present = (
            np.stack(stat, axis=1) for stat in zip(*patch_stats)
        )
        self.boxes = BoundingBoxes(cells, low, high)
        self.centers = total / np.where(self.present > 0, self.present, np.nan)
        self._donors: dict[int, _DonorPatch] = {}

    def nearest(self, queries: np.ndarray, limits: np.ndarray) -> Hits:
        """Return each query's ``k`` nearest rows within its limit, sorted by query and distance."""
        parts = []
        for chunk in chunk_slices(len(limits), self._lists_at_once):
            hits = _BatchSearch(self, queries[:, chunk], limits[chunk]).run()
            parts.append(hits._replace(query=hits.query + chunk.start))
        return Hits.joined(parts)

    def donors(
        self, queries: np.ndarray, limits: np.ndarray, missing: MissingPositions
    ) -> Hits:
        """Like :meth:`nearest`, but per missing value, among rows with a value at that position.

        ``limits`` and the hits' ``query`` field refer to entries of ``missing``, not to queries.
        """
        n_missing, parts = np.bincount(missing.query), []
        for chunk in slices_by_size(n_missing, self._lists_at_once):
            missing_slice = slice(
                *np.searchsorted(missing.query, [chunk.start, chunk.stop])
            )
            search_args = (
                queries[:, chunk],
                limits[missing_slice],
                n_missing[chunk],
                missing.position[missing_slice],
            )
            hits = _DonorSearch(self, *search_args).run()
            parts.append(hits._replace(query=hits.query + missing_slice.start))
        return Hits.joined(parts)

    def in_reach(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (query, patch, distance to its box) for patches within a query's ``radius``."""
        if not (self.has_cheap_boxes and queries.min() >= 0):
            return self.boxes.in_reach(queries, radius, self.metric)
        matches = []
        chunk_size = min(
            self.queries_per_screen, _BOUNDS_PER_CHUNK // len(self.patches)
        )
        for chunk in chunk_slices(len(radius), chunk_size):
            x = np.ascontiguousarray(queries[:, chunk])
            bounds = bray_curtis_to_boxes(x, *self.boxes.extents)
            query, patch = np.nonzero(self.metric.within(bounds, radius[chunk, None]))
            matches.append((query + chunk.start, patch, bounds[query, patch]))
        return tuple(np.concatenate(part) for part in zip(*matches))

    @cached_property
    def origin(self) -> np.ndarray:
        """The median patch center, used to center donors and queries before computing factors."""
        return np.ma.median(np.ma.masked_invalid(self.centers), axis=1).filled(0.0)[
            :, None
        ]

    def as_donors(self, rows: np.ndarray) -> _DonorPatch:
        """Return the donor patch for ``rows``, building and caching it on first access."""
        if rows[0] not in self._donors:
            y = np.asfortranarray(self.points.take(rows, axis=1))
            has_value = y == y
            factor = right_factor(y - self.origin)
            self._donors[rows[0]] = _DonorPatch(
                y, has_value, has_value.any(axis=1), factor
            )
        return self._donors[rows[0]]

    @property
    def _lists_at_once(self) -> int:
        return min(_QUERIES_PER_BATCH, _PAIRS_PER_CHUNK // len(self.patches))


class _BatchSearch:
    """Search a block for one batch of queries, tightening limits as neighbors are found."""

    def __init__(self, block: BlockScan, queries: np.ndarray, limits: np.ndarray):
        self.block = block
        self.metric = block.metric
        self.k = block.k
        self.queries = np.asfortranarray(queries)
        self.limits = limits.copy()
        self.hits = [Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.n_new_hits = 0

    def run(self) -> Hits:
        first_patch = np.full(len(self.limits), -1)
        if (unbounded := np.flatnonzero(np.isinf(self.limits))).size:
            first_patch[unbounded] = self._most_promising_patch(
                unbounded, np.zeros_like(unbounded)
            )
            self._visit(unbounded, first_patch[unbounded])

        radius = self.limits / self.block.slack
        query, patch, lower_bound = self.block.in_reach(self.queries, radius)
        unvisited = patch != first_patch[query]
        is_close = unvisited & (lower_bound <= _CLOSE_FRACTION * radius[query])
        self._visit(query[is_close], patch[is_close])
        remaining = (
            unvisited
            & ~is_close
            & self.metric.within(lower_bound, self.limits[query] / self.block.slack)
        )
        self._visit(query[remaining], patch[remaining])
        return self.hits[0]

    def _most_promising_patch(
        self, query: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        distance = self.metric.estimates(
            take_columns(self.queries, query), self.block.centers
        )
        is_eligible = (self.block.present[position] >= self.k) & ~np.isnan(distance)
        return np.where(is_eligible, distance, np.inf).argmin(axis=1)

    def _visit(self, query: np.ndarray, patch: np.ndarray) -> None:
        for patch_id, indices in indices_by_key(patch).items():
            compare = self._comparison(self.block.patches[patch_id], len(indices))
            chunk_size = self.block.queries_per_screen
            if self.metric.by_overlap and np.isinf(self.limits[query[indices]]).any():
                chunk_size = _BOUNDS_PER_CHUNK // len(self.block.patches[patch_id])
            for chunk in chunk_slices(
                len(indices), min(chunk_size, self.block.queries_per_screen)
            ):
                compare(query[indices[chunk]])
                if self.n_new_hits > max(_HITS_PER_CHUNK, len(self.hits[0].row)):
                    self._keep_nearest()
        if self.n_new_hits:
            self._keep_nearest()

    @cached_property
    def _ranges(self) -> QueryRanges:
        return QueryRanges(np.ascontiguousarray(self.queries), self.metric)

    @cached_property
    def factors(self) -> np.ndarray:
        """The left factor matrix, with one row per query, to multiply by a patch's factor."""
        return np.ascontiguousarray(left_factor(self.queries - self.block.origin).T)

    def _comparison(
        self, rows: np.ndarray, n_queries: int
    ) -> Callable[[np.ndarray], None]:
        """Select the cheapest function to compare ``n_queries`` queries to a patch in chunks."""
        if self.metric.has_factors:
            return partial(self._multiply, rows)
        if not self.metric.has_terms or n_queries < _QUERIES_PER_TABLE:
            return partial(self._compare, rows=rows)
        y = self.block.points.take(rows, axis=1)
        return partial(self._look_up, rows, y, self._ranges.tabulate(y))

    def _multiply(self, rows: np.ndarray, query: np.ndarray) -> None:
        """Like :meth:`_compare`, but using cached query and patch factors."""
        if np.isinf(limits := self.limits[query]).any():
            self._compare(query, rows)
            return
        y, _, _, factor = self.block.as_donors(rows)
        candidate_mask = self.metric.screen_factors(
            self.factors.take(query, axis=0).T, factor, limits
        )
        self._measure(query, rows, y, candidate_mask, limits)

    def _look_up(
        self, rows: np.ndarray, y: np.ndarray, table: np.ndarray, query: np.ndarray
    ) -> None:
        """Like :meth:`_compare`, but using bounds from the patch's distance-term lookup table."""
        x = take_columns(self.queries, query)
        limits = self.limits[query]
        if np.isinf(limits).any():
            bounds = self._ranges.bounds(query, table).astype(np.float32)
            limits = np.minimum(limits, self._kth_distance(x, y, bounds))
        self._measure(query, rows, y, self._ranges.screen(query, table, limits), limits)

    def _compare(self, query: np.ndarray, rows: np.ndarray) -> None:
        """Prune pairs using cheap lower bounds, then compute exact distances for the rest."""
        x = take_columns(self.queries, query)
        y = self.block.points.take(rows, axis=1)
        limits = self.limits[query]
        if np.isinf(limits).any():
            bounds = self.metric.estimates(x, y)
            limits = np.minimum(limits, self._kth_distance(x, y, bounds))
            candidate_mask = self.metric.within(bounds, limits[:, None])
        else:
            candidate_mask = self.metric.screen(x, y, limits)
        self._measure(query, rows, y, candidate_mask, limits)

    def _measure(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        y: np.ndarray,
        candidate_mask: np.ndarray,
        limits: np.ndarray,
    ) -> None:
        i, j = np.divmod(np.flatnonzero(candidate_mask), len(rows))
        distance = self._between(self.queries, query[i], np.asfortranarray(y), j)
        self.hits.append(Hits(query[i], rows[j], distance).take(distance <= limits[i]))
        self.n_new_hits += len(i)

    def _between(
        self, x: np.ndarray, i: np.ndarray, y: np.ndarray, j: np.ndarray
    ) -> np.ndarray:
        """Compute distances between columns ``i`` of ``x`` and ``j`` of ``y``, in chunks."""
        distances = np.empty(len(i))
        for chunk in chunk_slices(len(i), _VALUES_PER_CHUNK // len(x)):
            pairs = take_columns(x, i[chunk]), take_columns(y, j[chunk])
            distances[chunk] = self.metric.between(*pairs)
        return distances

    def _kth_distance(
        self, x: np.ndarray, y: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray | float:
        """Return an upper bound on each query's ``k``-th distance, or infinity if too few rows."""
        if y.shape[1] < self.k:
            return np.inf
        top_k = np.argpartition(np.fmin(bounds, np.inf), self.k - 1, axis=1)[
            :, : self.k
        ]
        max_distance = self.metric.between(x[:, :, None], y.take(top_k, axis=1)).max(
            axis=1
        )
        has_too_few = np.isnan(np.take_along_axis(bounds, top_k, axis=1)).any(axis=1)
        return np.where(has_too_few, np.inf, max_distance)

    def _keep_nearest(self) -> None:
        hits = Hits.joined(self.hits).in_order()
        counts = np.bincount(hits.query)
        rank = np.arange(len(hits.query)) - (np.cumsum(counts) - counts)[hits.query]
        kth_hits = hits.take(rank == self.k - 1)
        self.limits[kth_hits.query] = kth_hits.distance
        self.hits, self.n_new_hits = [hits.take(rank < self.k)], 0


class _DonorSearch(_BatchSearch):
    """Search for imputation donors, with a neighbor list and distance limit per missing value.

    Each query scans a patch once for all of its missing values.
    """

    def __init__(
        self,
        block: BlockScan,
        queries: np.ndarray,
        limits: np.ndarray,
        n_missing: np.ndarray,
        position: np.ndarray,
    ):
        super().__init__(block, queries, limits)
        self.n_gaps, self.position = n_missing, position
        self.owner = np.repeat(np.arange(len(n_missing)), n_missing)
        self.first_gap = run_starts(self.owner)
        self._widest: dict[bytes, np.ndarray] = {}

    def run(self) -> Hits:
        visited = np.zeros((len(self.n_gaps), len(self.block.patches)), bool)
        if (unbounded := np.flatnonzero(np.isinf(self.limits))).size:
            query = self.owner[unbounded]
            visited[
                query, self._most_promising_patch(query, self.position[unbounded])
            ] = True
            self._visit(*np.nonzero(visited))

        radius = np.maximum.reduceat(self.limits, self.first_gap) / self.block.slack
        query, patch, lower_bound = self.block.boxes.in_reach(
            self.queries, radius, self.metric
        )
        pair, missing_idx = self._gaps_of(query)
        has_donor = self.block.present[self.position[missing_idx], patch[pair]] > 0
        pair = pair[has_donor]
        missing_idx = missing_idx[has_donor]
        unvisited = ~visited[query, patch]
        for fraction in (_CLOSE_FRACTION, 1):
            in_range = self.metric.within(
                lower_bound[pair],
                fraction * self.limits[missing_idx] / self.block.slack,
            )
            should_visit = unvisited & (
                np.bincount(pair[in_range], minlength=len(query)) > 0
            )
            self._visit(query[should_visit], patch[should_visit])
            unvisited &= ~should_visit
        return self.hits[0]

    def _comparison(
        self, rows: np.ndarray, n_queries: int
    ) -> Callable[[np.ndarray], None]:
        return partial(self._compare, rows=rows)

    def _gaps_of(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into ``query``, missing-value index) for each of their missing values."""
        local_idx = np.repeat(np.arange(len(query)), self.n_gaps[query])
        return local_idx, self.first_gap[query[local_idx]] + indices_within_groups(
            self.n_gaps[query]
        )

    def _compare(self, query: np.ndarray, rows: np.ndarray) -> None:
        y, has_value, position_mask, factor = donors = self.block.as_donors(rows)
        if np.isinf(max_limits := self._widest_limits(position_mask)[query]).any():
            candidate_mask = self._screen_unbounded(query, donors)
        else:
            candidate_mask = self.metric.screen_factors(
                self.factors.take(query, axis=0).T, factor, max_limits
            )

        i, j = np.divmod(np.flatnonzero(candidate_mask), len(rows))
        distance = self._between(self.queries, query[i], y, j)
        pair, missing_idx = self._gaps_of(query[i])
        is_match = has_value[self.position[missing_idx], j[pair]] & (
            distance[pair] <= self.limits[missing_idx]
        )
        self.hits.append(
            Hits(missing_idx, rows[j[pair]], distance[pair]).take(is_match)
        )
        self.n_new_hits += len(pair)

    def _widest_limits(self, position_mask: np.ndarray) -> np.ndarray:
        """Return an upper bound per query on its missing values' limits at ``position_mask``."""
        if (cache_key := position_mask.tobytes()) not in self._widest:
            self._widest[cache_key] = np.zeros(len(self.n_gaps))
            limits = np.where(position_mask[self.position], self.limits, 0.0)
            np.maximum.at(self._widest[cache_key], self.owner, limits)
        return self._widest[cache_key]

    def _screen_unbounded(self, query: np.ndarray, donors: _DonorPatch) -> np.ndarray:
        """Initialize unbounded limits from ``donors`` and return a mask of candidate pairs."""
        x, (local_idx, missing_idx) = take_columns(self.queries, query), self._gaps_of(
            query
        )
        has_donor = donors.serves[self.position[missing_idx]]
        estimates = self.metric.estimates(x, donors.points)
        if (unbounded := has_donor & np.isinf(self.limits[missing_idx])).any():
            unbounded_query = local_idx[unbounded]
            unbounded_idx = missing_idx[unbounded]
            bounds = np.where(
                donors.has_value[self.position[unbounded_idx]],
                estimates[unbounded_query],
                np.nan,
            )
            self.limits[unbounded_idx] = self._kth_distance(
                x.take(unbounded_query, axis=1), donors.points, bounds
            )
        max_limits = np.maximum.reduceat(
            np.where(has_donor, self.limits[missing_idx], 0), run_starts(local_idx)
        )
        return self.metric.within(estimates, max_limits[:, None])

    def _keep_nearest(self) -> None:
        super()._keep_nearest()
        self._widest.clear()


def _count_non_missing(points: np.ndarray, axis: int) -> np.ndarray:
    return (~np.isnan(points)).sum(axis=axis)
