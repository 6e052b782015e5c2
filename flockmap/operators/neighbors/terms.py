"""Lookup-table lower bounds for distances that sum one term between 0 and 1 per dimension.

Bounding boxes prune poorly under these metrics, so a query is compared with most rows. The query
values in each dimension are binned into a few ranges, with frequent values in bins of their own.
The minimum term between a bin and a row is computed once and quantized by rounding down to an
integer. Bounding a pair then costs one addition per dimension.
"""

from __future__ import annotations

import numpy as np

from flockmap.functions.arrays import run_starts, chunk_slices
from flockmap.functions.distances import Metric

_MARKS = 24
_SUM_BYTES = 1 << 17


class QueryRanges:
    """Query values binned per dimension. ``unit`` is the distance of one quantization step."""

    def __init__(self, queries: np.ndarray, metric: Metric):
        self.metric = metric
        self.lines = np.empty(queries.shape, np.intp)
        bins = []
        n_bins = 0
        for position, values in enumerate(queries):
            low, high = _ranges(values)
            self.lines[position] = n_bins + np.searchsorted(high, values)
            bins.append((np.full(len(low), position), low, high))
            n_bins += len(low)
        self.position, self.low, self.high = map(np.concatenate, zip(*bins))
        self.steps, self.unit = metric.term_steps(len(queries))
        self.dtype = np.min_scalar_type(self.steps * len(queries))

    def bounds(self, query_idx: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Return distance lower bounds, in ``unit``, from each query to each point in ``table``."""
        sums = np.zeros((len(query_idx), table.shape[1]), self.dtype)
        bin_indices = self.lines[:, query_idx]
        chunks = chunk_slices(len(query_idx), _SUM_BYTES // table[0].nbytes)
        buffer = np.empty_like(sums[chunks[0]])
        for chunk in chunks:
            total = sums[chunk]
            terms = buffer[: chunk.stop - chunk.start]
            for bin_idx in np.ascontiguousarray(bin_indices[:, chunk]):
                total += table.take(bin_idx, axis=0, out=terms, mode="clip")
        return sums

    def screen(
        self, query_idx: np.ndarray, table: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask that is false only where a point is provably beyond the query's limit."""
        thresholds = np.minimum(
            self.metric.reach(limits) / self.unit, np.iinfo(self.dtype).max
        )
        return self.bounds(query_idx, table) <= thresholds.astype(self.dtype)[:, None]

    def tabulate(self, points: np.ndarray) -> np.ndarray:
        """Build the lookup table of minimum terms between each bin and each of ``points``."""
        table = np.empty((len(self.position), points.shape[1]), self.dtype)
        starts = run_starts(self.position).tolist()
        for values, bin_slice in zip(points, map(slice, starts, [*starts[1:], None])):
            distinct, inverse = np.unique(values, return_inverse=True)
            nearest = distinct.clip(
                self.low[bin_slice, None], self.high[bin_slice, None]
            )
            scaled_terms = self.metric.terms(nearest, distinct) * self.steps
            table[bin_slice] = scaled_terms.astype(self.dtype).take(inverse, axis=1)
        return table


def _ranges(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending bin bounds for sampled split points and the ``values`` between them."""
    sorted_values = np.sort(values)
    distinct = sorted_values[run_starts(sorted_values)]
    splits = np.union1d(
        *(array[:: len(array) // _MARKS + 1] for array in (sorted_values, distinct))
    )
    starts = run_starts(
        splits.searchsorted(distinct) + splits.searchsorted(distinct, "right")
    )
    return distinct[starts], np.maximum.reduceat(distinct, starts)
