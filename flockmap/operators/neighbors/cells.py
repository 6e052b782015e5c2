"""Partition space into cells with similar row counts and find the cells near a point."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from flockmap.functions.arrays import chunk_slices, take_columns
from flockmap.functions.distances import Metric

_LEAF = -1
_VALUES_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class PartitionTree:
    """A k-d tree. Points above a node's threshold go to child ``target + 1``; all others,
    including missing values, go to ``target``. At a leaf, ``target`` is the cell id."""

    axis: np.ndarray
    threshold: np.ndarray
    target: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_cells: int) -> PartitionTree:
        """Partition ``points`` (one per column) into roughly ``n_cells`` non-empty cells."""
        rows_per_cell = points.shape[1] / n_cells
        node_rows = [np.arange(points.shape[1])]
        nodes, n_leaves = [], 0
        for rows in node_rows:
            split = _choose_split(points, rows, rows_per_cell)
            if split is None:
                nodes.append((_LEAF, 0.0, n_leaves))
                n_leaves += 1
                continue
            axis, threshold = split
            nodes.append((axis, threshold, len(node_rows)))
            is_above = points[axis, rows] > threshold
            node_rows += [rows[~is_above], rows[is_above]]
        return cls(*map(np.array, zip(*nodes)))

    @property
    def n_cells(self) -> int:
        return int((self.axis == _LEAF).sum())

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point."""
        node = np.zeros(points.shape[1], dtype=np.int64)
        while (active := np.flatnonzero(self.axis[node] != _LEAF)).size:
            parent = node[active]
            node[active] = self.target[parent] + (
                points[self.axis[parent], active] > self.threshold[parent]
            )
        return self.target[node]


class BoundingBoxes:
    """Bounding boxes of the points in each cell. An axis with missing values is unbounded."""

    def __init__(self, cells: PartitionTree, low: np.ndarray, high: np.ndarray):
        """``low`` and ``high`` have one column per cell, with NaN on axes with missing values."""
        self.cells, self.extents = cells, (low, high)
        cell_ids = np.where(cells.axis == _LEAF, cells.target, 0)
        self.low = np.asfortranarray(
            np.where(np.isnan(low), -np.inf, low).take(cell_ids, axis=1)
        )
        self.high = np.asfortranarray(
            np.where(np.isnan(high), np.inf, high).take(cell_ids, axis=1)
        )
        for node in np.flatnonzero(cells.axis != _LEAF)[::-1]:
            children = slice(cells.target[node], cells.target[node] + 2)
            self.low[:, node] = self.low[:, children].min(axis=1)
            self.high[:, node] = self.high[:, children].max(axis=1)

    def cut_midway(self) -> BoundingBoxes:
        """Return the same boxes with each split threshold moved midway between its children.

        A fitted threshold equals the maximum of the lower child, so a new point just above it is
        routed to the upper child no matter how far away that child's rows are.
        """
        node = np.flatnonzero(
            (self.cells.axis != _LEAF) & np.isfinite(self.cells.threshold)
        )
        threshold = self.cells.threshold.copy()
        upper_child_min = self.low[self.cells.axis[node], self.cells.target[node] + 1]
        threshold[node] = threshold[node] / 2 + upper_child_min / 2
        return BoundingBoxes(replace(self.cells, threshold=threshold), *self.extents)

    def in_reach(
        self, points: np.ndarray, radius: np.ndarray, metric: Metric
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point, cell, distance to its box) for all cells within a point's ``radius``."""
        points, point_idx = np.asfortranarray(points), np.arange(points.shape[1])
        node = np.zeros_like(point_idx)
        matches = [(point_idx[:0], point_idx[:0], radius[:0])]
        while point_idx.size:
            lower_bound = self._bounds(points, point_idx, node, metric)
            in_range = metric.within(lower_bound, radius[point_idx])
            is_leaf = self.cells.axis[node] == _LEAF
            target = self.cells.target[node]
            is_match = in_range & is_leaf
            should_descend = in_range & ~is_leaf
            matches.append(
                (point_idx[is_match], target[is_match], lower_bound[is_match])
            )
            point_idx = np.repeat(point_idx[should_descend], 2)
            node = (target[should_descend, None] + (0, 1)).ravel()
        return tuple(np.concatenate(part) for part in zip(*matches))

    def _bounds(
        self,
        points: np.ndarray,
        point_idx: np.ndarray,
        node: np.ndarray,
        metric: Metric,
    ) -> np.ndarray:
        bounds = np.empty(len(point_idx))
        for chunk in chunk_slices(len(point_idx), _VALUES_PER_CHUNK // len(points)):
            low = take_columns(self.low, node[chunk])
            high = take_columns(self.high, node[chunk])
            bounds[chunk] = metric.to_box(
                take_columns(points, point_idx[chunk]), low, high
            )
        return bounds


def _axis_spreads(points: np.ndarray) -> np.ndarray:
    """Return the sum of absolute deviations from the mean per axis, or -1 if it does not vary."""
    varies = np.fmin.reduce(points, axis=1) < np.fmax.reduce(points, axis=1)
    candidates = points[varies]
    spreads = np.full(len(points), -1.0)
    deviations = np.abs(candidates - np.nanmean(candidates, axis=1, keepdims=True))
    spreads[varies] = np.nansum(deviations, axis=1)
    return spreads


def _choose_split(
    points: np.ndarray, rows: np.ndarray, rows_per_cell: float
) -> tuple[int, float] | None:
    """Return the axis with the largest spread and its split threshold, or ``None`` for a leaf."""
    n_cells = round(len(rows) / rows_per_cell)
    if n_cells < 2:
        return None
    axis_chunks = chunk_slices(len(points), _VALUES_PER_CHUNK // len(rows))
    spreads = np.concatenate(
        [_axis_spreads(points[axes].take(rows, axis=1)) for axes in axis_chunks]
    )
    if spreads[axis := int(spreads.argmax())] < 0:
        return None
    values = points[axis, rows]
    values = np.sort(values[~np.isnan(values)])
    # A single missing value makes a cell unbounded on this axis, so split those points off first.
    if len(rows) - len(values) >= rows_per_cell / 8:
        return axis, -np.inf
    balanced_threshold = values[max(len(values) * (n_cells // 2) // n_cells - 1, 0)]
    return axis, min(balanced_threshold, values[values < values[-1]][-1])
