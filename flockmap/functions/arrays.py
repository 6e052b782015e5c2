"""Arrow/NumPy conversion helpers for use inside tasks, and deterministic random numbers."""

from __future__ import annotations

import pickle
from typing import Any

import numpy as np
import pyarrow as pa


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column to NumPy; equal-length lists become matrix rows and nulls become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an ``array<double>`` column."""
    values = np.ascontiguousarray(matrix, dtype=np.float64).ravel()
    return to_list_array(values, np.full(len(matrix), matrix.shape[1]))


def take_columns(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the selected columns as a row-major matrix. Much faster on column-major input."""
    if not matrix.flags.f_contiguous:
        return matrix.take(indices, axis=1)
    return np.ascontiguousarray(matrix.T.take(indices, axis=0).T)


def pack(payload: Any) -> bytes:
    """Pickle arrays to pass them between the stages of a job.

    The bytes are written to the job's own shuffle files and checkpoints, but never to a saved
    model or an export.
    """
    return pickle.dumps(payload, protocol=pickle.HIGHEST_PROTOCOL)


def unpack_all(column: pa.Array | pa.ChunkedArray) -> list[Any]:
    """Deserialize every value in a binary column written with :func:`pack`."""
    return [pickle.loads(value.as_buffer()) for value in column]


def chunk_slices(length: int, chunk_size: int) -> list[slice]:
    """Split ``range(length)`` into consecutive slices of ``chunk_size`` (clamped to at least 1)."""
    chunk_size = max(chunk_size, 1)
    return [
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    ]


def slices_by_size(sizes: np.ndarray, size_limit: int) -> list[slice]:
    """Return consecutive slices that each total under ``size_limit``, excluding their last item."""
    starts = run_starts(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // size_limit
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


def indices_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(length)`` for each length in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    return np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))


def indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer key, in ascending order, to the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return dict(zip(keys[order[starts]].tolist(), np.split(order, starts[1:])))


def hashed_uniform(ids: np.ndarray, n_draws: int, *seeds: int) -> np.ndarray:
    """Draw ``n_draws`` uniform values in (0, 1) per id, determined only by the id and the seeds.

    Results are therefore reproducible across task retries and repartitioning.
    """
    streams = np.random.default_rng(seeds).integers(0, 2**64, n_draws, dtype=np.uint64)
    bits = mix_bits(mix_bits(ids.astype(np.uint64))[:, None] + streams)
    return ((bits >> np.uint64(12)) + 0.5) / 2.0**52


def mix_bits(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))
