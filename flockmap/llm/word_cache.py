"""Per-word cache. Most words in a corpus repeat, so a task tokenizes each distinct word once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flockmap.functions.arrays import slices_by_size

CACHE_BYTES = 24 << 20
_NEW_BYTES_PER_CALL = 128 << 10


class WordCache:
    """Memoizes ``compute(words)`` for the first words seen, which include the frequent ones.

    Once the cache is full, uncached words are recomputed on each lookup; results are unaffected.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = CACHE_BYTES
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)

    def look_up(self, words: pa.BinaryArray) -> pa.Array:
        """Return the value for each of ``words``, computing any cache misses."""
        encoded = words.dictionary_encode()
        indices = (
            pc.index_in(encoded.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = encoded.dictionary.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        spans = slices_by_size(pc.binary_length(misses).to_numpy(), _NEW_BYTES_PER_CALL)
        values = pa.concat_arrays(
            [self._values, *(self._compute(misses[span]) for span in spans)]
        )
        if values.nbytes + self._words.nbytes + misses.nbytes <= self._capacity:
            self._words, self._values = pa.concat_arrays([self._words, misses]), values
        return values.take(indices[encoded.indices.to_numpy()])
