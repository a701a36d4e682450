"""A fixed-size cache for per-word values that are expensive to compute."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from chronatlas.llm.arrays import from_binary_array
from chronatlas.llm.words import Words

SLOTS = 1 << 21


class WordCache:
    """A direct-mapped cache that evaluates a per-word function only for cache misses.

    Each word hashes to a 16-byte slot and evicts any existing entry on a miss. The cache therefore
    adapts as the vocabulary changes, and lookups take constant time regardless of load factor.
    """

    def __init__(self, compute: Callable[[pa.Array], np.ndarray], n_slots: int = SLOTS):
        self._compute = compute
        self._hashes = np.zeros(n_slots, np.uint64)
        self._values = np.zeros(n_slots)

    def __call__(self, words: pa.Array) -> np.ndarray:
        data, bounds = from_binary_array(words, np.uint8)
        hashes = Words(np.pad(data, (0, 8)), bounds[:-1], bounds[1:], bounds).hashes()
        slots = (hashes % np.uint64(len(self._hashes))).view(np.int64)
        values = self._values[slots]
        misses = np.flatnonzero((self._hashes[slots] != hashes) | (hashes == 0))
        values[misses] = self._compute(words.take(misses))
        inserts = misses[np.unique(slots[misses], return_index=True)[1]]
        self._hashes[slots[inserts]], self._values[slots[inserts]] = (
            hashes[inserts],
            values[inserts],
        )
        return values
