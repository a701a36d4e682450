"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmark words.

Similarity is based on shared subsequences of three symbols, which need not be contiguous. Each
skipped symbol multiplies an occurrence's weight by ``DECAY``, and occurrences that skip more than
``MAX_SKIPPED`` are ignored. Symbols are the bytes of a word plus a boundary marker at each end.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronatlas.llm import arrays

DECAY = 0.8
MAX_SKIPPED = 4
_WORDS_PER_BATCH = 256


class Landmarks:
    """A small set of reference words against which the kernel is evaluated."""

    def __init__(self, words: Sequence[bytes]):
        self.words = pa.array(words, pa.binary())
        word_ids, subsequences, weights = _extract_subsequence_features(self.words)
        order = np.argsort(subsequences, kind="stable")
        self._word = word_ids[order]
        self._weight = weights[order]
        bounds = arrays.run_bounds(subsequences[order])
        self._bounds = np.concatenate([[0], bounds])
        self._row_of = np.zeros(1 << 24, np.min_scalar_type(len(bounds)))
        self._row_of[subsequences[order][bounds[:-1]]] = np.arange(1, len(bounds))

    def compare(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield batches of kernel matrix rows: squared cosine similarities, 1 for equal words."""
        n_landmarks = len(self.words)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words.slice(start, _WORDS_PER_BATCH)
            word_ids, subsequences, weights = _extract_subsequence_features(batch)
            rows = self._row_of[subsequences]
            matched = np.flatnonzero(rows)
            posting_starts = self._bounds[rows[matched]]
            counts = self._bounds[rows[matched] + 1] - posting_starts
            posting_idx = arrays.ranges(posting_starts, counts)
            flat_idx = (
                np.repeat(word_ids[matched] * n_landmarks, counts)
                + self._word[posting_idx]
            )
            products = np.repeat(weights[matched], counts) * self._weight[posting_idx]
            cosines = np.bincount(flat_idx, products, len(batch) * n_landmarks).reshape(
                len(batch), n_landmarks
            )
            yield np.square(cosines, dtype=np.float64)

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each word's kernel values against the landmarks."""
        sums = [np.einsum("ij,j->i", batch, weights) for batch in self.compare(words)]
        return np.concatenate([np.empty(0), *sums])

    def nystrom_map(self) -> np.ndarray:
        """Return the matrix mapping kernel values to features whose dot products approximate them."""
        eigvals, eigvecs = np.linalg.eigh(np.vstack(list(self.compare(self.words))))
        return eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])


def _extract_subsequence_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's distinct length-3 subsequences with L2-normalized weights."""
    marker = pa.scalar(b" ", words.type)
    separator = pa.scalar(b"", words.type)
    data, bounds = arrays.from_binary_array(
        pc.binary_join_element_wise(marker, words, marker, separator), np.uint8
    )
    data, word_ids = data.astype(np.int64), arrays.row_indices(bounds)
    remaining_bytes = bounds[word_ids + 1] - np.arange(len(data))
    keys = []
    for last in range(2, MAX_SKIPPED + 3):
        first = np.flatnonzero(remaining_bytes > last)
        partial_keys = (
            word_ids[first] << 32
            | data[first] << 24
            | data[first + last] << 8
            | last - 2
        )
        keys += [partial_keys | data[first + middle] << 16 for middle in range(1, last)]
    keys = np.sort(np.concatenate(keys))
    starts = arrays.run_bounds(keys >> 8)[:-1]
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[keys & 0xFF], starts
    )
    word_ids = keys[starts] >> 32
    subsequences = keys[starts] >> 8 & 0xFFFFFF
    return (
        word_ids,
        subsequences,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )
