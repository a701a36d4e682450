"""Tokenize batches of texts and compute 64-bit hashes of words and word shingles.

No Python object is allocated per word. Two distinct words or shingles collide with probability
2**-64.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chronatlas.llm.arrays import (
    lengths_to_bounds,
    rolling_hash,
    ranges,
    row_sums,
    hash_with_salt,
)

SPACE = 0x20
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_separator_table(pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps bytes matching ``pattern`` to spaces."""
    return re.sub(pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = make_separator_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = make_separator_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words(NamedTuple):
    """Word i is ``data[starts[i]:ends[i]]``; text t has the words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * ranges(1, n_tail_chunks)
        tail_chunks = uint64_view[self.starts[word_idx] + offsets]
        tail_chunks &= _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        hashes[long_words] += row_sums(
            hash_with_salt(tail_chunks, offsets), lengths_to_bounds(n_tail_chunks)
        )
        return hash_with_salt(hashes, lengths)


def join_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Join texts as UTF-8 with newlines around each, and return the bytes and text bounds.

    Nulls are treated as empty strings.
    """
    parts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return b"\n".join([b"", *parts, b"\n" * 8]), lengths_to_bounds(lengths + 1) + 1


def split_joined(joined: bytes, text_bounds: np.ndarray, table: bytes) -> Words:
    """Tokenize joined texts using a translation table from ``make_separator_table``."""
    data = np.frombuffer(joined.translate(table), np.uint8)
    in_word = data != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_bounds))


def split_words(texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> Words:
    """Tokenize each text into words, lowercasing A-Z."""
    return split_joined(*join_texts(texts), table)


def hash_shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's ``width``-word shingles in order; a shorter non-empty text yields one."""
    lengths = np.diff(bounds)
    padded_bounds = lengths_to_bounds(lengths + width - 1)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[ranges(padded_bounds[:-1], lengths)] = word_hashes
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return rolling_hash(padded, width)[
        ranges(padded_bounds[:-1], counts)
    ], lengths_to_bounds(counts)
