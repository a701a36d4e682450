"""Split batches of texts into sentences and normalize common word obfuscations.

Text is lowercased, punctuation within words is removed (``f.o.o.l``), and runs of three or more
single letters are merged into one word (``f o o l``). Words and sentences that exceed the length
limits are split into chunks rather than truncated.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronatlas.llm import arrays
from chronatlas.llm.words import WHITESPACE_TABLE, Words, join_texts, split_joined

WORD_BYTES = 32
SENTENCE_WORDS = 16
_SEPARATOR_TRANSLATION = bytes.maketrans(b"!?\t\v\f\r", b"..    ")
_OTHER_PUNCTUATION = re.sub(rb"[a-z0-9.!?\s]", b"", bytes(range(128)))


class Sentences(NamedTuple):
    """Dictionary-encoded sentences for a batch of texts.

    ``words`` holds each sentence's distinct words as indices into ``vocabulary``. ``word_bounds``
    holds the word offsets of each sentence, and ``bounds`` the sentence offsets of each text.
    """

    vocabulary: pa.Array
    words: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at line breaks and at ``.``, ``!`` or ``?`` followed by whitespace."""
    lowered = pc.utf8_lower(texts).fill_null("").cast(pa.large_binary()).to_pylist()
    joined, text_bounds = join_texts(
        pa.array(map(_normalize_text, lowered), pa.large_binary())
    )
    words = split_joined(joined, text_bounds, WHITESPACE_TABLE)
    if len(gaps := _find_spaced_letter_gaps(joined, words)):
        joined = np.delete(np.frombuffer(joined, np.uint8), gaps).tobytes()
        text_bounds = text_bounds - np.searchsorted(gaps, text_bounds)
        words = split_joined(joined, text_bounds, WHITESPACE_TABLE)
    starts, ends = _cut(words.starts, words.ends, WORD_BYTES)

    unique_hashes, word_ids = arrays.factorize(
        words._replace(starts=starts, ends=ends).hashes()
    )
    occurrence_idx = np.empty(len(unique_hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    lengths = ends[occurrence_idx] - starts[occurrence_idx]
    vocab_bytes = words.data[arrays.ranges(starts[occurrence_idx], lengths)]

    breaks = np.searchsorted(
        starts, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord("\n"))
    )
    sentence_starts, _ = _cut(breaks[:-1], breaks[1:], SENTENCE_WORDS)
    sentence_ids = arrays.row_indices(np.append(sentence_starts, len(word_ids)))
    packed_ids = np.sort(sentence_ids << 32 | word_ids)
    packed_ids = packed_ids[arrays.run_bounds(packed_ids)[:-1]]
    return Sentences(
        arrays.to_binary_array(vocab_bytes, arrays.lengths_to_bounds(lengths)),
        packed_ids.astype(np.int32),
        arrays.run_bounds(packed_ids >> 32),
        np.searchsorted(starts[sentence_starts], text_bounds),
    )


def join_sentences(batches: list[Sentences]) -> Sentences:
    """Concatenate sentence batches and merge their vocabularies."""
    merged = pa.concat_arrays(
        [batch.vocabulary for batch in batches]
    ).dictionary_encode()
    vocab_ends = np.cumsum([len(batch.vocabulary) for batch in batches])
    id_maps = np.split(merged.indices.to_numpy(), vocab_ends[:-1])
    return Sentences(
        merged.dictionary,
        np.concatenate(
            [id_map[batch.words] for id_map, batch in zip(id_maps, batches)]
        ),
        arrays.lengths_to_bounds(
            np.concatenate([np.diff(batch.word_bounds) for batch in batches])
        ),
        arrays.lengths_to_bounds(
            np.concatenate([np.diff(batch.bounds) for batch in batches])
        ),
    )


def _normalize_text(text: bytes) -> bytes:
    text = text.translate(_SEPARATOR_TRANSLATION, _OTHER_PUNCTUATION)
    return text.replace(b". ", b"\n").replace(b".", b"")


def _find_spaced_letter_gaps(joined: bytes, words: Words) -> np.ndarray:
    letter_offsets = words.starts[words.ends - words.starts == 1]
    gaps = letter_offsets[:-1][np.diff(letter_offsets) == 2] + 1
    gaps = gaps[np.frombuffer(joined, np.uint8)[gaps] == ord(" ")]
    is_adjacent = np.diff(gaps) == 2
    return np.union1d(gaps[:-1][is_adjacent], gaps[1:][is_adjacent])


def _cut(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_length``, dropping empty ranges."""
    counts = -((starts - ends) // max_length)
    if (counts == 1).all():
        return starts, ends
    chunk_starts = np.repeat(starts, counts) + max_length * arrays.ranges(0, counts)
    return chunk_starts, np.minimum(chunk_starts + max_length, np.repeat(ends, counts))
