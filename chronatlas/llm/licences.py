"""Detect licence notices using a positional index of their rarest words.

Each key phrase of a template is indexed by its words with the highest inverse document frequency
(IDF) in the corpus, along with their positions in the template. Only these words are looked up in a
document. Where all of a template's postings occur at the expected relative offsets, its key phrases
are verified word by word, and the remaining template words determine the score.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chronatlas.llm import arrays
from chronatlas.llm.documents import map_small_batches, map_texts, slice_batches
from chronatlas.llm.licence_templates import TEMPLATES, Template
from chronatlas.llm.words import PUNCTUATION_TABLE, split_words
from chronatlas.plans.grouping import summarize

_POSTINGS_PER_PHRASE = 2
_MATCHES_SCHEMA = (
    "array<struct<word: long, template: long, label: string, score: double>>"
)


class _IndexEntry(NamedTuple):
    """An indexed template. ``postings`` and ``phrases`` are offsets into ``words``."""

    words: np.ndarray
    weights: np.ndarray
    postings: list[int]
    phrases: list[range]


def find_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, slop: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all licence ``matches``, in position order, for each row.

    A match has the zero-based ``word`` offset of its first key phrase, the index and ``label`` of
    its ``template``, and a ``score``: the IDF-weighted fraction of template words found within
    ``slop`` words of their expected position. The same tolerance applies to key phrases. Words are
    runs of digits, letters and non-ASCII characters, compared after lowercasing A-Z.

    The full text is searched; null or empty text has no words and no matches. Duplicate rows are
    each searched and counted, other columns are ignored, and no text is shuffled.
    """
    vocabulary = np.unique(_hashes(" ".join(template.text for template in templates)))
    idf = _compute_idf(docs, vocabulary)
    template_index = [
        _build_index_entry(template, vocabulary, idf) for template in templates
    ]
    labels = pa.array([template.label for template in templates], pa.string())

    def scan_texts(texts: pa.Array) -> list:
        index = _PositionalIndex(texts, vocabulary)
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for template_id, entry in enumerate(template_index):
            if len(index.places(entry.words[entry.postings[0]])):
                positions, scores = _match_template(index, entry, slop)
                results.append(
                    (positions, np.full(len(positions), template_id), scores)
                )
        position, template_id, score = map(np.concatenate, zip(*results))
        order = np.lexsort((template_id, position))
        position = position[order]
        template_id = template_id[order]
        score = score[order]
        columns = [
            position - index.bounds[index.owner(position)],
            template_id,
            labels.take(template_id),
            score,
        ]
        matches = pa.StructArray.from_arrays(
            columns, ["word", "template", "label", "score"]
        )
        matches_by_doc = arrays.to_list_array(
            matches, np.searchsorted(position, index.bounds)
        )
        return [np.diff(index.bounds), matches_by_doc]

    return map_texts(
        docs,
        scan_texts,
        f"n_words long, matches {_MATCHES_SCHEMA}",
        slice_bytes=1 << 20,
    )


class _PositionalIndex:
    """Positions of licence words in a batch of documents. Out-of-vocabulary words have id -1."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        words = split_words(texts, PUNCTUATION_TABLE)
        self.bounds = words.bounds
        self.words = (
            pc.index_in(words.hashes(), pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(self.words >= 0)
        self.postings = np.sort(
            self.words[positions].astype(np.int64) << 32 | positions
        )

    def places(self, word_id: int) -> np.ndarray:
        start, end = np.searchsorted(self.postings, [word_id << 32, word_id + 1 << 32])
        return self.postings[start:end] & 0xFFFFFFFF

    def owner(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def locate(
        self, phrase: np.ndarray, expected: np.ndarray, doc_idx: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return the ``phrase`` start nearest each ``expected`` position in its document, or -1."""
        starts = expected[:, None] + np.array(sorted(range(-slop, slop + 1), key=abs))
        doc_start = self.bounds[doc_idx, None]
        doc_end = self.bounds[doc_idx + 1, None]
        is_match = (starts >= doc_start) & (starts + len(phrase) <= doc_end)
        for offset, word_id in enumerate(phrase):
            is_match &= self.words.take(starts + offset, mode="clip") == word_id
        return np.where(
            is_match.any(axis=1),
            starts[np.arange(len(expected)), is_match.argmax(axis=1)],
            -1,
        )


def _match_template(
    index: _PositionalIndex, entry: _IndexEntry, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    rarest_offset, *other_offsets = entry.postings
    candidates = index.places(entry.words[rarest_offset])

    def locate_span(span: range) -> np.ndarray:
        expected = candidates + span.start - rarest_offset
        tolerance = 0 if rarest_offset in span else slop
        return index.locate(
            entry.words[span], expected, index.owner(candidates), tolerance
        )

    for span in [
        *(range(offset, offset + 1) for offset in other_offsets),
        *entry.phrases,
    ]:
        candidates = candidates[locate_span(span) >= 0]
        if not len(candidates):
            return candidates, np.empty(0)
    present_masks = [
        locate_span(range(offset, offset + 1)) >= 0
        for offset in range(len(entry.words))
    ]
    missing_weight = sum(
        weight * ~is_present for weight, is_present in zip(entry.weights, present_masks)
    )
    return locate_span(entry.phrases[0]), 1 - missing_weight / entry.weights.sum()


def _hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text]), PUNCTUATION_TABLE).hashes()


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute smoothed IDF. Each task emits one count per licence word, plus its document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slice_batches(batches):
            index = _PositionalIndex(batch["text"], vocabulary)
            word_id = index.postings >> 32
            doc_idx = index.owner(index.postings & 0xFFFFFFFF)
            counts += np.bincount(
                word_id[arrays.run_bounds(word_id, doc_idx)[:-1]], minlength=len(counts)
            )
            counts[-1] += len(batch)
        yield pa.record_batch({"word": np.arange(len(counts)), "n": counts})

    counts = np.zeros(len(vocabulary) + 1)
    partial_counts = map_small_batches(
        docs.select("text"), count_doc_frequencies, "word long, n long"
    )
    for word_id, doc_frequency in summarize(
        partial_counts, ["word"], "sum(n)"
    ).collect():
        counts[word_id] = doc_frequency
    return np.log((counts[-1] + 2) / (counts[:-1] + 1))


def _build_index_entry(
    template: Template, vocabulary: np.ndarray, idf: np.ndarray
) -> _IndexEntry:
    hashes = _hashes(template.text)
    word_ids = arrays.find_sorted(vocabulary, hashes)
    phrases = []
    for phrase in map(_hashes, template.key_phrases or [template.text]):
        spans = (
            range(start, start + len(phrase))
            for start in range(len(word_ids) - len(phrase) + 1)
        )
        span = next(
            (span for span in spans if np.array_equal(hashes[span], phrase)), None
        )
        if not span:
            raise ValueError(f"a key phrase is empty or not part of {template.text!r}")
        phrases.append(span)

    def rank_by_idf(offsets) -> list[int]:
        return sorted(offsets, key=lambda offset: (-idf[word_ids[offset]], offset))

    postings = {
        offset
        for span in phrases
        for offset in rank_by_idf(span)[:_POSTINGS_PER_PHRASE]
    }
    return _IndexEntry(word_ids, idf[word_ids], rank_by_idf(postings), phrases)
