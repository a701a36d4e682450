"""Toxicity classification with a sentence-level SVM and a subsequence string kernel.

The kernel of two sentences is the sum of their word kernels, so insults are still detected when
letters are inserted or deleted. The Nystrom approximation restricts the SVM to a few landmark words.
A sentence's margin is then a sum over its words, and each distinct word is evaluated only once.

A labelled text may be a single sentence or a whole document, so training uses multiple-instance
learning (Andrews, Tsochantaridis and Hofmann, 2002). Every sentence of a clean text is labelled
clean. The highest-scoring sentence of each toxic text is labelled toxic and is reselected every
round. A few sentences are also labelled toxic for each word that rarely occurs outside toxic texts.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from chronatlas.llm import arrays
from chronatlas.llm.documents import (
    sample_labelled_docs,
    map_texts,
    cache_per_worker,
    slice_batches,
    unique_column_name,
)
from chronatlas.llm.linear_models import fit_logistic, fit_svm, sigmoid
from chronatlas.llm.sentences import Sentences, join_sentences, split_sentences
from chronatlas.llm.string_kernel import Landmarks
from chronatlas.llm.word_cache import WordCache
from chronatlas.llm.words import hash_shingles, split_words

MAX_TOXIC_TEXTS = 1_000
MAX_CLEAN_TEXTS = 3_000
_TRAINING_ROUNDS = 3
_SENTENCES_PER_ROUND = 1_500
_EXAMPLES = 12
_STEM_BYTES = (4, 6)
_SLICE_BYTES = 1 << 20
_PRIOR_CALIBRATION = np.array([2.0, 0.0, 0.0, 0.0])


class ToxicityModel(NamedTuple):
    """SVM parameters over landmark words, plus a logistic calibration from margins to scores."""

    landmarks: list[bytes]
    weights: np.ndarray
    bias: float
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = MAX_TOXIC_TEXTS,
    max_clean: int = MAX_CLEAN_TEXTS,
    n_landmarks: int = 384,
    cost: float = 0.7,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a bounded sample of ``labels`` (``doc_id``, ``label``; 1 is toxic).

    The sample is capped per class at ``max_toxic`` and ``max_clean`` texts, so toxic texts can be
    rare in the input. Null labels and labels of unknown documents are ignored, and texts are
    deduplicated. If either class is missing, all texts get about the same score; with no labels at
    all, that score is below 0.5.
    """
    valid_docs = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    sample = sample_labelled_docs(
        valid_docs, labels, {1: max_toxic, 0: max_clean}, seed
    )
    rng = np.random.default_rng(seed)
    model = train(sample.toArrow().sort_by("doc_id"), n_landmarks, cost, rng)
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep_cols: Sequence[str] = ("doc_id",),
    output_col: str = "toxicity",
) -> DataFrame:
    """Return each row's ``keep_cols`` and a toxicity score from 0 to 1 in ``output_col``.

    The score covers all sentences and depends only on the text, so duplicate rows score the same.
    Null or blank text is scored as one clean sentence. If ``keep_cols`` includes ``output_col``,
    that column is overwritten. No shuffle is required.
    """
    text_col = unique_column_name(docs, "text")
    docs = docs.withColumn(text_col, make_valid_utf8("text"))
    scorer = cache_per_worker(docs.sparkSession, lambda: _make_scorer(model))
    return map_texts(
        docs, scorer, f"{output_col} double", keep_cols, [text_col], _SLICE_BYTES
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, docs.columns, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _make_scorer(model: ToxicityModel) -> Callable[[pa.Array], list[np.ndarray]]:
    """Build a batch scoring function that caches word scores across batches."""
    landmarks = Landmarks(model.landmarks)
    score_words = WordCache(lambda words: landmarks.weighted_sums(words, model.weights))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        sentences = split_sentences(texts)
        margins = _compute_margins(
            sentences, score_words(sentences.vocabulary), model.bias
        )
        logit_terms = _calibration_features(sentences, margins) * model.calibration[:-1]
        return [sigmoid(logit_terms.sum(axis=1) + model.calibration[-1])]

    return score_batch


def train(
    sample: pa.Table, n_landmarks: int, cost: float, rng: np.random.Generator
) -> ToxicityModel:
    """Fit a model to an Arrow table of ``text`` and ``label``."""
    sample = _deduplicate_by_minhash(sample)
    is_toxic = sample["label"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        log_odds = np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1))
        return ToxicityModel([], np.empty(0), -1.0, np.array([0, 0, 0, log_odds]))

    sentences = join_sentences(
        [split_sentences(b["text"]) for b in slice_batches(sample.to_batches())]
    )
    vocabulary = sentences.vocabulary
    text_ids = arrays.row_indices(sentences.bounds)
    clean_rows = np.flatnonzero(~is_toxic[text_ids])
    candidates = np.flatnonzero(is_toxic[text_ids])
    word_toxicity, n_clean = _score_word_toxicity(sentences, is_toxic)
    landmark_ids = np.argsort(-word_toxicity, kind="stable")[
        : n_landmarks - n_landmarks // 2
    ]
    margins = np.maximum.reduceat(
        word_toxicity[sentences.words], sentences.word_bounds[:-1]
    )
    # A sentence is a positive example for its top-scoring word if that score is near the text's
    # maximum, or so high that fewer than one vocabulary word is expected to reach it by chance.
    max_margins = np.maximum.reduceat(margins, sentences.bounds[:-1])[
        text_ids[candidates]
    ]
    confident_rows = candidates[
        margins[candidates] > np.clip(0.7 * max_margins, 2, np.log(len(vocabulary)))
    ]
    examples = [
        confident_rows[margins[confident_rows] == word_toxicity[i]][:_EXAMPLES]
        for i in landmark_ids
    ]
    negatives = rng.permutation(clean_rows)[:_SENTENCES_PER_ROUND]

    for _ in range(_TRAINING_ROUNDS):
        ranked_candidates = candidates[
            np.lexsort((-margins[candidates], text_ids[candidates]))
        ]
        top_per_text = ranked_candidates[arrays.run_bounds(text_ids[candidates])[:-1]]
        positives = _select_sentences(
            sentences, np.unique(np.concatenate([top_per_text, *examples]))
        )
        hard_negatives = clean_rows[
            np.argsort(-margins[clean_rows], kind="stable")[:_SENTENCES_PER_ROUND]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        batches = [
            _select_sentences(sentences, negatives),
            positives,
            _inject_typos(positives, rng),
        ]

        landmarks = Landmarks(vocabulary.take(landmark_ids).to_pylist())
        projection = landmarks.nystrom_map()
        features = np.vstack(
            [_features(batch, landmarks, projection) for batch in batches]
        )
        *weights, bias = fit_svm(
            features, np.arange(len(features)) >= len(negatives), cost
        )
        weights = projection @ weights
        word_scores = landmarks.weighted_sums(vocabulary, weights)
        margins = _compute_margins(sentences, word_scores, bias)

        # Add benign words that resemble insults as landmarks so the model can distinguish them.
        confusion = word_scores * np.sqrt(np.log1p(n_clean))
        confusion[landmark_ids] = -np.inf
        n_to_add = min(
            n_landmarks // 2 // (_TRAINING_ROUNDS - 1),
            len(vocabulary) - len(landmark_ids),
        )
        landmark_ids = np.concatenate(
            [landmark_ids, np.argsort(-confusion, kind="stable")[:n_to_add]]
        )

    calibration = fit_logistic(
        _calibration_features(sentences, margins), is_toxic, _PRIOR_CALIBRATION
    )
    return ToxicityModel(landmarks.words.to_pylist(), weights, bias, calibration)


def _compute_margins(
    sentences: Sentences, word_scores: np.ndarray, bias: float
) -> np.ndarray:
    return arrays.row_sums(word_scores[sentences.words], sentences.word_bounds) + bias


def _calibration_features(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
    """Build per-text features from the max margin and the soft count and share of toxic sentences."""
    counts = np.diff(sentences.bounds)
    max_margins = np.full(len(counts), -1.0)
    max_margins[counts > 0] = np.maximum.reduceat(
        margins, sentences.bounds[:-1][counts > 0]
    )
    soft_counts = arrays.row_sums(np.clip(margins + 0.5, 0, 1), sentences.bounds)
    sqrt_fractions = np.sqrt(soft_counts / np.maximum(counts, 1))
    return np.column_stack(
        [np.clip(max_margins, -1, 2), np.log1p(soft_counts), 5 * sqrt_fractions]
    )


def _deduplicate_by_minhash(sample: pa.Table) -> pa.Table:
    """Keep one text per label and MinHash so duplicates do not inflate word toxicity scores."""
    first_rows, offset = {}, 0
    for batch in slice_batches(sample.to_batches()):
        words = split_words(batch["text"])
        hashes, bounds = hash_shingles(words.hashes(), words.bounds, 5)
        has_sentences = np.diff(split_sentences(batch["text"]).bounds) > 0
        for row in np.flatnonzero(has_sentences):
            key = (
                batch["label"][row].as_py(),
                hashes[bounds[row] : bounds[row + 1]].min(),
            )
            first_rows.setdefault(key, offset + row)
        offset += len(batch)
    return sample.take(pa.array(first_rows.values(), pa.int64()))


def _score_word_toxicity(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Score how specific each word is to toxic texts, and count the clean texts that contain it.

    Individual inflections of an insult may be too rare to score reliably. A word that skews toward
    toxic texts can therefore inherit its stem's score, computed from the texts that use the stem
    more than once.
    """
    text_bounds = sentences.word_bounds[sentences.bounds]
    base_rate = is_toxic.mean()

    def score_groups(group_ids: np.ndarray, min_count: int) -> tuple[np.ndarray, ...]:
        doc_freq = np.zeros((2, len(group_ids)), np.int32)
        for label, words in zip(
            is_toxic.astype(int), np.split(sentences.words, text_bounds[1:-1])
        ):
            groups, counts = np.unique(group_ids[words], return_counts=True)
            doc_freq[label, groups[counts >= min_count]] += 1
        n_texts = doc_freq.sum(axis=0)[group_ids]
        n_toxic = doc_freq[1, group_ids]
        toxic_rate = (n_toxic + base_rate) / (n_texts + 1)
        scores = (
            n_toxic
            * toxic_rate**2
            * np.log(toxic_rate / base_rate)
            * (2 * toxic_rate > 1 + base_rate)
        )
        return scores, toxic_rate, n_texts - n_toxic

    scores, toxic_rate, n_clean = score_groups(
        np.arange(len(sentences.vocabulary), dtype=np.int32), 1
    )
    for length in _STEM_BYTES:
        stems = pc.binary_slice(sentences.vocabulary, 0, length).dictionary_encode()
        stem_scores = score_groups(stems.indices.to_numpy(), 2)[0]
        scores = np.maximum(
            scores,
            stem_scores * toxic_rate * (toxic_rate > 2 * base_rate * (1 - base_rate)),
        )
    return scores + toxic_rate, n_clean


def _select_sentences(sentences: Sentences, rows: np.ndarray) -> Sentences:
    lengths = sentences.word_bounds[rows + 1] - sentences.word_bounds[rows]
    words = sentences.words[arrays.ranges(sentences.word_bounds[rows], lengths)]
    vocab_ids, words = arrays.factorize(words)
    text_bounds = np.arange(len(rows) + 1)
    return Sentences(
        sentences.vocabulary.take(vocab_ids),
        words,
        arrays.lengths_to_bounds(lengths),
        text_bounds,
    )


def _inject_typos(sentences: Sentences, rng: np.random.Generator) -> Sentences:
    """Augment sentences by inserting one random letter into every word."""
    data, bounds = arrays.from_binary_array(
        sentences.vocabulary.take(sentences.words), np.uint8
    )
    positions = rng.integers(bounds[:-1] + 1, bounds[1:], endpoint=True)
    letters = rng.integers(ord("a"), ord("z"), len(positions), endpoint=True)
    misspelled = arrays.to_binary_array(
        np.insert(data, positions, letters), bounds + np.arange(len(bounds))
    )
    return sentences._replace(vocabulary=misspelled, words=np.arange(len(positions)))


def _features(
    sentences: Sentences, landmarks: Landmarks, projection: np.ndarray
) -> np.ndarray:
    rows = np.arange(len(sentences.word_bounds) - 1)
    features = []
    for batch_rows in np.array_split(rows, len(rows) // 64 + 1):
        batch = _select_sentences(sentences, batch_rows)
        word_kernels = np.vstack(list(landmarks.compare(batch.vocabulary)))
        features.append(
            arrays.row_sums(word_kernels[batch.words], batch.word_bounds) @ projection
        )
    return np.vstack(features, dtype=np.float32)
