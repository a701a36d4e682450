"""Score text quality with a factorisation machine over hashed words, text statistics and metadata.

Each feature has a weight and a short vector of latent factors, and each pair of features in a
document interacts through the dot product of their vectors. The pairwise sum is half the difference
between the squared sum and the sum of squares, so scoring is linear in the number of features
(Rendle, 2010).
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from chronatlas.llm import arrays
from chronatlas.llm.documents import sample_labelled_docs, map_texts
from chronatlas.llm.linear_models import sigmoid
from chronatlas.llm.words import PUNCTUATION_TABLE, join_texts, split_joined

MAX_TRAINING_TEXTS = 8_000
WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10
N_STATISTICS = 13
N_FEATURES = N_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS

# Byte classes whose relative frequency in a text is used as a feature.
_BYTE_CLASS_PATTERNS = (
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,]",
    rb"[!?]",
    rb"[#$%&*+<=>@^_|~]",
    rb"\n",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            k
            for k, pattern in enumerate(_BYTE_CLASS_PATTERNS, 1)
            if re.match(pattern, bytes([byte]))
        ),
        0,
    )
    for byte in range(256)
)
_BATCH_ROWS = 64


class Features(NamedTuple):
    """Sparse feature rows in CSR layout. Each starts with all the statistics, so none is empty."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        """Select rows by index."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        positions = arrays.ranges(self.bounds[rows], lengths)
        return Features(
            self.index[positions],
            self.value[positions],
            arrays.lengths_to_bounds(lengths),
        )


class FactorizationMachine(NamedTuple):
    """Factorisation machine parameters, with the shift and scale used to standardise features."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    shift: np.ndarray
    scale: np.ndarray

    def scaled(self, features: Features) -> Features:
        """Standardise the statistics and clip values far outside the training distribution."""
        value = (features.value - self.shift[features.index]) * self.scale[
            features.index
        ]
        return features._replace(value=np.clip(value, -2, 2))

    def logits(self, scaled: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and the per-factor sums over its features."""
        terms = self.factors.take(scaled.index, axis=1) * scaled.value
        factor_sums = np.add.reduceat(terms, scaled.bounds[:-1], axis=1)
        unary_terms = (
            self.weights[scaled.index] * scaled.value - np.square(terms).sum(axis=0) / 2
        )
        pairwise_terms = np.square(factor_sums).sum(axis=0) / 2
        return (
            self.bias + arrays.row_sums(unary_terms, scaled.bounds) + pairwise_terms,
            factor_sums,
        )


class QualityModel(NamedTuple):
    """A fitted factorisation machine and the SQL expressions for its metadata features."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_texts: int = MAX_TRAINING_TEXTS,
    rank: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> QualityModel:
    """Fit on at most ``max_texts`` texts using ``labels`` (``doc_id``, ``label``; 1 is good).

    ``metadata`` lists SQL expressions over ``docs`` used as categorical features, with null as its
    own category. Null labels and labels for unknown documents are ignored, and duplicate rows count
    once. With no labels, every text scores 0.5.
    """
    with_categories = docs.select("doc_id", "text", _hash_categories(metadata))
    sample = map_texts(
        sample_labelled_docs(with_categories, labels, max_texts, seed),
        _extract_packed_features,
        "index binary, value binary",
        keep=["doc_id", "label"],
        reads=["text", "categories"],
    )
    table = sample.toArrow().sort_by("doc_id")
    index, bounds = arrays.from_binary_array(table["index"], np.uint16)
    features = Features(
        index, arrays.from_binary_array(table["value"], np.float32)[0], bounds
    )
    machine = _train(
        features, table["label"].to_numpy(), rank, steps, np.random.default_rng(seed)
    )
    return QualityModel(machine, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``quality`` score from 0 to 1 for each row, using its full text.

    Null text is scored as empty, identical text and metadata get the same score, and duplicate rows
    are each scored. Other columns are ignored unless ``metadata`` references them. No shuffle is
    required.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(tuple(model.machine))

    def score_batch(texts: pa.Array, categories: pa.Array) -> list[np.ndarray]:
        machine = FactorizationMachine(*broadcast_params.value)
        return [
            sigmoid(machine.logits(machine.scaled(featurize(texts, categories)))[0])
        ]

    with_categories = docs.select("doc_id", "text", _hash_categories(model.metadata))
    return map_texts(
        with_categories, score_batch, "quality double", reads=["text", "categories"]
    )


def featurize(texts: pa.Array, categories: pa.Array) -> Features:
    """Extract text statistics, one-hot categories and square-root hashed term frequencies."""
    joined, text_bounds = join_texts(texts)
    words = split_joined(joined, text_bounds, PUNCTUATION_TABLE)
    hashes = words.hashes()
    word_rows = arrays.row_indices(words.bounds)
    lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)
    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.diff(text_bounds)

    buckets = (hashes % np.uint64(WORD_BUCKETS)).view(np.int64)
    entries, counts = np.unique(word_rows * WORD_BUCKETS + buckets, return_counts=True)
    entry_rows, buckets = np.divmod(entries, WORD_BUCKETS)
    n_buckets = np.bincount(entry_rows, minlength=len(texts))
    repeats_previous = (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASS_TABLE), np.uint8)
    classified = np.flatnonzero(byte_classes != 0)
    byte_classes, class_bounds = byte_classes[classified], np.searchsorted(
        classified, text_bounds
    )
    ratios = [
        *(
            arrays.row_sums(byte_classes == byte_class, class_bounds, np.int64)
            * per_byte
            for byte_class in range(1, len(_BYTE_CLASS_PATTERNS) + 1)
        ),
        arrays.row_sums(lengths <= 3, words.bounds, np.int64) * per_word,
        arrays.row_sums(lengths > 15, words.bounds, np.int64) * per_word,
        np.bincount(word_rows[1:][repeats_previous], minlength=len(texts)) * per_word,
        n_buckets * per_word,
        n_words * per_byte,
        arrays.row_sums(lengths, words.bounds) * per_byte,
    ]

    category_buckets = categories.flatten().to_numpy().reshape(len(texts), -1)
    n_fixed = N_STATISTICS + category_buckets.shape[1]
    bounds = arrays.lengths_to_bounds(n_fixed + n_buckets)
    index = np.empty(bounds[-1], np.int64)
    value = np.ones(bounds[-1])
    fixed_slots = bounds[:-1, None] + np.arange(n_fixed)
    index[fixed_slots[:, :N_STATISTICS]] = np.arange(N_STATISTICS)
    value[fixed_slots[:, :N_STATISTICS]] = np.column_stack(
        [*np.sqrt(ratios), np.log1p(n_words) / 10]
    )
    index[fixed_slots[:, N_STATISTICS:]] = N_STATISTICS + category_buckets
    word_slots = arrays.ranges(bounds[:-1] + n_fixed, n_buckets)
    index[word_slots] = N_STATISTICS + METADATA_BUCKETS + buckets
    value[word_slots] = np.sqrt(counts * per_word[entry_rows])
    return Features(index, value, bounds)


def _hash_categories(metadata: Sequence[str]) -> Column:
    buckets = [
        f"pmod(xxhash64({n}, {sql}), {METADATA_BUCKETS})"
        for n, sql in enumerate(metadata)
    ]
    return expr(f"CAST(array({', '.join(buckets)}) AS array<int>) AS categories")


def _extract_packed_features(texts: pa.Array, categories: pa.Array) -> list[pa.Array]:
    index, value, bounds = featurize(texts, categories)
    return [
        arrays.to_binary_array(a, bounds)
        for a in (index.astype(np.uint16), value.astype(np.float32))
    ]


def _train(
    features: Features,
    labels: np.ndarray,
    rank: int,
    steps: int,
    rng: np.random.Generator,
) -> FactorizationMachine:
    """Minimise the logistic loss with AdaGrad on random mini-batches."""
    zeros = np.zeros(N_FEATURES)
    ones = np.ones(N_FEATURES)
    machine = FactorizationMachine(
        np.zeros(1), zeros, np.zeros((rank, N_FEATURES)), zeros.copy(), ones
    )
    if not len(labels):
        return machine
    statistics = features.value[features.bounds[:-1, None] + np.arange(N_STATISTICS)]
    machine.shift[:N_STATISTICS] = statistics.mean(axis=0)
    machine.scale[:N_STATISTICS] = 0.25 / (statistics.std(axis=0) + 0.02)
    machine.factors[:] = rng.normal(0, 0.01, machine.factors.shape)
    # Word features are numerous and sparse, so they get a lower learning rate than the statistics.
    learning_rate = np.where(np.arange(N_FEATURES) < N_STATISTICS, 0.5, 0.02)
    squared_grad_sums = np.full((rank + 1, N_FEATURES), 0.01)

    for _ in range(steps):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        scaled = machine.scaled(features.take(batch))
        logits, factor_sums = machine.logits(scaled)
        error = sigmoid(logits) - labels[batch]
        row = arrays.row_indices(scaled.bounds)
        sums_excluding_self = (
            factor_sums[:, row] - machine.factors[:, scaled.index] * scaled.value
        )
        entry_grads = np.vstack([np.ones(len(row)), sums_excluding_self]) * (
            error[row] * scaled.value
        )
        active_features, inverse = arrays.factorize(scaled.index)
        gradient = np.array([np.bincount(inverse, grad) for grad in entry_grads])
        squared_grad_sums[:, active_features] += np.square(gradient)
        update = (
            learning_rate[active_features]
            * gradient
            / np.sqrt(squared_grad_sums[:, active_features])
        )
        machine.bias[0] -= error.mean()
        machine.weights[active_features] -= update[0]
        machine.factors[:, active_features] -= update[1:]
    return machine
