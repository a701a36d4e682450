"""I-Match fingerprints with lexicon randomisation (Kolcz, Chowdhury and Alspector, 2004).

The lexicon contains terms with mid-range inverse document frequency: common terms are
uninformative, and rare terms are mostly typos and noise. A signature hashes a document's sorted
distinct terms within one random subset of the lexicon, so edits outside that subset do not change
it. Subsets range from the full lexicon down to about a thousandth of it. Large subsets provide keys
for near-duplicates, while small ones still match after heavy edits.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    lit,
    try_divide,
    when,
    zip_with,
)

from chronatlas.llm import arrays
from chronatlas.llm.documents import (
    BROADCAST_BYTES,
    map_small_batches,
    map_texts,
    quoted,
    slice_batches,
)
from chronatlas.llm.words import PUNCTUATION_TABLE, split_words
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import lookup
from chronatlas.plans.scratch import persist_with_metric, store

SUBSET_FRACTIONS = tuple(2 ** (-step / 4) for step in range(40))
MIN_TERMS = 5
_TERMS_PER_BATCH = 4 << 20


class Lexicon(NamedTuple):
    """A DataFrame of ``term`` hashes and its row count."""

    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0
) -> Lexicon:
    """Build a lexicon of terms found in at least two rows, with IDF in ``[min_idf, max_idf]``.

    IDF is ``ln(row count / document frequency)``. Terms are runs of letters and digits, with A-Z
    lowercased. All rows are counted, including duplicate, null and empty ones. Empty input yields
    an empty lexicon.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def flush_counts() -> pa.RecordBatch:
            terms = np.concatenate([np.empty(0, np.int64), *buffer])
            buffer.clear()
            return pa.record_batch(
                list(np.unique(terms, return_counts=True)), ["term", "n"]
            )

        buffer = []
        for batch in slice_batches(batches):
            buffer.append(_hash_distinct_terms(batch["text"])[0])
            if sum(map(len, buffer)) > _TERMS_PER_BATCH:
                yield flush_counts()
        yield flush_counts()

    n_docs = docs.count()
    min_doc_freq = max(n_docs * math.exp(-max_idf), 2)
    max_doc_freq = n_docs * math.exp(-min_idf)
    counts = map_small_batches(
        docs.select("text"), count_doc_frequencies, "term long, n long"
    )
    lexicon_terms = summarize(counts, ["term"], "sum(n) AS n").filter(
        col("n").between(min_doc_freq, max_doc_freq)
    )
    return Lexicon(
        *persist_with_metric(store, lexicon_terms.select("term"), "count(*)")
    )


def fingerprint_texts(
    df: DataFrame,
    lexicon: Lexicon,
    columns: Mapping[str, str] | None = None,
    seed: int = 0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace text columns with fingerprints: arrays of one signature per lexicon subset.

    ``columns`` maps each text column to its output name, by default ``text`` to ``fingerprint``.
    Other columns are preserved unless they collide with an output name. A subset with no matching
    terms has signature 0, so null or empty text yields all zeros. Text with fewer than
    ``MIN_TERMS`` lexicon terms falls back to all of its terms, so unrelated short texts do not
    collide. Text is never truncated, and identical texts have identical fingerprints.

    A lexicon of up to ``broadcast_bytes`` is broadcast; a larger one is joined. The result is the
    same either way.
    """
    columns = columns or {"text": "fingerprint"}
    replaced_columns = {name.lower() for name in (*columns, *columns.values())}
    keep = [name for name in df.columns if name.lower() not in replaced_columns]
    if 8 * lexicon.size > broadcast_bytes:
        return _fingerprint_by_join(df, lexicon, columns, keep, seed)
    broadcast_terms = df.sparkSession.sparkContext.broadcast(
        np.sort(lexicon.terms.toArrow()["term"])
    )

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        terms, bounds = _hash_distinct_terms(texts)
        distinct, codes = arrays.factorize(terms)
        return _compute_signatures(
            terms,
            (arrays.find_sorted(broadcast_terms.value, distinct) >= 0)[codes],
            bounds,
            seed,
        )

    schema = ", ".join(f"{quoted(name)} array<long>" for name in columns.values())
    return map_texts(
        df,
        lambda *texts: list(map(fingerprint_batch, texts)),
        schema,
        keep,
        list(columns),
    )


def likeness(left: str, right: str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets empty in both fingerprints."""
    comparisons = zip_with(left, right, lambda a, b: when((a != 0) | (b != 0), a == b))
    match_flags = array_compact(comparisons)
    return coalesce(
        try_divide(F.size(array_remove(match_flags, False)), F.size(match_flags)),
        lit(1.0),
    )


def _hash_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, PUNCTUATION_TABLE)
    return arrays.distinct_in_rows(words.hashes().view(np.int64), words.bounds)


def _compute_signatures(
    terms: np.ndarray, in_lexicon: np.ndarray, bounds: np.ndarray, seed: int
) -> pa.Array:
    use_all_terms = arrays.row_sums(in_lexicon, bounds, np.int64) < MIN_TERMS
    term_indices = np.flatnonzero(
        in_lexicon | np.repeat(use_all_terms, np.diff(bounds))
    )
    terms = terms[term_indices].view(np.uint64)
    bounds = np.searchsorted(term_indices, bounds)
    multipliers = np.random.default_rng(seed).integers(
        1 << 64, size=len(SUBSET_FRACTIONS), dtype=np.uint64
    )
    signatures = []
    for fraction, multiplier in zip(SUBSET_FRACTIONS, multipliers | np.uint64(1)):
        subset_indices = np.flatnonzero(
            terms * multiplier <= np.uint64(int(fraction * 2**64) - 1)
        )
        subset_bounds = np.searchsorted(subset_indices, bounds)
        salted_hashes = arrays.hash_with_salt(
            terms[subset_indices], arrays.ranges(0, np.diff(subset_bounds))
        )
        signatures.append(arrays.row_sums(salted_hashes, subset_bounds) * multiplier)
    flat_signatures = np.column_stack(signatures).view(np.int64).ravel()
    return arrays.to_list_array(
        flat_signatures, np.arange(len(bounds)) * len(SUBSET_FRACTIONS)
    )


def _fingerprint_by_join(
    df: DataFrame,
    lexicon: Lexicon,
    columns: Mapping[str, str],
    keep: list[str],
    seed: int,
) -> DataFrame:
    def digest_expr(column: str) -> str:
        return f"unhex(sha2(coalesce({quoted(column)}, ''), 224))"

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = batch["terms"].flatten().flatten()
            terms, in_lexicon = (
                field.to_numpy(zero_copy_only=False) for field in fields
            )
            bounds = arrays.lengths_to_bounds(batch["terms"].value_lengths().to_numpy())
            signatures = _compute_signatures(terms, in_lexicon, bounds, seed)
            yield pa.record_batch([batch["digest"], signatures], ["digest", "signed"])

    texts = df.selectExpr(f"explode(array({', '.join(map(quoted, columns))})) AS text")
    terms = map_texts(
        texts.selectExpr("text", f"{digest_expr('text')} AS digest"),
        lambda text_batch: [arrays.to_list_array(*_hash_distinct_terms(text_batch))],
        "terms array<long>",
        ["digest"],
    ).selectExpr("digest", "explode_outer(terms) AS term")
    flagged_terms = lookup(
        terms.distinct(), lexicon.terms.selectExpr("*", "1 AS hit"), ["term"], "left"
    )
    collect_expr = "sort_array(collect_list(struct(term, hit <=> 1)) FILTER (WHERE term IS NOT NULL))"
    terms_by_digest = summarize(flagged_terms, ["digest"], f"{collect_expr} AS terms")
    fingerprints = store(
        terms_by_digest.mapInArrow(
            fingerprint_batches, "digest binary, signed array<long>"
        )
    )

    digests = [
        f"{digest_expr(column)} AS digest{i}" for i, column in enumerate(columns)
    ]
    result = df.selectExpr(f"struct({', '.join(map(quoted, keep))}) AS kept", *digests)
    for i in range(len(columns)):
        result = lookup(
            result, fingerprints.toDF(f"digest{i}", f"signed{i}"), [f"digest{i}"]
        )
    output_exprs = [
        f"signed{i} AS {quoted(name)}" for i, name in enumerate(columns.values())
    ]
    return result.selectExpr("kept.*", *output_exprs)
