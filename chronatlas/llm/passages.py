"""Detect exact and near-duplicate passages across documents using compact windows.

1. Split each text's shingles into compact windows under each of several hash functions.
2. Each window with a shared min-hash votes for the first occurrence of that min-hash, so the
   number of candidate pairs is linear rather than quadratic in the number of copies.
3. An interval join finds candidate ranges where enough hash functions vote for the same location.
4. Verify each candidate against that location using exact Jaccard similarity.

Earlier documents containing fragments or a loose variant of a passage can divert votes from the
true source. Windows that are shared under enough hash functions but remain unmatched therefore fall
back to an exact search over all such shared ranges, regardless of where their min-hashes first
occur. No exact repeat of ``min_words`` is missed, and other documents cannot mask a near duplicate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronatlas.llm import arrays
from chronatlas.llm.compact_windows import build_compact_windows, find_weighted_overlaps
from chronatlas.llm.documents import (
    compact_partitions,
    materialize_for_join,
    map_texts,
    deduplicate_by_id,
    quoted,
    unique_column_name,
)
from chronatlas.llm.near_windows import (
    SHINGLE_BYTES,
    SimilarityConfig,
    find_similar_windows,
    pack_shingles,
)
from chronatlas.llm.postings import (
    HOT_KEY_THRESHOLD,
    POSTINGS_PER_BUCKET,
    Postings,
    group_by_bucket,
    map_shared_postings,
)
from chronatlas.llm.words import hash_shingles, split_words
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import join_on, lookup
from chronatlas.plans.scratch import persist_with_metric, store
from chronatlas.plans.tasks import get_task_slots

_PASSAGE_SCHEMA = (
    "first_word long, end_word long, source_doc_id long, "
    "source_first_word long, source_end_word long, similarity double"
)
_CANDIDATE_RANGE_FIELDS = {
    name: pa.int64()
    for name in ("doc_id", "first", "last", "source", "low_shift", "high_shift")
}
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class PassageRules(NamedTuple):
    """Thresholds for a repeated passage, and the min-hash votes required for a candidate."""

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.75
    n_hashes: int = 8
    min_votes: int = 4
    seed: int = 0

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def likeness(self) -> SimilarityConfig:
        """Similarity settings for matching a minimum-length window to its source."""
        return SimilarityConfig(self.width, self.min_similarity)


def find_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return one row per passage that a document repeats from a document with a smaller id.

    The columns are ``doc_id``, ``first_word`` and ``end_word`` (zero-based, end-exclusive), the
    same for the source, and the Jaccard ``similarity`` of their shingles. Passages may overlap.
    Words are split on ASCII whitespace and compared with A-Z lowercased.

    Null, empty and short texts have no passages, long texts are searched in full, and repeats
    within a document are not reported. Rows are deduplicated by ``doc_id``, rows with a null id are
    dropped, other columns are ignored, and empty input returns no rows.
    """
    if (
        rules.width < 1
        or rules.min_similarity <= 0
        or not 0 < rules.min_votes <= rules.n_hashes
    ):
        raise ValueError(f"no passage can meet {rules}")
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    candidates = store(
        compact_partitions(_find_candidate_ranges(docs, rules, hot_key_threshold))
    )
    verified, n_bytes = persist_with_metric(
        store, _verify_candidates(docs, candidates, rules), "sum(octet_length(shared))"
    )
    shared = verified.filter("octet_length(shared) > 0").selectExpr(
        "doc_id", "shared AS text"
    )
    ranges = find_similar_windows(
        shared, n_bytes // SHINGLE_BYTES, rules.likeness, hot_key_threshold
    )
    tail = rules.shingle_words - 1
    doc_span = ["first", f"end + {tail}"]
    source_span = ["source_first", f"source_end + {tail}"]
    fallback_passages = store(compact_partitions(ranges)).selectExpr(
        "doc_id", *doc_span, "source", *source_span, "similarity", "false"
    )
    passages = verified.selectExpr("doc_id", "inline(passages)", "true AS voted").union(
        fallback_passages
    )
    return _drop_contained_passages(
        passages.union(_merge_overlapping_passages(docs, passages, rules))
    ).drop("voted")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words in ``passages`` from ``text``, preserving all rows and other columns."""
    spans_col = unique_column_name(docs, "cuts")
    doc_spans = summarize(
        passages,
        ["doc_id"],
        f"collect_list(array(first_word, end_word)) AS {spans_col}",
    )

    def remove_spans(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(_remove_word_spans, texts.to_pylist(), spans.to_pylist()),
                pa.string(),
            )
        ]

    joined = join_on(docs, doc_spans, ["doc_id"], "left")
    cleaned = map_texts(
        joined, remove_spans, "text string", docs.columns, ["text", spans_col]
    )
    return cleaned.select(*map(quoted, docs.columns))


def _remove_word_spans(text: str | None, spans: list[list[int]] | None) -> str | None:
    if not text or not spans:
        return text
    words = split_words(pa.array([text]))
    keep_mask = np.ones(len(text.encode()), bool)
    starts = np.append(words.starts - 1, len(keep_mask))
    for first, end in np.minimum(spans, len(words.starts)):
        keep_mask[starts[first] : starts[end]] = False
    return np.frombuffer(text.encode(), np.uint8)[keep_mask].tobytes().decode()


def _shingle_texts(
    texts: pa.Array, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return hash_shingles(words.hashes(), words.bounds, rules.shingle_words)


def _find_candidate_ranges(
    docs: DataFrame, rules: PassageRules, hot_key_threshold: int
) -> DataFrame:
    """Return ranges of window starts to verify against ``source``, or each other if it is null."""
    rng = np.random.default_rng(rules.seed)
    multipliers = rng.integers(
        1 << 64, size=rules.n_hashes, dtype=np.uint64
    ) | np.uint64(1)

    def build_postings(batch: pa.RecordBatch) -> Postings:
        tokens, bounds = _shingle_texts(batch["text"], rules)
        windows_by_hash = build_compact_windows(
            tokens, bounds, rules.width, multipliers
        )
        hash_index = np.repeat(
            np.arange(len(windows_by_hash)),
            [len(windows.node) for windows in windows_by_hash],
        )
        text_index, node, first, last = np.hstack(windows_by_hash)
        return {
            "key": arrays.hash_with_salt(tokens[bounds[text_index] + node], hash_index),
            "doc_id": batch["doc_id"].to_numpy()[text_index],
            "position": node,
            "to_first": node - first,
            "to_last": node - last,
        }

    def build_votes(shared: Postings) -> pa.Table:
        node = shared["position"].astype(np.int64)
        columns = {"doc_id": shared["doc_id"], "source": shared["first_doc"]}
        starts = {"first": node - shared["to_first"], "last": node - shared["to_last"]}
        return pa.table(columns | starts | {"shift": shared["first_position"] - node})

    # Assume about five bytes per word, including its separator.
    n_words = (docs.selectExpr("sum(octet_length(text))").first()[0] or 0) // 5
    n_windows = 2 * rules.n_hashes * n_words // (rules.width + 1)
    offset_dtype = np.min_scalar_type(rules.width).type
    payload = {"position": np.uint32, "to_first": offset_dtype, "to_last": offset_dtype}
    schema = "doc_id long, source long, first long, last long, shift long"
    votes = map_shared_postings(
        docs, build_postings, payload, build_votes, schema, n_windows, hot_key_threshold
    )
    n_buckets = max(
        n_windows // POSTINGS_PER_BUCKET, 4 * get_task_slots(docs.sparkSession)
    )
    bucketed = votes.selectExpr("*", f"pmod(hash(doc_id), {n_buckets}) AS bucket")
    return group_by_bucket(bucketed, n_windows).applyInArrow(
        lambda group: _count_votes(group, rules),
        ", ".join(f"{name} long" for name in _CANDIDATE_RANGE_FIELDS),
    )


def _count_votes(votes: pa.Table, rules: PassageRules) -> pa.Table:
    votes = votes.sort_by(
        [(name, "ascending") for name in ("doc_id", "source", "shift")]
    )
    doc, source, first, last, shift = (
        column.to_numpy() for column in votes.columns[:5]
    )
    # Group votes by approximate source location, since insertions make the shift drift.
    group_bounds = arrays.run_bounds(
        doc, source, np.cumsum(np.diff(shift, prepend=0) > 2 * rules.width)
    )
    cross_doc = (source != doc)[None].astype(np.int64)
    accepted, *starts = find_weighted_overlaps(
        arrays.row_indices(group_bounds), first, last, cross_doc, [rules.min_votes]
    )
    low = group_bounds[accepted]
    high = group_bounds[accepted + 1] - 1
    with_source = [doc[low], *starts, source[low], shift[low], shift[high]]

    doc_bounds = arrays.run_bounds(doc)
    unit_weights = np.ones_like(cross_doc)
    shared, *starts = find_weighted_overlaps(
        arrays.row_indices(doc_bounds), first, last, unit_weights, [rules.min_votes]
    )
    without_source = [
        doc[doc_bounds[shared]],
        *starts,
        *[pa.nulls(len(shared), pa.int64())] * 3,
    ]
    return pa.concat_tables(
        pa.table(part, pa.schema(_CANDIDATE_RANGE_FIELDS))
        for part in (with_source, without_source)
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return each document's verified ``passages`` and the ``shared`` shingles left to search."""

    def tokenize_docs(ids: DataFrame) -> DataFrame:
        def encode_shingles(texts: pa.Array) -> list[pa.Array]:
            tokens, bounds = _shingle_texts(texts, rules)
            return [arrays.to_binary_array(tokens.astype(np.uint32), bounds)]

        selected_docs = docs.join(
            materialize_for_join(ids.toDF("doc_id").distinct()), "doc_id", "semi"
        )
        return map_texts(selected_docs, encode_shingles, "tokens binary")

    # Shuffle only the relevant excerpt of a source, however many documents reference it.
    with_source = candidates.filter("source IS NOT NULL")
    sources = tokenize_docs(with_source.select("source")).toDF("source", "tokens")
    start = f"greatest(first + low_shift - {rules.width}, 0)"
    end = "last + high_shift"
    excerpt = (
        f"substring(tokens, 4 * {start} + 1, 4 * ({end} + {2 * rules.width} - {start}))"
    )
    excerpts = lookup(with_source, sources, ["source"]).selectExpr(
        *_CANDIDATE_RANGE_FIELDS, f"{start} AS origin", f"{excerpt} AS excerpt"
    )
    candidates_by_doc = summarize(
        excerpts.unionByName(
            candidates.filter("source IS NULL"), allowMissingColumns=True
        ),
        ["doc_id"],
        "collect_list(struct(first, last, source, low_shift, high_shift, origin, excerpt)) AS todo",
    )

    def verify_batch(tokens: pa.Array, candidate_lists: pa.Array) -> list:
        values, bounds = arrays.from_binary_array(tokens, np.uint32)
        rows = zip(np.split(values, bounds[1:-1]), candidate_lists.to_pylist())
        return list(map(list, zip(*(_verify_document(*row, rules) for row in rows))))

    return map_texts(
        join_on(
            candidates_by_doc, tokenize_docs(candidates.select("doc_id")), ["doc_id"]
        ),
        verify_batch,
        f"passages array<struct<{_PASSAGE_SCHEMA}>>, shared binary",
        reads=["tokens", "todo"],
    )


def _verify_document(
    tokens: np.ndarray, candidates: list[dict], rules: PassageRules
) -> tuple:
    window_hashes = _hash_windows(tokens, rules.width)
    is_shared, is_copied = np.zeros((2, len(window_hashes)), bool)
    passages, slack = set(), rules.likeness.slack
    for candidate in candidates:
        starts = slice(candidate["first"], candidate["last"] + 1)
        if candidate["source"] is None:
            is_shared[starts] = True
            continue
        excerpt = np.frombuffer(candidate["excerpt"], np.uint32)
        exact_matches = _find_first_positions(
            _hash_windows(excerpt, rules.width), window_hashes[starts]
        )
        # A window copied along with its context is redundant as a source; the original suffices.
        for low, high in _runs(
            (exact_matches[:-1] >= 0) & (np.diff(exact_matches) == 1)
        ):
            low = starts.start + low
            high = starts.start + high + 1
            low = low + slack * (low > 0)
            high = high - slack * (high < len(is_copied))
            is_copied[low : max(high, low)] = True
        for first, end, source_first, source_end, similarity in _match_candidate_range(
            tokens[starts.start : starts.stop + rules.width - 1],
            excerpt,
            exact_matches,
            candidate,
            rules,
        ):
            doc_offset = candidate["first"]
            source_offset = candidate["origin"]
            tail = rules.shingle_words - 1
            word_bounds = (
                doc_offset + first,
                doc_offset + end + tail,
                source_offset + source_first,
                source_offset + source_end + tail,
            )
            passages.add(
                (*word_bounds[:2], candidate["source"], *word_bounds[2:], similarity)
            )
    covered = np.zeros(len(tokens) + rules.shingle_words - 1, bool)
    for first, end, *_ in passages:
        covered[first:end] = True
    prefix_sums = arrays.lengths_to_bounds(covered)
    unmatched = is_shared & (
        prefix_sums[rules.min_words :] - prefix_sums[: -rules.min_words]
        < rules.min_words
    )
    return sorted(passages), _pack_shared_shingles(
        tokens, unmatched, is_shared & ~is_copied, rules
    )


def _pack_shared_shingles(
    tokens: np.ndarray,
    query_starts: np.ndarray,
    source_starts: np.ndarray,
    rules: PassageRules,
) -> bytes:
    """Pack the query and source windows, with their margins, for the fallback search."""
    keep_mask, query_mask = np.zeros((2, len(tokens)), bool)
    tail = rules.width - 1
    slack = rules.likeness.slack
    for low, high in _runs(query_starts):
        query_mask[low : high + tail] = True
    for low, high in _runs(query_starts | source_starts):
        keep_mask[max(low - slack, 0) : high + tail + slack] = True
    return pack_shingles(
        tokens, keep_mask, query_mask, np.append(query_starts, np.zeros(tail, bool))
    )


def _match_candidate_range(
    tokens: np.ndarray,
    excerpt: np.ndarray,
    exact_matches: np.ndarray,
    candidate: dict,
    rules: PassageRules,
) -> Iterator[tuple]:
    """Yield similar ranges of a candidate and its source excerpt, trimmed to shared shingles."""
    width = rules.width
    is_shared = _find_first_positions(excerpt, tokens) >= 0
    prefix_sums = arrays.lengths_to_bounds(is_shared)
    excerpt_offset = candidate["first"] - candidate["origin"]
    for low, high in _runs(
        prefix_sums[width:] - prefix_sums[:-width] >= rules.likeness.needed
    ):
        first, last = low + np.flatnonzero(is_shared[low : high + width - 1])[[0, -1]]
        if last - first + 1 < width:
            continue
        passage = tokens[first : last + 1]
        search_start = max(
            first + excerpt_offset + candidate["low_shift"] - width // 4, 0
        )
        search_end = max(
            last + excerpt_offset + candidate["high_shift"] + width // 4 + 1, 0
        )
        hits = search_start + np.flatnonzero(
            _find_first_positions(passage, excerpt[search_start:search_end]) >= 0
        )
        similarity = (
            _jaccard(passage, excerpt[hits[0] : hits[-1] + 1]) if len(hits) else 0.0
        )
        if similarity >= rules.min_similarity:
            yield int(first), int(last + 1), int(hits[0]), int(hits[-1] + 1), similarity
            continue
        for start, stop in _runs(exact_matches[low:high] >= 0):
            source_starts = exact_matches[low + start : low + stop].tolist()
            yield low + start, low + stop + width - 1, min(source_starts), max(
                source_starts
            ) + width, 1.0


def _merge_overlapping_passages(
    docs: DataFrame, passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Merge fallback passages with overlapping ones from the same source and verify the result."""
    window_spec = "PARTITION BY doc_id, source_doc_id ORDER BY first_word, end_word"
    gap_expr = f"first_word > max(end_word) OVER ({window_spec} {_PRECEDING_ROWS_FRAME}) AS apart"
    start_shift = "source_first_word - first_word"
    end_shift = "source_end_word - end_word"
    merged_ranges = summarize(
        passages.selectExpr("*", gap_expr).selectExpr(
            "*", f"count_if(apart) OVER ({window_spec}) AS chain"
        ),
        ["doc_id", "source_doc_id AS source", "chain"],
        "min(first_word) AS first",
        f"max(end_word) - {rules.min_words} AS last",
        f"min(least({start_shift}, {end_shift})) AS low_shift",
        f"max(greatest({start_shift}, {end_shift})) AS high_shift",
        "any(NOT voted) AND max(end_word) - min(first_word) > max(end_word - first_word) AS longer",
    )
    candidates = store(
        compact_partitions(
            merged_ranges.filter("longer").select(*_CANDIDATE_RANGE_FIELDS)
        )
    )
    return _verify_candidates(docs, candidates, rules).selectExpr(
        "doc_id", "inline(passages)", "false AS voted"
    )


def _drop_contained_passages(passages: DataFrame) -> DataFrame:
    """Drop fallback passages inside any other, and voted ones inside a same-source fallback."""
    window_order = (
        "ORDER BY first_word, end_word DESC, voted DESC, "
        f"source_doc_id, similarity DESC, source_first_word, source_end_word {_PRECEDING_ROWS_FRAME}"
    )
    for max_end_expr in (
        f"if(voted, 0, max(end_word) OVER (PARTITION BY doc_id {window_order}))",
        f"max(if(voted, 0, end_word)) OVER (PARTITION BY doc_id, source_doc_id {window_order})",
    ):
        with_max_end = passages.selectExpr(
            "*", f"coalesce({max_end_expr}, 0) AS reached"
        )
        passages = with_max_end.filter("end_word > reached").drop("reached")
    return passages


def _hash_windows(tokens: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = arrays.lengths_to_bounds(
        arrays.mix64(tokens.astype(np.uint64)).view(np.int64)
    )
    return prefix_sums[width:] - prefix_sums[:-width]


def _find_first_positions(reference: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.argsort(reference, kind="stable")
    return np.append(order, -1)[arrays.find_sorted(reference[order], values)]


def _runs(mask: np.ndarray) -> list[list[int]]:
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    left = set(left.tolist())
    right = set(right.tolist())
    return len(left & right) / len(left | right)
