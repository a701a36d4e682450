"""Exact similarity search for shingle windows against earlier documents, using prefix filtering.

A range matches a window if it has the same first and last shingles, contains ``needed`` of the
window's shingles, and meets the Jaccard similarity threshold. It must then contain one of any
``width - needed + 1`` of them, so a window probes only its rarest shingles. Distinct candidates
containing a probe are checked until one matches; those of a frequent probe are split across tiles.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronatlas.llm import arrays
from chronatlas.llm.documents import (
    compact_partitions,
    materialize_for_join,
    map_small_batches,
    slice_batches,
)
from chronatlas.llm.postings import (
    POSTINGS_PER_BUCKET,
    Postings,
    group_by_bucket,
    map_shared_postings,
)
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import join_on
from chronatlas.plans.scratch import store
from chronatlas.plans.tasks import across_cluster, get_task_slots

SHINGLE_BYTES = 8
PROBES_PER_TILE = 512
HOLDERS_PER_TILE = 4096
_CHUNK_SIZE = 1 << 13
_MATCH_COLUMNS = ("doc_id", "first", "end", "source", "source_first", "source_end")


class SimilarityConfig(NamedTuple):
    """The window width in shingles and the minimum Jaccard similarity for a match."""

    width: int
    min_similarity: float

    @property
    def needed(self) -> int:
        """The minimum number of shingles that two similar windows must share."""
        return math.ceil(
            2 * self.width * self.min_similarity / (1 + self.min_similarity)
        )

    @property
    def slack(self) -> int:
        """The maximum number of shingles by which a similar range can exceed the window width."""
        return math.ceil(self.width / self.min_similarity) - self.width


def pack_shingles(
    tokens: np.ndarray,
    keep_mask: np.ndarray,
    query_mask: np.ndarray,
    start_mask: np.ndarray,
) -> bytes:
    """Serialize the ``keep_mask`` shingles, then their compressible position deltas and flags.

    ``start_mask`` marks the start of each query window, and ``query_mask`` marks all its shingles.
    """
    metadata = (
        np.diff(np.flatnonzero(keep_mask), prepend=0) << 2
        | query_mask[keep_mask] << 1
        | start_mask[keep_mask]
    )
    return np.concatenate([tokens[keep_mask], metadata]).astype(np.uint32).tobytes()


def find_similar_windows(
    texts: DataFrame, n_shingles: int, config: SimilarityConfig, hot_key_threshold: int
) -> DataFrame:
    """Return shingle ranges covering every query window that has a match in an earlier document.

    ``texts`` has one row per ``doc_id``, with a ``text`` from ``pack_shingles``, and ``n_shingles``
    shingles in total. The result has ``doc_id``, ``first``, ``end``, ``source``, ``source_first``,
    ``source_end`` and ``similarity``. Ranges may overlap.
    """
    probes = store(
        compact_partitions(_build_probes(texts, n_shingles, config, hot_key_threshold))
    )
    occurrences = store(_build_occurrences(texts, probes, config))

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch["places"]):
            if matches := list(_search_tile(tile.as_py(), config)):
                yield pa.record_batch(
                    list(map(list, zip(*matches))), [*_MATCH_COLUMNS, "similarity"]
                )

    schema = ", ".join(
        [*(f"{name} long" for name in _MATCH_COLUMNS), "similarity double"]
    )
    return map_small_batches(_build_tiles(occurrences), search_tiles, schema)


def _unpack_shingles(batch: pa.RecordBatch) -> Postings:
    values, bounds = arrays.from_binary_array(batch["text"], np.uint32)
    sizes = np.diff(bounds) // 2
    row = arrays.row_indices(bounds // 2)
    token_idx = arrays.ranges(bounds[:-1], sizes)
    metadata = values[token_idx + sizes[row]]
    prefix_sums = arrays.lengths_to_bounds(metadata.astype(np.int64) >> 2)
    return {
        "doc_id": batch["doc_id"].to_numpy()[row],
        "token": values[token_idx],
        "position": prefix_sums[1:] - prefix_sums[bounds // 2][row],
        "wanted": metadata & 2 > 0,
        "opens": metadata & 1 > 0,
    }


def _build_probes(
    texts: DataFrame, n_shingles: int, config: SimilarityConfig, hot_key_threshold: int
) -> DataFrame:
    """Return the shingles to look up, each with the ``starts`` of the windows that use it."""

    def build_postings(batch: pa.RecordBatch) -> Postings:
        postings = _unpack_shingles(batch)
        # The upper 32 bits of a key select its bucket; the lower 32 bits are shuffled.
        token = postings.pop("token").astype(np.uint64)
        return postings | {"key": arrays.mix64(token) << np.uint64(32) | token}

    def filter_seen_earlier(shared: Postings) -> pa.Table:
        keep_mask = shared["wanted"] & (shared["first_doc"] < shared["doc_id"])
        columns = shared | {"token": shared["key"].astype(np.uint32)}
        return pa.table(
            {name: columns[name][keep_mask].astype(np.int64) for name in column_names}
        )

    column_names = ("doc_id", "position", "token", "n_holders", "opens")
    payload = {"position": np.uint32, "opens": np.bool_, "wanted": np.bool_}
    schema = ", ".join(f"{name} long" for name in column_names)
    seen_shingles = map_shared_postings(
        texts,
        build_postings,
        payload,
        filter_seen_earlier,
        schema,
        n_shingles,
        hot_key_threshold,
    )
    n_buckets = max(
        n_shingles // POSTINGS_PER_BUCKET, 4 * get_task_slots(texts.sparkSession)
    )
    bucketed = seen_shingles.selectExpr(
        "*", f"pmod(hash(doc_id), {n_buckets}) AS bucket"
    )
    return group_by_bucket(bucketed, n_shingles).applyInArrow(
        lambda bucket: _choose_probes(bucket, config),
        "doc_id long, position long, token long, starts array<long>",
    )


def _choose_probes(seen_shingles: pa.Table, config: SimilarityConfig) -> pa.Table:
    seen_shingles = seen_shingles.sort_by(
        [("doc_id", "ascending"), ("position", "ascending")]
    )
    doc_id, position, token, frequency, start_mask = (
        column.to_numpy() for column in seen_shingles.columns[:5]
    )
    position_key = arrays.row_indices(arrays.run_bounds(doc_id)) << 32 | position
    first_idx = np.flatnonzero(start_mask)
    last_idx = arrays.find_sorted(
        position_key, position_key[first_idx] + config.width - 1
    )
    windows = np.column_stack([first_idx, last_idx])[
        last_idx - first_idx + 1 >= config.needed
    ]
    rank = frequency << 16 | token & 0xFFFF
    offsets = np.arange(config.width)
    pair_chunks = [np.empty(0, np.int64)]
    for chunk_start in range(0, len(windows), _CHUNK_SIZE):
        first, last = np.hsplit(windows[chunk_start : chunk_start + _CHUNK_SIZE], 2)
        ranks = np.where(
            first + offsets <= last, rank[np.minimum(first + offsets, last)], 1 << 62
        )
        rarest = first + np.argsort(ranks, axis=1, kind="stable")
        # Shingles absent from earlier documents count among the rarest and need no lookup.
        is_probe = offsets <= last - first + 1 - config.needed
        # A match must contain both endpoints, so probing one rare endpoint is sufficient.
        is_endpoint = is_probe & ((rarest == first) | (rarest == last))
        is_probe = np.where(
            is_endpoint.any(axis=1)[:, None],
            offsets == is_endpoint.argmax(axis=1)[:, None],
            is_probe,
        )
        pair_chunks.append((rarest << 32 | first)[is_probe])
    pairs = np.sort(np.concatenate(pair_chunks))
    bounds = arrays.run_bounds(pairs >> 32)
    probe = pairs[bounds[:-1]] >> 32
    starts = arrays.to_list_array(position[pairs & 0xFFFFFFFF], bounds)
    return pa.table(
        {
            "doc_id": doc_id[probe],
            "position": position[probe],
            "token": token[probe],
            "starts": starts,
        }
    )


def _build_occurrences(
    texts: DataFrame, probes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``excerpt`` around each probe and candidate. Candidates have empty ``starts``."""
    column_names = ["doc_id", "position", "token"]

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in map(_unpack_shingles, slice_batches(batches)):
            yield pa.record_batch(
                [columns[name].astype(np.int64) for name in column_names], column_names
            )

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from _extract_excerpts(batch, config.width + config.slack)

    all_shingles = map_small_batches(
        texts, explode_shingles, ", ".join(f"{name} long" for name in column_names)
    )
    latest_by_token = materialize_for_join(
        summarize(probes, ["token"], "max(doc_id) AS latest")
    )
    candidates = (
        all_shingles.join(latest_by_token, "token")
        .filter("doc_id < latest")
        .select(*column_names)
    )
    requests_by_doc = summarize(
        probes.unionByName(candidates, allowMissingColumns=True),
        ["doc_id"],
        "collect_list(struct(position, token, starts)) AS asked",
    )
    schema = "token long, doc_id long, origin long, excerpt binary, starts array<long>"
    return map_small_batches(
        join_on(requests_by_doc, texts, ["doc_id"]), extract_excerpts, schema
    )


def _extract_excerpts(batch: pa.RecordBatch, radius: int) -> Iterator[pa.RecordBatch]:
    columns = _unpack_shingles(batch)
    requests = batch["asked"].flatten()
    position_key = (
        arrays.row_indices(arrays.run_bounds(columns["doc_id"])) << 32
        | columns["position"]
    )
    # Excerpts must not cross gaps where shingles were dropped.
    run_id = position_key - np.arange(len(position_key))
    rows = batch["asked"].value_parent_indices().to_numpy()
    token_idx = np.searchsorted(
        position_key, rows << 32 | requests.field("position").to_numpy()
    )
    is_candidate = np.array(requests.field("starts").is_null())
    order = np.lexsort([token_idx, columns["token"][token_idx], is_candidate])
    token_idx = token_idx[order]
    is_candidate = is_candidate[order]
    starts = requests.field("starts").take(order)
    # Nearby repeats of a shingle, as in periodic text, share one excerpt.
    groups = arrays.run_bounds(
        is_candidate,
        columns["token"][token_idx],
        run_id[token_idx],
        columns["position"][token_idx] // (2 * radius),
    )
    offsets = arrays.lengths_to_bounds(starts.value_lengths().fill_null(0).to_numpy())
    for chunk_start in range(0, len(groups) - 1, _CHUNK_SIZE):
        bounds = groups[chunk_start : chunk_start + _CHUNK_SIZE + 1]
        first = token_idx[bounds[:-1]]
        last = token_idx[bounds[1:] - 1]
        low = np.maximum(np.searchsorted(run_id, run_id[first]), first - radius + 1)
        high = np.minimum(np.searchsorted(run_id, run_id[last], "right"), last + radius)
        tokens = columns["token"][arrays.ranges(low, high - low)]
        values = starts.flatten()[offsets[bounds[0]] : offsets[bounds[-1]]]
        yield pa.record_batch(
            {
                "token": columns["token"][first].astype(np.int64),
                "doc_id": columns["doc_id"][first],
                "origin": columns["position"][low],
                "excerpt": arrays.to_binary_array(
                    tokens, arrays.lengths_to_bounds(high - low)
                ),
                "starts": arrays.to_list_array(
                    values, offsets[bounds] - offsets[bounds[0]]
                ),
            }
        )


def _build_tiles(occurrences: DataFrame) -> DataFrame:
    """Build tiles that pair each probe with each distinct candidate for its token exactly once."""
    is_candidate = "size(starts) = 0"
    candidates = summarize(
        occurrences.filter(is_candidate),
        ["token", "excerpt"],
        "min(struct(doc_id, origin, starts)) AS first",
    ).select("token", "excerpt", "first.*")
    combined = occurrences.filter(f"NOT {is_candidate}").unionByName(candidates)
    n_candidates = f"count(DISTINCT if({is_candidate}, xxhash64(excerpt), NULL))"
    grid_shapes = summarize(
        occurrences,
        ["token"],
        f"ceil(count_if(NOT {is_candidate}) / {PROBES_PER_TILE}) AS n_rows",
        f"ceil(greatest({n_candidates}, 1) / {HOLDERS_PER_TILE}) AS n_columns",
    )
    with_grid = combined.join(
        materialize_for_join(grid_shapes.filter("n_rows * n_columns > 1")),
        "token",
        "left",
    )
    salt = "xxhash64(doc_id, origin)"
    column_tiles = f"transform(sequence(0, n_rows - 1), n -> n * n_columns + pmod({salt}, n_columns))"
    row_tiles = f"transform(sequence(0, n_columns - 1), n -> pmod({salt}, n_rows) * n_columns + n)"
    tiled = with_grid.fillna(1, ["n_rows", "n_columns"]).selectExpr(
        *combined.columns,
        f"explode(if({is_candidate}, {column_tiles}, {row_tiles})) AS tile",
    )
    return summarize(
        across_cluster(tiled, "token", "tile"),
        ["token", "tile"],
        "collect_list(struct(doc_id, origin, excerpt, starts)) AS places",
    ).select("places")


def _search_tile(occurrences: list[dict], config: SimilarityConfig) -> Iterator[tuple]:
    occurrences.sort(key=lambda row: (row["doc_id"], row["origin"], row["excerpt"]))
    candidates = [row for row in occurrences if not row["starts"]]
    doc_ids = np.array([candidate["doc_id"] for candidate in candidates], np.int64)
    tokens, bounds = arrays.from_binary_array(
        pa.array(candidate["excerpt"] for candidate in candidates), np.uint32
    )
    postings = np.sort(tokens.astype(np.int64) << 31 | arrays.row_indices(bounds))
    postings = postings[arrays.run_bounds(postings)[:-1]]
    for probe in (row for row in occurrences if row["starts"]):
        query_tokens = np.frombuffer(probe["excerpt"], np.uint32)
        origin = probe["origin"]
        starts = np.array(sorted(set(probe["starts"]))) - origin
        low = 0
        n_earlier = np.searchsorted(doc_ids, probe["doc_id"])
        # Most windows match an early candidate, so check candidates in batches of increasing size.
        while len(starts) and low < n_earlier:
            high = min(4 * low + 8, n_earlier)
            may_match = _prefilter_candidates(
                query_tokens, starts, postings, low, high, config
            )
            unmatched = np.ones(len(starts), bool)
            for idx in low + np.flatnonzero(may_match.any(axis=1)):
                source_tokens, source = (
                    tokens[bounds[idx] : bounds[idx + 1]],
                    candidates[idx],
                )
                starts_to_verify = starts[unmatched & may_match[idx - low]].tolist()
                for first, end, *source_range, similarity in _find_similar_ranges(
                    query_tokens, starts_to_verify, source_tokens, config
                ):
                    unmatched &= (starts < first) | (starts + config.width > end)
                    source_match = (
                        source["doc_id"],
                        *(source["origin"] + offset for offset in source_range),
                        similarity,
                    )
                    yield probe["doc_id"], origin + first, origin + end, *source_match
                if not unmatched.any():
                    break
            starts, low = starts[unmatched], high


def _prefilter_candidates(
    query_tokens: np.ndarray,
    starts: np.ndarray,
    postings: np.ndarray,
    low: int,
    high: int,
    config: SimilarityConfig,
) -> np.ndarray:
    """Flag, per window, the candidates in ``low:high`` with both endpoints and enough overlap."""
    distinct, token_ids = np.unique(query_tokens, return_inverse=True)
    begin, end = np.searchsorted(
        postings, distinct.astype(np.int64) << 31 | [[low], [high]]
    )
    has_token = np.zeros((high - low, len(distinct)), bool)
    candidate_idx = postings[arrays.ranges(begin, end - begin)] & 0x7FFFFFFF
    has_token[candidate_idx - low, np.repeat(np.arange(len(distinct)), end - begin)] = (
        True
    )
    windows = token_ids[starts + np.arange(config.width)[:, None]]
    may_match = has_token[:, windows[0]] & has_token[:, windows[-1]]
    if len(rows := np.flatnonzero(may_match.any(axis=1))):
        flat_idx = (windows * len(starts) + np.arange(len(starts))).ravel()
        counts = np.bincount(flat_idx, minlength=len(distinct) * len(starts)).astype(
            np.float32
        )
        counts = counts.reshape(-1, len(starts))
        indicators = has_token[rows].astype(np.float32)
        containment = (indicators @ np.sign(counts)).astype(float) / np.count_nonzero(
            counts, axis=0
        )
        may_match[rows] &= (indicators @ counts >= config.needed) & (
            containment >= config.min_similarity
        )
    return may_match


def _find_similar_ranges(
    query_tokens: np.ndarray,
    starts: list[int],
    source_tokens: np.ndarray,
    config: SimilarityConfig,
) -> list[tuple]:
    """Return one verified match spanning all windows at ``starts``, or one per matching window."""
    if not starts:
        return []
    order = np.argsort(source_tokens, kind="stable")
    prev_occurrence = np.full(len(source_tokens), -1)
    duplicate_idx = np.flatnonzero(np.diff(source_tokens[order]) == 0)
    prev_occurrence[order[duplicate_idx + 1]] = order[duplicate_idx]

    def find_match(first: int, end: int) -> tuple | None:
        query_set = np.array(
            sorted(set(query_tokens[first:end].tolist())), query_tokens.dtype
        )
        lows, highs = (
            np.flatnonzero(source_tokens == query_tokens[endpoint])
            for endpoint in (first, end - 1)
        )
        is_new = (prev_occurrence < lows[:, None]) & (
            lows[:, None] <= np.arange(len(source_tokens))
        )
        overlap = np.cumsum(
            is_new & (arrays.find_sorted(query_set, source_tokens) >= 0), axis=1
        )[:, highs]
        similarity = overlap / (
            len(query_set) + np.cumsum(is_new, axis=1)[:, highs] - overlap
        )
        lengths = highs + 1 - lows[:, None]
        match_idx = np.flatnonzero(
            (lengths >= config.needed) & (similarity >= config.min_similarity)
        )
        if not len(match_idx):
            return None
        low, high = divmod(
            match_idx[abs(lengths.flat[match_idx] - (end - first)).argmin()], len(highs)
        )
        return (
            first,
            end,
            int(lows[low]),
            int(highs[high] + 1),
            float(similarity[low, high]),
        )

    if len(starts) > 1 and (
        full_match := find_match(starts[0], starts[-1] + config.width)
    ):
        return [full_match]
    return list(
        filter(None, (find_match(start, start + config.width) for start in starts))
    )
