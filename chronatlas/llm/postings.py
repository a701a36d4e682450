"""Find hash keys shared by multiple documents, and the first occurrence of each.

A corpus has about as many postings as words, so postings are shuffled as packed arrays, one row per
bucket and input chunk, with each key reduced to its bucket plus 32 bits. Two keys in a bucket can
occasionally collide and be reported as one, so callers must verify their matches. No shared key is
ever missed.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc

from chronatlas.llm.arrays import (
    find_sorted,
    from_binary_array,
    ranges,
    run_bounds,
    hash_with_salt,
    to_binary_array,
)
from chronatlas.llm.documents import map_small_batches, slice_batches
from chronatlas.plans.grouping import summarize
from chronatlas.plans.tasks import get_task_slots

POSTINGS_PER_BUCKET = 1 << 20
HOT_KEY_THRESHOLD = 1 << 16
MAX_HOT_KEYS = 1 << 20
_MIN_BUCKETS = 128
_CHUNK_POSTINGS = 1 << 19

Postings = dict[str, np.ndarray]


class _KeyStats(NamedTuple):
    key: np.ndarray
    n_holders: np.ndarray
    first_doc: np.ndarray
    first_position: np.ndarray


def map_shared_postings(
    docs: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    payload: Mapping[str, type],
    map_bucket: Callable[[Postings], pa.Table],
    schema: str,
    n_postings: int,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Apply ``map_bucket`` to the postings whose key occurs in more than one document.

    ``build_postings`` converts a batch of ``doc_id`` and ``text`` into the arrays ``key``,
    ``doc_id`` and those in ``payload``, which may include ``position``. ``n_postings`` is the
    estimated total number of postings. ``map_bucket`` receives one bucket at a time, with
    ``n_holders`` (the key's posting count), ``first_doc`` and ``first_position`` added.

    A key with more than ``hot_key_threshold`` postings is salted across buckets and always
    reported. Its statistics are precomputed and broadcast, for at most the ``MAX_HOT_KEYS`` most
    frequent keys. This only mitigates skew; every other key is aggregated within its own bucket.
    """
    docs = docs.select("doc_id", "text")
    n_buckets = max(_MIN_BUCKETS, -(-n_postings // POSTINGS_PER_BUCKET))
    dtypes = {"key": np.uint32, "doc_id": np.int64, **payload}
    check_skew = n_postings > hot_key_threshold * _MIN_BUCKETS
    hot_keys = (
        _find_hot_keys(docs, build_postings, hot_key_threshold)
        if check_skew
        else np.empty(0, np.uint64)
    )
    hot_key_stats = docs.sparkSession.sparkContext.broadcast(
        tuple(_collect_key_stats(docs, build_postings, hot_keys))
    )

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_posting_chunks(batches, build_postings):
            key = chunk["key"]
            bucket = (key >> np.uint64(32)).astype(np.int64) % n_buckets
            hot_rows, key_indices = _match_known_keys(
                _KeyStats(*hot_key_stats.value).key, key
            )
            salt = hash_with_salt(key[hot_rows], chunk["doc_id"][hot_rows]) % np.uint64(
                n_buckets
            )
            bucket[hot_rows], key[hot_rows] = n_buckets + salt, key_indices
            order, bucket = _sort_32bit(bucket)
            bounds = run_bounds(bucket)
            buckets = bucket[bounds[:-1]].astype(np.int32)
            blobs = [
                to_binary_array(chunk[name].astype(dtype)[order], bounds)
                for name, dtype in dtypes.items()
            ]
            yield pa.record_batch([buckets, *blobs], ["bucket", *dtypes])

    def process_bucket(group_key: tuple, rows: pa.Table) -> pa.Table:
        postings = {
            name: from_binary_array(rows[name], dtype)[0]
            for name, dtype in dtypes.items()
        }
        if group_key[0].as_py() >= n_buckets:
            stats, key_indices = _KeyStats(*hot_key_stats.value), postings["key"]
        else:
            postings = _filter_shared_keys(postings)
            stats = _compute_key_stats(postings)
            key_indices = np.repeat(np.arange(len(stats.key)), stats.n_holders)
        return map_bucket(
            postings
            | {name: values[key_indices] for name, values in stats._asdict().items()}
        )

    packed_schema = ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])
    return group_by_bucket(
        map_small_batches(docs, pack_postings, packed_schema), n_postings
    ).applyInArrow(process_bucket, schema)


def group_by_bucket(df: DataFrame, n_postings: int) -> GroupedData:
    """Group by ``bucket``, assigning buckets to tasks round-robin; hashing would cause skew."""
    n_tasks = max(
        get_task_slots(df.sparkSession), n_postings // (2 * POSTINGS_PER_BUCKET)
    )
    return df.repartitionById(n_tasks, "bucket").groupBy("bucket")


def _iter_posting_chunks(
    batches: Iterator[pa.RecordBatch], build_postings: Callable
) -> Iterator[Postings]:
    pending, size = [], 0

    def drain() -> Postings:
        names = list(pending[0])
        return {
            name: np.concatenate([part.pop(name) for part in pending]) for name in names
        }

    for batch in slice_batches(batches):
        pending.append(build_postings(batch))
        size += len(pending[-1]["key"])
        if size >= _CHUNK_POSTINGS:
            yield drain()
            pending, size = [], 0
    if size:
        yield drain()


def _find_hot_keys(
    docs: DataFrame, build_postings: Callable, hot_key_threshold: int
) -> np.ndarray:
    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_posting_chunks(batches, build_postings):
            keys, counts = np.unique(chunk["key"].view(np.int64), return_counts=True)
            yield pa.record_batch([keys[counts > 2], counts[counts > 2]], ["key", "n"])

    partial_counts = map_small_batches(docs, count_repeats, "key long, n long")
    totals = summarize(partial_counts, ["key"], "sum(n) AS n")
    hot_keys = (
        totals.filter(f"n > {hot_key_threshold}")
        .orderBy(desc("n"), "key")
        .limit(MAX_HOT_KEYS)
    )
    return np.sort(hot_keys.toArrow()["key"].to_numpy().view(np.uint64))


def _collect_key_stats(
    docs: DataFrame, build_postings: Callable, keys: np.ndarray
) -> _KeyStats:
    if not len(keys):
        return _KeyStats(keys, *np.empty((3, 0), np.int64))

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_posting_chunks(batches, build_postings):
            matched_rows, key_indices = _match_known_keys(keys, chunk["key"])
            order, key_indices = _sort_32bit(key_indices)
            postings = {
                name: values[matched_rows[order]] for name, values in chunk.items()
            }
            yield pa.record_batch(
                _compute_key_stats(postings | {"key": key_indices})._asdict()
            )

    schema = ", ".join(f"{name} long" for name in _KeyStats._fields)
    partial_stats = map_small_batches(docs, compute_partial_stats, schema)
    first_occurrence = "min(struct(first_doc, first_position)) AS first"
    totals = summarize(
        partial_stats, ["key"], "sum(n_holders) AS n_holders", first_occurrence
    )
    table = totals.select("key", "n_holders", "first.*").toArrow().sort_by("key")
    return _KeyStats(keys, *(column.to_numpy() for column in table.columns[1:]))


def _match_known_keys(
    known_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    key_indices = find_sorted(known_keys, keys)
    matched_rows = np.flatnonzero(key_indices >= 0)
    return matched_rows, key_indices[matched_rows]


def _sort_32bit(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices and sorted 32-bit values; several times faster than argsort."""
    packed = values.astype(np.uint64) << np.uint64(32)
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64(0xFFFFFFFF)).view(np.int64), (
        packed >> np.uint64(32)
    ).view(np.int64)


def _filter_shared_keys(postings: Postings) -> Postings:
    order, keys = _sort_32bit(postings["key"])
    doc_ids = postings["doc_id"][order]
    shared_keys = np.unique(
        keys[1:][(keys[1:] == keys[:-1]) & (doc_ids[1:] != doc_ids[:-1])]
    )
    starts = np.searchsorted(keys, shared_keys)
    shared_rows = order[
        ranges(starts, np.searchsorted(keys, shared_keys, "right") - starts)
    ]
    return {name: values[shared_rows] for name, values in postings.items()}


def _compute_key_stats(sorted_postings: Postings) -> _KeyStats:
    bounds = run_bounds(sorted_postings["key"])
    starts = bounds[:-1]
    counts = np.diff(bounds)
    doc_ids = sorted_postings["doc_id"]
    first_doc = np.minimum.reduceat(doc_ids, starts)
    in_first_doc = doc_ids == np.repeat(first_doc, counts)
    positions = np.where(
        in_first_doc, sorted_postings.get("position", 0), np.int64(1 << 62)
    )
    first_position = np.minimum.reduceat(positions, starts)
    return _KeyStats(sorted_postings["key"][starts], counts, first_doc, first_position)
