import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chronatlas.llm import arrays
from chronatlas.llm.documents import (
    materialize_for_join,
    sample_labelled_docs,
    deduplicate_by_id,
    slice_batches,
)
from chronatlas.llm.postings import map_shared_postings
from chronatlas.llm.words import hash_shingles, split_words
from tests.helpers import get_plan, collect_rows
from tests.llm.corpus import documents, create_labels_df, make_shingles, extract_words

TEXTS = st.lists(
    st.none() | st.text("aAb\x00é \n", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in extract_words(text)]
    assert np.diff(actual.bounds).tolist() == [
        len(extract_words(text)) for text in texts
    ]
    hashes = actual.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, shingle_size):
    words = split_words(pa.array(texts, pa.string()))
    hashes, offsets = arrays.distinct_in_rows(
        *hash_shingles(words.hashes(), words.bounds, shingle_size)
    )
    actual = np.split(hashes, offsets[1:-1])
    expected = [make_shingles(extract_words(text), shingle_size) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(np.intersect1d(actual[0], actual[-1])) == len(expected[0] & expected[-1])


def test_slice_batches_preserves_rows_and_limits_slice_size():
    batch = pa.record_batch({"text": ["a" * 84] * 50 + [None, "b" * 5000, ""]})
    slices = list(slice_batches([batch, batch.slice(0, 0)], slice_bytes=1000))
    assert pa.Table.from_batches(slices) == pa.Table.from_batches([batch])
    assert max(map(len, slices)) == 10


def test_deduplicate_by_id_keeps_max_row(spark):
    docs = documents(spark, ["a", "c", "b", "d", "d", "e"], ids=[1, 1, 2, 3, 3, None])
    deduplicated_df = deduplicate_by_id(
        docs.selectExpr("map(1, 2) AS chosen", "*")
    ).sort("doc_id")
    assert deduplicated_df.collect() == [
        ({1: 2}, 1, "c"),
        ({1: 2}, 2, "b"),
        ({1: 2}, 3, "d"),
    ]


def test_join_side_is_broadcast_only_within_size_threshold(spark):
    ids = spark.range(100)
    assert "BroadcastHashJoin" in get_plan(ids.join(materialize_for_join(ids), "id"))
    assert "Broadcast" not in get_plan(
        ids.join(materialize_for_join(ids, max_bytes=799), "id")
    )


def test_training_sample_respects_limit_and_ignores_invalid_labels(spark):
    docs = documents(spark, ["t"] * 12, ids=[*range(10), 0, None])
    invalid_labels = [(1, None), (2, 7), (99, 1), (None, 1)]
    labels = create_labels_df(spark, [(0, 0), (0, 1), (3, 0), (4, 1), *invalid_labels])
    full_sample = sample_labelled_docs(docs, labels, 10, 0).select("doc_id", "label")
    assert sorted(full_sample.collect()) == [(0, 1), (3, 0), (4, 1)]
    assert sample_labelled_docs(docs, labels, 2, 0).count() == 2
    stratified_sample = sample_labelled_docs(docs, labels, {0: 5, 1: 1}, 0)
    assert sorted(row.label for row in stratified_sample.collect()) == [0, 1]


def test_hot_key_is_split_across_buckets_and_keeps_first_occurrence(spark):
    def build_postings(batch):
        words = split_words(batch["text"])
        counts = np.diff(words.bounds)
        ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        return {"key": words.hashes(), "doc_id": ids, "position": ranges(0, counts)}

    def summarize_bucket(postings):
        stats = {
            name: postings[name]
            for name in ("n_holders", "first_doc", "first_position")
        }
        return pa.table(
            stats | {"in_bucket": np.full(len(postings["key"]), len(postings["key"]))}
        )

    ranges = arrays.ranges
    docs = documents(
        spark, ["alone", "a b common", *(f"common own{n}" for n in range(1999))]
    )
    schema = "n_holders long, first_doc long, first_position long, in_bucket long"
    rows = collect_rows(
        map_shared_postings(
            docs,
            build_postings,
            {"position": np.uint32},
            summarize_bucket,
            schema,
            4000,
            10,
        )
    )
    assert [tuple(row.values())[:3] for row in rows] == [(2000, 1, 2)] * 2000
    assert max(row["in_bucket"] for row in rows) < 50
