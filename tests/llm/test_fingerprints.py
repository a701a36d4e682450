import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from chronatlas.llm.fingerprints import build_lexicon, fingerprint_texts, likeness
from chronatlas.llm.words import split_words
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = random_words(rng, 4000)
    return [
        ["the", "and", f"typo{n}", *rng.sample(vocabulary, 120)] for n in range(200)
    ]


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return build_lexicon(documents(spark, texts))


def test_lexicon_contains_only_mid_idf_terms(texts, lexicon):
    doc_frequencies = Counter(term for text in texts for term in set(text))
    expected = [
        term
        for term, n in doc_frequencies.items()
        if n > 1 and 2 <= math.log(200 / n) <= 9
    ]
    hashes = split_words(pa.array(expected)).hashes().view("int64")
    assert sorted(row.term for row in lexicon.terms.collect()) == sorted(hashes)
    assert lexicon.size == len(expected)


def test_fingerprint_ignores_order_case_common_terms_and_typos(spark, texts, lexicon):
    modified_text = ", ".join(reversed(texts[0][2:] * 2)).upper() + " neverseen"
    docs = documents(
        spark, [texts[0], modified_text, texts[1], "short one", "short two", None, "?"]
    )
    fingerprints = {
        doc_id: row["fingerprint"]
        for doc_id, row in collect_by_doc_id(fingerprint_texts(docs, lexicon)).items()
    }
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
    assert fingerprints[3] != fingerprints[4]
    assert set(fingerprints[5]) == set(fingerprints[6]) == {0}


def test_similarity_decreases_as_more_words_are_replaced(spark, texts, lexicon):
    mean_similarities = []
    for n_replaced in (3, 5, 20, 60, 123):
        modified_texts = [
            " ".join(b[:n_replaced] + a[n_replaced:]) for a, b in zip(texts, texts[1:])
        ]
        docs = documents(spark, texts[:-1], other=modified_texts)
        fingerprints_df = fingerprint_texts(docs, lexicon, {"text": "a", "other": "b"})
        mean_similarities.append(
            fingerprints_df.select(likeness("a", "b").alias("near"))
            .groupBy()
            .avg()
            .first()[0]
        )
    assert mean_similarities == sorted(set(mean_similarities), reverse=True)
    assert (
        mean_similarities[0] == 1
        and mean_similarities[1] > 0.5
        and mean_similarities[-1] < 0.01
    )


def test_join_fallback_matches_broadcast_lexicon(spark, texts, lexicon):
    sample_texts = [*texts[:20], *EDGE_CASE_TEXTS] * 2
    docs = documents(
        spark, sample_texts, ids=[1] * len(sample_texts), title=(EDGE_CASE_TEXTS * 7)
    )
    docs = with_conflicting_columns(docs, "fingerprint", "digest0", "kept")
    column_mapping = {"text": "fingerprint", "title": "of_title"}
    joined_df = fingerprint_texts(docs, lexicon, column_mapping, broadcast_bytes=0)
    assert joined_df.columns == [
        "doc_id",
        "digest0",
        "kept",
        "odd.name",
        "fingerprint",
        "of_title",
    ]
    assert_same_rows(
        joined_df, collect_rows(fingerprint_texts(docs, lexicon, column_mapping))
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert fingerprint_texts(empty_df, build_lexicon(empty_df)).collect() == []
