import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chronatlas.llm import bpe, queries
from tests.helpers import assert_same_rows, load_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *(
        "'",
        "'s",
        "'ll",
        "'re",
        "'S",
        "l",
        "the",
        "é",
        "漢",
        "7",
        "²",
        "!",
        "_",
        "\U0001f600",
    ),
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "́", "<|endoftext|>", "<|"),
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_path):
    return bpe.load_vocabulary(tokenizer_path)


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def encode_with_reference(reference_tokenizer, text):
    token_ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def assert_encoding_matches_reference(texts, vocabulary, reference_tokenizer):
    tokens = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert tokens.to_pylist() == [
        encode_with_reference(reference_tokenizer, text) for text in texts
    ]
    assert bpe.decode_tokens(tokens, vocabulary).to_pylist() == [
        text or "" for text in texts
    ]


def test_encoding_matches_reference_for_random_texts(vocabulary, library):
    fragment_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map(
        "".join
    )

    @settings(deadline=None, database=None, max_examples=400)
    @given(st.lists(st.none() | st.text() | fragment_texts, min_size=1, max_size=8))
    def check(texts):
        assert_encoding_matches_reference(texts, vocabulary, library)

    check()


def test_encoding_matches_reference_for_long_words_and_unicode(vocabulary, library):
    rng = random.Random(8)
    long_words = ["".join(random_words(rng, count)) for count in (6, 7, 8, 9, 10, 3000)]
    code_points = (code for code in range(0, 0x33000, 7) if not 0xD800 <= code < 0xE000)
    unicode_text = "".join(f"{chr(code)}'s " for code in code_points)
    texts = [*EDGE_CASE_TEXTS, *long_words, "=" * 999, " " * 500, unicode_text]
    assert_encoding_matches_reference(texts, vocabulary, library)


def test_decoding_matches_reference_for_arbitrary_token_ids(vocabulary, library):
    rng = random.Random(9)
    token_ids = [
        50_256,
        60_000,
        *(rng.randrange(rng.choice([300, 50_000])) for _ in range(997)),
    ]
    decoded = bpe.decode_tokens(
        pa.array([struct.pack("<999I", *token_ids), None]), vocabulary
    )
    assert decoded.to_pylist() == [
        library.decode(token_ids, skip_special_tokens=False),
        "",
    ]


def test_round_trips_edge_case_rows(spark, vocabulary):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, ids=[None] * 16), "Tokens", "text_"
    )
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary, docs.columns), vocabulary)
    assert_same_rows(
        decoded_df,
        [{"doc_id": None, "text": text or ""} for text in EDGE_CASE_TEXTS * 2],
    )
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
    # Deliberately corrupted for the test: the middle byte is not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, vocabulary), vocabulary).first().text
        == "a�b"
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(Path(tokenizer_path).with_name("word_bpe_49k.json"))


def test_token_digests_query_matches_reference(spark, data_dir, library):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(tokens := encode_with_reference(library, row["text"])) // 4,
            "ids_sha256": hashlib.sha256(tokens).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
        for row in load_table_rows(data_dir, "documents")
    ]
    assert_same_rows(queries.token_digests(spark, data_dir), expected)
