import random

import pytest

import corpus_pipeline
from chronatlas.llm.tables import SCHEMAS
from chronatlas.plans.scratch import store
from tests.helpers import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns


def write_corpus(spark, corpus_dir, documents, labels):
    for name, rows in (("documents", documents), ("labels", labels)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return each stage's output rows. The insults and the password are synthetic test data."""
    rng = random.Random(13)
    texts = [random_text(rng, 60) + " you nitwit" * (n < 40) for n in range(200)]
    texts += [
        texts[50],
        texts[50] + " ending",
        texts[60][:99] + " password=hunter22",
        *EDGE_CASE_TEXTS,
    ]
    sources = [
        "rare" if n == 202 else rng.choice(["a", "b", None]) for n in range(len(texts))
    ]
    rows = [(n, text, None, sources[n], None) for n, text in enumerate(texts)]
    rows += [rows[70], (None, "no id", None, "a", 5)]
    labels = [(n, None, int(n < 40)) for n in range(200)]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        docs = store(
            stage(
                spark,
                with_conflicting_columns(docs, "toxicity", "spans", "tokens"),
                corpus_dir,
            )
        )
        results[name] = collect_rows(docs)
    return results


def ids(rows):
    return sorted(
        (row["doc_id"] for row in rows),
        key=lambda doc_id: -1 if doc_id is None else doc_id,
    )


def test_toxicity_filter_drops_only_toxic_documents(after):
    assert ids(after["toxicity"]) == [None, *sorted([70, *range(40, 211)])]


def test_deduplication_keeps_one_document_per_group(after):
    assert ids(after["near_duplicates"]) == [*range(40, 200), *range(202, 211)]


def test_redaction_changes_only_document_with_secret(after):
    original_texts = {row["doc_id"]: row["text"] for row in after["near_duplicates"]}
    (redacted,) = [
        row
        for row in after["secrets"]
        if row["text"] != original_texts.pop(row["doc_id"])
    ]
    assert redacted["text"].endswith(" [REDACTED]") and redacted["n_chars"] == len(
        redacted["text"]
    )
    assert not original_texts


def test_rare_source_is_upsampled_and_all_rows_are_tokenized(after):
    assert ids(after["mixing"]).count(202) == 3
    assert ids(after["bpe"]) == ids(after["mixing"])
    assert all(row["n_tokens"] for row in after["bpe"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
