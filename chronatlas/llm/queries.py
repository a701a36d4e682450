"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chronatlas.llm import (
    bpe,
    jaccard,
    licences,
    mixing,
    neighbours,
    passages,
    quality,
    secrets,
)
from chronatlas.llm.licence_templates import MENTIONS
from chronatlas.llm.tables import HELD_OUT, read_corpus_table, read_training_labels
from chronatlas.llm.toxicity import fit_toxicity, score_toxicity

# Metadata features derived from the text itself: byte length and line count, bucketed by log2.
TEXT_METADATA = (
    "floor(log2(1 + coalesce(octet_length(text), 0)))",
    r"floor(log2(1 + coalesce(octet_length(text) - octet_length(replace(text, '\n', '')), 0)))",
)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest other vectors for each id that is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(f"vec_id % {query_every} = 0")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), queries, k
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is high quality, using only its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality(
        docs, read_training_labels(spark, data_dir, "quality"), TEXT_METADATA
    )
    return _to_predictions(quality.score_quality(docs, model), threshold)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict the probability that each document is toxic, using only its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(score_toxicity(docs, model), threshold)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (Jaccard threshold 0.75, five-word shingles)."""
    return jaccard.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words repeated from an earlier document, with their sources."""
    return passages.find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's encode/decode digests, using the vocabulary at path ``tokenizer``."""
    vocabulary = bpe.load_vocabulary(tokenizer) if tokenizer else default_vocabulary()
    docs = read_corpus_table(spark, data_dir, "documents")
    return add_digests(bpe.encode(docs, vocabulary, round_trip=True)).drop("tokens")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, cycling_weights).documents


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash the generic ones."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    generic_spans = f"filter(spans, s -> s.rule < {len(secrets.GENERIC_RULES)})"
    return secrets.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in secrets.GENERIC_RULES
        ),
        f"sha2({format_spans(generic_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and top score; ``base`` columns cover plain mentions only."""

    def format_labels(matches: str) -> str:
        return f"array_join(array_sort(array_distinct({matches}.label)), ',')"

    licence_matches = licences.find_licences(
        read_corpus_table(spark, data_dir, "documents")
    )
    mentions = f"filter(matches, m -> m.template < {len(MENTIONS)}) AS mentions"
    return licence_matches.selectExpr("*", mentions).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        f"{format_labels('mentions')} AS base_labels",
        f"{format_labels('matches')} AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def cycling_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [1 + i % 3 for i in range(len(sources))]


def default_vocabulary() -> bpe.Vocabulary:
    """The tokenizer ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def add_digests(round_trips: DataFrame) -> DataFrame:
    """Add the count and SHA-256 of ``tokens``, and replace ``decoded`` with its SHA-256."""
    return round_trips.selectExpr(
        "* EXCEPT (decoded)",
        "octet_length(tokens) DIV 4 AS n_tokens",
        "sha2(tokens, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.toDF("doc_id", "score").selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )
