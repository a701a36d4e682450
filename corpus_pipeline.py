"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables. All
but the last return the ``documents`` columns and drop any others. Every stage accepts empty input.
When run as a script, the arguments are the corpus folder and a new output folder.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from chronatlas.llm import bpe, jaccard, mixing, secrets, toxicity
from chronatlas.llm.queries import cycling_weights, default_vocabulary, add_digests
from chronatlas.llm.tables import read_corpus_table, read_training_labels
from chronatlas.plans.scratch import store
from chronatlas.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop each row that scores 0.5 or higher.

    Null and empty texts are treated as non-toxic. Without labels, no rows are dropped.
    """
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return toxicity.drop_toxic(docs.select(*COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts without words are all kept, repeated rows are deduplicated, and null ids are dropped.
    """
    return jaccard.drop_near_duplicates(docs.select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``, keeping all rows and nulls."""
    return secrets.redact_secrets(docs.select(*COLUMNS)).withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, with source weights cycling through 1, 2, 3.

    Null is treated as its own source. Texts without words are excluded.
    """
    docs = docs.select(*COLUMNS)
    return mixing.apply_mix(docs, mixing.plan_mix(docs, cycling_weights))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``tokens`` with token and decoded-text digests, treating null as empty."""
    encoded_df = bpe.encode(
        docs, default_vocabulary(), ["doc_id", "source"], round_trip=True
    )
    return add_digests(encoded_df)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session("corpus pipeline"), tables).write.parquet(output)
