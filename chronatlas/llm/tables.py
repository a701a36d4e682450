"""Schemas and readers for the training corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronatlas.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>",
}

# Hold out 20% of documents from training for model evaluation.
HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/NAME.parquet`` with exactly its declared columns."""
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", StructType.fromDDL(SCHEMAS[name])
    )


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column`` (aliased as ``label``), excluding held-out documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(f"NOT ({HELD_OUT})").selectExpr("doc_id", f"{column} AS label")
