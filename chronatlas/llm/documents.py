"""Helpers for document DataFrames: vectorized text processing, deduplication and sampling."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronatlas.llm.arrays import run_bounds
from chronatlas.plans.scratch import persist_with_metric, store
from chronatlas.plans.tasks import map_small_batches

SLICE_BYTES = 512 << 10
BROADCAST_BYTES = 32 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that arrays derived from ``column`` stay small."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        bounds = run_bounds((np.cumsum(sizes) - sizes) // slice_bytes).tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    reads: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` without a shuffle, returning the ``keep`` columns and those in ``schema``.

    ``kernel`` receives the ``reads`` columns as Arrow arrays and returns one array per new column.
    A new column replaces any ``keep`` column of the same name.
    """
    new_fields = StructType.fromDDL(schema)
    passthrough_columns = [
        name for name in keep if name.lower() not in map(str.lower, new_fields.names)
    ]
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_columns), *new_fields]
    )
    arrow_schema = to_arrow_schema(output_schema)
    input_columns = list(dict.fromkeys([*reads, *passthrough_columns]))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 0, slice_bytes):
            inputs = dict(zip(input_columns, batch.columns))
            outputs = kernel(*map(inputs.get, reads))
            yield pa.record_batch(
                [*map(inputs.get, passthrough_columns), *outputs], arrow_schema
            )

    aliased_columns = (
        f"{quoted(name)} AS c{i}" for i, name in enumerate(input_columns)
    )
    return map_small_batches(
        df.selectExpr(*aliased_columns), apply_kernel, output_schema
    )


def cache_per_worker(
    spark: SparkSession, kernel_factory: Callable[[], Callable]
) -> Callable:
    """Return a kernel that is built lazily, once per Python worker, and reused across tasks.

    It is cached in the worker's copy of a broadcast variable and freed when the worker moves on to
    other work. It may keep state for performance, but that state must not affect its results.
    """
    cache = spark.sparkContext.broadcast([])

    def cached_kernel(*columns: pa.Array) -> Sequence:
        if not cache.value:
            cache.value.append(kernel_factory())
        return cache.value[0](*columns)

    return cached_kernel


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the maximum ``text`` for each id.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    docs = docs.where("doc_id IS NOT NULL")
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize_for_join(duplicate_ids)
    deduplicated = _keep_max_text_per_id(docs.join(duplicate_ids, "doc_id", "semi"))
    result = deduplicated.unionByName(docs.join(duplicate_ids, "doc_id", "anti"))
    return result.select(*map(quoted, docs.columns))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions before writing to avoid producing many small files."""
    return df.hint("rebalance")


def materialize_for_join(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a numeric DataFrame and add a strategy hint for joining it to documents.

    It is broadcast if its estimated size is at most ``max_bytes``, which avoids shuffling the text.
    If it is larger, or the session disables broadcasts, a sort-merge join shuffles both sides.
    """
    materialized, n_rows = persist_with_metric(store, df, "count(*)")
    broadcast_disabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    )
    if broadcast_disabled or 8 * n_rows * len(df.columns) > max_bytes:
        return materialized.hint("merge")
    return broadcast(materialized)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int | Mapping[int, int], seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents, in total or per label, by a hash of ``doc_id``.

    The result includes ``label``. Labels other than 0 and 1 are ignored, and a document with both
    is labelled 1.
    """

    def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
        return df.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(limit)

    valid_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").hint("merge"), "doc_id", "semi")
    )
    if isinstance(max_rows, Mapping):
        strata = (
            sample_by_hash(valid_labels.where(f"label = {label}"), n)
            for label, n in max_rows.items()
        )
        sampled_labels = reduce(DataFrame.union, strata)
    else:
        sampled_labels = sample_by_hash(valid_labels, max_rows)
    return _keep_max_text_per_id(
        docs.drop("label").join(broadcast(sampled_labels), "doc_id")
    )


def _keep_max_text_per_id(docs: DataFrame) -> DataFrame:
    """Keep the max-``text`` row per id, breaking ties by JSON since not all types are orderable."""
    max_row = expr("max_by(struct(*), struct(text, to_json(struct(*)))) AS chosen")
    return docs.groupBy("doc_id").agg(max_row).select("chosen.*")
