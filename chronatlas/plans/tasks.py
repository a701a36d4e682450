"""Helpers for distributing per-row work across the cluster."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 1 << 20
_ROW_BYTES = 1 << 10
_ROWS_PER_CHUNK = 256
_BATCHES_PER_RELEASE = 16
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster.

    Executors can be allocated dynamically, so a cluster's current core count is only a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.partition("[")[0] == "local":
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def across_cluster(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive-to-process rows, such as file names, across all task slots.

    AQE would otherwise coalesce them into a few partitions because of their small size.
    """
    return rows.repartition(get_task_slots(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that each can use task slots the others leave idle.

    Waits for all steps, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from expensive SQL ``expressions`` without re-evaluating them in later filters.

    Catalyst inlines a regular column's expression into every filter it pushes down. A generator
    blocks this pushdown, so the values are produced by a single-row generator.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    passthrough_cols = [column for column in rows.columns if column not in expressions]
    return rows.selectExpr(*passthrough_cols, f"inline(array(named_struct({fields})))")


def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield a batch's rows as dictionaries, converted in chunks as they use far more memory."""
    for offset in range(0, len(batch), _ROWS_PER_CHUNK):
        yield from batch.slice(offset, _ROWS_PER_CHUNK).to_pylist()


@contextmanager
def on_one_heap() -> Iterator[pa.MemoryPool]:
    """Use the system allocator so that Arrow, Python and numpy reuse each other's freed memory."""
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield system_pool
    finally:
        pa.set_memory_pool(previous_pool)
        # Python workers are reused across tasks and would otherwise hold this memory while idle.
        previous_pool.release_unused()
        system_pool.release_unused()


def map_small_batches(
    rows: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, setting the session's Arrow batch size limit to 4 MB if it is unset."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with on_one_heap() as memory_pool:
            for batch_no, batch in enumerate(function(batches), 1):
                yield batch
                # Fragmented free memory would otherwise accumulate over a long task.
                if batch_no % _BATCHES_PER_RELEASE == 0:
                    memory_pool.release_unused()

    if rows.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        rows.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply a file I/O ``function`` that yields dictionaries to each partition's Arrow batches.

    Large results should report their byte count under the ``size`` key to keep output batches small.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in function(batches):
            buffer.append(result)
            buffered_bytes += _ROW_BYTES + result.get("size", 0)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_small_batches(rows, process_partition, spark_schema)


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``function`` also receives its input rows as dictionaries."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        return function(row for batch in batches for row in iter_rows(batch))

    return map_batches(rows, process_partition, schema)
