"""Base class and helpers for reading streams and processing them in micro-batches."""

from abc import ABC, abstractmethod
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chronatlas.plans.tasks import get_task_slots
from chronatlas.sinks.tables import BatchTable
from chronatlas.storage import Folder

BATCHES_PER_COMPACTION = 100
_NUM_BUCKETS = 1 << 16
_MAX_RANGES = 128


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``job_dir``.

    On restart, Spark replays the last batch with the same batch number. Table writes are idempotent
    per batch number, so no data is lost or duplicated. No job uses a watermark, so late data is
    always processed.
    """

    def __init__(self, spark: SparkSession, job_dir: Folder):
        self._spark = spark
        self.home = job_dir

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        """Process one micro-batch. Batch numbers start at 1; implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the latest batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like '1 minute', or run until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", (self.home / "position").uri)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the ``result``."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: str, *partition_by: str, sort_by: str | None = None
    ) -> BatchTable:
        table_dir = self.home / name
        return BatchTable(
            self._spark,
            table_dir,
            schema,
            partition_by,
            BATCHES_PER_COMPACTION,
            sort_by,
        )


def read_parquet_stream(
    spark: SparkSession, input_dir: Folder, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir.uri)


def replay_as_stream(
    df: DataFrame, staging_dir: Folder, n_batches: int = 3
) -> DataFrame:
    """Replay a static DataFrame as about ``n_batches`` micro-batches, in no particular order."""
    spark = df.sparkSession
    files_per_batch = max(1, get_task_slots(spark) // n_batches)
    df.repartition(n_batches * files_per_batch).write.parquet(staging_dir.uri)
    return read_parquet_stream(spark, staging_dir, df.schema, files_per_batch)


def utc_day_expr(timestamp_column: str, offset_seconds: int = 0) -> str:
    """Return SQL for the UTC epoch day. Parquet has no min/max statistics for Spark timestamps."""
    return f"int(floor((unix_seconds({timestamp_column}) + {offset_seconds}) / 86400))"


def bucket_expr(*keys: str) -> str:
    """Return SQL for a key's hash ``bucket``, used to sort tables for lookups by that key."""
    return f"pmod(hash({', '.join(keys)}), {_NUM_BUCKETS}) AS bucket"


def build_pruning_filter(
    df: DataFrame, column: str, end_column: str | None = None
) -> str:
    """Build a predicate of a few literal ranges covering the days or buckets in ``df[column]``.

    Literals are pushed down to the scan of a sorted table, which can then skip the gaps. With
    ``end_column``, rows match if their interval from ``column`` to ``end_column`` overlaps a range.
    """
    values = sorted(row[0] for row in df.select(column).distinct().dropna().collect())
    gaps = [
        (previous, current)
        for previous, current in pairwise(values)
        if current - previous > 1
    ]
    largest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [*values[:1], *chain.from_iterable(largest_gaps), *values[-1:]]
    range_predicates = (
        f"({end_column or column} >= {low} AND {column} <= {high})"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return " OR ".join(range_predicates) or "false"
