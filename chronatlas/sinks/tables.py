"""Write-once and append-only Parquet tables."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, url_encode
from pyspark.sql.types import StructType

from chronatlas.storage import Folder

_ROWS_PER_PAGE = 1000
_COMMIT_MARKER_DIR = "_complete"
_DIRECTORY_LEVELS = 3


def write_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write a new table and return a DataFrame that reads it. Fails if the table exists."""
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def arranged_for_partitions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance for a partitioned write, avoiding small files and splitting large partitions.

    String partition values are URL-encoded, since directory names cannot contain every character.
    """
    return _encode_partition_values(rows, columns).hint("rebalance", *columns)


def _encode_partition_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumns(
        {name: url_encode(name) for name in _get_string_columns(rows, columns)}
    )


def decode_partition_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """URL-decode partition values, restoring empty strings that Spark reads as null."""
    names = _get_string_columns(rows, columns)
    return rows.withColumns(
        {name: expr(f"url_decode(coalesce({name}, ''))") for name in names}
    )


def _get_string_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        name for name, dtype in rows.dtypes if name in columns and dtype == "string"
    ]


class _Part(NamedTuple):
    first: int
    last: int
    name: str


class BatchTable:
    """An append-only table of numbered batches with atomic, idempotent writes.

    Each attempt writes to its own directory and then creates an empty commit marker. Readers see
    only committed directories, so failed attempts are ignored and replayed batches are skipped.

    ``bundle`` is the compaction factor: every ``bundle`` batches are rewritten into one directory,
    as are every ``bundle`` compacted parts, so readers open few directories however large the
    table grows. Markers are nested in one directory per compaction range to keep listings small.

    With ``sort_by``, files are sorted by that column and written in small Parquet pages, so filters
    on it can skip pages. Disable ``rebalance`` if the input partitions are evenly sized and each
    contains few distinct ``partition_by`` values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        schema: str,
        partition_by: Sequence[str] = (),
        bundle: int | None = None,
        sort_by: str | None = None,
        rebalance: bool = True,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema).add("batch", "long")
        self._partition_by = partition_by
        self._bundle = bundle
        self._sort_by = sort_by
        self._arrange = (
            arranged_for_partitions if rebalance else _encode_partition_values
        )

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted({part.last for part in self._parts(bundles=False)})

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return any(self._parts(batch_id, batch_id))

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 1 for an empty table."""
        return max((part.last for part in self._parts()), default=0) + 1

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` as batch ``batch_id``, unless that batch is already committed."""
        if self.has(batch_id):
            return
        self._write(
            rows.selectExpr(*self._schema.names[:-1], f"{batch_id}L AS batch"),
            batch_id,
            batch_id,
        )
        span = 1
        while self._bundle and batch_id and batch_id % (span * self._bundle) == 0:
            span *= self._bundle
        if span > 1:
            self._write(
                self.read(batch_id - span + 1, batch_id), batch_id - span + 1, batch_id
            )

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read batches ``first`` to ``last`` inclusive, with their ID in the ``batch`` column."""
        parts = self._parts(first, math.inf if last is None else last)
        paths = []
        for part in sorted(parts, key=lambda part: (part.first, -part.last, part.name)):
            if part.first >= first:
                paths.append(f"attempt={part.name}")
                first = part.last + 1
        return self.read_folders(paths)

    def partition_folders(self, batch_id: int) -> dict[str, str]:
        """Map each partition written by a batch to its directory, relative to the table root."""
        depth = len(self._partition_by)
        files = self.read(batch_id, batch_id).inputFiles()
        folders = (unquote(file).split("/")[-depth - 2 : -1] for file in files)
        return {"/".join(segments[1:]): "/".join(segments) for segments in folders}

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories, specified relative to the table root."""
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.uri
        )
        df = reader.parquet(*(f"{self._folder.uri}/{path}" for path in paths))
        return decode_partition_values(df, self._partition_by).selectExpr(
            *self._schema.names
        )

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        name = f"{first}-{last}-{uuid4().hex}"
        if self._partition_by:
            rows = self._arrange(rows, self._partition_by)
        writer = rows.write
        if self._sort_by:
            sorted_df = rows.sortWithinPartitions(self._sort_by)
            writer = sorted_df.write.option(
                "parquet.page.row.count.limit", _ROWS_PER_PAGE
            )
        writer.partitionBy(*self._partition_by).parquet(
            f"{self._folder.uri}/attempt={name}"
        )
        self._mark(_Part(first, last, name))

    def _mark(self, part: _Part) -> None:
        path = [_COMMIT_MARKER_DIR]
        for level in range(
            _DIRECTORY_LEVELS if self._bundle and part.first else 0, 0, -1
        ):
            if (span := self._bundle**level) > part.last - part.first + 1:
                offset = (part.first - 1) // span * span
                path.append(f"{offset + 1}-{offset + span}")
        self._folder.create("/".join([*path, part.name])).close()

    def _parts(
        self,
        first: int = 0,
        last: float = math.inf,
        bundles: bool = True,
        path: str = _COMMIT_MARKER_DIR,
    ) -> Iterator[_Part]:
        """Yield the committed parts in a batch range, skipping marker directories they cover."""
        parts, subdirs = [], []
        for entry in self._folder.entries(path):
            low, high, *attempt = entry.base_name.split("-")
            candidate = _Part(int(low), int(high), entry.base_name)
            if not attempt:
                subdirs.append(candidate)
            elif (
                first <= candidate.first
                and candidate.last <= last
                and (bundles or low == high)
            ):
                parts.append(candidate)
        yield from parts
        for subdir in subdirs:
            is_covered = any(
                part.first <= subdir.first and subdir.last <= part.last
                for part in parts
            )
            if subdir.first <= last and first <= subdir.last and not is_covered:
                yield from self._parts(first, last, bundles, f"{path}/{subdir.name}")
