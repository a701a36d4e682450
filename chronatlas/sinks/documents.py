"""Writers for multi-record JSON documents, such as FeatureCollections, one document per file.

A document is never held in a single row: each task streams its records to a fragment file, and
the fragments are concatenated as bytes. An output file can therefore exceed executor memory.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chronatlas.plans.scratch import materialize
from chronatlas.plans.tasks import map_batches
from chronatlas.sinks.files import STAGED_SCHEMA, BeforeCommit, assemble_files
from chronatlas.storage import Folder


class DocumentLayout(NamedTuple):
    """A document's header, record separator and footer. All three must be ASCII."""

    head: str
    separator: str
    tail: str


FEATURE_COLLECTION = DocumentLayout(
    '{"type": "FeatureCollection", "features": [', ", ", "]}"
)
FEATURE_COLLECTION_WITH_CRS = FEATURE_COLLECTION._replace(
    head='{"type": "FeatureCollection", '
    '"crs": {"type": "name", "properties": {"name": "EPSG:4326"}}, "features": ['
)


def sort_for_write(records: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort records for ``write_documents``. A large file can span tasks."""
    return records.repartitionByRange("path", *sort_keys).sortWithinPartitions(
        "path", *sort_keys
    )


def write_documents(
    records: DataFrame,
    folder: Folder,
    layout: DocumentLayout,
    before_commit: BeforeCommit | None = None,
) -> DataFrame:
    """Write each record's ``text`` to the file at its ``path``, overwriting any existing file.

    Each partition must be sorted by ``path``; records are written in partition order. A file
    whose only record is null is written as a document with no records. Returns ``path``,
    ``size_bytes`` and ``n_records`` per file.
    """
    prefixed_records = records.selectExpr(
        "path", f"coalesce(concat('{layout.separator}', text), '') AS text"
    )
    with folder.temporary("staging") as staging:
        write_partition = partial(_write_fragments, staging, layout)
        fragments = materialize(
            map_batches(prefixed_records, write_partition, f"{STAGED_SCHEMA}, rank int")
        )
        segments = _build_segments(fragments, layout, layout.head)
        return assemble_files(segments, staging, staging, folder, before_commit)


def concatenate_documents(
    parts: DataFrame,
    folder: Folder,
    layout: DocumentLayout,
    output_header: str,
    before_commit: BeforeCommit | None = None,
) -> DataFrame:
    """Concatenate records from documents in ``folder`` into each ``path`` without parsing them.

    Each row of ``parts`` gives a source document's ``name``, ``size_bytes``, ``n_records`` and
    ``rank`` in the output file. Source documents must use ``layout`` and must not be empty.
    """
    with folder.temporary("staging") as staging:
        segments = _build_segments(parts, layout, output_header)
        return assemble_files(segments, folder, staging, folder, before_commit)


def _build_segments(
    parts: DataFrame, layout: DocumentLayout, output_header: str
) -> DataFrame:
    window = "OVER (PARTITION BY path ORDER BY rank)"
    return parts.selectExpr(
        "* EXCEPT (size_bytes)",
        f"IF(lag(rank) {window} IS NULL, '{output_header}', '{layout.separator}') AS prefix",
        f"{len(layout.head)}L AS start",
        f"size_bytes - IF(lead(rank) {window} IS NULL, 0, {len(layout.tail)}) AS stop",
    )


def _write_fragments(
    staging: Folder, layout: DocumentLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Write one complete document for each path in the partition."""
    staging.check_shared()
    partition_id = TaskContext.get().partitionId()
    for path, runs in groupby(_runs(batches), itemgetter(0)):
        name = f"{partition_id}/{uuid4().hex}"
        n_records = 0
        with staging.create(name) as file:
            file.write(layout.head.encode())
            for _, count, chunk in runs:
                file.write(chunk if n_records else chunk[len(layout.separator) :])
                n_records += count
            file.write(layout.tail.encode())
            size = file.tell()
        yield {
            "path": path,
            "name": name,
            "size_bytes": size,
            "n_records": n_records,
            "rank": partition_id,
        }


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, memoryview]]:
    """Yield the path, record count and contiguous bytes of each run of records sharing a path."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :]
        encoded_paths = pc.run_end_encode(batch["path"])
        run_ends = encoded_paths.run_ends.to_pylist()
        for path, start, stop in zip(
            encoded_paths.values.to_pylist(), [0, *run_ends], run_ends
        ):
            count = np.count_nonzero(np.diff(offsets[start : stop + 1]))
            yield path, int(count), memoryview(data)[offsets[start] : offsets[stop]]
