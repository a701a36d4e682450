"""Write files to exact paths without exposing partially written files.

Tasks write to a staging folder next to the target. Their output metadata is materialized to fix
which task attempt's files are committed, and only then are the files renamed to their final
paths. Every step is safe to retry after an executor is lost.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

from pyspark.sql import DataFrame

from chronatlas.functions import file_names
from chronatlas.functions.binding import let
from chronatlas.plans.grouping import summarize
from chronatlas.plans.scratch import materialize
from chronatlas.plans.tasks import across_cluster, map_rows
from chronatlas.storage import Folder

STAGED_SCHEMA = "path string, name string, size_bytes bigint, n_records bigint"
CONTENT_TYPE = f"{file_names.content_type('path')} AS content_type"
_CHUNK_BYTES = 1 << 20

# Callback that receives the files about to be committed, for example to log them.
BeforeCommit = Callable[[DataFrame], None]


def write_contents(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Write each row's ``content`` to its ``path``.

    Returns ``path``, ``size_bytes``, ``etag`` and ``content_type`` for each file.
    """

    def stage_files(staging: Folder, rows: Iterator[dict]) -> Iterator[dict]:
        staging.check_shared()
        for first_row in rows:
            name = uuid4().hex
            md5 = hashlib.md5(usedforsecurity=False)
            with staging.create(name, first_row["content_type"]) as file:
                for row in chain([first_row], islice(rows, first_row["n_chunks"] - 1)):
                    chunk = row.pop("chunk")
                    file.write(chunk)
                    md5.update(chunk)
                size = file.tell()
            yield first_row | {
                "name": name,
                "size_bytes": size,
                "etag": md5.hexdigest(),
            }

    with folder.temporary("staging") as staging:
        staged_df = map_rows(
            _split_into_chunks(files_df).selectExpr("*", CONTENT_TYPE),
            partial(stage_files, staging),
            "path string, name string, size_bytes bigint, etag string, content_type string",
        )
        return _commit(across_cluster(materialize(staged_df), "path"), staging, folder)


def _split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split ``content`` into ``n_chunks`` consecutive rows so no batch holds a whole large file."""
    n_chunks = f"greatest(ceil(octet_length(content) / {_CHUNK_BYTES}), 1) AS n_chunks"
    chunk = f"substring(bytes, n * {_CHUNK_BYTES} + 1, {_CHUNK_BYTES})"
    chunks = let(
        "bytes",
        "binary(content)",
        f"transform(sequence(0, int(n_chunks) - 1), n -> {chunk})",
    )
    return files_df.selectExpr("path", "content", n_chunks).selectExpr(
        "path", "n_chunks", f"explode({chunks}) AS chunk"
    )


def copy_files(files_df: DataFrame, source: Folder, folder: Folder) -> DataFrame:
    """Copy each file ``name``, of length ``size_bytes``, from ``source`` to ``path`` in ``folder``."""
    segments_df = files_df.selectExpr(
        "path",
        "0 AS rank",
        "'' AS prefix",
        "name",
        "0L AS start",
        "size_bytes AS stop",
        "bigint(NULL) AS n_records",
    )
    with folder.temporary("staging") as staging:
        return assemble_files(segments_df, source, staging, folder).drop("n_records")


def assemble_files(
    segments_df: DataFrame,
    source: Folder,
    staging: Folder,
    folder: Folder,
    before_commit: BeforeCommit | None = None,
    bytes_per_task: int = 64 << 20,
) -> DataFrame:
    """Build each ``path`` in ``folder`` by concatenating its segments in ``rank`` order.

    A segment is the string ``prefix`` followed by the byte range ``[start, stop)`` of the file
    ``name`` in ``source``. On a mounted file system, tasks write to one file in parallel at their
    own offsets; otherwise a single task streams a file's segments sequentially. Returns ``path``,
    ``size_bytes`` and the sum of the segments' ``n_records``.

    If ``source`` is ``staging`` and is mounted, each source file must belong to only one segment.
    It is truncated as soon as it is copied, to avoid storing the data twice.
    """
    consume = source is staging and staging.is_mounted
    step = "greatest(stop, 1)" if consume else bytes_per_task
    size = "octet_length(prefix) + stop - start"
    offsets_df = segments_df.selectExpr(
        "*",
        f"sum({size}) OVER (PARTITION BY path ORDER BY rank) - ({size}) AS offset",
        f"count(*) OVER (PARTITION BY path) = 1 AND {source is staging} AS is_ready",
    )
    ranges_df = offsets_df.selectExpr(
        "*", f"explode(sequence(start, greatest(start, stop - 1), {step})) AS cut"
    ).selectExpr(
        "path",
        "name",
        "is_ready",
        CONTENT_TYPE,
        "IF(cut = start, prefix, '') AS prefix",
        "IF(cut = start, n_records, 0) AS n_records",
        "offset + IF(cut = start, 0, octet_length(prefix) + cut - start) AS offset",
        "cut AS start",
        f"least(cut + {step}, stop) AS stop",
    )
    partition_keys = ["path", "offset"] if staging.is_mounted else ["path"]
    sorted_df = across_cluster(ranges_df, *partition_keys).sortWithinPartitions(
        "path", "offset"
    )
    copy_partition = partial(_copy_ranges, source, staging, consume)
    copied_df = materialize(map_rows(sorted_df, copy_partition, STAGED_SCHEMA))
    staged_df = summarize(
        across_cluster(copied_df, "path"),
        ["path", "name"],
        "sum(size_bytes) AS size_bytes",
        "sum(n_records) AS n_records",
    )
    if before_commit:
        before_commit(staged_df.drop("name"))
    return _commit(staged_df, staging, folder)


def _copy_ranges(
    source: Folder, staging: Folder, consume: bool, rows: Iterator[dict]
) -> Iterator[dict]:
    staging.check_shared()
    by_file = groupby(rows, itemgetter("path", "is_ready", "content_type"))
    for (path, is_ready, content_type), ranges in by_file:
        if is_ready:
            yield from (part | {"size_bytes": _part_size(part)} for part in ranges)
        elif staging.is_mounted:
            name = hashlib.sha256(path.encode()).hexdigest()
            for part in ranges:
                # A truncated source is safe to skip: an earlier task attempt truncates it only
                # after closing its copy.
                if not (consume and part["stop"] and source.size(part["name"]) == 0):
                    with staging.open_for_update(name) as file:
                        file.seek(part["offset"])
                        _append_part(source, part, file)
                if consume:
                    with staging.open_for_update(part["name"]) as fragment:
                        fragment.truncate(0)
                yield part | {"name": name, "size_bytes": _part_size(part)}
        else:
            name = uuid4().hex
            with staging.create(name, content_type) as file:
                for part in ranges:
                    _append_part(source, part, file)
                    yield part | {"name": name, "size_bytes": _part_size(part)}


def _append_part(source: Folder, part: dict, file: BinaryIO) -> None:
    file.write(part["prefix"].encode())
    for chunk in source.chunks(part["name"], part["start"], part["stop"]):
        file.write(chunk)


def _part_size(part: dict) -> int:
    return len(part["prefix"].encode()) + part["stop"] - part["start"]


def _commit(staged_df: DataFrame, staging: Folder, folder: Folder) -> DataFrame:
    def rename_files(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            if staging.size(file["name"]) == file["size_bytes"]:
                folder.adopt(staging, file["name"], file["path"])
            elif folder.size(file["path"]) != file["size_bytes"]:
                # If an earlier task attempt had committed the file, it would be at its final path.
                raise OSError(
                    f"the staged copy of {file['path']} is missing or incomplete"
                )
            yield file

    return materialize(
        map_rows(staged_df, rename_files, staged_df.drop("name").schema.simpleString())
    )
