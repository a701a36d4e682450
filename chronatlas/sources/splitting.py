"""Divide large FeatureCollection files into splits that tasks can parse independently.

JSON has no line structure to split on. Instead, each block of a file is scanned independently
for both possible initial states: outside a string and inside one. Running totals over the blocks
then give each block's actual initial state and nesting depth, which identifies the commas that
separate features.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronatlas.plans.scratch import materialize, persist_with_metric
from chronatlas.plans.tasks import across_cluster, map_rows
from chronatlas.sources.collection_text import find_delimiters
from chronatlas.storage import Folder

# Parsing a split takes ten or more times its size in memory.
SPLIT_BYTES = 1 << 20

# Nesting depth inside a feature: the collection object, its features array and the feature object.
_FEATURE_DEPTH = 3
_BLOCK_SCHEMA = """
    path string, size_bytes bigint, offset bigint, n_quotes bigint,
    readings array<struct<depth_change: bigint, comma: bigint, depth_after_comma: bigint>>"""


def to_whole_file_splits(files_df: DataFrame) -> DataFrame:
    """Return a single split covering each file."""
    return files_df.selectExpr(
        "path", "size_bytes", "0L AS start", "size_bytes AS stop"
    )


def split_files(
    files_df: DataFrame, folder: Folder, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Split the listed files into byte ranges ``[start, stop)`` of about ``split_bytes``.

    Adjacent splits are separated by exactly one comma, between two objects of a top-level array.
    """
    files_df, max_size = persist_with_metric(
        materialize, files_df.select("path", "size_bytes"), "max(size_bytes)"
    )
    if max_size <= split_bytes:
        return to_whole_file_splits(files_df)
    blocks_df = files_df.filter(f"size_bytes > {split_bytes}").selectExpr(
        "*", f"explode(sequence(0L, size_bytes - 1, {split_bytes})) AS offset"
    )
    scanned_df = map_rows(
        across_cluster(blocks_df, "path", "offset"),
        partial(_scan_blocks, folder, split_bytes),
        _BLOCK_SCHEMA,
    )
    window = "(PARTITION BY path ORDER BY offset)"
    starts_in_string = f"int((sum(n_quotes) OVER {window} - n_quotes) % 2)"
    splits_df = (
        scanned_df.selectExpr("*", f"readings[{starts_in_string}] AS r")
        .selectExpr("*", f"sum(r.depth_change) OVER {window} - r.depth_change AS depth")
        .filter(f"offset = 0 OR depth + r.depth_after_comma = {_FEATURE_DEPTH}")
        .selectExpr(
            "path",
            "size_bytes",
            "IF(offset = 0, 0, r.comma + 1) AS start",
            f"coalesce(lead(r.comma) OVER {window}, size_bytes) AS stop",
        )
    )
    return to_whole_file_splits(files_df.filter(f"size_bytes <= {split_bytes}")).union(
        splits_df
    )


def _scan_blocks(
    folder: Folder, block_bytes: int, blocks: Iterator[dict]
) -> Iterator[dict]:
    for block in blocks:
        with folder.open(block["path"]) as file:
            start, stop = (
                _skip_escapes(file, block["offset"] + n) for n in (0, block_bytes)
            )
            data = file.read_at(stop - start, start)
        offsets = find_delimiters(data, b'"[]{}')
        is_quote = np.frombuffer(data, np.uint8)[offsets] == ord('"')
        quote_parity = np.logical_xor.accumulate(is_quote)
        scan_results = [
            _scan_brackets(
                data, offsets[~is_quote & (quote_parity == starts_in_string)], start
            )
            for starts_in_string in (False, True)
        ]
        yield block | {"n_quotes": int(is_quote.sum()), "readings": scan_results}


def _skip_escapes(file: pa.NativeFile, offset: int) -> int:
    """Return the first position at or after ``offset`` that does not follow a backslash."""
    while 0 < offset < file.size() and file.read_at(1, offset - 1) == b"\\":
        offset += 1
    return min(offset, file.size())


def _scan_brackets(data: bytes, offsets: np.ndarray, block_start: int) -> dict:
    """Return a block's net depth change and its first minimum-depth comma between two objects."""
    brackets = np.frombuffer(data, np.uint8)[offsets]
    deltas = np.where((brackets == ord("[")) | (brackets == ord("{")), 1, -1)
    result = {"depth_change": int(deltas.sum())}
    candidates = 1 + np.flatnonzero(
        (brackets[:-1] == ord("}")) & (brackets[1:] == ord("{"))
    )
    if len(candidates):
        depths = np.cumsum(deltas)[candidates]
        shallowest = candidates[depths.argmin()]
        gap_start = int(offsets[shallowest - 1]) + 1
        gap = data[gap_start : offsets[shallowest]]
        if gap.strip(b" \t\r\n") == b",":
            result["comma"] = block_start + gap_start + gap.index(b",")
            result["depth_after_comma"] = int(depths.min())
    return result
