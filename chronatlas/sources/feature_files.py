"""Validate and read GeoJSON FeatureCollections.

Files are validated in a separate pass before they are read. A file that is malformed only at the
very end therefore contributes no features, and detecting this does not require shuffling features.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from chronatlas.functions import file_names, json_text
from chronatlas.functions.binding import let
from chronatlas.functions.plain_geometry import is_plainly_valid
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import broadcast_if_small, join_on
from chronatlas.plans.ordering import sort_with_balanced_partitions
from chronatlas.plans.scratch import materialize, persist_with_metric
from chronatlas.plans.tasks import across_cluster, iter_rows, map_small_batches
from chronatlas.sources.collection_text import Collections
from chronatlas.sources.folders import list_files
from chronatlas.sources.splitting import SPLIT_BYTES, split_files
from chronatlas.storage import Folder

# Opening a file costs about as much as parsing this many bytes.
_BYTES_PER_WEIGHT = 16 << 10
_BATCH_BYTES = 1 << 20

_SPLIT_COLUMNS = ("path", "size_bytes", "start", "stop", "first_feature_no")
_SPLIT_METADATA_SCHEMA = """
    lists_objects boolean, n_features bigint, n_drawn bigint, property_names array<string>,
    envelope string, last_member string"""
_FEATURE_SCHEMA = (
    "feature_no bigint, id string, geometry string, properties string, others string"
)


def validate_files(
    files_df: DataFrame, folder: Folder, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Validate the listed files and return one row per split, as input for ``read_features``.

    Each row has its file's ``status`` ('ok', 'other_crs' or 'broken'), ``n_features``, ``n_drawn``
    (features with a geometry) and ``envelope``, plus the ``property_names`` used in the split.
    """
    splits_df = split_files(files_df, folder, split_bytes)
    validated_df, n_misaligned = persist_with_metric(
        materialize, _validate_splits(splits_df, folder), "count_if(ends_astray)"
    )
    if not n_misaligned:
        return validated_df
    # Some split boundaries fell in an array other than "features". Merge across only those.
    numbered_df = validated_df.selectExpr(
        "*",
        "any(ends_astray) OVER (PARTITION BY path) AS is_miscut",
        "count_if(NOT ends_astray) OVER (PARTITION BY path ORDER BY start DESC) AS piece_no",
    )
    merged_df = summarize(
        numbered_df.filter("is_miscut"),
        ["path", "size_bytes", "piece_no"],
        "min(start) AS start",
        "max(stop) AS stop",
    )
    aligned_df = numbered_df.filter("NOT is_miscut").select(*validated_df.columns)
    return materialize(aligned_df.union(_validate_splits(merged_df, folder)))


def validate_folder(spark: SparkSession, folder: Folder) -> DataFrame:
    """Run ``validate_files`` on every GeoJSON file under ``folder``, recursively."""
    return validate_files(
        list_files(spark, folder).filter(file_names.is_geojson("path")), folder
    )


def get_file_summaries(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per validated file, with ``level``, ``is_country_file`` and ``extra_cols``."""
    return validated_df.filter("start = 0").selectExpr(
        "path",
        f"{file_names.parse_level('path')} AS level",
        f"{file_names.is_country_file('path')} AS is_country_file",
        "status",
        "n_features",
        *extra_cols,
    )


def read_features(validated_df: DataFrame, folder: Folder) -> DataFrame:
    """Read features from validated, non-broken splits, numbered per file by ``feature_no``.

    ``id``, ``geometry`` and ``properties`` are raw JSON, or null if the member is absent;
    ``others`` is the raw JSON of all remaining members.
    """
    return _read_splits(
        across_cluster(validated_df.select(*_SPLIT_COLUMNS), "path", "start"), folder
    )


def read_features_in_order(
    validated_df: DataFrame, folder: Folder, key: str, *extra_cols: str
) -> DataFrame:
    """Like ``read_features``, but with partitions sorted by ``key``, path and feature number.

    Only split metadata is shuffled. The ``key`` and ``extra_cols`` columns are passed through.
    """
    splits_df = validated_df.select(*_SPLIT_COLUMNS, key, *extra_cols)
    weight = f"(stop - start) DIV {_BYTES_PER_WEIGHT}"
    return _read_splits(
        sort_with_balanced_partitions(splits_df, [key, "path", "start"], weight),
        folder,
        key,
        *extra_cols,
    )


def read_trusted_features(
    files_df: DataFrame, folder: Folder, screen: bool = False
) -> DataFrame:
    """Like ``read_features``, but for listed files known to be valid, and without ``feature_no``.

    Set ``screen`` if the geometries will be validated unmodified. It adds ``is_plain_geometry``,
    which lets most of them skip the slower check.
    """
    splits_df = split_files(files_df, folder).selectExpr("*", "0L AS first_feature_no")
    return _read_splits(
        across_cluster(splits_df, "path", "start"), folder, screen=screen
    ).drop("feature_no")


def parse_contents(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate files given as ``path`` and ``content``, and read features from the 'ok' ones."""
    placeholder_cols = (f"0L AS {name}" for name in _SPLIT_COLUMNS[1:])
    splits_df = files_df.selectExpr(
        "path", "binary(content) AS content", *placeholder_cols
    )
    validated_df = materialize(_with_file_status(_describe_splits(splits_df, None)))
    rejected_df = broadcast_if_small(
        validated_df.filter("status != 'ok'").select("path")
    )
    accepted_df = join_on(splits_df, rejected_df, ["path"], "left_anti")
    return validated_df, _read_splits(accepted_df, None)


def _validate_splits(pieces: DataFrame, folder: Folder) -> DataFrame:
    return _with_file_status(
        _describe_splits(across_cluster(pieces, "path", "start"), folder)
    )


def _describe_splits(pieces: DataFrame, folder: Folder | None) -> DataFrame:
    """Extract each split's metadata, leaving JSON syntax validation to Spark's parser."""

    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, docs in _texts(folder, batches):
            split_cols = {name: batch[name] for name in _SPLIT_COLUMNS[:4]}
            split_cols["text"] = pa.array(docs, pa.string())
            yield pa.record_batch(split_cols | Collections(docs).describe())

    schema = f"path string, size_bytes long, start long, stop long, text string, {_SPLIT_METADATA_SCHEMA}"
    is_json = f"{json_text.parse_object('text', [])} IS NOT NULL"
    return map_small_batches(pieces, extract_metadata, schema).selectExpr(
        "* EXCEPT (text, lists_objects)", f"lists_objects AND {is_json} AS well_formed"
    )


def _with_file_status(metadata_df: DataFrame) -> DataFrame:
    """Add the file-level validation status and the first feature number to each split."""
    running_window = "PARTITION BY path ORDER BY start"
    file_window = (
        f"({running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    crs_name = json_text.string_value("try_variant_get(head.crs, '$.properties.name')")
    status = let(
        "head",
        json_text.parse_members("concat('{', envelope, '}')", ("type", "crs")),
        rf"""
        CASE WHEN NOT (well_formed AND to_json(head.type) <=> '"FeatureCollection"') THEN 'broken'
             WHEN coalesce(to_json(head.crs), 'null') = 'null' THEN 'ok'
             WHEN {crs_name} RLIKE r':(4326|CRS84)\z' THEN 'ok'
             ELSE 'other_crs' END""",
    )
    split_last_member = "IF(start = 0 OR envelope IS NOT NULL, last_member, NULL)"
    member_at_end = f"last({split_last_member}, true) OVER ({running_window})"
    splits_df = metadata_df.selectExpr(
        "* EXCEPT (last_member)",
        f"sum(n_features) OVER ({running_window}) - n_features AS first_feature_no",
        f"coalesce(stop < size_bytes AND {member_at_end} != 'features', false) AS ends_astray",
        f"""struct(sum(n_features) OVER {file_window} AS n_in_file, sum(n_drawn) OVER {file_window} AS n_drawn,
                   bool_and(well_formed) OVER {file_window} AS well_formed,
                   concat_ws(', ', collect_list(envelope) OVER {file_window}) AS envelope) AS file""",
    )
    return (
        splits_df.selectExpr(
            "* EXCEPT (well_formed, n_features, n_drawn, envelope, file)", "file.*"
        )
        .selectExpr("* EXCEPT (well_formed)", f"{status} AS status")
        .selectExpr(
            "* EXCEPT (n_in_file)",
            "IF(status = 'broken', NULL, n_in_file) AS n_features",
        )
    )


def _texts(
    folder: Folder | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield splits and their contents in batches of up to 1 MiB, or a single larger split."""
    for batch in batches:
        docs, size = [], 0
        for index, split in enumerate(iter_rows(batch)):
            doc = _read_split_as_collection(folder, split)
            if docs and size + len(doc) > _BATCH_BYTES:
                yield batch.slice(index - len(docs), len(docs)), docs
                docs, size = [], 0
            docs.append(doc)
            size += len(doc)
        if docs:
            yield batch.slice(len(batch) - len(docs)), docs


def _read_split_as_collection(folder: Folder | None, split: dict) -> bytes:
    """Read a split as a standalone collection, returning empty bytes if it is not valid UTF-8."""
    if folder is None:
        doc = split["content"] or b""
    else:
        prefix = b'{"features":[' if split["start"] > 0 else b""
        suffix = b"]}" if split["stop"] < split["size_bytes"] else b""
        body = folder.chunks(split["path"], split["start"], split["stop"])
        doc = b"".join([prefix, *body, suffix])
    try:
        pa.array([doc], pa.large_binary()).cast(pa.large_string())
    except pa.ArrowInvalid:
        return b""
    return doc


def _read_splits(
    pieces: DataFrame, folder: Folder | None, *extra_cols: str, screen: bool = False
) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, docs in _texts(folder, batches):
            collections = Collections(docs)
            offsets = np.cumsum(collections.n_features) - collections.n_features
            shift = batch["first_feature_no"].to_numpy() - offsets
            numbers = {
                "feature_no": np.arange(len(collections.owner))
                + shift[collections.owner]
            }
            members = collections.features()
            if screen:
                members["is_plain_geometry"] = is_plainly_valid(members["geometry"])
            split_cols = batch.select(["path", *extra_cols])
            yield from _with_split_columns(
                numbers | members, split_cols, collections.owner
            )

    dtypes = dict(pieces.dtypes)
    schema = ", ".join(
        [*(f"{name} {dtypes[name]}" for name in ("path", *extra_cols)), _FEATURE_SCHEMA]
    )
    if screen:
        schema += ", is_plain_geometry boolean"
    return map_small_batches(pieces, extract_features, schema)


def _with_split_columns(
    features: dict, pieces: pa.RecordBatch, split_indices: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Prepend each split's columns to its features, copying about 1 MiB per output batch."""
    sizes = sum(map(_estimate_row_bytes, pieces.columns))
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes[split_indices]) // _BATCH_BYTES, prepend=-1)
    )
    for start, stop in pairwise([*starts, len(split_indices)]):
        split_cols = {
            name: pieces[name].take(split_indices[start:stop])
            for name in pieces.schema.names
        }
        yield pa.record_batch(
            split_cols | {name: col[start:stop] for name, col in features.items()}
        )


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    """Estimate the size in bytes of each string or list; other values count as eight bytes."""
    if pa.types.is_list(values.type):
        lengths = values.value_lengths().fill_null(0).to_numpy()
        parent_indices = np.repeat(np.arange(len(values)), lengths)
        return 8 + np.bincount(
            parent_indices, _estimate_row_bytes(values.flatten()), len(values)
        )
    if values.type in (pa.string(), pa.large_string()):
        return 8 + pc.binary_length(values).fill_null(0).to_numpy()
    return np.full(len(values), 8)
