"""Tests for chunked file reads and distributed writes."""

import json
import random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, spark_partition_id

from chronatlas.operators.features import feature_json_expr
from chronatlas.sinks.documents import (
    FEATURE_COLLECTION,
    sort_for_write,
    write_documents,
)
from chronatlas.sinks.files import assemble_files, write_contents
from chronatlas.sinks.tables import BatchTable, _Part
from chronatlas.sources.feature_files import (
    parse_contents,
    read_features,
)
from chronatlas.storage import Folder
from tests.helpers import read_folder_files, write_files, collect_rows, settings
from tests.model import files as model
from tests.model.tables import group_by
from tests.odd_tables import EDGE_CASE_FEATURES, feature_collection_json


def _make_features_with_json_strings(count):
    """Build features whose string values contain JSON syntax."""
    rng = random.Random(count)
    fragments = ["}, {", '"', "\\", "\\\\\\", "]}", "é😀", "[[", '"features": [', " "]
    return [
        {
            "id": "".join(rng.choices(fragments, k=rng.randrange(30))),
            "properties": {"nested": [{"a": n}, {"b": [{}, {}]}]},
            "geometry": {"type": "Point", "coordinates": [n, 0.5]},
        }
        for n in range(count)
    ]


def test_validation_of_fuzzed_files_matches_strict_parser(spark):
    rng = random.Random(3)
    valid_json = feature_collection_json(
        _make_features_with_json_strings(2) + EDGE_CASE_FEATURES[:3], name="n", crs=None
    )
    # Deliberately corrupt each document with one or two small edits.
    contents = {}
    for file_no in range(4000):
        text = valid_json
        for offset in rng.sample(range(len(text)), rng.randint(1, 2)):
            replacement = rng.choice([*'{}[]:,"\\ \n1é', "", "null", "{}"])
            text = text[:offset] + replacement + text[offset + rng.randint(0, 2) :]
        contents[str(file_no)] = text
    files_df = spark.createDataFrame(
        list(contents.items()), "path string, content string"
    )
    validation_df, features_df = parse_contents(files_df)
    expected = [model.validate_file(path, text) for path, text in contents.items()]
    assert dict(validation_df.select("path", "status").collect()) == {
        file["path"]: file["status"] for file in expected
    }
    feature_rows = sorted(
        features_df.selectExpr("int(path)", "feature_no", feature_json_expr()).collect()
    )
    assert [json.loads(text) for *_, text in feature_rows] == [
        feature
        for file in expected
        if file["status"] == "ok"
        for feature in file["features"]
    ]


def test_document_written_by_multiple_tasks_preserves_order(spark, place):
    records_df = spark.range(30_000).selectExpr(
        "IF(id % 100 = 0, concat('small/', id % 700), 'large') AS path",
        "-id AS rank",
        """concat('{"n": ', id, ', "é": "😀"}') AS text""",
    )
    empty_document_df = spark.sql("SELECT 'empty', 0L, string(NULL)")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sorted_df = sort_for_write(records_df.union(empty_document_df), ["rank"])
        partitions_df = sorted_df.select("path", spark_partition_id()).distinct()
        assert partitions_df.filter("path = 'large'").count() > 4
        written_files = collect_rows(
            write_documents(sorted_df, place / "out", FEATURE_COLLECTION)
        )

    expected = {"empty": []} | {
        path: [json.loads(row["text"]) for row in reversed(rows)]
        for (path,), rows in group_by(collect_rows(records_df), "path").items()
    }
    expected_bytes = {
        path: feature_collection_json(features).encode()
        for path, features in expected.items()
    }
    assert read_folder_files(place) == {
        f"out/{path}": content for path, content in expected_bytes.items()
    }
    assert {
        row["path"]: (row["size_bytes"], row["n_records"]) for row in written_files
    } == {path: (len(expected_bytes[path]), len(expected[path])) for path in expected}


@pytest.mark.parametrize("is_mounted", [True, False])
def test_write_steps_are_idempotent_on_task_retry(spark, place, is_mounted):
    def is_first_attempt():
        return TaskContext.get() is not None and TaskContext.get().attemptNumber() == 0

    class FlakyFolder(Folder):
        """Folder that fails each task's first attempt right after it modifies a file."""

        def __init__(self, uri):
            super().__init__(uri)
            self.is_mounted = is_mounted

        def create(self, path, content_type=None):
            file = super().create(path)
            if is_first_attempt():
                file.write(b"torn")
                raise OSError("made to fail")
            return file

        def chunks(self, path, start, stop):
            yield from super().chunks(path, start, stop)
            if is_first_attempt():
                raise OSError("made to fail")

        def adopt(self, source, name, path):
            super().adopt(source, name, path)
            if is_first_attempt():
                raise OSError("made to fail")

    records_df = spark.range(0, 900, 1, 4).selectExpr(
        "string(id % 3) AS path", "string(id) AS text"
    )
    sorted_df = records_df.sortWithinPartitions("path", expr("int(text)"))
    written_df = write_documents(
        sorted_df, FlakyFolder(place.uri) / "out", FEATURE_COLLECTION
    )
    assert [row.n_records for row in written_df.collect()] == [300] * 3
    assert read_folder_files(place) == {
        f"out/{first_id}": feature_collection_json(
            list(range(first_id, 900, 3))
        ).encode()
        for first_id in range(3)
    }


def test_segments_are_copied_by_byte_range(spark, place):
    source = write_files(
        place / "in", {"letters": "abcdefghijklmnopqrstuvwxyz", "blank": ""}
    )
    segments_df = spark.createDataFrame(
        [
            ("x", 2, "é", "letters", 0, 11, 1),
            ("x", 1, "<", "letters", 20, 26, 2),
            ("y", 1, "", "blank", 0, 0, 0),
        ],
        "path string, rank int, prefix string, name string, start long, stop long, n_records long",
    )
    with (place / "out").temporary("staging") as staging:
        written_df = assemble_files(
            segments_df, source, staging, place / "out", bytes_per_task=3
        )
    assert read_folder_files(place / "out") == {
        "x": "<uvwxyzéabcdefghijk".encode(),
        "y": b"",
    }
    assert sorted(written_df.collect()) == [("x", 20, 3), ("y", 0, 0)]


def test_failed_write_leaves_folder_unchanged(spark, place):
    write_files(place / "out", {"file": "old"})
    records_df = spark.range(0, 50_000, 1, 4).selectExpr(
        "'file' AS path", "IF(id = 49999, raise_error('made to fail'), '{}') AS text"
    )
    with pytest.raises(Exception, match="made to fail"):
        write_documents(records_df, place / "out", FEATURE_COLLECTION)
    assert read_folder_files(place / "out") == {"file": b"old"}


@pytest.mark.parametrize("path", ["../outside", "/absolute"])
def test_rejects_path_traversal(spark, place, path):
    files_df = spark.createDataFrame([(path, "text")], "path string, content string")
    with pytest.raises(Exception, match="not a plain relative path"):
        write_contents(files_df, place / "out")
    assert read_folder_files(place) == {}


def test_rejects_folder_not_shared_by_executors(spark, place):
    class NodeLocalFolder(Folder):
        """Simulates a path that resolves to a different local disk on each node."""

        def __init__(self, uri):
            super().__init__(
                uri.replace("/here/", "/there/") if TaskContext.get() else uri
            )

    files_df = spark.createDataFrame([("a", "text")], "path string, content string")
    with pytest.raises(Exception, match="that all executors share"):
        write_contents(files_df, NodeLocalFolder(f"{place.uri}/here/out"))
    assert read_folder_files(place) == {}


def test_folder_requires_uri():
    with pytest.raises(ValueError):
        Folder("relative/path")


def test_batch_table_ignores_failed_and_duplicate_batches(spark, place):
    table = BatchTable(spark, place, "id bigint, kind string", ["kind"])
    assert table.read().count() == 0
    kinds = ["", "a/b=c", "é", "007"]
    df = spark.createDataFrame(list(enumerate(kinds)), "id bigint, kind string")
    with pytest.raises(Exception, match="made to fail"):
        table.append(
            df.withColumn("id", expr("bigint(raise_error('made to fail'))")), 1
        )
    table.append(df, 1)
    table.append(df, 1)
    assert sorted(table.read().collect()) == [
        (id_, kind, 1) for id_, kind in enumerate(kinds)
    ]
    assert table.next_batch() == 2


def test_compacted_batches_return_same_rows_from_fewer_folders(spark, place):
    table = BatchTable(spark, place, "id bigint", bundle=2)
    for batch_id in range(8):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 4
    for first, last in ((0, 7), (2, 5), (4, 4)):
        assert sorted(table.read(first, last).collect()) == [
            (n, n) for n in range(first, last + 1)
        ]


def test_table_with_many_batches_lists_few_commit_markers(spark, place, monkeypatch):
    table = BatchTable(spark, place, "id bigint", bundle=10)
    batch_ranges = [
        (n - size + 1, n)
        for size in (1, 10, 100, 1000)
        for n in range(size, 2346, size)
    ]
    # Simulate a run that was interrupted before it compacted these batches.
    batch_ranges.remove((2311, 2320))
    for first, last in [(0, 0), *batch_ranges]:
        table._mark(_Part(first, last, f"{first}-{last}-x"))
    assert table.batches() == list(range(2346))

    listed_entries, list_entries = [], place.entries

    def spy_list_entries(path):
        listed_entries.extend(entries := list(list_entries(path)))
        return entries

    def parse_batch_ids(paths):
        path_parts = (path.removeprefix("attempt=").split("-") for path in paths)
        return [
            n for first, last, _ in path_parts for n in range(int(first), int(last) + 1)
        ]

    monkeypatch.setattr(place, "entries", spy_list_entries)
    monkeypatch.setattr(table, "read_folders", parse_batch_ids)
    for operation, expected in [
        (table.read, list(range(2346))),
        (lambda: table.read(995, 1203), list(range(995, 1204))),
        (table.next_batch, 2346),
        (lambda: table.has(1234), True),
        (lambda: table.has(2346), False),
    ]:
        listed_entries.clear()
        assert operation() == expected
        assert len(listed_entries) < 120
