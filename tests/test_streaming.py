"""Tests for streaming jobs, including recovery from a mid-batch failure."""

import pytest
from pyspark.errors import StreamingQueryException

from chronatlas.queries import inputs
from chronatlas.schemas import REGION_CHANGES, TABLES
from chronatlas.sinks.region_table import RegionTable
from chronatlas.sinks.tables import BatchTable
from chronatlas.sources.tables import conform_to_schema, read_table
from chronatlas.streaming.demand import RequestDemand
from chronatlas.streaming.files import CombineLevels, PublishFiles
from chronatlas.streaming.regions import LiveCatalog, MergeChanges
from chronatlas.streaming.runner import replay_as_stream
from chronatlas.streaming.triggers import SESSION_GAP, ExportTriggers
from tests import odd_tables
from tests.helpers import assert_same_rows, read_folder_files, create_df, logged_tasks
from tests.model import files, slices
from tests.model.tables import Tables, select_columns


@pytest.fixture(scope="module")
def given(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("deliveries")
    odd_tables.write_all_tables(data_dir, seed=11)
    return Tables(data_dir)


@pytest.fixture
def interrupted(spark, given, place, monkeypatch):
    """Return a runner that fails a job right after its first write of batch 2, then restarts it."""

    def run_with_restart(job_factory, table_name):
        stream = replay_as_stream(
            read_table(spark, given.data_dir, table_name), place / "inbox"
        )
        original_append = BatchTable.append

        def append_and_fail(self, df, batch_id):
            original_append(self, df, batch_id)
            if batch_id == 2:
                raise RuntimeError("made to fail")

        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "append", append_and_fail)
            with pytest.raises(StreamingQueryException, match="made to fail"):
                job_factory().catch_up(stream)
        return job_factory().catch_up(stream)

    return run_with_restart


def test_region_table_recovers_after_failure(spark, given, place, interrupted):
    source_df = inputs.source(spark, given.data_dir)
    result = interrupted(lambda: MergeChanges(source_df, place), "region_changes")
    assert_same_rows(result, slices.stream_merge_changes(given))


def test_catalog_recovers_after_failure(spark, given, place, interrupted):
    source_df = inputs.source(spark, given.data_dir)
    result = interrupted(lambda: LiveCatalog(source_df, place), "region_changes")
    assert_same_rows(result, slices.stream_region_catalog(given))


def test_export_triggers_recover_after_failure(spark, given, place, interrupted):
    result = interrupted(lambda: ExportTriggers(spark, place), "region_changes")
    sessions = list(slices.stream_export_triggers(given))
    assert_same_rows(result, sessions)
    max_event_time = max(session["last_at"] for session in sessions)
    due_df = ExportTriggers(spark, place).due(max_event_time + SESSION_GAP)
    assert_same_rows(
        due_df, [session for session in sessions if session["last_at"] < max_event_time]
    )


def test_request_demand_recovers_after_failure(spark, given, place, interrupted):
    source_df = inputs.source(spark, given.data_dir)
    result = interrupted(lambda: RequestDemand(source_df, place), "export_requests")
    assert_same_rows(result, slices.stream_request_demand(given))


def test_feature_table_and_quarantine_recover_after_failure(
    spark, given, place, interrupted
):
    result = interrupted(lambda: CombineLevels(spark, place), "export_files")
    country_files = {
        file["path"]: file for file in files.checked(given) if file["is_country_file"]
    }
    features = [
        row for row in files.read_feature_files(given) if row["path"] in country_files
    ]
    assert_same_rows(
        result,
        [row | select_columns(country_files[row["path"]], "level") for row in features],
    )
    assert_same_rows(
        CombineLevels(spark, place).quarantine.read().drop("batch"),
        [
            select_columns(f, "path", "level", "status")
            for f in country_files.values()
            if f["status"] != "ok"
        ],
    )


def test_uploads_recover_after_failure(spark, given, place, interrupted):
    objects_df = inputs.objects(spark, given.data_dir)
    bucket = place / "bucket"
    result = interrupted(
        lambda: PublishFiles(objects_df, "review", bucket, place), "export_files"
    )
    expected = list(files.stream_publish_files(given))
    assert_same_rows(result, expected)
    assert read_folder_files(bucket) == {
        row["object_key"]: given.contents[
            row["object_key"].removeprefix(files.OBJECT_KEY_PREFIX)
        ].encode()
        for row in expected
    }


def test_compaction_preserves_tombstones_and_change_timestamps(spark, given, place):
    newest_first = sorted(
        given.changes, key=lambda change: change["changed_at"], reverse=True
    )
    table = RegionTable(spark, place).create(create_df(spark, given.source))
    for changes in (newest_first[:60], newest_first[60:]):
        table.merge(create_df(spark, changes, REGION_CHANGES))
        table.compact()
    table.merge(create_df(spark, newest_first[-20:], REGION_CHANGES))
    assert_same_rows(table.read(), slices.apply_changes(given))


HISTORY_ROW_COUNT = 60_000
_TIMESTAMP_EXPR = "timestamp_seconds(1700000000 + id * 3600)"
_CHANGE_EXPRS = {
    "change_id": "id",
    "changed_at": _TIMESTAMP_EXPR,
    "version_id": "id",
    "op": "'update'",
    "region_id": "concat('XA-', id)",
    "country": "'ARCADIA'",
    "node_type_slug": "concat('shire', id DIV 100)",
    "geometry": "''",
}
_REQUEST_EXPRS = _CHANGE_EXPRS | {"request_id": "id", "requested_at": _TIMESTAMP_EXPR}
_FILE_EXPRS = {
    "path": "concat(id, '.geo.json')",
    "modified_at": _TIMESTAMP_EXPR,
    "content": "'{}'",
}
_OBJECT_EXPRS = {
    "object_key": f"concat('{files.OBJECT_KEY_PREFIX}', id, '.geo.json')",
    "environment": "'review'",
    "size_bytes": "1",
}


def _generate_table(ids_df, table_name, exprs):
    return conform_to_schema(
        ids_df.selectExpr(
            *(
                f"{exprs.get(name, 'NULL')} AS {name}"
                for name in TABLES[table_name].names
            )
        ),
        TABLES[table_name],
    )


@pytest.mark.parametrize("kind", ["catalog", "triggers", "demand", "uploads"])
def test_late_arriving_row_avoids_full_history_scan(spark, place, tmp_path, kind):
    history_ids_df = spark.range(0, HISTORY_ROW_COUNT, 1, 1)
    table_name = "region_changes"
    exprs = _CHANGE_EXPRS
    if kind == "catalog":
        job = LiveCatalog(
            _generate_table(history_ids_df, "region_versions", _CHANGE_EXPRS), place
        )
    elif kind == "triggers":
        job = ExportTriggers(spark, place)
        exprs = _CHANGE_EXPRS | {"node_type_slug": "'shire'"}
    elif kind == "demand":
        job = RequestDemand(create_df(spark, []), place)
        table_name = "export_requests"
        exprs = _REQUEST_EXPRS
    else:
        objects_df = _generate_table(history_ids_df, "bucket_objects", _OBJECT_EXPRS)
        job = PublishFiles(objects_df, "review", place, place)
        table_name = "export_files"
        exprs = _FILE_EXPRS
    if kind in ("triggers", "demand"):
        job.apply(_generate_table(history_ids_df, table_name, exprs), 1)

    late_and_new_ids_df = spark.range(5, 2 * HISTORY_ROW_COUNT, HISTORY_ROW_COUNT, 1)
    with logged_tasks(spark, tmp_path / "events") as tasks:
        job.apply(_generate_table(late_and_new_ids_df, table_name, exprs), 2)
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in tasks)
        < HISTORY_ROW_COUNT / 5
    )
