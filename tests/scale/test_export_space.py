"""Check that an export uses little disk space beyond its output files."""

from chronatlas.plans.scratch import materialize, run_and_store, store
from chronatlas.sinks.documents import FEATURE_COLLECTION, write_documents
from tests.helpers import read_folder_files
from tests.scale.probes import list_checkpoint_entries


def test_fragments_are_deleted_as_they_are_merged(spark, place):
    records_df = spark.range(0, 9000, 1, 4).selectExpr(
        "'file' AS path", "string(id) AS text"
    )
    staged_sizes = []

    def record_disk_usage(_):
        staged_sizes.append(sum(map(len, read_folder_files(place).values())))

    write_documents(records_df, place / "out", FEATURE_COLLECTION, record_disk_usage)
    assert staged_sizes == [len(read_folder_files(place)["out/file"])]


def test_run_and_store_removes_intermediate_checkpoints(spark):
    input_df = materialize(spark.range(10))
    entries_before = list_checkpoint_entries(spark)
    result_df = run_and_store(lambda: store(materialize(input_df.filter("id < 4"))))
    assert len(list_checkpoint_entries(spark) - entries_before) == 1
    assert (input_df.count(), result_df.count()) == (10, 4)
