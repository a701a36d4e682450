"""Queries that run the streaming jobs by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from chronatlas.plans.grouping import summarize
from chronatlas.queries import inputs
from chronatlas.sources.tables import read_table
from chronatlas.streaming.demand import RequestDemand
from chronatlas.streaming.files import CombineLevels, PublishFiles
from chronatlas.streaming.regions import LiveCatalog, MergeChanges
from chronatlas.streaming.runner import StreamJob, replay_as_stream
from chronatlas.streaming.triggers import ExportTriggers


def _run_stream_job(
    job: StreamJob, spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    return job.catch_up(
        replay_as_stream(read_table(spark, data_dir, table), job.home / "inbox")
    )


def stream_merge_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the region table after merging streamed changes, including late and duplicate ones."""
    job = MergeChanges(
        inputs.source(spark, data_dir), inputs.create_workspace(spark, output)
    )
    return _run_stream_job(job, spark, data_dir, "region_changes")


def stream_region_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the catalog after applying the change stream."""
    job = LiveCatalog(
        inputs.source(spark, data_dir), inputs.create_workspace(spark, output)
    )
    return _run_stream_job(job, spark, data_dir, "region_changes")


def stream_export_triggers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one re-export trigger per layer for each burst of changes."""
    job = ExportTriggers(spark, inputs.create_workspace(spark, output))
    return _run_stream_job(job, spark, data_dir, "region_changes")


def stream_request_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count daily requests per slice, including requests that match no slice."""
    job = RequestDemand(
        inputs.source(spark, data_dir), inputs.create_workspace(spark, output)
    )
    return _run_stream_job(job, spark, data_dir, "export_requests")


def stream_combine_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest files into the combined feature table and summarize it by level and country."""
    job = CombineLevels(spark, inputs.create_workspace(spark, output))
    return summarize(
        _run_stream_job(job, spark, data_dir, "export_files"),
        ["level", "country"],
        "count(DISTINCT path) AS n_files",
        "count(*) AS n_features",
        "count_if(geometry IS NULL) AS n_null_geometry",
    )


def stream_publish_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = "review",
) -> DataFrame:
    """Publish incoming feature files to ``environment`` and return the upload log."""
    workspace = inputs.create_workspace(spark, output)
    job = PublishFiles(
        inputs.objects(spark, data_dir), environment, workspace / "bucket", workspace
    )
    return _run_stream_job(job, spark, data_dir, "export_files")
