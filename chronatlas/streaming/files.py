"""Streaming jobs for incoming files, read as rows of ``path``, ``modified_at`` and ``content``."""

from pyspark.sql import DataFrame, SparkSession

from chronatlas.functions import file_names
from chronatlas.jobs.publish import publish_contents
from chronatlas.operators.features import to_typed_features
from chronatlas.operators.publishing import KEY_PREFIX, NEEDS_UPLOAD, check_environment
from chronatlas.plans.joins import broadcast_if_small, join_on
from chronatlas.sources.feature_files import get_file_summaries, parse_contents
from chronatlas.storage import Folder
from chronatlas.streaming.runner import StreamJob, bucket_expr, build_pruning_filter

_FEATURES_SCHEMA = """
    path string, feature_no int, feature_id string, region_id string, name string, biome string,
    country string, node_type_slug string, node_type_name string, parent_name string,
    parent_node_type_name string, year_start int, year_end int, geometry string, level string"""
_UPLOADS_SCHEMA = (
    "object_key string, action string, size_bytes bigint, etag string, bucket int"
)
_LISTING_SCHEMA = """
    object_key string, environment string, size_bytes bigint, etag string,
    last_modified timestamp, bucket int"""
_BUCKET = bucket_expr("object_key")


class CombineLevels(StreamJob):
    """Ingests features from incoming country files into a table partitioned by level.

    Files that are malformed or use another coordinate system are logged in ``quarantine`` instead.
    """

    def __init__(self, spark: SparkSession, job_dir: Folder):
        super().__init__(spark, job_dir)
        self._features = self._table("features", _FEATURES_SCHEMA, "level")
        self.quarantine = self._table(
            "quarantine", "path string, level string, status string"
        )

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        is_country_geojson = (
            f"{file_names.is_geojson('path')} AND {file_names.is_country_file('path')}"
        )
        validated_df, features_df = parse_contents(batch_df.filter(is_country_geojson))
        self.quarantine.append(
            get_file_summaries(validated_df).filter("status != 'ok'"), batch_number
        )
        typed_df = to_typed_features(features_df).selectExpr(
            "*", f"{file_names.parse_level('path')} AS level"
        )
        self._features.append(typed_df, batch_number)

    def result(self) -> DataFrame:
        return self._features.read().drop("batch")


class PublishFiles(StreamJob):
    """Uploads each incoming feature file once if it is missing or outdated in ``objects``.

    The result is the upload log. Both the log and the object listing, which is snapshotted on the
    first run, are bucketed by key, so a batch reads only the buckets of its own keys.
    """

    def __init__(
        self, objects: DataFrame, environment: str, bucket: Folder, job_dir: Folder
    ):
        super().__init__(objects.sparkSession, job_dir)
        self._environment = check_environment(environment)
        self._bucket = bucket
        self._uploads = self._table("uploads", _UPLOADS_SCHEMA, sort_by="bucket")
        self._listing = self._table("listing", _LISTING_SCHEMA, sort_by="bucket")
        env_objects_df = objects.filter(f"environment = '{environment}'")
        self._listing.append(env_objects_df.selectExpr("*", _BUCKET), 0)

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        if self._uploads.has(batch_number):
            return
        files_df = batch_df.filter(file_names.is_geojson("path"))
        keys_df = files_df.selectExpr(
            "path", f"concat('{KEY_PREFIX}', path) AS object_key"
        )
        incoming_df = broadcast_if_small(keys_df.selectExpr("*", _BUCKET))
        bucket_filter = build_pruning_filter(incoming_df, "bucket")
        existing_df = join_on(
            self._listing.read().filter(bucket_filter),
            incoming_df,
            ["object_key"],
            "left_semi",
        )
        uploaded_df = join_on(
            self._uploads.read().filter(bucket_filter), incoming_df, ["object_key"]
        )
        pending_df = join_on(
            files_df,
            broadcast_if_small(uploaded_df.select("path")),
            ["path"],
            "left_anti",
        )
        results_df = publish_contents(
            pending_df, existing_df, self._environment, self._bucket
        )
        self._uploads.append(
            results_df.filter(NEEDS_UPLOAD).selectExpr("*", _BUCKET), batch_number
        )

    def result(self) -> DataFrame:
        return self._uploads.read().drop("batch", "bucket")
