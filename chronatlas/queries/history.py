"""Version history queries: data quality checks, turnover and change merging."""

from pyspark.sql import DataFrame, SparkSession

from chronatlas.operators import history
from chronatlas.operators.changes import with_origin
from chronatlas.queries import inputs
from chronatlas.sinks.region_table import RegionTable


def unexported_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that are silently excluded from all exports, with the reason."""
    return history.find_unexported_versions(inputs.source(spark, data_dir))


def overlapping_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions of a region that overlap in time, duplicating features and inflating counts."""
    return history.find_overlapping_versions(inputs.source(spark, data_dir))


def validity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year ranges between a region's versions in which none is active."""
    return history.find_validity_gaps(inputs.load_versions(spark, data_dir))


def coalesce_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate, overlapping and adjacent versions that have identical content."""
    return history.coalesce_versions(inputs.load_versions(spark, data_dir, spread=True))


def slice_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions added, removed, renamed or reshaped between consecutive slices."""
    return history.compute_slice_turnover(
        inputs.load_versions(spark, data_dir, spread=True)
    )


def merge_region_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a region table from the source, merge the changes into it and return the result."""
    source = inputs.source(spark, data_dir)
    table = RegionTable(
        spark, inputs.create_workspace(spark, output) / "regions"
    ).create(source)
    table.merge(inputs.changes(spark, data_dir))
    return with_origin(table.read(), source)
