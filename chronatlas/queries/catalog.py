"""Queries that build and analyze the region catalog."""

from pyspark.sql import DataFrame, SparkSession

from chronatlas.jobs.export import forecast_sizes, write_catalog
from chronatlas.jobs.shrink import MAX_FILE_BYTES
from chronatlas.operators import catalog
from chronatlas.operators.changes import merged_source, touched_layers
from chronatlas.operators.cleaning import clean_versions
from chronatlas.plans.joins import broadcast_if_small
from chronatlas.plans.tasks import run_concurrently
from chronatlas.queries import inputs


def region_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    base_url: str = catalog.BASE_URL,
) -> DataFrame:
    """The region sets on offer and where their files are, also written as ``metadata.json``."""
    catalog_df = catalog.region_catalog(inputs.load_versions(spark, data_dir))
    published = catalog.as_published(catalog_df, base_url)
    write_catalog(published, inputs.create_workspace(spark, output) / "export")
    return published


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the countries, files and years covered by each available region level."""
    return catalog.level_summary(
        catalog.region_catalog(inputs.load_versions(spark, data_dir))
    )


def endpoint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file names shared by multiple catalog rows."""
    return catalog.endpoint_collisions(
        catalog.region_catalog(inputs.load_versions(spark, data_dir))
    )


def catalog_count_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why some files contain more features than their catalog row reports."""
    return catalog.count_gaps(inputs.load_versions(spark, data_dir))


def catalog_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the catalog before and after the pending changes. Only affected layers are sliced."""
    source = inputs.source(spark, data_dir)
    changes = inputs.changes(spark, data_dir)
    affected_layers = broadcast_if_small(touched_layers(source, changes))
    before, after = run_concurrently(
        spark,
        lambda: catalog.catalog_of_layers(clean_versions(source), affected_layers),
        lambda: catalog.catalog_of_layers(
            clean_versions(merged_source(source, changes)), affected_layers
        ),
    )
    return catalog.catalog_differences(before, after)


def slice_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's bounding box and weight, so clients can set a viewport before loading."""
    return catalog.slice_extents(inputs.load_versions(spark, data_dir, spread=True))


def estimate_endpoint_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint file's size without writing it, and flag oversize files."""
    sizes = forecast_sizes(inputs.load_versions(spark, data_dir, spread=True))
    return sizes.selectExpr(
        "path AS endpoint",
        "n_features",
        "size_bytes AS estimated_bytes",
        f"size_bytes >= {MAX_FILE_BYTES} AS oversize",
    )
