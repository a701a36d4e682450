"""Queries for time slices and the region versions active in them."""

from pyspark.sql import DataFrame, SparkSession

from chronatlas.operators import base, cleaning, features, requests, slicing
from chronatlas.queries import inputs
from chronatlas.schemas import LAYER_KEYS, REGION_KEYS, SLICE_KEYS
from chronatlas.sinks.tables import write_table
from chronatlas.sources.tables import read_table


def clean_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the versions valid for slicing and write rejected rows to a table with the reason."""
    source = inputs.source(spark, data_dir)
    rejected = cleaning.rejected_versions(source)
    write_table(rejected, inputs.create_workspace(spark, output) / "rejected_versions")
    return cleaning.clean_versions(source).select(
        "version_id", *REGION_KEYS, "country_code", "level", "year_start", "year_end"
    )


def slice_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years in which any version starts or ends, per layer."""
    boundaries = slicing.compute_slice_boundaries(inputs.load_versions(spark, data_dir))
    return boundaries.select(*LAYER_KEYS, "boundary", "n_starts", "n_ends")


def time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's disjoint year ranges with their active version counts."""
    return slicing.build_time_slices(inputs.load_versions(spark, data_dir))


def slice_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each version to the slices in which it is active."""
    contents = slicing.get_slice_contents(inputs.load_versions(spark, data_dir))
    return contents.select("version_id", "slice_start", "slice_end", *REGION_KEYS)


def region_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows for every slice, with their attributes and raw geometry."""
    return base.explode_copies(region_base_once(spark, data_dir))


def region_base_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated ``region_base`` rows, each with its number of exported ``copies``."""
    slice_rows = base.explode_slices(
        base.with_slices(inputs.load_versions(spark, data_dir))
    )
    return base.with_slice_years(slice_rows).select(
        "version_id",
        "region_id",
        "name",
        "biome",
        *LAYER_KEYS,
        "node_type_name",
        "parent_name",
        "parent_node_type_name",
        "year_start",
        "year_end",
        "level",
        "geometry",
        "copies",
    )


def one_version_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version per region and slice, for clients that need unique feature IDs."""
    contents = slicing.get_slice_contents(inputs.load_versions(spark, data_dir))
    return slicing.get_latest_version_per_slice(contents, "name").select(
        *SLICE_KEYS, "region_id", "version_id", "name", "n_versions"
    )


def cross_country_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year ranges in which a region level is unchanged across all countries."""
    return slicing.build_cross_country_slices(inputs.load_versions(spark, data_dir))


def features_for_request(
    spark: SparkSession,
    data_dir: str,
    country: str = "VAL D'ORMUNE",
    slug: str = "farm-parcel",
    first_year: int = 2020,
    last_year: int = 2021,
) -> DataFrame:
    """Build the GeoJSON features for one layer and year range on demand."""
    versions = inputs.load_versions(spark, data_dir)
    feature_rows = features.get_features_for_request(
        versions, country, slug, first_year, last_year
    )
    return base.with_slice_years(feature_rows).select(
        "version_id",
        "region_id",
        "name",
        "year_start",
        "year_end",
        "geometry",
        "feature",
    )


def answer_export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each export request to the slices that cover it and count their features."""
    export_requests = read_table(spark, data_dir, "export_requests")
    return requests.resolve_requests(
        export_requests, inputs.load_versions(spark, data_dir)
    )
