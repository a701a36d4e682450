"""Queries that validate, normalize and measure individual geometries."""

from pyspark.sql import DataFrame, SparkSession

from chronatlas.functions import geojson
from chronatlas.jobs.export import report_invalid_geometries
from chronatlas.operators import geometry, shape_checks
from chronatlas.plans.scratch import materialize
from chronatlas.queries import inputs


def _load_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.source(spark, data_dir, spread=True).select("version_id", "geometry")


def _load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.filter_valid_geometries(_load_geometries(spark, data_dir))


def validate_geometries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each geometry for export and quarantine invalid ones with their raw text."""
    validated = materialize(
        geometry.validate_geometries(_load_geometries(spark, data_dir))
    )
    report_invalid_geometries(validated, inputs.create_workspace(spark, output))
    return validated.drop("geometry")


def normalize_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geometry in canonical form with at most nine decimals, or null if invalid."""
    return geometry.normalize_geometries(_load_geometries(spark, data_dir))


def reduce_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap geometries to a grid of about one metre and drop coordinates that become redundant."""
    return geometry.reduce_precision(_load_shapes(spark, data_dir))


def geometry_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid geometries into one row per vertex, keyed by part, ring and vertex number."""
    vertices = geometry.explode_vertices(
        geometry.explode_paths(_load_shapes(spark, data_dir))
    )
    kind_expr = f"""
        CASE WHEN {geojson.is_point("type")} THEN 'point'
             WHEN {geojson.is_ring("type")} THEN 'ring' ELSE 'line' END"""
    return vertices.selectExpr(
        "version_id",
        "part_no",
        "ring_no",
        "vertex_no",
        f"{kind_expr} AS kind",
        "x",
        "y",
    )


def region_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid geometry's bounding box, area, outline length and ring count."""
    return geometry.measure_shapes(_load_shapes(spark, data_dir))


def duplicate_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geometries that appear under multiple region IDs within a country."""
    versions = inputs.source(spark, data_dir, spread=True).dropna(
        subset=["country", "region_id"]
    )
    return shape_checks.find_duplicate_shapes(
        geometry.filter_valid_geometries(versions)
    ).select(
        "version_id",
        "country",
        "region_id",
        "first_version_id",
        "n_versions",
        "n_regions",
    )


def ring_self_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find self-intersecting rings, which render incorrectly and break simplification."""
    return shape_checks.find_self_intersecting_rings(_load_shapes(spark, data_dir))


def approx_layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each layer's geometry and how much of it is shared, using sketches."""
    return shape_checks.profile_layers(inputs.load_layer_shapes(spark, data_dir))
