"""Queries on a single year's map snapshot: hierarchy, adjacency and spatial containment."""

from pyspark.sql import DataFrame, SparkSession

from chronatlas.jobs.outlines import write_outlines
from chronatlas.operators import (
    biomes,
    containment,
    geometry,
    hierarchy,
    neighbours,
    sharding,
)
from chronatlas.operators.overlay import overlay
from chronatlas.plans.scratch import materialize
from chronatlas.queries import inputs
from chronatlas.queries.inputs import MAP_YEAR
from chronatlas.schemas import LAYER_KEYS, REGION_KEYS
from chronatlas.sinks.tables import write_table


def _load_resolved_parents(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    regions = inputs.load_year_snapshot(
        spark, data_dir, year, *hierarchy.NAMING_COLUMNS
    )
    return hierarchy.resolve_parents(materialize(regions))


def _load_shapes(
    spark: SparkSession, data_dir: str, year: int, *columns: str
) -> DataFrame:
    regions = inputs.load_year_snapshot(spark, data_dir, year, "geometry", *columns)
    return geometry.filter_valid_geometries(
        regions.select("version_id", *LAYER_KEYS, "geometry", *columns)
    )


def _load_rings(
    spark: SparkSession, data_dir: str, year: int, *columns: str
) -> DataFrame:
    rings = geometry.explode_rings(_load_shapes(spark, data_dir, year, *columns))
    return materialize(rings.select("version_id", *LAYER_KEYS, *columns, "positions"))


def regions_as_of_year(
    spark: SparkSession, data_dir: str, year: int = MAP_YEAR
) -> DataFrame:
    """Return one row per region as of ``year``, across all countries and levels."""
    attributes = ("name", "biome", "parent_name")
    regions = inputs.load_year_snapshot(spark, data_dir, year, *attributes, "geometry")
    return geometry.normalize_geometries(regions).select(
        "version_id", *REGION_KEYS, *attributes, "slice_start", "slice_end", "geometry"
    )


def resolve_parents(
    spark: SparkSession, data_dir: str, year: int = MAP_YEAR
) -> DataFrame:
    """Resolve each region's parent, with a status that explains any missing link."""
    return _load_resolved_parents(spark, data_dir, year).select(
        "version_id", "status", "n_candidates", "parent_version_id"
    )


def region_ancestry(
    spark: SparkSession, data_dir: str, year: int = MAP_YEAR
) -> DataFrame:
    """Return all ancestors of each region, for drill-down and roll-up queries."""
    return hierarchy.find_ancestors(_load_resolved_parents(spark, data_dir, year))


def region_adjacency(
    spark: SparkSession, data_dir: str, year: int = MAP_YEAR
) -> DataFrame:
    """Find adjacent regions within each layer and the length of their shared border."""
    return neighbours.compute_adjacency(_load_shapes(spark, data_dir, year))


def contiguous_blocks(
    spark: SparkSession, data_dir: str, year: int = MAP_YEAR
) -> DataFrame:
    """Group each layer's regions into connected components based on shared borders."""
    return neighbours.find_contiguous_blocks(_load_rings(spark, data_dir, year))


def dissolve_to_parents(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = MAP_YEAR
) -> DataFrame:
    """Dissolve child regions into their parent's outline by removing internal borders.

    Writes each outline as one GeoJSON geometry and returns the outline sizes.
    """
    parent_keys = ("parent_node_type_name", "parent_name")
    group_keys = (*LAYER_KEYS, *parent_keys)
    rings = _load_rings(spark, data_dir, year, *parent_keys).filter(
        "parent_name IS NOT NULL"
    )
    dissolved = materialize(neighbours.dissolve(rings, group_keys))
    write_outlines(dissolved, group_keys, inputs.create_workspace(spark, output))
    return neighbours.summarize_outlines(rings, dissolved, group_keys)


def locate_points(
    spark: SparkSession, data_dir: str, year: int = MAP_YEAR
) -> DataFrame:
    """Join point sites, such as harbours, to every region whose polygon contains them."""
    shapes = materialize(
        _load_shapes(spark, data_dir, year).selectExpr(
            "struct(version_id, country, node_type_slug) AS shape_id", "compact"
        )
    )
    return containment.locate_points(shapes).selectExpr(
        "site_id.version_id AS site_version_id",
        "area_id.version_id AS area_version_id",
        "area_id.node_type_slug AS area_slug",
        "site_id.country = area_id.country AS same_country",
    )


def overlay_divisions(
    spark: SparkSession, data_dir: str, year: int = MAP_YEAR
) -> DataFrame:
    """Break down the area of each lease, parcel and zone by administrative division."""
    shapes = _load_shapes(spark, data_dir, year, "level")
    return overlay(
        shapes.selectExpr("* EXCEPT (level)", "level IS NOT NULL AS is_division")
    )


def cluster_layer_shards(
    spark: SparkSession, data_dir: str, year: int = MAP_YEAR
) -> DataFrame:
    """Cluster each layer into compact spatial shards, to serve large layers as multiple files."""
    regions = inputs.load_year_snapshot(spark, data_dir, year, "geometry")
    centres = geometry.to_bbox_centres(
        regions.select("version_id", *LAYER_KEYS, "geometry")
    )
    return sharding.cluster_shards(materialize(centres))


def predict_missing_biomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the biome from location for unlabelled rows and a 20% holdout set.

    Writes the holdout accuracy to a table.
    """
    versions = inputs.source(spark, data_dir, spread=True).filter(
        "region_id IS NOT NULL"
    )
    centres = geometry.to_bbox_centres(
        versions.select("version_id", "region_id", "biome", "geometry")
    )
    regions = materialize(biomes.with_train_test_split(centres))
    model = biomes.fit_biome_model(regions.filter("role = 'train'"))
    predictions = materialize(
        biomes.predict_biomes(regions.filter("role != 'train'"), model)
    )
    write_table(
        biomes.compute_accuracy(predictions),
        inputs.create_workspace(spark, output) / "biome_accuracy",
    )
    return predictions.select("version_id", "role", "predicted_biome")
