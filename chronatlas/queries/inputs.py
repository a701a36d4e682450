"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from chronatlas.operators import cleaning, geometry, slicing, topology
from chronatlas.plans.scratch import create_scratch_folder
from chronatlas.schemas import LAYER_KEYS
from chronatlas.sinks.files import write_contents
from chronatlas.sources.tables import read_table
from chronatlas.storage import Folder, resolve_folder

# Default snapshot year for map queries.
MAP_YEAR = 2020


def create_workspace(spark: SparkSession, output: str | None) -> Folder:
    """Return the new folder ``output``, or a temporary folder that is deleted on process exit."""
    return (
        resolve_folder(spark, output)
        if output
        else create_scratch_folder(spark, "output")
    )


def source(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the raw region versions."""
    return read_table(spark, data_dir, "region_versions", spread)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw change records for the source table."""
    return read_table(spark, data_dir, "region_changes")


def objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bucket object listing for the publishing environments."""
    return read_table(spark, data_dir, "bucket_objects")


def load_versions(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load and clean the region versions."""
    return cleaning.clean_versions(source(spark, data_dir, spread))


def load_layer_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid geometries for all layers and years, with ``version_id`` as ``shape_id``."""
    return geometry.filter_valid_geometries(
        _select_layer_geometries(source(spark, data_dir, spread=True))
    )


def load_layer_shapes_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid layer geometries, partitioned by ``block`` for border processing."""
    geometries = _select_layer_geometries(source(spark, data_dir))
    return geometry.filter_valid_geometries(topology.in_blocks(geometries, LAYER_KEYS))


def _select_layer_geometries(versions: DataFrame) -> DataFrame:
    return cleaning.filter_with_layer(versions).selectExpr(
        "version_id AS shape_id", *LAYER_KEYS, "geometry"
    )


def load_year_snapshot(
    spark: SparkSession, data_dir: str, year: int, *columns: str
) -> DataFrame:
    """Load a snapshot of the region versions as of ``year``, including ``columns``."""
    return slicing.as_of_year(load_versions(spark, data_dir), year, *columns)


def restore_export_folder(
    spark: SparkSession, data_dir: str, workspace: Folder, table: str = "export_files"
) -> Folder:
    """Restore an export folder under ``workspace`` from an archive table with one row per file."""
    folder = workspace / "export"
    write_contents(read_table(spark, data_dir, table), folder)
    return folder
