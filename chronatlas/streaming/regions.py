"""Streaming jobs that apply the change stream to the region table and the catalog."""

from pyspark.sql import DataFrame

from chronatlas.operators.catalog import region_catalog
from chronatlas.operators.changes import as_changes, deciding_changes
from chronatlas.operators.cleaning import (
    clean_versions,
    filter_with_layer,
    filter_by_layers,
)
from chronatlas.plans.grouping import get_top_row_per_group, summarize
from chronatlas.plans.joins import broadcast_if_small, join_on, lookup
from chronatlas.plans.scratch import materialize
from chronatlas.schemas import LAYER_KEYS
from chronatlas.sinks.region_table import RegionTable
from chronatlas.storage import Folder
from chronatlas.streaming.runner import (
    BATCHES_PER_COMPACTION,
    StreamJob,
    bucket_expr,
    build_pruning_filter,
)

_CATALOG_SCHEMA = """
    country string, country_code string, level string, node_type_slug string,
    node_type_name string, year_start int, year_end int, regions_count bigint,
    endpoint_geojson string"""
_VERSION_INDEX_SCHEMA = """
    bucket int, version_id bigint, changed_at timestamp, change_id bigint,
    country string, node_type_slug string"""
_STATE_SCHEMA = f"""
    {_VERSION_INDEX_SCHEMA}, op string, region_id string, node_type_name string, level double,
    year_start double, year_end double, geometry string"""
_SEQUENCE_COLUMNS = ("changed_at", "change_id")

# Versions that are edited together tend to have adjacent ids.
_VERSION_BUCKET = bucket_expr("shiftright(version_id, 8)")
_LAYER_BUCKET = bucket_expr(*LAYER_KEYS)


class MergeChanges(StreamJob):
    """Merges changes into a region table initialized from ``source``."""

    def __init__(self, source: DataFrame, job_dir: Folder):
        super().__init__(source.sparkSession, job_dir)
        self.regions = RegionTable(source.sparkSession, job_dir / "regions").create(
            source
        )

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self.regions.merge(batch_df, batch_number)
        self.regions.compact(BATCHES_PER_COMPACTION)

    def result(self) -> DataFrame:
        return self.regions.read()


class LiveCatalog(StreamJob):
    """Maintains the catalog of ``source``, recomputing slices only for the layers a batch affects.

    Each state of a version is logged twice: bucketed by version, to look up its previous layer,
    and bucketed by layer, to recompute that layer's slices. A batch reads only affected buckets.
    """

    def __init__(self, source: DataFrame, job_dir: Folder):
        super().__init__(source.sparkSession, job_dir)
        self._by_version = self._table(
            "by_version", _VERSION_INDEX_SCHEMA, sort_by="bucket"
        )
        self._by_layer = self._table("by_layer", _STATE_SCHEMA, sort_by="bucket")
        self._catalog = self._table("catalog", _CATALOG_SCHEMA)
        if not self._catalog.has(0):
            initial_df = _mask_non_catalog_columns(as_changes(source))
            self._by_version.append(initial_df.selectExpr("*", _VERSION_BUCKET), 0)
            self._by_layer.append(initial_df.selectExpr("*", _LAYER_BUCKET), 0)
            self._catalog.append(
                region_catalog(clean_versions(self._by_layer.read())), 0
            )

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self._log(
            materialize(deciding_changes(_mask_non_catalog_columns(batch_df))),
            batch_number,
        )
        changed_df = filter_with_layer(self._by_layer.read(batch_number, batch_number))
        layers_df = broadcast_if_small(changed_df.select(*LAYER_KEYS).distinct())
        states_df = filter_by_layers(
            self._by_layer.read().filter(build_pruning_filter(changed_df, "bucket")),
            layers_df,
        )
        latest_df = get_top_row_per_group(
            states_df, ["version_id", *LAYER_KEYS], _SEQUENCE_COLUMNS
        )
        catalog_df = region_catalog(
            materialize(clean_versions(latest_df.filter("op != 'delete'")))
        )
        # Add a null-count marker row per affected layer so that emptied layers are also replaced.
        self._catalog.append(
            catalog_df.unionByName(layers_df, allowMissingColumns=True), batch_number
        )

    def result(self) -> DataFrame:
        catalog_df = self._catalog.read()
        latest_batches_df = summarize(catalog_df, LAYER_KEYS, "max(batch) AS batch")
        current_df = lookup(
            catalog_df, latest_batches_df, [*LAYER_KEYS, "batch"], "left_semi"
        )
        return current_df.filter("regions_count IS NOT NULL").drop("batch")

    def _log(self, changes_df: DataFrame, batch_number: int) -> None:
        """Log changes newer than the stored state, tombstoning moved versions in the old layer."""
        bucket_filter = build_pruning_filter(
            changes_df.selectExpr(_VERSION_BUCKET), "bucket"
        )
        history_df = self._by_version.read(last=batch_number - 1).filter(bucket_filter)
        sequence_expr, layer_expr = (
            f"struct({', '.join(columns)})"
            for columns in (_SEQUENCE_COLUMNS, LAYER_KEYS)
        )
        previous_df = summarize(
            history_df,
            ["version_id"],
            f"max(struct({sequence_expr} at, {layer_expr} layer)) AS old",
        )
        joined_df = join_on(changes_df, previous_df, ["version_id"], "left")
        new_changes_df = materialize(
            joined_df.filter(f"old IS NULL OR {sequence_expr} > old.at")
        )
        tombstones_df = new_changes_df.filter(f"old.layer != {layer_expr}").selectExpr(
            "version_id", *_SEQUENCE_COLUMNS, "old.layer.*", "'delete' AS op"
        )
        states_df = new_changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._by_version.append(
            new_changes_df.selectExpr("*", _VERSION_BUCKET), batch_number
        )
        self._by_layer.append(states_df.selectExpr("*", _LAYER_BUCKET), batch_number)


def _mask_non_catalog_columns(df: DataFrame) -> DataFrame:
    """Null out columns the catalog ignores and empty the geometry, as only its presence matters."""
    unused_columns = ("name", "biome", "parent_name", "parent_node_type_name")
    return df.selectExpr(
        f"* EXCEPT (geometry, {', '.join(unused_columns)})",
        "left(geometry, 0) AS geometry",
        *(f"string(NULL) AS {column}" for column in unused_columns),
    )
