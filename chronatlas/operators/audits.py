"""Reconcile an export directory against its source data."""

from pyspark.sql import DataFrame

from chronatlas.operators import slicing
from chronatlas.operators.geometry import normalize_geometries
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import join_on, lookup
from chronatlas.schemas import REGION_KEYS

_GEOMETRY_DIGEST = "unhex(sha2(geometry, 256)) AS shape"


def audit_files(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the checked ``files`` with the catalog, giving a ``verdict`` per path in either."""
    expected = summarize(
        catalog, ["endpoint_geojson AS path"], "sum(regions_count) AS catalog_count"
    )
    actual = files.selectExpr(
        "path", "status", "IF(status = 'ok', n_drawn, NULL) AS file_count"
    )
    return join_on(expected, actual, ["path"], "full").selectExpr(
        "path",
        """CASE WHEN status IS NULL THEN 'missing'
                WHEN catalog_count IS NULL THEN 'stale'
                WHEN status != 'ok' THEN 'unusable'
                WHEN catalog_count != file_count THEN 'count_differs'
                ELSE 'matches' END AS verdict""",
        "catalog_count",
        "file_count",
    )


def detect_feature_drift(features: DataFrame, versions: DataFrame) -> DataFrame:
    """Return a ``verdict`` comparing each typed feature to the version as of its ``year_end``."""
    hashed = normalize_geometries(versions).selectExpr(
        "* EXCEPT (geometry)", _GEOMETRY_DIGEST
    )
    latest = slicing.get_latest_version_per_slice(
        slicing.get_slice_contents(hashed), "name", "shape"
    )
    intervals = latest.selectExpr(
        *REGION_KEYS, "struct(slice_start, slice_end, version_id, name, shape) AS stay"
    ).unionByName(versions.select(*REGION_KEYS), allowMissingColumns=True)
    regions = summarize(intervals, REGION_KEYS, "collect_list(stay) AS stays")

    exported = features.selectExpr(
        "path", "feature_no", *REGION_KEYS, "year_end", "name", _GEOMETRY_DIGEST
    )
    current_expr = (
        "get(filter(stays, s -> year_end BETWEEN s.slice_start AND s.slice_end), 0)"
    )
    has_null_key = " OR ".join(
        f"{column} IS NULL" for column in (*REGION_KEYS, "year_end")
    )
    return (
        lookup(exported, regions, REGION_KEYS[::-1], "left")
        .selectExpr("*", f"{current_expr} AS current")
        .selectExpr(
            "path",
            "feature_no",
            f"""CASE WHEN {has_null_key} THEN 'unidentified'
                     WHEN stays IS NULL THEN 'unknown'
                     WHEN current IS NULL THEN 'inactive'
                     WHEN NOT shape <=> current.shape THEN 'reshaped'
                     WHEN NOT name <=> current.name THEN 'renamed'
                     ELSE 'current' END AS verdict""",
            "current.version_id",
        )
    )
