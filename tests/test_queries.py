"""Tests that compare each exact query with the pure Python reference model."""

import json

import pytest

from chronatlas.queries import (
    catalog,
    geometry,
    history,
    maps,
    slicing,
    streams,
)
from tests.helpers import assert_same_rows
from tests.model import files as file_model
from tests.model import shapes as shape_model
from tests.model import slices as slice_model
from tests.model.geometry import normal
from tests.model.tables import select_columns

QUERIES = [
    slicing.clean_versions,
    slicing.slice_boundaries,
    slicing.time_slices,
    slicing.slice_contents,
    slicing.region_base,
    slicing.one_version_per_slice,
    slicing.cross_country_slices,
    slicing.answer_export_requests,
    catalog.region_catalog,
    catalog.level_summary,
    catalog.endpoint_collisions,
    catalog.catalog_count_gaps,
    catalog.catalog_change_impact,
    catalog.slice_extents,
    catalog.estimate_endpoint_sizes,
    history.unexported_versions,
    history.overlapping_versions,
    history.validity_gaps,
    history.coalesce_versions,
    history.slice_turnover,
    history.merge_region_changes,
    geometry.validate_geometries,
    geometry.normalize_geometries,
    geometry.reduce_precision,
    geometry.geometry_vertices,
    geometry.region_measures,
    geometry.duplicate_geometries,
    geometry.ring_self_crossings,
    maps.regions_as_of_year,
    maps.resolve_parents,
    maps.region_ancestry,
    maps.region_adjacency,
    maps.contiguous_blocks,
    maps.dissolve_to_parents,
    maps.locate_points,
    maps.overlay_divisions,
    streams.stream_merge_changes,
    streams.stream_region_catalog,
    streams.stream_export_triggers,
    streams.stream_request_demand,
    streams.stream_combine_levels,
    streams.stream_publish_files,
]
REFERENCE_MODELS = vars(slice_model) | vars(shape_model) | vars(file_model)

# Floating-point sums depend on summation order, so compare these columns with a tolerance.
FLOAT_SUM_COLUMNS = {
    "area",
    "length",
    "area_before",
    "area_after",
    "shared_length",
    "outline_length",
}
FLOAT_SUM_COLUMNS |= {"common_area", "share"}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_model(result_of, tables, query):
    result = result_of(query)
    expected = list(REFERENCE_MODELS[query.__name__](tables))
    assert_same_rows(
        result.to_pylist(),
        expected,
        inexact=FLOAT_SUM_COLUMNS.intersection(result.column_names),
    )


def test_features_for_request_matches_reference_model(result_of, tables):
    expected = [
        select_columns(row, "version_id", "region_id", "name", "year_start", "year_end")
        | {
            "geometry": normal(row["geometry"]),
            "feature": _to_canonical_json(file_model.feature(row)),
        }
        for row in slice_model.build_base_rows(tables.source)
        if (row["country"], row["node_type_slug"]) == ("VAL D'ORMUNE", "farm-parcel")
        if row["year_start"] <= 2020 and row["year_end"] >= 2021
    ]
    rows = result_of(slicing.features_for_request).to_pylist()
    assert_same_rows(
        [r | {"feature": _to_canonical_json(json.loads(r["feature"]))} for r in rows],
        expected,
    )


def _to_canonical_json(value):
    return json.dumps(value, sort_keys=True)
