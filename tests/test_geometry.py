import random

import pytest

from chronatlas.functions import geojson, numbers
from chronatlas.operators import geometry
from tests import odd_geometries
from tests.helpers import assert_same_rows, closed_ring, shape
from tests.model import geometry as model

GEOMETRY_TEXTS = [*odd_geometries.EDGE_CASES, *odd_geometries.generate_geometries(3000)]
VALID_GEOMETRIES = [
    (id_, text) for id_, text in enumerate(GEOMETRY_TEXTS) if model.parse(text)
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        list(enumerate(GEOMETRY_TEXTS)), "id int, geometry string"
    )


def test_validation_status_matches_strict_json_parser(rows):
    expected = [
        {"geometry": text, "status": model.get_validation_status(text)}
        for text in GEOMETRY_TEXTS
    ]
    assert len({row["status"] for row in expected}) == 7
    assert_same_rows(
        geometry.inspect_geometries(rows).select("geometry", "status"), expected
    )


def test_normalization_matches_reference_model_and_is_idempotent(rows):
    expected = [
        {"id": id_, "geometry": model.normal(text)}
        for id_, text in enumerate(GEOMETRY_TEXTS)
    ]
    normalized_df = geometry.normalize_geometries(rows)
    assert_same_rows(normalized_df, expected)
    assert_same_rows(geometry.normalize_geometries(normalized_df), expected)


def test_extracts_type_and_position_count_from_text(rows):
    result_df = geometry.filter_valid_geometries(rows).selectExpr(
        "id",
        f"{geojson.geometry_type('compact')} AS type",
        f"{geojson.count_positions('compact')} AS n",
    )
    expected = [
        {
            "id": id_,
            "type": model.parse(text)["type"],
            "n": len(model.get_positions(text)),
        }
        for id_, text in VALID_GEOMETRIES
    ]
    assert_same_rows(result_df, expected)


def test_vertices_are_indexed_in_stored_order(rows):
    vertices_df = geometry.explode_vertices(
        geometry.explode_paths(geometry.filter_valid_geometries(rows))
    )
    expected = [
        {
            "id": id_,
            "part_no": part_no,
            "ring_no": ring_no,
            "vertex_no": vertex_no,
            "x": x,
            "y": y,
        }
        for id_, text in VALID_GEOMETRIES
        for part_no, ring_no, _, path in model.paths(text)
        for vertex_no, (x, y) in enumerate(path)
    ]
    assert_same_rows(vertices_df.drop("member_no", "type"), expected)


def test_measurements_match_reference_model(rows):
    expected = [
        {"id": id_, "area": model.area(text), "length": model.length(text)}
        | {"n_rings": len(model.get_rings(text))}
        | model.bounding_box(text)
        for id_, text in VALID_GEOMETRIES
        if model.in_range(text)
    ]
    measures_df = geometry.measure_shapes(geometry.filter_valid_geometries(rows))
    in_range_df = measures_df.filter(
        measures_df.id.isin([row["id"] for row in expected])
    )
    assert_same_rows(in_range_df, expected, inexact=("area", "length"))


def test_reduce_precision_drops_degenerate_geometries(rows):
    expected = [
        {
            "id": id_,
            "geometry": model.reduce_geometry_precision(text),
            "positions_before": len(model.get_positions(text)),
            "positions_after": len(
                model.get_positions(model.reduce_geometry_precision(text))
            ),
        }
        for id_, text in VALID_GEOMETRIES
    ]
    assert any(row["geometry"] is None for row in expected)
    assert_same_rows(
        geometry.reduce_precision(geometry.filter_valid_geometries(rows)), expected
    )


@pytest.mark.parametrize("decimals", [5, 6, 9])
def test_rounding_uses_shortest_decimal_representation(spark, decimals):
    rng = random.Random(decimals)
    values = [
        float(f"{rng.uniform(-magnitude, magnitude):.{decimals}f}{suffix}")
        for magnitude in (1e-4, 180, 2e7, 1e12)
        for suffix in ("", "5", "4999999", "5000001", "49999999999")
        for _ in range(300)
    ]
    result_df = spark.createDataFrame(
        [(value,) for value in values], "x double"
    ).selectExpr("x", f"{numbers.round_half_away('x', decimals)} AS rounded")
    expected = [
        {"x": value, "rounded": model.round_position([value], decimals)[0]}
        for value in values
    ]
    assert_same_rows(result_df, expected)


def test_large_ring_does_not_cause_stack_overflow(spark):
    text = shape("Polygon", [closed_ring(*((n / 1000, n % 7) for n in range(120_000)))])
    df = spark.createDataFrame([(text,), (f" {text}",)], "geometry string")
    assert_same_rows(
        geometry.normalize_geometries(df), [{"geometry": model.normal(text)}] * 2
    )
