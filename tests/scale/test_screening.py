"""The fast-path validity check never contradicts full validation."""

import json

import pyarrow as pa
from chronatlas.operators.geometry import inspect_geometries, with_plain_geometry_flag
from tests.helpers import shape, square

RING = square(0.5, -1)
OPEN = [*square(0, 0)[:-1], [9, 9]]
VALID_GEOMETRIES = [
    shape("Point", [1, 2, 3]),
    shape("MultiLineString", [OPEN, OPEN]),
    shape("Polygon", [RING, RING]),
    json.dumps({"type": "MultiPolygon", "coordinates": [[RING], [RING, RING]]}),
]
# Synthetic test data: deliberately corrupted geometries.
INVALID_GEOMETRIES = [
    None,
    "null",
    VALID_GEOMETRIES[2][:-1],
    shape("Point", [1]),
    shape("LineString", [[1, 2]]),
    shape("Polygon", [RING, OPEN]),
    shape("Polygon", [[[0, 0], [1, 1], [0, 0]]]),
    shape("MultiPolygon", [[RING], [OPEN]]),
    shape("MultiPolygon", [RING]),
]


def test_fast_path_matches_full_validation(spark):
    df = spark.createDataFrame(
        [(text,) for text in (*INVALID_GEOMETRIES, *VALID_GEOMETRIES)],
        "geometry string",
    )
    assert (
        inspect_geometries(with_plain_geometry_flag(df)).collect()
        == inspect_geometries(df).collect()
    )
