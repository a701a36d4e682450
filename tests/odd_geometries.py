"""Synthetic GeoJSON geometry strings for tests, many of them deliberately malformed."""

import json
import random

from tests.helpers import closed_ring, shape, square

_POINT = '{"type":"Point","coordinates":[1,2]}'


def make_geometry_collection(*members):
    return f'{{"type":"GeometryCollection","geometries":[{",".join(members)}]}}'


EDGE_CASES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    '""',
    "7",
    f"[{_POINT}]",
    f" \n{_POINT}\t\r\n",
    f"{_POINT} x",
    f"{_POINT}]",
    f"{_POINT},",
    f"{_POINT}{_POINT}",
    f"{_POINT},{_POINT}",
    f'{_POINT},{{"marker":1}}]',
    f"﻿{_POINT}",
    _POINT.replace('"', "'"),
    '{"type":"Po\\u0069nt","coordinates":[1,2]}',
    '{"type":"Circle","type":"Point","coordinates":[1,2]}',
    '{"type":"point","coordinates":[1,2]}',
    '{"Type":"Point","coordinates":[1,2]}',
    '{"type":"Point ","coordinates":[1,2]}',
    '{"type":["Point"],"coordinates":[1,2]}',
    '{"type":null,"coordinates":[1,2]}',
    '{"type":"Point"}',
    '{"type":"Point","coordinates":null}',
    '{"type":"Point","coordinates":"[1,2]"}',
    '{"type":"Point","coordinates":["1","2"]}',
    '{"type":"Point","coordinates":[true,2]}',
    '{"type":"Point","coordinates":[1,null]}',
    '{"type":"Point","coordinates":[NaN,2]}',
    '{"type":"Point","coordinates":[1e999,2]}',
    '{"type":"Point","coordinates":[01,2]}',
    '{"type":"Point","coordinates":[1.,2]}',
    '{"type":"Point","coordinates":[1,2,]}',
    '{"type":"Point","coordinates":[1]}',
    '{"type":"Point","coordinates":[1,2,3,4]}',
    '{"type":"Point","coordinates":[-0,-0.0,-0.0000000004]}',
    '{"type":"Point","coordinates":[-0.000,100.0,10.010]}',
    '{"type":"Point","coordinates":[1.0000000005,-2.0000000015,5e-10]}',
    '{"type":"Point","coordinates":[1.00000000049999999999999,8388608.123456789]}',
    '{"type":"Point","coordinates":[2e23,-1.2345678901234567e18,1000000000000000.125]}',
    '{"type":"Point","coordinates":[9007199254740993,1E2,1e-320]}',
    '{"type":"Point","coordinates":[180,-90],"note":"a, b\\": c","geometries":5}',
    '{"type":"Point","coordinates":[0.000005,-0.000015]}',
    shape("MultiPoint", [[1, 2], [1, 2], [3, 4, 5]]),
    shape("MultiPoint", [[]]),
    shape("LineString", [[1, 2]]),
    shape("LineString", [[1, 2], [1, 2]]),
    shape("MultiLineString", [[[1, 2]], [[1]]]),
    shape("MultiLineString", [[[1, 2], [1.000001, 2]], [[3, 4], [5, 6]]]),
    shape("Polygon", [[[0, 0], [1, 0], [0, 0]]]),
    shape("Polygon", [square(0, 0)[:-1]]),
    shape("Polygon", [square(0, 0)[:-1], [[0, 0], [0, 0]]]),
    shape("Polygon", [square(0, 0), []]),
    shape("Polygon", [[[0, 0, 1], [1, 0], [1, 1], [-0.0, 0.0, 2]]]),
    shape("Polygon", [closed_ring((5, 5), (5, 5), (5, 5))]),
    shape(
        "MultiPolygon",
        [[square(0, 0, 1e-6), square(0, 0), square(2, 2)], [square(4, 4)]],
    ),
    shape(
        "MultiPolygon",
        [[square(0, 0, 9), square(1, 1, 1e-6), square(2, 2)], [square(-4, 4)]],
    ),
    make_geometry_collection(),
    make_geometry_collection("null"),
    make_geometry_collection("5"),
    make_geometry_collection(_POINT, "[]"),
    make_geometry_collection(make_geometry_collection(_POINT)),
    make_geometry_collection(_POINT, shape("LineString", [[1, 2]])),
    make_geometry_collection(_POINT),
    make_geometry_collection(
        shape("Polygon", [square(0, 0, 1e-6)]), shape("MultiPoint", [[1, 2], [3, 4]])
    ),
    make_geometry_collection(
        '{"bbox":[0,0,1,1], "coordinates":[1e0,2], "type":"Point"}', _POINT
    ),
    '{"type":"GeometryCollection"}',
    f'{{"type":"GeometryCollection","geometries":{_POINT}}}',
]


def _random_coordinate(rng):
    value = rng.choice([1e-6, 1e-4, 1, 90, 1e7]) * rng.uniform(-2, 2)
    decimals = rng.choice([0, 3, 5, 6, 9, 10, 12, 17])
    return float(f"{value:.{decimals}f}" + rng.choice(["", "", "5"]))


def _random_simple_geometry(rng):
    def random_list(factory, min_size=1):
        return [factory() for _ in range(rng.randint(min_size, 4))]

    def random_position():
        return [_random_coordinate(rng) for _ in range(rng.choice([2, 2, 2, 3]))]

    def random_line():
        return random_list(random_position, 2)

    def random_polygon():
        return random_list(lambda: closed_ring(*random_list(random_position, 3)))

    geometry_type, factory = rng.choice(
        [
            ("Point", random_position),
            ("LineString", random_line),
            ("Polygon", random_polygon),
        ]
    )
    if rng.random() < 0.5:
        return {"type": geometry_type, "coordinates": factory()}
    return {"type": f"Multi{geometry_type}", "coordinates": random_list(factory)}


def generate_geometries(count, seed=1):
    """Yield random geometries in varied JSON formatting, about a third with a one-character mutation."""
    rng = random.Random(seed)
    for _ in range(count):
        geometry = _random_simple_geometry(rng)
        if rng.random() < 0.2:
            geometry = {
                "type": "GeometryCollection",
                "geometries": [geometry, _random_simple_geometry(rng)],
            }
        json_options = rng.choice(
            [{"separators": (",", ":")}, {}, {"indent": 1}, {"sort_keys": True}]
        )
        text = json.dumps(geometry, **json_options)
        if rng.random() < 0.33:
            index = rng.randrange(len(text))
            text = (
                text[:index]
                + rng.choice(["", *'[],0 .-"}'])
                + text[index + rng.randint(0, 1) :]
            )
        yield text
