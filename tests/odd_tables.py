"""Small synthetic tables of edge cases and deliberately corrupted rows."""

import hashlib
import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests import odd_geometries
from tests.helpers import closed_ring, save, shape, square, make_version
from tests.model import files

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
COUNTRIES = ["ARCADIA", "VAL D'ORMUNE", "VAL D'ORMUNE", "Arcadia", "ÖSTMARK ", "", None]
SLUGS = [
    "farm-parcel",
    "farm-parcel",
    "mill",
    "mill-estate",
    "_plot",
    "a b/c",
    "",
    None,
]
NAMES = [
    "ALDER",
    "BIRCH",
    "CEDAR",
    "",
    'q"\\/\n\t',
    "é😀",
    "é",
    "[a, b]",
    '}, {"',
    None,
]
CODES = ["XA", "XA", "XC", "xa", "HB", "XE", "_1", "?-", "É😀", "07"]
YEARS = [None] * 14 + [2000, 2010, 2018.5, 2019, 2019.5, 2020, 2023, 2024] * 2
EDGE_CASE_YEARS = [
    -5,
    9999,
    10000,
    10001,
    2**31 - 1,
    -(2**31),
    2**31,
    math.nan,
    math.inf,
]
LEVELS = [None, None, 1, 1.75, 2, 10, -0.5, 1e30, math.nan]


def random_lattice_geometry(rng, size=6, jitter=0):
    """Generate a geometry on a coarse lattice so that paths share, repeat, retrace and cross positions."""

    def random_position():
        return tuple(
            rng.randrange(size) + rng.randint(-jitter, jitter) * 1.3e-7 for _ in "xy"
        )

    def random_ring():
        vertices = [random_position() for _ in range(rng.randint(3, 7))]
        return closed_ring(
            *rng.choice(
                [vertices, vertices, vertices * 2, vertices + vertices[-2:0:-1]]
            )
        )

    def random_cell():
        return square(rng.randrange(size), rng.randrange(size))[:: rng.choice([1, -1])]

    def random_simple_geometry():
        return rng.choice(
            [
                shape("Point", [rng.randrange(2 * size) / 2 for _ in "xy"]),
                shape(
                    "LineString", [random_position() for _ in range(rng.randint(2, 6))]
                ),
                shape("Polygon", [random_cell()]),
                shape("Polygon", [random_cell()]),
                shape("Polygon", [random_ring() for _ in range(rng.randint(1, 2))]),
                shape(
                    "MultiPolygon",
                    [[random_ring(), random_ring()], [random_cell()], [random_ring()]],
                ),
            ]
        )

    return (
        odd_geometries.make_geometry_collection(
            random_simple_geometry(), random_simple_geometry()
        )
        if rng.random() < 0.1
        else random_simple_geometry()
    )


def random_version(rng, version_id):
    def random_year():
        return rng.choice(EDGE_CASE_YEARS if rng.random() < 0.06 else YEARS)

    region_id = f"{rng.choice(CODES)}-{rng.randrange(8)}"
    lattice_geometry = random_lattice_geometry(
        rng, rng.choice([4, 4, 40]), rng.choice([0, 0, 0, 9])
    )
    return make_version(
        version_id,
        region_id=rng.choice([region_id] * 20 + [None, "", "X"]),
        name=rng.choice([*NAMES, *(f"N{n}" for n in range(25))]),
        country=rng.choice(COUNTRIES),
        node_type_slug=rng.choice(SLUGS),
        node_type_name=rng.choice(["Parcel", "Parcel", "Parcel", "PARCEL", None]),
        level=rng.choice(LEVELS),
        biome=rng.choice(["HEATH", "MARSH", None]),
        parent_name=rng.choice([*NAMES, *(f"N{n}" for n in range(25))]),
        parent_node_type_name=rng.choice(["Parcel", "Parcel", "Parcel", None]),
        year_start=random_year(),
        year_end=random_year(),
        geometry=rng.choice(
            [lattice_geometry] * 5 + [None, rng.choice(odd_geometries.EDGE_CASES)]
        ),
    )


def _generate_source_rows(rng):
    rows = [random_version(rng, id_) for id_ in range(-5, 600)]
    for id_ in range(600, 660):
        years = {"year_start": rng.choice(YEARS), "year_end": rng.choice(YEARS)}
        rows.append(rng.choice(rows) | {"version_id": id_} | (years if id_ % 2 else {}))
    # Add a layer with a ten-year validity gap followed by ten years of null geometry.
    isolated_region = {"country": "BOREA", "region_id": "XB-1"}
    rows += [
        make_version(680, **isolated_region, year_end=1990),
        make_version(
            681, **isolated_region, year_start=2000, year_end=2010, geometry=None
        ),
        make_version(
            682,
            **isolated_region,
            year_start=2010,
            geometry=shape("Polygon", [square(0, 0)[:-1]]),
        ),
    ]
    vertices = [(0, 0), (4, 0), (5, 3), (2, 5), (-1, 3)]
    rings = [
        closed_ring(*vertices),
        closed_ring(*vertices * 2),
        closed_ring((9, 9), (8, 9), (9, 9), (8, 9)),
    ]
    return rows + [
        make_version(700 + n, geometry=shape("Polygon", [ring]))
        for n, ring in enumerate(rings)
    ]


def _changes(rng, source):
    rows = []
    for change_id in range(120):
        original = rng.choice(source[:90])
        edits = [
            original,
            original | {"name": "RENAMED"},
            original | {"node_type_slug": "former"},
        ]
        edits += [
            random_version(rng, id_)
            for id_ in (original["version_id"], 900 + change_id % 9)
        ]
        changed_at = NOON + timedelta(
            minutes=15 * rng.randrange(24), microseconds=rng.randrange(2)
        )
        op = rng.choice(["insert", "update", "update", "delete"])
        rows.append(
            rng.choice(edits)
            | {"change_id": change_id, "changed_at": changed_at, "op": op}
        )
    return rows + rng.sample(rows, 30)


def _generate_requests(rng):
    years = [None, 1, 2005, 2018, 2019, 2020, 2021, 9999, 10000]
    rows = [
        {
            "request_id": id_,
            "requested_at": NOON
            + timedelta(days=rng.randrange(4) / 2, microseconds=-(id_ % 2)),
            "country": rng.choice([*COUNTRIES, "%"]),
            "node_type_slug": rng.choice(SLUGS),
            "year_start": rng.choice(years),
            "year_end": rng.choice(years),
        }
        for id_ in range(300)
    ]
    return rows + rng.sample(rows, 60)


def feature_collection_json(features, **members):
    document = {"type": "FeatureCollection", "features": features} | members
    return json.dumps(document, ensure_ascii=False)


def _make_crs(name):
    return {"type": "name", "properties": {"name": name}}


EDGE_CASE_FEATURES = [
    {},
    {"id": 7, "geometry": "text", "properties": None, "bbox": [0, 0, 1, 1]},
    {"id": 'q"é\n', "geometry": None, "properties": [1]},
    {
        "properties": {
            "name": 5,
            "Name": "x",
            "year_start": 2019.0,
            "year_end": "2020",
            'é"': {},
        }
    },
    {"properties": {"region_id": ["a"], "country": True}},
    {"properties": {"year_start": 2**31, "year_end": -(2**31)}},
    {"properties": {}, "geometry": {"type": "Point", "coordinates": [1e-7, 2]}},
]

EDGE_CASE_FILES = {
    ".DS_Store": "view settings",
    "xa/.DS_Store": "",
    "xa/notes.GEO.JSON": feature_collection_json([]),
    "top-1-2.geo.json": feature_collection_json(EDGE_CASE_FEATURES),
    "xa/old/mill-1-2.geo.json": "{",
    "all/mill.geo.json": feature_collection_json(
        [], crs=_make_crs("urn:ogc:def:crs:OGC:1.3:CRS84")
    ),
    "xa/strange-1-2-3-4.geo.json": feature_collection_json(
        EDGE_CASE_FEATURES, crs=None
    ),
    "_x/.hidden.geo.json": feature_collection_json(
        EDGE_CASE_FEATURES, links=[{"a": 1}, {"b": 2}]
    ),
    "x y/a:b[1]*%20é.geo.json": feature_collection_json(
        EDGE_CASE_FEATURES, crs=_make_crs("EPSG:4326")
    ),
    "xa/vast-1-2.geo.json": '{"type":"FeatureCollection","bbox":[1e999,0,1,1],"features":[{}]}',
    "xa/void-1-2.geo.json": feature_collection_json(None),
    "xb/void-1-2.geo.json": ' {"type":"FeatureCollection"}\n',
    "xa/.geo.json": feature_collection_json([{}]),
    "xa/metric-1-2.geo.json": feature_collection_json([{}], crs=_make_crs("EPSG:3857")),
    "xb/metric-1-2.geo.json": feature_collection_json([{}], crs="EPSG:4326"),
    "xc/metric-1-2.geo.json": feature_collection_json(
        [{}], crs=_make_crs(["EPSG:4326"])
    ),
    "xb/shire-1-1989.geo.json": "{}",
    "xz/mill-estate-1-2.geo.json": "",
    "xa/bad-1-2.geo.json": feature_collection_json([{}]) + "x",
    "xb/bad-1-2.geo.json": feature_collection_json([{}, None]),
    "xc/bad-1-2.geo.json": feature_collection_json({}),
    "xd/bad-1-2.geo.json": feature_collection_json([{"id": math.nan}]),
    "xe/bad-1-2.geo.json": f"[{feature_collection_json([])}]",
    "xf/bad-1-2.geo.json": feature_collection_json([], type="Feature"),
    "xg/bad-1-2.geo.json": "﻿" + feature_collection_json([]),
}


def _generate_files(rng, source):
    stale_rows = [
        row | {"name": "OLD"} if row["version_id"] % 9 == 0 else row
        for row in source[40:]
    ]
    exported = files.export(
        stale_rows + [random_version(rng, id_) for id_ in range(800, 840)]
    )
    contents = dict(EDGE_CASE_FILES)
    for path in rng.sample(sorted(exported), 60):
        document = json.loads(
            feature_collection_json([files.feature(row) for row in exported[path]])
        )
        json_options = rng.choice(
            [{}, {"ensure_ascii": False}, {"indent": 2}, {"sort_keys": True}]
        )
        contents[path] = json.dumps(document, **json_options)
    microsecond = timedelta(microseconds=1)
    return [
        {
            "path": path,
            "modified_at": NOON + rng.randint(-1, 1) * microsecond,
            "content": content,
        }
        for path, content in contents.items()
    ]


def _generate_bucket_objects(rng, export_files):
    rows = []
    for file in [*export_files, {"path": "xa/gone.geo.json", "content": ""}]:
        data = file["content"].encode()
        for environment in rng.sample(
            ["production", "staging", "review", "Staging"], 3
        ):
            md5 = hashlib.md5(data).hexdigest()
            prefix = rng.choice([files.OBJECT_KEY_PREFIX] * 9 + ["data/regions-draft/"])
            rows.append(
                {
                    "object_key": prefix + file["path"],
                    "environment": environment,
                    "size_bytes": len(data) + rng.choice([0, 0, 0, 1]),
                    "etag": rng.choice([md5, md5, md5, f"{md5}-2", "0" * 32]),
                    "last_modified": NOON + timedelta(seconds=rng.choice([0, 0, 1])),
                }
            )
    return rows


def write_all_tables(data_dir, seed):
    rng = random.Random(seed)
    source = _generate_source_rows(rng)
    export_files = _generate_files(rng, source)
    save(data_dir, "region_versions", source)
    save(data_dir, "region_changes", _changes(rng, source))
    save(data_dir, "export_requests", _generate_requests(rng))
    save(data_dir, "export_files", export_files)
    save(data_dir, "detailed_files", export_files[:3])
    save(data_dir, "bucket_objects", _generate_bucket_objects(rng, export_files))
