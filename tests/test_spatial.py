"""Tests for spatial operators on the dense, skewed inputs they are designed to handle."""

import json
import math
import random
from itertools import pairwise

from chronatlas.operators import containment
from chronatlas.operators.hierarchy import find_ancestors
from chronatlas.operators.overlay import overlay
from chronatlas.plans.joins import salted_join
from chronatlas.queries import maps
from tests.helpers import (
    assert_same_rows,
    closed_ring,
    read_folder_files,
    count_rows_per_partition,
    save,
    shape,
    square,
    read_parquet_rows,
    make_version,
)
from tests.model import geometry as model
from tests.model.borders import components


def test_locates_points_in_irregular_polygon_with_hole(spark):
    rng = random.Random(6)
    polar_coords = ((n * math.pi / 150, rng.uniform(20, 24)) for n in range(300))
    exterior_ring = closed_ring(
        *((round(r * math.cos(a)), round(r * math.sin(a))) for a, r in polar_coords)
    )
    polygons = {
        -1: shape("Polygon", [exterior_ring, square(-5, -5, 10)]),
        -2: shape("Polygon", [square(-1e7, -1e7, 1e7)]),
        -3: shape("MultiPolygon", [[square(0, 0, 1e-6)], [square(0, 0, 2)]]),
    }
    points = {
        pt_id: (rng.randint(-25, 25), rng.randint(-25, 25)) for pt_id in range(200)
    }
    points |= {200: (0, 0), 201: (5, 1)}
    geometries = polygons | {
        pt_id: shape("Point", coords) for pt_id, coords in points.items()
    }
    shapes_df = spark.createDataFrame(
        list(geometries.items()), "shape_id int, compact string"
    )
    assert sorted(containment.locate_points(shapes_df).collect()) == sorted(
        (pt_id, poly_id)
        for pt_id in points
        for poly_id in polygons
        if model.contains(polygons[poly_id], points[pt_id])
    )


def test_every_salted_join_spreads_skewed_cell_across_partitions(spark, monkeypatch):
    def salted_join_spy(*args):
        counts_per_join.append(
            count_rows_per_partition(joined_df := salted_join(*args))
        )
        return joined_df

    counts_per_join = []
    monkeypatch.setattr(containment, "salted_join", salted_join_spy)
    geometries = [
        shape("Polygon", [square(0.1 + n / 1e5, 0.1, 0.5)]) for n in range(40)
    ]
    geometries += [shape("Point", [0.2 + n / 1e5, 0.3]) for n in range(8000)]
    shapes_df = spark.createDataFrame(
        list(enumerate(geometries)), "shape_id int, compact string"
    )
    assert containment.locate_points(shapes_df).count() == 40 * 8000
    assert len(counts_per_join) == 4
    for counts in counts_per_join:
        assert max(counts) < sum(counts) / 2


def test_large_outline_is_written_as_single_geometry(spark, place, tmp_path):
    ring = closed_ring(*((n / 1000, n % 2 / 1000) for n in range(200_099)), (100, 50))
    split_index = len(ring) // 2
    children = [
        closed_ring(*ring[: split_index + 1], (100, 50)),
        closed_ring(*ring[split_index:-1]),
    ]
    source = [
        make_version(n, parent_name=parent, geometry=shape("Polygon", [child]))
        for n, (parent, child) in enumerate(zip("AAB", [*children, square(0, 0)]))
    ]
    save(tmp_path, "region_versions", source)
    maps.dissolve_to_parents(spark, str(tmp_path), place.uri)
    files = read_folder_files(place / "outline_files")
    outlines = {
        row["parent_name"]: files.pop(row["path"])
        for row in read_parquet_rows(place / "outlines")
    }
    assert not files and model.get_validation_status(outlines["B"].decode()) == "valid"
    segments = sorted(map(sorted, pairwise(ring)))
    assert json.loads(outlines["A"]) == {
        "type": "MultiLineString",
        "coordinates": segments,
    }
    assert len(segments) == 200_100


def test_overlay_uses_even_odd_rule_and_counts_overlaps_once(spark):
    geometries = [
        shape("Polygon", [square(0, 0, 4), square(1, 1)]),
        shape("Polygon", [closed_ring((0, 0), (2, 2), (2, 0), (0, 2))]),
        shape("MultiPolygon", [[square(3, 0, 2)], [square(3, 1, 2)[::-1]]]),
        shape("Polygon", [square(4, 0)]),
        shape("Polygon", [square(-46, -46, 100)]),
    ]
    shapes_df = spark.createDataFrame(
        [
            (n, "ARCADIA", "shire", n == 0, geojson)
            for n, geojson in enumerate(geometries)
        ],
        ["version_id", "country", "node_type_slug", "is_division", "compact"],
    )
    overlay_df = overlay(shapes_df).select("version_id", "common_area", "share")
    assert sorted(overlay_df.collect()) == [
        (1, 1.5, 0.75),
        (2, 3.0, 0.5),
        (4, 15.0, 0.0015),
    ]


def test_finds_ancestors_in_long_chain_ending_in_cycle(spark):
    parents = {n: n + 1 for n in range(39)} | {39: 30}
    edges_df = spark.createDataFrame(
        [(child, "shire", parent) for child, parent in parents.items()],
        "version_id bigint, node_type_slug string, parent_version_id bigint",
    )
    expected = [
        {
            "version_id": n,
            "ancestor_version_id": m,
            "distance": m - n if m > n else m - n + 10,
        }
        for n in parents
        for m in parents
        if m > n or 30 <= m < n
    ]
    assert_same_rows(find_ancestors(edges_df).drop("ancestor_slug", "is_top"), expected)
