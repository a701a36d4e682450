"""Point-in-polygon spatial join."""

from pyspark.sql import DataFrame

from chronatlas.functions import geojson, planar
from chronatlas.operators.geometry import explode_rings, with_positions
from chronatlas.plans.grid import (
    covering_cells,
    enclosing_cells,
    grid_level,
    levels_in_use,
)
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import lookup, salted_join
from chronatlas.plans.scratch import materialize

_EDGES_PER_BAND = 8


def locate_points(shapes: DataFrame) -> DataFrame:
    """Pair each Point shape (``site_id``) with every shape (``area_id``) whose polygon contains it.

    ``shapes`` must have ``shape_id`` and ``compact``. Points on a ring count as inside; points
    within a hole do not. Locations and geometries are deduplicated before testing.
    """
    sites = with_positions(
        shapes.filter(f"{geojson.geometry_type('compact')} = 'Point'")
    ).selectExpr("shape_id AS site_id", "positions[0].x AS x", "positions[0].y AS y")
    sites = materialize(sites)
    areas = shapes.filter(geojson.has_rings("compact")).selectExpr(
        "shape_id AS area_id", "compact", "unhex(sha2(compact, 256)) AS digest"
    )
    polygons = _build_polygon_index(areas.drop("area_id").dropDuplicates(["digest"]))
    point_matches = _join_points_to_polygons(
        sites.select("x", "y").distinct(), polygons
    )
    polygon_digests = polygons.select("polygon_id", "digest")
    # Use a string join key: Spark would reshuffle to normalize double keys and co-locate the salts.
    location_key = "concat_ws(' ', x, y) AS place"
    matches = (
        lookup(point_matches, polygon_digests, ["polygon_id"])
        .selectExpr(location_key, "digest")
        .distinct()
    )
    matched_sites = salted_join(
        sites.selectExpr("site_id", location_key), materialize(matches), ["place"]
    )
    site_digests = materialize(matched_sites.drop("place"))
    return salted_join(site_digests, areas.drop("compact"), ["digest"]).select(
        "site_id", "area_id"
    )


def _build_polygon_index(areas: DataFrame) -> DataFrame:
    """Return one row per polygon with its bounding box, ``edges`` and horizontal band count.

    The band count targets a few edges per band, and is reduced if tall edges would be replicated
    across too many bands.
    """
    polygons = summarize(
        explode_rings(areas),
        ["digest", "part_no"],
        f"flatten(collect_list({planar.segments('positions')})) AS edges",
    ).selectExpr("digest", "edges", *planar.bounding_box("edges.a"))
    total_edge_height = "aggregate(edges, 0D, (sum, e) -> sum + abs(e.b.y - e.a.y))"
    avg_crossings = (
        f"nanvl(try_divide({total_edge_height}, max_y - min_y), size(edges))"
    )
    return materialize(
        polygons.selectExpr(
            "*",
            "monotonically_increasing_id() AS polygon_id",
            f"{grid_level()} AS level",
            f"ceil(size(edges) / greatest({avg_crossings}, {_EDGES_PER_BAND})) AS n_bands",
        )
    )


def _band_index_expr(y: str) -> str:
    return f"coalesce(floor(try_divide({y} - min_y, max_y - min_y) * n_bands), 0)"


def _join_points_to_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Match points to bounding boxes on a grid, then ray cast against the edges in their band.

    A cell or band may contain many points and many boxes or edges, so both joins are salted.
    """
    bbox_cells = covering_cells(polygons.drop("edges", "digest"))
    point_cells = enclosing_cells(points, levels_in_use(polygons))
    candidates = materialize(
        salted_join(point_cells, bbox_cells, ["cell_x", "cell_y", "level"])
        .filter("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y")
        .selectExpr("x", "y", "polygon_id", f"{_band_index_expr('y')} AS band")
    )
    edges = polygons.selectExpr(
        "polygon_id", "min_y", "max_y", "n_bands", "inline(edges)"
    ).selectExpr(
        "polygon_id",
        "least(a, b) AS west",
        "greatest(a, b) AS east",
        f"explode(sequence({_band_index_expr('a.y')}, {_band_index_expr('b.y')})) AS band",
    )
    orientation = planar.cross_product("west", "east", "struct(x, y)")
    is_on_edge = f"{orientation} = 0 AND struct(x, y) BETWEEN west AND east"
    crosses_ray = (
        f"(west.y > y) != (east.y > y) AND ({orientation} > 0) = (east.y > west.y)"
    )
    containment = summarize(
        salted_join(candidates, edges, ["polygon_id", "band"]),
        ["x", "y", "polygon_id"],
        f"bool_or({is_on_edge}) OR count_if({crosses_ray}) % 2 = 1 AS inside",
    )
    return containment.filter("inside").drop("inside")
