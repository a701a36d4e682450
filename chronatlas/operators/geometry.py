"""Row-level geometry validation, flattening, measurement and rounding. No operator shuffles."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from chronatlas.functions import geojson, planar
from chronatlas.functions.binding import let
from chronatlas.functions.plain_geometry import is_plainly_valid
from chronatlas.plans.tasks import evaluate_once, on_one_heap

# Decimal places for coordinates in simplified files, giving a precision of about one metre.
COARSE_DECIMALS = 5


def inspect_geometries(df: DataFrame) -> DataFrame:
    """Add the validation ``status`` of each ``geometry`` and, if 'valid', its ``compact`` JSON.

    The other statuses are 'missing', 'not_json', 'bad_type', 'bad_shape', 'short_path' and
    'open_ring'. The optional ``is_plain_geometry`` column flags prevalidated geometries and is
    dropped from the result.
    """
    is_plain = "is_plain_geometry" if "is_plain_geometry" in df.columns else "false"
    validation_expr = (
        f"inline(array({geojson.validate_geometry('geometry', is_plain)}))"
    )
    return df.selectExpr("*", validation_expr).drop("is_plain_geometry")


def with_plain_geometry_flag(df: DataFrame) -> DataFrame:
    """Add ``is_plain_geometry``, which enables the fast path in ``inspect_geometries``."""

    @arrow_udf("boolean")
    def is_plain(geometries: pa.Array) -> pa.Array:
        with on_one_heap():
            return pa.array(is_plainly_valid(geometries))

    return df.withColumn("is_plain_geometry", is_plain("geometry"))


def filter_valid_geometries(df: DataFrame) -> DataFrame:
    """Keep rows with a valid geometry, replacing ``geometry`` with its ``compact`` JSON."""
    return inspect_geometries(df).filter("status = 'valid'").drop("geometry", "status")


def validate_geometries(df: DataFrame) -> DataFrame:
    """Add ``status`` and, for a valid geometry, ``geometry_type``, ``n_positions``, ``in_range``.

    ``geometry`` is retained for invalid rows and set to null otherwise.
    """
    return with_bounds(inspect_geometries(df)).selectExpr(
        *df.drop("geometry").columns,
        "status",
        f"{geojson.geometry_type('compact')} AS geometry_type",
        "n_positions",
        f"{planar.BOX_IN_RANGE} AS in_range",
        "IF(status = 'valid', NULL, geometry) AS geometry",
    )


def normalize_geometries(df: DataFrame) -> DataFrame:
    """Replace ``geometry`` with its normalized JSON, or with null if it is missing or invalid."""
    inspected = inspect_geometries(df)
    return evaluate_once(inspected, geometry=geojson.normalize("compact")).select(
        *df.columns
    )


def with_paths(shapes: DataFrame) -> DataFrame:
    """Parse ``compact`` into a ``paths`` column, unless that column already exists."""
    if "paths" in shapes.columns:
        return shapes
    return evaluate_once(shapes, paths=geojson.read_paths("compact"))


def with_positions(shapes: DataFrame) -> DataFrame:
    """Add ``positions``, a flat array of all positions in ``compact``."""
    return evaluate_once(
        shapes, positions=f"flatten({geojson.read_paths('compact')}.positions)"
    )


def with_bounds(shapes: DataFrame) -> DataFrame:
    """Add ``n_positions`` and the bounding box (``min_x`` to ``max_y``) of ``compact``."""
    return with_positions(shapes).selectExpr(
        *shapes.columns,
        "bigint(array_size(positions)) AS n_positions",
        *planar.bounding_box("positions"),
    )


def to_bbox_centres(df: DataFrame) -> DataFrame:
    """Replace ``geometry`` with its bounding box centre, ``x`` and ``y``.

    Rows whose geometry is invalid or outside the longitude/latitude range are dropped.
    """
    passthrough_columns = [column for column in df.columns if column != "geometry"]
    return (
        with_bounds(filter_valid_geometries(df))
        .filter(planar.BOX_IN_RANGE)
        .selectExpr(
            *passthrough_columns, "(min_x + max_x) / 2 AS x", "(min_y + max_y) / 2 AS y"
        )
    )


def explode_paths(shapes: DataFrame) -> DataFrame:
    """Explode ``compact`` into one row per point, line or ring, with indices and ``positions``."""
    return shapes.selectExpr(
        "* EXCEPT (compact)", f"inline({geojson.read_paths('compact')})"
    )


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Like ``explode_paths``, for polygon rings only."""
    return explode_paths(shapes.filter(geojson.has_rings("compact"))).filter(
        geojson.is_ring("type")
    )


def explode_vertices(paths: DataFrame) -> DataFrame:
    """Explode ``positions`` into one row per vertex, with ``vertex_no``, ``x`` and ``y``."""
    return paths.selectExpr(
        "* EXCEPT (positions)", "posexplode(positions) AS (vertex_no, vertex)"
    ).selectExpr("* EXCEPT (vertex)", "vertex.x", "vertex.y")


def measure_shapes(shapes: DataFrame) -> DataFrame:
    """Replace ``compact`` with its bounding box, ``area``, ``length`` and ``n_rings``.

    Measurements are planar, in degree units.
    """
    rings = f"filter(paths, path -> {geojson.is_ring('path.type')})"
    signed_area = f"IF(path.ring_no = 0, 1, -1) * {planar.ring_area('path.positions')}"
    return with_paths(shapes).selectExpr(
        "* EXCEPT (compact, paths)",
        *planar.bounding_box("flatten(paths.positions)"),
        f"aggregate({rings}, 0D, (area, path) -> area + {signed_area}) AS area",
        f"aggregate(paths, 0D, (sum, path) -> sum + {planar.length('path.positions')}) AS length",
        f"bigint(size({rings})) AS n_rings",
    )


def reduce_precision(shapes: DataFrame, decimals: int = COARSE_DECIMALS) -> DataFrame:
    """Round ``compact`` to ``decimals``, dropping consecutive duplicates and degenerate paths.

    Returns ``geometry`` (null if no paths remain), ``positions_before`` and ``positions_after``.
    """
    deduped_positions = let(
        "coarse",
        planar.round_positions("path.positions", decimals),
        planar.drop_consecutive_duplicates("coarse"),
    )
    min_positions = f"""
        CASE WHEN {geojson.is_point("path.type")} THEN 1
             WHEN {geojson.is_ring("path.type")} THEN 4 ELSE 2 END"""
    valid_paths = f"""
        filter({geojson.map_positions(geojson.read_paths("compact"), deduped_positions)},
               path -> size(path.positions) >= {min_positions})"""
    reduced = evaluate_once(
        shapes,
        paths=let("surviving", valid_paths, geojson.drop_orphan_holes("surviving")),
    )
    return reduced.selectExpr(
        "* EXCEPT (compact, paths)",
        f"{geojson.write_paths('paths', geojson.is_collection('compact'))} AS geometry",
        f"{geojson.count_positions('compact')} AS positions_before",
        "bigint(size(flatten(paths.positions))) AS positions_after",
    )
