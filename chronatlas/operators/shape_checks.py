"""Geometry quality checks and profiling. All inputs need a ``compact`` geometry text column."""

from pyspark.sql import DataFrame

from chronatlas.functions import geojson, json_text, planar
from chronatlas.functions.binding import let
from chronatlas.functions.crossings import self_crossings
from chronatlas.operators.geometry import explode_rings, with_positions
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import lookup
from chronatlas.plans.scratch import materialize
from chronatlas.plans.tasks import evaluate_once
from chronatlas.schemas import LAYER_KEYS

# A HyperLogLog sketch with 2**14 buckets estimates distinct counts to within about 1%.
_SKETCH_BITS = 14
# Inverse of the relative rank error of approximate quantiles.
_QUANTILE_ACCURACY = 1000


def find_duplicate_shapes(shapes: DataFrame) -> DataFrame:
    """Return versions whose shape also appears under another region id in the same country.

    Shapes are compared as sets of points and undirected segments, ignoring text formatting,
    direction and starting point. Only the digest of each shape is shuffled.
    """
    pieces_expr = f"""
        IF({geojson.is_point("path.type")}, array(path.positions),
           transform(filter({planar.segments("path.positions")}, s -> s.a != s.b),
                     s -> array(least(s.a, s.b), greatest(s.a, s.b))))"""
    sorted_expr = f"sort_array(flatten(transform({geojson.read_paths('compact')}, path -> {pieces_expr})))"
    digests = materialize(
        evaluate_once(
            shapes,
            pieces=let(
                "sorted", sorted_expr, planar.drop_consecutive_duplicates("sorted")
            ),
        )
        .filter("size(pieces) > 0")
        .selectExpr(
            "version_id",
            "country",
            "region_id",
            f"{json_text.digest('pieces')} AS shape",
        )
    )
    shape_counts = summarize(
        digests,
        ["shape", "country"],
        "min(version_id) AS first_version_id",
        "count(*) AS n_versions",
        "count(DISTINCT region_id) AS n_regions",
    )
    return lookup(
        digests, shape_counts.filter("n_regions > 1"), ["shape", "country"]
    ).drop("shape")


def find_self_intersecting_rings(shapes: DataFrame) -> DataFrame:
    """Return rings that self-intersect at nine decimals, with ``n_crossings``, ``first_segment``."""
    rings = evaluate_once(
        explode_rings(shapes),
        positions=planar.round_positions("positions", geojson.DECIMALS),
    )
    checked_rings = evaluate_once(
        rings.withColumn("found", self_crossings("positions")), found="found"
    )
    return checked_rings.selectExpr(
        "* EXCEPT (member_no, type, positions, found)", "found.*"
    ).filter("n_crossings > 0")


def profile_layers(shapes: DataFrame) -> DataFrame:
    """Compute exact totals, approximate distinct positions and geometry size quantiles per layer."""
    vertices = (
        with_positions(shapes)
        .selectExpr(*LAYER_KEYS, "positions", "bigint(size(positions)) AS weight")
        .selectExpr(
            *LAYER_KEYS, "weight", "posexplode(positions) AS (vertex_no, vertex)"
        )
    )
    geometry_size_expr = "IF(vertex_no = 0, weight, NULL)"
    quantiles_expr = f"percentile_approx({geometry_size_expr}, array(0.5, 0.99), {_QUANTILE_ACCURACY})"
    sketch_expr = f"hll_sketch_agg(xxhash64(vertex), {_SKETCH_BITS})"
    return summarize(
        vertices,
        LAYER_KEYS,
        "count_if(vertex_no = 0) AS n_geometries",
        "count(*) AS n_positions",
        f"hll_sketch_estimate({sketch_expr}) AS distinct_positions",
        f"{quantiles_expr}[0] AS median_positions",
        f"{quantiles_expr}[1] AS p99_positions",
    )
