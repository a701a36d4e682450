"""Apportion the area of holdings (leases, parcels and zones) among the divisions they overlap."""

from pyspark.sql import DataFrame

from chronatlas.functions import geojson, planar
from chronatlas.functions.ground import common_area, compute_footprint
from chronatlas.plans import grid
from chronatlas.plans.joins import lookup, salted_join
from chronatlas.plans.scratch import materialize, store
from chronatlas.plans.tasks import across_cluster, evaluate_once

MIN_SHARE = 0.001
_BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")


def overlay(shapes: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Intersect each holding with its country's divisions, returning ``common_area`` and ``share``.

    ``shapes`` must have ``version_id``, the layer keys, ``is_division`` and ``compact``. Shapes
    outside the longitude/latitude range are dropped. Areas are planar. Overlaps below ``min_share``
    of the holding's area, such as slivers along a shared border, are filtered out.
    """
    parsed = evaluate_once(
        across_cluster(shapes.filter(geojson.has_rings("compact")), "version_id"),
        paths=geojson.read_paths("compact"),
    )
    shapes_with_bbox = parsed.selectExpr(
        "*",
        *planar.bounding_box("flatten(paths.positions)"),
        f"filter(paths, path -> {geojson.is_ring('path.type')}) AS rings",
    ).filter(planar.BOX_IN_RANGE)
    shapes_with_footprint = shapes_with_bbox.withColumn(
        "ground", compute_footprint("rings")
    )
    footprints = store(
        shapes_with_footprint.selectExpr(
            "* EXCEPT (compact, paths, rings, ground)", "ground.*"
        )
    )
    holdings = footprints.filter(
        f"NOT is_division AND area >= {planar.NEGLIGIBLE_AREA}"
    )
    divisions = footprints.filter("is_division")

    # Join division edges last to avoid shuffling them once per holding.
    candidate_pairs = materialize(_join_overlapping_bboxes(holdings, divisions))
    pairs_with_edges = salted_join(
        lookup(
            candidate_pairs,
            holdings.select("version_id", "edges", "area"),
            ["version_id"],
        ),
        divisions.selectExpr(
            "version_id AS division_version_id",
            "node_type_slug AS division_slug",
            "edges AS rim",
        ),
        ["division_version_id"],
    )
    id_columns = ("version_id", "division_version_id", "division_slug")
    areas = materialize(
        pairs_with_edges.select(
            *id_columns, common_area("edges", "rim").alias("common"), "area"
        )
    )
    shares = areas.selectExpr(
        *id_columns, "common AS common_area", "common / area AS share"
    )
    return shares.filter(shares.share >= min_share)


def _join_overlapping_bboxes(holdings: DataFrame, divisions: DataFrame) -> DataFrame:
    """Find overlapping bounding boxes by joining on cells at the coarser of their grid levels."""
    holding_bboxes, division_bboxes = (
        df.selectExpr(
            "version_id", "country", *_BBOX_COLUMNS, f"{grid.grid_level()} AS level"
        )
        for df in (holdings, divisions)
    )
    join_keys = ["cell_x", "cell_y", "level", "host", "country"]

    def assign_cells(
        bboxes: DataFrame, other_bboxes: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        other_levels = ", ".join(map(str, grid.levels_in_use(other_bboxes)))
        at_other_levels = bboxes.withColumnRenamed("level", "own").selectExpr(
            "*",
            f"explode(CAST(array({other_levels}) AS array<int>)) AS level",
            f"'{other_side}' AS host",
        )
        at_own_level = bboxes.selectExpr("*", f"'{side}' AS host")
        bbox_cells = grid.covering_cells(
            at_own_level.union(at_other_levels.filter("level >= own").drop("own"))
        )
        return bbox_cells.selectExpr(
            *join_keys, f"struct(version_id, {', '.join(_BBOX_COLUMNS)}) AS {side}"
        )

    bboxes_overlap = " AND ".join(
        f"a.min_{axis} < b.max_{axis} AND b.min_{axis} < a.max_{axis}" for axis in "xy"
    )
    matches = salted_join(
        assign_cells(holding_bboxes, division_bboxes, "a", "b"),
        assign_cells(division_bboxes, holding_bboxes, "b", "a"),
        join_keys,
    ).filter(bboxes_overlap)
    return matches.selectExpr(
        "a.version_id", "b.version_id AS division_version_id"
    ).distinct()
