"""Derive adjacency, contiguous blocks and outlines from shared ring segments.

Most operators take *rings*: one row per ring with ``version_id``, the layer keys and ``positions``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronatlas.functions import geojson, planar
from chronatlas.operators.geometry import explode_rings
from chronatlas.plans.components import connected_components
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import broadcast_if_small, join_on, lookup, salted_join
from chronatlas.plans.scratch import materialize
from chronatlas.schemas import LAYER_KEYS

SEGMENT_COLUMNS = ("ax", "ay", "bx", "by")
SEGMENT_LENGTH = "hypot(bx - ax, by - ay)"


def explode_ring_segments(rings: DataFrame) -> DataFrame:
    """Explode ``positions`` into one row per segment of non-zero length, with sorted endpoints."""
    return (
        rings.selectExpr(
            "* EXCEPT (positions)", f"inline({planar.segments('positions')})"
        )
        .filter("a != b")
        .selectExpr(
            "* EXCEPT (a, b)",
            "least(a, b).x AS ax",
            "least(a, b).y AS ay",
            "greatest(a, b).x AS bx",
            "greatest(a, b).y AS by",
        )
    )


def _find_shared_segments(rings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the shared segments that occur exactly twice, and those that occur more often.

    Nearly every border has two sides, so one aggregation finds its ``version_a`` and ``version_b``.
    Only the more frequent segments get a row per occurrence, with its ``version_id`` and the
    segment's minimum version id as ``version_a``.
    """
    segment_keys = [*SEGMENT_COLUMNS, *LAYER_KEYS]
    segments = explode_ring_segments(
        rings.select("version_id", *LAYER_KEYS, "positions")
    )
    shared_segments = materialize(
        summarize(
            segments,
            segment_keys,
            "count(*) AS n_uses",
            "min(version_id) AS version_a",
            "max(version_id) AS version_b",
        ).filter("version_a < version_b")
    )
    frequent_segments = broadcast_if_small(
        shared_segments.filter("n_uses > 2").select(*segment_keys, "version_a")
    )
    return shared_segments.filter("n_uses = 2").drop("n_uses"), lookup(
        segments, frequent_segments, segment_keys
    )


def compute_adjacency(shapes: DataFrame) -> DataFrame:
    """Return adjacent version pairs per layer, with the count and length of their shared segments.

    ``shapes`` contains versions with their ``compact`` JSON. Geometries are deduplicated before
    borders are computed, and the result is then expanded to include the duplicates.
    """
    dedup_keys = ["digest", *LAYER_KEYS]
    hashed = materialize(
        shapes.filter(geojson.has_rings("compact")).selectExpr(
            "*", "sha2(compact, 256) AS digest"
        )
    )
    distinct_shapes = summarize(
        hashed,
        dedup_keys,
        "min(version_id) AS version_id",
        "first(compact) AS compact",
        "count(*) > 1 AS is_copied",
    )
    rings = materialize(explode_rings(distinct_shapes))
    duplicate_shape_segments = explode_ring_segments(
        rings.filter("is_copied").select("version_id", *LAYER_KEYS, "positions")
    )
    self_pairs = duplicate_shape_segments.distinct().selectExpr(
        *SEGMENT_COLUMNS,
        *LAYER_KEYS,
        "version_id AS version_a",
        "version_id AS version_b",
    )
    borders = summarize(
        _get_segment_version_pairs(rings).unionByName(self_pairs),
        ["version_a", "version_b", *LAYER_KEYS],
        "count(*) AS n_segments",
        f"sum({SEGMENT_LENGTH}) AS shared_length",
    )

    canonical_ids = summarize(hashed, dedup_keys, "min(version_id) AS original")
    id_mapping = lookup(hashed, canonical_ids, dedup_keys)
    ids_a, ids_b = (
        id_mapping.selectExpr(f"original AS version_{side}", f"version_id AS {side}")
        for side in "ab"
    )
    pairs = salted_join(
        materialize(lookup(ids_a, borders, ["version_a"])), ids_b, ["version_b"]
    )
    return pairs.filter("version_a < version_b OR a < b").selectExpr(
        "least(a, b) AS version_a", "greatest(a, b) AS version_b", *borders.columns[2:]
    )


def _get_segment_version_pairs(rings: DataFrame) -> DataFrame:
    """Return one row per segment and pair of versions sharing it (``version_a < version_b``)."""
    segment_keys = [*SEGMENT_COLUMNS, *LAYER_KEYS]
    two_sided, multi_sided = _find_shared_segments(rings)
    multi_sided = materialize(
        multi_sided.select(*segment_keys, "version_id").distinct()
    )
    join_sides = (
        multi_sided.withColumnRenamed("version_id", f"version_{side}") for side in "ab"
    )
    return two_sided.unionByName(
        salted_join(*join_sides, segment_keys).filter("version_a < version_b")
    )


def find_contiguous_blocks(rings: DataFrame) -> DataFrame:
    """Label each version with the minimum version id and size of its block.

    A block is a connected component of the shared-border graph. Versions sharing a segment are
    linked only to the one with the minimum id, rather than pairwise.
    """
    two_sided, multi_sided = _find_shared_segments(rings)
    subgraph_key = f"xxhash64({', '.join(LAYER_KEYS)}) AS island"
    edges = two_sided.selectExpr(
        subgraph_key, "version_a AS a", "version_b AS b"
    ).union(multi_sided.selectExpr(subgraph_key, "version_a AS a", "version_id AS b"))
    labels = connected_components(edges).withColumnRenamed("node", "version_id")
    versions = rings.select("version_id", *LAYER_KEYS).distinct()
    labelled = join_on(versions, labels, ["version_id"], "left")
    members = materialize(
        labelled.selectExpr(
            "version_id", *LAYER_KEYS, "coalesce(component, version_id) AS block"
        )
    )
    blocks = summarize(
        members,
        ["block"],
        "min(version_id) AS block_version_id",
        "count(*) AS block_size",
    )
    return lookup(members, blocks, ["block"]).drop("block")


def dissolve(rings: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each group's distinct segments, flagging those with an odd count as ``on_outline``."""
    segments = explode_ring_segments(rings.select(*group_keys, "positions"))
    return summarize(
        segments, [*SEGMENT_COLUMNS, *group_keys], "count(*) % 2 = 1 AS on_outline"
    )


def summarize_outlines(
    rings: DataFrame, dissolved: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the version count (``n_children``), segment counts and outline length per group."""
    children = rings.select(*group_keys, "version_id").distinct()
    return summarize(
        dissolved.unionByName(children, allowMissingColumns=True),
        group_keys,
        "count(version_id) AS n_children",
        "count_if(on_outline) AS n_outline_segments",
        "count_if(NOT on_outline) AS n_inner_segments",
        f"sum(IF(on_outline, {SEGMENT_LENGTH}, 0D)) AS outline_length",
    )
