"""Resolve parent links and ancestors for the regions of one map."""

from pyspark.sql import DataFrame

from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import lookup
from chronatlas.plans.scratch import persist_with_metric, store

# Columns needed to resolve parent links, in addition to ``version_id`` and ``country``.
NAMING_COLUMNS = ("name", "node_type_name", "parent_name", "parent_node_type_name")


def resolve_parents(regions: DataFrame) -> DataFrame:
    """Add ``status``, ``n_candidates`` and ``parent_version_id`` from each parent's name and type.

    ``status`` is 'root', 'orphan', 'resolved' or 'ambiguous'. Candidates are aggregated before the
    join, so duplicate names never cause row fan-out.
    """
    parent_candidates = summarize(
        regions.filter("name IS NOT NULL AND node_type_name IS NOT NULL"),
        ["name AS parent_name", "node_type_name AS parent_node_type_name", "country"],
        "count(*) AS n_named",
        "min(version_id) AS first_named",
        "max(version_id) AS last_named",
    )
    is_self_match = "name = parent_name AND node_type_name = parent_node_type_name"
    return (
        lookup(
            regions,
            parent_candidates,
            ["parent_name", "parent_node_type_name", "country"],
            "left",
        )
        .selectExpr(
            "*", f"coalesce(n_named, 0) - IF({is_self_match}, 1, 0) AS n_candidates"
        )
        .selectExpr(
            *regions.columns,
            """CASE WHEN parent_name IS NULL THEN 'root'
                    WHEN n_candidates = 0 THEN 'orphan'
                    WHEN n_candidates = 1 THEN 'resolved' ELSE 'ambiguous' END AS status""",
            "n_candidates",
            """IF(n_candidates = 1, IF(first_named = version_id, last_named, first_named), NULL)
               AS parent_version_id""",
        )
    )


def find_ancestors(resolved: DataFrame) -> DataFrame:
    """Return all ancestors of each version, with their ``distance``, slug and ``is_top`` flag.

    Computes the transitive closure by path doubling, so a chain of n links takes about log2(n)
    iterations. Only the shortest distance per pair is kept, which also ensures cycles terminate.
    """
    parent_links = store(
        resolved.select("version_id", "node_type_slug", "parent_version_id")
    )
    closure = parent_links.filter("parent_version_id IS NOT NULL").selectExpr(
        "version_id", "parent_version_id AS ancestor", "1 AS distance"
    )
    max_distance, frontier_size = 1, None
    while frontier_size != 0:
        next_hops = closure.selectExpr(
            "version_id AS via", "ancestor", f"distance + {max_distance} AS distance"
        )
        frontier = closure.filter(f"distance = {max_distance}").selectExpr(
            "version_id", "ancestor AS via"
        )
        extended_paths = (
            lookup(frontier, next_hops, ["via"])
            .filter("version_id != ancestor")
            .drop("via")
        )
        max_distance *= 2
        shortest_paths = summarize(
            closure.union(extended_paths),
            ["version_id", "ancestor"],
            "min(distance) AS distance",
        )
        closure, frontier_size = persist_with_metric(
            store, shortest_paths, f"count_if(distance = {max_distance})"
        )
    ancestor_attributes = parent_links.withColumnRenamed("version_id", "ancestor")
    return lookup(closure, ancestor_attributes, ["ancestor"]).selectExpr(
        "version_id",
        "ancestor AS ancestor_version_id",
        "node_type_slug AS ancestor_slug",
        "distance",
        "parent_version_id IS NULL AS is_top",
    )
