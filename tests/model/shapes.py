"""Reference model for the geometry, layer topology and year snapshot jobs."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tests.model import borders, geometry
from tests.model.slices import get_year_snapshot
from tests.model.tables import (
    LAYER_KEY,
    REGION_KEY,
    distinct,
    drop_nulls,
    group_by,
    select_columns,
    values,
)


def valid(rows):
    return [row for row in rows if geometry.parse(row["geometry"])]


def _texts(rows):
    return {row["version_id"]: row["geometry"] for row in valid(rows)}


def iter_layers(t):
    for rows in group_by(valid(drop_nulls(t.source, *LAYER_KEY)), *LAYER_KEY).values():
        yield select_columns(rows[0], *LAYER_KEY), _texts(rows)


@cache
def layer_borders(t):
    return [
        (layer, borders.Borders(geometries)) for layer, geometries in iter_layers(t)
    ]


def _position_columns(prefix, position):
    return {f"{prefix}x": position[0], f"{prefix}y": position[1]}


def _build_change_row(id_, before, after):
    counts = (len(geometry.get_positions(text)) for text in (before, after))
    return {"version_id": id_, "geometry": after} | dict(
        zip(("positions_before", "positions_after"), counts)
    )


def validate_geometries(t):
    for row in t.source:
        text = row["geometry"]
        parsed = geometry.parse(row["geometry"])
        yield {
            "version_id": row["version_id"],
            "status": geometry.get_validation_status(text),
            "geometry_type": parsed and parsed["type"],
            "n_positions": parsed and len(geometry.get_positions(text)),
            "in_range": parsed and geometry.in_range(text),
        }


def normalize_geometries(t):
    return [
        select_columns(r, "version_id") | {"geometry": geometry.normal(r["geometry"])}
        for r in t.source
    ]


def reduce_precision(t):
    return [
        _build_change_row(id_, text, geometry.reduce_geometry_precision(text))
        for id_, text in _texts(t.source).items()
    ]


def geometry_vertices(t):
    for id_, text in _texts(t.source).items():
        for part_no, ring_no, kind, path in geometry.paths(text):
            path_columns = {
                "version_id": id_,
                "part_no": part_no,
                "ring_no": ring_no,
                "kind": kind,
            }
            for vertex_no, position in enumerate(path):
                yield path_columns | {"vertex_no": vertex_no} | _position_columns(
                    "", position
                )


def region_measures(t):
    for id_, text in _texts(t.source).items():
        measures = {"area": geometry.area(text), "length": geometry.length(text)}
        yield {
            "version_id": id_,
            "n_rings": len(geometry.get_rings(text)),
        } | geometry.bounding_box(text) | measures


def duplicate_geometries(t):
    def get_shape_key(text):
        elements = (
            p if k == "point" else geometry.get_segments(p)
            for *_, k, p in geometry.paths(text)
        )
        return frozenset().union(*elements) or None

    rows = [
        r | {"shape": get_shape_key(r["geometry"])}
        for r in drop_nulls(t.source, "country", "region_id")
    ]
    for group in group_by(drop_nulls(rows, "shape"), "country", "shape").values():
        counts = {
            "first_version_id": min(row["version_id"] for row in group),
            "n_versions": len(group),
            "n_regions": distinct(group, "region_id"),
        }
        if counts["n_regions"] > 1:
            yield from (
                select_columns(row, "version_id", "country", "region_id") | counts
                for row in group
            )


def ring_self_crossings(t):
    for id_, text in _texts(t.source).items():
        for part_no, ring_no, ring in geometry.get_rings(text):
            if crossings := geometry.find_self_crossings(ring):
                crossing_stats = {
                    "n_crossings": len(crossings),
                    "first_segment": min(crossings)[0],
                }
                yield {
                    "version_id": id_,
                    "part_no": part_no,
                    "ring_no": ring_no,
                } | crossing_stats


def snap_vertices(t):
    for layer, geometries in iter_layers(t):
        position_counts = borders.count_border_positions(geometries)
        for position, target in borders.build_snap_mapping(geometries).items():
            snap_columns = _position_columns("", position) | _position_columns(
                "snapped_", target
            )
            yield layer | snap_columns | {"n_uses": position_counts[position]}


def snap_by_distance(t):
    for layer, geometries in iter_layers(t):
        positions = sorted(borders.count_border_positions(geometries))
        edges = [
            (a, b)
            for i, a in enumerate(positions)
            for b in positions[i + 1 : bisect_right(positions, (a[0] + 1e-6, math.inf))]
            if math.dist(a, b) < 5e-7
        ]
        for cluster in borders.components({p for edge in edges for p in edge}, edges):
            cluster_columns = (
                layer
                | _position_columns("snapped_", min(cluster))
                | {"cluster_size": len(cluster)}
            )
            yield from (
                cluster_columns | _position_columns("", position)
                for position in cluster
            )


def border_junctions(t):
    for layer, topology in layer_borders(t):
        for position in topology.junctions:
            ids = topology.visitors[position]
            yield layer | _position_columns("", position) | {
                "n_visits": len(ids),
                "n_versions": len(set(ids)),
            }


def _summarize_arc(arc):
    return (
        _position_columns("start_", arc[0])
        | _position_columns("end_", arc[-1])
        | {"n_positions": len(arc)}
    )


def cut_arcs(t):
    for _, topology in layer_borders(t):
        for *arc_key, arc in topology.arcs:
            key_columns = dict(
                zip(("version_id", "part_no", "ring_no", "arc_no"), arc_key)
            )
            yield key_columns | _summarize_arc(arc)


def shared_arcs(t):
    for layer, topology in layer_borders(t):
        for arc, ids in topology.users.items():
            counts = {"n_uses": len(ids), "n_versions": len(set(ids))}
            yield layer | _summarize_arc(arc) | _position_columns(
                "next_", arc[1]
            ) | counts


def vertex_effective_areas(t):
    return [
        layer | row for layer, topology in layer_borders(t) for row in topology.ranked
    ]


def retention_thresholds(t):
    for layer, topology in layer_borders(t):
        if topology.ranked:
            counts = {
                "n_removable": len(topology.ranked),
                "n_retained": len(topology.retained(1)),
            }
            yield layer | counts | {"threshold": topology.threshold(1)}


def simplify_layers(t):
    for _, topology in layer_borders(t):
        for id_, text in topology.simplified(1).items():
            yield _build_change_row(id_, topology.shapes[id_], text)


def simplification_loss(t):
    for layer, topology in layer_borders(t):
        original = [geometry.normal(text) for text in topology.shapes.values()]
        simplified = list(topology.simplified(1).values())
        areas = [
            (geometry.area(a), geometry.area(b)) for a, b in zip(original, simplified)
        ]
        yield layer | {
            "n_geometries": len(original),
            "positions_before": _count_positions(original),
            "positions_after": _count_positions(simplified),
            "rings_lost": sum(
                len(geometry.get_rings(a)) - len(geometry.get_rings(b))
                for a, b in zip(original, simplified)
            ),
            "area_before": sum(a for a, _ in areas),
            "area_after": sum(b for _, b in areas),
            "n_distorted": sum(a >= 1e-9 and abs(a - b) > a / 10 for a, b in areas),
        }


def _count_positions(texts):
    return sum(len(geometry.get_positions(text)) for text in texts)


def simplify_to_budget(t):
    for layer, geometries in iter_layers(t):
        geometries = {id_: geometry.normal(text) for id_, text in geometries.items()}
        sizes = [sum(map(len, geometries.values()))]
        budget = 200 * len(geometries)
        made_progress = True
        while sizes[-1] > budget and made_progress and len(sizes) <= 5:
            previous, geometries = geometries, borders.Borders(geometries).simplified(
                50
            )
            made_progress = _count_positions(geometries.values()) < _count_positions(
                previous.values()
            )
            sizes.append(sum(map(len, geometries.values())))
        yield layer | {
            "n_geometries": len(geometries),
            "bytes_before": sizes[0],
            "bytes_after": sizes[-1],
            "passes": len(sizes) - 1,
            "fits": sizes[-1] <= budget,
        }


def regions_as_of_year(t):
    columns = (
        "version_id",
        *REGION_KEY,
        "name",
        "biome",
        "parent_name",
        "slice_start",
        "slice_end",
    )
    for row in get_year_snapshot(t.source):
        yield select_columns(row, *columns) | {
            "geometry": geometry.normal(row["geometry"])
        }


def resolve_parents(t):
    regions = get_year_snapshot(t.source)
    regions_by_name = group_by(
        drop_nulls(regions, "name", "node_type_name"),
        "country",
        "name",
        "node_type_name",
    )
    for row in regions:
        candidates = regions_by_name.get(
            values(row, ("country", "parent_name", "parent_node_type_name")), []
        )
        ids = [
            candidate["version_id"] for candidate in candidates if candidate is not row
        ]
        status = ("orphan", "resolved", "ambiguous")[min(len(ids), 2)]
        yield {
            "version_id": row["version_id"],
            "status": "root" if row["parent_name"] is None else status,
            "n_candidates": len(ids),
            "parent_version_id": ids[0] if len(ids) == 1 else None,
        }


def region_ancestry(t):
    parents = {
        row["version_id"]: row["parent_version_id"] for row in resolve_parents(t)
    }
    slugs = {row["version_id"]: row["node_type_slug"] for row in t.source}
    for id_ in parents:
        chain = [id_]
        while parents[chain[-1]] not in (None, *chain):
            chain.append(parents[chain[-1]])
            yield {
                "version_id": id_,
                "ancestor_version_id": chain[-1],
                "ancestor_slug": slugs[chain[-1]],
                "distance": len(chain) - 1,
                "is_top": parents[chain[-1]] is None,
            }


def _iter_polygon_regions(t):
    for row in get_year_snapshot(t.source):
        if rings := geometry.get_rings(row["geometry"]):
            yield row | {
                "segments": [
                    s for *_, ring in rings for s in geometry.get_segments(ring)
                ]
            }


def region_adjacency(t):
    for rows in group_by(_iter_polygon_regions(t), *LAYER_KEY).values():
        ids_by_segment = defaultdict(set)
        shared_lengths = defaultdict(list)
        for row in rows:
            for segment in row["segments"]:
                ids_by_segment[segment].add(row["version_id"])
        for segment, ids in ids_by_segment.items():
            for pair in combinations(sorted(ids), 2):
                shared_lengths[pair].append(math.dist(*segment))
        for (a, b), lengths in shared_lengths.items():
            border_stats = {"n_segments": len(lengths), "shared_length": sum(lengths)}
            yield select_columns(rows[0], *LAYER_KEY) | {
                "version_a": a,
                "version_b": b,
            } | border_stats


def contiguous_blocks(t):
    rows = {
        row["version_id"]: select_columns(row, "version_id", *LAYER_KEY)
        for row in _iter_polygon_regions(t)
    }
    edges = [(pair["version_a"], pair["version_b"]) for pair in region_adjacency(t)]
    for block in borders.components(rows, edges):
        block_columns = {"block_version_id": min(block), "block_size": len(block)}
        yield from (rows[id_] | block_columns for id_ in block)


def dissolve_to_parents(t):
    key = (*LAYER_KEY, "parent_node_type_name", "parent_name")
    for rows in group_by(
        drop_nulls(_iter_polygon_regions(t), "parent_name"), *key
    ).values():
        segment_counts = Counter(segment for row in rows for segment in row["segments"])
        outline = [segment for segment, count in segment_counts.items() if count % 2]
        yield select_columns(rows[0], *key) | {
            "n_children": len(rows),
            "n_outline_segments": len(outline),
            "n_inner_segments": len(segment_counts) - len(outline),
            "outline_length": sum(math.dist(*segment) for segment in outline),
        }


def locate_points(t):
    regions = valid(get_year_snapshot(t.source))
    sites = sorted(
        (geometry.get_positions(row["geometry"])[0], row["version_id"], row["country"])
        for row in regions
        if geometry.parse(row["geometry"])["type"] == "Point"
    )
    for area in regions:
        bbox = geometry.bounding_box(area["geometry"])
        start = bisect_left(sites, bbox["min_x"], key=lambda site: site[0][0])
        end = bisect_right(sites, bbox["max_x"], key=lambda site: site[0][0])
        for position, id_, country in sites[start:end]:
            in_bbox = bbox["min_y"] <= position[1] <= bbox["max_y"]
            if in_bbox and geometry.contains(area["geometry"], position):
                yield {
                    "site_version_id": id_,
                    "area_version_id": area["version_id"],
                    "area_slug": area["node_type_slug"],
                    "same_country": country == area["country"],
                }


def overlay_divisions(t):
    regions = [
        row | geometry.bounding_box(row["geometry"])
        for row in valid(get_year_snapshot(t.source))
        if geometry.in_range(row["geometry"]) and geometry.get_rings(row["geometry"])
    ]
    divisions = group_by(drop_nulls(regions, "level"), "country")
    for holding in (row for row in regions if row["level"] is None):
        if (total_area := geometry.intersection_area(holding["geometry"])) < 1e-15:
            continue
        for division in divisions.get((holding["country"],), []):
            is_disjoint = any(
                a[f"max_{axis}"] <= b[f"min_{axis}"]
                for a, b in ((holding, division), (division, holding))
                for axis in "xy"
            )
            area = (
                0
                if is_disjoint
                else geometry.intersection_area(
                    holding["geometry"], division["geometry"]
                )
            )
            if area >= total_area / 1000:
                yield {
                    "version_id": holding["version_id"],
                    "division_version_id": division["version_id"],
                    "division_slug": division["node_type_slug"],
                    "common_area": area,
                    "share": area / total_area,
                }
