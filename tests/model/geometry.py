"""Reference implementations of operations on individual GeoJSON geometries."""

import json
import math
from bisect import bisect_right
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from functools import cache
from itertools import combinations, pairwise

COORDINATE_DEPTHS = {
    "Point": 0,
    "MultiPoint": 1,
    "LineString": 1,
    "MultiLineString": 2,
    "Polygon": 2,
    "MultiPolygon": 3,
}
GEOMETRY_COLLECTION = "GeometryCollection"
_HIGH_PRECISION_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        return None


def get_path_kind(geometry_type):
    return (
        "point"
        if "Point" in geometry_type
        else "line" if "Line" in geometry_type else "ring"
    )


def _is_coordinate_array(value, depth):
    if not isinstance(value, list) or not value:
        return False
    if depth:
        return all(_is_coordinate_array(item, depth - 1) for item in value)
    all_finite = all(
        type(n) in (int, float) and math.isfinite(float(str(n))) for n in value
    )
    return all_finite and len(value) in (2, 3)


def get_parts(geom):
    """Split a non-collection geometry into nested lists of parts, paths and positions."""
    geometry_type = geom["type"]
    coordinates = geom["coordinates"]
    parts = coordinates if geometry_type.startswith("Multi") else [coordinates]
    to_paths = {
        "point": lambda part: [[part]],
        "line": lambda part: [part],
        "ring": list,
    }
    return [to_paths[get_path_kind(geometry_type)](part) for part in parts]


def _get_simple_geometry_status(value):
    if not isinstance(value, dict) or value.get("type") not in list(COORDINATE_DEPTHS):
        return "bad_type"
    if not _is_coordinate_array(
        value.get("coordinates"), COORDINATE_DEPTHS[value["type"]]
    ):
        return "bad_shape"
    kind = get_path_kind(value["type"])
    all_paths = [path for part in get_parts(value) for path in part]
    if any(len(path) < {"point": 1, "line": 2, "ring": 4}[kind] for path in all_paths):
        return "short_path"
    if kind == "ring" and any(
        _to_xy(path[0]) != _to_xy(path[-1]) for path in all_paths
    ):
        return "open_ring"
    return "valid"


def get_validation_status(text):
    if text is None:
        return "missing"
    value = parse_strict_json(text)
    if not isinstance(value, dict):
        return "not_json"
    if value.get("type") != GEOMETRY_COLLECTION:
        return _get_simple_geometry_status(value)
    members = value.get("geometries")
    is_valid = isinstance(members, list) and {
        _get_simple_geometry_status(m) for m in members
    } == {"valid"}
    return "valid" if is_valid else "bad_shape"


@cache
def parse(text):
    return json.loads(text) if get_validation_status(text) == "valid" else None


def get_members(value):
    return value["geometries"] if value["type"] == GEOMETRY_COLLECTION else [value]


def _to_xy(position):
    return float(position[0]) + 0.0, float(position[1]) + 0.0


@cache
def paths(text):
    """Return (part_no, ring_no, kind, positions) per path, or [] if the geometry is invalid."""
    if parse(text) is None:
        return []
    parts = [
        (m["type"], part) for m in get_members(parse(text)) for part in get_parts(m)
    ]
    return [
        (
            part_no,
            ring_no,
            get_path_kind(geometry_type),
            [_to_xy(position) for position in path],
        )
        for part_no, (geometry_type, part) in enumerate(parts)
        for ring_no, path in enumerate(part)
    ]


def get_positions(text):
    return [position for *_, path in paths(text) for position in path]


def get_rings(text):
    return [
        (part_no, ring_no, path)
        for part_no, ring_no, kind, path in paths(text)
        if kind == "ring"
    ]


def bounding_box(text):
    xs, ys = zip(*get_positions(text))
    return {"min_x": min(xs), "min_y": min(ys), "max_x": max(xs), "max_y": max(ys)}


def centre(text):
    bounds = bounding_box(text)
    return (bounds["min_x"] + bounds["max_x"]) / 2, (
        bounds["min_y"] + bounds["max_y"]
    ) / 2


def in_range(text):
    return bool(parse(text)) and all(
        abs(x) <= 180 and abs(y) <= 90 for x, y in get_positions(text)
    )


def round_to_decimal(number, decimals):
    return _HIGH_PRECISION_CONTEXT.quantize(
        Decimal(repr(float(number))), Decimal(1).scaleb(-decimals)
    )


def round_position(position, decimals):
    return tuple(float(round_to_decimal(number, decimals)) + 0.0 for number in position)


def _format_number(value):
    if isinstance(value, (list, tuple)):
        return f"[{','.join(map(_format_number, value))}]"
    text = f"{round_to_decimal(value, 9):f}".rstrip("0").rstrip(".")
    return "0" if text == "-0" else text


def write(value):
    if value["type"] == GEOMETRY_COLLECTION:
        members = ",".join(map(write, value["geometries"]))
        return f'{{"type":"{GEOMETRY_COLLECTION}","geometries":[{members}]}}'
    return f'{{"type":"{value["type"]}","coordinates":{_format_number(value["coordinates"])}}}'


@cache
def normal(text):
    return write(parse(text)) if parse(text) else None


def replace_paths(text, new_paths):
    """Return normalized GeoJSON with each path replaced by ``new_paths[part_no, ring_no]``.

    Paths missing from ``new_paths`` are dropped.
    """
    members, part_no = [], 0
    for member in get_members(parse(text)):
        parts = []
        for part in get_parts(member):
            part_paths = [
                new_paths[part_no, n]
                for n in range(len(part))
                if (part_no, n) in new_paths
            ]
            if (part_no, 0) in new_paths:
                coordinates_by_kind = {
                    "point": part_paths[0][0],
                    "line": part_paths[0],
                    "ring": part_paths,
                }
                parts.append(coordinates_by_kind[get_path_kind(member["type"])])
            part_no += 1
        if parts:
            coordinates = parts if member["type"].startswith("Multi") else parts[0]
            members.append({"type": member["type"], "coordinates": coordinates})
    if not members:
        return None
    collection = {"type": GEOMETRY_COLLECTION, "geometries": members}
    return write(
        collection if parse(text)["type"] == GEOMETRY_COLLECTION else members[0]
    )


def drop_consecutive_duplicates(path):
    return [p for i, p in enumerate(path) if i == 0 or p != path[i - 1]]


def reduce_geometry_precision(text):
    new_paths = {}
    for part_no, ring_no, kind, path in paths(text):
        rounded_path = drop_consecutive_duplicates(
            [round_position(position, 5) for position in path]
        )
        if len(rounded_path) >= {"point": 1, "line": 2, "ring": 4}[kind]:
            new_paths[part_no, ring_no] = rounded_path
    return replace_paths(text, new_paths)


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _to_fractions(path):
    return [tuple(map(Fraction, position)) for position in path]


def ring_area(ring):
    value = float(
        abs(sum(cross_product((0, 0), a, b) for a, b in pairwise(_to_fractions(ring))))
        / 2
    )
    return value if value >= 1e-15 else 0.0


@cache
def area(text):
    return sum(
        (
            (-1 if ring_no else 1) * ring_area(ring)
            for _, ring_no, ring in get_rings(text)
        ),
        0.0,
    )


def length(text):
    return sum(
        (math.dist(a, b) for *_, path in paths(text) for a, b in pairwise(path)), 0.0
    )


def get_segments(path):
    return [(min(a, b), max(a, b)) for a, b in pairwise(path) if a != b]


def to_fixed_point(path):
    return [
        tuple(
            int(round_to_decimal(n, 9).scaleb(9, _HIGH_PRECISION_CONTEXT))
            for n in position
        )
        for position in path
    ]


def segments_cross(a, b, c, d):
    return (
        cross_product(a, b, c) * cross_product(a, b, d) < 0
        and cross_product(c, d, a) * cross_product(c, d, b) < 0
    )


def find_self_crossings(ring):
    sorted_segments = sorted(
        (sorted(s), segment_no)
        for segment_no, s in enumerate(pairwise(to_fixed_point(ring)))
    )
    crossings = []
    for idx, (segment, i) in enumerate(sorted_segments):
        end_idx = bisect_right(
            sorted_segments, segment[1], key=lambda entry: entry[0][0]
        )
        crossings += [
            sorted((i, j))
            for other, j in sorted_segments[idx + 1 : end_idx]
            if segments_cross(*segment, *other)
        ]
    return crossings


def contains(text, point):
    inside = {}
    for part_no, _, ring in get_rings(text):
        candidate_edges = (
            (a, b)
            for a, b in pairwise(ring)
            if min(a[1], b[1]) <= point[1] <= max(a[1], b[1])
        )
        for a, b, p in (_to_fractions([*edge, point]) for edge in candidate_edges):
            if cross_product(a, b, p) == 0 and min(a, b) <= p <= max(a, b):
                return True
            if (a[1] > p[1]) != (b[1] > p[1]):
                crossing_x = a[0] + (p[1] - a[1]) / (b[1] - a[1]) * (b[0] - a[0])
                inside[part_no] = inside.get(part_no, False) != (crossing_x > p[0])
    return any(inside.values())


def intersection_area(*texts):
    """Return the geometries' intersection area, summed over crossing-free horizontal strips."""
    min_y = max(bounding_box(text)["min_y"] for text in texts)
    max_y = min(bounding_box(text)["max_y"] for text in texts)
    x0 = bounding_box(texts[0])["min_x"]
    edges = sorted(
        (
            a[1] - min_y,
            b[1] - min_y,
            a[0] - x0,
            (b[0] - a[0]) / (b[1] - a[1]),
            (geometry_no, part_no),
        )
        for geometry_no, text in enumerate(texts)
        for part_no, _, ring in get_rings(text)
        for a, b in (sorted(segment, key=lambda p: p[1]) for segment in pairwise(ring))
        if a[1] < b[1] and a[1] < max_y and b[1] > min_y
    )

    def x_at(edge, y):
        return edge[2] + (y - edge[0]) * edge[3]

    def intersection_width(active_edges, y):
        inside, total = set(), 0
        for (x, polygon), (next_x, _) in pairwise(
            sorted((x_at(e, y), e[4]) for e in active_edges)
        ):
            inside ^= {polygon}
            total += (next_x - x) * (
                len({geometry_no for geometry_no, _ in inside}) == len(texts)
            )
        return total

    total, active_edges = 0, []
    for bottom, top in pairwise(
        sorted({min(max(y, 0), max_y - min_y) for e in edges for y in e[:2]})
    ):
        while edges and edges[0][0] <= bottom:
            active_edges.append(edges.pop(0))
        active_edges, strip_bounds = [
            edge for edge in active_edges if edge[1] >= top
        ], {bottom, top}
        for (a, c), (b, d) in combinations(
            [(x_at(e, bottom), x_at(e, top)) for e in active_edges], 2
        ):
            if (a - b) * (c - d) < 0:
                strip_bounds.add(bottom + (top - bottom) * (a - b) / (a - b - c + d))
        total += sum(
            (b - a) * intersection_width(active_edges, (a + b) / 2)
            for a, b in pairwise(sorted(strip_bounds))
        )
    return total
