"""Reference border topology for one layer, given as a mapping of ID to valid GeoJSON text."""

import math
from collections import Counter, defaultdict

from tests.model import geometry


def get_path_vertices(kind, path):
    vertices = geometry.drop_consecutive_duplicates(path)
    return [] if len(vertices) < 2 else vertices[:-1] if kind == "ring" else vertices


class Borders:
    def __init__(self, shapes):
        self.shapes = shapes
        self.paths = [
            ((id_, part_no, ring_no), kind, vertices)
            for id_, text in shapes.items()
            for part_no, ring_no, kind, path in geometry.paths(text)
            if (vertices := get_path_vertices(kind, path))
        ]
        self.visitors = defaultdict(list)
        neighbour_pairs = defaultdict(set)
        endpoints = set()
        for (id_, _, _), kind, vertices in self.paths:
            for i, position in enumerate(vertices):
                self.visitors[position].append(id_)
                if kind == "line" and i in (0, len(vertices) - 1):
                    endpoints.add(position)
                else:
                    neighbour_pairs[position].add(
                        frozenset((vertices[i - 1], vertices[(i + 1) % len(vertices)]))
                    )
        self.junctions = endpoints | {
            position for position, pairs in neighbour_pairs.items() if len(pairs) > 1
        }
        self.arcs = [
            (*path_key, arc_no, arc)
            for path_key, kind, vertices in self.paths
            for arc_no, arc in enumerate(self._cut(kind, vertices))
        ]
        self.users = defaultdict(list)
        for id_, *_, arc in self.arcs:
            self.users[min(arc, arc[::-1])].append(id_)
        self.ranked = [row for arc in self.users for row in rank_arc_vertices(arc)]

    def _cut(self, kind, vertices):
        if kind == "ring":
            first = vertices.index(
                next((p for p in vertices if p in self.junctions), min(vertices))
            )
            vertices = vertices[first:] + vertices[: first + 1]
        start = 0
        for i in range(1, len(vertices)):
            if vertices[i] in self.junctions or i == len(vertices) - 1:
                yield tuple(vertices[start : i + 1])
                start = i

    def threshold(self, percent):
        areas = sorted((row["effective_area"] for row in self.ranked), reverse=True)
        return areas[-(-len(areas) * percent // 100) - 1] if areas else math.inf

    def retained(self, percent):
        min_area = self.threshold(percent)
        return [
            r
            for r in self.ranked
            if r["effective_area"] >= min_area and r["effective_area"] > 0
        ]

    def simplified(self, percent):
        retained = {endpoint for arc in self.users for endpoint in (arc[0], arc[-1])}
        retained |= {(row["x"], row["y"]) for row in self.retained(percent)}
        areas = defaultdict(float)
        for row in self.ranked:
            areas[row["x"], row["y"]] = max(
                areas[row["x"], row["y"]], row["effective_area"]
            )
        largest_parts, restored = {}, set()
        for id_, text in self.shapes.items():
            if exteriors := [
                (part_no, ring)
                for part_no, ring_no, ring in geometry.get_rings(text)
                if ring_no == 0
            ]:
                largest_parts[id_], ring = max(
                    exteriors, key=lambda exterior: geometry.ring_area(exterior[1])
                )
                ring_vertices = set(get_path_vertices("ring", ring))
                candidates = sorted(
                    ring_vertices - retained, key=lambda p: (-areas[p], p)
                )
                restored.update(candidates[: max(0, 3 - len(ring_vertices & retained))])
        retained |= restored
        return {
            id_: geometry.replace_paths(
                text, dict(_simplify_paths(text, retained, largest_parts.get(id_)))
            )
            for id_, text in self.shapes.items()
        }


def _simplify_paths(text, retained, largest_part):
    for part_no, ring_no, kind, path in geometry.paths(text):
        vertices = [
            position
            for position in get_path_vertices(kind, path)
            if position in retained
        ]
        if kind != "ring":
            yield (part_no, ring_no), vertices or path
        elif len(set(vertices)) >= 3:
            yield (part_no, ring_no), vertices + vertices[:1]
        elif (part_no, ring_no) == (largest_part, 0):
            yield (part_no, ring_no), path


def rank_arc_vertices(arc):
    def triangle_area(points, i):
        return abs(geometry.cross_product(points[i], points[i - 1], points[i + 1])) / 2

    remaining = list(arc)
    areas = [
        math.inf,
        *(triangle_area(arc, i) for i in range(1, len(arc) - 1)),
        math.inf,
    ]
    initial_areas, effective_area = areas.copy(), 0.0
    for removal_no in range(1, len(arc) - 1):
        i = areas.index(min(areas))
        effective_area = max(effective_area, areas.pop(i))
        x, y = remaining.pop(i)
        ranking = {
            "first_area": initial_areas.pop(i),
            "effective_area": effective_area,
            "removal_no": removal_no,
        }
        yield {"x": x, "y": y} | ranking
        for neighbour in {i - 1, i} - {0, len(remaining) - 1}:
            areas[neighbour] = triangle_area(remaining, neighbour)


def count_border_positions(shapes):
    return Counter(
        position
        for text in shapes.values()
        for _, _, kind, path in geometry.paths(text)
        if kind != "point"
        for position in path
    )


def build_snap_mapping(shapes):
    cells = defaultdict(list)
    for position in count_border_positions(shapes):
        cells[geometry.round_position(position, 6)].append(position)
    return {p: min(cell) for cell in cells.values() for p in cell if p != min(cell)}


def snap_and_round_shapes(shapes):
    simplified = Borders(shapes).simplified(1)
    snap_mapping = build_snap_mapping(simplified)
    return {
        id_: geometry.replace_paths(
            text,
            {
                (part_no, ring_no): [
                    geometry.round_position(
                        p if kind == "point" else snap_mapping.get(p, p), 5
                    )
                    for p in path
                ]
                for part_no, ring_no, kind, path in geometry.paths(text)
            },
        )
        for id_, text in simplified.items()
    }


def components(nodes, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(nodes)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        unvisited -= component
        yield component
