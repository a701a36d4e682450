"""Footprint area of a shape and intersection area of two shapes.

A shape's footprint is the union of its polygons, each filled by the even-odd rule, so holes,
self-intersecting rings and overlapping polygons need no repair. Areas are computed by slab
decomposition: the plane is split vertically at every vertex and edge crossing. Edges within a slab
are vertically ordered, so each trapezoid between them is entirely inside or outside.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_CELLS_PER_BATCH = 1 << 19
_EDGES_PER_BATCH = 1 << 13
# Edges that cross by less than this fraction of the slab width or their height count as touching.
_TOUCH_TOLERANCE = 1e-13


def compute_footprint(rings: str) -> Column:
    """Compute the packed ``edges`` and footprint ``area`` of an array of ring paths."""
    return arrow_udf(_compute_edges_and_area, "edges binary, area double")(rings)


def common_area(one: str, other: str) -> Column:
    """Compute the intersection area of two packed-edge columns. Pass the smaller shape first."""
    return arrow_udf(_compute_pair_intersections, "double")(one, other)


def _compute_edges_and_area(shapes: pa.Array) -> pa.Array:
    rings = shapes.flatten()
    x, y = (axis.to_numpy() for axis in rings.field("positions").flatten().flatten())
    ring_idx = pc.list_parent_indices(rings.field("positions")).to_numpy()
    start = np.flatnonzero((ring_idx[:-1] == ring_idx[1:]) & (x[:-1] != x[1:]))
    west = start + (x[start] > x[start + 1])
    east = start + (x[start] < x[start + 1])
    part_no = rings.field("part_no").to_numpy()[ring_idx[start]]
    edges = np.column_stack([x[west], y[west], x[east], y[east], part_no])
    shape_idx = pc.list_parent_indices(shapes).to_numpy()[ring_idx[start]]
    shape_edges = np.split(edges, np.searchsorted(shape_idx, np.arange(1, len(shapes))))
    columns = [
        [shape.tobytes() for shape in shape_edges],
        _compute_intersection_areas([shape] for shape in shape_edges),
    ]
    return pa.StructArray.from_arrays(columns, ["edges", "area"])


def _compute_pair_intersections(one: pa.Array, other: pa.Array) -> pa.Array:
    def unpack(edges: pa.Scalar) -> np.ndarray:
        return np.frombuffer(edges.as_buffer()).reshape(-1, 5)

    return pa.array(
        _compute_intersection_areas([unpack(a), unpack(b)] for a, b in zip(one, other)),
        pa.float64(),
    )


def _compute_intersection_areas(groups: Iterable[list[np.ndarray]]) -> list[float]:
    """Compute the intersection area of each group of shapes.

    A shape has one row per edge: west endpoint, east endpoint and polygon number. Most groups have
    few edges, so they are swept in batches.
    """
    areas, batch, n_edges = [], [], 0
    for first, *others in groups:
        west, east = first[:, 0].min(initial=np.inf), first[:, 2].max(initial=-np.inf)
        batch.append(
            [
                first,
                *(
                    edges[(edges[:, 0] < east) & (edges[:, 2] > west)]
                    for edges in others
                ),
            ]
        )
        n_edges += sum(map(len, batch[-1]))
        if n_edges >= _EDGES_PER_BATCH:
            areas += _sweep_areas(batch)
            batch, n_edges = [], 0
    return areas + _sweep_areas(batch) if batch else areas


def _sweep_areas(groups: list[list[np.ndarray]]) -> list[float]:
    n_shapes = len(groups[0])
    shapes = [shape for group in groups for shape in group]
    edges = np.concatenate(shapes)
    group_idx, shape_idx = np.divmod(
        np.repeat(np.arange(len(shapes)), list(map(len, shapes))), n_shapes
    )

    def get_first_shape_max(values: np.ndarray) -> np.ndarray:
        """Return, for each edge, the maximum value over the first shape in its group."""
        maxima = np.full(len(groups), -np.inf)
        np.maximum.at(maxima, group_idx[shape_idx == 0], values[shape_idx == 0])
        return maxima[group_idx]

    x0 = -get_first_shape_max(-edges[:, 0])
    y0 = -get_first_shape_max(-edges[:, 1])
    west_x, west_y, east_x, east_y = edges.T[:4] - [x0, y0, x0, y0]
    width = get_first_shape_max(east_x)
    top = get_first_shape_max(np.maximum(west_y, east_y))
    # Edges entirely above the first shape only affect the edge count, so clamp them to its top.
    is_above = np.minimum(west_y, east_y) > top
    west_y[is_above] = east_y[is_above] = top[is_above]
    slope = (east_y - west_y) / (east_x - west_x)
    polygon_id = edges[:, 4] * n_shapes + shape_idx

    # Complex numbers sort by their real part first, which keeps each group's slabs contiguous.
    west_keys = group_idx + 1j * west_x
    east_keys = group_idx + 1j * east_x
    bounds = np.sort(group_idx + 1j * np.clip([west_x, east_x], 0, width), axis=None)
    is_slab = (bounds.real[:-1] == bounds.real[1:]) & (
        bounds.imag[:-1] < bounds.imag[1:]
    )
    pending = [(bounds[:-1][is_slab], bounds[1:][is_slab])]
    areas = np.zeros(len(groups))
    while pending:
        left, right = pending.pop()
        first_slab = np.searchsorted(left, west_keys)
        slab_counts = np.maximum(
            np.searchsorted(right, east_keys, "right") - first_slab, 0
        )
        if slab_counts.sum() > _CELLS_PER_BATCH and len(left) > 1:
            pending += zip(np.array_split(left, 2), np.array_split(right, 2))
            continue
        edge_idx = np.repeat(np.arange(len(slab_counts)), slab_counts)
        slab_idx = (
            np.arange(len(edge_idx))
            + (first_slab - np.cumsum(slab_counts) + slab_counts)[edge_idx]
        )
        slab_x = np.array([left.imag[slab_idx], right.imag[slab_idx]])
        heights = west_y[edge_idx] + slope[edge_idx] * (slab_x - west_x[edge_idx])
        sort_order = np.lexsort((heights.sum(axis=0), slab_idx))
        edge_idx = edge_idx[sort_order]
        slab_idx = slab_idx[sort_order]
        heights = heights[:, sort_order]
        gaps = np.diff(heights) * (slab_idx[1:] == slab_idx[:-1])
        slab_idx = slab_idx[:-1]

        exceeds_tolerance = np.abs(gaps).min(axis=0) > _TOUCH_TOLERANCE * np.abs(
            heights[:, 1:]
        ).max(axis=0)
        crossing_idx = np.flatnonzero(
            exceeds_tolerance & ((gaps[0] < 0) != (gaps[1] < 0))
        )
        crossing_slabs = slab_idx[crossing_idx]
        fraction = gaps[0, crossing_idx] / (
            gaps[0, crossing_idx] - gaps[1, crossing_idx]
        )
        splits = left[crossing_slabs] + fraction * (right - left)[crossing_slabs]
        is_interior = (
            (splits > left[crossing_slabs])
            & (splits < right[crossing_slabs])
            & (fraction * (1 - fraction) > _TOUCH_TOLERANCE)
        )
        needs_split = np.bincount(crossing_slabs[is_interior], minlength=len(left)) > 0
        if is_interior.any():
            pending.append(
                tuple(
                    np.union1d(side[needs_split], splits[is_interior])
                    for side in (left, right)
                )
            )

        # Even-odd rule: from bottom to top, a polygon's edges alternate between entry and exit.
        depth_deltas = np.empty(len(edge_idx), np.int64)
        depth_deltas[np.argsort(polygon_id[edge_idx], kind="stable")] = 1 - 2 * (
            np.arange(len(edge_idx)) % 2
        )
        is_covered = ~needs_split[slab_idx]
        for shape_no in range(n_shapes):
            is_covered &= (
                np.cumsum(depth_deltas * (shape_idx[edge_idx] == shape_no))[:-1] > 0
            )
        trapezoid_areas = (
            gaps[:, is_covered].sum(axis=0)
            * (right - left).imag[slab_idx[is_covered]]
            / 2
        )
        areas += np.bincount(
            left.real[slab_idx[is_covered]].astype(int), trapezoid_areas, len(groups)
        )
    return areas.tolist()
