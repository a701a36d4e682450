"""Planar geometry expressions for positions (``(x, y)`` structs) and arrays of positions."""

from chronatlas.functions import numbers

# Ring areas below this many square degrees are rounding noise.
NEGLIGIBLE_AREA = 1e-15

# True if the bounding box columns are within the valid longitude and latitude ranges.
BOX_IN_RANGE = "(min_x >= -180 AND max_x <= 180 AND min_y >= -90 AND max_y <= 90)"


def position(x: str, y: str) -> str:
    """Build a position struct from two coordinates."""
    return f"named_struct('x', {x}, 'y', {y})"


def distance(a: str, b: str) -> str:
    """Compute the Euclidean distance between two positions."""
    return f"hypot({a}.x - {b}.x, {a}.y - {b}.y)"


def cross_product(a: str, b: str, c: str) -> str:
    """Compute twice a triangle's signed area: positive if ``c`` is left of ``a`` -> ``b``."""
    return f"(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def bounding_box(positions: str) -> list[str]:
    """Return expressions aliased as ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    return [
        f"array_{bound}({positions}.{axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in "xy"
    ]


def segments(positions: str) -> str:
    """Pair consecutive positions into ``(a, b)`` segments."""
    n_segments = f"size({positions}) - 1"
    pairs = f"arrays_zip(slice({positions}, 1, {n_segments}), slice({positions}, 2, {n_segments}))"
    point_schema = "struct<x: double, y: double>"
    return f"CAST({pairs} AS array<struct<a: {point_schema}, b: {point_schema}>>)"


def length(positions: str) -> str:
    """Compute the length of a line or ring."""
    return f"aggregate({segments(positions)}, 0D, (total, s) -> total + {distance('s.a', 's.b')})"


def ring_area(positions: str) -> str:
    """Compute a ring's unsigned area relative to its first position to keep small rings precise."""
    cross = cross_product(f"{positions}[0]", f"{positions}[_no - 1]", "_next")
    return f"""
        aggregate(transform({positions}, (_next, _no) -> IF(_no = 0, 0D, {cross})), 0D,
                  (twice, spanned) -> twice + spanned,
                  twice -> IF(abs(twice) / 2 < {NEGLIGIBLE_AREA}, 0D, abs(twice) / 2))"""


def round_positions(positions: str, decimals: int) -> str:
    """Round ``positions`` to ``decimals`` places."""
    x, y = (numbers.round_half_away(f"p.{axis}", decimals) for axis in "xy")
    return f"transform({positions}, p -> {position(x, y)})"


def drop_consecutive_duplicates(positions: str) -> str:
    """Drop each position that equals the previous one."""
    return f"filter({positions}, (p, i) -> NOT p <=> get({positions}, i - 1))"


def has_three_distinct(positions: str) -> str:
    """Check in linear time whether there are at least three distinct positions."""
    without_min = f"array_remove({positions}, array_min({positions}))"
    a, b, c = (f"get({positions}, {index})" for index in range(3))
    first_three_distinct = f"{a} != {b} AND {b} != {c} AND {a} != {c}"
    return f"coalesce({first_three_distinct} OR array_min({without_min}) < array_max({positions}), false)"
