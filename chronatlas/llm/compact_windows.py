"""Compact windows: all subsequences of a text that share a min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, each node is the minimum hash of the range spanned
by its subtree. Every subsequence of that range that contains the node has that min-hash. Only nodes
spanning at least ``width`` tokens are needed, and a text of n tokens has about 2n / width of them.
"""

from typing import NamedTuple

import numpy as np

from chronatlas.llm import arrays

# Break ties between equal tokens by hashed position to keep the tree shallow for periodic text.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(0x9E3779B1, -1, 1 << 32))


class Windows(NamedTuple):
    """Subsequences of ``width`` tokens that start between ``first`` and ``last`` inclusive and have
    their minimum hash at ``node``. Positions are relative to the start of the ``text``.
    """

    text: np.ndarray
    node: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_compact_windows(
    tokens: np.ndarray, bounds: np.ndarray, width: int, multipliers: np.ndarray
) -> list[Windows]:
    """Build the compact windows of all texts for each hash function, given as an odd multiplier.

    The trees are built top-down, one level at a time across all texts.
    """
    tie_breakers = (
        arrays.ranges(0, np.diff(bounds)).astype(np.uint32) * _HASH_MULTIPLIER
    )
    ranks = np.zeros(len(tokens) + 1, "<u8")
    windows = []
    for multiplier in multipliers:
        np.multiply(tokens, multiplier, out=ranks[:-1])
        ranks.view("<u4")[:-2:2] = tie_breakers
        text_ids = np.arange(len(bounds) - 1)
        spans = np.column_stack([bounds[:-1], bounds[1:]])
        levels = [np.empty((4, 0), np.int64)]
        while len(active := np.flatnonzero(spans[:, 1] - spans[:, 0] >= width)):
            text_ids, spans = text_ids[active], spans[active]
            start = spans[:, 0]
            end = spans[:, 1]
            text_offset = bounds[text_ids]
            min_ranks = np.minimum.reduceat(ranks[: end[-1] + 1], spans.ravel())[::2]
            node = text_offset + min_ranks.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
            first = np.maximum(start, node - width + 1)
            last = np.minimum(node, end - width)
            levels.append(
                np.array(
                    [
                        text_ids,
                        node - text_offset,
                        first - text_offset,
                        last - text_offset,
                    ]
                )
            )
            text_ids = np.repeat(text_ids, 2)
            spans = np.column_stack([start, node, node + 1, end]).reshape(-1, 2)
        windows.append(Windows(*np.hstack(levels)))
    return windows


def find_weighted_overlaps(
    group: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    weights: np.ndarray,
    thresholds: list[int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ranges in each group where overlapping intervals meet all weight thresholds.

    Uses a sweep-line interval join. ``weights`` has one row per condition; the intervals covering a
    point must have a total weight of at least the matching entry in ``thresholds``. At least one
    threshold must be positive. Returns each range's group, first point and last point.
    """
    events = np.concatenate([group << 32 | first, group << 32 | last + 1])
    order = np.argsort(events)
    run_ends = arrays.run_bounds(events[order])[1:] - 1
    coverage = np.cumsum(np.hstack([weights, -weights])[:, order], axis=1)[:, run_ends]
    meets_thresholds = (coverage >= np.array(thresholds)[:, None]).all(axis=0)
    endpoints = events[order[run_ends]][np.diff(meets_thresholds, prepend=False)]
    return (
        endpoints[::2] >> 32,
        endpoints[::2] & 0xFFFFFFFF,
        (endpoints[1::2] & 0xFFFFFFFF) - 1,
    )
