"""Intersection areas are computed in vectorized batches."""

import numpy as np
import pyarrow as pa
import pytest

from chronatlas.functions import ground


def _make_square_edges(x, y):
    return np.array([[x, y, x + 1, y, 0], [x, y + 1, x + 1, y + 1, 0]], float).tobytes()


def test_small_pairs_are_sorted_in_batches_with_independent_results(monkeypatch):
    offsets = np.linspace(-1.5, 1.5, 3000)
    sort_calls = []
    lexsort = np.lexsort
    monkeypatch.setattr(
        np, "lexsort", lambda keys: sort_calls.append(keys) or lexsort(keys)
    )
    left = pa.array(
        [b"", _make_square_edges(0, 0), *(_make_square_edges(0, 0) for _ in offsets)]
    )
    right = pa.array(
        [
            _make_square_edges(0, 0),
            b"",
            *(_make_square_edges(offset, -offset) for offset in offsets),
        ]
    )
    expected = [0, 0, *np.maximum(1 - abs(offsets), 0) ** 2]
    assert ground._compute_pair_intersections(left, right).to_pylist() == pytest.approx(
        expected, abs=1e-14
    )
    assert len(sort_calls) < 10
