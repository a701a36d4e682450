"""Helpers for measuring a job's shuffle writes, checkpoint files and memory usage."""

import gc
import math
import tracemalloc
from pathlib import Path

from chronatlas.plans.scratch import get_checkpoint_folder
from tests.helpers import closed_ring, shape

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def list_checkpoint_entries(spark):
    return set(Path(get_checkpoint_folder(spark).removeprefix("file:")).iterdir())


def sum_shuffle_writes(tasks, unit="Records"):
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"] for task in tasks
    )


def make_wavy_polygon(x, n_positions):
    polar_coords = [
        (n * math.tau / n_positions, 1 + math.sin(n * n) / 9)
        for n in range(n_positions)
    ]
    ring = [
        (round(x + r * math.cos(t), 5), round(r * math.sin(t), 5))
        for t, r in polar_coords
    ]
    return shape("Polygon", [closed_ring(*ring)])


def measure_peak_memory(func):
    """Return the peak Python memory usage of ``func`` in bytes, with cyclic garbage collection disabled."""
    gc.disable()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        gc.enable()
