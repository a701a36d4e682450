"""Tasks that write, list and validate many files buffer few at a time and reuse freed memory."""

from collections import deque
from contextlib import nullcontext
from unittest.mock import Mock

import pyarrow as pa

from chronatlas.plans import tasks
from tests.scale.probes import measure_peak_memory


def test_peak_memory_is_independent_of_listing_size(spark, monkeypatch):
    monkeypatch.setattr(
        tasks, "map_small_batches", lambda df, function, schema: function
    )
    map_fn = tasks.map_rows(None, lambda files: files, "path string, size_bytes long")

    def measure_peak(n_files):
        paths = [f"xa/shire-{n:05}-9999.geo.json" for n in range(n_files)]
        listing = pa.record_batch({"path": paths, "size_bytes": [1000] * n_files})
        assert (
            pa.Table.from_batches(map_fn([listing])).to_pydict() == listing.to_pydict()
        )
        return measure_peak_memory(lambda: deque(map_fn([listing]), 0))

    assert measure_peak(10_000) < 1.2 * measure_peak(2_000)


def test_arrow_uses_system_memory_pool_in_tasks(spark):
    def allocate(batches):
        pool = pa.system_memory_pool()
        for _ in batches:
            bytes_before = pool.bytes_allocated()
            texts = pa.array(["x" * 100_000])
            yield {"on_heap": pool.bytes_allocated() - bytes_before >= texts.nbytes}

    result_df = tasks.map_batches(spark.range(0, 1, 1, 1), allocate, "on_heap boolean")
    assert [row.on_heap for row in result_df.collect()] == [True]


def test_default_memory_pool_is_restored_on_exit():
    original_backend = pa.default_memory_pool().backend_name
    with tasks.on_one_heap():
        assert pa.default_memory_pool().backend_name == "system"
    assert pa.default_memory_pool().backend_name == original_backend


def test_long_running_task_releases_memory_periodically(spark, monkeypatch):
    pool, df = Mock(), spark.range(1)
    monkeypatch.setattr(tasks, "on_one_heap", lambda: nullcontext(pool))
    monkeypatch.setattr(df, "mapInArrow", lambda map_fn, schema: map_fn)
    map_fn = tasks.map_small_batches(df, lambda batches: batches, "id long")
    release_counts = {
        batch: pool.release_unused.call_count for batch in map_fn(range(100))
    }
    assert list(release_counts) == list(range(100))
    assert all(
        release_counts[batch] < release_counts[batch + 20] for batch in range(80)
    )
