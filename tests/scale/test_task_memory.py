"""Memory usage of parsing tasks is independent of the number of files in the folder."""

import json
from collections import deque

import pyarrow as pa
import pytest
from chronatlas.sources import feature_files
from tests.helpers import write_files
from tests.scale.probes import measure_peak_memory


@pytest.fixture
def folder(place):
    features = [
        {"id": n, "geometry": None, "properties": {"name": "x" * 999}}
        for n in range(1100)
    ]
    text = json.dumps({"type": "FeatureCollection", "features": features})
    return write_files(place / "export", {"xa/shire-1-2.geo.json": text})


@pytest.fixture
def growth(monkeypatch):
    """Return a function that measures the latest parsing step's peak memory ratio for 10x the files."""
    calls = []
    original_map_small_batches = feature_files.map_small_batches

    def spy_map_small_batches(splits_df, function, schema):
        calls.append((splits_df, function))
        return original_map_small_batches(splits_df, function, schema)

    def measure_memory_ratio():
        splits_df, function = calls[-1]
        splits_table = splits_df.toArrow()

        def measure_peak(n_files):
            batches = pa.concat_tables([splits_table] * n_files).to_batches()
            return measure_peak_memory(lambda: deque(function(iter(batches)), 0))

        measure_peak(1)
        return measure_peak(30) / measure_peak(3)

    monkeypatch.setattr(feature_files, "map_small_batches", spy_map_small_batches)
    return measure_memory_ratio


def test_read_features_uses_bounded_memory(spark, folder, growth):
    feature_files.read_features(feature_files.validate_folder(spark, folder), folder)
    assert growth() < 1.2


def test_validate_folder_uses_bounded_memory(spark, folder, growth):
    feature_files.validate_folder(spark, folder)
    assert growth() < 1.2
