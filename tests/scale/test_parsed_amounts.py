"""Each task parses about 1 MB at a time, regardless of file size or order."""

import json

import pytest

from chronatlas.sources import feature_files
from tests.helpers import write_files


def _make_feature_collection(n_features):
    features = [{"id": n, "properties": {"name": "x" * 999}} for n in range(n_features)]
    return json.dumps({"type": "FeatureCollection", "features": features})


@pytest.mark.parametrize(
    "counts", [[3500], [900, 900, 0, 900, 5]], ids=["large", "middling"]
)
def test_features_are_read_in_one_megabyte_batches(spark, place, monkeypatch, counts):
    original_collections = feature_files.Collections

    def parse_with_size_limit(texts):
        if (size := sum(map(len, texts))) > 1.1 * 2**20:
            raise MemoryError(f"{size} bytes at once")
        return original_collections(texts)

    monkeypatch.setattr(feature_files, "Collections", parse_with_size_limit)
    monkeypatch.setattr(
        feature_files, "across_cluster", lambda df, *_: df.repartition(1)
    )
    feature_counts = {
        f"xa/shire-{n}-{n}.geo.json": count for n, count in enumerate(counts)
    }
    folder = write_files(
        place / "export",
        {path: _make_feature_collection(n) for path, n in feature_counts.items()},
    )
    features_df = feature_files.read_features(
        feature_files.validate_folder(spark, folder), folder
    )
    assert sorted(
        map(tuple, features_df.select("path", "feature_no", "id").collect())
    ) == [
        (path, n, str(n))
        for path, count in feature_counts.items()
        for n in range(count)
    ]
