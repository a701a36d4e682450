"""Tests that approximate queries meet their documented accuracy bounds."""

import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from chronatlas.operators.sharding import cluster_shards
from chronatlas.queries import geometry, maps
from tests.helpers import collect_rows
from tests.model import geometry as model
from tests.model import shapes, slices
from tests.model.tables import LAYER_KEY, drop_nulls, group_by, values


def _assert_near_rank(sorted_values, estimate, quantile, relative_error):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_layer_profile_is_within_error_bounds(result_of, tables):
    profiles = group_by(
        result_of(geometry.approx_layer_profile).to_pylist(), *LAYER_KEY
    )
    for layer, texts in shapes.iter_layers(tables):
        [row] = profiles.pop(values(layer, LAYER_KEY))
        position_counts = sorted(
            len(model.get_positions(text)) for text in texts.values()
        )
        n_distinct = len(
            {p for text in texts.values() for p in model.get_positions(text)}
        )
        assert (row["n_geometries"], row["n_positions"]) == (
            len(position_counts),
            sum(position_counts),
        )
        assert abs(row["distinct_positions"] - n_distinct) <= max(2, 0.05 * n_distinct)
        _assert_near_rank(position_counts, row["median_positions"], 0.5, 0.01)
        _assert_near_rank(position_counts, row["p99_positions"], 0.99, 0.01)
    assert not profiles


def test_biome_accuracy_is_comparable_to_nearest_neighbour_baseline(result_of, tables):
    in_range_rows = [
        r
        for r in drop_nulls(tables.source, "region_id")
        if model.in_range(r["geometry"])
    ]
    labelled_rows = sorted(
        drop_nulls(in_range_rows, "biome"), key=lambda row: row["version_id"]
    )
    test_rows = [row for row in labelled_rows if row["region_id"].endswith(("0", "5"))]
    train_rows = [
        row for row in labelled_rows if not row["region_id"].endswith(("0", "5"))
    ]
    roles = {
        row["version_id"]: "missing" for row in in_range_rows if row["biome"] is None
    }
    roles |= {row["version_id"]: "test" for row in test_rows}

    rows = result_of(maps.predict_missing_biomes).to_pylist()
    predictions = {row["version_id"]: row["predicted_biome"] for row in rows}
    assert sorted(values(row, ("version_id", "role")) for row in rows) == sorted(
        roles.items()
    )
    assert set(predictions.values()) <= {row["biome"] for row in train_rows}

    if len(test_rows) >= 50:
        train_points = np.array(
            [complex(*model.centre(row["geometry"])) for row in train_rows]
        )
        n_correct_delta = 0
        for row in test_rows:
            nearest = train_rows[
                np.abs(train_points - complex(*model.centre(row["geometry"]))).argmin()
            ]
            n_correct_delta += predictions[row["version_id"]] == row["biome"]
            n_correct_delta -= nearest["biome"] == row["biome"]
        assert n_correct_delta / len(test_rows) >= -0.1


def _sum_squared_deviations(places):
    return float((np.abs(places - places.mean()) ** 2).sum())


def _assert_good_shards(rows):
    cost = baseline_cost = 0
    for layer in group_by(rows, *LAYER_KEY).values():
        layer.sort(key=lambda row: (row["x"], row["version_id"]))
        n_shards = min(8, math.ceil(len(layer) / 25))
        shard_ids = np.array([row["shard"] for row in layer])
        points = np.array([complex(row["x"], row["y"]) for row in layer])
        centroids = np.array([complex(row["shard_x"], row["shard_y"]) for row in layer])
        assert set(shard_ids) <= set(range(n_shards))
        assert len(set(zip(points, shard_ids))) == len(set(points))
        for shard_id in set(shard_ids):
            assert centroids[shard_ids == shard_id] == pytest.approx(
                points[shard_ids == shard_id].mean()
            )
            cost += _sum_squared_deviations(points[shard_ids == shard_id])
        min_distances = np.abs(points[:, None] - np.unique(centroids)).min(axis=1)
        assert np.mean(np.abs(points - centroids) <= min_distances + 1e-12) >= 0.95
        baseline_cost += sum(
            map(_sum_squared_deviations, np.array_split(points, n_shards))
        )
    assert cost <= 1.1 * baseline_cost


def test_clusters_year_snapshot_into_shards(result_of, tables):
    rows = result_of(maps.cluster_layer_shards).to_pylist()
    snapshot = [
        row
        for row in slices.get_year_snapshot(tables.source)
        if model.in_range(row["geometry"])
    ]
    assert sorted(values(row, ("version_id", "x", "y")) for row in rows) == sorted(
        (row["version_id"], *model.centre(row["geometry"])) for row in snapshot
    )
    _assert_good_shards(rows)


def test_clusters_skewed_layers_into_shards(spark):
    rng = random.Random(3)
    samplers = {
        "one spot": lambda: (1.5, 2.5),
        "hot spot": lambda: rng.choice([(0.0, 0.0), (rng.random(), rng.random())]),
        "north to south": lambda: (3.0, rng.uniform(-80, 80)),
        "outliers": lambda: (min(170, rng.paretovariate(1.0)), rng.gauss(0, 0.01)),
    }
    rows = [
        (slug, *map(float, sample_point()))
        for slug, sample_point in samplers.items()
        for _ in range(3000)
    ]
    points_df = spark.createDataFrame(
        [(id_, "ARCADIA", *row) for id_, row in enumerate(rows)],
        "version_id bigint, country string, node_type_slug string, x double, y double",
    )
    _assert_good_shards(collect_rows(cluster_shards(points_df)))
