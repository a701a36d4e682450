"""Tests for the distributed primitives, with low thresholds to exercise their large-data code paths."""

import math
import random

import pytest
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from chronatlas.plans.components import connected_components
from chronatlas.plans.joins import broadcast_if_small, lookup, salted_join
from chronatlas.plans.ordering import (
    with_global_row_number,
    compute_top_percent_threshold,
)
from chronatlas.plans.tasks import run_concurrently
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows, settings
from tests.model.borders import components
from tests.model.tables import group_by


def test_lookup_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "1 AS kind"
    )
    counts_df = df.groupBy("key", "kind").count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup(df, counts_df, ["key", "kind"])
        assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)
        assert joined_df.count() == 90_000


@pytest.mark.parametrize(
    "threshold, is_broadcast", [("1MB", True), ("2k", False), ("-1", False)]
)
def test_broadcast_depends_on_measured_size(spark, threshold, is_broadcast):
    underestimated_df = spark.range(1).selectExpr("explode(sequence(id, 999)) AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup(
            spark.range(5000), broadcast_if_small(underestimated_df), ["id"]
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 1000


@pytest.mark.parametrize("n_left, n_right", [(400, 30), (1, 2000), (2000, 1)])
def test_salted_join_matches_regular_join_and_distributes_hot_key(
    spark, n_left, n_right
):
    left_df = spark.range(-50, n_left).selectExpr("id AS a", "least(id, 0) AS key")
    right_df = spark.range(-40, n_right).selectExpr("id AS b", "least(id, 0) AS key")
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_salt=10)
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key")))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_rows_are_numbered_across_partitions(spark):
    words = [None, *(f"{n * 7919 % 1000:03d}" for n in range(1000))]
    df = spark.createDataFrame([(word,) for word in words], "word string")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(df, [asc_nulls_last("word")], "n")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert list(map(tuple, numbered_df.collect())) == list(
        enumerate([*sorted(words[1:]), None], 1)
    )


@pytest.mark.parametrize("percent", [1, 50])
@pytest.mark.parametrize("values_per_task", [5, 10_000])
def test_top_percent_threshold_is_exact(spark, percent, values_per_task):
    rng = random.Random(5)
    groups = {
        "wide": [10 ** rng.uniform(-300, 300) for _ in range(1234)],
        "narrow": [1 + rng.randrange(900) * 2**-52 for _ in range(700)],
        "tied": [0.0] * 500 + [0.25] * 300 + [math.inf],
        "zeros": [0.0] * 100,
        "single": [3.0],
    }
    values_df = spark.createDataFrame(
        [(key, value) for key, group in groups.items() for value in group],
        "key string, value double",
    )
    expected = [
        {
            "key": key,
            "n_values": len(group),
            "threshold": sorted(group)[-len(group) * percent // 100],
        }
        for key, group in groups.items()
    ]
    assert_same_rows(
        compute_top_percent_threshold(
            values_df, ["key"], percent, 1234, values_per_task
        ),
        expected,
    )


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(1500)] + [(-1, -n) for n in range(1, 700)]
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(500)
    ]
    edges_df = spark.createDataFrame(
        [(0, *edge) for edge in edges], "island long, a long, b long"
    )
    rows_by_component = group_by(
        collect_rows(connected_components(edges_df, edges_per_task)), "component"
    )
    actual = sorted(
        sorted(row["node"] for row in rows) for rows in rows_by_component.values()
    )
    nodes = {node for a, b in edges if a != b for node in (a, b)}
    assert actual == sorted(map(sorted, components(nodes, edges)))


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(4).count) == [3, 4]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
