"""Sparse changes that are too large to broadcast do not trigger a full-table shuffle."""

import pytest

from chronatlas.jobs.sync import sync_view
from chronatlas.plans.joins import lookup, sparse_join
from chronatlas.sinks.region_table import RegionTable
from tests.helpers import (
    assert_same_rows,
    create_df,
    logged_tasks,
    collect_rows,
    settings,
    make_version,
)
from tests.scale.probes import NO_BROADCAST, sum_shuffle_writes, make_wavy_polygon


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, how):
    df = spark.range(2000).selectExpr("id", "nullif(id DIV 2, 7) AS key")
    lookup_df = spark.range(30).selectExpr(
        "int(nullif(id DIV 2 * 80, 80)) AS key", "id AS value"
    )
    with settings(spark, NO_BROADCAST):
        expected = collect_rows(lookup(df, lookup_df, ["key"], how))
        assert_same_rows(sparse_join(df, lookup_df, ["key"], how), expected)


def test_sync_does_not_shuffle_unchanged_geometries(spark, place, tmp_path):
    source_rows = [
        make_version(n, geometry=make_wavy_polygon(n / 7, 800)) for n in range(300)
    ]
    table = RegionTable(spark, place / "regions").create(create_df(spark, source_rows))
    view_df = create_df(
        spark, [row | {"name": "NEW"} for row in source_rows[:3]] + source_rows[3:]
    )
    with settings(spark, NO_BROADCAST), logged_tasks(spark, tmp_path / "log") as tasks:
        actions = sorted(
            row.action for row in sync_view(table, view_df.drop("version_id")).collect()
        )
    assert actions == ["deleted"] * 3 + ["inserted"] * 3 + ["kept"] * 297
    assert (
        sum_shuffle_writes(tasks, "Bytes")
        < sum(len(row["geometry"]) for row in source_rows) / 8
    )
