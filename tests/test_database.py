"""Tests for copying a database view and syncing the stored table with it."""

import math
from collections import Counter
from uuid import uuid4

import pytest
from chronatlas.jobs.sync import sync_view
from chronatlas.sinks.region_table import RegionTable
from tests.helpers import create_df, make_version

CUSTOM_COLUMN_NAMES = {"region_id": "unit_code", "geometry": "outline"}


def _make_keyless_df(spark, rows):
    return (
        create_df(spark, rows)
        .drop("version_id")
        .withColumnsRenamed(CUSTOM_COLUMN_NAMES)
    )


def _create_embedded_database(view_df):
    url = f"jdbc:derby:memory:regions{uuid4().hex}"
    jdbc_properties = {"createTableColumnTypes": "UNIT_CODE varchar(40)"}
    writer = view_df.toDF(*map(str.upper, view_df.columns)).coalesce(1).write
    writer.jdbc(f"{url};create=true", "regions", properties=jdbc_properties)
    return url


def test_sync_keeps_lowest_ids_for_duplicates_and_never_reuses_ids(spark, place):
    edge_case = make_version(1, level=math.nan, year_start=-0.0, name=None)
    duplicate = make_version(2)
    stored_rows = [
        edge_case,
        duplicate,
        make_version(9),
        *(make_version(3) | {"version_id": id_} for id_ in (7, 3, 5)),
    ]
    view_rows = [
        edge_case | {"year_start": 0.0},
        edge_case | {"name": ""},
        *[duplicate] * 3,
        *[make_version(3)] * 2,
    ]
    table = RegionTable(spark, place).create(create_df(spark, stored_rows))

    actions_df = sync_view(
        table, _make_keyless_df(spark, view_rows), CUSTOM_COLUMN_NAMES
    )
    assert Counter(row[:2] for row in actions_df.collect()) == {
        **{("kept", id_): 1 for id_ in (1, 2, 3, 5)},
        **{("deleted", 7): 1, ("deleted", 9): 1, ("inserted", None): 3},
    }
    assert sorted(row.version_id for row in table.read().collect()) == [
        1,
        2,
        3,
        5,
        10,
        11,
        12,
    ]
    rerun_df = sync_view(table, _make_keyless_df(spark, view_rows), CUSTOM_COLUMN_NAMES)
    assert [row.action for row in rerun_df.collect()] == ["kept"] * len(view_rows)
    with pytest.raises(ValueError, match="biome"):
        sync_view(
            table, _make_keyless_df(spark, view_rows).drop("biome"), CUSTOM_COLUMN_NAMES
        )
