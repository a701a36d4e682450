"""Tests for the side output tables written by queries and jobs."""

import re
from datetime import UTC, datetime

import pytest

from chronatlas.jobs.partitions import PartitionedRegionTable
from chronatlas.queries import geometry, maps, slicing
from tests.helpers import (
    create_df,
    get_file_identities,
    get_plan,
    save,
    shape,
    read_parquet_rows,
    make_version,
)
from tests.model.tables import values
from tests.odd_tables import feature_collection_json

LARGE_MULTIPOINT = shape("MultiPoint", [[n, n] for n in range(50)])


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    source_rows = [
        make_version(1, biome="HEATH"),
        make_version(5, biome="HEATH"),
        make_version(10, biome="MARSH"),
        # This geometry is deliberately truncated.
        make_version(2, country=None, geometry='{"type"'),
        make_version(3, node_type_slug="silo", geometry=LARGE_MULTIPOINT),
    ]
    contents = {
        "xa/a.geo.json": feature_collection_json([{"id": "A"}]),
        "xa/b.geo.json": "",
    }
    file_metadata = {"modified_at": datetime(2025, 1, 1, tzinfo=UTC)}
    save(folder, "region_versions", source_rows)
    save(
        folder,
        "export_files",
        [file_metadata | {"path": p, "content": c} for p, c in contents.items()],
    )
    return str(folder)


def _read_sorted_rows(table, *columns):
    return sorted(values(row, columns) for row in read_parquet_rows(table))


def test_writes_rejected_rows_and_invalid_geometries(spark, data_dir, place):
    slicing.clean_versions(spark, data_dir, place.uri)
    geometry.validate_geometries(spark, data_dir, place.uri)
    assert _read_sorted_rows(place / "rejected_versions", "version_id", "reason") == [
        (2, "no_layer")
    ]
    assert _read_sorted_rows(place / "invalid_geometries", "status", "geometry") == [
        ("not_json", '{"type"')
    ]


def test_writes_biome_accuracy(spark, data_dir, place):
    maps.predict_missing_biomes(spark, data_dir, place.uri)
    assert _read_sorted_rows(place / "biome_accuracy", "n_test", "accuracy") == [
        (2, 0.5)
    ]


def test_refresh_replaces_only_affected_partitions(spark, place):
    source_rows = [
        make_version(1),
        make_version(2, region_id="xa-2"),
        make_version(3, region_id="XB-3"),
    ]
    table = PartitionedRegionTable(spark, place)
    table.refresh(create_df(spark, source_rows))
    files_before = get_file_identities(place)
    table.refresh(create_df(spark, [make_version(4), *source_rows[1:]]), ["XA"])
    assert files_before.items() < get_file_identities(place).items()
    added_paths = {
        path
        for path in get_file_identities(place).keys() - files_before
        if path.endswith(".parquet")
    }
    assert {path.split("/")[1] for path in added_paths} == {"country_code=XA"}

    df = table.read()
    assert sorted(df.select("version_id", "written_in").collect()) == [
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    assert len(df.inputFiles()) == 3
    assert not re.search("attempt=1-[^/]*/country_code=XA", " ".join(df.inputFiles()))
    assert re.search("PartitionFilters.*XB", get_plan(df.filter("country_code = 'XB'")))
