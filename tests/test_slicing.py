"""Tests for the time slicing rules, data distribution and query plans."""

import math
import random
import re

import pytest

from chronatlas.operators import base, features, slicing
from chronatlas.operators.cleaning import clean_versions, rejected_versions
from chronatlas.plans.tasks import get_task_slots
from chronatlas.queries import inputs
from chronatlas.queries.slicing import region_base
from chronatlas.schemas import REGION_VERSIONS
from chronatlas.sources.tables import conform_to_schema
from tests.helpers import (
    create_df,
    logged_tasks,
    get_plan,
    count_rows_per_partition,
    save,
    settings,
    shape,
    make_version,
)

SLICING_CASES = {
    "an end year is exclusive where a successor starts in it": (
        [("a", None, 2020), ("b", 2020, 2023), ("c", 2023, None), ("d", None, None)],
        {(1, 2019): "ad", (2020, 2022): "bd", (2023, 9999): "cd"},
    ),
    "an end year gets a slice of its own if the next year is a boundary": (
        [("a", None, 2019), ("b", 2020, None)],
        {(1, 2018): "a", (2019, 2019): "a", (2020, 9999): "b"},
    ),
    "a single boundary opens no slice": ([("a", 2005, 2005)], {}),
    "a slice that nothing covers has no rows": (
        [("a", 1, 2000), ("b", 2010, None)],
        {(1, 1999): "a", (2010, 9999): "b"},
    ),
    "versions that are active together multiply": (
        [("a", None, None)] * 3,
        {(1, 9999): "a" * 9},
    ),
    "reversed years and missing ids cut slices but fill none": (
        [("a", None, None), ("b", 2010, 2000), (None, 2020, None)],
        {(1, 1999): "a", (2000, 2009): "a", (2010, 2019): "a", (2020, 9999): "a"},
    ),
    "an open end counts in the year 10000 but is not exported there": (
        [("a", None, None), ("a", 10000, 10001)],
        {(1, 9999): "a", (10000, 10000): "aa"},
    ),
    "halves round to even": ([("a", 2018.5, 2019.5)], {(2018, 2019): "a"}),
}


@pytest.mark.parametrize("spans, expected", SLICING_CASES.values(), ids=SLICING_CASES)
def test_base_rows(spark, spans, expected):
    source = [
        make_version(version_id, region_id=region_id, year_start=start, year_end=end)
        for version_id, (region_id, start, end) in enumerate(spans)
    ]
    versions = clean_versions(create_df(spark, source))
    for weighted_df in (
        base.build_weighted_base(versions),
        base.explode_slices(base.with_slices(versions)),
    ):
        rows = base.explode_copies(weighted_df).collect()
        assert sorted(
            (row.slice_start, row.slice_end, row.region_id) for row in rows
        ) == [
            (*years, region_id)
            for years, region_ids in expected.items()
            for region_id in region_ids
        ]


@pytest.fixture(scope="module")
def one_busy_region(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("busy")
    hot_key_rows = [make_version(-n, region_id="XA-1500-busy") for n in range(1, 3001)]
    save(
        data_dir,
        "region_versions",
        hot_key_rows + [make_version(n) for n in range(27_000)],
    )
    return str(data_dir)


def _build_feature_records(spark, data_dir):
    versions = inputs.load_versions(spark, data_dir)
    return features.render_feature_records(versions, features.build_endpoints(versions))


@pytest.mark.parametrize("rows_of_table", [region_base, _build_feature_records])
def test_skewed_region_is_balanced_across_partitions(
    spark, one_busy_region, rows_of_table
):
    counts = count_rows_per_partition(rows_of_table(spark, one_busy_region))
    assert sum(counts) == 3000**2 + 27_000
    assert max(counts) < 2 * sum(counts) / get_task_slots(spark)


@pytest.mark.parametrize("rows_of_table", [region_base, _build_feature_records])
@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_geometry_is_shuffled_once(spark, tmp_path, rows_of_table, threshold):
    rng = random.Random(0)
    lines = [
        shape("LineString", [[rng.random(), n] for n in range(500)]) for _ in range(200)
    ]
    source = [
        make_version(n, region_id=f"XA-{n // 2}", geometry=line)
        for n, line in enumerate(lines)
    ]
    save(tmp_path, "region_versions", source)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        with logged_tasks(spark, tmp_path / "events") as tasks:
            plan = get_plan(df := rows_of_table(spark, str(tmp_path)))
            df.write.format("noop").mode("append").save()
    assert len(re.findall(r"\) Exchange\nInput.*geometry", plan)) == 1
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < sum(map(len, lines))


def test_rejected_rows_have_a_reason(spark):
    source = [
        make_version(1),
        make_version(2, country=None, year_end=math.nan),
        make_version(3, year_start=math.nan),
        make_version(4, year_end=2**31 - 0.5),
    ]
    rejected_df = rejected_versions(create_df(spark, source)).select(
        "version_id", "reason"
    )
    assert dict(rejected_df.collect()) == {2: "no_layer", 3: "bad_year", 4: "bad_year"}


def test_missing_column_raises_error(spark):
    with pytest.raises(ValueError, match="biome"):
        conform_to_schema(
            create_df(spark, [make_version(1)]).drop("biome"), REGION_VERSIONS
        )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tmp_path):
    save(tmp_path, "region_versions", [make_version(1)])
    versions = inputs.load_versions(spark, str(tmp_path))
    assert "geometry" not in get_plan(slicing.build_time_slices(versions))
    request_plan = get_plan(
        features.get_features_for_request(versions, "ARCADIA", "shire", 2020, 2021)
    )
    assert request_plan.count("EqualTo(country,ARCADIA)") == request_plan.count(
        "PushedFilters"
    )
