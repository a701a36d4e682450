"""Data quality checks and summaries for region version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronatlas.functions import json_text
from chronatlas.operators import slicing
from chronatlas.operators.base import get_slices_with_geometry
from chronatlas.operators.cleaning import clean_versions, rejected_versions
from chronatlas.operators.geometry import normalize_geometries
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import broadcast_if_small, join_on, lookup, salted_join
from chronatlas.plans.ordering import with_run_number
from chronatlas.plans.scratch import materialize
from chronatlas.schemas import LAYER_KEYS, REGION_KEYS, REGION_COLUMNS, SLICE_KEYS

_CONTENT_COLUMNS = [
    column for column in REGION_COLUMNS if column not in ("year_start", "year_end")
]


def find_unexported_versions(source: DataFrame) -> DataFrame:
    """Return source rows excluded from all exports, each with the first applicable ``reason``."""
    versions = clean_versions(source)
    catalog_slices = summarize(
        get_slices_with_geometry(versions),
        LAYER_KEYS,
        "collect_list(struct(slice_start, slice_end)) AS listed",
    )
    first_slice_end = "get(boundaries, int(array_position(boundaries, year_start))) - 1"
    covers_slice = "s -> year_start <= s.slice_start AND s.slice_end <= exported_until"
    reason = f"""
        CASE WHEN region_id IS NULL THEN 'no_id'
             WHEN ({first_slice_end} <= exported_until) IS NOT TRUE THEN 'no_slice'
             WHEN exists(listed, {covers_slice}) IS NOT TRUE THEN 'no_catalog_row' END"""
    versions_with_boundaries = slicing.with_boundaries(versions)
    return (
        lookup(
            versions_with_boundaries,
            broadcast_if_small(catalog_slices),
            LAYER_KEYS,
            "left",
        )
        .selectExpr("version_id", *REGION_KEYS, f"{reason} AS reason")
        .filter("reason IS NOT NULL")
        .union(rejected_versions(source).select("version_id", *REGION_KEYS, "reason"))
    )


def find_overlapping_versions(source: DataFrame) -> DataFrame:
    """Return pairs of versions of the same region that share slices, with an ``identical`` flag.

    Each pair is matched only in the first slice of its later version, so the cost scales with the
    number of overlapping pairs rather than quadratically with a region's version count.
    """
    versions = clean_versions(
        source.selectExpr("*", f"{json_text.digest(*REGION_COLUMNS)} AS content")
    )
    multi_version_flags = summarize(
        versions.filter("region_id IS NOT NULL"), REGION_KEYS, "count(*) > 1 AS several"
    )
    spans = slicing.get_active_spans(slicing.with_boundaries(versions)).selectExpr(
        *REGION_KEYS,
        """named_struct(
               'first_slice', array_position(boundaries, first_year), 'id', version_id,
               'last_slice', array_position(boundaries, last_year + 1) - 1,
               'first_year', first_year, 'last_year', last_year, 'content', content) AS span""",
    )
    spans = materialize(
        lookup(
            spans, multi_version_flags.filter("several"), REGION_KEYS[::-1], "left_semi"
        )
    )
    pairs = salted_join(
        spans.selectExpr(
            *REGION_KEYS,
            "span AS earlier",
            "explode(sequence(span.first_slice, span.last_slice)) AS slice_no",
        ),
        spans.selectExpr(*REGION_KEYS, "span AS later", "span.first_slice AS slice_no"),
        [*REGION_KEYS, "slice_no"],
    )
    return pairs.filter("earlier < later").selectExpr(
        "least(earlier.id, later.id) AS version_a",
        "greatest(earlier.id, later.id) AS version_b",
        *REGION_KEYS,
        "least(earlier.last_slice, later.last_slice) - slice_no + 1 AS n_slices",
        "later.first_year",
        "least(earlier.last_year, later.last_year) AS last_year",
        "earlier.content = later.content AS identical",
    )


def find_validity_gaps(versions: DataFrame) -> DataFrame:
    """Return the year ranges between each region's consecutive validity periods.

    ``layer_empty`` is true if the entire layer has no active versions during the gap.
    """
    spans = slicing.get_active_spans(slicing.with_boundaries(versions))
    validity_periods = slicing.merge_spans(
        spans.filter("region_id IS NOT NULL"), REGION_KEYS
    )
    gaps = validity_periods.selectExpr(
        *REGION_KEYS,
        "last_year + 1 AS gap_start",
        f"lead(first_year) OVER (PARTITION BY {', '.join(REGION_KEYS)} ORDER BY run_no) - 1 AS gap_end",
    ).filter("gap_end IS NOT NULL")
    layer_coverage = summarize(
        slicing.merge_spans(spans, LAYER_KEYS),
        LAYER_KEYS,
        "collect_list(struct(first_year, last_year)) AS runs",
    )
    overlaps_gap = "run -> run.first_year <= gap_end AND run.last_year >= gap_start"
    return lookup(gaps, layer_coverage, LAYER_KEYS).selectExpr(
        *gaps.columns, f"NOT exists(runs, {overlaps_gap}) AS layer_empty"
    )


def coalesce_versions(versions: DataFrame) -> DataFrame:
    """Merge versions with identical content whose slices overlap or are adjacent."""
    hashed = normalize_geometries(versions.filter("region_id IS NOT NULL")).selectExpr(
        "*", f"{json_text.digest(*_CONTENT_COLUMNS)} AS content"
    )
    group_keys = ["content", *REGION_KEYS, "name"]
    spans_by_start = summarize(
        slicing.get_active_spans(slicing.with_boundaries(hashed, versions)),
        [*group_keys, "first_year"],
        "max(last_year) AS last_year",
        "min(version_id) AS version_id",
        "count(*) AS n_versions",
    )
    merged_spans = summarize(
        with_run_number(spans_by_start, ["content"], "first_year", "last_year + 1L"),
        [*group_keys, "run_no"],
        "min(version_id) AS first_version_id",
        "min(first_year) AS first_year",
        "max(last_year) AS last_year",
        "sum(n_versions) AS n_versions",
    )
    return merged_spans.select(
        "first_version_id",
        *REGION_KEYS,
        "name",
        "first_year",
        "last_year",
        "n_versions",
    )


def compute_slice_turnover(versions: DataFrame) -> DataFrame:
    """Count the regions added, removed, kept, renamed and reshaped since the previous slice.

    The first slice of each layer is omitted.
    """
    timeline = broadcast_if_small(slicing.build_timelines(versions))
    hashed = normalize_geometries(versions).selectExpr(
        "*", "unhex(sha2(geometry, 256)) AS shape"
    )
    slice_versions = slicing.in_slices(lookup(hashed, timeline, LAYER_KEYS))
    latest_versions = slicing.get_latest_version_per_slice(
        slice_versions, "name", "shape"
    ).selectExpr(
        "*",
        f"""lag(struct(slice_end, name, shape))
            OVER (PARTITION BY {", ".join(REGION_KEYS[::-1])} ORDER BY slice_start) AS before""",
    )
    in_previous_slice = "before.slice_end + 1 = slice_start"
    counts = summarize(
        latest_versions,
        SLICE_KEYS,
        "count(*) AS n_regions",
        f"count_if({in_previous_slice}) AS n_kept",
        f"count_if({in_previous_slice} AND NOT before.name <=> name) AS n_renamed",
        f"count_if({in_previous_slice} AND NOT before.shape <=> shape) AS n_reshaped",
    )
    all_slices = slicing.in_slices(timeline, "slice_start", "slice_end")
    previous_count = f"lag(n_regions) OVER (PARTITION BY {', '.join(LAYER_KEYS)} ORDER BY slice_start)"
    totals = summarize(
        counts.unionByName(all_slices.select(*SLICE_KEYS), allowMissingColumns=True),
        SLICE_KEYS,
        *(
            f"coalesce(sum({column}), 0) AS {column}"
            for column in counts.columns[len(SLICE_KEYS) :]
        ),
    )
    return totals.selectExpr(
        *LAYER_KEYS,
        "slice_start",
        "n_regions - n_kept AS n_added",
        f"{previous_count} - n_kept AS n_removed",
        "n_kept",
        "n_renamed",
        "n_reshaped",
    ).filter("n_removed IS NOT NULL")


def versions_from_features(
    features: DataFrame,
    content_columns: Sequence[str] = (*REGION_KEYS, "name", "geometry"),
) -> DataFrame:
    """Deduplicate exported features into one row per distinct content and contiguous year range.

    Ranges are merged on a digest of ``content_columns``. The full content is shuffled once and
    joined back at the end.
    """
    valid_features = materialize(
        features.dropna(subset=list(REGION_KEYS))
        .filter("year_start <= year_end")
        .selectExpr(
            *content_columns,
            "path",
            "year_start AS first_year",
            "year_end AS last_year",
            f"{json_text.digest(*content_columns)} AS digest",
        )
    )
    merged_spans = slicing.merge_spans(valid_features, ["digest"]).selectExpr(
        "digest", "first_year AS year_start", "last_year AS year_end"
    )
    counts = summarize(
        lookup(valid_features, merged_spans, ["digest"]).filter(
            "first_year BETWEEN year_start AND year_end"
        ),
        ["digest", "year_start", "year_end"],
        "count(*) AS n_features",
        "count(DISTINCT path) AS n_files",
    )
    distinct_content = valid_features.select("digest", *content_columns).dropDuplicates(
        ["digest"]
    )
    return join_on(distinct_content, counts, ["digest"]).drop("digest")
