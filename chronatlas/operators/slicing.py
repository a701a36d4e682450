"""Split each layer's timeline into slices within which its set of regions is constant.

Every year in which a version starts or ends is a *boundary*. A *slice* runs from one boundary to
the year before the next, and a version is *active* in the slices that its year range covers.
Per-layer and per-region state has one entry per distinct year, regardless of the version count.
All functions expect cleaned versions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronatlas.plans.grouping import get_top_row_per_group, summarize
from chronatlas.plans.joins import broadcast_if_small, lookup
from chronatlas.plans.ordering import with_run_number
from chronatlas.schemas import LAYER_KEYS, REGION_KEYS, SLICE_KEYS

# If a region has several versions in one slice, the highest-ranked by these columns is selected.
_PRECEDENCE_COLUMNS = ("year_start", "version_id")


def compute_slice_boundaries(
    versions: DataFrame, keys: Sequence[str] = LAYER_KEYS
) -> DataFrame:
    """Count the versions that start and end at each ``boundary`` of each group.

    ``n_starts`` and ``n_ends`` count all versions. ``n_opened`` and ``n_closed`` exclude those
    with reversed year ranges, which create boundaries but are never active.
    """
    boundary_events = versions.selectExpr(
        *keys,
        "year_start <= year_end AS forward",
        "posexplode(array(year_start, year_end)) AS (side, boundary)",
    )
    return summarize(
        boundary_events,
        [*keys, "boundary"],
        "count_if(side = 0) AS n_starts",
        "count_if(side = 1) AS n_ends",
        "count_if(side = 0 AND forward) AS n_opened",
        "count_if(side = 1 AND forward) AS n_closed",
    )


def build_time_slices(
    versions: DataFrame, keys: Sequence[str] = LAYER_KEYS
) -> DataFrame:
    """Return each group's slices, including empty ones, with ``n_active`` from running totals."""
    window_spec = f"(PARTITION BY {', '.join(keys)} ORDER BY boundary)"
    return (
        compute_slice_boundaries(versions, keys)
        .selectExpr(
            *keys,
            "n_closed",
            "boundary AS slice_start",
            f"lead(boundary) OVER {window_spec} - 1 AS slice_end",
            f"sum(n_opened - n_closed) OVER {window_spec} AS n_open",
        )
        .filter("slice_end IS NOT NULL")
        .selectExpr(
            *keys,
            "slice_start",
            "slice_end",
            # A version is still active in a slice that contains only its end year.
            "n_open + IF(slice_start = slice_end, n_closed, 0) AS n_active",
        )
    )


def build_timelines(versions: DataFrame, keys: Sequence[str] = LAYER_KEYS) -> DataFrame:
    """Return one row per group with its sorted ``boundaries``."""
    years = versions.selectExpr(
        *keys, "explode(array(year_start, year_end)) AS year"
    ).distinct()
    return summarize(years, keys, "sort_array(collect_list(year)) AS boundaries")


def with_boundaries(
    df: DataFrame, versions: DataFrame | None = None, keys: Sequence[str] = LAYER_KEYS
) -> DataFrame:
    """Add the ``boundaries`` of each row's group, from ``versions`` if given or else ``df``."""
    timeline = build_timelines(df if versions is None else versions, keys)
    return lookup(df, broadcast_if_small(timeline), keys)


def in_slices(
    df: DataFrame, first: str = "year_start", last: str = "year_end"
) -> DataFrame:
    """Explode ``boundaries`` into one row per slice between ``first`` and ``last``."""
    return (
        df.selectExpr("*", "posexplode(boundaries) AS (slice_no, slice_start)")
        .selectExpr(
            "* EXCEPT (boundaries)", "get(boundaries, slice_no + 1) - 1 AS slice_end"
        )
        .filter(f"{first} <= slice_start AND {last} >= slice_end")
    )


def get_slice_contents(versions: DataFrame) -> DataFrame:
    """Return one row per version and slice in which it is active."""
    return in_slices(with_boundaries(versions))


def get_active_spans(df: DataFrame) -> DataFrame:
    """Add each row's active span, ``first_year`` to ``last_year``, and drop never-active rows.

    Requires a ``boundaries`` column. A version's slices are contiguous, so this can replace
    ``in_slices`` without exploding to one row per slice.
    """
    last_year_expr = "IF(array_contains(boundaries, year_end + 1L), year_end, try_subtract(year_end, 1))"
    spans = df.selectExpr(
        "*", "year_start AS first_year", f"{last_year_expr} AS last_year"
    )
    return spans.filter("first_year <= last_year")


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's overlapping or adjacent spans into runs, numbered by ``run_no``."""
    deduplicated = summarize(
        spans, [*keys, "first_year"], "max(last_year) AS last_year"
    )
    return summarize(
        with_run_number(deduplicated, keys, "first_year", "last_year + 1L"),
        [*keys, "run_no"],
        "min(first_year) AS first_year",
        "max(last_year) AS last_year",
    )


def get_latest_version_per_slice(slice_contents: DataFrame, *columns: str) -> DataFrame:
    """Return the latest-starting version's ``columns`` per slice and region, plus ``n_versions``."""
    candidates = slice_contents.filter("region_id IS NOT NULL").select(
        *SLICE_KEYS, "region_id", *_PRECEDENCE_COLUMNS, *columns
    )
    return get_top_row_per_group(
        candidates,
        ["region_id", *SLICE_KEYS],
        _PRECEDENCE_COLUMNS,
        "count(*) AS n_versions",
    )


def as_of_year(versions: DataFrame, year: int, *columns: str) -> DataFrame:
    """Return a snapshot with one version per region active in the slice containing ``year``."""
    years = versions.selectExpr(
        *LAYER_KEYS, "explode(array(year_start, year_end)) AS boundary"
    )
    slice_bounds = summarize(
        years,
        LAYER_KEYS,
        f"max(boundary) FILTER (WHERE boundary <= {year:d}) AS slice_start",
        f"min(boundary) FILTER (WHERE boundary > {year:d}) - 1 AS slice_end",
    )
    candidates = versions.filter(f"{year:d} BETWEEN year_start AND year_end")
    active = lookup(candidates, broadcast_if_small(slice_bounds), LAYER_KEYS).filter(
        "year_end >= slice_end"
    )
    return get_latest_version_per_slice(active, *columns)


def build_cross_country_slices(versions: DataFrame) -> DataFrame:
    """Build slices per region level across countries, counting versions, regions and countries."""
    level_keys = ["node_type_slug"]
    span_cols = ["first_year", "last_year"]
    timeline = broadcast_if_small(build_timelines(versions, level_keys))
    spans = get_active_spans(
        lookup(versions.filter("region_id IS NOT NULL"), timeline, level_keys)
    )
    counts = summarize(
        spans, [*LAYER_KEYS, *span_cols], "count(*) AS n_versions"
    ).unionByName(
        summarize(
            merge_spans(spans, REGION_KEYS),
            [*LAYER_KEYS, *span_cols],
            "count(*) AS n_regions",
        ),
        allowMissingColumns=True,
    )
    return summarize(
        in_slices(lookup(counts, timeline, level_keys), *span_cols),
        [*level_keys, "slice_start", "slice_end"],
        "sum(n_versions) AS n_versions",
        "sum(n_regions) AS n_regions",
        "count(DISTINCT country) AS n_countries",
    )
