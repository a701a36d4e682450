"""Build the base rows that all exports derive from: each slice's regions and their attributes.

If m versions of a region are active in a slice, each of them appears m times. These operators
track that multiplicity in the ``copies`` column and explode rows only as a final step, if at all.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronatlas.operators.slicing import (
    in_slices,
    compute_slice_boundaries,
    build_time_slices,
    build_timelines,
    with_boundaries,
)
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import lookup
from chronatlas.plans.ordering import join_and_range_partition
from chronatlas.plans.tasks import evaluate_once
from chronatlas.schemas import LAYER_KEYS, REGION_KEYS

_VERSION_KEY_COLUMNS = ("node_type_slug", "region_id", "version_id")
_ROW_OVERHEAD_BYTES = 300


def _count_active_versions(slice_start: str, slice_end: str) -> str:
    """Return a SQL expression that counts a region's active versions in a slice."""
    return f"""
        coalesce(
            aggregate(history, 0L, (active, step) -> active
                + IF(step.boundary <= {slice_start}, step.n_opened, 0)
                - IF(step.boundary < {slice_end}, step.n_closed, 0)),
            1L)"""


def with_history(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Drop ``rows`` with a null region id and add the ``history`` column used to count copies.

    ``history`` lists how many of the region's ``versions`` start and end in each distinct year. It
    is null for regions with a single version.
    """
    boundaries = compute_slice_boundaries(
        versions.filter("region_id IS NOT NULL"), REGION_KEYS
    )
    histories = summarize(
        boundaries,
        REGION_KEYS,
        "sum(n_opened) AS n_versions",
        "sort_array(collect_list(struct(boundary, n_opened, n_closed))) AS history",
    )
    multi_version = histories.filter("n_versions > 1").drop("n_versions")
    return lookup(
        rows.filter("region_id IS NOT NULL"), multi_version, REGION_KEYS[::-1], "left"
    )


def build_weighted_base(
    versions: DataFrame, rows: DataFrame | None = None
) -> DataFrame:
    """Return one row per version and slice it is exported in, with its number of ``copies``.

    ``rows`` may be a subset of ``versions`` with extra columns. Slices and copies are always computed
    from all ``versions``, so filtered-out rows still contribute slice boundaries. Use this for narrow
    rows that will be aggregated; use ``with_slices`` for rows with geometry.
    """
    rows = with_history(versions if rows is None else rows, versions)
    return _expand_to_slices(with_boundaries(rows, versions))


def _expand_to_slices(rows: DataFrame) -> DataFrame:
    sliced = in_slices(rows, last="exported_until")
    copies_expr = _count_active_versions("slice_start", "slice_end")
    return sliced.selectExpr("* EXCEPT (history)", f"{copies_expr} AS copies")


def with_slices(
    versions: DataFrame, slices: DataFrame | None = None, rows: DataFrame | None = None
) -> DataFrame:
    """Return the exported versions, each with an array of its ``slices`` and their ``copies``.

    Pass ``slices`` to restrict the slices or add columns to them, and ``rows`` to restrict the
    versions. Slices and copies are computed from ids and years only. Geometry is then shuffled once,
    range-partitioned by level and id and balanced by output bytes, so a heavily repeated region is
    spread across as many tasks as needed.
    """
    rows = versions if rows is None else rows
    slices = build_time_slices(versions).drop("n_active") if slices is None else slices
    fields = [name for name in slices.columns if name not in LAYER_KEYS]
    layer_slices = summarize(
        slices, LAYER_KEYS, f"collect_list(struct({', '.join(fields)})) AS offered"
    )
    size_expr = (
        f"{_ROW_OVERHEAD_BYTES}D + coalesce(octet_length(geometry), 0) AS n_bytes"
    )
    projected = rows.selectExpr(
        "version_id", *REGION_KEYS, "year_start", "exported_until", size_expr
    )
    covered_slices = "filter(offered, s -> year_start <= s.slice_start AND exported_until >= s.slice_end)"
    struct_args = ", ".join(f"'{name}', s.{name}" for name in fields)
    slice_struct = f"named_struct({struct_args}, 'copies', {_count_active_versions('s.slice_start', 's.slice_end')})"
    version_slices = evaluate_once(
        lookup(with_history(projected, versions), layer_slices, LAYER_KEYS),
        slices=f"transform({covered_slices}, s -> {slice_struct})",
    )
    weight_expr = "n_bytes * aggregate(slices, 1L, (n, s) -> n + s.copies) AS weight"
    weighted = version_slices.filter("size(slices) > 0").selectExpr(
        "country", *_VERSION_KEY_COLUMNS, "slices", weight_expr
    )
    return join_and_range_partition(
        rows.filter("region_id IS NOT NULL"), weighted, _VERSION_KEY_COLUMNS, LAYER_KEYS
    )


def explode_slices(rows: DataFrame) -> DataFrame:
    """Explode the ``slices`` array into one row per slice."""
    return rows.selectExpr("* EXCEPT (slices)", "inline(slices)")


def with_slice_years(rows: DataFrame) -> DataFrame:
    """Replace ``year_start`` and ``year_end`` with the slice bounds, as exposed to clients."""
    renames = {"slice_start": "year_start", "slice_end": "year_end"}
    return rows.drop(*renames.values()).withColumnsRenamed(renames)


def explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    return rows.selectExpr("*", "explode(sequence(1L, copies)) AS copy").drop(
        "copies", "copy"
    )


def count_base_rows(versions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count base rows per slice and ``group_cols`` as ``n_with_geometry`` and ``n_null_geometry``.

    Versions with the same group, year range and history are pre-aggregated before slice expansion.
    """
    projected = versions.selectExpr(
        *REGION_KEYS,
        *group_cols,
        "year_start",
        "exported_until",
        "geometry IS NOT NULL AS has_geometry",
    )
    preaggregated = summarize(
        with_history(projected, versions),
        [*LAYER_KEYS, *group_cols, "year_start", "exported_until", "history"],
        "count_if(has_geometry) AS n_with",
        "count_if(NOT has_geometry) AS n_without",
    )
    return summarize(
        _expand_to_slices(lookup(preaggregated, build_timelines(versions), LAYER_KEYS)),
        [*LAYER_KEYS, *group_cols, "slice_start", "slice_end"],
        "sum(n_with * copies) AS n_with_geometry",
        "sum(n_without * copies) AS n_null_geometry",
    )


def get_slices_with_geometry(
    versions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct slices and ``group_cols`` values that have a base row with geometry."""
    intervals = (
        versions.filter("region_id IS NOT NULL AND geometry IS NOT NULL")
        .select(*LAYER_KEYS, *group_cols, "year_start", "exported_until")
        .distinct()
    )
    sliced = in_slices(
        lookup(intervals, build_timelines(versions), LAYER_KEYS), last="exported_until"
    )
    return sliced.select(
        *LAYER_KEYS, *group_cols, "slice_start", "slice_end"
    ).distinct()
