"""Resolve requests for a layer and year range to time slices.

Each layer's slices are collected into a single lookup row, so requests for a heavily requested
layer can be resolved without shuffling them.
"""

from pyspark.sql import DataFrame

from chronatlas.operators.base import count_base_rows, get_slices_with_geometry
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import broadcast_if_small, lookup
from chronatlas.schemas import LAYER_KEYS

_MATCHING_SLICES = (
    "filter(slices, s -> s.slice_start <= year_start AND s.slice_end >= year_end)"
)


def resolve_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Summarize the slices containing each distinct request's year range, with feature counts."""
    slices_by_layer = summarize(
        count_base_rows(versions),
        LAYER_KEYS,
        "collect_list(struct(slice_start, slice_end, n_with_geometry, n_null_geometry)) AS slices",
    )

    def sum_over_matches(term: str) -> str:
        return f"coalesce(aggregate(matches, 0L, (sum, s) -> sum + {term}), 0)"

    return (
        lookup(
            requests.distinct(), broadcast_if_small(slices_by_layer), LAYER_KEYS, "left"
        )
        .selectExpr("request_id", f"{_MATCHING_SLICES} AS matches")
        .selectExpr(
            "request_id",
            f"{sum_over_matches('1')} AS n_slices",
            "array_min(matches.slice_start) AS slice_start",
            "array_max(matches.slice_end) AS slice_end",
            f"{sum_over_matches('s.n_with_geometry + s.n_null_geometry')} AS n_features",
            f"{sum_over_matches('s.n_with_geometry')} AS n_with_geometry",
        )
    )


def get_available_slices(versions: DataFrame) -> DataFrame:
    """Collect each layer's catalog ``slices`` into a lookup table for ``with_serving_slice``."""
    slices_expr = "collect_list(struct(slice_start, slice_end)) AS slices"
    return broadcast_if_small(
        summarize(get_slices_with_geometry(versions), LAYER_KEYS, slices_expr)
    )


def with_serving_slice(requests: DataFrame, available_slices: DataFrame) -> DataFrame:
    """Add the earliest available slice containing each request's year range, or nulls if none."""
    return (
        lookup(requests, available_slices, LAYER_KEYS, "left")
        .selectExpr(*requests.columns, f"array_min({_MATCHING_SLICES}) AS serving")
        .selectExpr(*requests.columns, "serving.*")
    )
