"""Split each layer into compact spatial shards by running k-means on all layers at once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import broadcast_if_small, join_on, lookup
from chronatlas.plans.scratch import persist_with_metric, store
from chronatlas.schemas import LAYER_KEYS

ROWS_PER_SHARD = 25
MAX_SHARDS = 8

# A layer has converged once at most this fraction of its rows would be reassigned.
_CONVERGENCE_THRESHOLD = 0.02
_QUANTILES = 32


def cluster_shards(
    points: DataFrame,
    rows_per_shard: int = ROWS_PER_SHARD,
    max_shards: int = MAX_SHARDS,
) -> DataFrame:
    """Cluster rows by ``x`` and ``y``, adding ``shard`` and its centroid ``shard_x``, ``shard_y``.

    Initial centres come from a fixed-size summary of each layer. Lloyd iterations then run over all
    rows until every layer converges, which takes only a few. Each iteration reduces the sum of
    squared distances, so the loop terminates. ``points`` is scanned several times.
    """
    initial_centres = store(_initialize_centres(points, rows_per_shard, max_shards))
    centres = initial_centres.selectExpr(
        "*", "centres AS earlier", "false AS are_means"
    )
    n_unconverged = None
    while n_unconverged != 0:
        centres, n_unconverged = persist_with_metric(
            store, _run_lloyd_iteration(points, centres), "count_if(restless)"
        )
    return (
        lookup(points, broadcast_if_small(centres), LAYER_KEYS)
        .selectExpr(
            *points.columns, "centres", f"{_nearest_centre_expr('earlier')} AS shard"
        )
        .selectExpr(
            "* EXCEPT (centres)",
            "centres[shard].x AS shard_x",
            "centres[shard].y AS shard_y",
        )
    )


def _nearest_centre_expr(centres_col: str) -> str:
    distance_struct = "named_struct('distance', hypot(c.x - x, c.y - y), 'shard', i)"
    return f"array_min(transform({centres_col}, (c, i) -> {distance_struct})).shard"


def _run_lloyd_iteration(points: DataFrame, state: DataFrame) -> DataFrame:
    """Update the ``centres`` of unconverged layers to the means of their assigned points.

    In the result, ``centres`` holds the means of the shards defined by the ``earlier`` centres.
    """
    assignments = lookup(points, broadcast_if_small(state), LAYER_KEYS).selectExpr(
        *LAYER_KEYS,
        "x",
        "y",
        f"{_nearest_centre_expr('centres')} AS shard",
        f"{_nearest_centre_expr('earlier')} AS was",
    )
    shard_stats = summarize(
        assignments,
        [*LAYER_KEYS, "shard"],
        "named_struct('x', avg(x), 'y', avg(y)) AS mean",
        "count(*) AS n_rows",
        "count_if(shard != was) AS n_moved",
    )
    layer_stats = summarize(
        shard_stats,
        LAYER_KEYS,
        "map_from_entries(collect_list(struct(shard, mean))) AS means",
        f"sum(n_moved) > sum(n_rows) * {_CONVERGENCE_THRESHOLD} AS many_moved",
    )
    return (
        join_on(state, layer_stats, LAYER_KEYS)
        .withColumn("restless", expr("many_moved OR NOT are_means"))
        .selectExpr(
            *LAYER_KEYS,
            "restless",
            "true AS are_means",
            "IF(restless, centres, earlier) AS earlier",
            "IF(restless, transform(centres, (c, i) -> coalesce(means[i], c)), centres) AS centres",
        )
    )


def _initialize_centres(
    points: DataFrame, rows_per_shard: int, max_shards: int
) -> DataFrame:
    """Seed each layer's centres by clustering the cells of a density-adaptive quantile grid."""
    percentiles = ", ".join(f"{step / _QUANTILES}D" for step in range(1, _QUANTILES))
    grids = summarize(
        points,
        LAYER_KEYS,
        *(
            f"percentile_approx({axis}, array({percentiles}), 1000) AS cuts_{axis}"
            for axis in "xy"
        ),
    )
    cells = summarize(
        lookup(points, broadcast_if_small(grids), LAYER_KEYS),
        [
            *LAYER_KEYS,
            *(
                f"size(filter(cuts_{axis}, cut -> cut < {axis})) AS cell_{axis}"
                for axis in "xy"
            ),
        ],
        "named_struct('x', avg(x), 'y', avg(y), 'weight', count(*)) AS cell",
    )
    summaries = summarize(
        cells,
        LAYER_KEYS,
        "sort_array(collect_list(cell)) AS cells",
        f"least(ceil(sum(cell.weight) / {rows_per_shard}), {max_shards}) AS n_shards",
    )
    seed_udf = arrow_udf(_seed_layers, "array<struct<x: double, y: double>>")
    return summaries.select(*LAYER_KEYS, seed_udf("cells", "n_shards").alias("centres"))


def _seed_layers(cells: pa.Array, n_shards: pa.Array) -> pa.Array:
    initial_centres = []
    for layer_cells, n_clusters in zip(cells, n_shards.to_pylist()):
        x, y, weights = (column.to_numpy() for column in layer_cells.values.flatten())
        initial_centres.append(
            [
                {"x": c.real, "y": c.imag}
                for c in _k_means(x + 1j * y, weights, n_clusters)
            ]
        )
    return pa.array(
        initial_centres, pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))
    )


def _k_means(points: np.ndarray, weights: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run weighted k-means on complex ``points``, seeded from consecutive equal-weight ranges."""
    labels = ((np.cumsum(weights) - weights / 2) * n_clusters / weights.sum()).astype(
        int
    )
    cost = np.inf
    while True:
        centres = np.array(
            [
                np.average(points[labels == label], weights=weights[labels == label])
                for label in np.unique(labels)
            ]
        )
        distances = np.abs(points[:, None] - centres)
        labels, new_cost = (
            distances.argmin(axis=1),
            weights @ distances.min(axis=1) ** 2,
        )
        if new_cost >= cost:
            return centres
        cost = new_cost
