"""Ranking and selection without sorting a whole group in one task."""

import json
from bisect import bisect
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    from_json,
    get,
    lit,
    struct,
    when,
)

from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import broadcast_if_small, lookup
from chronatlas.plans.scratch import materialize, persist_with_metric
from chronatlas.plans.tasks import evaluate_once, get_task_slots

VALUES_PER_TASK = 1_000_000
BYTES_PER_TASK = 256 << 20
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 2_000_000
_GROUP_BUCKETS = 4096

# Histogram buckets per doubling of the value. Each pass splits one bucket from the previous pass
# into 2**16, and a bucket in the final pass holds at most about 2**16 distinct doubles.
_BUCKET_SCALES = (2**6, 2**22, 2**38)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by ``order_by``. Output partitions follow the same order.

    Rows are numbered within range partitions and offset by the sizes of the preceding partitions,
    so only one count per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("part").agg(F.min("serial"), count("*")).collect()
    )
    first_row_numbers = accumulate(
        (n_rows for _, _, n_rows in partition_stats), initial=1
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, first_serial, _), first_row_number in zip(
        partition_stats, first_row_numbers
    ):
        offsets[partition_id] = first_row_number - first_serial
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[part]"
    return partitioned.selectExpr(
        f"serial + {offset_expr} AS {output_col}", *df.columns
    )


def with_group_row_number(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number per ``key`` by ``order_by``; one key may span many tasks."""
    numbered = with_global_row_number(
        df, [col(column) for column in (key, *order_by)], "overall_no"
    )
    group_offsets = summarize(numbered, [key], "min(overall_no) AS first_no")
    return lookup(numbered, broadcast_if_small(group_offsets), [key]).selectExpr(
        *df.columns, f"overall_no - first_no AS {output_col}"
    )


def range_partition_by_weight(
    df: DataFrame, weights: DataFrame, total_weight: float, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` on ``order_by``, balancing output size, and add ``range_no``.

    ``weights`` holds the output ``weight`` in bytes of each sort key, summing to ``total_weight``.
    Spark's range partitioner balances input rows and cannot account for output size. As in Spark,
    the bounds come from a size-limited sample, but here rows are sampled in proportion to weight.
    """
    n_ranges = max(get_task_slots(df.sparkSession), int(total_weight // BYTES_PER_TASK))
    weight_per_sample = max(total_weight, 1) / min(
        n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES
    )
    uniform_expr = f"(xxhash64({', '.join(order_by)}) / {2.0**64}D + 0.5D)"
    sampled_df = weights.filter(f"{uniform_expr} * {weight_per_sample}D < weight")
    sample = sorted(sampled_df.select(*order_by, "weight").collect())
    cum_weights = list(accumulate(max(row.weight, weight_per_sample) for row in sample))
    bound_indices = (
        bisect(cum_weights, cum_weights[-1] * n / n_ranges)
        for n in range(1, n_ranges)
        if sample
    )
    bounds_json = json.dumps(
        [dict(zip(order_by, sample[index])) for index in bound_indices]
    )
    bounds = from_json(
        lit(bounds_json), f"array<{df.select(*order_by).schema.simpleString()}>"
    )

    def advance_binary_search(position: Column, stride: Column) -> Column:
        is_at_or_above_bound = get(bounds, position + stride - 1) <= struct(*order_by)
        return when(is_at_or_above_bound, position + stride).otherwise(position)

    strides = lit([1 << bit for bit in reversed(range(n_ranges.bit_length()))])
    numbered = df.withColumn(
        "range_no", aggregate(strides, lit(0), advance_binary_search)
    )
    return numbered.repartitionById(n_ranges, "range_no")


def join_and_range_partition(
    payloads: DataFrame,
    metadata: DataFrame,
    order_by: Sequence[str],
    group_keys: Sequence[str],
) -> DataFrame:
    """Inner join on the unique key ``order_by`` and ``range_partition_by_weight`` in one shuffle.

    ``payloads`` has large rows; ``metadata`` has small rows with a ``weight``. Most payload rows
    whose ``group_keys`` have no metadata are filtered out before the shuffle.
    """
    metadata_cols = [
        name for name in metadata.columns if name not in (*payloads.columns, "weight")
    ]
    bucket_expr = f"pmod(hash({', '.join(group_keys)}), {_GROUP_BUCKETS})"
    metrics_expr = (
        f"struct(coalesce(sum(double(weight)), 0), collect_set({bucket_expr}))"
    )
    metadata, (total_weight, buckets) = persist_with_metric(
        materialize, metadata, metrics_expr
    )
    bucket_mask = bytes(map(set(buckets).__contains__, range(_GROUP_BUCKETS)))
    combined = payloads.filter(
        f"substring(X'{bucket_mask.hex()}', {bucket_expr} + 1, 1) = X'01'"
    ).unionByName(
        metadata.select(*order_by, struct(*metadata_cols).alias("fact")),
        allowMissingColumns=True,
    )
    match_expr = f"first(fact, true) OVER (PARTITION BY range_no, {', '.join(order_by)}) AS matched"
    return (
        range_partition_by_weight(combined, metadata, total_weight, order_by)
        .selectExpr("*", match_expr)
        .filter("fact IS NULL AND matched IS NOT NULL")
        .select(*payloads.columns, "matched.*")
    )


def sort_with_balanced_partitions(
    df: DataFrame, order_by: Sequence[str], weight_expr: str
) -> DataFrame:
    """Sort rows of uneven processing cost into one range partition of similar cost per task slot.

    Spark balances range partitions by row count, so each row gets ``weight_expr`` extra copies
    for the repartitioning. The copies are dropped afterwards.
    """
    replicated = df.selectExpr("*", f"explode(sequence(0L, {weight_expr})) AS copy_no")
    partitioned = replicated.repartitionByRange(
        get_task_slots(df.sparkSession), *order_by
    )
    # A plain filter would be pushed below the shuffle.
    originals = evaluate_once(partitioned, is_original="copy_no = 0").filter(
        "is_original"
    )
    return originals.select(*df.columns).sortWithinPartitions(*order_by)


def compute_top_percent_threshold(
    values: DataFrame,
    keys: Sequence[str],
    percent: float,
    max_group_size: int,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Find each group's exact k-th largest ``value``, with k = ``percent`` of its size, rounded up.

    Values must be non-negative, and no group may exceed ``max_group_size`` rows. While a group is
    too large to sort in one task, a logarithmic histogram narrows the candidates to the bucket
    containing the k-th value. Returns the keys, ``n_values`` and ``threshold``.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    candidates = values.selectExpr(
        *keys, "value", "bigint(NULL) AS n_values", "0L AS n_above"
    )

    def find_threshold_bucket(bucket_expr: str) -> DataFrame:
        return (
            summarize(
                candidates,
                [*keys, "n_values", "n_above", f"{bucket_expr} AS bucket"],
                "count(*) AS n",
                "min(value) AS low",
                "max(value) AS high",
            )
            .selectExpr(
                *keys,
                "n",
                "low",
                "high",
                f"coalesce(n_values, sum(n) OVER ({partition_clause})) AS n_values",
                f"n_above + sum(n) OVER ({partition_clause} ORDER BY bucket DESC) - n AS n_above",
            )
            .filter(
                f"ceil(n_values * {percent}BD * 0.01) BETWEEN n_above + 1 AND n_above + n"
            )
        )

    resolved = []
    for scale in _BUCKET_SCALES:
        if max_group_size <= values_per_task:
            break
        buckets = broadcast_if_small(
            find_threshold_bucket(f"rint(log2(value) * {scale})")
        )
        resolved.append(buckets.filter("low = high"))
        unresolved = buckets.filter("low < high")
        max_group_size = unresolved.agg(F.max("n")).first()[0] or 0
        candidates = lookup(values, unresolved, keys).filter(
            "value BETWEEN low AND high"
        )
    if max_group_size <= values_per_task:
        # Repartition by key so that counting ties and ranking share a single shuffle.
        candidates = candidates.repartition(*keys)
    thresholds = reduce(DataFrame.union, resolved, find_threshold_bucket("value"))
    return thresholds.selectExpr(*keys, "n_values", "low AS threshold")


def with_run_number(
    intervals: DataFrame, keys: Sequence[str], start_expr: str, end_expr: str
) -> DataFrame:
    """Add ``run_no`` to identify each group's runs of overlapping intervals (gaps and islands).

    An interval extends the current run if its ``start_expr`` is at most an earlier ``end_expr``.
    Callers pre-aggregate to one row per group and start, which bounds the rows a task must sort.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {start_expr}"
    previous_max_end = f"max({end_expr}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return intervals.selectExpr(
        "*", f"coalesce({start_expr} > {previous_max_end}, true) AS opens_run"
    ).selectExpr(
        *intervals.columns, f"count_if(opens_run) OVER ({window_spec}) AS run_no"
    )
