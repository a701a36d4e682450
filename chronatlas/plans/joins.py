"""Joins that keep partitions balanced when join keys are skewed.

None of them broadcasts based on Spark's size estimates, which are far too low for exploded data or
data read inside tasks. They shuffle unless one side was passed through ``broadcast_if_small``.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from chronatlas.plans.grouping import summarize
from chronatlas.plans.scratch import materialize, persist_with_metric
from chronatlas.plans.tasks import across_cluster

ROWS_PER_SALT = 500
_MAX_BLOOM_FILTER_WORDS = 1 << 19

# SQL aggregate that measures the size of a join input in bytes.
TABLE_BYTES = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"


def join_on(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join inputs that both have few rows per key, reusing any partitioning on the join keys."""
    return rows.hint("merge").join(other, list(keys), how)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key. The last join key is null-safe.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle, which is not the case when ``table`` was just aggregated by the same keys. The
    null-safe comparison changes the join keys, forcing the shuffle that enables skew handling.
    """
    aliases = {key: f"_{key}" for key in keys}
    *leading_keys, last_key = keys
    join_condition = " AND ".join(
        [*(f"{key} = _{key}" for key in leading_keys), f"{last_key} <=> _{last_key}"]
    )
    joined = rows.hint("merge").join(
        table.withColumnsRenamed(aliases), expr(join_condition), how
    )
    return joined.drop(*aliases.values())


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize ``table`` and broadcast it if its measured size is within the session threshold.

    Deciding before the join starts avoids shuffling the other side, which matters when that side
    contains geometry.
    """
    return broadcast_if_under_threshold(
        *persist_with_metric(materialize, table, TABLE_BYTES)
    )


def broadcast_if_under_threshold(persisted: DataFrame, size_bytes: int) -> DataFrame:
    """Like ``broadcast_if_small``, for a persisted table whose ``TABLE_BYTES`` is already known."""
    return (
        broadcast(persisted)
        if size_bytes <= _get_broadcast_threshold(persisted.sparkSession)
        else persisted
    )


class BloomFilter:
    """Bloom filter on the join keys of an ``n_rows``-row ``table``, probed without a shuffle.

    The filter has a bounded size and is broadcast as a table of 64-bit words. False positives
    increase with the size of ``table``; there are no false negatives.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], n_rows: int):
        dtypes = dict(table.dtypes)
        hash_expr = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
        self._word = f"pmod(shiftright({hash_expr}, 24), {min(n_rows // 4 + 1, _MAX_BLOOM_FILTER_WORDS)})"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (6, 12, 18)
        )
        mask_expr = f"({' | '.join(bit_exprs)})"
        self._passes = f"({mask_expr} & ~coalesce(_bits, 0)) = 0"
        words = summarize(
            table, [f"{self._word} AS _word"], f"bit_or({mask_expr}) AS _bits"
        )
        self._words = broadcast(materialize(words))

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that may have a match."""
        return self._where(rows, self._passes)

    def held_back(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that definitely have no match."""
        return self._where(rows, f"NOT ({self._passes})")

    def _where(self, rows: DataFrame, condition: str) -> DataFrame:
        probed = rows.join(self._words, expr(f"{self._word} = _word"), "left")
        return probed.filter(condition).drop("_word", "_bits")


def sparse_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Run an inner or left ``join`` with a ``table`` that matches a small fraction of ``rows``.

    A small table is broadcast. Otherwise a Bloom filter limits the shuffle to rows that may match;
    if the result includes unmatched rows, ``rows`` is scanned a second time to add them back.
    """
    table, (size_bytes, n_rows) = persist_with_metric(
        materialize, table, f"struct({TABLE_BYTES}, count(*))"
    )
    if size_bytes <= _get_broadcast_threshold(table.sparkSession):
        return join(rows, broadcast(table), keys, how)
    bloom_filter = BloomFilter(table, keys, n_rows)
    joined = join(bloom_filter.passing(rows), table, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(bloom_filter.held_back(rows), allowMissingColumns=True)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted inner join for many-to-many keys whose output is far larger than the input.

    AQE detects skew by input size and would miss these keys. Each side's rows for a key are hashed
    into salt buckets of about ``rows_per_salt``, and each pair of buckets is joined independently.
    """
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    salt_counts = summarize(
        tagged_keys,
        keys,
        f"ceil(count_if(is_left) / {rows_per_salt}) AS n_left",
        f"ceil(count_if(NOT is_left) / {rows_per_salt}) AS n_right",
    )
    skewed_keys = broadcast_if_small(salt_counts.filter("n_left > 1 OR n_right > 1"))
    salted_keys = [*keys, "left_salt", "right_salt"]

    def add_salt(rows: DataFrame, side: str, other: str) -> DataFrame:
        salted = lookup(rows, skewed_keys, keys, "left").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({', '.join(rows.columns)}), greatest(n_{side}, 1)) AS {side}_salt",
            f"explode(sequence(0L, greatest(n_{other}, 1) - 1)) AS {other}_salt",
        )
        return across_cluster(salted, *salted_keys)

    joined = join_on(
        add_salt(left, "left", "right"), add_salt(right, "right", "left"), salted_keys
    )
    return joined.drop("left_salt", "right_salt")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "b")
