"""Helpers for aggregations written as SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def summarize(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group ``df`` by the SQL expressions ``keys`` and compute the SQL ``aggregates``."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def get_top_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return each group's max row by ``order_by``, plus ``aggregates``, combining map-side first."""
    value_cols = ", ".join(column for column in df.columns if column not in keys)
    top_row_expr = (
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS chosen"
    )
    return summarize(df, keys, top_row_expr, *aggregates).selectExpr(
        "* EXCEPT (chosen)", "chosen.*"
    )


def compute_fingerprint(df: DataFrame) -> str:
    """Return a string with the row count and an order-independent checksum of all values."""
    hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in df.columns)
    checksum_expr = f"sum(CAST(xxhash64({hash_inputs}) AS decimal(28, 0)))"
    n_rows, checksum = df.selectExpr("count(*)", checksum_expr).first()
    return f"{n_rows} rows, checksum {checksum}"
