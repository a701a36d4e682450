"""Clean raw source rows into versions ready for time slicing."""

from pyspark.sql import DataFrame

from chronatlas.plans.joins import lookup
from chronatlas.schemas import LAYER_KEYS

# Sentinel years for an open start and an open end, and the last year in which an open-ended
# version is exported.
OPEN_START = 1
OPEN_END = 10000
LAST_OPEN_YEAR = 9999


def _round_year(column: str, default_year: int) -> str:
    return f"""
        CASE WHEN {column} IS NULL THEN {default_year}
             WHEN rint({column}) BETWEEN {-(2**31)} AND {2**31 - 1} THEN int(rint({column})) END"""


_HAS_LAYER = "country IS NOT NULL AND node_type_slug IS NOT NULL"
_HAS_YEARS = " AND ".join(
    f"{_round_year(column, 0)} IS NOT NULL" for column in ("year_start", "year_end")
)


def filter_with_layer(source: DataFrame) -> DataFrame:
    """Return the rows that have both a country and a region level."""
    return source.filter(_HAS_LAYER)


def filter_by_layers(df: DataFrame, layers: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that belong to one of ``layers``."""
    return lookup(df, layers, LAYER_KEYS, "left_semi")


def clean_versions(source: DataFrame) -> DataFrame:
    """Return valid rows with integer years, sentinels for open bounds and ``level`` as a string.

    Years are rounded half to even and levels are truncated toward zero. Adds ``country_code`` (the
    region id prefix) and ``exported_until``, which differs from ``year_end`` only for an open end.
    """
    return (
        filter_with_layer(source)
        .filter(_HAS_YEARS)
        .selectExpr(
            "* EXCEPT (level, year_start, year_end)",
            "left(region_id, 2) AS country_code",
            f"IF(level >= -{2**63}D AND level < {2**63}D, string(bigint(level)), NULL) AS level",
            f"{_round_year('year_start', OPEN_START)} AS year_start",
            f"{_round_year('year_end', OPEN_END)} AS year_end",
            f"{_round_year('year_end', LAST_OPEN_YEAR)} AS exported_until",
        )
    )


def rejected_versions(source: DataFrame) -> DataFrame:
    """Return the raw rows rejected by cleaning, with ``reason`` 'no_layer' or 'bad_year'."""
    return source.filter(f"NOT ({_HAS_LAYER} AND {_HAS_YEARS})").selectExpr(
        "*", f"IF({_HAS_LAYER}, 'bad_year', 'no_layer') AS reason"
    )
