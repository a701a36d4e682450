"""Predict biomes from location by majority vote over a hierarchical grid."""

from pyspark.sql import DataFrame

from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import lookup

# The finest cells are about 1 km wide. Width doubles per level; one top-level cell covers the globe.
_CELLS_PER_DEGREE = 128
_MAX_GRID_LEVEL = 16

# Minimum votes a cell's most frequent biome needs for the cell to be used. Smooths out label noise.
_MIN_CELL_SUPPORT = 3

_CELL_KEYS = ("cell_x", "cell_y", "doublings")
_FINEST_CELL_EXPRS = (
    f"floor((x + 180) * {_CELLS_PER_DEGREE}) AS column_no",
    f"floor((y + 90) * {_CELLS_PER_DEGREE}) AS row_no",
)


def with_train_test_split(regions: DataFrame) -> DataFrame:
    """Add ``role``: 'missing' for a null biome, 'test' for a fifth of the regions, else 'train'.

    Splitting by region id prevents versions of a region from leaking between train and test.
    """
    return regions.selectExpr(
        "*",
        """CASE WHEN biome IS NULL THEN 'missing'
                WHEN right(region_id, 1) IN ('0', '5') THEN 'test' ELSE 'train' END AS role""",
    )


def _explode_grid_levels(finest_cells: DataFrame) -> DataFrame:
    return finest_cells.selectExpr(
        "*", f"explode(sequence(0, {_MAX_GRID_LEVEL})) AS doublings"
    ).selectExpr(
        "*",
        "shiftright(column_no, doublings) AS cell_x",
        "shiftright(row_no, doublings) AS cell_y",
    )


def fit_biome_model(train_df: DataFrame) -> DataFrame:
    """Return the most frequent ``biome`` per cell at every grid level.

    Cells below the minimum support are dropped, except at the top level.
    """
    finest_votes = summarize(
        train_df, [*_FINEST_CELL_EXPRS, "biome"], "count(*) AS votes"
    )
    votes = summarize(
        _explode_grid_levels(finest_votes),
        [*_CELL_KEYS, "biome"],
        "sum(votes) AS votes",
    )
    eligible_votes = votes.filter(
        f"votes >= {_MIN_CELL_SUPPORT} OR doublings = {_MAX_GRID_LEVEL}"
    )
    return summarize(
        eligible_votes, _CELL_KEYS, "min(struct(-votes AS rank, biome)).biome AS biome"
    )


def predict_biomes(regions: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_biome`` from the smallest ``model`` cell containing the point ``(x, y)``."""
    region_cells = regions.selectExpr("*", *_FINEST_CELL_EXPRS)
    finest_keys = ["column_no", "row_no"]
    cell_predictions = summarize(
        lookup(
            _explode_grid_levels(region_cells.select(*finest_keys).distinct()),
            model,
            _CELL_KEYS,
        ),
        finest_keys,
        "min_by(biome, doublings) AS predicted_biome",
    )
    return lookup(region_cells, cell_predictions, finest_keys, "left").drop(
        *finest_keys
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the test set's size and prediction accuracy."""
    return predictions.filter("role = 'test'").selectExpr(
        "count(*) AS n_test", "avg(int(biome <=> predicted_biome)) AS accuracy"
    )
