"""Synchronization of the region table from a view that has no primary key or change feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chronatlas.functions import json_text
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import join_on, lookup, sparse_join
from chronatlas.plans.ordering import with_global_row_number, with_group_row_number
from chronatlas.plans.scratch import materialize, store
from chronatlas.schemas import REGION_COLUMNS
from chronatlas.sinks.region_table import RegionTable
from chronatlas.sources.database import as_regions

# Adding zero normalizes -0.0 to 0.0, so both hash the same.
_NUMERIC_COLUMNS = ("level", "year_start", "year_end")
_CONTENT_HASH = json_text.digest(
    *(f"{c} + 0D" if c in _NUMERIC_COLUMNS else c for c in REGION_COLUMNS)
)


def sync_view(
    table: RegionTable,
    view_df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sync ``table`` to match ``view_df``, whose column names are given by ``column_mapping``.

    Rows are matched only by a hash of their full content, so an update becomes a delete and an
    insert. Among duplicate stored rows, those with the lowest version ids are kept. Inserted rows
    get previously unused ids. All changes are applied in a single atomic merge.

    Returns each row's ``action`` ('kept', 'deleted' or 'inserted'), ``old_version_id`` and content.
    """
    hash_expr = f"{_CONTENT_HASH} AS content"
    source_df = as_regions(view_df, column_mapping).selectExpr(
        *REGION_COLUMNS, hash_expr
    )
    source_df = store(
        source_df.selectExpr("*", "monotonically_increasing_id() AS row_id")
    )
    target_df = table.read().selectExpr("version_id AS row_id", *REGION_COLUMNS)
    target_hashes_df = materialize(target_df.selectExpr("row_id", hash_expr))
    tagged_target_df = target_hashes_df.selectExpr("content", "true AS is_stored")
    counts_df = summarize(
        tagged_target_df.union(source_df.selectExpr("content", "false")),
        ["content"],
        "count_if(is_stored) AS n_stored",
        "count_if(NOT is_stored) AS n_seen",
    )
    mismatched_df = materialize(counts_df.filter("n_stored != n_seen"))

    def get_excess_row_ids(
        df: DataFrame, count_col: str, other_count_col: str
    ) -> DataFrame:
        excess_hashes_df = mismatched_df.filter(f"{count_col} > {other_count_col}")
        candidates_df = sparse_join(
            df.select("row_id", "content"), excess_hashes_df, ["content"]
        )
        ranked_df = with_group_row_number(candidates_df, "content", ["row_id"], "rank")
        return ranked_df.filter(f"rank >= {other_count_col}").select("row_id")

    delete_ids_df = get_excess_row_ids(
        target_hashes_df, "n_stored", "n_seen"
    ).selectExpr("*", "true AS gone")
    existing_df = sparse_join(
        target_df, delete_ids_df, ["row_id"], "left", join_on
    ).selectExpr(
        "IF(gone, 'deleted', 'kept') AS action",
        "row_id AS old_version_id",
        *REGION_COLUMNS,
    )
    insert_ids_df = with_global_row_number(
        get_excess_row_ids(source_df, "n_seen", "n_stored"), [col("row_id")], "new_no"
    )
    inserts_df = sparse_join(
        source_df, insert_ids_df, ["row_id"], join=join_on
    ).selectExpr("'inserted' AS action", *REGION_COLUMNS, "new_no")
    diff_df = existing_df.unionByName(inserts_df, allowMissingColumns=True)
    table.merge(_to_change_records(diff_df.filter("action != 'kept'"), table))
    return diff_df.drop("new_no")


def _to_change_records(diff_df: DataFrame, table: RegionTable) -> DataFrame:
    """Build change records that sort after all previous changes.

    New version ids continue from whichever end of the used id range has more headroom.
    """
    min_id, max_id, change_id, latest_micros = table.high_marks()
    new_id = (
        f"{max_id}L + new_no"
        if max_id < 2**62 or max_id < -min_id
        else f"{min_id}L - new_no"
    )
    return diff_df.selectExpr(
        f"{change_id}L AS change_id",
        f"greatest(current_timestamp(), timestamp_micros({latest_micros + 1}L)) AS changed_at",
        f"coalesce(old_version_id, {new_id}) AS version_id",
        "IF(action = 'deleted', 'delete', 'insert') AS op",
        *REGION_COLUMNS,
    )
