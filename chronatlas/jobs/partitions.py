"""Parquet table of time-sliced regions, partitioned by the columns in the endpoint file paths."""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronatlas.operators.base import (
    with_slice_years,
    explode_slices,
    explode_copies,
    with_slices,
)
from chronatlas.operators.cleaning import clean_versions
from chronatlas.sinks.tables import BatchTable
from chronatlas.storage import Folder

PARTITION_COLUMNS = ("country_code", "node_type_slug", "year_start", "year_end")

_SCHEMA = """
    version_id bigint, region_id string, name string, biome string, country string,
    node_type_name string, parent_name string, parent_node_type_name string, level string,
    geometry string, country_code string, node_type_slug string, year_start int, year_end int"""


class PartitionedRegionTable:
    """A table of base rows with partition-level overwrites.

    Each run writes its partitions alongside those of earlier runs and commits them atomically on
    completion, so readers never see a partial refresh and no files need to be deleted. A manifest
    maps each partition to its current folder, and readers list and open only those folders.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        # No rebalance needed: base rows are evenly range-partitioned by level and id, and each id
        # starts with its country code.
        self._runs = BatchTable(
            spark, folder, _SCHEMA, PARTITION_COLUMNS, rebalance=False
        )
        self._manifests = folder / "_manifests"

    def refresh(
        self, source_df: DataFrame, country_codes: Sequence[str] | None = None
    ) -> None:
        """Overwrite the partitions that receive base rows for ``country_codes`` (default: all)."""
        versions_df = selected_df = clean_versions(source_df)
        if country_codes is not None:
            selected_df = versions_df.filter(
                col("country_code").isin(list(country_codes))
            )
        base_df = explode_copies(
            with_slice_years(explode_slices(with_slices(versions_df, rows=selected_df)))
        )
        run_id = self._runs.next_batch()
        staging_path = f"drafts/{uuid4().hex}"
        self._runs.append(base_df, run_id)
        with self._manifests.create(staging_path) as file:
            file.write(
                json.dumps(self._live() | self._runs.partition_folders(run_id)).encode()
            )
        self._manifests.adopt(self._manifests, staging_path, f"runs/{run_id}")

    def read(self) -> DataFrame:
        """Read the current rows, with the id of the run that wrote each one in ``written_in``.

        Filters on the partition columns benefit from partition pruning.
        """
        df = self._runs.read_folders(list(self._live().values()))
        return df.selectExpr("* EXCEPT (batch)", "int(batch) AS written_in")

    def _live(self) -> dict[str, str]:
        run_ids = [
            int(manifest.base_name) for manifest in self._manifests.entries("runs")
        ]
        if not run_ids:
            return {}
        with self._manifests.open(f"runs/{max(run_ids)}") as file:
            return json.loads(file.read())
