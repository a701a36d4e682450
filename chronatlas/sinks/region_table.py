"""Merge-on-read storage for the region table."""

from pyspark.sql import DataFrame, SparkSession

from chronatlas.operators.changes import (
    as_changes,
    deciding_changes,
    live_versions,
    overlay,
)
from chronatlas.schemas import REGION_CHANGES
from chronatlas.sinks.tables import BatchTable
from chronatlas.storage import Folder


class RegionTable:
    """Region versions stored in Parquet as a snapshot plus subsequent change batches.

    A merge atomically writes only the changed versions, and reads resolve them against the
    snapshot. Deletes are kept as tombstones so a late-arriving older change cannot restore a
    deleted version.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        schema = REGION_CHANGES.simpleString()
        self._snapshots = BatchTable(spark, folder / "snapshots", schema)
        self._changes = BatchTable(spark, folder / "changes", schema)

    def create(self, source_df: DataFrame) -> "RegionTable":
        """Write ``source_df`` as the initial snapshot, unless the table already exists."""
        self._snapshots.append(as_changes(source_df), 0)
        return self

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Apply ``changes_df`` as batch ``batch_id`` (1-based), defaulting to the next batch."""
        self._changes.append(
            deciding_changes(changes_df), batch_id or self._changes.next_batch()
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return the live versions with ``last_change_id``, as of ``batch_id`` (default: latest)."""
        return live_versions(self._state(batch_id))

    def high_marks(self) -> tuple[int, int, int, int]:
        """Return the table's watermarks.

        These are the minimum and maximum version IDs ever used, the latest change ID and the
        latest change timestamp in epoch microseconds.
        """
        watermarks_df = self._state(None).selectExpr(
            "min(version_id)",
            "max(version_id)",
            "max(change_id)",
            "max(unix_micros(changed_at))",
        )
        return tuple(watermark or 0 for watermark in watermarks_df.first())

    def compact(self, min_batches: int = 1) -> None:
        """Write a new snapshot if at least ``min_batches`` were merged since the last one."""
        last_snapshot_id = self._snapshots.batches()[-1]
        pending_ids = [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id > last_snapshot_id
        ]
        if len(pending_ids) >= min_batches:
            self._snapshots.append(self._state(pending_ids[-1]), pending_ids[-1])

    def _state(self, batch_id: int | None) -> DataFrame:
        snapshot_ids = [
            i for i in self._snapshots.batches() if batch_id is None or i <= batch_id
        ]
        if not snapshot_ids:
            raise FileNotFoundError("the region table has not been created")
        snapshot_df = self._snapshots.read(snapshot_ids[-1], snapshot_ids[-1]).drop(
            "batch"
        )
        return overlay(
            snapshot_df,
            self._changes.read(snapshot_ids[-1] + 1, batch_id).drop("batch"),
        )
