"""Sessionization of edits into one re-export trigger per layer and session."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronatlas.operators.cleaning import filter_with_layer, filter_by_layers
from chronatlas.plans.grouping import get_top_row_per_group, summarize
from chronatlas.plans.joins import lookup
from chronatlas.plans.ordering import with_run_number
from chronatlas.plans.scratch import materialize
from chronatlas.schemas import LAYER_KEYS
from chronatlas.storage import Folder
from chronatlas.streaming.runner import StreamJob, utc_day_expr, build_pruning_filter

SESSION_GAP = timedelta(minutes=30)

_EDITS_SCHEMA = """
    country string, node_type_slug string, change_id bigint, changed_at timestamp,
    version_id bigint, op string, day int"""
_TRIGGERS_SCHEMA = """
    country string, node_type_slug string, first_at timestamp, last_at timestamp,
    n_changes bigint, n_deletes bigint, n_versions bigint, day int, last_day int"""
_SESSION_KEYS = (*LAYER_KEYS, "first_at", "last_at")
_DAY_RANGE_EXPRS = (
    f"{utc_day_expr('first_at')} AS day",
    f"{utc_day_expr('last_at')} AS last_day",
)


class ExportTriggers(StreamJob):
    """Maintains one row per layer and session: consecutive edits at most ``session_gap`` apart.

    A late edit may extend a session or merge two. Sessions only grow, so each batch appends just
    the sessions it changed, and a row is superseded if and only if a later one overlaps it. A batch
    reads stored edits and sessions only for the days it affects.
    """

    def __init__(
        self, spark: SparkSession, job_dir: Folder, session_gap: timedelta = SESSION_GAP
    ):
        super().__init__(spark, job_dir)
        self._quiet_seconds = int(session_gap.total_seconds())
        self._edits = self._table("edits", _EDITS_SCHEMA, sort_by="day")
        self._triggers = self._table("triggers", _TRIGGERS_SCHEMA, sort_by="day")

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        edits_df = filter_with_layer(batch_df).selectExpr(
            "*", f"{utc_day_expr('changed_at')} AS day"
        )
        self._edits.append(edits_df, batch_number)
        sessions_df = materialize(self._bursts_touched_by(batch_number))
        slots_df = sessions_df.selectExpr(
            "*",
            f"explode(sequence({self._slot('first_at')}, {self._slot('last_at')})) AS slot",
        )
        days_df = sessions_df.selectExpr(*_DAY_RANGE_EXPRS).selectExpr(
            "explode(sequence(day, last_day)) AS day"
        )
        candidate_edits_df = (
            self._edits.read(last=batch_number)
            .filter(build_pruning_filter(days_df, "day"))
            .selectExpr("* EXCEPT (batch)", f"{self._slot('changed_at')} AS slot")
        )
        counts_df = summarize(
            lookup(candidate_edits_df.distinct(), slots_df, [*LAYER_KEYS, "slot"]),
            _SESSION_KEYS,
            "count(*) AS n_changes",
            "count_if(op = 'delete') AS n_deletes",
            "count(DISTINCT version_id) AS n_versions",
        )
        self._triggers.append(
            counts_df.selectExpr("*", *_DAY_RANGE_EXPRS), batch_number
        )

    def result(self) -> DataFrame:
        sessions_df = self._chained(self._triggers.read().drop("day", "last_day"))
        return get_top_row_per_group(
            sessions_df, [*LAYER_KEYS, "run_no"], ["batch"]
        ).drop("run_no", "batch")

    def due(self, now: datetime) -> DataFrame:
        """Return the triggers whose last edit is older than the session gap as of ``now``."""
        cutoff = now - timedelta(seconds=self._quiet_seconds)
        return self.result().filter(col("last_at") < cutoff)

    def _bursts_touched_by(self, batch_number: int) -> DataFrame:
        """Return the sessions affected by a batch.

        A time slot is one session gap long, so its edits share a session and aggregate to one row.
        """
        edits_df = self._edits.read(batch_number, batch_number)
        incoming_df = summarize(
            edits_df,
            [*LAYER_KEYS, f"{self._slot('changed_at')} AS slot", "batch"],
            "min(changed_at) AS first_at",
            "max(changed_at) AS last_at",
        ).drop("slot")
        layers_df = incoming_df.select(*LAYER_KEYS).distinct()
        start_day_expr, end_day_expr = (
            utc_day_expr("changed_at", sign * self._quiet_seconds) for sign in (-1, 1)
        )
        days_df = edits_df.selectExpr(
            f"explode(sequence({start_day_expr}, {end_day_expr})) AS day"
        )
        day_filter = build_pruning_filter(days_df, "day", "last_day")
        existing_df = filter_by_layers(
            self._triggers.read(last=batch_number - 1).filter(day_filter), layers_df
        )
        merged_df = summarize(
            self._chained(incoming_df.union(existing_df.select(*incoming_df.columns))),
            [*LAYER_KEYS, "run_no"],
            "min(first_at) AS first_at",
            "max(last_at) AS last_at",
            "max(batch) AS batch",
        )
        return merged_df.filter(f"batch = {batch_number}").select(*_SESSION_KEYS)

    def _chained(self, intervals_df: DataFrame) -> DataFrame:
        session_end_expr = (
            f"timestamp_micros(unix_micros(last_at) + {self._quiet_seconds * 10**6}L)"
        )
        return with_run_number(intervals_df, LAYER_KEYS, "first_at", session_end_expr)

    def _slot(self, timestamp_column: str) -> str:
        return f"floor(unix_seconds({timestamp_column}) / {self._quiet_seconds})"
