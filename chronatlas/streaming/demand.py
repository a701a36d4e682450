"""Streaming aggregation of export requests into daily counts per time slice."""

from pyspark.sql import DataFrame

from chronatlas.operators.cleaning import clean_versions
from chronatlas.operators.requests import get_available_slices, with_serving_slice
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import join_on
from chronatlas.schemas import EXPORT_REQUESTS, SLICE_KEYS
from chronatlas.storage import Folder
from chronatlas.streaming.runner import StreamJob, utc_day_expr, build_pruning_filter

_COUNTS_SCHEMA = """
    request_day date, country string, node_type_slug string, slice_start int, slice_end int,
    n_requests bigint"""


class RequestDemand(StreamJob):
    """Maintains request counts per UTC day, layer and serving slice of ``source``.

    Redelivered requests are deduplicated against a log of seen requests. A duplicate has the same
    timestamp as the original, so only the days present in a batch are read.
    """

    def __init__(self, source: DataFrame, job_dir: Folder):
        super().__init__(source.sparkSession, job_dir)
        self._offer = get_available_slices(clean_versions(source))
        self._seen = self._table(
            "seen", f"{EXPORT_REQUESTS.toDDL()}, day int", sort_by="day"
        )
        self._counts = self._table("counts", _COUNTS_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self._seen.append(
            batch_df.selectExpr("*", f"{utc_day_expr('requested_at')} AS day"),
            batch_number,
        )
        incoming_df = self._seen.read(batch_number, batch_number)
        day_filter = build_pruning_filter(incoming_df, "day")
        history_df = self._seen.read(last=batch_number - 1).filter(day_filter)
        seen_ids_df = history_df.select("request_id").distinct()
        new_requests_df = join_on(
            incoming_df.distinct(), seen_ids_df, ["request_id"], "left_anti"
        )
        counts_df = summarize(
            with_serving_slice(new_requests_df, self._offer),
            ["date_from_unix_date(day) AS request_day", *SLICE_KEYS],
            "count(*) AS n_requests",
        )
        self._counts.append(counts_df, batch_number)

    def result(self) -> DataFrame:
        batch_counts_df = self._counts.read()
        return summarize(
            batch_counts_df,
            ["request_day", *SLICE_KEYS],
            "sum(n_requests) AS n_requests",
        )
