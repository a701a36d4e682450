"""Persist intermediate results in the shared checkpoint folder so they survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from chronatlas.sinks.tables import write_table
from chronatlas.storage import Folder, resolve_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

_planning_lock = Lock()
_process_cleanup_stack = ExitStack()
atexit.register(_process_cleanup_stack.close)
_current_cleanup_stack = ContextVar("lifetime", default=_process_cleanup_stack)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is required on a cluster; a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder all executors can reach"
                )
            checkpoint_dir = _process_cleanup_stack.enter_context(
                tempfile.TemporaryDirectory(
                    prefix="chronatlas-", ignore_cleanup_errors=True
                )
            )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty shared folder that is deleted when this process exits."""
    return _process_cleanup_stack.enter_context(
        _get_scratch_root(spark).temporary(purpose)
    )


def materialize(rows: DataFrame, keyed: bool = False) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitions and their order.

    With ``keyed``, downstream plans also see the partitioning and avoid shuffling on the same keys.
    """
    spark = rows.sparkSession
    get_checkpoint_folder(spark)
    with _shuffle_cleanup_enabled(spark):
        # A DataFrame reads the shuffle cleanup setting on creation, so create a new one.
        fresh_df = rows.select("*")
        checkpointed = (_plan_without_aqe(fresh_df) if keyed else fresh_df).checkpoint()
    if _current_cleanup_stack.get() is not _process_cleanup_stack:
        checkpoint_path = (
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        _current_cleanup_stack.get().callback(
            _remove_checkpoint, spark, checkpoint_path
        )
    return checkpointed


def store(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write a Parquet table. Use it for state in iterative algorithms.

    A checkpoint inherits its plan's size estimate, which every join multiplies; after a few
    iterations, computing that estimate would dominate optimizer time. A table has a measured size.
    """
    folder = _current_cleanup_stack.get().enter_context(
        _get_scratch_root(rows.sparkSession).temporary("state")
    )
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return write_table(rows, folder / "rows")


def run_and_store(step: Callable[[], DataFrame]) -> DataFrame:
    """Run ``step``, ``store`` its result, and delete its intermediate checkpoints and tables.

    No other DataFrame created in ``step`` may be used afterwards.
    """
    with ExitStack() as cleanup_stack:
        token = _current_cleanup_stack.set(cleanup_stack)
        try:
            result = step()
        finally:
            _current_cleanup_stack.reset(token)
        return store(result)


def persist_with_metric(
    persist_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, metric_expr: str
) -> tuple[DataFrame, int]:
    """``materialize`` or ``store`` rows, observing a SQL aggregate (0 if null) in the same pass."""
    observation = Observation()
    persisted = persist_fn(rows.observe(observation, expr(f"{metric_expr} AS measure")))
    return persisted, observation.get["measure"] or 0


def _get_scratch_root(spark: SparkSession) -> Folder:
    return resolve_folder(spark, get_checkpoint_folder(spark)) / "scratch"


def _plan_without_aqe(rows: DataFrame) -> DataFrame:
    """Plan ``rows`` with AQE disabled, since adaptive checkpoints lose partitioning metadata."""
    conf = rows.sparkSession.conf
    with _planning_lock:
        previous_value = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, "false")
        try:
            rows._jdf.queryExecution().executedPlan()
        finally:
            conf.set(_AQE_ENABLED_KEY, previous_value)
    return rows


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session already configures it."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _remove_checkpoint(spark: SparkSession, made: str) -> None:
    """Delete the checkpoint folder at path ``made``, written by ``materialize`` in this process."""
    path = spark._jvm.org.apache.hadoop.fs.Path(made)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
