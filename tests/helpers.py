"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from chronatlas.schemas import REGION_VERSIONS, TABLES


def make_version(version_id, **values):
    """Build a source row with a default layer, an unbounded year range and a point geometry."""
    defaults = dict.fromkeys(REGION_VERSIONS.names) | {
        "version_id": version_id,
        "region_id": f"XA-{version_id:04d}",
        "name": f"REGION {version_id}",
        "country": "ARCADIA",
        "node_type_slug": "shire",
        "node_type_name": "Shire",
        "geometry": shape("Point", [1, 2]),
    }
    float_columns = {"level", "year_start", "year_end"}
    return defaults | {
        name: float(value) if name in float_columns and value is not None else value
        for name, value in values.items()
    }


def shape(geometry_type, coordinates):
    return json.dumps(
        {"type": geometry_type, "coordinates": coordinates}, separators=(",", ":")
    )


def closed_ring(*positions):
    return [list(position) for position in (*positions, positions[0])]


def square(x, y, side=1):
    return closed_ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def create_df(spark, rows, schema=REGION_VERSIONS):
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)))


def collect_rows(df):
    return df.toArrow().to_pylist()


def get_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_executed_plan(df):
    df.collect()
    return get_plan(df).partition("== Initial Plan ==")[0]


def load_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def save(data_dir, table_name, rows):
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))
    pq.write_table(arrow_table, Path(data_dir) / f"{table_name}.parquet")


def local_path(folder):
    return Path(folder.uri.removeprefix("file:"))


def write_files(folder, contents):
    for path, content in contents.items():
        with folder.create(path) as file:
            file.write(content.encode() if isinstance(content, str) else content)
    return folder


def read_parquet_rows(folder):
    return pq.read_table(local_path(folder)).to_pylist()


def get_file_identities(folder):
    """Return each file's inode and mtime, to detect rewrites even if the content is identical."""
    stats = {
        path: (local_path(folder) / path).stat() for path in read_folder_files(folder)
    }
    return {path: (stat.st_ino, stat.st_mtime_ns) for path, stat in stats.items()}


def read_folder_files(folder):
    """Return the bytes of every file under a folder, keyed by relative path."""
    root = local_path(folder)
    return {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def logged_tasks(spark, folder):
    """Yield a list that is populated on exit with the block's task metrics from an event log."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    folder.mkdir()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    metrics = []
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "tasks") as events:
        metrics += filter(
            None, (json.loads(event).get("Task Metrics") for event in events)
        )


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def assert_same_rows(result, expected, inexact=()):
    """Assert equal columns and row multisets, comparing ``inexact`` columns with a tolerance."""
    actual = result if isinstance(result, list) else collect_rows(result)
    if actual and expected:
        assert set(actual[0]) == set(expected[0])

    def row_key(row):
        return repr(
            [
                (name, _normalize_value(row[name]))
                for name in sorted(row)
                if name not in inexact
            ]
        )

    actual_keys = Counter(map(row_key, actual))
    expected_keys = Counter(map(row_key, expected))
    unexpected = actual_keys - expected_keys
    missing = expected_keys - actual_keys
    if unexpected or missing:
        raise AssertionError(
            f"unexpected: {_format_sample_rows(unexpected)}\nmissing: {_format_sample_rows(missing)}"
        )
    for name in inexact:
        sorted_pairs = (
            sorted((row_key(row), row[name]) for row in rows if row[name] is not None)
            for rows in (actual, expected)
        )
        for actual_pair, expected_pair in zip(*sorted_pairs, strict=True):
            assert actual_pair[0] == expected_pair[0]
            assert math.isclose(
                actual_pair[1], expected_pair[1], rel_tol=1e-7, abs_tol=1e-13
            ), (name, actual_pair, expected_pair)


def _format_sample_rows(row_counts):
    return f"{row_counts.total()} rows, such as {[row[:900] for row in sorted(row_counts)[:3]]}"


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return value + 0.0 if isinstance(value, float) else value
