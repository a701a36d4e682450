import os
from functools import cache
from pathlib import Path

import pytest

from chronatlas.schemas import TABLES
from chronatlas.session import build_session
from chronatlas.storage import Folder
from tests import odd_tables
from tests.helpers import save
from tests.model.tables import Tables

SHORT_JOB_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.001",
        help="what the queries are tested on: awkward[:SEED], empty, or folders in TEST_DATA_DIR",
    )
    parser.addoption(
        "--conf", action="append", default=[], help="a Spark setting, as KEY=VALUE"
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(request):
    session = build_session(
        "chronatlas-tests",
        {
            # Retry a failed task once to mimic cluster behavior.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            **dict(
                setting.split("=", 1) for setting in request.config.getoption("--conf")
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    dataset_name, _, seed = request.param.partition(":")
    if dataset_name not in ("awkward", "empty"):
        return Tables(Path(os.environ["TEST_DATA_DIR"]) / dataset_name)
    data_dir = tmp_path_factory.mktemp(dataset_name)
    if dataset_name == "awkward":
        odd_tables.write_all_tables(data_dir, int(seed or 7))
    else:
        for table in TABLES:
            save(data_dir, table, [])
    return Tables(data_dir)


@pytest.fixture(scope="session")
def result_of(spark, tables):
    """Return a function that runs a query on the tables and caches the result across tests."""
    return cache(lambda query: query(spark, tables.data_dir).toArrow())


@pytest.fixture
def place(tmp_path):
    return Folder(f"file:{tmp_path}")
