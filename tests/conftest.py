import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("riskframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a non-UTC time zone to expose results that depend on it.
        .config("spark.sql.session.timeZone", "America/Lima")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def data_folder(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tables() -> str:
    """Path to about 3,000 applications with their credit histories."""
    return str(data_folder("sf0.01"))


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Path to about 30,000 applications, enough to measure model quality."""
    return str(data_folder("sf0.1"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to about 300 applications, with every kind of dirty data that the table constraints allow."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(data_folder("sf0.001"), folder)
    return str(folder)


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic execution on large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def finished_checks() -> dict:
    return {}


@pytest.fixture
def check_job(request, job, finished_checks):
    """Return a runner that reports the outcome of ``check(job)`` in a test parametrised by ``job``.

    A small job leaves most cores idle, so the first case runs all selected cases concurrently.
    """

    def run_check(check) -> None:
        test = request.function
        if test not in finished_checks:
            cases = [
                item.callspec.params["job"]
                for item in request.session.items
                if item.function is test
            ]
            with ThreadPoolExecutor(5) as pool:
                finished_checks[test] = {
                    case: pool.submit(check, case) for case in cases
                }
        finished_checks[test][job].result()

    return run_check
