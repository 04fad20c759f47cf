import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables, generate_skewed_tables
from tests.helpers import JOBS, write_tables
from wardloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler and large memory pages aren't worth the cost for small jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving time to verify that no result depends on it.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def create_no_broadcast_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session that forces shuffle joins and hot key detection, as with large tables."""
    return create_no_broadcast_session(spark)


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("skewed"), **generate_skewed_tables(seed=3)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(request):
    """Return the data directory fixture selected by indirect parametrisation."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def job_result(request, started_jobs):
    """Return the job output for the test's ``name`` (job) and ``folder`` (input) parameters."""
    return started_jobs[request.node].result()


@pytest.fixture(scope="session", autouse=True)
def started_jobs(request, spark):
    """Compute every `job_result` in the background, since one small job leaves most cores idle."""
    default_session = spark.newSession()
    skew_session = create_no_broadcast_session(spark)

    def submit_job(name, folder):
        session = skew_session if folder == "skewed_dir" else default_session
        path = request.getfixturevalue(folder)
        return pool.submit(lambda: JOBS[name](session, path).toArrow())

    job_tests = (
        test for test in request.session.items if "job_result" in test.fixturenames
    )
    with ThreadPoolExecutor(3) as pool:
        yield {test: submit_job(**test.callspec.params) for test in job_tests}
        pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(key=lambda test: "job_result" in test.fixturenames)
