import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gaugeline.operators.slicing import MIN_SLICE_ROWS_SETTING
from gaugeline.session import build_session
from tests.tables import write_empty_tables, write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")

CONCURRENT_CASES = 8
# The tests run thousands of tiny jobs, so startup time matters more than peak throughput.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-Xms4g",
]


@pytest.fixture(scope="session")
def root_session():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.ui.explainMode": "simple",
        "spark.shuffle.compress": "false",
        "spark.broadcast.compress": "false",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def new_session(root_session):
    """Return a factory for sessions with isolated views and settings. ``slice_rows`` forces slicing of small keys."""

    def create_session(slice_rows: int | None = None):
        session = root_session.newSession()
        if slice_rows:
            session.conf.set(MIN_SLICE_ROWS_SETTING, slice_rows)
        return session

    return create_session


@pytest.fixture
def spark(new_session):
    return new_session()


@pytest.fixture(params=[None, 2], ids=["whole", "sliced"])
def spark_either_way(request, new_session):
    """Run a test once without key slicing, and once with slices of one or two rows."""
    return new_session(request.param)


@pytest.fixture(scope="session")
def small_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits ``check`` for each selected case of a test and returns futures by test name.

    Small streaming jobs mostly wait on Spark, so running them concurrently saves many minutes.
    """
    pool = ThreadPoolExecutor(CONCURRENT_CASES)

    def submit_cases(test, check):
        cases = [
            item
            for item in request.session.items
            if getattr(item, "function", None) is test
        ]
        return {case.name: pool.submit(check, **case.callspec.params) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
