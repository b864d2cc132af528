"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from operator import itemgetter
from unittest.mock import patch

import pytest

from tests import awkward
from tests.compare import get_physical_plan
from tests.rows import TABLE_SCHEMAS, write_tables
from vitalmart.queries.catalog import discover_queries
from vitalmart.session import session_builder

# Enlarge the code cache for the classes generated by hundreds of queries; use the throughput GC.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("vitalmart-tests")
        # Retry failed tasks, as a cluster would.
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataFolders(dict):
    """Dataset directories. Requesting an external one skips the test if TEST_DATA_DIR is unset."""

    def __missing__(self, size):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        scale = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}[size]
        return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data(tmp_path_factory):
    """Provide directories for three external dataset sizes and generated edge-case and empty data."""
    return DataFolders(
        awkward=write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables()),
        empty=write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
        ),
    )


@pytest.fixture(scope="session")
def written_plans(spark):
    """Yield a context variable that, when set to a list, captures each write's physical plan."""
    captured_plans = ContextVar("plans", default=None)
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget

    def capture_plan_on_write(df):
        if (plans := captured_plans.get()) is not None:
            plans.append(get_physical_plan(df))
        return get_writer(df)

    with patch.object(df_class, "write", property(capture_plan_on_write)):
        yield captured_plans


@pytest.fixture(scope="session")
def running_queries(request, spark, data, written_plans):
    """Start the selected tests' queries concurrently, since one query leaves most cores idle."""
    queries = discover_queries()

    def run_query(query, tables):
        plans = []
        written_plans.set(plans if tables == "awkward" else None)
        df = queries[query](spark, data[tables])
        return [*plans, get_physical_plan(df)], df.toArrow()

    tests = [
        test for test in request.session.items if "running_queries" in test.fixturenames
    ]
    cases = dict.fromkeys(
        itemgetter("query", "tables")(test.callspec.params) for test in tests
    )
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def start_queries_early(request):
    if any("running_queries" in test.fixturenames for test in request.session.items):
        request.getfixturevalue("running_queries")


@pytest.fixture
def result(running_queries, query, tables):
    """Return a catalog query's result on a dataset, for tests that use ``parametrize_query``."""
    _, result_table = running_queries[query, tables].result()
    return result_table


@pytest.fixture
def plans(running_queries, query, tables):
    """Like ``result``, but return the physical plan of each write, then that of the result."""
    physical_plans, _ = running_queries[query, tables].result()
    return physical_plans


@pytest.fixture
def plan(plans):
    """Return the physical plan of the query's final step."""
    return plans[-1]
