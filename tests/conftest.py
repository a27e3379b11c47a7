import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_query_matches_its_sql
from tests.rows import write_table


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "tallyhouse tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # No test runs long enough to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample dataset large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


def _is_compared_in_background(test: pytest.Item) -> bool:
    return test.get_closest_marker("compared_in_background") is not None


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_is_compared_in_background)


@pytest.fixture(scope="session", autouse=True)
def comparisons(request, spark) -> Iterator[dict[pytest.Item, Future]]:
    """Start the selected SQL comparisons in the background, to be awaited last. Each uses one core on small tables."""
    pool = ThreadPoolExecutor(4)

    def submit_comparison(name: str, folder: str, settings: dict[str, str]) -> Future:
        return pool.submit(
            assert_query_matches_its_sql,
            spark,
            name,
            request.getfixturevalue(folder),
            settings,
        )

    yield {
        test: submit_comparison(**test.callspec.params)
        for test in request.session.items
        if _is_compared_in_background(test)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def root(tmp_path) -> str:
    """Return a test's output root. Its special characters catch readers that treat the path as a glob or URL."""
    return str(tmp_path / "lake [1] 100%")
