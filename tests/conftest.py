from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from forecourt.session import build_session
from forecourt.sources.catalog import TABLE_TYPES
from tests.awkward import write_edge_case_tables
from tests.support import add_rows, copy_tables, data_dir


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    """Yield a session with a half-hour UTC offset to catch time zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that groups span partitions as they do at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def side_by_side(request) -> Iterator[Callable[[str, Callable], dict[tuple, Future]]]:
    """Yield a function that checks the selected cases of a parametrized test concurrently.

    Query planning dominates the runtime of jobs on small tables, so this saves minutes.
    """
    pool = ThreadPoolExecutor(max_workers=5)

    def submit_checks(test_name: str, check: Callable) -> dict[tuple, Future]:
        items = [
            item for item in request.session.items if item.originalname == test_name
        ]
        cases = [item.callspec.params["case"] for item in items]
        return {case: pool.submit(check, *case) for case in cases}

    yield submit_checks
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Return a data directory where all tables except the model tables are empty."""
    output_dir = tmp_path_factory.mktemp("empty")
    model_tables = ("price_models", "model_terms")
    for table in TABLE_TYPES.keys() - model_tables:
        add_rows(output_dir, table, [])
    return copy_tables(output_dir, "sf0.001", *model_tables)
