import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from almoner.session import session_builder
from almoner.sources.store import TableStore
from almoner.staging.tables import Staging
from almoner.warehouse.tables import Warehouse
from tests.made_up import write_edge_case_tables, copy_with_skewed_keys, write_tables
from tests.settings import CLUSTER_LIKE_CONF, configured

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session that retries failed tasks, as a cluster does."""
    session = (
        session_builder("almoner-tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.driver.memory", "4g")
        # On tables this small, the JVM's optimising compiler costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def like_a_cluster(configure) -> None:
    configure(CLUSTER_LIKE_CONF)


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def hot_dir(tmp_path_factory, small_dir) -> str:
    return copy_with_skewed_keys(Path(small_dir), tmp_path_factory.mktemp("hot"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given rows to a new folder of input tables."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def staged(spark, tables) -> Callable[..., Staging]:
    """Return a factory like ``tables`` that also opens the folder as ``Staging``."""
    return lambda **rows: Staging.from_folder(spark, tables(**rows))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    empty_warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    empty_warehouse.create_tables()
    return empty_warehouse


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
