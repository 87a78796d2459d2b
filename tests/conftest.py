"""Shared fixtures for the Spark session and source data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.datasets import make_edge_case_tables, worked_example, write_sources
from trendloom.session import build_session
from trendloom.sources import files
from trendloom.sources.scratch import get_checkpoint_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.local.dir": str(tmp_path_factory.mktemp("shuffles")),
            # Spread small inputs across multiple partitions so they behave like large ones.
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Day and hour boundaries must be in UTC regardless of the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("example"), **worked_example())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def scratch_left(spark: SparkSession) -> Callable[[], set[str]]:
    """Return a function that lists the entries the test has left in the checkpoint directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    existing_names = set(files.list_names(spark, checkpoint_dir))
    return lambda: set(files.list_names(spark, checkpoint_dir)) - existing_names


@pytest.fixture
def shuffled_by(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs an action and measures its shuffle write size in bytes."""
    local_dir = Path(spark.sparkContext.getConf().get("spark.local.dir"))

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in local_dir.glob("blockmgr-*/*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def measure_shuffle_bytes(action: Callable[[], object]) -> int:
        baseline, seen = get_file_sizes(), {}
        with ThreadPoolExecutor(max_workers=1) as pool:
            future = pool.submit(action)
            # Poll because Spark may clean up a completed shuffle before the action finishes.
            while wait([future], timeout=0.1).not_done:
                seen |= get_file_sizes()
            future.result()
        return sum(
            size
            for file, size in (seen | get_file_sizes()).items()
            if file not in baseline
        )

    return measure_shuffle_bytes


@pytest.fixture
def warehouse(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")
