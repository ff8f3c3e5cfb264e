"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_shop import write_empty_dataset, write_edge_case_dataset
from tillflow.session import build_session
from tillflow.sources import scratch
from tillflow.sources.folders import Folder
from tillflow.sources.tables import Lake

# Tests run many small plans once each, so the optimizing JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
    }
    session = build_session("tests", overrides=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides session settings, and restore them on teardown."""
    original_settings = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(configure) -> None:
    """Disable automatic broadcast joins so that small tables are planned like large ones."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def stored_steps(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture the intermediate DataFrames written to scratch tables during the test."""
    captured_dfs, original_store = [], scratch._stored

    def capture_and_store(df: DataFrame, folder: Folder) -> DataFrame:
        captured_dfs.append(df)
        return original_store(df, folder)

    monkeypatch.setattr(scratch, "_stored", capture_and_store)
    return captured_dfs


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    return Lake(str(tmp_path / "lake"))


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_dataset(tmp_path_factory.mktemp("empty_shop"))
