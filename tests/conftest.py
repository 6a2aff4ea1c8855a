from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sqlassay.operators import encoding, graph, ordering, partitioning, results
from sqlassay.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose conversions through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Limit AQE coalescing so that small inputs keep multiple shuffle partitions, as large ones do.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower every size threshold so that small tables exercise the large-table code paths."""
    for module, name, value in (
        (partitioning, "SCAN_TASK_BYTES", 0),
        (partitioning, "TINY_TASK_BYTES", 0),
        (partitioning, "SKEW_FREE_BYTES", 0),
        (partitioning, "ROWS_PER_SALT", 10),
        (ordering, "MAX_TOP_ROWS", 3),
        (ordering, "MAX_TOP_ROWS_PER_GROUP", 3),
        (encoding, "BROADCAST_TOKENS", 50),
        (graph, "MAX_PATHS_PER_TASK", 0),
        (results, "MAX_ROWS_PER_TASK", 30),
        (results, "MAX_BROADCAST_RUNS", 0),
    ):
        monkeypatch.setattr(module, name, value)
