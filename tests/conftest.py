from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from barloom.models.dataset import InputLayout
from barloom.session import (
    MAX_BROADCAST_BYTES,
    MAX_DENSE_CELLS,
    MAX_UNSPLIT_ROWS,
    MIN_SPLIT_ROWS,
    build_session,
)
from barloom.sources.batches import BatchTable
from tests.expected import Expected

# Thresholds low enough that tiny inputs exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    MIN_SPLIT_ROWS.key: "20",
    MAX_UNSPLIT_ROWS.key: "40",
    MAX_BROADCAST_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # This zone has a half-hour UTC offset and DST, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("barloom tests", "local[*]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def expected(data_dir: str) -> Expected:
    return Expected(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_large_data(configure) -> None:
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, configure) -> None:
    """Run a test twice: with the default settings and with the large-data code paths forced."""
    if request.param == "large":
        configure(LARGE_DATA_SETTINGS)


@pytest.fixture
def without_dense_fits(configure, monkeypatch) -> None:
    """Treat every training matrix as too large for MLlib, and fail the test if any is written as vectors."""
    configure({MAX_DENSE_CELLS.key: "0"})
    monkeypatch.setattr(
        InputLayout,
        "write_vectors",
        lambda *_: pytest.fail("The rows were copied as vectors."),
    )


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that makes the next write to the named table fail, simulating a job crash."""
    original_write = BatchTable.write
    tables_to_fail = set()

    def failing_write(self, *args, **kwargs):
        if (name := self.folder.rpartition("/")[2]) in tables_to_fail:
            tables_to_fail.remove(name)
            raise RuntimeError("stopped")
        return original_write(self, *args, **kwargs)

    monkeypatch.setattr(BatchTable, "write", failing_write)
    return tables_to_fail.add
