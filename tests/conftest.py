"""Shared Spark session and data lake fixtures."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import generate_messy_tables, write_lake
from tillroll.operators.skew import HOT_ROWS_SETTING
from tillroll.session import default_settings, get_session
from tillroll.sources.history_table import HistoryTable, Layout

# Tests read metrics for completed tasks from the event log. Exclude these other events to keep the log small.
EXCLUDED_LISTENER_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveSQLMetricUpdates",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_LISTENER_EVENTS),
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the lakes sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_lake(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_lake(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def huge_settings() -> dict[str, str]:
    """Simulate large inputs with a 12-row hot key threshold and no auto-broadcast joins or partition coalescing."""
    return {
        HOT_ROWS_SETTING: "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@pytest.fixture
def as_if_huge(spark: SparkSession, huge_settings: dict[str, str]) -> Iterator[None]:
    with default_settings(spark, huge_settings):
        yield


@pytest.fixture
def new_history(spark: SparkSession, tmp_path: Path) -> Callable[..., HistoryTable]:
    """Return a factory for unregistered history tables, each with a unique name and directory."""

    def make_history_table(layout: Layout = Layout.SNAPSHOT_AND_DAY) -> HistoryTable:
        name = f"history_{uuid.uuid4().hex}"
        return HistoryTable(spark, name, str(tmp_path / name), layout)

    return make_history_table
