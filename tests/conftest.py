"""Shared test fixtures, including the local Spark session and data directories."""

import json
import logging
import os
from pathlib import Path

import pytest
from tests.building import SCHEMAS, write_table
from tillhouse import LakeConfig
from tillhouse.operators import joins
from tillhouse.session import start_session

# The tests run thousands of tiny jobs, which the JVM's optimizing compiler only slows down.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("tillhouse-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(session_settings, monkeypatch):
    """Force large-data code paths on small inputs: many partitions, no broadcast, salted keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    session_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def lake(tmp_path) -> LakeConfig:
    return LakeConfig(root=str(tmp_path / "lake"))


@pytest.fixture
def events(caplog):
    """Provide a function that returns the events logged so far."""
    caplog.set_level(logging.INFO, "tillhouse.events")
    return lambda: [
        json.loads(record.message)
        for record in caplog.records
        if record.name == "tillhouse.events"
    ]
