"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from roomtide.session import build_session
from roomtide.sources.catalog import Warehouse
from roomtide.streaming.runner import StreamSchedule
from tests.awkward import generate_edge_case_tables
from tests.rows import add_input_file


def pytest_addoption(parser):
    parser.addoption(
        "--full-size", action="store_true", help="train the sample's models in full"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the directory of sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small tables with ties, nulls and other edge cases, each split into three files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        for part in range(3):
            add_input_file(data_dir, name, rows[part::3])
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def schedule(tmp_path) -> StreamSchedule:
    return StreamSchedule(str(tmp_path / "checkpoint"))


@pytest.fixture
def crash(monkeypatch):
    """``crash(owner, method, when)`` makes the first matching call raise to simulate a job crash."""

    def inject_failure(owner, method, when=lambda *args: True):
        original, pending = getattr(owner, method), [True]

        def fail_once(*args, **kwargs):
            if pending and when(*args):
                pending.clear()
                raise OSError("simulated crash")
            return original(*args, **kwargs)

        monkeypatch.setattr(owner, method, fail_once)

    return inject_failure
