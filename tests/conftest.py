from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from roomtally.sources.schemas import TABLES
from tests.messy_tables import generate_messy_tables
from tests.records import message
from tests.support import (
    LARGE_DATA_SETTINGS,
    append_records,
    local_session,
    session_with,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return local_session(tmp_path_factory.mktemp("catalog"))


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a session that treats every sizeable group as skewed and disables broadcast joins."""
    return session_with(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(params=["spark", "as_if_large"])
def either_size(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small, dirty, skewed input tables, each split across three files."""
    data_dir = tmp_path_factory.mktemp("messy")
    for table, records in generate_messy_tables().items():
        for file_index in range(3):
            append_records(data_dir, table, records[file_index::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_records(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that writes ``(received_at, payload)`` pairs as a new log file.

    Each call appends one file to ``booking_events`` in ``tmp_path``.
    """
    message_ids = iter(range(1_000_000))
    return lambda *pairs: append_records(
        tmp_path,
        "booking_events",
        [message(next(message_ids), *pair) for pair in pairs],
    )


@pytest.fixture
def folders(tmp_path):
    """Return the input directory (``tmp_path``) and an output path."""
    return str(tmp_path), str(tmp_path / "out")
