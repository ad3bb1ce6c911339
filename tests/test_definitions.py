"""Tests that each job with a reference SQL definition matches DuckDB's result for that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from roomtally.definitions import list_definition_names, get_sql_definition
from roomtally.jobs import discover_jobs
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    sample_dir,
    session_with,
)

JOBS_WITH_REFERENCE_SQL = [
    name for name in discover_jobs() if name in list_definition_names()
]

# Results must not depend on the session time zone or ANSI mode.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, messy_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each leaves most cores idle."""
    setups = {
        "sample": (spark, sample_dir("sf0.01")),
        "messy": (spark, messy_dir),
        "messy_as_if_large": (
            session_with(spark, LARGE_DATA_SETTINGS | NON_DEFAULT_SETTINGS),
            messy_dir,
        ),
        "empty": (spark, empty_dir),
    }

    def assert_job_matches_sql(job_name: str, setup: str) -> None:
        session, data_dir = setups[setup]
        assert_matches_sql(
            discover_jobs()[job_name](session, data_dir),
            get_sql_definition(job_name),
            data_dir,
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["setup"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(assert_job_matches_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_unknown_definition_raises_lookup_error():
    with pytest.raises(LookupError):
        get_sql_definition("no_such_job")
