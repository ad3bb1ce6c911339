from __future__ import annotations

import duckdb
import pytest

from roomtally.llm.definitions import BENCHMARK_OVERLAP_SQL, REPEATED_PASSAGES_SQL
from roomtally.llm.queries import benchmark_overlap, repeated_passages
from tests.support import assert_rows, collect_sorted_rows

REFERENCE_SQL = {
    benchmark_overlap: BENCHMARK_OVERLAP_SQL,
    repeated_passages: REPEATED_PASSAGES_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL[job]).to_arrow_table()
    result = job(spark, corpus_dir).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_rows(result, collect_sorted_rows(expected))
