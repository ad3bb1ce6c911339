"""Shared test helpers for Spark sessions, test tables, DuckDB queries and row comparison."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtally.operators.components import MAX_UNION_FIND_EDGES
from roomtally.operators.joins import BROADCAST_KEY_LIMIT
from roomtally.operators.skew import HOT_GROUP_ROWS
from roomtally.session import build_session
from roomtally.sources.schemas import TABLES, declared_schema

Record = dict[str, Any]

# Force small datasets through the code paths normally used only for very large tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_GROUP_ROWS.setting: "5",
    BROADCAST_KEY_LIMIT.setting: "0",
    MAX_UNION_FIND_EDGES.setting: "0",
}

NOON = datetime(2024, 1, 10, 12, tzinfo=UTC)


def local_session(warehouse_dir: Path) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(warehouse_dir),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a separate session with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(**offset)


def create_dataframe(spark: SparkSession, ddl: str, *rows: Sequence[Any]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_table_dataframe(
    spark: SparkSession, table: str, records: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, making every column nullable."""
    return spark.createDataFrame(
        _records_to_arrow(table, records), declared_schema(table).toNullable()
    )


def append_records(data_dir: Path, table: str, records: Iterable[Record]) -> None:
    """Append the records to an input table as a single Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(_records_to_arrow(table, records), temp_file)
    temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_records(data_dir: str, table: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timezone-aware timestamps in UTC."""
    columns = [
        list(map(_to_utc, column.to_pylist()))
        for column in _result_to_arrow(result).columns
    ]
    return _sort_rows(zip(*columns))


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows equal ``expected``, ignoring order and floating-point rounding."""
    actual = collect_sorted_rows(result)
    expected = _sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for the query."""
    actual = _result_to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_rows(actual, collect_sorted_rows(expected))


def _records_to_arrow(table: str, records: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(declared_schema(table).toNullable())
    )


def _result_to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _to_utc(value: Any) -> Any:
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort with floats as tiebreakers only, so rounding cannot reorder otherwise distinct rows."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            (0, 0) if v is None else (1, 0 if isinstance(v, float | list) else v)
            for v in row
        ]
        return exact, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
