"""Readers for the input tables, stored in a single directory as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomtally.sources.filesystem import FileSystem
from roomtally.sources.schemas import declared_schema
from roomtally.sources.store import TableStore


class InputError(Exception):
    """Raised when an input table is missing or does not match its declared schema."""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the published table if there is one, else the input table with its declared schema."""
    snapshot = TableStore(spark, data_dir).snapshot()
    if table in snapshot:
        return snapshot.read(table)
    return spark.read.schema(declared_schema(table)).parquet(_path(data_dir, table))


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    return FileSystem(spark, data_dir).exists(_path(data_dir, table))


def read_with_file_schema(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with the schema inferred from its Parquet files."""
    return spark.read.parquet(_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that also picks up new files, oldest file first."""
    path = _path(data_dir, table)
    if FileSystem(spark, path).is_file(path):
        # The file stream source needs a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table}.parquet}}"
    reader = spark.readStream.schema(declared_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def verify_table(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise ``InputError`` unless the table exists with every declared column and type.

    Reading with the declared schema is not enough: missing columns are silently filled with nulls.
    """
    if not has_table(spark, data_dir, table):
        raise InputError(f"{table} is missing: nothing at {_path(data_dir, table)}")
    actual_types = dict(read_with_file_schema(spark, data_dir, table).dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in declared_schema(table)
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')}, not {expected}"
        for name, expected in expected_types.items()
        if actual_types.get(name) != expected
    ]
    if mismatches:
        raise InputError(f"{table} lacks its declared schema: {'; '.join(mismatches)}")


def read_seed(
    spark: SparkSession,
    path: str,
    column_types: dict[str, str] | None = None,
    infer: bool = True,
) -> DataFrame:
    """Read a manually maintained CSV with a header, inferring types not set in ``column_types``.

    If ``infer`` is false, the remaining columns are read verbatim as strings. A value that does not
    match its column's type raises an error, and empty cells are null.
    """
    options = {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST"}
    overrides = column_types or {}
    schema = StructType()
    for field in spark.read.csv(path, inferSchema=infer, **options).schema:
        override = overrides.get(field.name)
        schema.add(
            field.name, StructType.fromDDL(override) if override else field.dataType
        )
    return spark.read.csv(path, schema=schema, **options)


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
