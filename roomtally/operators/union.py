"""Union tables with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from roomtally.functions.text import quoted


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def union_tables(
    tables: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union named tables on their merged schema, with columns in order of first appearance.

    Missing columns are filled with nulls. Each column is cast to its type in ``column_types``,
    defaulting to its type in the first table that contains it. Column names are case-insensitive.
    ``where`` filters each table and may reference columns that are not in the output.
    ``source_column`` holds the name of each row's source table.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    merged_fields: dict[str, StructField] = {}
    for table in tables.values():
        for field in table.schema:
            merged_fields.setdefault(field.name.lower(), field)
    selected_names = {name.lower() for name in include or merged_fields} - {
        name.lower() for name in exclude
    }
    output_fields = {
        key: field for key, field in merged_fields.items() if key in selected_names
    }
    if not output_fields:
        raise ValueError(f"no column is left to stack from the tables {list(tables)}")
    type_overrides = {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }

    def align_schema(name: str, table: DataFrame) -> DataFrame:
        table_columns = {
            column.lower(): F.col(quoted(column)) for column in table.columns
        }
        source = [F.lit(name).alias(source_column)] if source_column else []
        columns = [
            table_columns.get(key, F.lit(None))
            .cast(type_overrides.get(key, field.dataType))
            .alias(field.name)
            for key, field in output_fields.items()
        ]
        return (table if where is None else table.filter(where)).select(
            *source, *columns
        )

    return union_all(align_schema(name, table) for name, table in tables.items())
