"""Schema-driven column selection and cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roomtally.functions.text import quoted, slugify_name


def columns_except(df: DataFrame, excluded: Iterable[str] = ()) -> list[str]:
    """Return column names not in ``excluded``, in schema order. Ignores case and unknown names."""
    excluded_names = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_names]


def select_except(
    df: DataFrame, excluded: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns except ``excluded``, adding ``prefix`` and ``suffix`` to their names."""
    selected = columns_except(df, excluded)
    return df.select(*map(quoted, selected)).toDF(
        *(f"{prefix}{name}{suffix}" for name in selected)
    )


def empty_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings with null in ``columns`` (default: all). Skips non-string columns."""
    target_columns = {
        name.lower() for name in (df.columns if columns is None else columns)
    }
    return df.withColumns(
        {
            field.name: F.nullif(quoted(field.name), F.lit(""))
            for field in df.schema
            if isinstance(field.dataType, StringType)
            and field.name.lower() in target_columns
        }
    )


def slugify_columns(df: DataFrame) -> DataFrame:
    """Slugify every column name, raising ``ValueError`` if any slugs collide."""
    slugs = [slugify_name(name) for name in df.columns]
    if len(set(slugs)) < len(slugs):
        raise ValueError(f"the columns {df.columns} do not have distinct slugs")
    return df.toDF(*slugs)
