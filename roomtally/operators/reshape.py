"""Pivoting, unpivoting and grouping by column position."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from roomtally.functions.columns import ColumnOrName, as_column
from roomtally.functions.text import quoted, slugify_name
from roomtally.operators.columns import columns_except
from roomtally.operators.lookups import get_column_values


def pivot_columns(
    column: ColumnOrName,
    values: Iterable[Any],
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Any], Column] = operator.eq,
    then: Column | Any = 1,
    otherwise: Column | Any = 0,
    prefix: str = "",
    suffix: str = "",
    slugify: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value of ``column``, for ``groupBy(...).agg(...)``.

    Each aggregates ``then`` for rows that match its value and ``otherwise`` for the rest, so by
    default it counts matching rows and returns 0 if there are none. Unlike ``GroupedData.pivot``,
    this lets multiple pivots and regular aggregates share one pass. For distinct counts, pass
    ``aggregate=F.count_distinct`` and ``otherwise=None``.
    """
    column = as_column(column)
    agg_exprs = []
    for value in values:
        name = f"{prefix}{value}{suffix}"
        agg_expr = aggregate(F.when(compare(column, value), then).otherwise(otherwise))
        agg_exprs.append(agg_expr.alias(slugify_name(name) if slugify else name))
    return agg_exprs


def pivot_on_distinct_values(
    df: DataFrame, keys: Sequence[str], column: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Pivot on the non-null values of ``column``; return per-group counts and a name-to-value map.

    Columns are ordered by descending count, then by value, and named after the slugified value. The
    column's position is appended until its name is non-empty and unique. Missing counts are 0.
    """
    values = {}
    used_names = {"", *map(str.lower, keys)}
    for position, value in enumerate(
        get_column_values(df, column, where=F.isnotnull(column)), 1
    ):
        name = slugify_name(str(value))
        while name in used_names:
            name = f"{name}_{position}"
        used_names.add(name)
        values[name] = value

    # Collect each group's counts into a map to avoid comparing every row with every pivot value.
    counts = df.groupBy(*keys, F.col(column).alias("_value")).agg(
        F.count("*").alias("_rows")
    )
    entry = F.when(F.isnotnull("_value"), F.struct("_value", "_rows"))
    groups = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_counts")
    )
    exprs = [
        F.zeroifnull(F.col("_counts")[value]).alias(name)
        for name, value in values.items()
    ]
    return groups.select(*keys, *exprs), values


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    *,
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot every column not in ``keep`` or ``remove`` into name-value rows.

    Values are cast to ``cast_to`` and nulls are retained. Column matching is case-insensitive.
    """
    names = columns_except(df, [*keep, *remove])
    if not names:
        raise ValueError("no column is left to unpivot")
    value_columns = [F.col(quoted(name)).cast(cast_to).alias(name) for name in names]
    return df.unpivot(
        [quoted(name) for name in keep], value_columns, field_name, value_name
    )


def group_by_first_columns(df: DataFrame, num_columns: int) -> GroupedData:
    """Group by the first ``num_columns`` columns."""
    if not 1 <= num_columns <= len(df.columns):
        raise ValueError(
            f"cannot group by the first {num_columns} of {len(df.columns)} columns"
        )
    return df.groupBy(*map(quoted, df.columns[:num_columns]))


def explode_matching_conditions(
    df: DataFrame, label: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, named in the ``label`` column, in one scan."""
    matches = [F.when(condition, name) for name, condition in conditions.items()]
    matched_df = df.filter(reduce(operator.or_, conditions.values()))
    return matched_df.withColumn(label, F.explode(F.array(*matches))).filter(
        F.col(label).isNotNull()
    )
