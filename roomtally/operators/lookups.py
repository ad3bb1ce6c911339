"""Small lookups that parameterise other queries: value lists, scalars and column lists.

These collect the entire result on the driver or in a single task. Where supported, pass
``max_rows`` to raise an error if the result is larger than expected.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.columns import ColumnOrName, as_column


def get_value_counts(
    df: DataFrame,
    column: ColumnOrName,
    *,
    where: Column | str | None = None,
    order_by: Column | None = None,
    ascending: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Return each distinct ``value`` of a column with its count in ``n_rows``, most frequent first.

    ``order_by`` is an aggregate to sort by instead of the count. Ties sort by ascending value.
    """
    filtered_df = df if where is None else df.filter(where)
    counts_df = filtered_df.groupBy(as_column(column).alias("value")).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") if order_by is None else order_by).alias("_measure"),
    )
    sorted_df = counts_df.orderBy(["_measure", "value"], ascending=[ascending, True])
    return (sorted_df if limit is None else sorted_df.limit(limit)).drop("_measure")


def get_column_values(
    df: DataFrame | None,
    column: ColumnOrName,
    default: Sequence[Any] | None = None,
    **options: Any,
) -> list[Any]:
    """Return the values from ``get_value_counts`` as a list, or ``default`` if there are none.

    Pass None for a table that does not exist yet. Without a default, this raises ``LookupError``.
    """
    if df is not None:
        values = columns_as_dict(get_value_counts(df, column, **options))["value"]
        return values or list(default or ())
    if default is None:
        raise LookupError(
            f"there is no table to take the values of {column} from, and no default"
        )
    return list(default)


def get_single_value(df: DataFrame, default: Any = None) -> Any:
    """Return the first column of the first row, or ``default`` if ``df`` is empty."""
    row = df.first()
    return default if row is None else row[0]


def columns_as_dict(df: DataFrame, max_rows: int | None = None) -> dict[str, list[Any]]:
    """Collect a small DataFrame into one Python list per column, preserving row order."""
    rows = df.collect() if max_rows is None else df.take(max_rows + 1)
    if max_rows is not None and len(rows) > max_rows:
        raise ValueError(f"the result has more than {max_rows} rows")
    return {name: [row[index] for row in rows] for index, name in enumerate(df.columns)}


def columns_as_arrays(
    df: DataFrame, order: Sequence[ColumnOrName], max_rows: int | None = None
) -> DataFrame:
    """Aggregate a small DataFrame into one row with an array per column, in ascending ``order``.

    Nulls are preserved, so all arrays have the same length.
    """
    entry = F.struct(F.struct(*order).alias("order"), F.struct("*").alias("row"))
    entries = F.sort_array(F.collect_list(entry))
    input_df = df
    if max_rows is not None:
        limit_error = F.raise_error(f"the result has more than {max_rows} rows")
        entries = F.when(F.count("*") > max_rows, limit_error).otherwise(entries)
        input_df = df.limit(max_rows + 1)
    aggregated_df = input_df.agg(entries["row"].alias("rows"))
    return aggregated_df.select(
        *(F.col("rows")[name].alias(name) for name in df.columns)
    )
