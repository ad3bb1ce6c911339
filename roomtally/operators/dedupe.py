"""Key-based deduplication and upserts.

All key comparisons are null-safe. Each task reduces its rows to one per key before the shuffle, so
a hot key costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.columns import ColumnOrName
from roomtally.functions.text import quoted


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the full row with the smallest ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, F.min_by(F.struct("*"), F.struct(*order_by)))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the full row with the largest ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, F.max_by(F.struct("*"), F.struct(*order_by)))


def deduplicate(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key under any sort order, including mixed sort directions.

    Spark optimises the row number filter into a per-key limit before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``, using null-safe equality."""
    keys_df = other_df.select(
        *(F.col(quoted(key)).alias(f"_known_{key}") for key in keys)
    )
    conditions = [
        F.col(quoted(key)).eqNullSafe(F.col(quoted(f"_known_{key}"))) for key in keys
    ]
    return df.join(keys_df, conditions, "left_anti")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``updates_df`` plus the rows of ``target_df`` with no matching key."""
    return anti_join(target_df, updates_df.select(*keys).distinct(), keys).unionByName(
        updates_df
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(row_agg.alias("_row")).select("_row.*")
