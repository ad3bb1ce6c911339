"""Selective joins, where few of a large table's keys match, such as impressions with clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.session import PlanThreshold

# Maximum number of keys to broadcast as 8-byte hashes.
BROADCAST_KEY_LIMIT = PlanThreshold("spark.roomtally.broadcastKeys", 2_000_000)


def is_broadcastable(df: DataFrame, row_count: int, keys_per_row: int = 1) -> bool:
    """Return whether a DataFrame with ``row_count`` rows is within ``BROADCAST_KEY_LIMIT``.

    ``keys_per_row`` is the row width, measured in 8-byte keys.
    """
    return row_count * keys_per_row <= BROADCAST_KEY_LIMIT.of(df.sparkSession)


def broadcast_if_small(
    df: DataFrame, row_count: int, keys_per_row: int = 1
) -> DataFrame:
    """Add a broadcast hint to ``df`` if it ``is_broadcastable``; otherwise return it unchanged."""
    return F.broadcast(df) if is_broadcastable(df, row_count, keys_per_row) else df


def narrow_to_keys(
    table: DataFrame, key: str, keys: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Pre-filter ``table`` for a join to rows whose ``key`` may be in the single-column ``keys``.

    With up to ``BROADCAST_KEY_LIMIT`` keys, a broadcast semi join on their hashes filters the table
    as it is scanned, so the subsequent join shuffles only likely matches. With more keys, the table
    is returned unfiltered and shuffled in full. Either way, the subsequent join determines the
    exact matches. Pass an upper bound on the number of keys as ``key_count`` to avoid a count.
    """
    key_count = keys.count() if key_count is None else key_count
    # Equal values of different types would have different hashes.
    types_match = keys.dtypes[0][1] == table.select(key).dtypes[0][1]
    if key_count > BROADCAST_KEY_LIMIT.of(table.sparkSession) or not types_match:
        return table
    key_hashes = keys.selectExpr("xxhash64(*) AS _hash")
    return table.join(
        F.broadcast(key_hashes), F.xxhash64(key) == F.col("_hash"), "left_semi"
    )


def find_unmatched_rows(
    df: DataFrame, key: str, reference_keys: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return rows whose ``key`` is null or not in the large, single-column ``reference_keys``."""
    keys_df = narrow_to_keys(
        reference_keys.toDF("_known"), "_known", df.select(key), row_count
    )
    return df.join(keys_df, F.col(key) == F.col("_known"), "left_anti")
