"""Per-key velocity counts over session and sliding windows.

Rows are ordered by the ``clock`` timestamp column, then by ``tie_breakers``, which must uniquely
identify a row. Each row contributes its ``weight`` to the count, which allows pre-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.times import microseconds
from roomtally.operators.ordered import (
    OrderedGroups,
    previous_row,
    running_max,
    running_sum,
)


def with_session_count(
    df: DataFrame,
    name: str,
    *,
    key: str,
    clock: str,
    pause: timedelta,
    tie_breakers: Sequence[str],
    weight: Column | int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Add a running count per key that resets after an inactivity gap of at least ``pause``."""
    weight = F.lit(weight)
    gap_micros = F.unix_micros(clock) - F.unix_micros(F.col("_previous")[clock])
    is_session_start = F.col("_previous").isNull() | (gap_micros >= microseconds(pause))
    return (
        OrderedGroups.of(df, [key], [clock, *tie_breakers], row_count=row_count)
        .scan(_previous=previous_row(clock), _so_far=running_sum(weight))
        .scan(
            _before_streak=running_max(
                F.when(is_session_start, F.col("_so_far") - weight)
            )
        )
        .rows()
        .withColumn(name, F.col("_so_far") - F.col("_before_streak"))
        .drop("_previous", "_so_far", "_before_streak")
    )


def with_sliding_count(
    df: DataFrame,
    name: str,
    *,
    key: str,
    clock: str,
    span: timedelta,
    tie_breakers: Sequence[str],
    weight: Column | int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Add a per-key count of the current row and preceding rows less than ``span`` older than it.

    Each row is added to a running sum at its timestamp and subtracted ``span`` later. A range frame
    would re-aggregate the whole window for every row, which is quadratic during a burst of events.
    """
    weight, event_micros = F.lit(weight), F.unix_micros(clock)

    def build_delta(timestamp: Column, is_entry: bool) -> Column:
        delta = weight if is_entry else -weight
        return F.struct(
            timestamp.alias("_at"),
            F.lit(is_entry).alias("_enters"),
            delta.alias("_change"),
        )

    deltas = F.array(
        build_delta(event_micros, is_entry=True),
        build_delta(event_micros + microseconds(span), is_entry=False),
    )
    deltas_df = df.select("*", F.inline(deltas))
    delta_count = None if row_count is None else 2 * row_count
    return (
        OrderedGroups.of(
            deltas_df, [key], ["_at", "_enters", *tie_breakers], row_count=delta_count
        )
        .scan(**{name: running_sum("_change")})
        .rows()
        .filter("_enters")
        .drop("_at", "_enters", "_change")
    )
