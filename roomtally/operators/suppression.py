"""Time-based deduplication: suppress duplicates of a key for a period after each accepted row.

Whether a row is accepted depends on which earlier rows were accepted, which window functions cannot
express. The exception is a key's first period, which for most keys is the only one: the first row
is accepted and the rest are suppressed. That case uses native Spark operations. Only later rows are
partitioned, sorted and streamed through a Python loop in constant memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.times import microseconds
from roomtally.operators.dedupe import first_per_key
from roomtally.operators.skew import split_hot_groups


def deduplicate_within_period(
    df: DataFrame,
    key: str,
    timestamp_col: str,
    period: timedelta,
    tie_breakers: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Keep a row unless a row with the same ``key`` was kept less than ``period`` earlier.

    Rows are ordered by ``timestamp_col``, then ``tie_breakers``, which must uniquely identify a
    row. Suppressed rows do not extend the period.

    A hot key cannot be partitioned by time range, since each range depends on the previous one. It
    is partitioned by phase instead: the timestamp modulo ``period``. For example, with a one-day
    period, a task might receive the key's rows from 09:00 to 09:10 of every day. Such a row can
    only be accepted if it is the day's first in that phase range, or the first after a period that
    began in the range a day earlier. Each task can therefore find its candidates independently. The
    number of candidates scales with the number of days rather than rows, and only the candidates
    are shuffled to a single task for the final pass.
    """
    period_us = microseconds(period)
    order_by = ["_micros", *tie_breakers]
    timestamped_df = df.withColumn("_micros", F.unix_micros(timestamp_col))
    ordinary_df, hot_df = split_hot_groups(timestamped_df, [key], row_count)
    window = (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_cols = {
        "_place": F.count("*").over(window),
        "_first": F.first("_micros").over(window),
    }
    ranked_df = ordinary_df.withColumns(window_cols)
    is_later = F.col("_micros") - F.col("_first") >= period_us
    first_df, later_df = (
        ranked_df.filter(cond).drop(*window_cols) for cond in ("_place = 1", is_later)
    )
    if hot_df is not None:
        hot_first_df = first_per_key(hot_df, [key], order_by)
        # Safe to broadcast: there are at most twice as many hot keys as shuffle partitions.
        starts_df = F.broadcast(
            hot_first_df.select(key, "_micros").toDF("_key", "_first")
        )
        hot_later_df = hot_df.join(
            starts_df, F.col(key).eqNullSafe(F.col("_key")) & is_later, "left_semi"
        )
        by_phase_df = hot_later_df.repartitionByRange(
            key, F.pmod("_micros", F.lit(period_us)), *order_by
        )
        first_df = first_df.unionByName(hot_first_df)
        later_df = later_df.unionByName(
            _keep_due(by_phase_df, key, order_by, period_us, start_every_cycle=True)
        )
    accepted_df = _keep_due(later_df.repartition(key), key, order_by, period_us)
    return first_df.unionByName(accepted_df).drop("_micros")


def _keep_due(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    period_us: int,
    start_every_cycle: bool = False,
) -> DataFrame:
    """In each partition, keep a key's first row and the first after each kept row's period expires.

    With ``start_every_cycle``, also keep a key's first row in every period-length time bucket.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expiry_times: deque[int] = deque()
        prev_key, prev_cycle = object(), None
        for batch in batches:
            keep_mask = []
            for row_key, ts_us in zip(
                batch[key].to_pylist(), batch["_micros"].to_numpy().tolist()
            ):
                cycle = ts_us // period_us if start_every_cycle else None
                should_keep = row_key != prev_key or cycle != prev_cycle
                if row_key != prev_key:
                    expiry_times.clear()
                while expiry_times and expiry_times[0] <= ts_us:
                    expiry_times.popleft()
                    should_keep = True
                if should_keep:
                    expiry_times.append(ts_us + period_us)
                keep_mask.append(should_keep)
                prev_key, prev_cycle = row_key, cycle
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    return df.sortWithinPartitions(key, *order_by).mapInArrow(filter_batches, df.schema)
