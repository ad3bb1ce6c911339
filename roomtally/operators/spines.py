"""Gapless number series and date spines."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.columns import ColumnOrName, as_column
from roomtally.functions.times import (
    FIXED_UNITS,
    MONTHS_PER_UNIT,
    add_interval,
    to_aware_datetime,
    count_unit_boundaries,
    microseconds,
    validate_time_unit,
    to_utc_date,
)


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return the integers from 1 to ``upper_bound`` inclusive in a ``generated_number`` column."""
    if upper_bound < 1:
        raise ValueError(
            f"the upper bound of a series must be at least 1, not {upper_bound}"
        )
    return spark.range(1, upper_bound + 1).toDF("generated_number")


@dataclass(frozen=True)
class Calendar:
    """Consecutive periods of one ``unit`` from ``start``, each beginning before ``end``."""

    unit: str
    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        validate_time_unit(self.unit)
        if self.end <= self.start:
            raise ValueError(f"a calendar must end after its start, {self.start}")

    def periods(self, spark: SparkSession, output_col: str) -> DataFrame:
        """Return one row per period, with the period start in ``output_col``."""
        return self._with_starts(
            spark.range(self._most_periods).toDF("_period"), output_col
        )

    def periods_for(self, df: DataFrame, output_col: str) -> DataFrame:
        """Repeat each row of ``df`` once per period, with the period start in ``output_col``."""
        period_indices = F.sequence(F.lit(0), F.lit(self._most_periods - 1))
        return self._with_starts(
            df.withColumn("_period", F.explode(period_indices)), output_col
        )

    def period_of(self, timestamp: ColumnOrName) -> Column:
        """Return the start of the period containing ``timestamp``, or null if there is none."""
        timestamp = as_column(timestamp)
        start = F.lit(self.start)
        if self.unit in FIXED_UNITS:
            elapsed_us = F.unix_micros(timestamp) - F.unix_micros(start)
            period_us = F.lit(microseconds(FIXED_UNITS[self.unit]))
            period_start = self._start_of(F.call_function("div", elapsed_us, period_us))
        else:
            months = count_unit_boundaries(
                to_utc_date(start), to_utc_date(timestamp), "month"
            )
            index = F.floor(months / MONTHS_PER_UNIT[self.unit])
            period_start = self._start_of(
                index - (self._start_of(index) > timestamp).cast("int")
            )
        return F.when((timestamp >= start) & (period_start < self.end), period_start)

    @property
    def _most_periods(self) -> int:
        min_duration = FIXED_UNITS.get(self.unit) or timedelta(
            days=28 * MONTHS_PER_UNIT[self.unit]
        )
        return (self.end - self.start) // min_duration + 1

    def _start_of(self, period_index: Column) -> Column:
        return add_interval(F.lit(self.start), period_index, self.unit)

    def _with_starts(self, df: DataFrame, output_col: str) -> DataFrame:
        periods_df = df.withColumn(output_col, self._start_of(F.col("_period")))
        return periods_df.filter(F.col(output_col) < self.end).drop("_period")


def date_spine(spark: SparkSession, unit: str, start: date, end: date) -> DataFrame:
    """Return the period starts from ``start`` (inclusive) to ``end`` (exclusive) as ``date_<unit>``.

    Values are dates if ``start`` is a plain date and the unit is at least a day, else timestamps.
    """
    name = f"date_{unit}"
    periods = Calendar(unit, to_aware_datetime(start), to_aware_datetime(end)).periods(
        spark, name
    )
    is_sub_daily = unit in FIXED_UNITS and FIXED_UNITS[unit] < timedelta(days=1)
    if isinstance(start, datetime) or is_sub_daily:
        return periods
    return periods.withColumn(name, to_utc_date(name))
