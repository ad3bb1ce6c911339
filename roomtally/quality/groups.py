"""Aggregate rules that return one row per failing value or group.

Without ``group_by``, the whole table is treated as one group. Null keys form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.times import add_interval, to_utc_date, from_utc_timestamp_ntz
from roomtally.quality.rule import Rule


@dataclass(frozen=True)
class Unique(Rule):
    """Check that the column has no duplicate values. Nulls are ignored."""

    column: str

    def evidence(self, df: DataFrame) -> DataFrame:
        return _count_records(df.filter(F.isnotnull(self.column)), [self.column])

    def violation(self) -> Column:
        return F.col("n_records") > 1


@dataclass(frozen=True)
class UniqueCombination(Rule):
    """Check that a composite key is unique. Unlike in ``Unique``, nulls compare as equal."""

    columns: Sequence[str]

    def evidence(self, df: DataFrame) -> DataFrame:
        return _count_records(df, self.columns)

    def violation(self) -> Column:
        return F.col("n_records") > 1


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Check that every value is in ``values``. Nulls pass."""

    column: str
    values: Sequence[Any]

    def evidence(self, df: DataFrame) -> DataFrame:
        return _count_records(df, [self.column])

    def violation(self) -> Column:
        return F.isnotnull(self.column) & ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class NotAcceptedValues(Rule):
    """Check that no value is in ``values``. Nulls pass."""

    column: str
    values: Sequence[Any]

    def evidence(self, df: DataFrame) -> DataFrame:
        return _count_records(df, [self.column])

    def violation(self) -> Column:
        return F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class AtLeastOne(Rule):
    """Check that each group has a non-null value. An empty table fails unless it is grouped."""

    column: str
    group_by: Sequence[str] = ()

    def evidence(self, df: DataFrame) -> DataFrame:
        return _count_values(df, self.column, self.group_by)

    def violation(self) -> Column:
        return F.col("n_values") == 0


@dataclass(frozen=True)
class NotNullProportion(Rule):
    """Check that each group's proportion of non-null values is within the inclusive bounds."""

    column: str
    at_least: float
    at_most: float = 1
    group_by: Sequence[str] = ()

    def evidence(self, df: DataFrame) -> DataFrame:
        counts = _count_values(df, self.column, self.group_by)
        return counts.withColumn(
            "not_null_proportion", F.try_divide("n_values", "n_rows")
        )

    def violation(self) -> Column:
        # Use decimal arithmetic so a proportion exactly on a bound passes for any group size.
        min_count = F.col("n_rows") * Decimal(str(self.at_least))
        max_count = F.col("n_rows") * Decimal(str(self.at_most))
        return ~F.col("n_values").between(min_count, max_count)


@dataclass(frozen=True)
class NotConstant(Rule):
    """Check that no group has exactly one distinct non-null value. All-null groups pass."""

    column: str
    group_by: Sequence[str] = ()

    def evidence(self, df: DataFrame) -> DataFrame:
        # Compare min and max to avoid shuffling every value for a distinct count.
        return df.groupBy(*self.group_by).agg(
            F.min(self.column).alias("min_value"),
            F.max(self.column).alias("max_value"),
            F.count("*").alias("n_rows"),
        )

    def violation(self) -> Column:
        return F.col("min_value") == F.col("max_value")


@dataclass(frozen=True)
class Recency(Rule):
    """Check freshness: each group's latest timestamp is at most ``age`` units before ``now``.

    ``now`` defaults to the current time. With ``ignore_time``, only UTC dates are compared. An
    empty table passes.
    """

    column: str
    age: int
    unit: str
    ignore_time: bool = False
    group_by: Sequence[str] = ()
    now: datetime | None = None

    def evidence(self, df: DataFrame) -> DataFrame:
        latest_timestamp = F.max(self.column)
        if df.select(self.column).dtypes[0][1] != "timestamp":
            latest_timestamp = from_utc_timestamp_ntz(latest_timestamp)
        now = F.current_timestamp() if self.now is None else F.lit(self.now)
        latest_per_group = df.groupBy(*self.group_by).agg(
            latest_timestamp.alias("most_recent")
        )
        return latest_per_group.withColumn(
            "threshold", add_interval(now, -self.age, self.unit)
        )

    def violation(self) -> Column:
        if self.ignore_time:
            return to_utc_date("most_recent") < to_utc_date("threshold")
        return F.col("most_recent") < F.col("threshold")


def _count_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("n_records"))


def _count_values(df: DataFrame, column: str, group_by: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"), F.count(column).alias("n_values")
    )
