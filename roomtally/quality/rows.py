"""Row-level rules. Failing rows are returned with all their original columns."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.columns import as_condition
from roomtally.quality.rule import RowRule


@dataclass(frozen=True)
class NotNull(RowRule):
    """Check that the column contains no nulls."""

    column: str

    def violation(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class NotEmptyString(RowRule):
    """Check that strings are non-empty, by default after trimming spaces (U+0020 only)."""

    column: str
    trim_spaces: bool = True

    def violation(self) -> Column:
        return (F.trim(self.column) if self.trim_spaces else F.col(self.column)) == ""


@dataclass(frozen=True)
class AcceptedRange(RowRule):
    """Check that values are within bounds. Each bound is a literal, a column or None."""

    column: str
    minimum: Any = None
    maximum: Any = None
    inclusive: bool = True

    def violation(self) -> Column:
        value = F.col(self.column)
        out_of_range = F.lit(False)
        if self.minimum is not None:
            out_of_range |= (
                value < self.minimum if self.inclusive else value <= self.minimum
            )
        if self.maximum is not None:
            out_of_range |= (
                value > self.maximum if self.inclusive else value >= self.maximum
            )
        return out_of_range


@dataclass(frozen=True)
class ExpressionIsTrue(RowRule):
    """Check that ``condition`` is true or null for every row.

    If ``column`` is set, ``condition`` is a SQL fragment appended to its name, such as ``> 0``.
    """

    condition: Column | str
    column: str | None = None

    def violation(self) -> Column:
        return ~as_condition(
            f"{self.column} {self.condition}" if self.column else self.condition
        )


@dataclass(frozen=True)
class ColumnsEqual(RowRule):
    """Check that two columns are equal wherever both are non-null."""

    actual: str
    expected: str

    def violation(self) -> Column:
        return F.col(self.actual) != F.col(self.expected)
