"""Rules that compare consecutive rows. They scale to groups of any size and to ungrouped tables."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.times import add_interval, validate_time_unit
from roomtally.operators.ordered import OrderedGroups, next_row, previous_row
from roomtally.quality.rule import Rule

# Required comparison between a range's upper bound and the next lower bound, by gap policy.
_GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


@dataclass(frozen=True)
class SequentialValues(Rule):
    """Check that values in each group increase by ``step``, measured in ``unit`` for timestamps.

    Failing rows contain the group keys, the value and its ``previous_value``. The first value
    passes, duplicates fail, and nulls are ignored.
    """

    column: str
    step: int = 1
    unit: str | None = None
    group_by: Sequence[str] = ()

    def evidence(self, df: DataFrame) -> DataFrame:
        values = df.select(*self.group_by, self.column).filter(F.isnotnull(self.column))
        ordered = OrderedGroups.of(values, self.group_by, [self.column], many_ties=True)
        with_previous = ordered.scan(
            _previous=previous_row(F.col(self.column).alias("value"))
        ).rows()
        previous = F.col("_previous.value")
        expected = self._successor(previous, values.dtypes[-1][1])
        with_expected = with_previous.withColumns(
            {"previous_value": previous, "expected_value": expected}
        )
        return with_expected.drop("_previous")

    def violation(self) -> Column:
        return F.col(self.column) != F.col("expected_value")

    def _successor(self, value: Column, value_type: str) -> Column:
        if self.unit is None:
            return value + self.step
        validate_time_unit(self.unit)
        if value_type == "timestamp":
            return add_interval(value, self.step, self.unit)
        return F.timestamp_add(self.unit, F.lit(self.step), value.cast("timestamp_ntz"))


@dataclass(frozen=True)
class ExclusiveRanges(Rule):
    """Check that every range in a group ends after it starts and does not overlap the next one.

    ``gaps`` between consecutive ranges are ``allowed``, ``not_allowed`` or ``required``. A range
    with a null bound fails. Equal ranges are ordered by ``tie_breakers``. Failing rows contain the
    group keys, tie breakers, bounds and ``next_lower_bound``.
    """

    lower: str
    upper: str
    group_by: Sequence[str] = ()
    gaps: str = "allowed"
    zero_length_allowed: bool = False
    tie_breakers: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.gaps not in _GAP_RULES:
            raise ValueError(
                f"gaps must be one of {list(_GAP_RULES)}, not {self.gaps!r}"
            )

    def evidence(self, df: DataFrame) -> DataFrame:
        ranges = df.select(*self.group_by, *self.tie_breakers, self.lower, self.upper)
        order_by = [
            F.asc_nulls_last(self.lower),
            F.asc_nulls_last(self.upper),
            *self.tie_breakers,
        ]
        ordered = OrderedGroups.of(
            ranges, self.group_by, order_by, many_ties=not self.tie_breakers
        )
        with_next = ordered.scan(
            _next=next_row(F.col(self.lower).alias("lower"))
        ).rows()
        lead_columns = {
            "next_lower_bound": F.col("_next.lower"),
            "is_last": F.isnull("_next"),
        }
        return with_next.withColumns(lead_columns).drop("_next")

    def violation(self) -> Column:
        lower = F.col(self.lower)
        upper = F.col(self.upper)
        has_valid_bounds = lower <= upper if self.zero_length_allowed else lower < upper
        has_valid_gap = F.col("is_last") | _GAP_RULES[self.gaps](
            upper, F.col("next_lower_bound")
        )
        return ~(has_valid_bounds & has_valid_gap).eqNullSafe(True)
