"""Data quality checks: rules that return failing rows, and suites that evaluate them together."""

from roomtally.quality.comparisons import (
    CardinalityEquality,
    ColumnSet,
    Equality,
    EqualRowCount,
    FewerRowsThan,
    Relationships,
)
from roomtally.quality.groups import (
    AcceptedValues,
    AtLeastOne,
    NotAcceptedValues,
    NotConstant,
    NotNullProportion,
    Recency,
    Unique,
    UniqueCombination,
)
from roomtally.quality.rows import (
    AcceptedRange,
    ColumnsEqual,
    ExpressionIsTrue,
    NotEmptyString,
    NotNull,
)
from roomtally.quality.rule import Rule, failing_rows_by_variant
from roomtally.quality.sequences import ExclusiveRanges, SequentialValues
from roomtally.quality.suite import Check, run_checks

__all__ = [
    "AcceptedRange",
    "AcceptedValues",
    "AtLeastOne",
    "CardinalityEquality",
    "Check",
    "ColumnSet",
    "ColumnsEqual",
    "EqualRowCount",
    "Equality",
    "ExclusiveRanges",
    "ExpressionIsTrue",
    "FewerRowsThan",
    "NotAcceptedValues",
    "NotConstant",
    "NotEmptyString",
    "NotNull",
    "NotNullProportion",
    "Recency",
    "Relationships",
    "Rule",
    "SequentialValues",
    "Unique",
    "UniqueCombination",
    "failing_rows_by_variant",
    "run_checks",
]
