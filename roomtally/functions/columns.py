"""Helpers for accepting either a Column or a string, following the PySpark convention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def as_condition(condition: Column | str) -> Column:
    """Parse a SQL predicate into a Column. An existing Column is returned unchanged."""
    return F.expr(condition) if isinstance(condition, str) else condition


def any_of(conditions: Sequence[str]) -> str:
    """Combine SQL predicates with OR, using a balanced tree to limit nesting for long lists."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"
