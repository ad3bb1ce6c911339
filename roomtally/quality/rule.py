"""Base classes and shared helpers for data quality rules."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.operators.reshape import explode_matching_conditions


class Rule(ABC):
    """A data quality rule for a table. To add one, subclass this and override ``violation``."""

    def evidence(self, df: DataFrame) -> DataFrame:
        """Return the rows to validate: the input, or derived rows such as per-group aggregates."""
        return df

    @abstractmethod
    def violation(self) -> Column:
        """Return a predicate that is true for failing ``evidence`` rows. A null result passes."""

    def measure(self) -> Column:
        """Return the aggregate over failing rows that a suite reports as the failure count."""
        return F.count("*")

    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return the ``evidence`` rows that violate the rule; empty if the rule passes."""
        return self.evidence(df).filter(self.violation())


class RowRule(Rule):
    """A rule that validates and counts input rows directly, so many rules can share one scan."""


def failing_rows_by_variant(
    df: DataFrame, label_column: str, rules: Mapping[str, Rule]
) -> DataFrame:
    """Return the failing rows of rules that share the same ``evidence``, computing it only once.

    A row appears once per rule it violates, with that rule's name in ``label_column``.
    """
    validation_df = next(iter(rules.values())).evidence(df)
    return explode_matching_conditions(
        validation_df,
        label_column,
        {name: rule.violation() for name, rule in rules.items()},
    )
