"""Run a suite of data quality checks as a single query and report the status of each."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.columns import as_condition
from roomtally.operators.union import union_all
from roomtally.quality.comparisons import Relationships
from roomtally.quality.groups import Unique
from roomtally.quality.rule import RowRule, Rule

SEVERITIES = ("warn", "error")


@dataclass(frozen=True)
class Check:
    """A rule applied to the rows of a table that match ``where``.

    The failure count is the ``measure`` aggregate over the failing rows, defaulting to the rule's
    own measure. ``error_if`` and ``warn_if`` are SQL thresholds on that count, such as ``> 10``.
    The status is ``error`` if ``error_if`` is met and ``severity`` is ``error``, otherwise ``warn``
    if ``warn_if`` is met, otherwise ``pass``.
    """

    name: str
    table: DataFrame
    rule: Rule
    where: Column | str = "true"
    measure: Column | None = None
    severity: str = "error"
    warn_if: str = "!= 0"
    error_if: str = "!= 0"

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"severity must be one of {SEVERITIES}, not {self.severity!r}"
            )

    def failing_rows(self) -> DataFrame:
        """Return the failing rows from which the failure count is computed."""
        return self.rule.failing_rows(self.table.filter(self.where))


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``check_name``, ``failures`` and ``status``.

    Every check runs even if others fail. One scan and shuffle of a table covers its row-level
    rules, its key's uniqueness check and any relationship checks on that key listed after it.
    """
    duplicate_names = [
        name
        for name, count in Counter(check.name for check in checks).items()
        if count > 1
    ]
    if duplicate_names or not checks:
        raise ValueError(
            f"a suite needs checks with distinct names; repeated are {duplicate_names}"
        )
    results = []
    checks_by_table: dict[int, list[Check]] = defaultdict(list)
    for check in checks:
        rule = check.rule
        shared_scan_checks = checks_by_table[
            id(rule.parent if isinstance(rule, Relationships) else check.table)
        ]
        if check.measure is None and _can_share_scan(
            rule, _find_unique_key(shared_scan_checks)
        ):
            shared_scan_checks.append(check)
        else:
            measure = rule.measure() if check.measure is None else check.measure
            results.append(_evaluate_checks(check.failing_rows(), [check], [measure]))
    return union_all(
        [
            *results,
            *(
                _evaluate_in_shared_scan(group)
                for group in checks_by_table.values()
                if group
            ),
        ]
    )


def _find_unique_key(checks: Sequence[Check]) -> str | None:
    return next(
        (check.rule.column for check in checks if isinstance(check.rule, Unique)), None
    )


def _can_share_scan(rule: Rule, key: str | None) -> bool:
    if isinstance(rule, Unique):
        return key in (None, rule.column)
    if isinstance(rule, Relationships):
        return key == rule.parent_column
    return isinstance(rule, RowRule)


def _evaluate_in_shared_scan(checks: Sequence[Check]) -> DataFrame:
    """Count each check's rows, grouped by the unique key if any, then derive its failure count."""
    key = _find_unique_key(checks)
    count_exprs = []
    child_count_dfs = []
    measures = []
    for index, check in enumerate(checks):
        rule = check.rule
        row_count_col = f"_rows_{index}"
        child_count_col = f"_children_{index}"
        if isinstance(rule, Relationships):
            count_condition = as_condition(rule.parent_condition)
            child_df = rule.children(check.table.filter(check.where))
            child_count_dfs.append(
                child_df.groupBy(rule.column).count().toDF(key, child_count_col)
            )
            measures.append(
                F.sum(F.when(F.zeroifnull(row_count_col) == 0, F.col(child_count_col)))
            )
        elif isinstance(rule, Unique):
            count_condition = as_condition(check.where) & F.isnotnull(key)
            measures.append(F.count_if(F.col(row_count_col) > 1))
        else:
            count_condition = as_condition(check.where) & rule.violation()
            measures.append(F.sum(row_count_col))
        count_exprs.append(F.count_if(count_condition).alias(row_count_col))

    counts_by_key = checks[0].table.groupBy([key] if key else []).agg(*count_exprs)
    for child_count_df in child_count_dfs:
        counts_by_key = counts_by_key.join(child_count_df, key, "full_outer")
    return _evaluate_checks(counts_by_key, checks, measures)


def _evaluate_checks(
    df: DataFrame, checks: Sequence[Check], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate ``df`` once for all checks and return one result row per check."""
    totals = df.agg(
        F.lit([check.name for check in checks]).alias("names"),
        F.array(*map(F.zeroifnull, measures)).cast("array<bigint>").alias("failures"),
    )
    stack_args = ", ".join(
        f"names[{index}], failures[{index}], {_status_sql(check, f'failures[{index}]')}"
        for index, check in enumerate(checks)
    )
    return totals.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, failures, status)"
    )


def _status_sql(check: Check, failures_sql: str) -> str:
    error_clause = (
        f"WHEN {failures_sql} {check.error_if} THEN 'error'"
        if check.severity == "error"
        else ""
    )
    return f"CASE {error_clause} WHEN {failures_sql} {check.warn_if} THEN 'warn' ELSE 'pass' END"
