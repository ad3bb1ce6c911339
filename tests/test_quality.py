"""Tests for the data quality rules and the statuses reported by check suites."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from roomtally import quality
from roomtally.quality import Check, run_checks
from tests.support import assert_rows, at, create_dataframe


@pytest.fixture
def values(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", None),
        ("b", None),
        ("b", None),
        (None, 2),
        (None, 5),
    ]
    return create_dataframe(spark, "kind STRING, n INT", *rows)


def failures(rule, df):
    return run_checks([Check("check", df, rule)]).first().failures


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (quality.NotNull("kind"), [(None, 2), (None, 5)]),
        (quality.AcceptedRange("n", 1, 5), []),
        (
            quality.AcceptedRange("n", 1, 5, inclusive=False),
            [("a", 1), ("a", 1), (None, 5)],
        ),
        (quality.AcceptedRange("n", maximum=4), [(None, 5)]),
        (quality.AcceptedRange("n"), []),
        (quality.ExpressionIsTrue("n % 2 = 1"), [(None, 2)]),
        (quality.ExpressionIsTrue("< 5", column="n"), [(None, 5)]),
        (quality.Unique("n"), [(1, 2)]),
        (quality.UniqueCombination(["kind", "n"]), [("a", 1, 2), ("b", None, 2)]),
        (quality.AcceptedValues("kind", ["a"]), [("b", 2)]),
        (quality.AcceptedValues("kind", []), [("a", 3), ("b", 2)]),
        (quality.NotAcceptedValues("kind", ["a", "z"]), [("a", 3)]),
        (quality.AtLeastOne("n"), []),
        (quality.AtLeastOne("n", group_by=["kind"]), [("b", 2, 0)]),
        (quality.NotConstant("n"), []),
        (quality.NotConstant("n", group_by=["kind"]), [("a", 1, 1, 3)]),
        (quality.NotNullProportion("n", 0.5), []),
        (
            quality.NotNullProportion("n", 0.5, 0.9, group_by=["kind"]),
            [("b", 2, 0, 0.0), (None, 2, 2, 1.0)],
        ),
    ],
    ids=lambda case: type(case).__name__,
)
def test_rule_reports_failing_rows_and_failure_count(values, rule, expected):
    assert_rows(rule.failing_rows(values), expected)
    assert failures(rule, values) == len(expected)


def test_empty_table_fails_only_ungrouped_at_least_one(values):
    rules = [
        quality.AtLeastOne("n"),
        quality.AtLeastOne("n", group_by=["kind"]),
        quality.NotConstant("n"),
        quality.NotNullProportion("n", 0.5),
        quality.NotNull("n"),
        quality.Unique("n"),
    ]
    checks = [
        Check(str(index), values.limit(0), rule) for index, rule in enumerate(rules)
    ]
    assert_rows(run_checks(checks).filter("status <> 'pass'"), [("0", 1, "error")])


def test_not_empty_string_trims_only_spaces(spark):
    df = create_dataframe(spark, "text STRING", ("",), ("  ",), ("\t",), (None,))
    assert_rows(quality.NotEmptyString("text").failing_rows(df), [("",), ("  ",)])
    assert_rows(
        quality.NotEmptyString("text", trim_spaces=False).failing_rows(df), [("",)]
    )


def test_columns_equal_ignores_nulls(spark):
    df = create_dataframe(spark, "a INT, b INT", (1, 1), (1, 2), (1, None))
    assert_rows(quality.ColumnsEqual("a", "b").failing_rows(df), [(1, 2)])


def test_not_null_proportion_bounds_are_inclusive(spark):
    df = spark.range(100).selectExpr("IF(id < 7, id, NULL) AS n")
    assert failures(quality.NotNullProportion("n", 0.07, 0.07), df) == 0
    assert failures(quality.NotNullProportion("n", 0.0701), df) == 1


def test_recency_supports_timestamps_dates_and_ignore_time(spark):
    df = create_dataframe(spark, "at TIMESTAMP, day DATE", (at(), date(2024, 1, 10)))
    assert failures(quality.Recency("at", 1, "day", now=at(days=1)), df) == 0
    assert failures(quality.Recency("at", 1, "day", now=at(hours=25)), df) == 1
    assert (
        failures(
            quality.Recency("at", 1, "day", ignore_time=True, now=at(hours=25)), df
        )
        == 0
    )
    assert failures(quality.Recency("day", 12, "hour", now=at()), df) == 0
    assert failures(quality.Recency("day", 1, "month"), df) == 1


def test_relationships_reports_orphans_with_child_and_parent_filters(either_size):
    child_df = create_dataframe(either_size, "id INT", (1,), (2,), (3,), (3,), (None,))
    parent_df = create_dataframe(
        either_size, "no INT, open BOOLEAN", (1, True), (1, True), (2, False)
    )
    unfiltered_rule = quality.Relationships("id", parent_df, "no")
    filtered_rule = quality.Relationships(
        "id", parent_df, "no", "id < 3", parent_condition="open"
    )
    assert_rows(unfiltered_rule.failing_rows(child_df), [(3,), (3,)])
    assert_rows(filtered_rule.failing_rows(child_df), [(2,)])


def test_row_count_rules_compare_whole_tables(spark):
    small_df = spark.range(3)
    large_df = spark.range(5)
    assert failures(quality.EqualRowCount(large_df), small_df) == 2
    assert failures(quality.EqualRowCount(spark.range(0)), small_df) == 3
    assert failures(quality.FewerRowsThan(large_df), small_df) == 0
    assert failures(quality.FewerRowsThan(small_df), small_df) == 1
    assert failures(quality.FewerRowsThan(small_df), large_df) == 2


def test_row_count_rules_ignore_null_and_unmatched_groups(spark, values):
    other_df = create_dataframe(spark, "kind STRING", ("a",), ("z",), (None,))
    assert_rows(
        quality.EqualRowCount(other_df, ["kind"]).failing_rows(values), [("a", 3, 1)]
    )
    assert failures(quality.FewerRowsThan(other_df, ["kind"]), values) == 2


def test_cardinality_equality_counts_null_as_a_value(spark, values):
    other_df = create_dataframe(
        spark, "sort STRING", ("a",), ("z",), (None,), (None,), ("b",), ("b",)
    )
    rule = quality.CardinalityEquality("kind", other_df, "sort", ("own", "other"))
    expected = [("own", "a", 3), ("other", "a", 1), ("other", "z", 1)]
    assert_rows(rule.failing_rows(values).select("side", "kind", "num_rows"), expected)


def test_equality_ignores_duplicates_and_column_order_by_default(values):
    distinct_df = values.distinct().select(F.col("n").alias("N"), "kind")
    assert failures(quality.Equality(distinct_df), values) == 0
    diff_df = quality.Equality(distinct_df, count_repeats=True).failing_rows(values)
    assert_rows(diff_df, [("a_minus_b", "a", 1, 2, 1), ("a_minus_b", "b", None, 2, 1)])


def test_equality_supports_column_selection_and_rounding(spark):
    df_a = create_dataframe(spark, "id INT, x DOUBLE, note STRING", (1, 1.0000001, "a"))
    df_b = create_dataframe(
        spark, "id INT, x DOUBLE, remark STRING", (1, 1.0000002, "b")
    )
    assert failures(quality.Equality(df_b, compare=["id"]), df_a) == 0
    assert (
        failures(quality.Equality(df_b, exclude=["NOTE", "remark"], decimals=4), df_a)
        == 0
    )
    assert failures(quality.Equality(df_b, compare=["id", "x"], decimals=8), df_a) == 2
    with pytest.raises(ValueError, match="note"):
        quality.Equality(df_b).failing_rows(df_a)
    with pytest.raises(ValueError, match="not both"):
        quality.Equality(df_b, compare=["id"], exclude=["x"])


def test_column_set(values):
    assert failures(quality.ColumnSet(["N", "Kind"]), values) == 0
    failing_df = quality.ColumnSet(["N", "kind"], normalise=str).failing_rows(values)
    assert_rows(failing_df, [("N", "missing"), ("n", "unexpected")])


def test_sequential_values_detects_gaps_and_duplicates(either_size):
    df = create_dataframe(
        either_size, "n INT", *zip([*range(0, 40, 2), 44, 44, 46, None])
    )
    failing_df = quality.SequentialValues("n", step=2).failing_rows(df)
    assert_rows(failing_df.select("n", "previous_value"), [(44, 38), (44, 44)])


def test_sequential_values_checks_timestamps_per_group(spark):
    rows = [("a", at()), ("a", at(hours=1)), ("b", at(hours=5)), ("b", at(hours=7))]
    rule = quality.SequentialValues("at", unit="hour", group_by=["kind"])
    failing_df = rule.failing_rows(
        create_dataframe(spark, "kind STRING, at TIMESTAMP", *rows)
    )
    assert_rows(failing_df, [("b", at(hours=7), at(hours=5), at(hours=6))])


@pytest.mark.parametrize(
    ("options", "failing"),
    [
        ({"gaps": "allowed"}, [5, 20, 30]),
        ({"gaps": "not_allowed"}, [2, 5, 8, 20, 30]),
        ({"gaps": "required"}, [0, 5, 20, 30]),
        ({"zero_length_allowed": True}, [5, 30]),
    ],
)
def test_exclusive_ranges(either_size, options, failing):
    ranges = [(0, 2), (2, 4), (5, 9), (8, 10), (20, 20), (30, None)]
    rule = quality.ExclusiveRanges("low", "high", **options)
    failing_df = rule.failing_rows(
        create_dataframe(either_size, "low INT, high INT", *ranges)
    )
    assert_rows(failing_df.select("low"), zip(failing))


def test_run_checks_applies_filters_measures_severities_and_thresholds(values):
    not_null_rule = quality.NotNull("n")
    checks = [
        Check("plain", values, not_null_rule),
        Check("filtered", values, not_null_rule, where="kind = 'a'"),
        Check("lowered", values, not_null_rule, severity="warn"),
        Check("tolerated", values, not_null_rule, warn_if="> 3", error_if="> 9"),
        Check("between", values, not_null_rule, warn_if="> 2", error_if="> 3"),
        Check("measured", values, not_null_rule, measure=F.count_distinct("kind")),
        Check("must_fail", values, not_null_rule, where="false", error_if="< 1"),
        Check("unique_n", values, quality.Unique("n")),
        Check("unique_large_n", values, quality.Unique("n"), where="n > 1"),
        Check("unique_kind", values, quality.Unique("kind")),
    ]
    expected = [
        ("plain", 3, "error"),
        ("filtered", 1, "error"),
        ("lowered", 3, "warn"),
        ("tolerated", 3, "pass"),
        ("between", 3, "warn"),
        ("measured", 2, "error"),
        ("must_fail", 0, "error"),
        ("unique_n", 1, "error"),
        ("unique_large_n", 0, "pass"),
        ("unique_kind", 2, "error"),
    ]
    assert_rows(run_checks(checks), expected)


def test_relationships_failure_counts_are_unchanged_by_shared_parent_scan(
    spark, values
):
    rows = [(1, False), (2, True), (2, None), (None, True)]
    parent_df = create_dataframe(spark, "no BIGINT, open BOOLEAN", *rows)
    foreign_key_rule = quality.Relationships("n", parent_df, "no")
    checks = [
        Check("key", parent_df, quality.Unique("no")),
        Check("to_any", values, foreign_key_rule),
        Check("filtered", values, foreign_key_rule, where="n < 5"),
        Check("to_open", values, replace(foreign_key_rule, parent_condition="open")),
        Check("filled", parent_df, quality.NotNull("no")),
    ]
    expected = [(check.name, check.failing_rows().count()) for check in checks]
    assert [count for _, count in expected] == [1, 1, 0, 3, 1]
    assert_rows(run_checks(checks).drop("status"), expected)


def test_invalid_check_definitions_are_rejected(values):
    check = Check("twice", values, quality.NotNull("n"))
    with pytest.raises(ValueError, match="twice"):
        run_checks([check, check])
    with pytest.raises(ValueError, match="severity"):
        Check("loud", values, quality.NotNull("n"), severity="panic")
    with pytest.raises(ValueError, match="gaps"):
        quality.ExclusiveRanges("low", "high", gaps="sometimes")
