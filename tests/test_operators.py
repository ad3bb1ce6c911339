"""Tests for the relational operators."""

from __future__ import annotations

import operator
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roomtally.operators.columns import empty_to_null, select_except, slugify_columns
from roomtally.operators.dedupe import deduplicate, first_per_key, last_per_key, upsert
from roomtally.operators.joins import (
    BROADCAST_KEY_LIMIT,
    narrow_to_keys,
    find_unmatched_rows,
)
from roomtally.operators.lookups import (
    get_column_values,
    columns_as_arrays,
    columns_as_dict,
    get_single_value,
)
from roomtally.operators.reshape import (
    group_by_first_columns,
    explode_matching_conditions,
    pivot_columns,
    unpivot,
)
from roomtally.operators.spines import Calendar, date_spine, generate_series
from roomtally.operators.union import union_tables
from tests.support import (
    assert_rows,
    at,
    create_dataframe,
    collect_sorted_rows,
    session_with,
)


@pytest.fixture
def rooms(spark):
    rows = [
        ("S", "sea", 10),
        ("S", "sea", 10),
        ("S", "kid's", 5),
        ("M", "sea", 7),
        ("M", None, 1),
    ]
    return create_dataframe(spark, "size STRING, view STRING, price INT", *rows)


@pytest.fixture
def versions(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        (None, 1, "x"),
        (None, 3, "y"),
    ]
    return create_dataframe(spark, "id STRING, version INT, `note.text` STRING", *rows)


def test_select_except_ignores_case_and_unknown_columns(versions):
    selected_df = select_except(
        versions, ["VERSION", "absent"], prefix="v_", suffix="_raw"
    )
    assert selected_df.columns == ["v_id_raw", "v_note.text_raw"]
    assert select_except(versions, versions.columns).columns == []


def test_empty_to_null_converts_only_selected_string_columns(spark):
    df = create_dataframe(
        spark, "a STRING, b STRING, n INT", ("", "", 0), (" ", None, 1)
    )
    assert_rows(empty_to_null(df), [(None, None, 0), (" ", None, 1)])
    assert_rows(empty_to_null(df, ["B", "n"]), [("", None, 0), (" ", None, 1)])


def test_slugify_columns_rejects_name_collisions(spark):
    assert slugify_columns(
        create_dataframe(spark, "`Room Type` INT, `2nd` INT")
    ).columns == [
        "room_type",
        "_2nd",
    ]
    with pytest.raises(ValueError, match="distinct"):
        slugify_columns(create_dataframe(spark, "`a b` INT, `a-b` INT"))


def test_deduplication_keeps_one_row_per_key_including_null(versions):
    latest = [("a", 2, None), (None, 3, "y")]
    assert_rows(
        first_per_key(versions, ["id"], ["version"]), [("a", 1, "old"), (None, 1, "x")]
    )
    assert_rows(last_per_key(versions, ["id"], ["version"]), latest)
    assert_rows(deduplicate(versions, ["id"], [F.desc("version")]), latest)


def test_upsert_replaces_all_rows_with_matching_key(spark):
    target_df = create_dataframe(
        spark, "id STRING, n INT", ("a", 1), ("a", 2), ("b", 3), (None, 4)
    )
    updates_df = create_dataframe(
        spark, "id STRING, n INT", ("a", 5), ("c", 6), ("c", 7), (None, 8)
    )
    expected = [("a", 5), ("b", 3), ("c", 6), ("c", 7), (None, 8)]
    assert_rows(upsert(target_df, updates_df, ["id"]), expected)


def test_narrow_to_keys_filters_only_within_broadcast_limit(spark):
    session = session_with(spark, {BROADCAST_KEY_LIMIT.setting: "3"})
    df = session.range(100)
    assert_rows(narrow_to_keys(df, "id", session.range(3)), [(0,), (1,), (2,)])
    assert narrow_to_keys(df, "id", session.range(4)) is df


def test_find_unmatched_rows_compares_different_key_types_by_value(either_size):
    df = create_dataframe(either_size, "id INT", (1,), (7,), (7,), (None,))
    assert_rows(
        find_unmatched_rows(df, "id", either_size.range(5)), [(7,), (7,), (None,)]
    )


def test_pivot_counts_rows_and_fills_empty_cells_with_zero(rooms):
    views = get_column_values(rooms, "view", where="view IS NOT NULL")
    pivoted_df = rooms.groupBy("size").agg(*pivot_columns("view", views, slugify=True))
    assert pivoted_df.columns == ["size", "sea", "kids"]
    assert_rows(pivoted_df, [("S", 2, 1), ("M", 1, 0)])


def test_pivot_combines_custom_aggregates_and_comparisons_in_one_pass(rooms):
    price = F.col("price")
    pivoted_df = rooms.groupBy("size").agg(
        *pivot_columns("view", ["sea"], then=price, prefix="sum_"),
        *pivot_columns(
            "view", ["sea"], aggregate=F.count_distinct, then=price, otherwise=None
        ),
        *pivot_columns("price", [7], compare=operator.ge, suffix="_up"),
    )
    assert pivoted_df.columns == ["size", "sum_sea", "sea", "7_up"]
    assert_rows(pivoted_df, [("S", 20, 1, 2), ("M", 7, 1, 1)])


def test_unpivot_preserves_nulls_and_casts_booleans_to_strings(spark):
    df = create_dataframe(
        spark, "Id INT, secret INT, `is open` BOOLEAN, beds INT", (1, 0, True, None)
    )
    result_df = unpivot(
        df, keep=["id"], remove=["SECRET"], field_name="prop", value_name="val"
    )
    assert result_df.columns[1:] == ["prop", "val"]
    assert_rows(result_df, [(1, "is open", "true"), (1, "beds", None)])
    with pytest.raises(ValueError, match="no column"):
        unpivot(df, keep=df.columns)


def test_group_by_first_columns(rooms):
    assert_rows(group_by_first_columns(rooms, 1).sum("price"), [("S", 25), ("M", 8)])
    with pytest.raises(ValueError):
        group_by_first_columns(rooms, 4)


def test_explode_matching_conditions_returns_one_row_per_match(spark):
    id_col = F.col("id")
    exploded_df = explode_matching_conditions(
        spark.range(4), "kind", {"odd": id_col % 2 == 1, "big": id_col > 2}
    )
    assert_rows(exploded_df, [(1, "odd"), (3, "odd"), (3, "big")])


@pytest.fixture
def unlike_tables(spark):
    return {
        "old": create_dataframe(
            spark, "id STRING, Name STRING, stars INT", ("01", "Inn", 3), ("2", "", 1)
        ),
        "new": create_dataframe(
            spark, "NAME STRING, id INT, pool BOOLEAN, stars INT", ("Spa", 3, True, 5)
        ),
    }


def test_union_keeps_first_seen_names_and_types(unlike_tables):
    union_df = union_tables(unlike_tables, where="stars > 1")
    assert union_df.columns == ["source_relation", "id", "Name", "stars", "pool"]
    assert_rows(union_df, [("old", "01", "Inn", 3, None), ("new", "3", "Spa", 5, True)])


def test_union_supports_column_selection_and_type_overrides(unlike_tables):
    type_overrides = {"id": "int"}
    ids_df = union_tables(
        unlike_tables, include=["ID"], column_types=type_overrides, source_column=None
    )
    assert_rows(ids_df, [(1,), (2,), (3,)])
    remaining_df = union_tables(
        unlike_tables, exclude=["ID", "name"], source_column="origin"
    )
    assert remaining_df.columns == ["origin", "stars", "pool"]


@pytest.mark.parametrize(
    "options", [{"include": ["id"], "exclude": ["name"]}, {"include": ["no"]}]
)
def test_union_rejects_conflicting_or_empty_column_selection(unlike_tables, options):
    with pytest.raises(ValueError):
        union_tables(unlike_tables, **options)


def test_get_column_values_sorts_values_and_falls_back_to_default(rooms):
    assert get_column_values(rooms, "view") == ["sea", None, "kid's"]
    assert get_column_values(
        rooms, "size", order_by=F.min("price"), ascending=True, limit=1
    ) == ["M"]
    assert get_column_values(rooms, "size", default=["none"], where="price > 99") == [
        "none"
    ]
    assert get_column_values(None, "size", default=["none"]) == ["none"]
    with pytest.raises(LookupError, match="no default"):
        get_column_values(None, "size")


def test_get_single_value_distinguishes_null_from_empty_result(rooms):
    assert get_single_value(rooms.orderBy("price").select("view"), "default") is None
    assert get_single_value(rooms.filter("price > 99"), "default") == "default"


def test_collecting_columns_preserves_row_order_and_nulls(rooms):
    filtered_df = rooms.filter("price < 10").select("view", "price")
    expected = {"view": [None, "kid's", "sea"], "price": [1, 5, 7]}
    assert columns_as_dict(filtered_df.orderBy("price")) == expected
    assert columns_as_arrays(filtered_df, ["price"]).first().asDict() == expected
    assert_rows(columns_as_arrays(filtered_df.limit(0), ["price"]), [([], [])])


def test_collecting_columns_raises_when_max_rows_is_exceeded(rooms):
    with pytest.raises(ValueError, match="more than 4 rows"):
        columns_as_dict(rooms, max_rows=4)
    with pytest.raises(PySparkException, match="more than 4 rows"):
        columns_as_arrays(rooms, ["price"], max_rows=4).collect()


def test_collecting_columns_has_no_default_row_limit(spark):
    df = spark.range(100_001)
    assert len(columns_as_dict(df)["id"]) == 100_001
    assert columns_as_arrays(df, ["id"]).selectExpr("size(id)").first()[0] == 100_001


def test_generate_series(spark):
    assert_rows(generate_series(spark, 3), [(1,), (2,), (3,)])
    with pytest.raises(ValueError):
        generate_series(spark, 0)


def test_date_spine_end_is_exclusive(spark):
    days_df = date_spine(spark, "day", date(2024, 2, 28), date(2024, 3, 1))
    assert days_df.columns == ["date_day"]
    assert_rows(days_df, [(date(2024, 2, 28),), (date(2024, 2, 29),)])
    hours_df = date_spine(spark, "hour", at(), at(minutes=61))
    assert_rows(hours_df, [(at(),), (at(hours=1),)])
    with pytest.raises(ValueError, match="after its start"):
        date_spine(spark, "day", date(2024, 1, 1), date(2024, 1, 1))


def test_monthly_date_spine_does_not_drift_from_month_end(spark):
    months_df = date_spine(spark, "month", date(2024, 1, 31), date(2024, 4, 30))
    assert_rows(
        months_df, [(date(2024, 1, 31),), (date(2024, 2, 29),), (date(2024, 3, 31),)]
    )


@pytest.mark.parametrize("unit", ["day", "week", "month", "quarter"])
def test_calendar_maps_timestamps_to_containing_period(spark, unit):
    start = datetime(2023, 8, 31, 6, tzinfo=UTC)
    calendar = Calendar(unit, start, start + timedelta(days=400))
    period_starts = [
        period for (period,) in collect_sorted_rows(calendar.periods(spark, "start"))
    ]
    timestamps = [start + timedelta(hours=hours) for hours in range(-12, 24 * 400, 6)]
    result_df = create_dataframe(spark, "at TIMESTAMP", *zip(timestamps)).select(
        "at", calendar.period_of("at")
    )
    assert_rows(
        result_df,
        [
            (t, max((s for s in period_starts if s <= t), default=None))
            for t in timestamps
        ],
    )
