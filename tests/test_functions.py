"""Edge-case tests for the column functions."""

from __future__ import annotations

import hashlib
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomtally.functions.arithmetic import (
    rounded_ratio,
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from roomtally.functions.geo import EARTH_RADIUS_MILES, haversine_distance
from roomtally.functions.keys import surrogate_key
from roomtally.functions.text import slugify, slugify_name
from roomtally.functions.times import (
    add_interval,
    count_unit_boundaries,
    parse_iso_timestamp,
    to_utc_date,
)
from roomtally.functions.urls import url_host, url_parameter, url_path
from tests.support import assert_rows, create_dataframe, session_with


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that tests an expression on (*inputs, expected) cases in a non-UTC session."""
    session = session_with(spark, {"spark.sql.session.timeZone": "America/New_York"})

    def check_cases(expression, ddl, *cases):
        input_df = create_dataframe(session, ddl, *(case[:-1] for case in cases))
        assert_rows(input_df.withColumn("result", expression), cases)

    return check_cases


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_safe_add_and_subtract_treat_null_as_zero(check):
    ddl = "a INT, b INT, c INT"
    check(
        safe_add("a", "b", "c"),
        ddl,
        (1, 2, 3, 6),
        (None, 2, None, 2),
        (None, None, None, 0),
    )
    check(safe_subtract("a", "b", "c"), ddl, (9, 2, 3, 4), (None, 2, None, -2))


def test_safe_divide_keeps_fractions_and_handles_zero_and_null(check):
    cases = [(1, 4, 0.25), (0, 4, 0.0), (1, 0, None), (None, 4, None), (1, None, None)]
    check(safe_divide("a", "b"), "a INT, b INT", *cases)
    check(
        safe_divide(F.col("a") + 1, F.col("b") - 1),
        "a INT, b INT",
        (3, 3, 2.0),
        (3, 1, None),
    )


def test_rounded_ratio_rounds_exact_halves_away_from_zero(check):
    cases = [
        (201, 200, "1.01"),
        (-201, 200, "-1.01"),
        (1, 3, "0.33"),
        (5, 0, "0"),
        (0, 5, "0"),
    ]
    check(
        rounded_ratio("a", "b", 2),
        "a INT, b INT",
        *((a, b, Decimal(r)) for a, b, r in cases),
    )


def test_width_bucket_assigns_boundary_values_to_upper_bucket(check):
    cases = [
        ("0.09", 0),
        ("0.10", 1),
        ("0.29", 2),
        ("0.30", 3),
        ("0.79", 7),
        ("0.80", 8),
    ]
    bucket = width_bucket("x", Decimal("0.1"), Decimal("0.8"), 7)
    check(bucket, "x DECIMAL(4, 2)", *((Decimal(x), n) for x, n in cases), (None, None))


def test_width_bucket_accepts_column_bounds(check):
    bucket = width_bucket("x", F.col("low"), F.col("high"), F.col("n"))
    cases = [
        (150, 50, 450, 4, 2),
        (700_000, 200_000, 600_000, 4, 5),
        (1_999_999_999, -2_000_000_000, 2_000_000_000, 100, 100),
        (5, 5, 5, 4, 5),
        (1, None, 9, 4, None),
    ]
    check(bucket, "x INT, low INT, high INT, n INT", *cases)


def test_haversine_distance_supports_miles_and_km(check):
    ddl = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    paris_to_amsterdam = (48.86, 2.35, 52.37, 4.9)
    check(F.round(haversine_distance(*"abcd")), ddl, (*paris_to_amsterdam, 267))
    check(
        F.round(haversine_distance(*"abcd", unit="km")), ddl, (*paris_to_amsterdam, 430)
    )
    with pytest.raises(ValueError, match="unit"):
        haversine_distance(*"abcd", unit="furlong")


def test_haversine_distance_handles_antimeridian_poles_and_invalid_input(check):
    miles_per_degree = math.radians(EARTH_RADIUS_MILES)
    check(
        haversine_distance(*"abcd"),
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
        (0.0, 179.5, 0.0, -179.5, miles_per_degree),
        (90.0, 0.0, -90.0, 0.0, 180 * miles_per_degree),
        (12.3, 45.6, 12.3, 45.6, 0.0),
        (math.inf, 0.0, 0.0, 0.0, None),
        (None, 0.0, 0.0, 0.0, None),
    )


def test_surrogate_key_distinguishes_null_from_empty_string_by_default(check):
    ddl, day = "a STRING, b DATE", date(2024, 1, 5)
    check(
        surrogate_key("a", "b"),
        ddl,
        ("é", day, md5("é-2024-01-05")),
        ("", day, md5("-2024-01-05")),
        (None, day, md5("_dbt_utils_surrogate_key_null_-2024-01-05")),
    )
    check(
        surrogate_key("a", "b", null_as=""),
        ddl,
        (None, None, md5("-")),
        ("", None, md5("-")),
    )
    with pytest.raises(ValueError):
        surrogate_key()


def test_slugify_matches_slugify_name(check):
    cases = [
        ("Sea - View  Inn", "sea_view_inn"),
        ("7 Seas!", "_7_seas"),
        ("é1", "_1"),
        ("a__b ", "a__b_"),
        ("tab\tbed", "tabbed"),
        ("宿", ""),
        ("", ""),
    ]
    check(slugify("name"), "name STRING", *cases, (None, None))
    assert [(name, slugify_name(name)) for name, _ in cases] == cases
    assert all(slugify_name(slug) == slug for _, slug in cases)


def test_url_host(check):
    check(
        url_host("url"),
        "url STRING",
        ("https://stay.example/a/b?c=d", "stay.example"),
        ("http://me@stay.example:8080?next=/a", "me@stay.example:8080"),
        ("android-app://example.stay/", "example.stay"),
        ("stay.example#top", "stay.example#top"),
        ("/relative", ""),
        (None, None),
    )


def test_url_path(check):
    check(
        url_path("url"),
        "url STRING",
        ("https://stay.example/a/b#top?c=d", "a/b#top"),
        ("https://stay.example/", ""),
        ("https://stay.example?c=d", ""),
        ("https://stay.example?next=/a", "a"),
        ("stay.example", "stay.example"),
        ("android-app://example.stay/", "/example.stay/"),
        (None, None),
    )


def test_url_parameter_matches_substring_or_whole_name(check):
    cases = [
        ("/?ref=a&ref=b", "a", "a"),
        ("/?xref=a&ref=b#top", "a", "b"),
        ("/?ref=a%20b#top", "a%20b#top", "a%20b"),
        ("/?ref=&x=1", None, None),
        ("/?REF=a", None, None),
        (None, None, None),
    ]
    check(url_parameter("url", "ref"), "url STRING", *(case[:2] for case in cases))
    check(
        url_parameter("url", "ref", whole_name=True),
        "url STRING",
        *(c[::2] for c in cases),
    )


def test_to_utc_date_ignores_session_time_zone(check):
    check(
        to_utc_date("at"),
        "at TIMESTAMP",
        (utc(2024, 3, 10), date(2024, 3, 10)),
        (utc(2024, 3, 9, 23, 59, 59, 999_999), date(2024, 3, 9)),
        (utc(1969, 12, 31, 23, 59, 59, 999_999), date(1969, 12, 31)),
    )


def test_add_interval_uses_utc_calendar(check):
    check(
        add_interval("at", 1, "day"),
        "at TIMESTAMP",
        (utc(2024, 3, 10), utc(2024, 3, 11)),
    )
    check(
        add_interval("at", -2000, "hour"),
        "at TIMESTAMP",
        (utc(2024, 3, 24, 8), utc(2024, 1, 1)),
    )
    check(
        add_interval("at", 1, "month"),
        "at TIMESTAMP",
        (utc(2024, 1, 31), utc(2024, 2, 29)),
    )
    with pytest.raises(ValueError, match="unit"):
        add_interval("at", 1, "fortnight")


@pytest.mark.parametrize(
    ("unit", "crossed"),
    [
        ("second", 120),
        ("hour", 1),
        ("day", 1),
        ("week", 1),
        ("quarter", 1),
        ("year", 1),
    ],
)
def test_count_unit_boundaries_counts_crossings_not_full_periods(check, unit, crossed):
    saturday = datetime(2022, 12, 31, 23, 59)
    sunday = datetime(2023, 1, 1, 0, 1)
    check(
        count_unit_boundaries("a", "b", unit),
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        (saturday, sunday, crossed),
        (sunday, saturday, -crossed),
        (sunday, sunday, 0),
        (sunday, None, None),
    )


def test_parse_iso_timestamp_accepts_only_strict_iso_format(check):
    invalid_inputs = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-01-01T00:00:00+25:00",
        "2024-01-01T00:00:00+01:60",
        "2024-01-01T00:00:00.1234567Z",
        "2024-01-01T00:00:00Z\n",
        "2024-01-01 00:00:00",
        "0000-01-01T00:00:00Z",
        "2024-01-01",
        "now",
        None,
    ]
    check(
        parse_iso_timestamp("text"),
        "text STRING",
        ("2024-03-10T02:30:00", utc(2024, 3, 10, 2, 30)),
        ("2024-01-01T00:00:00.25Z", utc(2024, 1, 1, 0, 0, 0, 250_000)),
        ("2024-01-01T00:00:00+05:45", utc(2023, 12, 31, 18, 15)),
        *((text, None) for text in invalid_inputs),
    )
