"""Tests for fact table metrics, incremental merges and the daily run's quality gates."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from roomtally.plans.daily import daily_run_gated, run_daily
from roomtally.plans.incremental import merge_late_data, merge_recent_days
from roomtally.plans.marts import (
    FACT,
    HOTELS,
    ad_performance,
    build_deduplicated_ad_performance,
)
from roomtally.sources.inputs import InputError
from roomtally.sources.store import TableStore
from tests.records import booking, click, impression, raw_tables
from tests.support import assert_rows, at, append_records, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "marts"))


@pytest.fixture
def twice_claimed(either_size):
    """Raw tables with three clicks for one booking: two share an impression, one has a negative bid."""
    return raw_tables(
        either_size,
        [booking("b1", "100"), booking("refund", "-5")],
        [impression("i1", "2"), impression("i2", "1"), impression("bad", "-1")],
        [
            click("c1", "i1", "b1"),
            click("c2", "i1", "b1"),
            click("c3", "i1", "refund"),
            click("c4", "bad", "b1"),
        ],
    )


def merge(store, merge_fn, raw):
    with store.update() as update:
        return merge_fn(update, raw)


def impression_on_day(day_offset, impression_id, loaded=0):
    return impression(
        impression_id, event_timestamp=at(days=day_offset), loaded_at=at(days=loaded)
    )


def test_ad_performance_counts_spend_and_revenue_per_click(twice_claimed):
    row = ad_performance(twice_claimed).first()
    assert (row.impressions, row.clicks, row.ctr) == (2, 3, Decimal("1.5"))
    assert (row.spend, row.bookings, row.revenue, row.roas) == (
        7,
        2,
        200,
        Decimal("28.57"),
    )


def test_deduplicated_ad_performance_counts_each_bid_and_booking_once(twice_claimed):
    row = build_deduplicated_ad_performance(twice_claimed).first()
    assert (row.spend, row.bookings, row.revenue, row.roas) == (
        3,
        1,
        100,
        Decimal("33.33"),
    )


@pytest.mark.parametrize(("include_midnight", "on_last_day"), [(False, 2), (True, 3)])
def test_merge_recent_days_skips_rows_before_watermark(
    spark, store, include_midnight, on_last_day
):
    merge_fn = partial(merge_recent_days, include_midnight=include_midnight)
    initial_rows = [
        impression_on_day(-1, "old"),
        impression_on_day(-0.5, "midnight"),
        impression_on_day(0, "noon"),
    ]
    new_rows = [
        impression_on_day(-1, "late"),
        impression_on_day(0.25, "evening"),
        impression_on_day(1, "next"),
    ]
    merge(store, merge_fn, raw_tables(spark, impressions=initial_rows))
    merged_days = merge(
        store, merge_fn, raw_tables(spark, impressions=initial_rows + new_rows)
    )
    assert merged_days == ["2024-01-10", "2024-01-11"]
    counts_df = store.read(FACT).select(F.day("report_date"), "impressions")
    assert_rows(counts_df, [(9, 1), (10, on_last_day), (11, 1)])


def test_merge_late_data_recomputes_only_affected_days(spark, store):
    impressions = [impression_on_day(day, f"i{day}") for day in range(5)]
    bookings = [booking("b0")]
    clicks = [click("c2", "i2", "b2")]

    def merge_and_verify():
        raw = raw_tables(spark, bookings, impressions, clicks)
        merged_days = merge(store, merge_late_data, raw)
        assert_rows(store.read(FACT), collect_sorted_rows(ad_performance(raw)))
        return merged_days

    assert len(merge_and_verify()) == 5
    impressions.append(impression_on_day(-0.5, "late", loaded=9))
    clicks.append(click("c1", "i1", loaded_at=at(days=9)))
    bookings.append(booking("b2", loaded_at=None))
    assert merge_and_verify() == ["2024-01-10", "2024-01-11", "2024-01-12"]

    version = store.snapshot().version
    assert merge_and_verify() == [] and store.snapshot().version == version

    clicks.append(click("backdated", "i4", loaded_at=at(days=-9)))
    assert merge_and_verify() == ["2024-01-14"]
    for loaded_at in (at(days=9), at(days=-9), None):
        impressions.append(
            impression_on_day(3, str(loaded_at)) | {"loaded_at": loaded_at}
        )
        assert merge_and_verify() == ["2024-01-13"]


def test_for_impressions_filters_clicks_to_selected_day(either_size):
    impressions = [impression_on_day(day, f"i{day}") for day in range(3)]
    clicks = [click(f"c{day}", f"i{day}") for day in range(3)]
    raw = raw_tables(either_size, [], impressions, clicks)
    filtered_raw = raw.for_impressions(raw.on_days("ad_impressions", ["2024-01-11"]))
    assert_rows(filtered_raw.ad_clicks.select("click_id"), [("c1",)])


def test_failed_merge_rolls_back_and_recovers_on_retry(spark, store):
    merge(
        store,
        merge_late_data,
        raw_tables(spark, impressions=[impression_on_day(0, "a")]),
    )
    updated_raw = raw_tables(
        spark,
        impressions=[impression_on_day(0, "a"), impression_on_day(0, "b", loaded=1)],
    )
    with pytest.raises(OSError), store.update() as update:
        merge_late_data(update, updated_raw)
        raise OSError("the machine was lost")
    assert store.read(FACT).first().impressions == 1
    assert merge(store, merge_late_data, updated_raw) == ["2024-01-10"]
    assert store.read(FACT).first().impressions == 2


def test_invalid_values_fail_daily_run_unless_severity_is_warn(spark, store):
    bookings = [booking("b1")]
    impressions = [impression("i1")]
    steps = run_daily(
        raw_tables(spark, bookings, impressions, [click("c1", "i1", "b1")]), store
    )
    assert [step.status for step in steps] == ["pass"] * 16 + ["built"] * 3 + [
        "pass"
    ] * 10

    invalid_raw = raw_tables(
        spark, [*bookings, booking("b2", room_type="Tent")], impressions
    )
    failed_run = run_daily(invalid_raw, store)
    assert [step.step_name for step in failed_run] == [step.step_name for step in steps]
    assert ("stg_bookings.room_type.accepted_values", 1, "fail") in failed_run
    assert {step[1:] for step in failed_run[16:]} == {(None, "skipped")}
    assert store.read(HOTELS).first().total_bookings == 1

    warn_only_run = run_daily(invalid_raw, store, value_severity="warn")
    assert ("stg_bookings.room_type.accepted_values", 1, "warn") in warn_only_run
    assert store.read(HOTELS).first().total_bookings == 2


def test_key_violations_fail_daily_run_even_if_severity_is_warn(spark, store):
    bookings = [booking("b1"), booking("b1"), booking(None, None)]
    raw = raw_tables(spark, bookings, [impression("i1"), impression("i1", "-1")])
    failed = {
        step.step_name
        for step in run_daily(raw, store, "warn")
        if step.status == "fail"
    }
    assert failed == {
        "bookings.booking_id.not_null",
        "bookings.booking_id.unique",
        "bookings.total_price_usd.not_null",
        "stg_bookings.booking_id.unique",
        "ad_impressions.impression_id.unique",
    }
    assert not store.snapshot().tables


def test_daily_run_fails_fast_on_missing_input(spark, tmp_path):
    append_records(tmp_path, "bookings", [])
    append_records(tmp_path, "ad_impressions", [])
    with pytest.raises(InputError, match="ad_clicks"):
        daily_run_gated(spark, str(tmp_path))
