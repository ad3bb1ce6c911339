"""Tests for loads, daily runs and reports executed in sequence against the same store."""

from __future__ import annotations

from roomtally.jobs import discover_jobs
from roomtally.plans.daily import daily_run_incremental
from roomtally.plans.incremental import merge_late_data
from roomtally.plans.loading import load_deliveries
from roomtally.plans.marts import FACT, ad_performance, publish_marts
from roomtally.plans.staging import RAW_TABLES, RawTables
from roomtally.sources.store import TableStore
from tests.records import booking, click, impression
from tests.support import assert_rows, at, append_records, collect_sorted_rows

MART_REPORTS = ["scale_or_cut", "roas_leaderboard", "hotel_ad_share", "mart_checks"]


def line(line_id, feed, text, day=0):
    delivery = {"line_id": line_id, "file_name": "a.csv", "delivered_at": at(days=day)}
    return delivery | {"feed": feed, "line": text}


def impression_line(line_id, impression_id, day, bid, delivered=0):
    text = f"{impression_id},2024-01-{day}T12:00:00Z,P1,Adwise,map_pin,Harbour Inn,Norland,{bid}"
    return line(line_id, "impressions", text, delivered)


def test_consecutive_daily_runs_merge_recent_data_and_stop_on_invalid_values(
    spark, tmp_path
):
    old_impression = impression("old", "1", event_timestamp=at(days=-1))
    append_records(tmp_path, "vetted_bookings", [booking("b1", "100")])
    append_records(
        tmp_path, "vetted_ad_impressions", [old_impression, impression("i1", "2")]
    )
    append_records(tmp_path, "vetted_ad_clicks", [click("c1", "i1", "b1")])
    new_bookings = [
        (booking("b2", "50"), 1),
        (booking("b3", payment_method="barter"), 3),
    ]
    feed = [
        row | {"feed_id": day, "delivered_at": at(days=day)}
        for row, day in new_bookings
    ]
    append_records(tmp_path, "next_booking_feed", feed)
    lines = [
        impression_line(1, "late", "09", 4, delivered=1),
        impression_line(2, "i2", "11", 8, delivered=1),
        line(3, "clicks", "c2,i2,2024-01-11T12:01:00Z,guest,b2", day=1),
        impression_line(4, "i3", "13", 16, delivered=3),
    ]
    append_records(tmp_path, "next_ad_feed_lines", lines)

    steps = daily_run_incremental(spark, str(tmp_path), cut_at=[at(days=3)])
    totals = steps.groupBy("run_no", "raw_rows", "fact_spend", "fact_revenue").count()
    assert_rows(totals, [(1, 4, 3, 100, 29), (2, 8, 11, 150, 29), (3, 10, 11, 150, 29)])
    builds = steps.filter(f"step_name = 'build.{FACT}'").select("run_no", "n", "status")
    assert_rows(builds, [(1, 2, "built"), (2, 3, "built"), (3, None, "skipped")])


def test_late_data_merge_reads_only_partitions_affected_by_new_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    append_records(tmp_path, "booking_feed", [])

    def load_and_merge(*lines):
        append_records(tmp_path, "ad_feed_lines", lines)
        load_deliveries(store, str(tmp_path))
        raw = RawTables.verified(spark, store.location)
        expected = collect_sorted_rows(ad_performance(raw))
        if len(lines) == 1:
            # Corrupt this partition so that any attempt to read it fails.
            (path,) = tmp_path.glob(
                "out/ad_impressions/*/event_day=2024-01-11/*.parquet"
            )
            path.write_text("unreadable")
        with store.update() as update:
            merged_days = merge_late_data(update, raw)
        assert_rows(store.read(FACT), expected)
        return merged_days

    assert (
        len(
            load_and_merge(
                *(impression_line(day, f"i{day}", day, 1) for day in (10, 11, 12))
            )
        )
        == 3
    )
    late_click = line(1, "clicks", "c1,i10,2024-01-20T12:00:00Z,guest,")
    assert load_and_merge(late_click, impression_line(2, "new", 13, 1)) == [
        "2024-01-10",
        "2024-01-13",
    ]
    assert load_and_merge(line(3, "clicks", "c2,i12,2024-01-12T12:01:00Z,guest,")) == [
        "2024-01-12"
    ]


def test_reports_match_on_raw_tables_and_published_marts(spark, messy_dir, tmp_path):
    raw_store, mart_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("raw", "marts")
    )
    load_deliveries(raw_store, messy_dir)
    publish_marts(mart_store, RawTables.verified(spark, raw_store.location))
    assert not any(name in mart_store.snapshot() for name in RAW_TABLES)
    for name in [*MART_REPORTS, "partner_ctr_roas", "repeated_mart_keys"]:
        report = discover_jobs()[name]
        assert_rows(
            report(spark, mart_store.location),
            collect_sorted_rows(report(spark, raw_store.location)),
        )
    for name in ("placement_ranking", "revenue_by_country_hotel", "staging_checks"):
        assert discover_jobs()[name](spark, raw_store.location).count()
