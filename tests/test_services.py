"""Tests that streaming service output is independent of batch boundaries and failures."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from roomtally.definitions import get_sql_definition
from roomtally.plans.views import register_views
from roomtally.reports.warehouse import summarise_warehouse
from roomtally.sources.inputs import read_table, stream_table
from roomtally.sources.store import FOLDERS_PER_MERGE, TableStore
from roomtally.streaming.analytics import ANALYTICS, COUNTERS
from roomtally.streaming.clicks import (
    MAX_DELAY,
    SEEN_IMPRESSIONS,
    stream_click_attribution,
    read_time_range,
)
from roomtally.streaming.consumers import (
    daily_outcomes,
    run_services,
    start_live_services,
    stream_all_services,
    stream_services_wall_clock,
)
from roomtally.streaming.dead_letters import DEAD_LETTERS
from roomtally.streaming.events import EVENT_COLUMNS
from roomtally.streaming.fraud import FRAUD, SCORES, live_scores, stream_fraud_scores
from roomtally.streaming.notifications import NOTIFICATIONS, NOTIFIED_BOOKINGS, OUTBOX
from roomtally.streaming.service import (
    CACHE_SETTINGS,
    ServiceMetrics,
    get_service_metrics,
)
from roomtally.streaming.warehouse import (
    BOOKINGS,
    OUT_OF_RANGE_DAY,
    HOTEL_STATS,
    MAX_LOOKUP_IDS,
    WAREHOUSE,
    stream_warehouse_bookings,
    warehouse_refresh_day,
)
from tests.records import click, event, impression
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_rows,
    at,
    append_records,
    create_dataframe,
    collect_sorted_rows,
    session_with,
)

LARGE_BATCH_SETTINGS = LARGE_DATA_SETTINGS | {MAX_LOOKUP_IDS.setting: "0"}

STATEFUL_JOBS = [
    "stream_notifications",
    "stream_fraud_scores",
    "stream_fraud_live_state",
    "stream_velocity_sliding",
    "stream_hotel_revenue",
    "stream_revenue_snapshots",
    "warehouse_report",
]


def test_fraud_scores_at_threshold_boundaries(spark, send, folders):
    send(
        (at(), event("b1", total_price_usd=600)),
        (at(seconds=1), event("b1", total_price_usd=900)),
        (at(seconds=3599), event("b2", total_price_usd=600.01)),
        (at(seconds=7198), event("b3")),
        (at(seconds=7198), event("b4", total_price_usd=700)),
        (at(seconds=7198 + 3600), event("b5")),
        (at(days=1), event("b1")),
    )
    scores = stream_fraud_scores(spark, *folders)
    expected = [
        (0, 1, "[]", "LOW"),
        (2, 2, '["high_value"]', "HIGH"),
        (3, 3, "[]", "LOW"),
        (4, 4, '["high_value", "velocity_spike"]', "HIGH"),
        (5, 1, "[]", "LOW"),
        (6, 1, "[]", "LOW"),
    ]
    assert_rows(
        scores.select("message_id", "user_booking_count", "reasons", "risk"), expected
    )


def test_notification_dedup_state_expires_after_seven_days(spark, send, folders):
    send((at(), event("b1", user_id="0123456789")))
    NOTIFICATIONS.catch_up(spark, *folders)
    send((at(days=6), event("b1")), (at(days=7), event("b2")))
    tables = NOTIFICATIONS.catch_up(spark, *folders)

    assert_rows(tables.read(NOTIFIED_BOOKINGS.table), [("b2", at(days=7), at(days=14))])
    body = (
        "Booking confirmed for user 01234567... at Harbour Inn checking in 2024-02-01"
    )
    assert_rows(
        tables.read(OUTBOX).filter("booking_id = 'b1'").select("body"), [(body,)]
    )


def test_late_message_takes_effect_at_high_water_mark(spark, send, folders):
    send((at(days=9), event("b1")))
    NOTIFICATIONS.catch_up(spark, *folders)
    send((at(), event("b1")), (at(), event("b2")))
    outbox = NOTIFICATIONS.catch_up(spark, *folders).read(OUTBOX)
    assert_rows(
        outbox.select("booking_id", "sent_at"), [("b1", at(days=9)), ("b2", at(days=9))]
    )


def test_warehouse_keeps_first_valid_message_per_booking(spark, messy_dir):
    bookings_df = stream_warehouse_bookings(spark, messy_dir)
    expected = f"SELECT {', '.join(EVENT_COLUMNS)} FROM ({get_sql_definition('warehouse_bookings')})"
    assert_matches_sql(bookings_df.drop("ingested_at"), expected, messy_dir)
    assert bookings_df.filter("ingested_at IS NULL").isEmpty()


def test_late_booking_overwrites_only_its_day_partition(spark, send, folders):
    monday = "2024-01-01T10:00:00Z"
    friday = "2024-01-05T10:00:00Z"
    send((at(), event("b1", timestamp=monday)), (at(), event("b2", timestamp=friday)))
    friday_files = (
        WAREHOUSE.catch_up(spark, *folders)
        .read(HOTEL_STATS, ["2024-01-05"])
        .inputFiles()
    )
    send((at(), event("b3", timestamp=monday)), (at(), event("b2", timestamp=friday)))
    tables = WAREHOUSE.catch_up(spark, *folders)

    counts = tables.read(HOTEL_STATS).select("stat_date", "total_bookings")
    assert_rows(counts, [(date(2024, 1, 1), 2), (date(2024, 1, 5), 1)])
    assert tables.read(HOTEL_STATS, ["2024-01-05"]).inputFiles() == friday_files


def test_enabling_stats_backfills_earlier_days(spark, send, folders):
    send((at(), event("b1", timestamp="2024-01-01T10:00:00Z")))
    stream_warehouse_bookings(spark, *folders)
    send((at(), event("b2", timestamp="2024-01-05T10:00:00Z")))
    assert WAREHOUSE.catch_up(spark, *folders).days(HOTEL_STATS) == [
        "2024-01-01",
        "2024-01-05",
    ]


def test_out_of_range_days_are_counted_and_share_one_partition(spark, send, folders):
    days = [date(3000, 1, 1) + timedelta(days=offset) for offset in range(100_001)]
    send(*((at(), event(str(day), timestamp=f"{day}T10:00:00Z")) for day in days))
    WAREHOUSE.catch_up(spark, *folders)
    send(
        (at(), event("again", timestamp="3000-01-01T10:00:00Z")), (at(), event("today"))
    )
    tables = WAREHOUSE.catch_up(spark, *folders)

    counts = tables.read(HOTEL_STATS).groupBy("total_bookings").count()
    assert_rows(counts, [(1, 100_001), (2, 1)])
    assert (
        tables.days(BOOKINGS)
        == tables.days(HOTEL_STATS)
        == ["2024-01-10", OUT_OF_RANGE_DAY]
    )


def test_day_is_aggregated_once_when_bookings_span_partitions(spark, send, folders):
    for booking_no, arrival in enumerate([at(days=-30), at(), at(days=900)], 1):
        send((arrival, event(f"b{booking_no}")))
        stats = WAREHOUSE.catch_up(spark, *folders).read(HOTEL_STATS)
        assert_rows(
            stats.select("stat_date", "total_bookings"),
            [(date(2024, 1, 10), booking_no)],
        )


def test_refreshing_stored_day_skips_log_and_other_partitions(spark, send, tmp_path):
    refresh = partial(
        warehouse_refresh_day, spark, str(tmp_path), str(tmp_path / "out")
    )
    send((at(), event("b1")), (at(), event("b2", timestamp="2024-01-05T10:00:00Z")))
    refresh()
    # Corrupt these files so that any attempt to read them fails.
    for pattern in (
        "booking_events.parquet/*",
        "out/*/bookings/*/day=2024-01-05/*.parquet",
    ):
        (path,) = tmp_path.glob(pattern)
        path.write_text("unreadable")
    send((at(), event("b3")))
    assert_rows(refresh(day=date(2024, 1, 10)).select("total_bookings"), [(1,), (2,)])


def test_live_scores_view_returns_one_row_per_booking(spark, send, folders):
    session = session_with(spark, {FOLDERS_PER_MERGE.setting: "3"})
    batches = [
        [(at(), event("b1", total_price_usd=900)), (at(hours=20), event("b2"))],
        [(at(hours=25), event("b1"))],
        [(at(hours=26), event("b3"))],
    ]
    for batch_no, batch in enumerate(batches):
        send(*batch)
        register_views(session, FRAUD.catch_up(session, *folders).location)
        scores = session.sql(
            "SELECT risk, expires_at FROM live_scores WHERE booking_id = 'b1'"
        )
        assert_rows(
            scores, [("LOW", at(hours=49)) if batch_no else ("HIGH", at(hours=24))]
        )


def test_day_refresh_is_idempotent(spark, messy_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        warehouse_refresh_day(spark, messy_dir, str(tmp_path))
    )
    assert_rows(warehouse_refresh_day(spark, messy_dir, str(tmp_path)), first_run_rows)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_crashed_batch_is_counted_exactly_once(
    spark, send, folders, monkeypatch, published
):
    original_update = TableStore.update

    @contextmanager
    def update_and_crash(store):
        with original_update(store) as update:
            yield update
            if not published:
                raise OSError("the machine was lost")
        raise OSError("the machine was lost")

    send((at(), event("b1")), (at(), None))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="was lost"
    ):
        patch.setattr(TableStore, "update", update_and_crash)
        ANALYTICS.catch_up(spark, *folders)
    assert (COUNTERS in ANALYTICS.tables(spark, folders[1])) == published

    tables = ANALYTICS.catch_up(spark, *folders)
    assert_rows(tables.read(COUNTERS), [("Harbour Inn", 1, 100.0)])
    assert tables.read(DEAD_LETTERS).count() == 1
    assert get_service_metrics(tables) == ServiceMetrics(
        messages=2, dead_letters=1, processed=1, skipped=0
    )


def test_missing_checkpoint_fails_instead_of_reprocessing(spark, send, tmp_path):
    send((at(), event("b1")))
    ANALYTICS.catch_up(spark, str(tmp_path), str(tmp_path))
    (tmp_path / ANALYTICS.name / "_progress").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="saved progress"):
        ANALYTICS.catch_up(spark, str(tmp_path), str(tmp_path))


def test_service_does_not_modify_caller_session_config(spark, send, folders):
    send((at(), event("b1")))
    ANALYTICS.catch_up(spark, *folders)
    assert not CACHE_SETTINGS.keys() & spark.conf.getAll.keys()


def test_failing_service_does_not_block_other_services(spark, send, folders):
    data_dir, root = folders
    send((at(), event("b1")), (at(), event("b1")), (at(days=1), "cut off"))
    failing_service = replace(
        ANALYTICS, handle=Mock(side_effect=OSError("out of order"))
    )
    event_stream = stream_table(spark, data_dir, "booking_events")
    with pytest.raises(ExceptionGroup):
        run_services(
            event_stream, root, [failing_service, NOTIFICATIONS, FRAUD, WAREHOUSE]
        )

    assert get_service_metrics(failing_service.tables(spark, root)) == ServiceMetrics()
    outcomes = daily_outcomes(read_table(spark, data_dir, "booking_events"), root)
    assert_rows(
        outcomes,
        [(date(2024, 1, 10), 0, 1, 1, 0, 1), (date(2024, 1, 11), 1, 0, 0, 0, 0)],
    )


def test_poison_messages_do_not_crash_services(spark, send, folders):
    # Synthetic data: JSON, Unicode and date range edge cases.
    valid = [
        event("first day", timestamp="0001-01-01T00:00:00+18:00"),
        event("last day", timestamp="9999-12-31T23:59:59-18:00"),
        event("half an emoji", user_id="\ud83c", hotel_name="%s %d \0"),
        event("huge", total_price_usd=1e308),
        event("huge too", total_price_usd=1e308),
    ]
    invalid = ["[" * 100_000, '{"user_id":' * 100_000, '{"user_id":' + "9" * 5000 + "}"]
    for _ in range(2):
        send(*((at(), payload) for payload in valid + invalid))
        metrics_df = stream_all_services(spark, *folders)
    assert_rows(metrics_df.drop("consumer"), [(16, 6, 5, 5)] * 3 + [(16, 6, 10, 0)])
    report = summarise_warehouse(WAREHOUSE.tables(spark, folders[1]))
    daily_counts = report.filter("section = 'payments'").selectExpr(
        "string(stat_date)", "bookings"
    )
    assert_rows(
        daily_counts, [("0000-12-31", 1), ("2024-01-10", 3), ("+10000-01-01", 1)]
    )


def test_live_services_use_wall_clock_and_forward_dead_letters(spark, send, folders):
    data_dir, root = folders
    forwarded = []
    topic = Mock(
        send=lambda envelopes: forwarded.extend(collect_sorted_rows(envelopes))
    )
    next_month = datetime.now(UTC) + timedelta(days=30)
    send((datetime.now(UTC), event("b1")))
    event_stream = stream_table(spark, data_dir, "booking_events")
    (query,) = start_live_services(
        event_stream, root, "100 milliseconds", [FRAUD], topic
    )
    try:
        query.processAllAvailable()
        send((next_month, event("b1")), (next_month, "cut off"))
        query.processAllAvailable()
    finally:
        query.stop()

    tables = FRAUD.tables(spark, root)
    now = datetime.now(UTC)
    assert get_service_metrics(tables) == ServiceMetrics(
        messages=3, dead_letters=1, processed=1, skipped=1
    )
    assert live_scores(tables, now).count() == 1
    assert live_scores(tables, now + timedelta(days=1)).count() == 0
    assert len(forwarded) == 1 and '"original_event":"cut off"' in forwarded[0][0]


def test_live_services_process_backlog_using_message_timestamps(
    spark, messy_dir, tmp_path
):
    metrics_df = stream_services_wall_clock(spark, messy_dir, str(tmp_path))
    assert_matches_sql(metrics_df, get_sql_definition("stream_all_services"), messy_dir)
    scores = (
        FRAUD.tables(spark, str(tmp_path))
        .read(SCORES)
        .drop("payment_method", "scored_at")
    )
    assert_matches_sql(scores, get_sql_definition("stream_fraud_scores"), messy_dir)
    assert not spark.streams.active


def test_clicks_join_impressions_regardless_of_arrival_order(
    either_size, tmp_path, folders
):
    def make_impression(impression_id, minute):
        return impression(impression_id, event_timestamp=at(hours=12, minutes=minute))

    def make_click(click_id, impression_id, minute):
        return click(
            click_id, impression_id, event_timestamp=at(hours=12, minutes=minute)
        )

    batches = [
        (
            [make_impression("i1", -1)],
            [make_click("early", "i2", 2), make_click("before", "i1", -2)],
        ),
        ([make_impression("i2", -3)], []),
        (
            [make_impression("i3", 9)],
            [make_click("late", "i1", 4), make_click("slow", "i1", 5)],
        ),
        ([make_impression("i4", 9)], [make_click("together", "i4", 9)]),
    ]
    for impressions, clicks in batches:
        append_records(tmp_path, "ad_impressions", impressions)
        append_records(tmp_path, "ad_clicks", clicks)
        matches = stream_click_attribution(either_size, *folders)
    expected = [("early", 300_000_000), ("late", 300_000_000), ("together", 0)]
    assert_rows(matches.select("click_id", "delay_us"), expected)


def test_click_batch_reads_only_impressions_in_attribution_window(
    spark, tmp_path, capsys
):
    times = [at(days=-1), at(minutes=-6), at(minutes=-5), at(), at(minutes=1)]
    append_records(
        tmp_path,
        "ad_impressions",
        [impression(str(t), event_timestamp=t) for t in times],
    )
    append_records(tmp_path, "ad_clicks", [])
    store = TableStore(spark)
    stream_click_attribution(spark, str(tmp_path), store.location)

    clicks = create_dataframe(spark, "event_timestamp TIMESTAMP", [at()])
    in_window_df = read_time_range(
        store.snapshot(), SEEN_IMPRESSIONS, clicks, -MAX_DELAY
    )
    assert_rows(in_window_df.select("event_timestamp"), zip(times[2:4]))
    in_window_df.explain("formatted")
    assert "GreaterThanOrEqual(event_timestamp" in capsys.readouterr().out
    assert len(in_window_df.inputFiles()) == 1
