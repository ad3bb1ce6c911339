"""Tests that services write the same output with a shared stream reader as with separate ones."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from roomtally.sources.inputs import read_table, stream_table
from roomtally.streaming import batches, consumers
from roomtally.streaming.analytics import ANALYTICS, COUNTERS
from roomtally.streaming.batches import (
    BATCH_NO,
    HANDLED,
    JOURNAL,
    stream_out_of_order_batches,
)
from roomtally.streaming.consumers import SERVICES, daily_outcomes, run_services
from roomtally.streaming.dead_letters import DEAD_LETTERS, parse_envelopes
from roomtally.streaming.fraud import FRAUD, SCORES
from roomtally.streaming.service import ServiceMetrics, get_service_metrics
from tests.records import event, message
from tests.support import (
    assert_rows,
    at,
    append_records,
    collect_sorted_rows,
    session_with,
)

SECOND_COUNTER = replace(ANALYTICS, name="second-counter")


@pytest.fixture
def rows_streamed(monkeypatch):
    """Record the total input row count across the queries of each ``run_services`` call."""

    def await_and_count(queries, await_all=consumers.await_all):
        await_all(queries)
        counts.append(
            sum(
                progress.numInputRows
                for query in queries
                for progress in query.recentProgress
            )
        )

    counts = []
    monkeypatch.setattr(consumers, "await_all", await_and_count)
    return counts


@pytest.fixture
def run_sharing(spark, folders):
    def run(*services):
        event_stream = stream_table(spark, folders[0], "booking_events")
        run_services(event_stream, folders[1], services, share_reader=True)

    return run


def read_service_output(tables):
    """Return a service's metrics and table rows, excluding write timestamps."""
    dfs = {name: tables.read(name) for name in tables.tables}
    dfs[DEAD_LETTERS] = parse_envelopes(dfs[DEAD_LETTERS])
    rows = {
        name: collect_sorted_rows(dfs[name].drop("ingested_at", "failed_at"))
        for name in dfs
    }
    return get_service_metrics(tables), rows


def test_shared_reader_reads_once_and_matches_separate_readers(
    spark, tmp_path, rows_streamed
):
    # Synthetic data: duplicates; null IDs, timestamps and payloads; a late message; an empty file.
    duplicates = [message(1, at(), event("b1")), message(2, at(), "cut off")] * 2
    with_nulls = [
        message(3, None, event("b2")),
        message(4, at(), None),
        message(None, at(), event("b3")),
    ]
    out_of_order = [
        message(5, at(days=2), event("b1")),
        message(6, at(days=-1), event("", user_id="")),
    ]
    separate_root = str(tmp_path / "alone")
    shared_root = str(tmp_path / "shared")
    for records in (
        duplicates + with_nulls,
        [],
        [*out_of_order, message(7, None, event("b4"))],
    ):
        append_records(tmp_path, "booking_events", records)
        if records:
            event_stream = stream_table(spark, str(tmp_path), "booking_events")
            run_services(event_stream, separate_root)
            run_services(event_stream, shared_root, share_reader=True)
            assert rows_streamed[-2:] == [len(SERVICES) * len(records), len(records)]
    for service in SERVICES:
        assert read_service_output(
            service.tables(spark, shared_root)
        ) == read_service_output(service.tables(spark, separate_root))


def test_only_failed_service_reprocesses_batch(spark, send, folders, run_sharing):
    send((at(), event("b1")), (at(), None))
    with pytest.raises(ExceptionGroup):
        run_sharing(
            ANALYTICS, replace(SECOND_COUNTER, handle=Mock(side_effect=OSError("lost")))
        )
    assert get_service_metrics(ANALYTICS.tables(spark, folders[1])) == ServiceMetrics(
        2, 1, 1, 0
    )
    assert (
        get_service_metrics(SECOND_COUNTER.tables(spark, folders[1]))
        == ServiceMetrics()
    )

    send((at(), event("b2")))
    run_sharing(SECOND_COUNTER, ANALYTICS)
    for service in (ANALYTICS, SECOND_COUNTER):
        tables = service.tables(spark, folders[1])
        assert get_service_metrics(tables) == ServiceMetrics(3, 1, 2, 0)
        assert_rows(tables.read(COUNTERS), [("Harbour Inn", 2, 200.0)])
    with pytest.raises(StreamingQueryException, match="saved progress"):
        ANALYTICS.catch_up(spark, *folders)


def test_service_resumes_from_its_own_checkpoint(spark, send, folders, run_sharing):
    send((at(), event("b1")))
    ANALYTICS.catch_up(spark, *folders)
    send((at(), event("b2")))
    run_sharing(ANALYTICS, SECOND_COUNTER)
    for service in (ANALYTICS, SECOND_COUNTER):
        assert get_service_metrics(service.tables(spark, folders[1])) == ServiceMetrics(
            2, 0, 2, 0
        )


def test_shared_reader_rejects_mixed_clock_modes(send, run_sharing):
    send()
    with pytest.raises(ValueError, match="alike"):
        run_sharing(ANALYTICS, replace(SECOND_COUNTER, wall_clock=True))


def test_daily_outcomes_scan_scores_once(spark, send, folders, run_sharing, capsys):
    send(*((at(minutes=n), event(f"b{n}")) for n in range(5)))
    run_sharing(*SERVICES)
    session = session_with(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    outcomes = daily_outcomes(
        read_table(session, folders[0], "booking_events"), folders[1]
    )
    outcomes.explain()
    assert capsys.readouterr().out.count(f"/{SCORES}/") == 1
    assert_rows(outcomes, [(date(2024, 1, 10), 0, 5, 5, 2, 5)])


def test_out_of_order_batches_are_read_once_for_all_services(
    spark, tmp_path, folders, rows_streamed
):
    # Synthetic data: null batch numbers, a null payload, a duplicate and a late message.
    records = [
        message(0, at(hours=2), event("b1")) | {BATCH_NO: None},
        message(1, at(hours=3), None) | {BATCH_NO: None},
        *[message(2, at(), event("b1")) | {BATCH_NO: 1}] * 2,
        message(3, at(), event("b2")) | {BATCH_NO: 1},
    ]
    append_records(tmp_path, "batched_events", records)
    expected = [
        (0, None, "b1", at(hours=2), True, 1, "LOW", True),
        *[(2, 1, "b1", at(hours=3), False, None, None, False)] * 2,
        (3, 1, "b2", at(hours=3), True, 1, "LOW", True),
    ]
    for _ in range(2):
        assert_rows(stream_out_of_order_batches(spark, *folders), expected)
    assert rows_streamed == [len(records), 0]


def test_service_resumes_after_last_committed_batch(
    spark, tmp_path, folders, monkeypatch
):
    def fail_on_second_batch(batch, update):
        if HANDLED in update:
            raise OSError("the machine was lost")
        return JOURNAL.handle(batch, update)

    records = [
        message(n, at(hours=-n), event(f"b{n}")) | {BATCH_NO: n} for n in range(3)
    ]
    append_records(tmp_path, "batched_events", records)
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(batches, "JOURNAL", replace(JOURNAL, handle=fail_on_second_batch))
        stream_out_of_order_batches(spark, *folders)
    assert [
        get_service_metrics(service.tables(spark, folders[1])).messages
        for service in (JOURNAL, FRAUD)
    ] == [1, 3]

    expected = [(n, n, f"b{n}", at(), True, n + 1, "LOW", True) for n in range(3)]
    assert_rows(stream_out_of_order_batches(spark, *folders), expected)
