"""Orchestration of the four booking services, plus validation-only jobs for the message log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtally.functions.times import to_utc_date
from roomtally.operators.reshape import pivot_columns
from roomtally.operators.union import union_all
from roomtally.plans.fraud import FraudRule
from roomtally.session import scratch_dir, create_small_dataframe
from roomtally.sources.messages import Topic, stream_log
from roomtally.streaming.analytics import ANALYTICS
from roomtally.streaming.dead_letters import DEAD_LETTERS, dead_letters, parse_envelopes
from roomtally.streaming.events import (
    EVENT_COLUMNS,
    decode_messages,
    field_errors,
    valid_events,
)
from roomtally.streaming.fraud import FRAUD, SCORES
from roomtally.streaming.notifications import NOTIFICATIONS, OUTBOX
from roomtally.streaming.service import Service, get_service_metrics
from roomtally.streaming.sinks import append_available, await_all, has_checkpoint
from roomtally.streaming.warehouse import BOOKINGS, WAREHOUSE

SERVICES = (NOTIFICATIONS, FRAUD, ANALYTICS, WAREHOUSE)


def run_services(
    log: DataFrame,
    root: str,
    services: Sequence[Service] = SERVICES,
    dead_letter_topic: Topic | None = None,
    share_reader: bool = False,
) -> None:
    """Run each service independently on all available messages, so a failure blocks no others.

    With ``share_reader``, the log is read and decoded once for all services without their own
    checkpoint, and those services must always run together. If one of them fails, the others finish
    the current micro-batch but receive no more until the failed service has caught up.
    """
    queries, shared_services = [], []
    for service in (
        replace(svc, dead_letter_topic=dead_letter_topic) for svc in services
    ):
        if share_reader and not has_checkpoint(
            log.sparkSession, f"{root}/{service.name}"
        ):
            shared_services.append(service)
        else:
            queries.append(service.start(log, root))
    if shared_services:
        queries.append(
            shared_services[0].start(log, root, companions=shared_services[1:])
        )
    await_all(queries)


def start_live_services(
    log: DataFrame,
    root: str,
    every: str = "1 minute",
    services: Sequence[Service] = SERVICES,
    dead_letter_topic: Topic | None = None,
) -> list[StreamingQuery]:
    """Start long-running service queries that switch to wall-clock time after the backlog."""
    live_services = (
        replace(svc, wall_clock=True, dead_letter_topic=dead_letter_topic)
        for svc in services
    )
    return [service.start(log, root, every) for service in live_services]


def read_service_metrics(
    spark: SparkSession, root: str, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Return total, dead-lettered, processed and skipped message counts per ``consumer``."""
    rows = [
        (service.name, *get_service_metrics(service.tables(spark, root)))
        for service in services
    ]
    metrics_ddl = (
        "messages BIGINT, dead_letters BIGINT, processed BIGINT, skipped BIGINT"
    )
    return create_small_dataframe(spark, rows, f"consumer STRING, {metrics_ddl}")


def daily_outcomes(log: DataFrame, root: str) -> DataFrame:
    """Count the services' stored output rows by outcome for each UTC day with log messages."""
    spark = log.sparkSession
    notifications = NOTIFICATIONS.tables(spark, root)
    scores = FRAUD.tables(spark, root).read(SCORES)
    is_spike = FraudRule().velocity_spike("user_booking_count")
    sources = [
        (log, "received_at", "received"),
        (notifications.read(DEAD_LETTERS), "received_at", "dead_letters"),
        (notifications.read(OUTBOX), "sent_at", "notified"),
        (scores, "scored_at", F.when(is_spike, "velocity_spikes").otherwise("scored")),
        (WAREHOUSE.tables(spark, root).read(BOOKINGS), "received_at", "stored"),
    ]
    labelled = union_all(
        df.select(
            to_utc_date(time_col).alias("received_day"), F.lit(outcome).alias("outcome")
        )
        for df, time_col, outcome in sources
    )
    outcomes = ["dead_letters", "notified", "scored", "velocity_spikes", "stored"]
    counts = labelled.groupBy("received_day").agg(*pivot_columns("outcome", outcomes))
    # Each score gets one label to avoid a second scan, so add spikes back into the scored total.
    return counts.withColumn("scored", F.expr("scored + velocity_spikes"))


def stream_all_services(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all four services on the available messages and return their metrics."""
    root = output or scratch_dir(spark)
    run_services(stream_log(spark, data_dir), root)
    return read_service_metrics(spark, root)


def stream_services_wall_clock(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the live services until the log is drained, then stop them and return their metrics.

    To run continuously against a broker, pass a ``Topic`` stream to ``start_live_services``.
    """
    root = output or scratch_dir(spark)
    log = stream_log(spark, data_dir)
    queries = start_live_services(log, root, every="200 milliseconds")
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return read_service_metrics(spark, root)


def stream_valid_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode new log messages, append the valid events to a table and return that table."""
    events = valid_events(decode_messages(stream_log(spark, data_dir)))
    return append_available(
        events.selectExpr("message_id", "received_at", *EVENT_COLUMNS), output
    )


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append all four services' dead letters to one table and return it with envelopes parsed.

    The services share the event schema, so a single pass over the log covers all of them.
    """
    log = stream_log(spark, data_dir)
    decoded = decode_messages(log.withColumn("handled_at", F.current_timestamp()))
    dead_letters_df = dead_letters(decoded, [service.name for service in SERVICES])
    return parse_envelopes(append_available(dead_letters_df, output))


def stream_field_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return field-level validation errors from the stored dead letters as producer feedback.

    The reason is ``missing``, ``wrong_type``, ``not_allowed`` or ``out_of_range``. A payload that
    is not a JSON object has a null field and the reason ``not_an_object``.
    """
    log = stream_log(spark, data_dir)
    decoded = decode_messages(log.withColumn("handled_at", F.current_timestamp()))
    dead_letters_df = append_available(
        dead_letters(decoded, ["producer-feedback"]), output
    )
    return field_errors(parse_envelopes(dead_letters_df)).select(
        "message_id", "field", "reason"
    )
