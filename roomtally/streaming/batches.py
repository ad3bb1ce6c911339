"""Replay a log through the services in the batches that a consumer originally received.

When partitions lag, messages arrive out of order. Services never revise an earlier batch: a late
message takes effect at the service's current clock time. All services process the same batches, so
they share one reader, which decodes the log and splits it into batches once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roomtally.session import scratch_dir
from roomtally.sources.messages import stream_log
from roomtally.sources.store import Update
from roomtally.streaming.consumers import run_services
from roomtally.streaming.fraud import FRAUD, SCORES
from roomtally.streaming.notifications import NOTIFICATIONS, OUTBOX
from roomtally.streaming.service import Batch, Service
from roomtally.streaming.warehouse import BOOKINGS, WAREHOUSE, warehouse_service

BATCH_NO = "batch_no"
HANDLED = "handled_messages"


def record_handling(batch: Batch, update: Update) -> int:
    """Record the batch number and effective time of each valid message."""
    entries = batch.events.selectExpr(
        "message_id", BATCH_NO, "booking_id", "clock AS handled_at"
    )
    update.append(HANDLED, entries)
    return batch.size


JOURNAL = Service("journal", record_handling, columns=(BATCH_NO, "booking_id"))


def message_history(spark: SparkSession, root: str) -> DataFrame:
    """Left-join the journal to the notification, fraud and warehouse outputs on ``message_id``."""
    notifications = NOTIFICATIONS.tables(spark, root).read(OUTBOX)
    scores = FRAUD.tables(spark, root).read(SCORES)
    bookings = WAREHOUSE.tables(spark, root).read(BOOKINGS)
    return (
        JOURNAL.tables(spark, root)
        .read(HANDLED)
        .join(
            notifications.selectExpr("message_id", "true AS notified"),
            "message_id",
            "left",
        )
        .join(
            scores.select("message_id", "user_booking_count", "risk"),
            "message_id",
            "left",
        )
        .join(bookings.selectExpr("message_id", "true AS stored"), "message_id", "left")
        .fillna(False)
    )


def stream_out_of_order_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay ``batched_events`` through the services and return each valid message's history."""
    root = output or scratch_dir(spark)
    services = (JOURNAL, NOTIFICATIONS, FRAUD, warehouse_service([]))
    batch_services = [replace(service, batch_column=BATCH_NO) for service in services]
    run_services(
        stream_log(spark, data_dir, table="batched_events"),
        root,
        batch_services,
        share_reader=True,
    )
    return message_history(spark, root)
