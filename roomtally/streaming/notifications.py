"""Notification service that sends one confirmation per booking, deduplicating redeliveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.sources.store import Update
from roomtally.streaming.memory import BookingStateTable
from roomtally.streaming.service import Batch, Service

OUTBOX = "outbox"
NOTIFIED_BOOKINGS = BookingStateTable("notified_bookings", timedelta(days=7))

# Confirmation message template and the number of user ID characters it includes.
CONFIRMATION_TEMPLATE = "Booking confirmed for user %s... at %s checking in %s"
USER_ID_PREFIX_LENGTH = 8


def send_confirmations(batch: Batch, update: Update) -> int:
    """Append a confirmation to the outbox for each booking not notified in the last seven days."""
    pending = NOTIFIED_BOOKINGS.accept(batch, update)
    user_id_prefix = F.substring("user_id", 1, USER_ID_PREFIX_LENGTH)
    confirmations = pending.select(
        "message_id",
        "booking_id",
        "user_id",
        F.col("clock").alias("sent_at"),
        F.format_string(
            CONFIRMATION_TEMPLATE, user_id_prefix, "hotel_name", "check_in_date"
        ).alias("body"),
    )
    sent = update.append(OUTBOX, confirmations).read(OUTBOX)
    return NOTIFIED_BOOKINGS.remember(
        batch, update, sent.selectExpr("booking_id", "sent_at AS clock")
    )


NOTIFICATIONS = Service(
    "notification-service",
    send_confirmations,
    columns=("booking_id", "user_id", "hotel_name", "check_in_date"),
)


def stream_notifications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the notification service on all available messages and return its outbox."""
    return NOTIFICATIONS.catch_up(spark, data_dir, output).read(OUTBOX)
