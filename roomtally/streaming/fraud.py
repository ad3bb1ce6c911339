"""Fraud scoring service and sliding-window velocity monitor.

Both deduplicate bookings over a one-day period so that redeliveries do not inflate a user's count.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.operators.dedupe import last_per_key
from roomtally.operators.velocity import with_sliding_count, with_session_count
from roomtally.plans.fraud import FraudRule
from roomtally.sources.store import Snapshot, Update
from roomtally.streaming.events import LOG_ORDER
from roomtally.streaming.memory import BookingStateTable
from roomtally.streaming.service import Batch, Service

SCORES = "scores"
VELOCITY = "velocity"
LIVE_SCORES = BookingStateTable("live_scores", timedelta(days=1))
COUNTED_BOOKINGS = BookingStateTable("counted_bookings", timedelta(days=1))

_REASONS_AS_JSON = """
    '[' || concat_ws(', ', IF(high_value, '"high_value"', NULL),
                           IF(velocity_spike, '"velocity_spike"', NULL)) || ']'
"""


def score_bookings(batch: Batch, update: Update, rule: FraudRule = FraudRule()) -> int:
    """Score each booking by its price and the running booking count in the user's session."""
    bookings = LIVE_SCORES.accept(batch, update).withColumn("weight", F.lit(1))
    if LIVE_SCORES.table in update:
        # A user's latest score carries the session's count so far, so one weighted row is enough.
        recent = LIVE_SCORES.recall(batch, update, "user_id", rule.velocity_window)
        session_counts = recent.selectExpr(
            "user_id", "clock", "user_booking_count AS weight"
        )
        latest = last_per_key(session_counts, ["user_id"], ["clock", "weight"])
        bookings = bookings.unionByName(latest, allowMissingColumns=True)
    with_counts = with_session_count(
        batch.cached(bookings),
        "user_booking_count",
        key="user_id",
        clock="clock",
        pause=rule.velocity_window,
        tie_breakers=LOG_ORDER,
        weight=F.col("weight"),
        row_count=batch.size,
    )
    scores = rule.assess(with_counts.filter("message_id IS NOT NULL")).selectExpr(
        "message_id",
        "booking_id",
        "user_id",
        "total_price_usd AS price",
        "user_booking_count",
        f"{_REASONS_AS_JSON} AS reasons",
        "risk",
        "payment_method",
        "clock AS scored_at",
    )
    stored = update.append(SCORES, scores).read(SCORES)
    return LIVE_SCORES.remember(
        batch, update, stored.withColumnRenamed("scored_at", "clock")
    )


def measure_velocity(
    batch: Batch, update: Update, rule: FraudRule = FraudRule()
) -> int:
    """Count the user's bookings in the sliding window ending at each booking."""
    bookings = COUNTED_BOOKINGS.accept(batch, update)
    if COUNTED_BOOKINGS.table in update:
        recent = COUNTED_BOOKINGS.recall(batch, update, "user_id", rule.velocity_window)
        # State rows get a null message_id, so they are counted but excluded from the output.
        bookings = bookings.unionByName(
            recent.drop(*LOG_ORDER), allowMissingColumns=True
        )
    bookings = batch.cached(bookings)
    with_counts = with_sliding_count(
        bookings,
        "bookings_last_hour",
        key="user_id",
        clock="clock",
        span=rule.velocity_window,
        tie_breakers=[*LOG_ORDER, "booking_id"],
    )
    flags = with_counts.filter("message_id IS NOT NULL").select(
        "message_id",
        "booking_id",
        "user_id",
        "bookings_last_hour",
        rule.velocity_spike("bookings_last_hour").alias("velocity_spike"),
    )
    update.append(VELOCITY, flags)
    return COUNTED_BOOKINGS.remember(
        batch, update, bookings.filter("message_id IS NOT NULL")
    )


FRAUD = Service(
    "fraud-detection-service",
    score_bookings,
    columns=("booking_id", "user_id", "total_price_usd", "payment_method"),
)
VELOCITY_MONITOR = Service(
    "velocity-monitor", measure_velocity, columns=("booking_id", "user_id")
)


def live_scores(snapshot: Snapshot, now: datetime | None = None) -> DataFrame:
    """Return the unexpired fraud scores, one per ``booking_id``, for other jobs to look up.

    For a wall-clock service, pass the current time as ``now``, because the service's clock does
    not advance while the log is idle.
    """
    scores = LIVE_SCORES.alive(snapshot, now)
    return scores.selectExpr(
        "booking_id",
        "risk",
        "reasons",
        "price",
        "payment_method",
        "user_booking_count",
        "expires_at",
    )


def stream_fraud_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the fraud service on all available messages and return the full score history."""
    scores = FRAUD.catch_up(spark, data_dir, output).read(SCORES)
    return scores.drop("payment_method", "scored_at")


def stream_fraud_live_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the fraud service on all available messages and return scores from the log's last day."""
    return live_scores(FRAUD.catch_up(spark, data_dir, output))


def stream_velocity_sliding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the velocity monitor on all available messages and return each booking's window count."""
    return VELOCITY_MONITOR.catch_up(spark, data_dir, output).read(VELOCITY)
