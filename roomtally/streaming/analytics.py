"""The analytics service's per-hotel counters and their per-message history.

Messages are not deduplicated: a booking delivered twice is counted twice. State never expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.operators.ordered import OrderedGroups, running_sum
from roomtally.session import run_concurrently
from roomtally.sources.store import Update
from roomtally.streaming.events import LOG_ORDER
from roomtally.streaming.service import Batch, Service

COUNTERS = "hotel_counters"
SNAPSHOTS = "revenue_snapshots"


def count_revenue(batch: Batch, update: Update) -> int:
    """Add the batch to each hotel's stored ``bookings`` and ``revenue`` totals."""
    _write_counters(update, _build_increments(batch, update))
    return batch.size


def record_snapshots(batch: Batch, update: Update) -> int:
    """Record the hotel's running totals and the overall running revenue after each message."""
    increments = _build_increments(batch, update)
    overall = OrderedGroups.of(increments, [], LOG_ORDER).scan(
        total_revenue=running_sum("revenue")
    )
    per_hotel = OrderedGroups.of(
        overall.rows(), ["hotel_name"], LOG_ORDER, row_count=batch.size
    )
    snapshots = (
        per_hotel.scan(
            hotel_bookings=running_sum("bookings"), hotel_revenue=running_sum("revenue")
        )
        .rows()
        .filter("message_id IS NOT NULL")
        .select(
            "message_id",
            "hotel_name",
            "hotel_bookings",
            "hotel_revenue",
            "total_revenue",
        )
    )
    run_concurrently(
        update.spark,
        [
            lambda: update.append(SNAPSHOTS, snapshots),
            lambda: _write_counters(update, increments),
        ],
    )
    return batch.size


ANALYTICS = Service(
    "analytics-service", count_revenue, columns=("hotel_name", "total_price_usd")
)
REVENUE_HISTORY = Service(
    "revenue-history", record_snapshots, columns=ANALYTICS.columns
)


def stream_hotel_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the analytics service on all unprocessed messages and return its counters."""
    return ANALYTICS.catch_up(spark, data_dir, output).read(COUNTERS)


def stream_revenue_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add all unprocessed messages to the revenue history and return one row per valid message."""
    return REVENUE_HISTORY.catch_up(spark, data_dir, output).read(SNAPSHOTS)


def _build_increments(batch: Batch, update: Update) -> DataFrame:
    """Union per-event increments with the stored counters, whose null log position sorts first."""
    increments = batch.events.selectExpr(
        "hotel_name", "1 AS bookings", "total_price_usd AS revenue", *LOG_ORDER
    )
    if COUNTERS not in update:
        return increments
    return increments.unionByName(update.read(COUNTERS), allowMissingColumns=True)


def _write_counters(update: Update, increments: DataFrame) -> None:
    totals = [F.sum(name).alias(name) for name in ("bookings", "revenue")]
    update.replace(COUNTERS, increments.groupBy("hotel_name").agg(*totals))
