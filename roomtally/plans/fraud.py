"""Rule-based fraud scoring, its historical backfill, and linked account detection."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.operators.components import connected_components
from roomtally.operators.velocity import with_session_count
from roomtally.plans.staging import stg_bookings
from roomtally.sources.inputs import read_table


@dataclass(frozen=True)
class FraudRule:
    """Flags a booking as high risk if it exceeds the price or booking velocity threshold."""

    price_limit: float = 600
    booking_limit: int = 3
    velocity_window: timedelta = timedelta(hours=1)

    def velocity_spike(self, count_column: str) -> Column:
        return F.col(count_column) > self.booking_limit

    def assess(self, bookings: DataFrame) -> DataFrame:
        """Add ``high_value``, ``velocity_spike`` and ``risk``. Requires ``user_booking_count``."""
        flags = {
            "high_value": F.col("total_price_usd") > self.price_limit,
            "velocity_spike": self.velocity_spike("user_booking_count"),
        }
        risk = F.expr("IF(high_value OR velocity_spike, 'HIGH', 'LOW')")
        return bookings.withColumns(flags).withColumn("risk", risk)


def score_booking_history(
    bookings: DataFrame, rule: FraudRule = FraudRule()
) -> DataFrame:
    """Score staged bookings by event time, resetting a user's count after an inactivity gap."""
    bookings_with_counts = with_session_count(
        bookings.select("booking_id", "user_id", "event_timestamp", "total_price_usd"),
        "user_booking_count",
        key="user_id",
        clock="event_timestamp",
        pause=rule.velocity_window,
        tie_breakers=["booking_id"],
    )
    return rule.assess(bookings_with_counts).drop("event_timestamp", "total_price_usd")


def group_linked_users(clicks: DataFrame, bookings: DataFrame) -> DataFrame:
    """Find connected components of users, linking each click's user to its booking's user."""
    bookers = bookings.selectExpr("booking_id", "user_id AS booker_id")
    edges = clicks.join(bookers, "booking_id").select("user_id", "booker_id")
    return connected_components(edges).toDF("user_id", "group_id", "group_size")


def fraud_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fraud rule to the full booking history in event-time order."""
    return score_booking_history(stg_bookings(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts whose clicks reference each other's bookings, regardless of booking price."""
    clicks, bookings = (
        read_table(spark, data_dir, name) for name in ("ad_clicks", "bookings")
    )
    return group_linked_users(clicks, bookings)
