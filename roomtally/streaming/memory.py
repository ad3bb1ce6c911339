"""TTL-based state for the bookings that a service has recently accepted."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roomtally.functions.times import microseconds
from roomtally.operators.joins import narrow_to_keys
from roomtally.operators.suppression import deduplicate_within_period
from roomtally.sources.store import EXPIRES_AT, Snapshot, Update
from roomtally.streaming.events import LOG_ORDER
from roomtally.streaming.service import Batch


@dataclass(frozen=True)
class BookingStateTable:
    """State table of accepted events, each expiring ``period`` after its ``clock`` time.

    Each batch appends only its own rows, and earlier writes are evicted whole as they expire.
    A row is hidden from readers once the service's clock reaches its ``expires_at``.
    """

    table: str
    period: timedelta

    def accept(self, batch: Batch, update: Update) -> DataFrame:
        """Deduplicate events by ``booking_id`` within the TTL, across this and earlier batches."""
        df = batch.events.drop("handled_at")
        if self.table in update:
            recent = self.recall(batch, update, "booking_id", self.period)
            df = df.unionByName(
                recent.select("booking_id", "clock"), allowMissingColumns=True
            )
        deduplicated = deduplicate_within_period(
            df, "booking_id", "clock", self.period, LOG_ORDER, batch.size
        )
        return deduplicated.filter("message_id IS NOT NULL")

    def recall(
        self, batch: Batch, update: Update, key: str, lookback: timedelta
    ) -> DataFrame:
        """Read state rows from less than ``lookback`` before the batch that may match on ``key``."""
        if lookback > self.period:
            raise ValueError(
                f"{self.table} reaches back only {self.period}, not {lookback}"
            )
        recent = update.read(self.table).filter(
            _is_within_ttl(lookback, batch.start_us)
        )
        return narrow_to_keys(recent, key, batch.events.select(key), batch.size)

    def remember(self, batch: Batch, update: Update, accepted: DataFrame) -> int:
        """Append accepted rows still unexpired at batch end and return the total accepted count."""
        expiry = F.timestamp_micros(F.unix_micros("clock") + microseconds(self.period))
        observation = Observation()
        observed = accepted.observe(observation, F.count("*").alias("rows"))
        unexpired = observed.filter(_is_within_ttl(self.period, batch.end_us))
        unexpired = unexpired.withColumn(EXPIRES_AT, expiry)
        expires_us = batch.end_us + microseconds(self.period)
        update.append_expiring(self.table, unexpired, batch.end_us, expires_us)
        return observation.get["rows"]

    def alive(self, snapshot: Snapshot, now: datetime | None = None) -> DataFrame:
        """Return rows that are unexpired as of the service's clock and, if given, ``now``."""
        df = snapshot.read(self.table)
        return df if now is None else df.filter(F.col(EXPIRES_AT) > now)


def _is_within_ttl(ttl: timedelta, now_us: int) -> Column:
    return F.col("clock") > F.timestamp_micros(F.lit(now_us - microseconds(ttl)))
