"""Staging transformations that clean the raw tables. Staged tables are lazy and never materialized.

Trimming removes only leading and trailing spaces (U+0020). Tabs and non-breaking spaces are
preserved, and a string containing only spaces becomes empty, not null.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, fields, replace
from datetime import datetime
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.times import is_timestamp_on_dates
from roomtally.operators.joins import narrow_to_keys
from roomtally.session import checkpoint, run_concurrently
from roomtally.sources.inputs import read_table, verify_table
from roomtally.sources.store import Snapshot, TableStore

# Predicates that select the valid rows of each raw table.
STAGING_FILTERS = {
    "bookings": "booking_id IS NOT NULL AND total_price_usd >= 0",
    "ad_impressions": "impression_id IS NOT NULL AND bid_amount_usd >= 0",
    "ad_clicks": "click_id IS NOT NULL",
}
RAW_TABLES = tuple(STAGING_FILTERS)


def normalize_code(column: str) -> Column:
    """Trim and lowercase a code, such as a placement or payment method."""
    return F.lower(F.trim(column))


def stage_bookings(bookings: DataFrame) -> DataFrame:
    """Keep bookings with an ID and a non-negative price, normalize strings and add ``nights``."""
    return bookings.filter(STAGING_FILTERS["bookings"]).selectExpr(
        "booking_id",
        "event_timestamp",
        "user_id",
        "trim(hotel_name) AS hotel_name",
        "room_type",
        "check_in_date",
        "check_out_date",
        "datediff(check_out_date, check_in_date) AS nights",
        "total_price_usd",
        "lower(trim(payment_method)) AS payment_method",
        "trim(country) AS country",
        "loaded_at",
    )


def stage_impressions(impressions: DataFrame) -> DataFrame:
    """Keep impressions with an ID and a non-negative bid, and normalize strings."""
    return impressions.filter(STAGING_FILTERS["ad_impressions"]).selectExpr(
        "impression_id",
        "event_timestamp",
        "partner_id",
        "trim(partner_name) AS partner_name",
        "lower(trim(placement)) AS placement",
        "trim(hotel_name) AS hotel_name",
        "trim(country) AS country",
        "bid_amount_usd",
        "loaded_at",
    )


def stage_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks with an ID. ``led_to_booking`` flags any booking ID, even an unmatched one."""
    return clicks.filter(STAGING_FILTERS["ad_clicks"]).selectExpr(
        "click_id",
        "impression_id",
        "event_timestamp",
        "user_id",
        "booking_id",
        "booking_id IS NOT NULL AS led_to_booking",
        "loaded_at",
    )


@dataclass(frozen=True, kw_only=True)
class AdTables:
    """The raw impression and click tables and their staged views."""

    ad_impressions: DataFrame
    ad_clicks: DataFrame

    @classmethod
    def of(cls, load_table: Callable[[str], DataFrame]) -> Self:
        """Create an instance by calling ``load_table`` with each table name."""
        names = [field.name for field in fields(cls) if field.name in RAW_TABLES]
        return cls(**{name: load_table(name) for name in names})

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the input tables from ``data_dir``."""
        return cls.of(partial(read_table, spark, data_dir))

    @cached_property
    def stg_ad_impressions(self) -> DataFrame:
        return stage_impressions(self.ad_impressions)

    @cached_property
    def stg_ad_clicks(self) -> DataFrame:
        return stage_clicks(self.ad_clicks)

    @cached_property
    def impressions_for_clicks(self) -> DataFrame:
        """Staged impressions for joining to clicks. Unclicked impressions may be filtered out."""
        return stage_impressions(
            self._named_by_clicks(self.ad_impressions, "impression_id")
        )

    @cached_property
    def click_count(self) -> int:
        return self.ad_clicks.count()

    def _named_by_clicks(self, df: DataFrame, join_key: str) -> DataFrame:
        return narrow_to_keys(
            df, join_key, self.ad_clicks.select(join_key).dropna(), self.click_count
        )


@dataclass(frozen=True, kw_only=True)
class RawTables(AdTables):
    """All three raw tables and their staged views.

    ``published`` is the snapshot written by the loaders, set only if these are its full tables.
    """

    bookings: DataFrame
    published: Snapshot | None = None

    @classmethod
    def verified(cls, spark: SparkSession, location: str) -> Self:
        """Read the raw tables published at ``location``, falling back to its input tables.

        Fails fast with ``InputError`` if a table is missing or does not match its declared schema.
        """
        snapshot = TableStore(spark, location).snapshot()
        if all(name in snapshot for name in RAW_TABLES):
            return replace(cls.of(snapshot.read), published=snapshot)
        run_concurrently(
            spark, [partial(verify_table, spark, location, name) for name in RAW_TABLES]
        )
        return cls.read(spark, location)

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}

    def as_of(self, cutoff: datetime) -> Self:
        """Filter each table to rows loaded before ``cutoff``, excluding null load timestamps."""
        return self.of(
            lambda name: getattr(self, name).filter(F.col("loaded_at") < cutoff)
        )

    def on_days(self, name: str, dates: Collection[str]) -> DataFrame:
        """Return the rows of a raw table whose event timestamp falls on one of the UTC dates."""
        if self.published:
            return self.published.read(name, dates)
        return getattr(self, name).filter(
            is_timestamp_on_dates("event_timestamp", dates)
        )

    def for_impressions(self, impressions: DataFrame) -> RawTables:
        """Return the tables restricted to the given raw impressions and their clicks."""
        impression_ids = impressions.select("impression_id")
        candidate_clicks = narrow_to_keys(
            self.ad_clicks, "impression_id", impression_ids
        )
        clicks = checkpoint(
            candidate_clicks.join(impression_ids, "impression_id", "left_semi")
        )
        return RawTables(
            ad_impressions=impressions, ad_clicks=clicks, bookings=self.bookings
        )

    @cached_property
    def stg_bookings(self) -> DataFrame:
        return stage_bookings(self.bookings)

    @cached_property
    def bookings_for_clicks(self) -> DataFrame:
        """Staged bookings for joining to clicks. Unreferenced bookings may be filtered out."""
        return stage_bookings(self._named_by_clicks(self.bookings, "booking_id"))


def stg_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the bookings in ``data_dir``."""
    return stage_bookings(read_table(spark, data_dir, "bookings"))


def stg_ad_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the impressions in ``data_dir``."""
    return stage_impressions(read_table(spark, data_dir, "ad_impressions"))


def stg_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the clicks in ``data_dir``."""
    return stage_clicks(read_table(spark, data_dir, "ad_clicks"))
