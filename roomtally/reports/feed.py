"""Preparation and profiling of the nightly booking exports, before constraints are enforced.

The feed resends rows. Profiles count these duplicates; results keyed by ``feed_id`` drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.arithmetic import width_bucket
from roomtally.functions.keys import surrogate_key
from roomtally.functions.times import count_unit_boundaries, to_utc_date
from roomtally.operators.columns import empty_to_null
from roomtally.operators.dedupe import last_per_key
from roomtally.operators.joins import broadcast_if_small
from roomtally.operators.reshape import (
    group_by_first_columns,
    pivot_columns,
    pivot_on_distinct_values,
)
from roomtally.quality import ColumnsEqual
from roomtally.session import create_small_dataframe
from roomtally.sources.inputs import read_seed, read_table
from roomtally.sources.schemas import PAYMENT_METHODS

STAY_FIELDS = ("user_id", "hotel_name", "check_in_date", "total_price_usd")

# Hotel numbers are identifiers, and coordinates may be written without a decimal point.
CATALOGUE_TYPES = {"hotel_no": "string", "latitude": "double", "longitude": "double"}

# Estimated size of a hotel catalogue row, in units of 8-byte keys.
_KEYS_PER_HOTEL = 16


def blanks_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings in the feed with null, preserving whitespace-only strings."""
    return empty_to_null(_read_feed(spark, data_dir))


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently delivered record for each booking, with all its columns."""
    return last_per_key(
        _read_feed(spark, data_dir), ["booking_id"], ["delivered_at", "feed_id"]
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each row's surrogate stay key and a legacy key that treats null as empty string."""
    with_keys = _read_feed(spark, data_dir).select(
        "feed_id",
        surrogate_key(*STAY_FIELDS).alias("stay_key"),
        surrogate_key(*STAY_FIELDS, null_as="").alias("legacy_key"),
    )
    return with_keys.distinct()


def intervals_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the day, month and year boundaries crossed between booking and check-in."""
    booking_date = to_utc_date("event_timestamp")
    lead_times = [
        count_unit_boundaries(booking_date, "check_in_date", unit)
        .cast("int")
        .alias(f"lead_{unit}s")
        for unit in ("day", "month", "year")
    ]
    return _read_feed(spark, data_dir).select("feed_id", *lead_times).distinct()


def price_buckets(
    spark: SparkSession,
    data_dir: str,
    low: int = 60,
    high: int = 1200,
    num_buckets: int = 12,
) -> DataFrame:
    """Build a price histogram with separate underflow, overflow and null buckets."""
    bucket = width_bucket("total_price_usd", low, high, num_buckets).alias("bucket")
    return (
        _read_feed(spark, data_dir)
        .groupBy(bucket)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(total_price_usd) AS min_price"),
            F.expr("max(total_price_usd) AS max_price"),
        )
    )


def pivot_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each hotel's row counts by payment method, for the accepted methods and gift cards."""
    counts = pivot_columns("payment_method", [*PAYMENT_METHODS, "gift_card"])
    return _read_feed(spark, data_dir).groupBy("hotel_name").agg(*counts)


def group_by_leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and total price per country, room type and payment method."""
    feed = _read_feed(spark, data_dir)
    projected = feed.select("country", "room_type", "payment_method", "total_price_usd")
    return group_by_first_columns(projected, 3).agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(total_price_usd) AS total_price")
    )


def pivot_discovered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot row counts per room type on the feed's countries and return them in long format."""
    wide, values = pivot_on_distinct_values(
        _read_feed(spark, data_dir), ["room_type"], "country"
    )
    column_names = wide.columns[1:]
    rows = [
        (position, name, values[name]) for position, name in enumerate(column_names, 1)
    ]
    lookup = create_small_dataframe(
        spark, rows, "position INT, column_name STRING, value STRING"
    )
    cells = wide.select(
        "room_type", F.posexplode(F.array(*column_names).cast("array<bigint>"))
    )
    joined = cells.join(lookup, F.col("pos") + 1 == F.col("position"))
    return joined.selectExpr("room_type", *lookup.columns, "col AS n_rows")


def find_country_mismatches(feed: DataFrame, seed_path: str) -> DataFrame:
    """Return feed rows whose country differs from their hotel's country in the CSV catalogue.

    Hotel names that are missing or duplicated in the catalogue cannot be checked; their rows pass.
    """
    seed = read_seed(feed.sparkSession, seed_path, CATALOGUE_TYPES, infer=False)
    unique_names = (
        seed.groupBy("hotel_name").agg(F.count("*").alias("n")).filter("n = 1")
    )
    hotels = seed.join(unique_names, "hotel_name", "semi").withColumnRenamed(
        "country", "expected"
    )
    joined = feed.selectExpr("feed_id", "hotel_name", "country AS actual").join(
        broadcast_if_small(hotels, seed.count(), _KEYS_PER_HOTEL), "hotel_name"
    )
    mismatches = ColumnsEqual("actual", "expected").failing_rows(joined)
    return mismatches.select(
        "feed_id",
        "hotel_no",
        "hotel_name",
        "latitude",
        "longitude",
        "actual",
        "expected",
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_feed")
