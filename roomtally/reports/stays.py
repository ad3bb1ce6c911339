"""Reports on the bookings table: occupancy, unique guests and the most booked hotel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.times import to_utc_date
from roomtally.operators.lookups import get_single_value, get_value_counts
from roomtally.operators.union import union_all
from roomtally.plans.staging import stg_bookings
from roomtally.sources.inputs import read_table

# Log2 of the HyperLogLog (HLL) sketch's bucket count, for a standard error of about 0.8%.
SKETCH_BUCKET_BITS = 14


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rooms sold and revenue per hotel and night, splitting prices evenly across nights."""
    stays = stg_bookings(spark, data_dir).filter("nights > 0")
    with_rate = stays.withColumn(
        "rate", F.expr("CAST(total_price_usd AS DOUBLE) / nights")
    )
    nights = with_rate.withColumn("offset", F.expr("explode(sequence(0, nights - 1))"))
    return nights.groupBy(
        "hotel_name", "country", F.expr("check_in_date + offset AS night")
    ).agg(F.expr("count(*) AS rooms"), F.expr("sum(rate) AS revenue"))


def approx_unique_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and estimate distinct guests per hotel, per country and overall.

    Bookings are scanned once into a fixed-size HLL sketch per hotel; rollups merge the sketches.
    """
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BUCKET_BITS)
    hotel_sketches = (
        stg_bookings(spark, data_dir)
        .groupBy("country", "hotel_name")
        .agg(F.count("*").alias("bookings"), sketch.alias("guests"))
    )
    aggregates = [
        F.expr("zeroifnull(sum(bookings)) AS bookings"),
        F.expr("hll_sketch_estimate(hll_union_agg(guests)) AS unique_guests"),
    ]
    keys_by_level = {
        "hotel": ["country", "hotel_name"],
        "country": ["country"],
        "all": [],
    }
    rollups = (
        hotel_sketches.groupBy(*keys).agg(*aggregates).withColumn("level", F.lit(level))
        for level, keys in keys_by_level.items()
    )
    return union_all(rollups, fill_missing=True).select(
        "level", "country", "hotel_name", "bookings", "unique_guests"
    )


def single_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most booked hotel's daily bookings, with the top hotel by penthouse bookings."""
    bookings = read_table(spark, data_dir, "bookings")

    def get_top_hotel(where: str | None = None) -> str:
        return get_single_value(
            get_value_counts(bookings, "hotel_name", where=where, limit=1), "none"
        )

    top_hotel = get_top_hotel()
    top_penthouse_hotel = get_top_hotel("room_type = 'Penthouse'")
    return (
        bookings.filter(F.col("hotel_name") == top_hotel)
        .groupBy(to_utc_date("event_timestamp").alias("booking_day"))
        .agg(
            F.count("*").alias("bookings"),
            F.lit(top_hotel).alias("top_hotel"),
            F.lit(top_penthouse_hotel).alias("top_penthouse_hotel"),
        )
    )
