"""Reports on the hotel page web log. Delivery is at-least-once, so visits are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.geo import UNITS_PER_MILE, haversine_distance
from roomtally.functions.urls import url_host, url_parameter, url_path
from roomtally.plans.staging import stg_ad_clicks, stg_bookings
from roomtally.sources.inputs import read_table

CAMPAIGN_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign", "ref")


def url_host_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host and path from each visit's landing and referrer URLs."""
    url_parts = read_table(spark, data_dir, "landing_visits").select(
        "visit_id",
        url_host("landing_url").alias("landing_host"),
        url_path("landing_url").alias("landing_path"),
        url_host("referrer_url").alias("referrer_host"),
        url_path("referrer_url").alias("referrer_path"),
    )
    return url_parts.distinct()


def url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the campaign parameters from each visit's landing URL."""
    params = [
        url_parameter("landing_url", name).alias(name) for name in CAMPAIGN_PARAMETERS
    ]
    return (
        read_table(spark, data_dir, "landing_visits")
        .select("visit_id", *params)
        .distinct()
    )


def visitor_hotel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's distance to the viewed hotel; null if either location is unknown."""
    visits = read_table(spark, data_dir, "landing_visits")
    visitor_locations = visits.select(
        "visit_id", "hotel_no", "latitude", "longitude"
    ).distinct()
    hotels = read_table(spark, data_dir, "hotels").selectExpr(
        "hotel_no", "latitude AS hotel_latitude", "longitude AS hotel_longitude"
    )
    miles = haversine_distance(
        "latitude", "longitude", "hotel_latitude", "hotel_longitude"
    )
    return (
        visitor_locations.join(hotels, "hotel_no", "left")
        .select("visit_id", "hotel_no", miles.alias("miles"))
        .withColumn("km", F.col("miles") * UNITS_PER_MILE["km"])
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, distinct clicks, distinct bookings and revenue per source and campaign.

    Visits are rolled up in one pass: by click, then by booking, then by campaign. Unpaid visits
    and unconverted clicks are pre-aggregated before the joins to avoid skew.
    """
    campaign_keys = ["utm_source", "utm_campaign"]
    params = [url_parameter("landing_url", name).alias(name) for name in campaign_keys]
    visits = read_table(spark, data_dir, "landing_visits").select(
        "visit_id", "click_id", *params
    )
    clicks = stg_ad_clicks(spark, data_dir).selectExpr(
        "click_id", "booking_id", "true AS is_known"
    )
    prices = stg_bookings(spark, data_dir).select("booking_id", "total_price_usd")

    per_click = (
        visits.distinct()
        .groupBy(*campaign_keys, "click_id")
        .agg(F.expr("count(*) AS visits"))
    )
    per_booking = (
        per_click.join(clicks, "click_id", "left")
        .groupBy(*campaign_keys, "booking_id")
        .agg(F.expr("sum(visits) AS visits"), F.expr("count(is_known) AS clicks"))
    )
    return (
        per_booking.join(prices, "booking_id", "left")
        .groupBy(*campaign_keys)
        .agg(
            F.expr("sum(visits) AS visits"),
            F.expr("sum(clicks) AS clicks"),
            F.expr("count(total_price_usd) AS bookings"),
            F.expr("zeroifnull(sum(total_price_usd)) AS revenue"),
        )
    )
