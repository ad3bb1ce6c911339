"""Extracts of the raw tables, formatted for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.text import slugify
from roomtally.operators.columns import select_except
from roomtally.operators.spines import generate_series
from roomtally.operators.union import union_tables
from roomtally.sources.catalog import tables_by_pattern
from roomtally.sources.inputs import read_table


def select_except_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop internal columns from raw impressions and rename the rest to avoid collisions in joins.

    The list of internal columns is shared across tables, so some may not exist in this one.
    """
    internal_columns = ["LOADED_AT", "Partner_Name", "no_such_column"]
    impressions = read_table(spark, data_dir, "ad_impressions")
    return select_except(impressions, internal_columns, prefix="ad_", suffix="_raw")


def slugify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertised hotel name with its slug and impression count."""
    return (
        read_table(spark, data_dir, "ad_impressions")
        .groupBy("hotel_name")
        .agg(slugify("hotel_name").alias("slug"), F.count("*").alias("n_rows"))
    )


def number_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate consecutive integers from 1 to the number of impressions."""
    return generate_series(spark, read_table(spark, data_dir, "ad_impressions").count())


def union_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bookings, feed rows and clicks that have an event timestamp."""
    table_names = ("bookings", "booking_feed", "ad_clicks")
    return union_tables(
        {name: read_table(spark, data_dir, name) for name in table_names},
        exclude=["LOADED_AT", "Delivered_At", "FEED_ID"],
        column_types={"total_price_usd": "double"},
        where="event_timestamp IS NOT NULL",
    )


def union_click_logs(spark: SparkSession, schema: str) -> DataFrame:
    """Union a catalog schema's non-backup ``click_log`` tables, tagging rows with their source."""
    tables = tables_by_pattern(spark, schema, "CLICK_LOG%", exclude="%backup")
    return union_tables(
        {name.rpartition(".")[2]: table for name, table in tables.items()}
    )
