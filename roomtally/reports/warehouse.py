"""Reports on the streaming warehouse and its source event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.times import to_utc_date
from roomtally.operators.ordered import with_row_number
from roomtally.operators.union import union_all
from roomtally.plans.staging import stg_bookings
from roomtally.session import checkpoint
from roomtally.sources.messages import read_log
from roomtally.sources.store import Snapshot
from roomtally.streaming.events import decode_messages, invalid_messages
from roomtally.streaming.warehouse import (
    BOOKINGS,
    COUNTRY_STATS,
    HOTEL_STATS,
    PAYMENT_STATS,
    WAREHOUSE,
    extract_bookings_from_log,
)

TOP_COUNTRY_DAYS = 10
PRICE_TOLERANCE_USD = 0.005


def summarise_warehouse(snapshot: Snapshot) -> DataFrame:
    """Summarise the warehouse in four sections of numbered rows, keeping stats at daily grain.

    ``total`` counts all bookings, ``hotels`` is ordered by revenue, ``payments`` is ordered by
    booking count, and ``countries`` holds the top ten country-day rows by booking count.
    """

    def build_section(section: str, table: str, label_column: str) -> DataFrame:
        return snapshot.read(table).selectExpr(
            f"'{section}' AS section",
            "stat_date",
            f"{label_column} AS label",
            "booking_count AS bookings",
            "total_revenue AS revenue",
            "booking_count AS measure",
        )

    order = [F.desc("measure"), "stat_date", "label"]
    hotels = snapshot.read(HOTEL_STATS).selectExpr(
        "'hotels' AS section",
        "stat_date",
        "hotel_name AS label",
        "total_bookings AS bookings",
        "total_revenue AS revenue",
        "avg_price",
        "round(total_revenue, 2) AS measure",
    )
    sections = [
        snapshot.read(BOOKINGS).selectExpr(
            "'total' AS section", "count(*) AS bookings"
        ),
        hotels,
        build_section("payments", PAYMENT_STATS, "payment_method"),
        build_section("countries", COUNTRY_STATS, "country")
        .orderBy(*order)
        .limit(TOP_COUNTRY_DAYS),
    ]
    summary = checkpoint(union_all(sections, fill_missing=True))
    return with_row_number(summary, order, keys=["section"]).selectExpr(
        "section", "position", "stat_date", "label", "bookings", "revenue", "avg_price"
    )


def reconcile_prices(stream_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return bookings missing from either side or whose prices differ by more than half a cent."""
    stream_prices = stream_df.selectExpr(
        "booking_id", "total_price_usd AS stream_price"
    )
    batch_prices = batch_df.selectExpr("booking_id", "total_price_usd AS batch_price")
    finding_expr = f"""
        CASE WHEN batch_price IS NULL THEN 'only_stream'
             WHEN stream_price IS NULL THEN 'only_batch'
             WHEN abs(stream_price - batch_price) > {PRICE_TOLERANCE_USD} THEN 'price_differs'
        END AS finding
    """
    joined = stream_prices.join(batch_prices, "booking_id", "full_outer")
    findings = joined.selectExpr(
        "booking_id", finding_expr, "stream_price", "batch_price"
    )
    return findings.filter("finding IS NOT NULL")


def warehouse_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load unprocessed log messages into the warehouse at ``output`` and summarise it."""
    return summarise_warehouse(WAREHOUSE.catch_up(spark, data_dir, output))


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies between bookings extracted from the event log and the batch table."""
    stream_df = extract_bookings_from_log(
        read_log(spark, data_dir), ["total_price_usd"]
    )
    return reconcile_prices(stream_df, stg_bookings(spark, data_dir))


def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid messages per day and failing field, so that producers know what to fix.

    A message is counted once per invalid field, or under ``payload`` if it is not a JSON object.
    """
    invalid = invalid_messages(decode_messages(read_log(spark, data_dir)))
    cause = F.expr("explode(split(coalesce(bad_fields, 'payload'), ',')) AS cause")
    causes = invalid.select(
        to_utc_date("received_at").alias("received_day"), cause, "message_id"
    )
    return causes.groupBy("received_day", "cause").agg(
        F.expr("count(*) AS messages"), F.expr("min(message_id) AS example_message_id")
    )
