"""Declared schemas of the input tables. A column marked NOT NULL is required by the loaders."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

# Allowed room types and payment methods for a booking.
ROOM_TYPES = ("Standard", "Deluxe", "Suite")
PAYMENT_METHODS = ("credit_card", "paypal", "debit_card")

PRIMARY_KEYS = {
    "bookings": "booking_id",
    "ad_impressions": "impression_id",
    "ad_clicks": "click_id",
}

TABLES = {
    "bookings": """
        booking_id STRING NOT NULL,
        event_timestamp TIMESTAMP NOT NULL,
        user_id STRING NOT NULL,
        hotel_name STRING NOT NULL,
        room_type STRING NOT NULL,
        check_in_date DATE NOT NULL,
        check_out_date DATE NOT NULL,
        total_price_usd DECIMAL(10, 2) NOT NULL,
        payment_method STRING NOT NULL,
        country STRING NOT NULL,
        loaded_at TIMESTAMP
    """,
    "ad_impressions": """
        impression_id STRING NOT NULL,
        event_timestamp TIMESTAMP NOT NULL,
        partner_id STRING NOT NULL,
        partner_name STRING NOT NULL,
        placement STRING NOT NULL,
        hotel_name STRING NOT NULL,
        country STRING NOT NULL,
        bid_amount_usd DECIMAL(10, 4) NOT NULL,
        loaded_at TIMESTAMP
    """,
    "ad_clicks": """
        click_id STRING NOT NULL,
        impression_id STRING NOT NULL,
        event_timestamp TIMESTAMP NOT NULL,
        user_id STRING NOT NULL,
        booking_id STRING,
        loaded_at TIMESTAMP
    """,
    "booking_events": """
        message_id BIGINT NOT NULL,
        topic_partition BIGINT NOT NULL,
        topic_offset BIGINT NOT NULL,
        received_at TIMESTAMP NOT NULL,
        payload STRING
    """,
    "booking_feed": """
        feed_id BIGINT NOT NULL,
        delivered_at TIMESTAMP NOT NULL,
        booking_id STRING,
        event_timestamp TIMESTAMP,
        user_id STRING,
        hotel_name STRING,
        room_type STRING,
        check_in_date DATE,
        check_out_date DATE,
        total_price_usd DECIMAL(10, 2),
        payment_method STRING,
        country STRING
    """,
    "ad_feed_lines": """
        line_id BIGINT NOT NULL,
        feed STRING NOT NULL,
        file_name STRING NOT NULL,
        delivered_at TIMESTAMP NOT NULL,
        line STRING
    """,
    "landing_visits": """
        visit_id BIGINT NOT NULL,
        visited_at TIMESTAMP NOT NULL,
        click_id STRING,
        hotel_no BIGINT,
        landing_url STRING,
        referrer_url STRING,
        latitude DOUBLE,
        longitude DOUBLE
    """,
    "partner_charges": """
        charge_id BIGINT NOT NULL,
        partner_id STRING,
        charge_date DATE,
        billed_impressions BIGINT,
        media_cost_usd DECIMAL(12, 2),
        service_fee_usd DECIMAL(12, 2),
        tax_usd DECIMAL(12, 2),
        credit_usd DECIMAL(12, 2),
        is_final BOOLEAN
    """,
    "hotels": """
        hotel_no BIGINT NOT NULL,
        hotel_name STRING NOT NULL,
        country STRING NOT NULL,
        latitude DOUBLE,
        longitude DOUBLE
    """,
}

# The message log with consumer batch numbers, and a second raw layer with its subsequent feeds.
TABLES["batched_events"] = f"{TABLES['booking_events']}, batch_no INT NOT NULL"
TABLES |= {f"vetted_{name}": TABLES[name] for name in PRIMARY_KEYS}
TABLES |= {f"next_{name}": TABLES[name] for name in ("booking_feed", "ad_feed_lines")}


@cache
def declared_schema(table: str) -> StructType:
    """Return the expected schema of an input table."""
    return StructType.fromDDL(TABLES[table])
