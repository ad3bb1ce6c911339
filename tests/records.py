"""Factories for input table records with overridable defaults. All names and IDs are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import SparkSession

from roomtally.plans.staging import RawTables
from tests.support import NOON, Record, at, create_table_dataframe


def booking(
    booking_id: str | None, price: str | None = "100", **changes: Any
) -> Record:
    return {
        "booking_id": booking_id,
        "event_timestamp": NOON,
        "user_id": "guest",
        "hotel_name": "Harbour Inn",
        "room_type": "Standard",
        "check_in_date": date(2024, 2, 1),
        "check_out_date": date(2024, 2, 3),
        "total_price_usd": price and Decimal(price),
        "payment_method": "paypal",
        "country": "Norland",
        "loaded_at": NOON,
    } | changes


def impression(impression_id: str | None, bid: str = "1", **changes: Any) -> Record:
    return {
        "impression_id": impression_id,
        "event_timestamp": NOON,
        "partner_id": "P1",
        "partner_name": "Adwise",
        "placement": "map_pin",
        "hotel_name": "Harbour Inn",
        "country": "Norland",
        "bid_amount_usd": Decimal(bid),
        "loaded_at": NOON,
    } | changes


def click(
    click_id: str, impression_id: str, booking_id: str | None = None, **changes: Any
) -> Record:
    return {
        "click_id": click_id,
        "impression_id": impression_id,
        "event_timestamp": at(seconds=10),
        "user_id": "guest",
        "booking_id": booking_id,
        "loaded_at": NOON,
    } | changes


def event(booking_id: Any = "b1", **changes: Any) -> Record:
    return {
        "booking_id": booking_id,
        "timestamp": "2024-01-10T12:00:00Z",
        "user_id": "guest",
        "hotel_name": "Harbour Inn",
        "room_type": "Standard",
        "check_in_date": "2024-02-01",
        "check_out_date": "2024-02-03",
        "total_price_usd": 100.0,
        "payment_method": "paypal",
        "country_of_user": "Norland",
    } | changes


def message(
    message_id: int, received_at: datetime, payload: Record | str | None
) -> Record:
    return {
        "message_id": message_id,
        "topic_partition": 0,
        "topic_offset": message_id,
        "received_at": received_at,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def raw_tables(
    spark: SparkSession,
    bookings: Iterable[Record] = (),
    impressions: Iterable[Record] = (),
    clicks: Iterable[Record] = (),
) -> RawTables:
    records = {"bookings": bookings, "ad_impressions": impressions, "ad_clicks": clicks}
    return RawTables.of(
        lambda table: create_table_dataframe(spark, table, records[table])
    )
