"""Repair and replay of the warehouse's dead letters.

Two producer errors can be fixed unambiguously: incorrectly cased field names and quoted prices.
Repaired messages go through the warehouse's normal ingestion path, so none is counted twice.
"""

from __future__ import annotations

import string
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.session import checkpoint
from roomtally.sources.store import TableStore, Update
from roomtally.streaming.dead_letters import DEAD_LETTERS, parse_envelopes
from roomtally.streaming.events import (
    PRICE,
    STRING_MARKER,
    decode_messages,
    valid_events,
)
from roomtally.streaming.service import Batch
from roomtally.streaming.warehouse import (
    STATISTICS,
    WAREHOUSE,
    add_bookings,
    find_new_bookings,
)

REPLAYED = "replayed_letters"


def repair_field(name: Column, value: Column) -> tuple[Column, Column]:
    """Lowercase ASCII letters in the field name and unquote a price in plain decimal notation."""
    lower_name = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    is_quoted_price = (lower_name == STRING_MARKER + PRICE) & value.rlike(
        rf"\A[{STRING_MARKER}]\d+(\.\d+)?\z"
    )
    return lower_name, F.when(is_quoted_price, F.substr(value, F.lit(2))).otherwise(
        value
    )


def replay_dead_letters(update: Update) -> None:
    """Repair and re-ingest dead letters. The warehouse service must not run concurrently.

    Messages that are now valid move to ``replayed_letters`` with the outcome ``inserted`` or
    ``duplicate``. The rest remain in the dead-letter table.
    """
    dead_letters_df = update.read(DEAD_LETTERS)
    messages = parse_envelopes(dead_letters_df, "received_at").selectExpr(
        "message_id", "received_at", "original_event AS payload", "now() AS handled_at"
    )
    repaired = checkpoint(valid_events(decode_messages(messages, repair_field)))
    count = repaired.count()
    clock_us = update.notes.get("clock_us", 0)
    if not count and REPLAYED in update:
        return
    with ExitStack() as cleanup:
        new_bookings = find_new_bookings(
            Batch(repaired, count, clock_us, clock_us, cleanup), update
        )
        add_bookings(new_bookings, update, STATISTICS)
        inserted = new_bookings.selectExpr("message_id", "'inserted' AS outcome")
        outcomes = repaired.join(inserted, "message_id", "left").fillna(
            {"outcome": "duplicate"}
        )
        output_cols = ["message_id", "outcome", "booking_id", "hotel_name", PRICE]
        update.append(REPLAYED, outcomes.select(*output_cols))
    update.replace(
        DEAD_LETTERS, dead_letters_df.join(repaired, "message_id", "left_anti")
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the warehouse on available messages, replay dead letters and return their outcomes."""
    store = TableStore(spark, WAREHOUSE.catch_up(spark, data_dir, output).location)
    with store.update() as update:
        replay_dead_letters(update)
    still_invalid = store.read(DEAD_LETTERS).selectExpr(
        "message_id", "'still_invalid' AS outcome"
    )
    return store.read(REPLAYED).unionByName(still_invalid, allowMissingColumns=True)
