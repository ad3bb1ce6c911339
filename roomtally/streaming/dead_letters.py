"""Dead-letter records for messages that a service could not process."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.streaming.events import JSON_FORMAT, invalid_messages

DEAD_LETTERS = "dead_letters"

ENVELOPE_SCHEMA = (
    "original_event STRING, error STRING, consumer STRING, failed_at TIMESTAMP"
)


def dead_letters(decoded: DataFrame, consumers: Sequence[str]) -> DataFrame:
    """Build a JSON ``envelope`` per failed message and consumer. Requires ``handled_at``."""
    failures = invalid_messages(decoded).withColumn(
        "consumer", F.explode(F.lit(list(consumers)))
    )
    envelope = F.expr(
        "struct(payload AS original_event, error, consumer, handled_at AS failed_at)"
    )
    return failures.select(
        "message_id",
        "received_at",
        "bad_fields",
        F.to_json(envelope, JSON_FORMAT).alias("envelope"),
    )


def parse_envelopes(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse dead-letter envelopes into top-level columns, passing through ``extra_cols``."""
    parsed = df.withColumn(
        "envelope", F.from_json("envelope", ENVELOPE_SCHEMA, JSON_FORMAT)
    )
    return parsed.selectExpr(
        "message_id",
        "envelope.consumer",
        "envelope.original_event",
        "bad_fields",
        "envelope.error",
        "envelope.failed_at",
        *extra_cols,
    )
