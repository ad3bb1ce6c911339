"""Services that apply a user-supplied Python handler to each event.

Retrying a failed batch recovers from executor loss, but a poison message would fail every retry.
Identifying that message requires per-message error handling, so the handler runs inside the Spark
tasks and any message that it fails on is dead-lettered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roomtally.sources.store import Snapshot, Update
from roomtally.streaming.dead_letters import DEAD_LETTERS, parse_envelopes
from roomtally.streaming.events import EVENT_COLUMNS, decode_messages
from roomtally.streaming.service import Batch, Service

RESULTS = "results"

Handler = Callable[[Mapping[str, Any]], Mapping[str, Any]]


def build_handler_service(
    name: str,
    handler: Handler,
    result_ddl: str,
    columns: Sequence[str] = EVENT_COLUMNS,
    retryable_errors: tuple[type[Exception], ...] = (OSError, MemoryError),
) -> Service:
    """Build a service that applies ``handler`` to each valid event and appends to ``results``.

    The handler receives the event's ``columns`` and returns the fields of ``result_ddl``. If it
    raises or its result does not match the schema, the message is dead-lettered with that error.
    ``retryable_errors`` are transient and unrelated to the message, so they fail the task instead
    to trigger a retry.
    """
    result_type = StructType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def apply_handler(events: pa.Array, errors: pa.Array) -> pa.Array:
        errors = errors.to_pylist()
        results = [None] * len(events)
        for i, event in enumerate(events.to_pylist()):
            try:
                if errors[i] is None:
                    results[i] = pa.scalar(handler(event), arrow_type)
            except retryable_errors:
                raise
            except Exception as exc:
                errors[i] = str(exc) or type(exc).__name__
        fields = [pa.array(results, arrow_type), pa.array(errors, pa.string())]
        return pa.StructArray.from_arrays(fields, ["result", "error"])

    def prepare(decoded: DataFrame) -> DataFrame:
        outcome_type = StructType().add("result", result_type).add("error", "string")
        # A handler may have side effects, so the optimizer must not duplicate the UDF call.
        handler_udf = F.arrow_udf(apply_handler, outcome_type).asNondeterministic()
        handled = decoded.withColumn(
            "outcome", handler_udf(F.struct(*columns), "error")
        )
        return handled.drop("error").select("*", "outcome.*").drop("outcome")

    def store_results(batch: Batch, update: Update) -> int:
        update.append(
            RESULTS, batch.events.select("message_id", "booking_id", "result.*")
        )
        return batch.size

    required_cols = tuple(dict.fromkeys(["booking_id", *columns]))
    return Service(name, store_results, required_cols, prepare=prepare)


def message_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each message's outcome: ``processed`` (with its result), ``failed`` or ``invalid``."""
    results = snapshot.read(RESULTS)
    dead_letters_df = parse_envelopes(snapshot.read(DEAD_LETTERS))
    rejected = dead_letters_df.selectExpr(
        "message_id", "original_event AS payload", "error AS cause"
    )
    failures = decode_messages(rejected).selectExpr(
        "message_id",
        "IF(error IS NULL, 'failed', 'invalid') AS outcome",
        "IF(error IS NULL, booking_id, NULL) AS booking_id",
        "payload AS original_event",
        "cause AS error",
    )
    processed = results.selectExpr(
        "message_id", "'processed' AS outcome", *results.columns[1:]
    )
    return processed.unionByName(failures, allowMissingColumns=True)


def lead_time_service() -> Service:
    """Build the service that records the number of days between booking and check-in."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    offset_pattern = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
    date_regex = re.compile(date_pattern, re.ASCII)
    timestamp_regex = re.compile(
        rf"{date_pattern}T(?!24)\d\d:\d\d:\d\d(\.\d{{1,6}})?({offset_pattern})?",
        re.ASCII,
    )

    def compute_lead_days(event: Mapping[str, Any]) -> dict[str, int]:
        if not timestamp_regex.fullmatch(event["event_timestamp"]):
            raise ValueError(f"unreadable event time {event['event_timestamp']!r}")
        if not date_regex.fullmatch(event["check_in_date"]):
            raise ValueError(f"unreadable check-in date {event['check_in_date']!r}")
        booked_at = datetime.fromisoformat(event["event_timestamp"])
        since_year_one = booked_at.replace(tzinfo=None) - datetime.min
        utc_ordinal = 1 + (since_year_one - (booked_at.utcoffset() or timedelta())).days
        return {
            "lead_days": date.fromisoformat(event["check_in_date"]).toordinal()
            - utc_ordinal
        }

    columns = ("event_timestamp", "check_in_date")
    return build_handler_service(
        "lead-time-service", compute_lead_days, "lead_days INT", columns
    )


def stream_handler_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the lead-time service on all available messages and return each message's outcome."""
    return message_outcomes(lead_time_service().catch_up(spark, data_dir, output))
