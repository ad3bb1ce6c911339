"""Publishing stored bookings as booking events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.session import scratch_dir
from roomtally.sources.inputs import read_table
from roomtally.sources.messages import Topic
from roomtally.streaming.events import BAD_FIELDS, EVENT_FIELDS, JSON_FORMAT


def encode_bookings(bookings: DataFrame) -> DataFrame:
    """Validate and serialize raw bookings, returning ``accepted``, ``bad_fields`` and ``payload``.

    Whitespace and case are not normalized. Rejected bookings have a null payload.
    """
    column_mapping = {"event_timestamp": "timestamp", "country": "country_of_user"}
    renamed = bookings.withColumnsRenamed(column_mapping)
    is_valid = F.col("bad_fields") == ""
    payload = F.to_json(F.struct(*EVENT_FIELDS), JSON_FORMAT)
    return renamed.withColumn("bad_fields", F.expr(BAD_FIELDS)).select(
        "booking_id",
        is_valid.alias("accepted"),
        "bad_fields",
        F.when(is_valid, payload).alias("payload"),
    )


def publish(bookings: DataFrame, destination: Topic | str) -> DataFrame:
    """Publish valid bookings to a topic or directory and return all validation results.

    Directory output is appended as text files with one message per line, the format that
    ``stream_message_files`` reads.
    """
    encoded = encode_bookings(bookings)
    payloads = encoded.filter("accepted").select("payload")
    if isinstance(destination, Topic):
        destination.send(payloads)
    else:
        payloads.write.mode("append").text(destination)
    return encoded


def publish_booking_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish input bookings to the ``output`` directory and return their validation results."""
    return publish(
        read_table(spark, data_dir, "bookings"), output or scratch_dir(spark)
    )
