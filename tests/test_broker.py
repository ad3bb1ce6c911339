"""Tests for publishing to and consuming from a topic, using a file-backed fake Kafka broker."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from roomtally.cli import main
from roomtally.sources.messages import Topic
from roomtally.streaming.analytics import ANALYTICS, COUNTERS
from roomtally.streaming.publishing import publish
from tests.records import booking
from tests.support import assert_rows, create_dataframe, create_table_dataframe


@pytest.fixture(autouse=True)
def stand_in_connector(spark, monkeypatch):
    """Register a fake Kafka connector with the real connector's options and columns.

    The bootstrap servers option points to a directory with one file per topic. The classes are
    nested so that they are pickled by value for Spark's Python workers.
    """

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, path):
            self.path = path

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            values = self.path.read_bytes().splitlines()
            now = datetime.now(UTC)
            records = [(value, 0, offset, now) for offset, value in enumerate(values)]
            return iter(records[start["next"] :]), {"next": len(values)}

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, path):
            self.path = path

        def write(self, rows):
            with self.path.open("a") as topic_file:
                topic_file.writelines(f"{row.value}\n" for row in rows)
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "topic_files"

        def schema(self):
            return "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(
                Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
            )

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(
                Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
            )

    def activate_and_send(topic, texts, original_send=Topic.send):
        """Set the thread's active session first; Spark needs it to resolve Python data sources."""
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        original_send(topic, texts)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(Topic, "send", activate_and_send)
    monkeypatch.setattr(
        "roomtally.sources.messages.CONNECTOR", FakeKafkaDataSource.name()
    )


def test_counts_published_bookings_and_routes_invalid_messages_to_dlq(spark, tmp_path):
    topic = Topic(str(tmp_path), "booking-events")
    output_dir = str(tmp_path / "out")
    publish(
        create_table_dataframe(
            spark, "bookings", [booking("b1"), booking("refund", "-1")]
        ),
        topic,
    )
    topic.send(create_dataframe(spark, "text STRING", ("not JSON",)))

    main(
        [
            "services",
            "--servers",
            topic.servers,
            "--output",
            output_dir,
            "--only",
            ANALYTICS.name,
        ]
    )

    assert_rows(
        ANALYTICS.tables(spark, output_dir).read(COUNTERS), [("Harbour Inn", 1, 100.0)]
    )
    envelope = json.loads((tmp_path / "booking-events-dlq").read_text())
    assert list(envelope) == ["original_event", "error", "consumer", "failed_at"]
    assert (envelope["original_event"], envelope["consumer"]) == (
        "not JSON",
        ANALYTICS.name,
    )
