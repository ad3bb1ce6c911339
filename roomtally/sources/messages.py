"""Booking message sources, all using the schema of the ``booking_events`` table.

The Kafka functions require Spark's ``spark-sql-kafka-0-10`` connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.session import shuffle_partitions
from roomtally.sources.inputs import read_table, stream_table

CONNECTOR = "kafka"

# Message IDs encode both offset and partition, which limits the number of partitions per topic.
MAX_TOPIC_PARTITIONS = 65_536


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``booking_events`` from ``data_dir``, repartitioned for decoding if needed."""
    messages = read_table(spark, data_dir, "booking_events")
    return _repartition_for_decoding(messages, stored=messages)


def stream_log(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    table: str = "booking_events",
) -> DataFrame:
    """Stream the message log from ``data_dir``, repartitioned for decoding if needed.

    By default a micro-batch includes all new files, so their order does not matter. Set
    ``files_per_batch`` only if the files were written in log order.
    """
    messages = stream_table(spark, data_dir, table, files_per_batch)
    return _repartition_for_decoding(
        messages, stored=read_table(spark, data_dir, table)
    )


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. ``options`` are passed through to the connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The topic's messages, from the earliest on for a query without saved progress."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Allow a hot Kafka partition to be split across several tasks.
            "minPartitions": shuffle_partitions(spark),
            **self.options,
        }
        return records_to_log(
            spark.readStream.format(CONNECTOR).options(**options).load()
        )

    def send(self, payloads: DataFrame) -> None:
        """Publish the single string column of ``payloads`` with at-least-once delivery."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        payloads.toDF("value").write.format(CONNECTOR).options(**options).mode(
            "append"
        ).save()


def records_to_log(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message log schema. Invalid UTF-8 yields a null payload."""
    return records.selectExpr(
        f"offset * {MAX_TOPIC_PARTITIONS} + partition AS message_id",
        "CAST(partition AS BIGINT) AS topic_partition",
        "offset AS topic_offset",
        "timestamp AS received_at",
        "try_validate_utf8(CAST(value AS STRING)) AS payload",
    )


def stream_message_files(spark: SparkSession, directory: str) -> DataFrame:
    """Stream text files, one message per line, using the modification time as ``received_at``.

    IDs increase monotonically within a file. Each task numbers its lines from a hash of the file
    path plus the byte offset of its split; a split never has more lines than bytes.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def assign_message_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        line_counts: dict[int, int] = {}
        for batch in batches:
            base_ids = batch["message_id"].to_numpy()
            ids = base_ids.copy()
            for base_id in np.unique(base_ids).tolist():
                indices = np.flatnonzero(base_ids == base_id)
                offset = line_counts.get(base_id, 0)
                ids[indices] += offset + np.arange(len(indices))
                line_counts[base_id] = offset + len(indices)
            yield batch.set_column(0, "message_id", pa.array(ids))

    messages = spark.readStream.text(directory).selectExpr(
        "shiftright(xxhash64(_metadata.file_path), 1) + _metadata.file_block_start AS message_id",
        "CAST(NULL AS BIGINT) AS topic_partition",
        "CAST(NULL AS BIGINT) AS topic_offset",
        "_metadata.file_modification_time AS received_at",
        "value AS payload",
    )
    return messages.mapInArrow(assign_message_ids, messages.schema)


def _repartition_for_decoding(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Repartition the log if it has too few row groups to keep most cores busy during decoding."""
    num_cores = stored.sparkSession.sparkContext.defaultParallelism
    num_tasks = stored.rdd.getNumPartitions()
    if num_cores / 2 < num_tasks <= 2 * num_cores:
        # Files are split by size, but one task reads a whole row group, so partitions may be empty.
        num_tasks = stored.select(F.spark_partition_id()).distinct().count()
    return (
        messages.repartition(num_cores, "message_id")
        if num_tasks <= num_cores / 2
        else messages
    )
