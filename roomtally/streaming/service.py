"""Shared booking log consumer logic: decoding, dead-letter routing, processing and metrics.

Services keep their state in tables and process each micro-batch with ordinary DataFrame operators.
Spark's keyed state store would send all messages for a key through one task, and the keys are
skewed: a single test booking or agency user can account for much of the log.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtally.session import run_concurrently, scratch_dir
from roomtally.sources.messages import Topic, stream_log
from roomtally.sources.store import Snapshot, TableStore, Update
from roomtally.streaming.dead_letters import DEAD_LETTERS, dead_letters
from roomtally.streaming.events import EVENT_COLUMNS, decode_messages, valid_events
from roomtally.streaming.sinks import start_update_query

logger = logging.getLogger(__name__)

# Batch caches only live for seconds, so skip compression and let Spark coalesce their partitions.
# Each stream runs in a cloned session, so these settings do not affect other sessions.
CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class ServiceMetrics(NamedTuple):
    """Cumulative message counts for a service, by outcome."""

    messages: int = 0
    dead_letters: int = 0
    processed: int = 0
    skipped: int = 0


class _CachedMessages(NamedTuple):
    """The cached messages of one micro-batch, with their counts and clock time range."""

    decoded: DataFrame
    total: int
    invalid: int
    start_us: int
    end_us: int


@dataclass(frozen=True)
class Batch:
    """The valid events of one micro-batch, each with its effective time in ``clock``.

    ``start_us`` and ``end_us`` are the batch's min and max clock times, including invalid messages.
    """

    events: DataFrame
    size: int
    start_us: int
    end_us: int
    cleanup: ExitStack

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the batch completes."""
        return _persist_with_cleanup(df, self.cleanup)


@dataclass(frozen=True)
class Service:
    """A named consumer with its own checkpoint and tables in ``<root>/<name>``.

    ``handle`` writes a batch's results and returns the number of events it processed. It receives
    only the event columns listed in ``columns``, which keeps the cached batch small.

    ``prepare`` first enriches the decoded messages with any per-message values. If it sets a
    message's ``error``, that message becomes a dead letter and never reaches ``handle``.

    The clock is each message's ``received_at``, which makes results deterministic. With
    ``wall_clock`` this applies only to the backlog; messages received after startup use processing
    time. The clock is monotonic: a late message that arrives in a batch after newer messages takes
    effect at the clock time already reached. If the log records each message's original batch, set
    ``batch_column`` to process it with the same batch boundaries.
    """

    name: str
    handle: Callable[[Batch, Update], int]
    columns: Sequence[str] = EVENT_COLUMNS
    wall_clock: bool = False
    dead_letter_topic: Topic | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None
    batch_column: str | None = None

    def start(
        self,
        log_df: DataFrame,
        root: str,
        trigger_interval: str | None = None,
        companions: Sequence[Service] = (),
    ) -> StreamingQuery:
        """Go on from the saved progress: to the log's present end, or on and on at intervals.

        The log is read, decoded and cached once for this service and its ``companions``. Each keeps
        its own tables, but they share their place in the log and must be restarted together.
        """
        reader = self._reader_with(companions)
        # A timestamp evaluated in the stream is checkpointed, so it stays the same on replay.
        timestamped_df = log_df.selectExpr(
            "message_id",
            "received_at",
            "payload",
            "current_timestamp() AS handled_at",
            *filter(None, [self.batch_column]),
        )
        decoded_df = reader._decode(timestamped_df)
        handlers = {
            f"{root}/{service.name}": partial(
                service._process, unused={*reader.columns} - {*service.columns}
            )
            for service in (self, *companions)
        }
        open_batch = partial(reader._open, started_us=time.time_ns() // 1000)
        location = f"{root}/{reader.name}"
        return start_update_query(
            decoded_df,
            location,
            handlers,
            trigger_interval,
            self.batch_column,
            open_batch,
        )

    def catch_up(
        self, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> Snapshot:
        """Process all new ``booking_events`` messages in ``data_dir`` and return a snapshot."""
        root = root or scratch_dir(spark)
        self.start(stream_log(spark, data_dir), root).awaitTermination()
        return self.tables(spark, root)

    def tables(self, spark: SparkSession, root: str) -> Snapshot:
        """Return a snapshot of the service's tables as of its last committed batch."""
        return TableStore(spark, f"{root}/{self.name}").snapshot()

    def _reader_with(self, companions: Sequence[Service]) -> Service:
        """Return a copy of this service with its companions' names and columns merged in."""
        read_options = (self.wall_clock, self.prepare, self.batch_column)
        for other in companions:
            if (other.wall_clock, other.prepare, other.batch_column) != read_options:
                raise ValueError(
                    f"{self.name} and {other.name} do not read the log alike"
                )
        services = (self, *companions)
        columns = tuple(
            dict.fromkeys(name for service in services for name in service.columns)
        )
        return replace(
            self,
            name="+".join(sorted(service.name for service in services)),
            columns=columns,
        )

    @contextmanager
    def _open(
        self, messages_df: DataFrame, snapshot: Snapshot, started_us: int
    ) -> Iterator[_CachedMessages]:
        """Cache and count one micro-batch of decoded messages."""
        for key, value in CACHE_SETTINGS.items():
            messages_df.sparkSession.conf.set(key, value)
        with ExitStack() as cleanup:
            decoded_df = _persist_with_cleanup(
                self._ready(messages_df, snapshot, started_us), cleanup
            )
            summary = decoded_df.selectExpr(
                "count(*)",
                "count(error)",
                "unix_micros(min(clock))",
                "unix_micros(max(clock))",
            ).first()
            yield _CachedMessages(decoded_df, *summary)

    def _process(
        self, messages: _CachedMessages, update: Update, unused: set[str]
    ) -> None:
        """Drop the ``unused`` columns from a micro-batch and apply it to the service's tables."""
        decoded_df, total_count, invalid_count, start_us, end_us = messages
        if total_count:
            update.notes["clock_us"] = end_us
        else:
            start_us = end_us = update.notes.get("clock_us", 0)
        with ExitStack() as cleanup:
            events_df = valid_events(decoded_df).drop(*unused)
            batch = Batch(
                events_df, total_count - invalid_count, start_us, end_us, cleanup
            )
            actions = [lambda: self.handle(batch, update)]
            if invalid_count or DEAD_LETTERS not in update:
                actions.append(lambda: self._set_aside(decoded_df, update))
            processed_count = run_concurrently(update.spark, actions)[0]

        batch_metrics = ServiceMetrics(
            total_count, invalid_count, processed_count, batch.size - processed_count
        )
        update.notes["ledger"] = [
            sum(counts) for counts in zip(get_service_metrics(update), batch_metrics)
        ]
        logger.info("%s handled a batch: %s", self.name, batch_metrics)

    def _decode(self, messages_df: DataFrame) -> DataFrame:
        """Decode and prune columns in the stream, so micro-batches hold only the required data."""
        unused = [name for name in EVENT_COLUMNS if name not in self.columns]
        decoded_df = decode_messages(messages_df).drop(*unused)
        # Keep payloads until ``prepare`` has run, since it can dead-letter any message.
        return decoded_df if self.prepare else _drop_valid_payloads(decoded_df)

    def _ready(
        self, decoded_df: DataFrame, snapshot: Snapshot, started_us: int
    ) -> DataFrame:
        """Add the ``clock`` column to a batch's messages and apply ``prepare``, if set."""
        clock_expr = "received_at"
        if self.wall_clock:
            clock_expr = f"IF(received_at < timestamp_micros({started_us}), received_at, handled_at)"
        if "clock_us" in snapshot.notes:
            clock_expr = f"greatest({clock_expr}, timestamp_micros({snapshot.notes['clock_us']}))"
        with_clock_df = decoded_df.selectExpr(
            "message_id",
            "received_at",
            "handled_at",
            f"{clock_expr} AS clock",
            *self.columns,
            "bad_fields",
            "error",
            "payload",
        )
        return (
            _drop_valid_payloads(self.prepare(with_clock_df))
            if self.prepare
            else with_clock_df
        )

    def _set_aside(self, decoded_df: DataFrame, update: Update) -> None:
        appended = update.append(DEAD_LETTERS, dead_letters(decoded_df, [self.name]))
        if self.dead_letter_topic:
            self.dead_letter_topic.send(appended.read(DEAD_LETTERS).select("envelope"))


def get_service_metrics(snapshot: Snapshot) -> ServiceMetrics:
    """Return the cumulative service metrics stored in the snapshot's metadata."""
    return ServiceMetrics(*snapshot.notes.get("ledger", ()))


def _drop_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out valid messages' payloads, which dominate row size and only dead letters need."""
    return decoded_df.withColumn("payload", F.expr("IF(error IS NULL, NULL, payload)"))


def _persist_with_cleanup(df: DataFrame, cleanup: ExitStack) -> DataFrame:
    cleanup.callback(df.unpersist)
    return df.persist()
