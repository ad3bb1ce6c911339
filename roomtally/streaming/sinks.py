"""Streaming sinks with exactly-once semantics across restarts and failures.

Each sink checkpoints to ``_progress`` next to its output. Without a ``trigger_interval``, a query
processes the available data and terminates; with one, such as ``"10 seconds"``, it runs until
it is stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, nullcontext
from functools import partial
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roomtally.operators.lookups import get_column_values
from roomtally.session import (
    brief_scratch_dir,
    overriding,
    run_concurrently,
    scratch_dir,
    create_small_dataframe,
)
from roomtally.sources.filesystem import FileSystem
from roomtally.sources.store import Snapshot, TableStore, Update

T = TypeVar("T")

# A task only sorts its rows by partition if it writes to more partitions than this.
_MAX_CONCURRENT_WRITERS = ("spark.sql.maxConcurrentOutputFileWriters", "16")


def start_update_query(
    stream_df: DataFrame,
    location: str,
    handler: Callable[[T, Update], None] | Mapping[str, Callable[[T, Update], None]],
    trigger_interval: str | None = None,
    batch_column: str | None = None,
    open_batch: (
        Callable[[DataFrame, Snapshot], AbstractContextManager[T]] | None
    ) = None,
) -> StreamingQuery:
    """Start a query that updates the tables at ``location`` by calling ``handler`` per micro-batch.

    A batch's outputs, state and ID are committed atomically, so a batch that Spark replays after a
    restart either had no effect or is already committed and is skipped. With ``batch_column``, each
    micro-batch is split into one batch per distinct value, processed in ascending order.

    To fan out one read to several locations, pass ``handler`` as a mapping of location to function.
    If one fails, the others finish the micro-batch before the query fails. If given, ``open_batch``
    is called once per batch with the rows and a snapshot that does not yet include them, and all
    handlers receive its context value instead of the rows.
    """
    handlers = handler if isinstance(handler, Mapping) else {location: handler}
    store_handlers = {
        TableStore(stream_df.sparkSession, path): handlers[path] for path in handlers
    }
    failures: dict[TableStore, Exception] = {}

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        for store in store_handlers:
            store.spark = batch_df.sparkSession
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with ExitStack() as cleanup:
            for index, sub_batch_df in enumerate(
                _split_batch(batch_df, batch_column, cleanup)
            ):
                apply_batch_if_new(sub_batch_df, query_id, [batch_id, index])
        if len(failures) > 1:
            raise ExceptionGroup("several outputs failed", list(failures.values()))
        if failures:
            raise next(iter(failures.values()))

    def apply_batch_if_new(
        batch_df: DataFrame, query_id: str, batch_key: list[int]
    ) -> None:
        snapshots = {
            store: store.snapshot() for store in store_handlers if store not in failures
        }
        pending = [
            store
            for store in snapshots
            if _is_new_batch(snapshots[store], query_id, batch_key)
        ]
        if pending:
            with (
                open_batch(batch_df, snapshots[pending[0]])
                if open_batch
                else nullcontext(batch_df)
            ) as batch:
                actions = [
                    partial(commit_batch, store, batch, query_id, batch_key)
                    for store in pending
                ]
                run_concurrently(batch_df.sparkSession, actions)

    def commit_batch(
        store: TableStore, batch: T, query_id: str, batch_key: list[int]
    ) -> None:
        try:
            with store.update() as update:
                store_handlers[store](batch, update)
                for name in list(update.tables):
                    update.compact(name)
                update.notes.update(query_id=query_id, batch=batch_key)
        except Exception as exc:
            failures[store] = exc

    return _start(
        stream_df.writeStream.foreachBatch(process_micro_batch),
        location,
        trigger_interval,
    )


def has_checkpoint(spark: SparkSession, location: str) -> bool:
    """Return whether a query checkpoint exists at ``location``."""
    return FileSystem(spark, location).exists(f"{location}/_progress")


def start_append_query(
    stream_df: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``rows`` at ``location`` using Spark's file sink."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{location}/rows")
    return _start(writer, location, trigger_interval)


def append_available(stream_df: DataFrame, location: str | None = None) -> DataFrame:
    """Append available new rows to ``location`` or a scratch directory; return the full table."""
    spark = stream_df.sparkSession
    location = location or scratch_dir(spark)
    start_append_query(stream_df, location).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(f"{location}/rows")


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate, then raise any failures together."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise ExceptionGroup("some streaming queries failed", failures)


def _is_new_batch(snapshot: Snapshot, query_id: str, batch_key: list[int]) -> bool:
    if snapshot.notes.get("query_id", query_id) != query_id:
        raise RuntimeError(
            f"the tables at {snapshot.location} do not match the saved progress"
        )
    return batch_key > snapshot.notes.get("batch", [])


def _split_batch(
    batch_df: DataFrame, column: str | None, cleanup: ExitStack
) -> Iterator[DataFrame]:
    """Yield one DataFrame per distinct value of ``column``, or the whole micro-batch if unset.

    Filters on a micro-batch are not pushed down to its source, so each would rescan the batch.
    Instead, one pass stages the rows partitioned by value and collects the distinct values.
    """
    if not column:
        yield batch_df
        return
    spark = batch_df.sparkSession
    data_type = batch_df.schema[column].dataType
    observation = Observation()
    staging_path = f"{cleanup.enter_context(brief_scratch_dir(spark))}/rows"
    # Partition by hash, since partition paths cannot distinguish null from an empty string.
    hashed_df = batch_df.withColumn("_folder", F.xxhash64(column))
    observed_df = hashed_df.observe(
        observation, F.collect_set(F.struct(column)).alias("rows")
    )
    with overriding(spark, *_MAX_CONCURRENT_WRITERS):
        observed_df.write.parquet(staging_path, partitionBy="_folder")

    staged_df = spark.read.schema(hashed_df.schema).parquet(staging_path)
    distinct_df = create_small_dataframe(
        spark, observation.get["rows"], batch_df.select(column).schema.toDDL()
    )
    values = get_column_values(
        distinct_df, column, order_by=F.min(column), ascending=True
    )
    if not values:
        yield staged_df.drop("_folder")
    for value in values:
        partition_df = staged_df.filter(
            F.col("_folder") == F.xxhash64(F.lit(value).cast(data_type))
        )
        yield partition_df.filter(F.col(column).eqNullSafe(value)).drop("_folder")


def _start(
    writer: DataStreamWriter, location: str, trigger_interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{location}/_progress").start()
