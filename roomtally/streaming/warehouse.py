"""The warehouse service: deduplicated bookings and their daily statistics.

Bookings and statistics are partitioned by ``stat_date``, the UTC date of the event time. Statistics
are recomputed from the stored bookings instead of being incremented, so redelivery is idempotent.
A booking with an unparseable timestamp is stored with a null ``stat_date``.

Producers set the event time, and a faulty one can send any date, so only dates near a message's
arrival get their own partition. All others share an out-of-range partition, where they are still
aggregated by their actual date.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.columns import any_of
from roomtally.functions.times import is_date_in, parse_iso_timestamp, to_utc_date
from roomtally.operators.dedupe import first_per_key
from roomtally.operators.joins import find_unmatched_rows
from roomtally.operators.lookups import get_column_values, columns_as_dict
from roomtally.operators.skew import HOT_GROUP_ROWS
from roomtally.session import PlanThreshold, run_concurrently
from roomtally.sources.store import DayPartitioning, Day, Snapshot, TableStore, Update
from roomtally.streaming.events import (
    EVENT_COLUMNS,
    LOG_ORDER,
    decode_messages,
    valid_events,
)
from roomtally.streaming.service import Batch, Service

BOOKINGS = "bookings"
BOOKING_IDS = "booking_ids"
HOTEL_STATS = "daily_hotel_stats"
PAYMENT_STATS = "payment_method_stats"
COUNTRY_STATS = "country_stats"
STAT_DATE = "stat_date"

# The range of event dates, in days relative to arrival, that get their own partition, and the
# sentinel partition value for all other dates.
NEAR_DAY_RANGE = (-366, 7)
OUT_OF_RANGE_DAY = "9999-12-31"

# Up to this many IDs, lookups use predicate pushdown to skip pages; above it, all IDs are scanned.
MAX_LOOKUP_IDS = PlanThreshold("spark.roomtally.lookedUpIds", 2000)

# Longer IN lists are pushed down to Parquet only as a min/max range.
_IDS_PER_LIST = 10

# Task count for writes with few rows per day: all statistics, and small batches of bookings.
_SMALL_DAY_WRITERS = 16

FIRST_LOAD_AT = datetime(2024, 3, 1, 12, tzinfo=UTC)
DAY_TO_REFRESH = date(2024, 3, 1)


def preaggregate_bookings(bookings_df: DataFrame) -> DataFrame:
    """Pre-aggregate dated bookings to a common grain so that all statistics share one scan."""
    dimensions = [STAT_DATE, "hotel_name", "payment_method", "country_of_user"]
    return (
        bookings_df.dropna(subset=STAT_DATE)
        .groupBy(*dimensions)
        .agg(
            F.expr("count(*) AS bookings"),
            F.expr("sum(total_price_usd) AS revenue"),
            F.expr("max(total_price_usd) AS max_price"),
        )
    )


def daily_hotel_stats(cells: DataFrame) -> DataFrame:
    """Compute booking count, revenue, average price and maximum price per day and hotel."""
    return cells.groupBy(STAT_DATE, "hotel_name").agg(
        F.expr("sum(bookings) AS total_bookings"),
        F.expr("sum(revenue) AS total_revenue"),
        F.expr("sum(revenue) / sum(bookings) AS avg_price"),
        F.expr("max(max_price) AS max_price"),
    )


def payment_method_stats(cells: DataFrame) -> DataFrame:
    """Compute booking count and revenue per day and payment method."""
    return _daily_totals(cells, "payment_method")


def country_stats(cells: DataFrame) -> DataFrame:
    """Compute booking count and revenue per day and guest country."""
    return _daily_totals(
        cells.withColumnRenamed("country_of_user", "country"), "country"
    )


STATISTICS: dict[str, Callable[[DataFrame], DataFrame]] = {
    HOTEL_STATS: daily_hotel_stats,
    PAYMENT_STATS: payment_method_stats,
    COUNTRY_STATS: country_stats,
}


def get_first_events(events_df: DataFrame) -> DataFrame:
    """Return each booking's first valid event in log order, with ``stat_date`` added."""
    first_events_df = first_per_key(events_df, ["booking_id"], LOG_ORDER)
    return first_events_df.withColumn(
        STAT_DATE, to_utc_date(parse_iso_timestamp("event_timestamp"))
    )


def extract_bookings_from_log(log_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract the bookings the warehouse would ingest, with the given ``columns``, in one batch."""
    events_df = valid_events(decode_messages(log_df))
    return get_first_events(
        events_df.selectExpr("booking_id", "event_timestamp", *LOG_ORDER, *columns)
    )


def refresh_days(
    update: Update, table: str, cells: DataFrame, folders: Collection[Day]
) -> None:
    """Overwrite the statistics for the days present in the pre-aggregated ``cells``.

    ``cells`` must cover all bookings for those days. ``folders`` lists which of the days have
    their own partition.
    """
    stats_df = STATISTICS[table](cells)
    if table in update and OUT_OF_RANGE_DAY in update.days(table):
        dates_df = stats_df.select(STAT_DATE).distinct()
        stats_df = stats_df.unionByName(
            update.read(table, [OUT_OF_RANGE_DAY]).join(dates_df, STAT_DATE, "anti")
        )
    partition_col = F.when(is_date_in(STAT_DATE, folders), F.col(STAT_DATE))
    partitioning = DayPartitioning(
        "day",
        _SMALL_DAY_WRITERS,
        of=partition_col.otherwise(F.to_date(F.lit(OUT_OF_RANGE_DAY))),
    )
    update.replace_days(table, stats_df, partitioning, [*folders, OUT_OF_RANGE_DAY])


def find_new_bookings(batch: Batch, snapshot: Snapshot) -> DataFrame:
    """Return the first event of each booking in the batch that is not yet in the warehouse."""
    events_df = batch.events.selectExpr(
        *EVENT_COLUMNS, *LOG_ORDER, "handled_at AS ingested_at"
    )
    first_events_df = batch.cached(get_first_events(events_df))
    if BOOKINGS not in snapshot:
        return first_events_df
    existing_ids_df = snapshot.read(BOOKING_IDS)
    if batch.size <= MAX_LOOKUP_IDS.of(snapshot.spark):
        hashes = [
            str(value)
            for (value,) in first_events_df.select(F.xxhash64("booking_id")).collect()
        ]
        chunks = (
            hashes[i : i + _IDS_PER_LIST] for i in range(0, len(hashes), _IDS_PER_LIST)
        )
        existing_ids_df = existing_ids_df.filter(
            any_of([f"id_hash IN ({', '.join(chunk)})" for chunk in chunks])
        )
    return batch.cached(
        find_unmatched_rows(
            first_events_df,
            "booking_id",
            existing_ids_df.select("booking_id"),
            batch.size,
        )
    )


def add_bookings(new_df: DataFrame, update: Update, statistics: Collection[str]) -> int:
    """Append new bookings, refresh statistics for affected days, and return the appended count."""
    is_out_of_range = ~F.datediff(STAT_DATE, to_utc_date("received_at")).between(
        *NEAR_DAY_RANGE
    )
    partition_col = F.when(
        is_out_of_range, F.to_date(F.lit(OUT_OF_RANGE_DAY))
    ).otherwise(F.col(STAT_DATE))
    partition_counts = columns_as_dict(
        new_df.groupBy(partition_col.cast("string").alias("day")).count()
    )
    new_count, partitions = sum(partition_counts["count"]), set(
        partition_counts["day"]
    ) - {None}

    stats_tables = [name for name in STATISTICS if name in statistics or name in update]
    bookings_df = new_df
    if stats_tables and BOOKINGS in update:
        if all(name in update for name in stats_tables):
            existing_df, partitions = _read_affected_partitions(
                new_df, update, partitions
            )
        else:
            # A statistics table that earlier runs did not maintain needs a full backfill.
            existing_df, partitions = update.read(BOOKINGS), {
                *partitions,
                *update.days(BOOKINGS),
            }
        bookings_df = new_df.unionByName(existing_df)

    num_writers = (
        _SMALL_DAY_WRITERS if new_count <= HOT_GROUP_ROWS.of(update.spark) else None
    )
    ids_df = new_df.select(F.xxhash64("booking_id").alias("id_hash"), "booking_id")
    preaggregated_df = preaggregate_bookings(bookings_df).persist()
    try:
        run_concurrently(
            update.spark,
            [
                partial(
                    update.append,
                    BOOKINGS,
                    new_df,
                    DayPartitioning("day", num_writers, of=partition_col),
                ),
                partial(update.append, BOOKING_IDS, ids_df, sorted_by="id_hash"),
                *(
                    partial(refresh_days, update, name, preaggregated_df, partitions)
                    for name in stats_tables
                ),
            ],
        )
    finally:
        preaggregated_df.unpersist()
    return new_count


def store_bookings(batch: Batch, update: Update, statistics: Collection[str]) -> int:
    """Append bookings that are not already stored, and refresh statistics for affected days."""
    return add_bookings(find_new_bookings(batch, update), update, statistics)


def warehouse_service(statistics: Collection[str] = tuple(STATISTICS)) -> Service:
    """Create a warehouse service that maintains the given statistics and any already stored."""
    return Service("warehouse-service", partial(store_bookings, statistics=statistics))


WAREHOUSE = warehouse_service()


def stream_warehouse_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new log messages into the warehouse and return all bookings."""
    bookings_df = warehouse_service([]).catch_up(spark, data_dir, output).read(BOOKINGS)
    return bookings_df.selectExpr(*EVENT_COLUMNS, "ingested_at")


def stream_daily_hotel_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new log messages into the warehouse and return daily statistics by hotel."""
    return (
        warehouse_service([HOTEL_STATS])
        .catch_up(spark, data_dir, output)
        .read(HOTEL_STATS)
    )


def stream_payment_method_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new log messages into the warehouse and return daily statistics by payment method."""
    return (
        warehouse_service([PAYMENT_STATS])
        .catch_up(spark, data_dir, output)
        .read(PAYMENT_STATS)
    )


def stream_country_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new log messages into the warehouse and return daily statistics by country."""
    return (
        warehouse_service([COUNTRY_STATS])
        .catch_up(spark, data_dir, output)
        .read(COUNTRY_STATS)
    )


def warehouse_refresh_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = DAY_TO_REFRESH,
    first_load_at: datetime = FIRST_LOAD_AT,
) -> DataFrame:
    """Overwrite only ``day`` in the hotel statistics at ``output`` and return the full table.

    New log messages are ingested first, and the refresh then reads only that day's bookings. If the
    table does not exist yet, it is first backfilled from bookings received before ``first_load_at``.
    """
    store = TableStore(spark, output)
    snapshot = warehouse_service([]).catch_up(spark, data_dir, store.location)
    partitions = set(snapshot.days(BOOKINGS))
    if HOTEL_STATS not in store.snapshot():
        with store.update() as update:
            initial_load_df = snapshot.read(BOOKINGS).filter(
                F.col("received_at") < first_load_at
            )
            refresh_days(
                update, HOTEL_STATS, preaggregate_bookings(initial_load_df), partitions
            )
    with store.update() as update:
        bookings_df = snapshot.read(BOOKINGS, [day, OUT_OF_RANGE_DAY]).filter(
            f"{STAT_DATE} = DATE'{day}'"
        )
        refresh_days(
            update,
            HOTEL_STATS,
            preaggregate_bookings(bookings_df),
            partitions & {str(day)},
        )
    return store.read(HOTEL_STATS)


def _read_affected_partitions(
    new_df: DataFrame, snapshot: Snapshot, folders: set[str]
) -> tuple[DataFrame, set[str]]:
    """Return stored bookings for the dates in ``new_df``, and ``folders`` plus their partitions."""
    dates_df = new_df.select(STAT_DATE).distinct()
    existing_partitions = snapshot.days(BOOKINGS)
    if OUT_OF_RANGE_DAY in folders:
        # A booking that arrives years late may belong to a date that already has a partition.
        matched_dates_df = dates_df.filter(is_date_in(STAT_DATE, existing_partitions))
        folders = folders.union(
            get_column_values(matched_dates_df, F.col(STAT_DATE).cast("string"))
        )
    existing_df = snapshot.read(BOOKINGS, folders - {OUT_OF_RANGE_DAY})
    if OUT_OF_RANGE_DAY in existing_partitions:
        existing_df = existing_df.unionByName(
            snapshot.read(BOOKINGS, [OUT_OF_RANGE_DAY]).join(
                dates_df, STAT_DATE, "semi"
            )
        )
    return existing_df, folders


def _daily_totals(cells: DataFrame, dimension: str) -> DataFrame:
    return cells.groupBy(STAT_DATE, dimension).agg(
        F.expr("sum(bookings) AS booking_count"),
        F.expr("sum(revenue) AS total_revenue"),
    )
