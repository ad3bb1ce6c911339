"""Ingest feed deliveries into the raw tables.

A load rejects rows that violate the table's constraints, skips existing IDs, and inserts the
earliest delivered row for each new ID. Rejected rows are quarantined in ``<table>_rejects`` with
their reason. Stored rows are immutable, so loads are idempotent. Tables are partitioned by UTC event
date, so downstream jobs can read individual partitions and detect which have new rows.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtally.functions.times import to_utc_date
from roomtally.operators.dedupe import first_per_key
from roomtally.operators.joins import narrow_to_keys, find_unmatched_rows
from roomtally.operators.union import union_tables
from roomtally.plans.staging import RAW_TABLES
from roomtally.session import checkpoint, run_concurrently
from roomtally.sources.csv_lines import parse_csv_lines
from roomtally.sources.inputs import has_table, read_table
from roomtally.sources.schemas import PRIMARY_KEYS, declared_schema
from roomtally.sources.store import DayPartitioning, TableStore, Update


@dataclass(frozen=True)
class IngestBatch:
    """A batch of incoming rows for a raw table, with their validation results.

    ``rows`` contains the table's columns, the source columns listed in ``as_received``, and a
    ``reject_reason`` that is null for valid rows. ``number`` names the feed's row ID column.
    """

    table: str
    number: str
    as_received: list[str]
    rows: DataFrame

    @property
    def good_rows(self) -> DataFrame:
        return self.rows.filter("reject_reason IS NULL")


@dataclass(frozen=True)
class IngestConfig:
    """The input tables and delivery time window for a load.

    The prefixes are prepended to the default names of the initial tables and feeds. Only rows with
    ``delivered_at`` from ``since`` (inclusive) to ``until`` (exclusive) are ingested.
    """

    table_prefix: str = ""
    feed_prefix: str = ""
    since: datetime | None = None
    until: datetime | None = None

    def feed(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Read a feed, filtered to the delivery time window."""
        df = read_table(spark, data_dir, self.feed_prefix + name)
        df = df.filter(F.col("delivered_at") >= self.since) if self.since else df
        return df.filter(F.col("delivered_at") < self.until) if self.until else df


def rejects_table(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"{table}_rejects"


def validate_bookings(feed: DataFrame) -> IngestBatch:
    """Validate exported bookings, rejecting rows with a null in a required column."""
    required_columns = [
        field.name for field in declared_schema("bookings") if not field.nullable
    ]
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is null'" for name in required_columns
    )
    validated = feed.withColumn("reject_reason", F.expr(f"CASE {when_clauses} END"))
    return IngestBatch("bookings", "feed_id", feed.columns, validated)


def validate_impressions(lines: DataFrame) -> IngestBatch:
    """Parse partner CSV impression lines, rejecting those that do not match the table schema."""
    parsed = parse_csv_lines(
        lines.filter("feed = 'impressions'"), _csv_schema("ad_impressions")
    )
    return IngestBatch("ad_impressions", "line_id", lines.columns, checkpoint(parsed))


def parse_clicks(lines: DataFrame) -> IngestBatch:
    """Parse partner CSV click lines, rejecting those that do not match the table schema."""
    parsed = checkpoint(
        parse_csv_lines(lines.filter("feed = 'clicks'"), _csv_schema("ad_clicks"))
    )
    return IngestBatch("ad_clicks", "line_id", lines.columns, parsed)


def validate_clicks(clicks: IngestBatch, impressions: DataFrame) -> IngestBatch:
    """Reject parsed ``clicks`` with no match in ``impressions``, preserving earlier rejections."""
    known_ids = impressions.selectExpr("impression_id", "true AS is_known")
    reject_reason = F.when(F.isnull("is_known"), "impression_id is unknown")
    joined = clicks.good_rows.join(known_ids, "impression_id", "left")
    validated = checkpoint(
        joined.withColumn("reject_reason", reject_reason).drop("is_known")
    )
    return replace(
        clicks, rows=validated.unionByName(clicks.rows.dropna(subset="reject_reason"))
    )


def load(
    update: Update,
    delivery: IngestBatch,
    initial: DataFrame | None = None,
    taken_ids: DataFrame | None = None,
) -> None:
    """Load a batch into its table, seeding the table from ``initial`` if it does not exist.

    To avoid a scan, pass the batch's IDs that already exist in the table as ``taken_ids``.
    """
    insert = partial(_insert_new_rows, update, delivery, initial, taken_ids)
    run_concurrently(update.spark, [insert, partial(_set_aside, update, delivery)])


def load_deliveries(
    store: TableStore,
    data_dir: str,
    tables: Collection[str] = RAW_TABLES,
    intake: IngestConfig = IngestConfig(),
) -> None:
    """Atomically load the feeds in ``data_dir`` into the raw ``tables``.

    A new table is seeded from the matching table in ``data_dir``, or starts empty if there is none.
    Clicks are validated against impressions, so loading clicks always loads impressions first.
    """
    spark = store.spark
    read_feed = partial(intake.feed, spark, data_dir)
    with store.update() as update:

        def read_initial(table: str) -> DataFrame | None:
            initial_name = intake.table_prefix + table
            has_initial = has_table(spark, data_dir, initial_name)
            return read_table(spark, data_dir, initial_name) if has_initial else None

        def load_batch(delivery: IngestBatch) -> None:
            load(update, delivery, read_initial(delivery.table))

        def load_bookings() -> None:
            if "bookings" in tables:
                load_batch(validate_bookings(read_feed("booking_feed")))

        def load_ads() -> None:
            if "ad_clicks" in tables:
                lines = read_feed("ad_feed_lines")
                initial_impressions = read_initial("ad_impressions")
                impressions = validate_impressions(lines)
                clicks = parse_clicks(lines)
                stored = _read_stored_or_initial(
                    update, impressions.table, initial_impressions
                )
                existing_ids, known_ids = _look_up_impressions(
                    stored, impressions, clicks
                )
                load(update, impressions, initial_impressions, existing_ids)
                load_batch(validate_clicks(clicks, known_ids))
            elif "ad_impressions" in tables:
                load_batch(validate_impressions(read_feed("ad_feed_lines")))

        run_concurrently(spark, [load_bookings, load_ads])


def load_raw_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the booking feed to the initial bookings and return the table at ``output``."""
    return _load_table(spark, data_dir, output, "bookings")


def load_raw_impressions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the impression feed to the initial impressions and return the table at ``output``."""
    return _load_table(spark, data_dir, output, "ad_impressions")


def load_raw_clicks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load impressions and then clicks in one atomic update, and return the clicks table."""
    return _load_table(spark, data_dir, output, "ad_clicks")


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loads and return rejected row counts by table and reason."""
    read_input = partial(read_table, spark, data_dir)
    impressions = validate_impressions(read_input("ad_feed_lines"))
    stored_ids = read_input("ad_impressions").select("impression_id")
    incoming_ids = impressions.good_rows.select("impression_id")
    known_ids = stored_ids.union(
        find_unmatched_rows(incoming_ids, "impression_id", stored_ids).distinct()
    )
    clicks = parse_clicks(read_input("ad_feed_lines"))
    clicked_ids = narrow_to_keys(
        known_ids, "impression_id", clicks.good_rows.select("impression_id")
    )
    batches = [
        validate_bookings(read_input("booking_feed")),
        impressions,
        validate_clicks(clicks, clicked_ids),
    ]
    rejections = union_tables(
        {batch.table: batch.rows for batch in batches},
        include=["reject_reason"],
        source_column="table_name",
        where="reject_reason IS NOT NULL",
    )
    return rejections.groupBy("table_name", "reject_reason").agg(
        F.count("*").alias("n_rows")
    )


def _load_table(
    spark: SparkSession, data_dir: str, output: str | None, table: str
) -> DataFrame:
    store = TableStore(spark, output)
    load_deliveries(store, data_dir, [table])
    return store.read(table)


def _csv_schema(table: str) -> StructType:
    """Return the CSV feed schema, which is the table schema without ``loaded_at``."""
    return StructType(
        [field for field in declared_schema(table) if field.name != "loaded_at"]
    )


def _read_stored_or_initial(
    update: Update, table: str, initial: DataFrame | None
) -> DataFrame | None:
    return update.read(table) if table in update else initial


def _look_up_impressions(
    stored: DataFrame | None, impressions: IngestBatch, clicks: IngestBatch
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming IDs that already exist and the clicked IDs that will exist after the load.

    Both come from a single scan of the stored impression IDs, filtered to those in either batch.
    """
    key = "impression_id"
    incoming_ids = impressions.good_rows.selectExpr(key, "true AS offered")
    clicked_ids = clicks.good_rows.selectExpr(key, "true AS clicked")
    batch_ids = incoming_ids.unionByName(clicked_ids, allowMissingColumns=True)
    candidate_matches = (
        batch_ids.limit(0)
        if stored is None
        else narrow_to_keys(stored, key, batch_ids.select(key))
    )
    is_duplicate = "offered AND stored"
    is_known = "clicked AND (offered OR stored)"
    id_flags = checkpoint(
        batch_ids.unionByName(
            candidate_matches.selectExpr(key, "true AS stored"),
            allowMissingColumns=True,
        )
        .groupBy(key)
        .agg(
            *(F.bool_or(flag).alias(flag) for flag in ("offered", "clicked", "stored"))
        )
        .filter(f"({is_duplicate}) OR ({is_known})")
    )
    return id_flags.filter(is_duplicate).select(key), id_flags.filter(is_known).select(
        key
    )


def _insert_new_rows(
    update: Update,
    delivery: IngestBatch,
    initial: DataFrame | None,
    taken_ids: DataFrame | None,
) -> None:
    table = delivery.table
    key = PRIMARY_KEYS[delivery.table]
    incoming = delivery.good_rows.withColumnRenamed(
        "delivered_at", "loaded_at"
    ).selectExpr(*declared_schema(table).names, delivery.number)
    rows_to_insert = first_per_key(
        incoming, [key], ["loaded_at", delivery.number]
    ).drop(delivery.number)
    stored = _read_stored_or_initial(update, table, initial)
    if stored is not None:
        if taken_ids is None:
            taken_ids = narrow_to_keys(stored, key, incoming.select(key))
        rows_to_insert = rows_to_insert.join(taken_ids, key, "left_anti")
        if table not in update:
            rows_to_insert = stored.unionByName(rows_to_insert)
    update.append(
        table,
        rows_to_insert,
        DayPartitioning("event_day", of=to_utc_date("event_timestamp")),
    )
    update.compact(table)


def _set_aside(update: Update, delivery: IngestBatch) -> None:
    """Quarantine rejected rows, deduplicating within the batch and against earlier loads."""
    table = rejects_table(delivery.table)
    rejected = delivery.rows.filter("reject_reason IS NOT NULL")
    distinct_rejects = rejected.selectExpr(
        *delivery.as_received, "reject_reason"
    ).distinct()
    update.append(
        table,
        (
            distinct_rejects.subtract(update.read(table))
            if table in update
            else distinct_rejects
        ),
    )
