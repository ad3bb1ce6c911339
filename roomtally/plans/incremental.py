"""Two incremental strategies for updating the stored fact table without a full rebuild.

``merge_recent_days`` is cheap and never revisits older partitions. ``merge_late_data`` also corrects
older partitions, so its result matches a full rebuild. Both overwrite only the daily partitions
they change.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.times import is_date_in, to_utc_date, from_utc_timestamp_ntz
from roomtally.operators.dedupe import upsert
from roomtally.operators.joins import narrow_to_keys
from roomtally.operators.lookups import get_column_values
from roomtally.operators.union import union_all
from roomtally.plans.marts import (
    FACT,
    FACT_DATE_COLUMN,
    FACT_LAYOUT,
    FactBuild,
    ad_performance,
    rebuild_fact,
)
from roomtally.plans.staging import RAW_TABLES, RawTables
from roomtally.session import checkpoint
from roomtally.sources.store import TableStore, Update

FIRST_BUILD_AT = datetime(2024, 3, 1, 12, tzinfo=UTC)
LATE_DATA_RUNS_AT = (datetime(2024, 2, 1, tzinfo=UTC), datetime(2024, 3, 1, tzinfo=UTC))

# Tracks processed data: one watermark per raw table and event day that changes when rows are added.
Watermarks = dict[str, dict[str, int | str]]
_WATERMARKS_KEY = "load_marks"


def merge_recent_days(
    update: Update, raw: RawTables, include_midnight: bool = False
) -> list[str]:
    """Upsert on ``performance_key`` from the latest stored day onward and return the days written.

    The first run builds the whole table. Later runs process impressions after midnight at the start
    of the latest stored day; ``include_midnight`` makes that bound inclusive. Late-arriving rows for
    older days are ignored. An empty table stays empty because it has no day to resume from.
    """
    update.notes.pop(_WATERMARKS_KEY, None)
    if FACT not in update:
        return rebuild_fact(update, raw)
    if not update.days(FACT):
        return []
    last_day = update.days(FACT)[-1]
    impressions = raw.ad_impressions
    if raw.published:
        days = [day for day in raw.published.days("ad_impressions") if day >= last_day]
        impressions = raw.on_days("ad_impressions", days)
    event_time = F.col("event_timestamp")
    midnight = from_utc_timestamp_ntz(F.lit(last_day).cast("date"))
    is_recent = event_time >= midnight if include_midnight else event_time > midnight
    changes = _compute_ad_performance(raw, impressions.filter(is_recent))
    # The key includes the day, so only the latest stored partition can contain matching keys.
    merged = upsert(update.read(FACT, [last_day]), changes, ["performance_key"])
    return update.replace_days(FACT, merged, FACT_LAYOUT, [last_day]).days(FACT)


def merge_late_data(update: Update, raw: RawTables) -> list[str]:
    """Recompute the days affected by rows loaded since the last run and return those that changed.

    The raw tables must be append-only. Load timestamps are not used, so they may be tied, backdated
    or null. Each run finds the event days with new rows, recomputes the affected fact partitions,
    and overwrites those that differ. Nothing is written if there is no new data.
    """
    previous_watermarks = update.notes.get(_WATERMARKS_KEY)
    watermarks = _compute_watermarks(raw)
    update.notes[_WATERMARKS_KEY] = watermarks
    if previous_watermarks is None:
        return rebuild_fact(update, raw)
    updated_days = {
        name: set(dict(watermarks[name].items() - previous_watermarks[name].items()))
        for name in watermarks
    }
    candidate_days = updated_days["ad_impressions"] | _find_affected_impression_days(
        raw, updated_days, set(watermarks["ad_impressions"])
    )
    if not candidate_days:
        return []
    recomputed = _compute_ad_performance(
        raw, raw.on_days("ad_impressions", candidate_days)
    )
    changed_days = _find_changed_days(recomputed, update.read(FACT, candidate_days))
    if changed_days:
        update.replace_days(
            FACT,
            recomputed.filter(is_date_in(FACT_DATE_COLUMN, changed_days)),
            FACT_LAYOUT,
            changed_days,
        )
    return sorted(changed_days)


def fct_ad_performance_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_build_at: datetime = FIRST_BUILD_AT,
) -> DataFrame:
    """Merge the recent days into the fact table at ``output`` and return it.

    If the fact table does not exist, it is first built as of ``first_build_at``.
    """
    return _backfill_and_merge(
        spark, data_dir, output, merge_recent_days, [first_build_at]
    )


def fct_late_data_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    earlier_runs_at: Sequence[datetime] = LATE_DATA_RUNS_AT,
) -> DataFrame:
    """Merge late-arriving data into the fact table at ``output`` and return it.

    If the fact table does not exist, the runs at ``earlier_runs_at`` are backfilled first.
    """
    return _backfill_and_merge(
        spark, data_dir, output, merge_late_data, earlier_runs_at
    )


def _backfill_and_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    merge: FactBuild,
    earlier_runs_at: Sequence[datetime],
) -> DataFrame:
    store = TableStore(spark, output)
    raw = RawTables.verified(spark, data_dir)
    backfill_times = [] if FACT in store.snapshot() else sorted(earlier_runs_at)
    for tables in (*map(raw.as_of, backfill_times), raw):
        with store.update() as update:
            merge(update, tables)
    return store.read(FACT)


def _compute_ad_performance(raw: RawTables, impressions: DataFrame) -> DataFrame:
    return checkpoint(ad_performance(raw.for_impressions(impressions)))


def _compute_watermarks(raw: RawTables) -> Watermarks:
    """Return a watermark for each raw table and event day.

    Published tables use the day's latest folder path, which avoids a scan. Others use its row count.
    """
    if raw.published:
        folders = {name: raw.published.tables[name].folders for name in RAW_TABLES}
        return {
            name: {folder.day: folder.path for folder in folders[name] if folder.day}
            for name in folders
        }
    daily_counts = union_all(
        table.groupBy(F.lit(name).alias("name"), _event_day()).count()
        for name, table in raw.by_name().items()
    )
    watermarks: Watermarks = {name: {} for name in RAW_TABLES}
    for name, day, row_count in daily_counts.dropna().collect():
        watermarks[name][day] = row_count
    return watermarks


def _find_affected_impression_days(
    raw: RawTables, updated_days: dict[str, set[str]], all_days: set[str]
) -> set[str]:
    """Return the days of impressions that may have new clicks or new bookings for their clicks.

    Most clicks occur on the same day as their impression, so the updated days are searched first.
    The other partitions are scanned only for IDs that remain unmatched.
    """
    if (
        all_days <= updated_days["ad_impressions"]
        or not updated_days["ad_clicks"] | updated_days["bookings"]
    ):
        return set()
    clicks = raw.on_days("ad_clicks", updated_days["ad_clicks"])
    if updated_days["bookings"]:
        booking_ids = raw.on_days("bookings", updated_days["bookings"]).select(
            "booking_id"
        )
        candidate_clicks = narrow_to_keys(raw.ad_clicks, "booking_id", booking_ids)
        clicks = clicks.unionByName(
            candidate_clicks.join(booking_ids, "booking_id", "left_semi")
        )

    unmatched_ids = checkpoint(clicks.select("impression_id").distinct())
    affected_days = {None}
    priority_days = all_days & set().union(*updated_days.values())
    for days in (priority_days, all_days - priority_days):
        if days and None in affected_days:
            ids_with_day = _with_impression_day(raw, unmatched_ids, days)
            affected_days = affected_days - {None} | set(
                get_column_values(ids_with_day, "day")
            )
            unmatched_ids = ids_with_day.filter("day IS NULL").drop("day")
    return affected_days - {None}


def _with_impression_day(
    raw: RawTables, impression_ids: DataFrame, days: Collection[str]
) -> DataFrame:
    impressions = narrow_to_keys(
        raw.on_days("ad_impressions", days), "impression_id", impression_ids
    )
    impression_days = impressions.select("impression_id", _event_day())
    return checkpoint(impression_ids.join(impression_days, "impression_id", "left"))


def _find_changed_days(recomputed: DataFrame, existing: DataFrame) -> list[str]:
    """Return the days whose recomputed rows differ from the existing rows.

    Neither side has duplicates, so a day's row hashes XOR to zero only if it is unchanged.
    """
    day = F.col(FACT_DATE_COLUMN).cast("string").alias("day")
    row_hashes = recomputed.unionByName(existing).select(
        day, F.xxhash64(*recomputed.columns).alias("hash")
    )
    changed_days = (
        row_hashes.groupBy("day")
        .agg(F.bit_xor("hash").alias("hash"))
        .filter("hash <> 0")
    )
    return [row.day for row in changed_days.collect()]


def _event_day() -> Column:
    return to_utc_date("event_timestamp").cast("string").alias("day")
