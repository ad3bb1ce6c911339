"""Stream-stream join of ad clicks to impressions.

Either side can arrive days late and no match may be dropped, so no watermark would let a built-in
stream-stream join evict its state. Instead, each side is stored in a table partitioned by day and
sorted by event time, and each micro-batch reads only the time ranges that could contain matches.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtally.functions.columns import any_of
from roomtally.functions.times import microseconds, to_utc_date
from roomtally.operators.joins import narrow_to_keys
from roomtally.operators.union import union_all
from roomtally.plans.staging import stage_clicks, stage_impressions
from roomtally.session import run_concurrently
from roomtally.sources.inputs import stream_table
from roomtally.sources.store import DayPartitioning, Snapshot, TableStore, Update
from roomtally.streaming.sinks import start_update_query

MATCHES = "matched_clicks"
SEEN_IMPRESSIONS = "seen_impressions"
SEEN_CLICKS = "seen_clicks"
MAX_DELAY = timedelta(minutes=5)

_SHARED_COLUMNS = ("impression_id", "event_timestamp")
_IMPRESSION_COLUMNS = (*_SHARED_COLUMNS, "partner_id", "placement", "bid_amount_usd")
_CLICK_COLUMNS = (*_SHARED_COLUMNS, "click_id", "led_to_booking")


def match_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Join staged clicks to staged impressions, keeping delays of 0 to 5 minutes inclusive."""
    delay = F.unix_micros("event_timestamp") - F.unix_micros("shown_at")
    candidates = narrow_to_keys(
        impressions, "impression_id", clicks.select("impression_id")
    )
    return (
        clicks.join(
            candidates.withColumnRenamed("event_timestamp", "shown_at"), "impression_id"
        )
        .withColumn("delay_us", delay)
        .filter(F.col("delay_us").between(0, microseconds(MAX_DELAY)))
        .selectExpr(
            "click_id",
            "impression_id",
            "partner_id",
            "placement",
            "bid_amount_usd",
            "delay_us",
            "led_to_booking",
        )
    )


def start_click_matching(
    impressions: DataFrame,
    clicks: DataFrame,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that joins the raw streams and appends matches to a table at ``location``."""
    staged_impressions = stage_impressions(impressions).selectExpr(*_IMPRESSION_COLUMNS)
    staged_clicks = stage_clicks(clicks).selectExpr(*_CLICK_COLUMNS)
    arrivals = staged_impressions.unionByName(staged_clicks, allowMissingColumns=True)
    return start_update_query(arrivals, location, _match_batch, trigger_interval)


def stream_click_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available impressions and clicks and return every match."""
    store = TableStore(spark, output)
    streams = (
        stream_table(spark, data_dir, name) for name in ("ad_impressions", "ad_clicks")
    )
    start_click_matching(*streams, store.location).awaitTermination()
    return store.read(MATCHES)


def read_time_range(
    snapshot: Snapshot, name: str, df: DataFrame, offset: timedelta
) -> DataFrame:
    """Read the table's time ranges covering ``t`` to ``t + offset`` for each time in ``df``."""
    event_us = F.unix_micros("event_timestamp")
    bounds = F.array(event_us, event_us + microseconds(offset))
    days = F.explode(
        F.transform(
            bounds, lambda bound: to_utc_date(F.timestamp_micros(bound)).cast("string")
        )
    )
    bounds_by_day = df.select(days.alias("day"), bounds.alias("ends")).groupBy("day")
    ranges = bounds_by_day.agg(
        F.min(F.array_min("ends")), F.max(F.array_max("ends"))
    ).collect()
    predicates = [
        f"event_timestamp BETWEEN timestamp_micros({start_us}) AND timestamp_micros({end_us})"
        for _, start_us, end_us in ranges
    ]
    return snapshot.read(name, [row.day for row in ranges]).filter(any_of(predicates))


def _match_batch(arrivals: DataFrame, update: Update) -> None:
    def append_events(name: str, df: DataFrame) -> DataFrame:
        partitioning = DayPartitioning("day", of=to_utc_date("event_timestamp"))
        return update.append(name, df, partitioning, sorted_by="event_timestamp").read(
            name
        )

    prior_state = replace(update, tables=dict(update.tables))
    impressions, clicks = run_concurrently(
        update.spark,
        [
            partial(
                append_events,
                SEEN_IMPRESSIONS,
                arrivals.filter("click_id IS NULL").selectExpr(*_IMPRESSION_COLUMNS),
            ),
            partial(
                append_events,
                SEEN_CLICKS,
                arrivals.filter("click_id IS NOT NULL").selectExpr(*_CLICK_COLUMNS),
            ),
        ],
    )
    pairs = [(impressions, clicks)]
    if SEEN_IMPRESSIONS in prior_state:
        pairs += [
            (
                read_time_range(prior_state, SEEN_IMPRESSIONS, clicks, -MAX_DELAY),
                clicks,
            ),
            (
                impressions,
                read_time_range(prior_state, SEEN_CLICKS, impressions, MAX_DELAY),
            ),
        ]
    update.append(MATCHES, union_all(match_clicks(*pair) for pair in pairs))
