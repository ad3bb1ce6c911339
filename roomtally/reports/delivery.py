"""Ad delivery reports by time period, placement, hotel and bid amount."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.functions.times import to_utc_date
from roomtally.operators.lookups import columns_as_arrays, get_value_counts
from roomtally.operators.reshape import pivot_columns
from roomtally.operators.spines import Calendar
from roomtally.operators.union import union_all
from roomtally.plans.attribution import (
    aggregate_ad_metrics,
    build_per_click_attribution,
)
from roomtally.plans.marts import click_through_rate
from roomtally.plans.staging import AdTables, stage_impressions, stg_ad_impressions
from roomtally.sources.inputs import read_table

KEY_PLACEMENTS = ("results_top", "property_page", "map_pin")
SEASON_START = datetime(2023, 12, 15, tzinfo=UTC)
SEASON_END = datetime(2024, 3, 15, tzinfo=UTC)

BID_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the number of bids divided by this value.
QUANTILE_ACCURACY = 2_000


def partner_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 7-day impressions and clicks, and the 7-day CTR, per partner.

    Missing dates between a partner's first and last active day are filled with zeros.
    """
    ads = AdTables.read(spark, data_dir)
    attribution = build_per_click_attribution(ads.stg_ad_clicks)
    daily = aggregate_ad_metrics(
        ads, attribution, ["partner_id", "report_date"], count_bookings=False
    )

    # With one row per partner and day, window partition size is bounded by the date range.
    partner_window = Window.partitionBy("partner_id").orderBy("report_date")
    fill_end_date = F.coalesce(
        F.lead("report_date").over(partner_window) - 1, "report_date"
    )
    gap_filled = (
        daily.withColumn("until", fill_end_date)
        .selectExpr("*", "explode(sequence(report_date, until)) AS day")
        .selectExpr(
            "partner_id",
            "day AS report_date",
            "IF(day = report_date, impressions, 0) AS impressions",
            "IF(day = report_date, clicks, 0) AS clicks",
        )
    )
    window_7d = partner_window.rowsBetween(-6, Window.currentRow)
    rolling_sums = {
        f"{name}_7d": F.sum(name).over(window_7d) for name in ("impressions", "clicks")
    }
    rolling_ctr = click_through_rate("clicks_7d", "impressions_7d")
    return gap_filled.withColumns(rolling_sums).withColumn("ctr_7d", rolling_ctr)


def pivot_placement_spend(
    spark: SparkSession, data_dir: str, placements: Sequence[str] = KEY_PLACEMENTS
) -> DataFrame:
    """Pivot spend and distinct hotel counts by placement for each partner and day."""
    group_keys = ["partner_id", "report_date"]
    # Pre-aggregate by hotel so that the pivot can use plain counts instead of distinct counts.
    per_hotel = (
        stg_ad_impressions(spark, data_dir)
        .withColumn("report_date", to_utc_date("event_timestamp"))
        .withColumn(
            "hotel_name",
            F.when(F.col("placement").isin(*placements), F.col("hotel_name")),
        )
        .groupBy(*group_keys, "placement", "hotel_name")
        .agg(F.sum("bid_amount_usd").alias("spend"))
    )
    spend_totals = pivot_columns(
        "placement",
        placements,
        aggregate=lambda amount: F.sum(amount).cast("decimal(20,4)"),
        then=F.col("spend"),
        prefix="spend_",
    )
    hotel_counts = pivot_columns("placement", placements, suffix="_hotels")
    return per_hotel.groupBy(*group_keys).agg(*spend_totals, *hotel_counts)


def date_spine_fill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SEASON_START,
    end: datetime = SEASON_END,
) -> DataFrame:
    """Aggregate each partner's impressions and spend by hour, day and month, zero-filling gaps.

    Periods are anchored at ``start``, which must fall on an hour boundary.
    """
    if start.timestamp() % 3600:
        raise ValueError(f"periods must start on a full hour, not at {start}")
    impressions = read_table(spark, data_dir, "ad_impressions")
    calendars = [Calendar(unit, start, end) for unit in ("hour", "day", "month")]

    hour = F.expr(
        "timestamp_seconds(floor(unix_seconds(event_timestamp) / 3600) * 3600) AS hour"
    )
    hourly = (
        stage_impressions(impressions)
        .groupBy("partner_id", hour)
        .agg(F.expr("count(*) AS impressions"), F.expr("sum(bid_amount_usd) AS spend"))
    )
    period_by_grain = F.map_from_arrays(
        F.lit([calendar.unit for calendar in calendars]),
        F.array(*(calendar.period_of("hour") for calendar in calendars)),
    )
    metrics = hourly.select(
        "*", F.explode(period_by_grain).alias("grain", "period_start")
    )

    partners = impressions.select("partner_id").distinct()
    date_spines = [
        calendar.periods_for(partners, "period_start").withColumn(
            "grain", F.lit(calendar.unit)
        )
        for calendar in calendars
    ]
    return (
        union_all(
            [metrics.filter("period_start IS NOT NULL"), *date_spines],
            fill_missing=True,
        )
        .groupBy("grain", "period_start", "partner_id")
        .agg(
            F.expr("zeroifnull(sum(impressions)) AS impressions"),
            F.expr("CAST(zeroifnull(sum(spend)) AS DECIMAL(20, 4)) AS spend"),
        )
    )


def top_column_values(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top hotels by paid impressions, or a single ``none`` row if there are none."""
    impressions = read_table(spark, data_dir, "ad_impressions")
    top_hotels = get_value_counts(
        impressions, "hotel_name", where="bid_amount_usd > 0", limit=limit
    )
    arrays = columns_as_arrays(top_hotels, [-F.col("n_rows"), "value"], max_rows=limit)
    exploded = arrays.selectExpr(
        "posexplode_outer(arrays_zip(value, n_rows)) AS (index, entry)"
    )
    return exploded.selectExpr(
        "zeroifnull(index) + 1 AS position",
        "coalesce(entry.value, 'none') AS value",
        "zeroifnull(entry.n_rows) AS n_rows",
    )


def approx_bid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 bids per partner and placement; each is an observed bid value."""
    percentiles = list(BID_QUANTILES.values())
    summaries = (
        stg_ad_impressions(spark, data_dir)
        .groupBy("partner_id", "placement")
        .agg(
            F.count("*").alias("impressions"),
            F.percentile_approx("bid_amount_usd", percentiles, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantiles = {
        name: F.get("quantiles", index) for index, name in enumerate(BID_QUANTILES)
    }
    return summaries.withColumns(quantiles).drop("quantiles")
