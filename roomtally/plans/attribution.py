"""Click attribution: join clicks to their impressions and resulting bookings.

Impressions far outnumber clicks, and clicks can be heavily skewed toward a single impression or
booking. For totals, clicks are therefore pre-aggregated per impression before the join, so that
impressions are scanned and joined once. Clicks without a booking are filtered out before the join
with bookings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.times import to_utc_date
from roomtally.operators.dedupe import last_per_key
from roomtally.operators.joins import broadcast_if_small
from roomtally.operators.skew import HOT_GROUP_ROWS, split_hot_groups
from roomtally.plans.staging import AdTables, RawTables
from roomtally.session import checkpoint

# Upper bound on the broadcast size of one click's attribution data, in units of 8-byte keys.
_CLICK_ROW_WIDTH = 16


@dataclass(frozen=True)
class ClickAttribution:
    """Attributed revenue and the cost model for clicks.

    ``sales`` holds the ``revenue`` of each ``booking_id`` attributed to an ``impression_id``.
    With ``bid_per_click``, an impression's bid is charged again for each click after the first.
    """

    sales: DataFrame
    bid_per_click: bool


def attribute_clicks(raw: RawTables) -> DataFrame:
    """Inner join clicks to staged impressions, then left join their bookings."""
    clicks = raw.stg_ad_clicks.withColumnRenamed("event_timestamp", "click_timestamp")
    bookings = raw.bookings_for_clicks.selectExpr(
        "booking_id AS known_booking_id",
        "total_price_usd AS booking_revenue",
        "room_type",
        "payment_method",
    )
    # Most clicks have no booking. Fall back to click_id to avoid skew from null join keys.
    salted_key = F.coalesce("booking_id", "click_id")
    return (
        clicks.join(raw.impressions_for_clicks, "impression_id")
        .join(
            bookings,
            (salted_key == F.col("known_booking_id")) & F.col("led_to_booking"),
            "left",
        )
        .selectExpr(
            "click_id",
            "impression_id",
            "click_timestamp",
            "user_id",
            "booking_id",
            "led_to_booking",
            "partner_id",
            "partner_name",
            "placement",
            "hotel_name",
            "country",
            "bid_amount_usd",
            "event_timestamp AS impression_timestamp",
            "booking_revenue",
            "room_type",
            "payment_method",
        )
    )


def build_per_click_attribution(
    clicks: DataFrame, bookings: DataFrame | None = None
) -> ClickAttribution:
    """Build an attribution that gives full credit to every click.

    An impression's bid is charged again for each click after the first, and each click is credited
    with its booking's full price. Without ``bookings``, the join is skipped and revenue is zero.
    """
    conversion_counts = (
        clicks.filter("led_to_booking")
        .groupBy("impression_id", "booking_id")
        .agg(F.expr("count(*) AS claims"))
    )
    if bookings is None:
        priced_conversions = conversion_counts.withColumn("total_price_usd", F.lit(0))
    else:
        priced_conversions = conversion_counts.join(bookings, "booking_id", "left")
    sales = priced_conversions.selectExpr(
        "impression_id", "booking_id", "claims * total_price_usd AS revenue"
    )
    return ClickAttribution(sales, bid_per_click=True)


def build_last_click_attribution(raw: RawTables) -> ClickAttribution:
    """Build a last-click attribution, which avoids double counting spend and revenue.

    Each bid is charged once, and each known booking is attributed to its last click on a staged
    impression.
    """
    converting_clicks = (
        raw.stg_ad_clicks.filter("led_to_booking")
        .select("booking_id", "event_timestamp", "click_id", "impression_id")
        .join(raw.impressions_for_clicks.select("impression_id"), "impression_id")
    )
    sales = (
        last_per_key(converting_clicks, ["booking_id"], ["event_timestamp", "click_id"])
        .join(raw.bookings_for_clicks, "booking_id")
        .selectExpr("impression_id", "booking_id", "total_price_usd AS revenue")
    )
    return ClickAttribution(sales, bid_per_click=False)


def aggregate_ad_metrics(
    ads: AdTables,
    attribution: ClickAttribution,
    grain: Sequence[str],
    count_bookings: bool = True,
) -> DataFrame:
    """Aggregate ``impressions``, ``clicks``, ``spend`` and ``revenue`` at the given grain.

    ``grain`` lists columns of the staged impressions, or ``report_date``, their UTC date.
    ``count_bookings`` adds a distinct ``bookings`` count.
    """
    clicks = ads.stg_ad_clicks.selectExpr("impression_id", "1 AS clicks")
    skewed_sales = None
    if count_bookings:
        # Keep each sale as a separate row to preserve its booking_id for the distinct count.
        sales = attribution.sales
        if ads.click_count > HOT_GROUP_ROWS.of(sales.sparkSession):
            sales, skewed_sales = split_hot_groups(
                checkpoint(sales), ["impression_id"], ads.click_count
            )
        click_counts = clicks.groupBy("impression_id").agg(
            F.expr("sum(clicks) AS clicks")
        )
        click_metrics = click_counts.unionByName(sales, allowMissingColumns=True)
        is_impression = "booking_id IS NULL"
        booking_exprs = ["count(DISTINCT booking_id) AS bookings"]
    else:
        grouped = clicks.unionByName(
            attribution.sales, allowMissingColumns=True
        ).groupBy("impression_id")
        click_metrics = grouped.agg(
            F.expr("sum(clicks) AS clicks"), F.expr("sum(revenue) AS revenue")
        )
        is_impression, booking_exprs = "true", []

    impressions = ads.stg_ad_impressions.withColumn(
        "report_date", to_utc_date("event_timestamp")
    )
    click_metrics = broadcast_if_small(click_metrics, ads.click_count, _CLICK_ROW_WIDTH)
    joined = impressions.join(click_metrics, "impression_id", "left")
    if skewed_sales is not None:
        # A left join cannot split skew on its right side, so inner join the few hot keys separately.
        skewed_ids = F.broadcast(skewed_sales.select("impression_id").distinct())
        skewed_joined = checkpoint(
            impressions.join(skewed_ids, "impression_id", "left_semi")
        ).join(skewed_sales, "impression_id")
        joined = joined.unionByName(skewed_joined, allowMissingColumns=True)
    bid_count_expr = "coalesce(clicks, 1)" if attribution.bid_per_click else "1"
    agg_exprs = [
        f"count_if({is_impression}) AS impressions",
        "zeroifnull(sum(clicks)) AS clicks",
        f"CAST(sum(IF({is_impression}, {bid_count_expr}, 0) * bid_amount_usd) AS DECIMAL(20, 4)) AS spend",
        *booking_exprs,
        "CAST(zeroifnull(sum(revenue)) AS DECIMAL(20, 2)) AS revenue",
    ]
    return joined.groupBy(*grain).agg(*map(F.expr, agg_exprs))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with its impression and the resulting booking, if any."""
    return attribute_clicks(RawTables.read(spark, data_dir))
