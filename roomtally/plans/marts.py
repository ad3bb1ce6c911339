"""Star schema marts: the daily ad performance fact table and the hotel and partner dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.arithmetic import rounded_ratio
from roomtally.functions.keys import surrogate_key
from roomtally.plans.attribution import (
    aggregate_ad_metrics,
    build_last_click_attribution,
    build_per_click_attribution,
)
from roomtally.plans.staging import RawTables, stg_ad_impressions, stg_bookings
from roomtally.session import run_concurrently
from roomtally.sources.store import DayPartitioning, Snapshot, TableStore, Update

FACT = "fct_ad_performance"
HOTELS = "dim_hotels"
PARTNERS = "dim_partners"
MARTS = (FACT, HOTELS, PARTNERS)

FACT_DATE_COLUMN = "report_date"
FACT_LAYOUT = DayPartitioning(FACT_DATE_COLUMN)
FACT_GRAIN = (
    "partner_id",
    "partner_name",
    "hotel_name",
    "country",
    "placement",
    FACT_DATE_COLUMN,
)

# A refresh strategy for the stored fact table. Returns the dates it wrote.
FactBuild = Callable[[Update, RawTables], list[str]]


def click_through_rate(
    clicks: str = "clicks", impressions: str = "impressions"
) -> Column:
    """Return clicks per impression rounded to four decimals, or 0 if there are no impressions."""
    return rounded_ratio(clicks, impressions, 4).cast("decimal(14,4)")


def return_on_ad_spend(revenue: str = "revenue", spend: str = "spend") -> Column:
    """Return revenue per dollar spent rounded to two decimals, or 0 if there is no spend."""
    return rounded_ratio(revenue, spend, 2).cast("decimal(20,2)")


def performance_by(
    raw: RawTables, grain: Sequence[str], count_bookings: bool = False
) -> DataFrame:
    """Aggregate the fact table's metrics at the given grain, directly from the staged tables."""
    attribution = build_per_click_attribution(
        raw.stg_ad_clicks, raw.bookings_for_clicks
    )
    return aggregate_ad_metrics(raw, attribution, grain, count_bookings)


def ad_performance(raw: RawTables) -> DataFrame:
    """Build the fact table, with one row per partner, hotel, placement and impression date.

    ``performance_key`` excludes the partner name and country, so a renamed partner or a hotel
    name used in two countries produces duplicate keys. The mart checks report these.
    """
    key = surrogate_key("partner_id", "hotel_name", "placement", FACT_DATE_COLUMN)
    return performance_by(raw, FACT_GRAIN, count_bookings=True).select(
        key.alias("performance_key"),
        *FACT_GRAIN,
        "impressions",
        "clicks",
        click_through_rate().alias("ctr"),
        "spend",
        "bookings",
        "revenue",
        return_on_ad_spend().alias("roas"),
    )


def build_deduplicated_ad_performance(raw: RawTables) -> DataFrame:
    """Build fact rows that count each bid once and attribute each booking to a single click.

    Spend and revenue totals reconcile with the amounts actually paid and earned.
    """
    totals = aggregate_ad_metrics(raw, build_last_click_attribution(raw), FACT_GRAIN)
    return totals.withColumn("roas", return_on_ad_spend())


def build_hotel_dimension(bookings: DataFrame) -> DataFrame:
    """Aggregate booking statistics by hotel and country. ``hotel_id`` hashes only the name."""
    totals = bookings.groupBy("hotel_name", "country").agg(
        F.expr("count(*) AS total_bookings"),
        F.expr("sum(total_price_usd) AS total_revenue"),
        F.expr("sum(nights) AS total_nights"),
        F.expr("count(DISTINCT user_id) AS unique_guests"),
        F.expr("min(event_timestamp) AS first_booking_at"),
        F.expr("max(event_timestamp) AS last_booking_at"),
    )
    avg_price = rounded_ratio("total_revenue", "total_bookings", 2).cast(
        "decimal(12,2)"
    )
    avg_nights = rounded_ratio("total_nights", "total_bookings", 1).cast(
        "decimal(12,1)"
    )
    return totals.select(
        surrogate_key("hotel_name").alias("hotel_id"),
        "hotel_name",
        "country",
        "total_bookings",
        "total_revenue",
        avg_price.alias("avg_booking_value"),
        avg_nights.alias("avg_nights"),
        "unique_guests",
        "first_booking_at",
        "last_booking_at",
    )


def build_partner_dimension(impressions: DataFrame) -> DataFrame:
    """Aggregate impression statistics by partner ID and name. A renamed partner has two rows."""
    # Pre-aggregate first, because two distinct counts make Spark expand their input threefold.
    pre_aggregated = impressions.groupBy(
        "partner_id", "partner_name", "placement", "hotel_name"
    ).agg(
        F.expr("count(*) AS impressions"),
        F.expr("sum(bid_amount_usd) AS spend"),
        F.expr("min(event_timestamp) AS first_at"),
        F.expr("max(event_timestamp) AS last_at"),
    )
    avg_bid = rounded_ratio(F.sum("spend"), F.sum("impressions"), 4).cast(
        "decimal(12,4)"
    )
    return pre_aggregated.groupBy("partner_id", "partner_name").agg(
        F.expr("sum(impressions) AS total_impressions"),
        F.expr("CAST(sum(spend) AS DECIMAL(20, 4)) AS total_spend"),
        avg_bid.alias("avg_bid"),
        F.expr("count(DISTINCT placement) AS placements_used"),
        F.expr("count(DISTINCT hotel_name) AS hotels_advertised"),
        F.expr("min(first_at) AS first_impression_at"),
        F.expr("max(last_at) AS last_impression_at"),
    )


def dimensions(raw: RawTables) -> dict[str, DataFrame]:
    """Build the hotel and partner dimensions, keyed by table name."""
    return {
        HOTELS: build_hotel_dimension(raw.stg_bookings),
        PARTNERS: build_partner_dimension(raw.stg_ad_impressions),
    }


@dataclass(frozen=True)
class Marts:
    """Mart access for reports. Reads published marts, or computes them from the raw tables."""

    published: Snapshot

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Marts:
        """Return the marts as of the latest snapshot at ``location``."""
        return cls(TableStore(spark, location).snapshot())

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.published:
            return self.published.read(name)
        return (
            ad_performance(self._raw) if name == FACT else dimensions(self._raw)[name]
        )

    def performance_by(self, grain: Sequence[str]) -> DataFrame:
        """Roll up ``impressions``, ``clicks``, ``spend`` and ``revenue`` to a coarser grain."""
        if FACT not in self.published:
            return performance_by(self._raw, grain)
        return (
            self[FACT]
            .groupBy(*grain)
            .agg(
                F.expr("sum(impressions) AS impressions"),
                F.expr("sum(clicks) AS clicks"),
                F.expr("CAST(sum(spend) AS DECIMAL(20, 4)) AS spend"),
                F.expr("CAST(sum(revenue) AS DECIMAL(20, 2)) AS revenue"),
            )
        )

    @cached_property
    def _raw(self) -> RawTables:
        return RawTables.read(self.published.spark, self.published.location)


def rebuild_fact(update: Update, raw: RawTables) -> list[str]:
    """Run a full refresh of the stored fact table and return its partition dates."""
    return update.replace(FACT, ad_performance(raw), FACT_LAYOUT).days(FACT)


def publish_marts(
    store: TableStore, raw: RawTables, build_fact: FactBuild = rebuild_fact
) -> None:
    """Write the three marts concurrently and commit them together once all writes complete."""
    with store.update() as update:
        writes = [
            partial(update.replace, name, df) for name, df in dimensions(raw).items()
        ]
        run_concurrently(store.spark, [partial(build_fact, update, raw), *writes])


def fct_ad_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the fact table in full, publish it at ``output`` and return it."""
    store = TableStore(spark, output)
    with store.update() as update:
        rebuild_fact(update, RawTables.read(spark, data_dir))
    return store.read(FACT)


def dim_hotels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the hotel dimension, publish it at ``output`` and return it."""
    return _publish_mart(
        HOTELS, build_hotel_dimension(stg_bookings(spark, data_dir)), output
    )


def dim_partners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the partner dimension, publish it at ``output`` and return it."""
    return _publish_mart(
        PARTNERS, build_partner_dimension(stg_ad_impressions(spark, data_dir)), output
    )


def fct_ad_performance_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ad performance without double-counting bids or bookings."""
    return build_deduplicated_ad_performance(RawTables.read(spark, data_dir))


def _publish_mart(name: str, mart: DataFrame, output: str | None) -> DataFrame:
    store = TableStore(mart.sparkSession, output)
    with store.update() as update:
        update.replace(name, mart)
    return store.read(name)
