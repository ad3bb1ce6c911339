"""Ad revenue and return on ad spend (ROAS) reports by partner, placement, hotel and country.

Each report takes a directory of input tables or a location of published tables. If the marts are
stored there, reports that can be computed from them read only the marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.arithmetic import safe_divide
from roomtally.operators.ordered import with_row_number, with_rank
from roomtally.operators.union import union_tables
from roomtally.plans.attribution import (
    aggregate_ad_metrics,
    build_per_click_attribution,
)
from roomtally.plans.gates import mart_checks
from roomtally.plans.loading import load_deliveries
from roomtally.plans.marts import (
    FACT,
    FACT_GRAIN,
    HOTELS,
    Marts,
    click_through_rate,
    publish_marts,
    return_on_ad_spend,
)
from roomtally.plans.staging import AdTables, RawTables
from roomtally.session import checkpoint
from roomtally.sources.store import TableStore


def partner_ctr_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate and ROAS per partner, as ratios of the partner's totals."""
    return (
        Marts.at(spark, data_dir)
        .performance_by(["partner_id"])
        .select(
            "partner_id",
            "impressions",
            "clicks",
            "spend",
            "revenue",
            click_through_rate().alias("ctr"),
            return_on_ad_spend().alias("roas"),
        )
    )


def placement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank placements by the distinct bookings their clicks reference; ties share a rank."""
    ads = AdTables.read(spark, data_dir)
    totals = aggregate_ad_metrics(
        ads, build_per_click_attribution(ads.stg_ad_clicks), ["placement"]
    )
    return with_rank(totals.drop("spend", "revenue"), "bookings", ["placement"])


def revenue_by_country_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-attributed revenue per advertised hotel and its share of the country total."""
    raw = RawTables.read(spark, data_dir)
    prices = raw.bookings_for_clicks.select("booking_id", "total_price_usd")
    hotel_totals = checkpoint(
        raw.stg_ad_clicks.join(prices, "booking_id")
        .join(raw.impressions_for_clicks, "impression_id")
        .groupBy("country", "hotel_name")
        .agg(
            F.expr("count(*) AS converting_clicks"),
            F.expr("count(DISTINCT booking_id) AS bookings"),
            F.expr("sum(total_price_usd) AS revenue"),
        )
    )
    country_totals = hotel_totals.groupBy("country").agg(
        F.expr("CAST(sum(revenue) AS DECIMAL(20, 2)) AS country_revenue")
    )
    share = safe_divide("revenue", "country_revenue")
    return hotel_totals.join(country_totals, "country").withColumn(
        "share_of_country", share
    )


def scale_or_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank partner-placement pairs by ROAS and recommend an action for each.

    The action is ``scale`` if the pair's ROAS is at least the overall ROAS and ``cut`` otherwise.
    It is null for pairs with no spend.
    """
    keys = ["partner_id", "placement"]
    totals = Marts.at(spark, data_dir).performance_by(keys)
    pairs = checkpoint(
        totals.select(*keys, "spend", "revenue", return_on_ad_spend().alias("roas"))
    )
    overall = pairs.selectExpr("sum(revenue) AS revenue", "sum(spend) AS spend")
    action_expr = "CASE WHEN spend > 0 THEN IF(roas >= overall_roas, 'scale', 'cut') END AS action"
    return (
        with_rank(pairs, "roas", keys)
        .withColumn("overall_roas", overall.select(return_on_ad_spend()).scalar())
        .selectExpr(*pairs.columns, "overall_roas", "rank", action_expr)
    )


def roas_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all fact table rows in descending order of ROAS."""
    columns = [*FACT_GRAIN, "spend", "revenue", "roas"]
    tie_breakers = [
        "report_date",
        "partner_id",
        "partner_name",
        "hotel_name",
        "country",
        "placement",
    ]
    fact = Marts.at(spark, data_dir)[FACT].selectExpr(*columns)
    return with_row_number(fact, [F.desc("roas"), *tie_breakers]).selectExpr(
        "position", *columns
    )


def hotel_ad_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ad spend and revenue with total booking revenue per booked or advertised hotel."""
    marts = Marts.at(spark, data_dir)
    join_keys = ["hotel_name", "country"]
    joined = marts[HOTELS].join(
        marts.performance_by(join_keys), join_keys, "full_outer"
    )
    results = joined.selectExpr(
        *join_keys,
        "hotel_id",
        "total_bookings",
        "total_revenue",
        "zeroifnull(spend) AS ad_spend",
        "zeroifnull(revenue) AS ad_revenue",
    )
    return results.withColumn("ad_share", safe_divide("ad_revenue", "total_revenue"))


def reports_on_stored_output(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the deliveries, publish the marts, and union four reports on them, tagged by name."""
    store = TableStore(spark, output)
    load_deliveries(store, data_dir)
    publish_marts(store, RawTables.verified(spark, store.location))
    reports = (roas_leaderboard, scale_or_cut, hotel_ad_share, mart_checks)
    results = {report.__name__: report(spark, store.location) for report in reports}
    return union_tables(results, source_column="report")
