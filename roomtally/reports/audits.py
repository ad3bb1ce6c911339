"""Data quality audits of the input tables. Each returns a rule's violations, or no rows if none."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally import quality
from roomtally.functions.times import to_utc_date
from roomtally.operators.reshape import unpivot
from roomtally.operators.union import union_tables
from roomtally.plans.staging import normalize_code
from roomtally.quality import Check, failing_rows_by_variant, run_checks
from roomtally.session import checkpoint
from roomtally.sources.inputs import read_with_file_schema, read_table
from roomtally.sources.schemas import ROOM_TYPES

PLACEHOLDER_COUNTRIES = ("unknown", "N/A", "nowhere")
EXPECTED_BID_RANGE_USD = (Decimal("0.05"), Decimal("5"))
AUDITED_AT = datetime(2024, 3, 14, 6, tzinfo=UTC)


def check_key_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for null and duplicate booking IDs in the feed."""
    feed = read_table(spark, data_dir, "booking_feed")
    null_keys = quality.NotNull("booking_id").failing_rows(feed)
    failures = {
        "not_null": null_keys.groupBy("booking_id").agg(
            F.count("*").alias("n_records")
        ),
        "unique": quality.Unique("booking_id").failing_rows(feed),
    }
    return union_tables(failures, source_column="check_name")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate combinations of user, hotel and check-in date in the feed."""
    rule = quality.UniqueCombination(["user_id", "hotel_name", "check_in_date"])
    return rule.failing_rows(read_table(spark, data_dir, "booking_feed"))


def check_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown room types and placeholder countries in the feed, with row counts."""
    feed = read_table(spark, data_dir, "booking_feed")
    rules = {
        "accepted_values": quality.AcceptedValues("room_type", ROOM_TYPES),
        "not_accepted_values": quality.NotAcceptedValues(
            "country", PLACEHOLDER_COUNTRIES
        ),
    }
    failures = {
        name: rule.failing_rows(feed).toDF("value", "n_records")
        for name, rule in rules.items()
    }
    return union_tables(failures, source_column="check_name")


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks that reference a missing booking or one with a negative price."""
    rule = quality.Relationships(
        "booking_id",
        read_table(spark, data_dir, "bookings"),
        "booking_id",
        child_condition="booking_id <> ''",
        parent_condition="total_price_usd >= 0",
    )
    orphans = rule.failing_rows(read_table(spark, data_dir, "ad_clicks"))
    return orphans.select("click_id", "booking_id")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions with out-of-range bids, for both inclusive and exclusive bounds."""
    rules = {
        "inclusive": quality.AcceptedRange("bid_amount_usd", *EXPECTED_BID_RANGE_USD),
        "exclusive": quality.AcceptedRange(
            "bid_amount_usd", *EXPECTED_BID_RANGE_USD, inclusive=False
        ),
    }
    impressions = read_table(spark, data_dir, "ad_impressions")
    failures = failing_rows_by_variant(impressions, "bounds", rules)
    return failures.select("bounds", "impression_id", "bid_amount_usd")


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-positive stays, underpriced suites and unnormalized payment methods in the feed."""
    conditions = {
        "stay_positive": "check_out_date > check_in_date",
        "suite_priced": "room_type <> 'Suite' OR total_price_usd >= 100",
        "payment_clean": F.col("payment_method") == normalize_code("payment_method"),
    }
    rules = {
        name: quality.ExpressionIsTrue(condition)
        for name, condition in conditions.items()
    }
    failures = failing_rows_by_variant(
        read_table(spark, data_dir, "booking_feed"), "rule", rules
    )
    return failures.select("rule", "feed_id", "booking_id")


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return empty or space-only strings in the feed, flagging those empty before trimming."""
    feed = read_table(spark, data_dir, "booking_feed")
    non_string_columns = [
        name for name, data_type in feed.dtypes if data_type != "string"
    ]
    values = unpivot(
        feed, keep=["feed_id"], remove=non_string_columns, field_name="column_name"
    )
    fails_untrimmed = quality.NotEmptyString("value", trim_spaces=False).violation()
    failures = quality.NotEmptyString("value").failing_rows(values)
    return failures.select(
        "feed_id", "column_name", fails_untrimmed.alias("fails_untrimmed")
    )


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with no converting clicks, plus a table-level failure if no click converted."""
    clicks = read_table(spark, data_dir, "ad_clicks")
    dated_clicks = clicks.withColumn("click_day", to_utc_date("event_timestamp"))
    failures = {
        "day": quality.AtLeastOne("booking_id", group_by=["click_day"]).failing_rows(
            dated_clicks
        ),
        "table": quality.AtLeastOne("booking_id").failing_rows(clicks),
    }
    return union_tables(
        failures, include=["click_day", "n_rows"], source_column="scope"
    )


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners whose bid amount or service fee is constant."""
    failures = {
        column: quality.NotConstant(column, group_by=["partner_id"])
        .failing_rows(read_table(spark, data_dir, table))
        .selectExpr(
            "partner_id", "CAST(min_value AS DECIMAL(14, 4)) AS value", "n_rows"
        )
        for table, column in [
            ("ad_impressions", "bid_amount_usd"),
            ("partner_charges", "service_fee_usd"),
        ]
    }
    return union_tables(failures, source_column="column_name")


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner-day groups where under 95% of impressions have a non-null ``loaded_at``."""
    rule = quality.NotNullProportion(
        "loaded_at", 0.95, group_by=["partner_id", "event_day"]
    )
    return rule.failing_rows(_read_impressions_with_day(spark, data_dir)).drop(
        "n_values"
    )


def check_recency(
    spark: SparkSession, data_dir: str, now: datetime = AUDITED_AT
) -> DataFrame:
    """Return partner placements with no impressions for over a day, by timestamp and by date."""
    impressions = read_table(spark, data_dir, "ad_impressions")
    cleaned = impressions.withColumn("placement", normalize_code("placement"))
    keys = ["partner_id", "placement"]
    recency_rule = partial(
        quality.Recency, "event_timestamp", 1, "day", group_by=keys, now=now
    )
    rules = {"instant": recency_rule(), "date": recency_rule(ignore_time=True)}
    return failing_rows_by_variant(cleaned, "mode", rules).select(
        "mode", *keys, "most_recent"
    )


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking and feed row counts per hotel, with the equal-count and fewer-rows deltas."""
    bookings, feed = _read_bookings_and_feed(spark, data_dir)
    equal_count_rule = quality.EqualRowCount(feed, group_by=["hotel_name"])
    fewer_rows_rule = quality.FewerRowsThan(feed, group_by=["hotel_name"])
    deltas = {
        "diff_count": equal_count_rule.excess(),
        "row_count_delta": fewer_rows_rule.excess(),
    }
    return equal_count_rule.evidence(bookings).withColumns(deltas)


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose row counts differ between the bookings table and the feed."""
    bookings, feed = _read_bookings_and_feed(spark, data_dir)
    rule = quality.CardinalityEquality(
        "user_id", feed, "user_id", ("bookings", "booking_feed")
    )
    return rule.failing_rows(bookings).select("side", "user_id", "num_rows")


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that differ between the bookings table and the feed, ignoring load metadata."""
    bookings, feed = _read_bookings_and_feed(spark, data_dir)
    rule = quality.Equality(feed, exclude=["loaded_at", "feed_id", "delivered_at"])
    return rule.failing_rows(bookings).drop("count_a", "count_b")


def check_equality_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking ID and price pairs, rounded to ten cents, found in only one of the tables."""
    bookings, feed = _read_bookings_and_feed(spark, data_dir)
    rule = quality.Equality(feed, compare=["booking_id", "total_price_usd"], decimals=1)
    return rule.failing_rows(bookings).drop("count_a", "count_b")


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays that overlap, adjoin or leave a gap before the user's next, per gap rule."""
    range_rule = partial(
        quality.ExclusiveRanges,
        "check_in_date",
        "check_out_date",
        group_by=["user_id"],
        tie_breakers=["booking_id"],
    )
    rules = {
        "gaps_allowed": range_rule(gaps="allowed"),
        "gaps_not_allowed": range_rule(gaps="not_allowed"),
        "gaps_required": range_rule(gaps="required"),
        "zero_length_allowed": range_rule(zero_length_allowed=True),
    }
    failures = failing_rows_by_variant(
        read_table(spark, data_dir, "bookings"), "mode", rules
    )
    return failures.selectExpr(
        "mode",
        "booking_id",
        "user_id",
        "check_in_date",
        "check_out_date",
        "next_lower_bound AS next_check_in",
    )


def check_sequential_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offset gaps in each topic partition of the event log."""
    rule = quality.SequentialValues("topic_offset", group_by=["topic_partition"])
    gaps = rule.failing_rows(read_table(spark, data_dir, "booking_events"))
    return gaps.selectExpr(
        "topic_partition", "topic_offset", "previous_value AS previous_offset"
    )


def check_sequential_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a partner's impressions resumed after a gap of at least one day."""
    days = (
        _read_impressions_with_day(spark, data_dir)
        .select("partner_id", "event_day")
        .distinct()
    )
    rule = quality.SequentialValues("event_day", unit="day", group_by=["partner_id"])
    gaps = rule.failing_rows(checkpoint(days))
    return gaps.selectExpr("partner_id", "event_day", "previous_value AS previous_day")


def check_column_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's extra and missing columns relative to the bookings schema."""
    rule = quality.ColumnSet(read_with_file_schema(spark, data_dir, "bookings").columns)
    return rule.failing_rows(read_with_file_schema(spark, data_dir, "booking_feed"))


def check_suite_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed's acceptance suite and return each check's failure count and status."""
    bookings, feed = _read_bookings_and_feed(spark, data_dir)
    checks = [
        Check("delivered_not_null", feed, quality.NotNull("delivered_at")),
        Check("id_not_null", feed, quality.NotNull("booking_id")),
        Check("id_unique", feed, quality.Unique("booking_id"), severity="warn"),
        Check(
            "price_range",
            feed,
            quality.AcceptedRange("total_price_usd", 60, 1200),
            where="room_type = 'Suite'",
            warn_if="> 10",
            error_if="> 1000",
        ),
        Check("same_row_count", feed, quality.EqualRowCount(bookings)),
    ]
    return run_checks(checks)


def _read_bookings_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "bookings"), read_table(
        spark, data_dir, "booking_feed"
    )


def _read_impressions_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    impressions = read_table(spark, data_dir, "ad_impressions")
    return impressions.withColumn("event_day", to_utc_date("event_timestamp"))
