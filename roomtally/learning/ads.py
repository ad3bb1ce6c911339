"""Click and booking conversion prediction using a time-based train/holdout split."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.learning.propensity import Feature, PropensityModel
from roomtally.plans.staging import AdTables
from roomtally.session import checkpoint

TRAINING_CUTOFF = datetime(2024, 2, 25, tzinfo=UTC)

PLACEMENT = Feature("placement", "placement")
PARTNER = Feature("partner", "partner_id", buckets=4096)
HOTEL = Feature("hotel", "hotel_name", buckets=16384)
BID_LEVEL = Feature(
    "bid_level", "floor(log2(least(greatest(bid_amount_usd, 0.01), 8)))"
)
TIME_OF_DAY = Feature(
    "time_of_day", "pmod(floor(unix_seconds(event_timestamp) / 10800), 8)"
)
CLICK_DELAY = Feature(
    "click_delay",
    "floor(log2(least(greatest(unix_seconds(event_timestamp) - unix_seconds(shown_at), 1), 256)))",
)

CLICK_FEATURES = (PLACEMENT, PARTNER, BID_LEVEL, TIME_OF_DAY, HOTEL)
CONVERSION_FEATURES = (PLACEMENT, PARTNER, CLICK_DELAY, HOTEL)


def score_impressions(
    impressions: DataFrame, clicks: DataFrame, trained_until: datetime
) -> DataFrame:
    """Return ``clicked`` and ``p_click`` for staged impressions at or after ``trained_until``."""
    labels_df = clicks.selectExpr("impression_id", "true AS clicked").distinct()
    labeled_df = impressions.join(labels_df, "impression_id", "left").fillna(
        {"clicked": False}
    )
    scored_df = _fit_and_score_holdout(
        labeled_df, "clicked", CLICK_FEATURES, trained_until, "p_click"
    )
    return scored_df.select("impression_id", "clicked", "p_click")


def score_clicks(
    impressions: DataFrame, clicks: DataFrame, trained_until: datetime
) -> DataFrame:
    """Return ``led_to_booking`` and ``p_booking`` for staged clicks at or after ``trained_until``."""
    features_df = impressions.selectExpr(
        "impression_id",
        "event_timestamp AS shown_at",
        "placement",
        "partner_id",
        "hotel_name",
    )
    label_col = "led_to_booking"
    labels_df = clicks.select("click_id", "impression_id", "event_timestamp", label_col)
    # Checkpoint so that training and scoring do not each recompute the join with all impressions.
    labeled_df = checkpoint(
        labels_df.join(features_df, "impression_id").drop("impression_id")
    )
    scored_df = _fit_and_score_holdout(
        labeled_df, label_col, CONVERSION_FEATURES, trained_until, "p_booking"
    )
    return scored_df.select("click_id", label_col, "p_booking")


def learn_click_probability(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on impressions before the cutoff and predict click probability for the rest."""
    ads = AdTables.read(spark, data_dir)
    return score_impressions(ads.stg_ad_impressions, ads.stg_ad_clicks, trained_until)


def learn_booking_conversion(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on clicks before the cutoff and predict booking probability for the rest."""
    ads = AdTables.read(spark, data_dir)
    return score_clicks(ads.impressions_for_clicks, ads.stg_ad_clicks, trained_until)


def _fit_and_score_holdout(
    labeled_df: DataFrame,
    label_col: str,
    features: Sequence[Feature],
    cutoff: datetime,
    score_col: str,
) -> DataFrame:
    is_train = F.col("event_timestamp") < cutoff
    model = PropensityModel.fit(labeled_df.filter(is_train), label_col, features)
    return labeled_df.filter(~is_train).withColumn(score_col, model.probability())
