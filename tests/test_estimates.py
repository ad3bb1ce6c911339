"""Tests that sketches stay within error bounds and models outperform baselines on holdout data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from roomtally.learning.ads import (
    TRAINING_CUTOFF,
    learn_booking_conversion,
    learn_click_probability,
)
from roomtally.learning.propensity import Feature, PropensityModel
from roomtally.reports.delivery import BID_QUANTILES, approx_bid_quantiles
from roomtally.reports.stays import approx_unique_guests
from tests.records import click, impression
from tests.support import (
    assert_rows,
    append_records,
    create_dataframe,
    collect_sorted_rows,
    sample_dir,
    read_records,
)


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, messy_dir, empty_dir):
    return {"sample": sample_dir("sf0.1"), "messy": messy_dir, "empty": empty_dir}[
        request.param
    ]


def staged_impressions(data_dir):
    return [
        row | {"placement": row["placement"].strip(" ").lower()}
        for row in read_records(data_dir, "ad_impressions")
        if row["bid_amount_usd"] >= 0
    ]


def log_loss(predictions):
    return -sum(math.log(prob if label else 1 - prob) for label, prob in predictions)


def smoothed_rate(labels):
    return (sum(labels) + 1) / (len(labels) + 2)


def test_approx_unique_guests_is_within_five_percent(spark, data_dir):
    guests = defaultdict(list, {("all", None, None): []})
    for row in read_records(data_dir, "bookings"):
        country = row["country"].strip(" ")
        hotel = row["hotel_name"].strip(" ")
        if row["total_price_usd"] >= 0:
            for key in [
                ("hotel", country, hotel),
                ("country", country, None),
                ("all", None, None),
            ]:
                guests[key].append(row["user_id"])

    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_unique_guests(spark, data_dir))
    }
    assert estimates.keys() == guests.keys()
    for key, user_ids in guests.items():
        assert estimates[key] == (
            len(user_ids),
            pytest.approx(len(set(user_ids)), rel=0.05, abs=2),
        )


def test_bid_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    bids_by_group = defaultdict(list)
    for row in staged_impressions(data_dir):
        bids_by_group[row["partner_id"], row["placement"]].append(row["bid_amount_usd"])

    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_bid_quantiles(spark, data_dir))
    }
    assert estimates.keys() == bids_by_group.keys()
    for key, (count, *quantiles) in estimates.items():
        bids = sorted(bids_by_group[key])
        assert count == len(bids) and quantiles == sorted(quantiles)
        for quantile_level, bid in zip(BID_QUANTILES.values(), quantiles):
            assert bid in bids
            assert bisect_left(bids, bid) <= (quantile_level + 0.005) * count + 1
            assert bisect_right(bids, bid) >= (quantile_level - 0.005) * count - 1


def test_click_model_outperforms_placement_ctr_baseline(spark):
    data_dir = sample_dir("sf0.1")
    clicked_ids = {row["impression_id"] for row in read_records(data_dir, "ad_clicks")}
    train_labels, holdout = defaultdict(list), {}
    for row in staged_impressions(data_dir):
        if row["event_timestamp"] < TRAINING_CUTOFF:
            train_labels[row["placement"]].append(row["impression_id"] in clicked_ids)
        else:
            holdout[row["impression_id"]] = row["placement"]
    rates = {
        placement: smoothed_rate(train_labels[placement])
        for placement in set(holdout.values())
    }

    scores = collect_sorted_rows(learn_click_probability(spark, data_dir))
    assert [row[:2] for row in scores] == [
        (key, key in clicked_ids) for key in sorted(holdout)
    ]
    baseline = log_loss(
        (key in clicked_ids, rates[placement]) for key, placement in holdout.items()
    )
    assert log_loss(row[1:] for row in scores) < 0.98 * baseline


def test_conversion_model_outperforms_global_rate_baseline(spark):
    data_dir = sample_dir("sf0.1")
    impression_ids = {row["impression_id"] for row in staged_impressions(data_dir)}
    train_labels, holdout_labels = {}, {}
    for row in read_records(data_dir, "ad_clicks"):
        if row["impression_id"] in impression_ids:
            split = (
                train_labels
                if row["event_timestamp"] < TRAINING_CUTOFF
                else holdout_labels
            )
            split[row["click_id"]] = row["booking_id"] is not None
    rate = smoothed_rate(train_labels.values())

    scores = collect_sorted_rows(learn_booking_conversion(spark, data_dir))
    assert [row[:2] for row in scores] == sorted(holdout_labels.items())
    baseline = log_loss((label, rate) for label in holdout_labels.values())
    assert log_loss(row[1:] for row in scores) < 0.98 * baseline


@pytest.mark.parametrize("job", [learn_click_probability, learn_booking_conversion])
def test_scores_are_valid_probabilities_on_messy_and_empty_input(
    spark, messy_dir, empty_dir, job
):
    scores = collect_sorted_rows(job(spark, messy_dir))
    assert scores and all(0 < prob < 1 for *_, prob in scores)
    assert_rows(job(spark, empty_dir), [])


def test_click_model_recovers_synthetic_partner_effect_from_noisy_data(spark, tmp_path):
    rng = random.Random(0)
    ctr_by_partner = {"good": 0.4, "": 0.2, "poor 🏨": 0.05}
    impressions = [
        impression(
            str(i),
            rng.choice(["0", "0.5", "999999.9999"]),
            partner_id=rng.choice(list(ctr_by_partner)),
            hotel_name=rng.choice(["", "\t", f"seen once {i}"]),
            event_timestamp=TRAINING_CUTOFF + timedelta(minutes=i - 3000),
        )
        for i in range(4000)
    ]
    true_probs = {
        row["impression_id"]: ctr_by_partner[row["partner_id"]] for row in impressions
    }
    clicked_ids = [key for key, prob in true_probs.items() if rng.random() < prob]
    append_records(tmp_path, "ad_impressions", impressions)
    append_records(
        tmp_path,
        "ad_clicks",
        [click(f"{key}.{n}", key) for key in clicked_ids for n in range(2)],
    )

    scores = collect_sorted_rows(learn_click_probability(spark, str(tmp_path)))
    optimal_loss = log_loss((label, true_probs[key]) for key, label, _ in scores)
    assert len(scores) == 1000
    assert log_loss(row[1:] for row in scores) < 1.02 * optimal_loss


def test_holdout_labels_do_not_leak_into_click_scores(spark, messy_dir, tmp_path):
    impressions = read_records(messy_dir, "ad_impressions")
    train_ids = {
        row["impression_id"]
        for row in impressions
        if row["event_timestamp"] < TRAINING_CUTOFF
    }
    clicks = read_records(messy_dir, "ad_clicks")
    append_records(tmp_path, "ad_impressions", impressions)
    append_records(
        tmp_path,
        "ad_clicks",
        [row for row in clicks if row["impression_id"] in train_ids],
    )
    scores_df = learn_click_probability(spark, str(tmp_path)).drop("clicked")
    assert_rows(
        scores_df,
        collect_sorted_rows(learn_click_probability(spark, messy_dir).drop("clicked")),
    )


def test_predicts_observed_rate_for_frequent_categories_and_global_rate_for_unseen(
    spark,
):
    train_df = spark.range(20_000).selectExpr(
        "IF(id < 10000, 'weak', 'strong') AS kind",
        "id % 10 < IF(id < 10000, 1, 7) AS won",
    )
    model = PropensityModel.fit(train_df, "won", [Feature("kind", "kind")])
    categories_df = create_dataframe(
        spark, "kind STRING", ("strong",), ("unseen",), ("weak",)
    )
    scores_df = categories_df.select("kind", F.round(model.probability(), 2))
    assert_rows(scores_df, [("strong", 0.7), ("unseen", 0.4), ("weak", 0.1)])


@pytest.mark.parametrize(("examples", "expected"), [(0, 0.5), (98, 0.01)])
def test_predicts_smoothed_rate_without_positive_labels(spark, examples, expected):
    train_df = spark.range(examples).selectExpr("id", "false AS won")
    model = PropensityModel.fit(train_df, "won", [Feature("parity", "id % 2")])
    assert_rows(spark.range(1).select(F.round(model.probability(), 6)), [(expected,)])
