"""A stagewise additive propensity model that adjusts the log-odds one feature at a time.

For each category of a feature, observed outcomes are compared with the current model's predictions.
An estimate from ten clicks on a hotel is less reliable than one from a million on a placement, so
each effect is shrunk according to its sample size and the feature's between-category variance,
estimated as in DerSimonian and Laird, "Meta-analysis in clinical trials" (1986). Features with no
signal shrink to zero, and there is no regularization parameter to tune.

Feature hashing maps categories to a fixed number of buckets. This bounds the model size regardless
of the data, and buckets unseen in training have zero effect.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.session import checkpoint

# Keep probabilities at least this far from 0 and 1 so that log loss is always finite.
PROBABILITY_MARGIN = 1e-9


@dataclass(frozen=True)
class Feature:
    """A categorical feature defined by a SQL expression and a number of hash buckets."""

    name: str
    sql: str
    buckets: int = 1024

    def bucket(self) -> Column:
        return F.expr(
            f"CAST(pmod(xxhash64({self.sql}), {self.buckets}) AS INT) AS {self.name}"
        )


@dataclass(frozen=True)
class PropensityModel:
    """A log-odds model with an intercept and an additive effect for each feature bucket."""

    intercept: float
    effects: dict[Feature, list[float]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, features: Sequence[Feature]
    ) -> PropensityModel:
        """Fit a model for the boolean ``label_col``. List the most predictive features first.

        The training data is scanned once and aggregated to one row per bucket combination. Each
        feature then requires one aggregation over those rows.
        """
        counts_df = checkpoint(
            train_df.groupBy(*(feature.bucket() for feature in features)).agg(
                F.count("*").alias("trials"), F.count_if(label_col).alias("successes")
            )
        )
        trials, successes = counts_df.selectExpr(
            "sum(trials)", "sum(successes)"
        ).first()
        model = cls(float(_logit(((successes or 0) + 1) / ((trials or 0) + 2))), {})
        for feature in features if trials else ():
            predicted_rate = model._probability(
                [F.col(fitted.name) for fitted in model.effects]
            )
            totals_df = counts_df.groupBy(feature.name).agg(
                F.sum("trials"),
                F.sum("successes"),
                F.sum(F.col("trials") * predicted_rate),
            )
            bucket_ids, *counts = np.array(totals_df.collect()).T
            effects = np.zeros(feature.buckets)
            effects[bucket_ids.astype(int)] = _estimate_smoothed_effects(*counts)
            model = replace(model, effects={**model.effects, feature: effects.tolist()})
        return model

    def probability(self) -> Column:
        """Return the probability predicted from a row's feature columns, strictly between 0 and 1."""
        return self._probability([feature.bucket() for feature in self.effects])

    def _probability(self, buckets: Sequence[Column]) -> Column:
        log_odds = F.lit(self.intercept)
        for effects, bucket in zip(self.effects.values(), buckets):
            # Pass the list as a single JSON literal, which Spark constant-folds into an array.
            log_odds += F.get(
                F.from_json(F.lit(json.dumps(effects)), "ARRAY<DOUBLE>"), bucket
            )
        return PROBABILITY_MARGIN + (1 - 2 * PROBABILITY_MARGIN) / (
            1 + F.exp(-log_odds)
        )


def _estimate_smoothed_effects(
    trials: np.ndarray, observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Estimate each bucket's log-odds effect, shrinking the observed rate toward the expected rate."""
    prior_rate = expected / trials
    weight = expected * (1 - prior_rate)
    excess_dispersion = np.sum((observed - expected) ** 2 / weight) - (len(weight) - 1)
    if len(weight) < 2 or excess_dispersion <= 0:
        return np.zeros(len(weight))
    effect_variance = excess_dispersion / (
        weight.sum() - np.sum(weight**2) / weight.sum()
    )
    reliability = 1 - 1 / (1 + effect_variance * weight)
    return _logit(prior_rate + reliability * (observed - expected) / trials) - _logit(
        prior_rate
    )


def _logit(rate: np.ndarray | float) -> np.ndarray:
    rate = np.clip(rate, PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)
    return np.log(rate / (1 - rate))
