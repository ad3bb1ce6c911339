"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

Moderation produces positive examples but no negatives. Non-negative positive-unlabelled (PU)
learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) does not need them. The risk on clean text is
estimated as the risk on unlabelled text minus the toxic contribution, weighted by the class prior.
A negative estimate indicates overfitting, in which case a gradient ascent step is taken instead.

The model is linear in word and stem densities, so an isolated word in a long text has little
effect. It is trained on a sample of at most ``max_examples`` documents of each kind. Feature
selection and extraction run in Spark, so only a small sparse matrix is collected to the driver.

Scores depend only on the text. Null and empty texts are scored as having no features. Duplicate
texts count once in feature selection, but every copy counts in the risk. Without toxic examples,
every score is near 0. Texts are never truncated, empty input produces no rows, and other columns
pass through unless they are named ``score``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    combined_hash,
    find_sorted,
    segment_ids,
    segment_sums,
)
from roomtally.llm.chunks import Columns, aggregate_text_counts, apply_text_udf
from roomtally.llm.words import LOWER_SPLIT_AT_PUNCTUATION, WordBatch, hash_words
from roomtally.session import materialize

# Byte lengths of the word prefixes used as stems.
STEM_BYTES = (4, 5, 6)

# Feature density is measured in occurrences per this many words.
DENSITY_WORDS = 100

_MIN_PRIOR = 1e-4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    ``least_evidence`` is the minimum log-likelihood ratio for a feature being more common in toxic
    text than in all text. The top ``max_features`` qualifying features are selected.
    """

    max_examples: int = 20_000
    max_features: int = 1_000
    least_evidence: float = 1.0
    steps: int = 400
    learning_rate: float = 0.3
    weight_decay: float = 0.002


@dataclass(frozen=True)
class SparseFeatureMatrix:
    """A CSR matrix: row ``i`` has ``values`` in ``columns`` at ``bounds[i]:bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], features: np.ndarray) -> SparseFeatureMatrix:
        """Build a matrix of feature densities, one row per text. ``features`` must be sorted."""
        doc_indices, word_ids, vocab_features = _extract_features(texts)
        num_features = len(features)
        cells = []
        for columns in find_sorted(features, vocab_features):
            known = np.flatnonzero((columns < num_features)[word_ids])
            cells.append(doc_indices[known] * num_features + columns[word_ids[known]])
        cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        bounds = np.searchsorted(cells, np.arange(len(texts) + 1) * num_features)
        rows, columns = np.divmod(cells, max(num_features, 1))
        return cls(
            columns, _feature_density(counts, np.bincount(doc_indices)[rows]), bounds
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return segment_sums(self.values * weights[self.columns], self.bounds, float)

    def transposed_times(self, vector: np.ndarray, num_features: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one entry per row."""
        products = self.values * np.repeat(vector, np.diff(self.bounds))
        return np.bincount(self.columns, products, num_features)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with sorted word and stem hashes, their weights, and a log-odds bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> Columns:
        """Estimate the probability that each text is toxic."""
        log_odds = (
            SparseFeatureMatrix.of(texts, self.features).times(self.weights) + self.bias
        )
        return {"score": _sigmoid(log_odds)}


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train with all ``docs`` as unlabelled examples and those in ``toxic_ids`` as positives.

    ``prior`` is the fraction of all documents that are toxic, whether confirmed or not.
    """
    prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
    sample = _sample_training_docs(docs, toxic_ids, config.max_examples)
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), np.log(_MIN_PRIOR))
    features = _select_features(
        sample, class_counts[True], class_counts[False], prior, config
    )

    def vectorize(texts: list[bytes]) -> Columns:
        matrix = SparseFeatureMatrix.of(texts, features)
        return {
            name: to_list_array(getattr(matrix, name), matrix.bounds)
            for name in ("columns", "values")
        }

    vector = apply_text_udf(
        vectorize, "columns array<int>, values array<double>"
    ).alias("row")
    vectorized = sample.select(
        "toxic", "copies", F.xxhash64("text").alias("draw"), vector
    )
    ordered = vectorized.orderBy(F.desc("toxic"), "draw").limit(2 * config.max_examples)
    table = ordered.select("toxic", "copies", "row.*").toArrow()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    examples = SparseFeatureMatrix(
        columns, values, lengths_to_offsets(pc.list_value_length(table["values"]))
    )
    is_toxic = table["toxic"].to_numpy()
    copies = table["copies"].to_numpy()
    *weights, bias = minimize_pu_risk(
        examples, len(features), copies * is_toxic, copies * ~is_toxic, prior, config
    )
    return ToxicityModel(features, np.array(weights), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1. Texts scoring at least 0.5 are considered toxic."""
    return docs.withColumn("score", apply_text_udf(model.score, "score double").score)


def minimize_pu_risk(
    examples: SparseFeatureMatrix,
    num_features: int,
    positive_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimize the non-negative PU risk under sigmoid loss and return the weights, then the bias.

    ``positive_counts`` and ``unlabelled_counts`` give each example's frequency in those sets. The
    optimizer is Adam. Features are selected as toxicity indicators, so weights stay non-negative.
    """
    pos_coef = prior * positive_counts / positive_counts.sum()
    neg_coef = unlabelled_counts / unlabelled_counts.sum() - pos_coef
    decay = config.weight_decay * prior / positive_counts.sum()
    parameters = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(1, config.steps + 1):
        scores = _sigmoid(examples.times(parameters[:-1]) + parameters[-1])
        is_overfitting = neg_coef @ scores < 0
        logit_grad = (
            (-neg_coef if is_overfitting else neg_coef - pos_coef)
            * scores
            * (1 - scores)
        )
        weight_grad = (
            examples.transposed_times(logit_grad, num_features)
            + decay * parameters[:-1]
        )
        gradient = np.append(weight_grad, logit_grad.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        parameters -= config.learning_rate * first_moment / (1 - 0.9**step) / scale
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters


def _sample_training_docs(
    docs: DataFrame, toxic_ids: DataFrame, size: int
) -> DataFrame:
    """Sample up to ``size`` toxic and about ``size`` unlabelled texts, with duplicate counts."""
    sampled_ids = (
        toxic_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(size)
    )
    confirmed = F.broadcast(sampled_ids.withColumn("confirmed", F.lit(True)))
    flagged = docs.select("doc_id", "text").join(confirmed, "doc_id", "left")
    is_sampled = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5 <= size / max(
        docs.count(), 1
    )
    label = F.explode(F.array_compact(F.array("confirmed", F.when(is_sampled, False))))
    examples = flagged.select("text", label.alias("toxic"))
    return materialize(
        examples.groupBy("text", "toxic").agg(F.count("*").alias("copies"))
    )


def _select_features(
    sample: DataFrame,
    n_toxic: int,
    n_unlabelled: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Select features with clearly higher density in toxic text. Few occur in any one text."""

    def sum_densities(texts: list[bytes], toxic: pa.Array) -> Columns:
        doc_indices, word_ids, vocab_features = _extract_features(texts)
        features, feature_ids = np.unique(vocab_features, return_inverse=True)
        cells = (
            feature_ids.reshape(vocab_features.shape)[:, word_ids] * len(texts)
            + doc_indices
        )
        cells, counts = np.unique(cells, return_counts=True)
        columns, rows = np.divmod(cells, len(texts))
        # Quantize to integer thousandths so totals do not depend on summation order.
        thousandths = np.ceil(
            1000 * _feature_density(counts, np.bincount(doc_indices)[rows])
        )
        totals = np.bincount(
            2 * columns + toxic.to_numpy(False)[rows], thousandths
        ).astype(int)
        nonzero = np.flatnonzero(totals)
        return {
            "feature": features[nonzero // 2],
            "toxic": nonzero % 2 == 1,
            "n": totals[nonzero],
        }

    counts = aggregate_text_counts(
        sample, sum_densities, "feature bigint, toxic boolean", "toxic"
    )
    stats = counts.groupBy("feature").agg(
        F.expr("sum(IF(toxic, n, 0)) / 1000 AS in_toxic"),
        F.expr("sum(IF(toxic, 0, n)) / 1000 AS in_any"),
    )
    observed = F.col("in_toxic")
    expected = (F.col("in_any") + 1) * (n_toxic / (n_unlabelled + 2))
    llr = _kl_divergence_term(observed, expected) + _kl_divergence_term(
        n_toxic - observed, n_toxic - expected
    )
    # Even a word that occurs only in toxic texts has a lift of just 1 / prior.
    min_lift = min(2, prior**-0.5)
    candidates = stats.filter(
        (observed > min_lift * expected) & (llr >= config.least_evidence)
    )
    top_features = candidates.orderBy(llr.desc(), "feature").limit(config.max_features)
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _kl_divergence_term(observed: Column, expected: Column) -> Column:
    return F.coalesce(observed * F.log(observed / expected), F.lit(0.0))


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index and vocabulary id, and a word and stem hash column per id."""
    words = WordBatch.of(texts, LOWER_SPLIT_AT_PUNCTUATION)
    vocab, word_ids = words.encode()
    prefixes = np.array(vocab.to_numpy(False), "S8").view("<u8")
    stems = [
        combined_hash(prefixes & np.uint64(256**size - 1), np.full(len(prefixes), size))
        for size in STEM_BYTES
    ]
    return (
        segment_ids(words.bounds),
        word_ids,
        np.stack([hash_words(vocab), *stems]).view(np.int64),
    )


def _feature_density(counts: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
    """Compute feature density, saturating at 1 so that no single text dominates."""
    return np.tanh(counts * DENSITY_WORDS / (doc_lengths + DENSITY_WORDS))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
