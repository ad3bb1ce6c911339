"""These tests use synthetic nonsense words in place of real insults."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtally.llm.queries import toxicity_scores
from roomtally.llm.toxicity import (
    SparseFeatureMatrix,
    TrainingConfig,
    fit_toxicity,
    minimize_pu_risk,
    score_toxicity,
)
from tests.llm.corpus import (
    document_rows,
    documents,
    assign_fold,
    random_text,
    write_corpus,
)
from tests.support import assert_rows, create_dataframe, collect_sorted_rows, sample_dir


def make_text(doc_id: int) -> str:
    """Generate random text, appending two insults with a shared stem to every fifth document."""
    rng = random.Random(doc_id)
    insults = [
        f"zorg{rng.choice(['ling', 'ish', 'oid'])}"
        for _ in range(2 * (doc_id % 5 == 0))
    ]
    return " ".join([random_text(doc_id, rng.randint(5, 150), "abcd"), *insults])


TEXTS = [make_text(doc_id) for doc_id in range(1500)]


@pytest.fixture(scope="module")
def model(spark):
    positives_df = create_dataframe(
        spark, "doc_id bigint", *zip(range(0, 1500, 20)), (0,), (None,), (9999,)
    )
    return fit_toxicity(
        documents(spark, TEXTS), positives_df, 0.2, TrainingConfig(max_examples=1000)
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    labels_df = spark.read.parquet(f"{sample_dir('sf0.1')}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, sample_dir("sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_detects_unlabeled_toxic_texts(spark, model):
    flagged_df = score_toxicity(documents(spark, TEXTS), model).filter("score >= 0.5")
    assert_rows(flagged_df.select("doc_id"), zip(range(0, 1500, 5)))


def test_detects_unseen_inflections_and_does_not_truncate_long_texts(spark, model):
    long_text = random_text(0, 300_000, "efgh")
    texts = ["ZORGFUL, zorgest!", long_text + " zorgling" * 9000, long_text, "", None]
    scored_df = score_toxicity(documents(spark, texts), model).selectExpr(
        "doc_id", "score >= 0.5"
    )
    assert_rows(scored_df, enumerate([True, True, False, False, False]))


def test_pu_risk_applies_non_negative_correction():
    row_ids = np.arange(200)
    one_hot_features = SparseFeatureMatrix(row_ids, np.ones(200), np.arange(201))
    unregularized_config = TrainingConfig(weight_decay=0)
    parameters = minimize_pu_risk(
        one_hot_features, 200, row_ids < 50, row_ids >= 50, 0.3, unregularized_config
    )
    scores = 1 / (1 + np.exp(-parameters[:-1] - parameters[-1]))
    assert scores[50:].mean() - 0.3 * scores[:50].mean() > -0.03


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(flip: bool) -> list[tuple]:
        labels = [
            (n, None, int((n % 5 == 0) != (flip and assign_fold(n, 5) == 0)))
            for n in range(300)
        ]
        tmp_dir = tmp_path_factory.mktemp("labels")
        data_dir = write_corpus(
            spark, tmp_dir, document_rows(TEXTS[:400]), labels=labels
        )
        return collect_sorted_rows(toxicity_scores(spark, data_dir))

    assert compute_scores(flip=True) == compute_scores(flip=False)


def test_scores_are_near_zero_without_positive_examples(spark):
    docs = documents(spark, TEXTS[:20])
    model = fit_toxicity(docs, create_dataframe(spark, "doc_id bigint"), prior=0.0)
    assert score_toxicity(docs, model).filter("score BETWEEN 0 AND 0.01").count() == 20
