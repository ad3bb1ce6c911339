from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from roomtally.llm.lm_scoring import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from roomtally.llm.log_bilinear import NUM_NOISE_SAMPLES, LogBilinear
from roomtally.llm.queries import language_model_scores
from tests.llm.corpus import (
    documents,
    assign_fold,
    lowered,
    random_text,
    split_on_whitespace,
    texts_by_id,
)
from tests.support import assert_rows, create_dataframe, collect_sorted_rows


def tokens_of(text: str | None) -> list[str | None]:
    return [*split_on_whitespace(lowered(text)), None]


def unigram_scores(train_texts, texts) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for tokens in map(tokens_of, texts)
    ]


def random_network() -> LogBilinear:
    rng = np.random.default_rng(0)
    untrained = LogBilinear.untrained(
        rng.integers(1, 9, (4, 4)), context=2, dimensions=4, seed=0
    )
    weights = [rng.normal(0, 0.5, matrix.shape) for matrix in untrained.weights]
    return LogBilinear(untrained.log_priors, weights)


def test_counts_match_reference_and_model_beats_unigram_on_held_out_text(
    spark, corpus_dir
):
    texts = texts_by_id(corpus_dir)
    train_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    ]
    n_train_tokens = sum(len(tokens_of(text)) for text in train_texts)
    baseline = unigram_scores(train_texts, texts.values())
    expected = [
        (doc_id, assign_fold(doc_id, 7) == 2, n_tokens, n_known, n_train_tokens, score)
        for doc_id, (n_tokens, n_known, score) in zip(texts, baseline)
    ]
    scored = language_model_scores(spark, corpus_dir).toArrow()
    assert_rows(scored.drop_columns(["score", "perplexity"]), expected)
    held_out = scored.to_pandas().query("held_out")
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1


def test_probabilities_sum_to_one_in_any_context():
    for context in ([16, 16], [3, 16], [0, 9]):
        log_probs = random_network().log_probabilities(
            np.arange(16), np.tile(context, (16, 1))
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_large_logits_do_not_overflow():
    network = random_network()
    network.weights[2] *= 5000
    log_probs = network.log_probabilities(np.arange(16), np.zeros((16, 2), int))
    assert np.isfinite(log_probs).all() and np.exp(log_probs).sum() == pytest.approx(1)


def test_contexts_do_not_cross_document_boundaries():
    contexts = random_network().contexts(
        np.array([1, 2, 3, 4, 5]), np.array([0, 3, 4, 5])
    )
    assert contexts.tolist() == [[16, 16], [1, 16], [2, 1], [16, 16], [16, 16]]


def test_nce_gradients_match_finite_differences():
    network = random_network()
    symbols = np.random.default_rng(1).integers(0, 16, 50)
    contexts = network.contexts(symbols, np.array([0, 20, 50]))
    tokens, classes = network._groups(symbols)
    shared_outputs = network._shared_outputs(classes, np.random.default_rng(2))

    def compute_objective() -> float:
        input_embeddings, context_weights, output_embeddings = network.weights
        total = 0.0
        for group, slot in zip(*np.nonzero(tokens >= 0)):
            token = tokens[group, slot]
            prediction = np.append(
                input_embeddings[contexts[token]].ravel() @ context_weights, 1
            )
            targets = [symbols[token], 16 + symbols[token] // 4]
            odds = (
                np.exp(
                    output_embeddings[[*targets, *shared_outputs[group, 1:]]]
                    @ prediction
                )
                / NUM_NOISE_SAMPLES
            )
            total += np.log(odds[:2]).sum() - np.log1p(odds).sum()
        return total

    gradients = network.gradients(symbols, contexts, np.random.default_rng(2))
    for matrix, gradient in zip(network.weights, gradients):
        before = compute_objective()
        step = np.random.default_rng(3).normal(0, 1e-7, matrix.shape)
        matrix += step
        assert compute_objective() - before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    phrases = [random_text(seed, 4) for seed in range(10)]
    train_texts = [" ".join(rng.choices(phrases, k=100)) for _ in range(400)]
    model = fit_language_model(
        documents(spark, train_texts).coalesce(2), LanguageModelConfig(classes=8)
    )
    ordered_text = " ".join(phrases)
    texts = [ordered_text, " ".join(ordered_text.split()[::-1])]
    ordered_row, reversed_row = sorted(
        score_documents(documents(spark, texts), model).collect()
    )
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert ordered_row.perplexity < 8 and reversed_row.perplexity > 40


def test_untrained_model_matches_unigram_with_few_listed_tokens(either_size):
    train_texts = [
        random_text(seed, 200, "ab") + " " + "long" * 50 for seed in range(5)
    ]
    texts = [*train_texts, "unseen aab", None, None, random_text(9, 200_000, "abc")]
    config = LanguageModelConfig(classes=3, listed_tokens=20, phases=0)
    model = fit_language_model(documents(either_size, train_texts), config)
    docs = create_dataframe(
        either_size, "doc_id bigint, text string", *((None, text) for text in texts)
    )
    scored = score_documents(docs, model).toArrow()
    baseline = scored.select(["n_tokens", "n_known", "base_score"])
    assert_rows(baseline, unigram_scores(train_texts, texts))
    assert scored["score"].to_pylist() == pytest.approx(
        scored["base_score"].to_pylist(), rel=1e-5
    )


def test_training_is_deterministic(spark):
    docs = documents(spark, [random_text(seed, 300, "abc") for seed in range(30)])
    model_a, model_b = (
        fit_language_model(docs, LanguageModelConfig(classes=8, phases=1))
        for _ in range(2)
    )
    assert_rows(
        score_documents(docs, model_a),
        collect_sorted_rows(score_documents(docs, model_b)),
    )


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_df = score_documents(
        documents(spark, ["a b"]), fit_language_model(documents(spark, []))
    )
    assert_rows(scored_df, [(0, 3, 0, 0.0, 0.0, 1.0)])
