from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomtally.llm.quality import (
    STANDARD_RULES,
    Rule,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
)
from roomtally.llm.queries import quality_verdicts
from tests.llm.corpus import documents, random_text, split_on_whitespace, texts_by_id
from tests.support import assert_rows

# Synthetic low-quality texts, each designed to fail one rule.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 19),
    "repeated_passages": f"{random_text(2, 20)} {random_text(3, 40)} {random_text(2, 20)}",
    "symbols": random_text(4, 50).replace(" ", "## ", 5),
    "shouting": random_text(5, 50).upper(),
    "repeated_lines": "\n".join([random_text(6, 200), *["menu"] * 6]),
    "bullet_list": "\n".join(f"- {random_text(line, 8)}" for line in range(10)),
    "broken_encoding": random_text(7, 50).replace("e", "�"),
    "few_letters": " ".join(str(1000 + 37 * i) for i in range(50)),
    "word_length": " ".join(
        random_text(seed, 5).replace(" ", "") for seed in range(30)
    ),
    "small_vocabulary": " ".join(
        word[0] * 3 for word in random_text(8, 400, "abcdefghijkl").split()
    ),
}


def reference_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference(spark, corpus_dir):
    expected = [
        (doc_id, *reference_metrics(text))
        for doc_id, text in texts_by_id(corpus_dir).items()
    ]
    assert_rows(quality_verdicts(spark, corpus_dir).drop("kept"), expected)


def test_filter_decisions_agree_with_quality_labels(spark, corpus_dir):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    evaluated_df = (
        quality_verdicts(spark, corpus_dir)
        .filter("n_words >= 20")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        evaluated_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_each_rule_rejects_its_low_quality_example(spark):
    evaluated_df = evaluate_quality(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), random_text(0, 20)]),
        STANDARD_RULES,
    )
    assert_rows(
        evaluated_df.select("doc_id", "rejected_by"),
        enumerate([*LOW_QUALITY_TEXTS, None]),
    )
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in STANDARD_RULES]


def test_rule_order_does_not_affect_retained_rows(spark):
    docs = documents(spark, [*LOW_QUALITY_TEXTS.values(), random_text(0, 20)])
    evaluated_df = evaluate_quality(docs, STANDARD_RULES[::-1])
    assert_rows(
        evaluated_df.filter("kept").select("doc_id"), [(len(LOW_QUALITY_TEXTS),)]
    )


def test_rules_are_ordered_by_rejections_per_second(spark):
    docs = documents(
        spark,
        [LOW_QUALITY_TEXTS["symbols"]] * 30
        + [random_text(seed, 30) for seed in range(10)],
    )
    cascade = plan_cascade(docs)
    assert (cascade[0].name, cascade[0].rejected_share) == ("symbols", 0.75)
    remaining_costs = [rule.seconds for rule in cascade[1:]]
    assert remaining_costs == sorted(remaining_costs) and len(cascade) == len(
        STANDARD_RULES
    )


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule(
        "trap", lambda metric: F.raise_error(metric("n_words").cast("string")).isNull()
    )
    cascade = [STANDARD_RULES[0], raising_rule, raising_rule]
    assert (
        evaluate_quality(documents(spark, ["short"]), cascade).first().rejected_by
        == "too_short"
    )
    with pytest.raises(Exception, match="25"):
        evaluate_quality(documents(spark, [random_text(0, 25)]), cascade).collect()


def test_measures_long_text_without_truncation(spark):
    text = f"{random_text(1, 30)} {random_text(2, 150_000)} {random_text(1, 30)}"
    evaluated_df = evaluate_quality(
        documents(spark, [text]), STANDARD_RULES, ["n_words", "n_repeat_words"]
    )
    assert_rows(
        evaluated_df.select("n_words", "n_repeat_words", "kept"), [(150_060, 60, True)]
    )


def test_filter_returns_valid_rows_unchanged(spark):
    valid_text = random_text(0, 40)
    assert_rows(
        drop_low_quality(documents(spark, [None, valid_text, "", valid_text])),
        [(1, valid_text), (3, valid_text)],
    )
