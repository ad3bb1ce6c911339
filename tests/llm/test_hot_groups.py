"""Check that skew (a third of rows sharing one source and text) changes plans but not results."""

from __future__ import annotations

import pytest

from roomtally.llm.lm_scoring import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from roomtally.llm.mixing import mix_sources
from roomtally.llm.simhash import near_duplicate_groups
from roomtally.llm.substrings import remove_repeats
from roomtally.operators.skew import HotKeys
from roomtally.session import run_concurrently
from tests.llm.corpus import random_text
from tests.support import assert_rows, create_dataframe, collect_sorted_rows

# The last word is too long for the language model's vocabulary.
DUPLICATE_TEXT = f"{random_text('copy', 40)} {'x' * 60}"

ROWS = [
    (
        (doc_id, random_text(doc_id, 30), f"source{doc_id}")
        if doc_id % 3
        else (doc_id, DUPLICATE_TEXT, None)
    )
    for doc_id in range(120)
]


def unigram_scores(docs):
    return score_documents(
        docs, fit_language_model(docs, LanguageModelConfig(classes=4, phases=0))
    )


@pytest.mark.parametrize(
    ("operator", "hot_key"),
    [
        (near_duplicate_groups, "fingerprint"),
        (remove_repeats, "source_id"),
        (unigram_scores, "token"),
        (mix_sources, "source"),
    ],
)
def test_salts_hot_key_without_changing_results(
    spark, as_if_large, monkeypatch, operator, hot_key
):
    salted_keys = []
    original_every_salt = HotKeys.every_salt

    def spy_every_salt(hot_keys: HotKeys):
        salted_keys.extend(hot_keys.keys if hot_keys.tasks else [])
        return original_every_salt(hot_keys)

    def run(session):
        docs_df = create_dataframe(
            session, "doc_id bigint, text string, source string", *ROWS
        )
        return operator(docs_df.repartition(4)).toArrow()

    monkeypatch.setattr(HotKeys, "every_salt", spy_every_salt)
    baseline, salted_result = run_concurrently(
        spark, [lambda: run(spark), lambda: run(as_if_large)]
    )
    assert hot_key in salted_keys
    assert_rows(salted_result, collect_sorted_rows(baseline))
