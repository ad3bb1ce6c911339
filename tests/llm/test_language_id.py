from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from roomtally.llm.kneser_ney import CharNgrams
from roomtally.llm.language_id import fit_language_identifier, identify_languages
from roomtally.llm.queries import document_languages
from tests.llm.corpus import documents, assign_fold, random_text
from tests.support import assert_rows, create_dataframe, read_records

SCHEMA = "text string, lang string"

# Two synthetic languages that share half their alphabets.
LETTERS = {"north": "abcdeé", "south": "deéfg𝒜"}


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [
        (random_text(seed, 60, alphabet), lang)
        for lang, alphabet in LETTERS.items()
        for seed in range(500)
    ]
    return fit_language_identifier(
        create_dataframe(spark, SCHEMA, *rows, ("zzz", None)), calibration_share=0.3
    )


def reference_bits_per_ngram(training_texts: list[str], text: str) -> float:
    def extract_ngrams(doc: str) -> list[str]:
        padded = f"^^ {doc} "
        return [padded[i : i + 4] for i in range(len(padded) - 3)]

    counts_by_order = [
        Counter(ngram for doc in training_texts for ngram in extract_ngrams(doc))
    ]
    for _ in range(3):
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    total_bits = 0.0
    for ngram in extract_ngrams(text):
        probability = 2.0**-16
        for order, counts in enumerate(counts_by_order, 1):
            n1, n2 = (1 + list(counts.values()).count(n) for n in (1, 2))
            discount = n1 / (n1 + 2 * n2)
            if successor_counts := [
                n for other, n in counts.items() if other[:-1] == ngram[-order:-1]
            ]:
                discounted_count = max(counts[ngram[-order:]] - discount, 0)
                probability = (
                    discounted_count + discount * len(successor_counts) * probability
                ) / sum(successor_counts)
        total_bits -= math.log2(probability)
    return total_bits / len(extract_ngrams(text))


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    docs_by_id = {
        record["doc_id"]: record for record in read_records(corpus_dir, "documents")
    }
    rows = document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(docs_by_id)
    for row in rows:
        has_letter = any(map(str.isalpha, docs_by_id[row.doc_id]["text"] or ""))
        assert (row.lang_pred != "und") == has_letter and 0 <= row.score <= 1
        assert row.held_out == (assign_fold(row.doc_id, 5) == 0)
    eval_rows = [row for row in rows if row.held_out and docs_by_id[row.doc_id]["lang"]]
    assert (
        np.mean([row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in eval_rows])
        > 0.99
    )


def test_cross_entropy_matches_reference_kneser_ney(spark):
    training_texts = [random_text(seed, 30, "abcé") for seed in range(5)]
    text = random_text(9, 12, "abcéz")
    identifier = fit_language_identifier(
        create_dataframe(spark, SCHEMA, *((doc, "x") for doc in training_texts))
    )
    result = identifier.identify([f" {text.upper().replace(' ', ', 1 ')}!".encode()])
    assert result["cross_entropy"][0].as_py() == pytest.approx(
        reference_bits_per_ngram(training_texts, text)
    )


def test_pruned_model_respects_max_entries_and_stays_normalized(spark):
    model = fit_language_identifier(
        create_dataframe(spark, SCHEMA, (random_text(0, 3000), "x")), max_entries=400
    ).models["x"]
    assert 0 < sum(len(level.grams) for level in model.levels) <= 400
    for ngram_hash in CharNgrams.of([b"abc xyz"]).hashes:
        successors = ngram_hash >> 16 << 16 | np.arange(2**16, dtype=np.uint64)
        assert np.exp2(-model.surprise(successors)).sum() == pytest.approx(1)


def test_accepts_known_language_and_rejects_unknown_language(spark, two_languages):
    texts = [random_text(-n - 1, 60, LETTERS["south"]) for n in range(400)] + [
        random_text(0, 60, "abcxyz")
    ]
    result_df = identify_languages(
        documents(spark, texts), two_languages, false_rejections=0.05
    )
    *known_rows, unknown_row = result_df.orderBy("doc_id").collect()
    assert {row.closest_language for row in known_rows} == {"south"}
    assert np.mean([row.language == "und" for row in known_rows]) < 0.1
    assert (unknown_row.closest_language, unknown_row.language) == ("north", "und")


def test_long_text_is_classified_without_truncation(spark, two_languages):
    text = f"{random_text(0, 100_000, LETTERS['north'])} {random_text(0, 300_000, LETTERS['south'])}"
    result_df = identify_languages(documents(spark, [text]), two_languages)
    assert result_df.select("closest_language").first()[0] == "south"


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_identifier = fit_language_identifier(
        create_dataframe(spark, SCHEMA, ("same", "b"), ("same", "a"), (None, "c"))
    )
    empty_identifier = fit_language_identifier(create_dataframe(spark, SCHEMA))
    for identifier, expected in [
        (tied_identifier, ("a", 0.5)),
        (empty_identifier, ("und", 0)),
    ]:
        result_df = identify_languages(documents(spark, ["same"]), identifier)
        assert_rows(result_df.select("language", "confidence"), [expected])
