from __future__ import annotations

import random

import pytest

from roomtally.llm.queries import repeated_passages
from roomtally.llm.substrings import find_repeats, remove_repeats
from roomtally.llm.winnowing import winnow
from tests.llm.corpus import (
    documents,
    random_text,
    sha256,
    split_on_whitespace,
    texts_by_id,
)
from tests.support import assert_rows, create_dataframe


def reference_substring_removal(
    texts: dict[int, str | None], window: int
) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in texts.items():
        words, removed_positions = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), deduped_text))
    return rows


def small_vocabulary_texts(count: int) -> list[str]:
    """Generate texts from a three-word vocabulary so that anchors recur in many contexts."""
    rng = random.Random(count)
    fragments = ["a ", "é  ", "A\n", "a\t"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(count)]


def test_matches_reference_on_sample_corpus(either_size, corpus_dir):
    expected = [
        (*row[:3], sha256(row[3]))
        for row in reference_substring_removal(texts_by_id(corpus_dir), 20)
    ]
    assert_rows(repeated_passages(either_size, corpus_dir), expected)


@pytest.mark.parametrize(("window", "anchor"), [(9, 3), (7, 7)])
def test_finds_repeats_for_every_anchor_occurrence(either_size, window, anchor):
    texts = small_vocabulary_texts(150)
    deduped_df = remove_repeats(documents(either_size, texts), window, anchor).drop(
        "text"
    )
    assert_rows(deduped_df, reference_substring_removal(dict(enumerate(texts)), window))


def test_each_repeat_references_earlier_matching_span(spark):
    texts = small_vocabulary_texts(100)
    repeats = find_repeats(documents(spark, texts), 9, 3).collect()
    assert repeats
    for doc_id, start, end, source_id, source_start in repeats:
        source_words = texts[source_id].split()[
            source_start : source_start + end - start
        ]
        assert (
            texts[doc_id].split()[start:end] == source_words and len(source_words) >= 9
        )
        assert (source_id, source_start) < (doc_id, start)


def test_extends_matches_in_both_directions_and_ignores_short_matches(spark):
    passage = random_text("passage", 70)
    short_passage = random_text("short", 19)
    texts = [
        f"{random_text(n, 5 + n)} {passage} {random_text(-n - 1, 9)} {short_passage}"
        for n in range(3)
    ]
    assert_rows(
        find_repeats(documents(spark, texts)), [(1, 6, 76, 0, 5), (2, 7, 77, 0, 5)]
    )


def test_handles_long_texts_and_repeated_word_runs(spark):
    long_text = random_text(0, 100_000)
    deduped_df = remove_repeats(
        documents(spark, [long_text, f"new {long_text}", "x " * 100_000])
    )
    expected = [(0, long_text), (100_000, "new"), (99_999, "x")]
    assert_rows(deduped_df.select("n_removed", "kept_text"), expected)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text_a = random_text(1, 25)
    text_b = random_text(2, 30)
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, text_b),
        (None, text_a),
        (None, None),
    ]
    deduped_df = remove_repeats(
        create_dataframe(spark, "doc_id bigint, text string", *rows)
    )
    expected = [
        (1, 25, 0),
        (1, 25, 0),
        (1, 30, 0),
        (2, 30, 30),
        (None, 25, 25),
        (None, 0, 0),
    ]
    assert_rows(deduped_df.select("doc_id", "n_words", "n_removed"), expected)


def test_winnowing_covers_all_windows_at_one_seventh_anchor_density():
    anchors = winnow([random_text(0, 70_000).encode()], 20, 8)
    assert (anchors["size"] - 19).sum() == 70_000 - 19
    assert len(anchors["at"]) == pytest.approx(10_000, rel=0.05)
