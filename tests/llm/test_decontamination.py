from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from roomtally.llm.decontamination import drop_contaminated, find_contamination
from roomtally.llm.queries import benchmark_overlap
from roomtally.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    bare_words,
    documents,
    random_text,
    sha256,
    texts_by_id,
)
from tests.support import assert_rows, create_dataframe, collect_sorted_rows


def test_overlap_matches_brute_force_ngram_lookup(spark, corpus_dir):
    item_ids_by_ngram: dict[tuple, set[str]] = {}
    for item_id, text in texts_by_id(corpus_dir, "benchmark").items():
        words = bare_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                str(item_id)
            )
    expected = []
    for doc_id, text in texts_by_id(corpus_dir).items():
        words = bare_words(text)
        hit_positions = set()
        item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        digest = sha256(",".join(sorted(item_ids)))
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert_rows(benchmark_overlap(spark, corpus_dir), expected)


@given(st.integers(1, 5), st.integers(0, 700), st.integers(0, 99))
def test_wu_manber_shifts_do_not_skip_matches(pattern_length, text_length, seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(0, 3, text_length)
    words = rng.integers(0, 3, 12)
    starts = np.array([0, 3, 7])
    expected = [
        (offset, pattern_id)
        for offset in range(text_length)
        for pattern_id, start in enumerate(starts)
        if text[offset : offset + pattern_length].tolist()
        == words[start : start + pattern_length].tolist()
    ]
    assert (
        sorted(zip(*PatternSet.of(words, starts, pattern_length).search(text)))
        == expected
    )


def test_clean_text_yields_few_candidate_positions():
    rng = np.random.default_rng(0)
    patterns = PatternSet.of(rng.integers(0, 5000, 2000), np.arange(1990), 10)
    assert len(patterns.candidate_ends(rng.integers(0, 5000, 100_000))) < 1000


def test_hit_spans_and_item_ids_for_edge_cases(spark):
    item_text = random_text("item", 12)
    head = " ".join(item_text.split()[:6])
    tail = " ".join(item_text.split()[6:])
    benchmark_df = create_dataframe(
        spark,
        BENCHMARK_SCHEMA,
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (None, "orphan words"),
    )
    long_text = f"{random_text(0, 200_000)} {item_text.upper()}!"
    texts = [long_text, head, tail, "Orphan, words x orphan words", None]
    result_df = find_contamination(
        documents(spark, texts).coalesce(1), benchmark_df
    ).orderBy("doc_id")
    assert [
        (list(map(tuple, row.hit_spans)), row.item_ids) for row in result_df.collect()
    ] == [
        ([(200_000, 200_012)], ["10", "9"]),
        ([], []),
        ([], []),
        ([(0, 2), (3, 5)], []),
        ([], []),
    ]


def test_sharded_benchmark_matches_unsharded_result(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs_df = docs_df.withColumnRenamed("lang", "further")
    benchmark_df = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
    unsharded_df = find_contamination(docs_df, benchmark_df)
    assert_rows(
        find_contamination(docs_df, benchmark_df, shard_bytes=4000),
        collect_sorted_rows(unsharded_df),
    )


def test_only_contaminated_rows_are_dropped(spark):
    item_text = random_text("item", 10)
    rows = [
        (1, f"a {item_text} b", 5),
        (2, item_text.partition(" ")[2], 6),
        (2, None, 7),
        (2, None, 7),
    ]
    docs_df = create_dataframe(spark, "doc_id bigint, text string, n_hit int", *rows)
    assert_rows(
        drop_contaminated(
            docs_df, create_dataframe(spark, BENCHMARK_SCHEMA, (1, item_text))
        ),
        rows[1:],
    )
    assert_rows(
        drop_contaminated(docs_df, create_dataframe(spark, BENCHMARK_SCHEMA)), rows
    )
