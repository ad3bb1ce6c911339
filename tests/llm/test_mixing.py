from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from roomtally.llm.mixing import MixConfig, choose_exponent, mix_sources, plan_mix
from tests.support import assert_rows, create_dataframe, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["web"] * 900 + ["books"] * 150 + [None] * 50
ROWS = [
    (doc_id, "word " * (1 + doc_id % 19), source)
    for doc_id, source in enumerate(SOURCES)
]

SIZES = np.array([10.0, 200.0, 5000.0])
COUNTS = np.array([3.0, 1.0, 1.0])


def weights(exponent: float) -> np.ndarray:
    unnormalized = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return unnormalized / unnormalized.sum()


def test_exponent_meets_target_entropy():
    source_weights = weights(
        choose_exponent(SIZES, COUNTS, MixConfig(target_entropy=1.5, max_repeats=1000))
    )
    assert -(source_weights * np.log2(source_weights)).sum() == pytest.approx(1.5)


def test_max_repeats_takes_precedence_over_target_entropy():
    config = MixConfig(target_entropy=2.3, max_repeats=3, budget=0.5)
    repeats = 0.5 * weights(choose_exponent(SIZES, COUNTS, config)) / weights(1)
    assert repeats.max() == pytest.approx(3)


def test_clamps_exponent_for_unreachable_targets():
    assert choose_exponent(SIZES, COUNTS, MixConfig(target_entropy=0)) == 1
    assert (
        choose_exponent(SIZES, COUNTS, MixConfig(target_entropy=9, max_repeats=1000))
        < 1e-9
    )
    with pytest.raises(ValueError, match="max_repeats"):
        MixConfig(budget=5)


def test_samples_evenly_and_meets_budgets_within_half_a_document(either_size):
    docs = create_dataframe(either_size, SCHEMA, *ROWS)
    config = MixConfig(block_tokens=200, budget=1.2)
    plan = {row.source: row for row in plan_mix(docs, config).collect()}
    samples = mix_sources(docs, config).collect()
    sample_counts = Counter(row.doc_id for row in samples)
    assert sum(row.weight for row in plan.values()) == pytest.approx(1)
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
    assert (
        plan["web"].full_epochs == 0 and 1 < plan[None].budget / plan[None].tokens <= 4
    )
    for source, source_plan in plan.items():
        sampled_tokens = sum(row.n_tokens for row in samples if row.source == source)
        assert abs(sampled_tokens - source_plan.budget) <= 19 / 2
        per_doc_counts = {
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        }
        assert per_doc_counts <= {source_plan.full_epochs, source_plan.full_epochs + 1}


def test_blocks_interleave_sources_across_output(spark):
    samples = mix_sources(
        create_dataframe(spark, SCHEMA, *ROWS), MixConfig(block_tokens=30)
    ).collect()
    assert len({row.position for row in samples}) < len(samples) / 2
    for source in set(SOURCES):
        assert (
            0.35
            < np.mean([row.position < 0.5 for row in samples if row.source == source])
            < 0.65
        )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = create_dataframe(spark, SCHEMA, *ROWS)
    baseline = collect_sorted_rows(mix_sources(docs))
    assert_rows(mix_sources(docs.repartition(5)), baseline)
    assert {row[0] for row in mix_sources(docs, MixConfig(seed=1)).collect()} != {
        r[0] for r in baseline
    }


def test_single_source_is_sampled_once_excluding_empty_texts(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c " * 200_000, "s")]
    rows += [(2, " ", "s"), (3, None, "other")]
    mixed_df = mix_sources(create_dataframe(spark, SCHEMA, *rows))
    assert_rows(mixed_df.select("doc_id", "text", "source"), rows[:3])
    assert_rows(mixed_df.select("n_tokens"), [(2,), (2,), (200_000,)])
