from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from roomtally.llm.hamming import (
    _assign_buckets,
    find_pairs_within_radius,
    build_hamming_edges,
)
from roomtally.llm.queries import simhash_groups
from roomtally.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    compute_simhashes,
)
from tests.llm.corpus import (
    documents,
    lowered,
    random_text,
    split_on_whitespace,
    texts_by_id,
)
from tests.support import assert_rows, create_dataframe, session_with


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(lowered(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct signed fingerprints, each within five bit flips of one of three centers."""
    rng = random.Random(count)
    centers = [rng.getrandbits(64) for _ in range(3)]
    bit_flips = (rng.sample([*range(20), 63], rng.randint(0, 5)) for _ in range(count))
    fingerprints = {
        rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    return sorted(value - 2**64 * (value >> 63) for value in fingerprints)


def test_groups_match_brute_force_comparison(either_size, corpus_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in texts_by_id(corpus_dir).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(simhash_groups(either_size, corpus_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_pair_search_matches_brute_force(radius):
    fingerprints = clustered_fingerprints(300) + [5, 5]
    bucket_ends = np.where(np.arange(len(fingerprints)) < 70, 70, len(fingerprints))
    result = find_pairs_within_radius(
        np.array(fingerprints).view(np.uint64), bucket_ends, radius
    )
    candidate_pairs = [
        (i, j) for i, end in enumerate(bucket_ends) for j in range(i + 1, end)
    ]
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]
    assert sorted(zip(*result)) == expected


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    session = session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    )
    fingerprints = clustered_fingerprints(500)
    fingerprints_df = create_dataframe(
        session, "fingerprint bigint", *zip(fingerprints)
    )
    reference_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    edges = build_hamming_edges(fingerprints_df, radius=2, bucket_rows=12).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)
    bucket_sizes_df = (
        _assign_buckets(fingerprints_df, 2, 12).groupBy("mask", "bucket").count()
    )
    assert (
        bucket_sizes_df.filter("count > 12").isEmpty()
        and bucket_sizes_df.select("mask").distinct().count() > 6
    )


def test_hashes_long_text_without_truncation():
    text = random_text(0, 60_000)
    assert int(compute_simhashes([text.encode()], 3)[0]) % 2**64 == reference_simhash(
        text
    )


def test_large_duplicate_group_forms_one_component(spark):
    texts = [random_text(doc_id % 3 and doc_id, 30) for doc_id in range(3000)]
    groups_df = near_duplicate_groups(documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_rows(groups_df, [(doc_id, doc_id % 3 and doc_id) for doc_id in range(3000)])


def test_deduplication_keeps_one_row_per_group(either_size):
    text, a, b, c, d = (random_text(seed, 2000) for seed in range(5))
    rows = [(7, text, "x"), (3, f"{text.upper()} more", "x"), (None, text, "x")]
    rows += [
        (1, a, "y"),
        (1, a, "x"),
        (1, b, None),
        (None, c, "x"),
        (None, c, "x"),
        (7, d, "x"),
    ]
    docs = create_dataframe(
        either_size, "doc_id bigint, text string, surplus string", *rows
    )
    expected = [rows[1], (1, a, "x"), (1, b, None), (None, c, "x"), (7, d, "x")]
    assert_rows(drop_near_duplicates(docs), expected)
