"""Near-duplicate document detection with SimHash.

Shingles are lowercased n-grams of ``shingle_words`` words; a shorter document forms one shingle. A
fingerprint bit is set if it is set in the XXH64 hash of more than half of the document's shingles.
Documents are linked if their fingerprints are within Hamming distance ``radius``, and each connected
component is a group. Texts without words, including nulls, have fingerprint 0 and so share a group.

Fingerprints are deduplicated before the search, no step enumerates all pairs in a group, and very
large groups are salted when joined to their leader. Texts are never truncated, empty input produces
no rows, and other columns do not affect grouping, regardless of their names.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from roomtally.llm.chunks import apply_text_udf
from roomtally.llm.documents import document_id, unique_column_name
from roomtally.llm.hamming import BITS, build_hamming_edges
from roomtally.llm.words import LOWER_SPLIT_AT_SPACE, WordBatch
from roomtally.operators.components import connected_components
from roomtally.operators.joins import broadcast_if_small
from roomtally.operators.skew import salted_join
from roomtally.session import materialize

SHINGLE_SEED = 42


def compute_simhashes(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Return each text's SimHash fingerprint as a signed 64-bit integer."""
    words = WordBatch.of(texts, LOWER_SPLIT_AT_SPACE)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + shingle_words, np.repeat(words.bounds[1:], counts))
    digests = map(
        xxhash.xxh64_intdigest, words.phrases(starts, ends), repeat(SHINGLE_SEED)
    )
    hashes = np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
    bounds = lengths_to_offsets(counts)
    simhashes = np.zeros(len(texts), np.int64)
    for bit in range(BITS):
        simhashes |= (2 * segment_sums(hashes >> bit & 1, bounds) > counts).astype(
            np.int64
        ) << bit
    return simhashes


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) per row.

    Duplicate rows are all returned. A row with a null id is grouped like any other, but its
    placeholder id becomes the ``component_id`` only if every id in the group is null.
    """
    return _cluster_near_duplicates(docs, shingle_words, radius).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the minimum id in each group, unchanged. If duplicated, keep one copy."""
    grouped = _cluster_near_duplicates(docs, shingle_words, radius)
    key_counts = grouped.groupBy(
        "identity", F.expr("identity = leader").alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    counts = dict(duplicate_keys.groupBy("leads").count().collect())

    tmp_col = unique_column_name(docs, "surplus")
    same_key = _row_key() == F.col(tmp_col)
    lookup = broadcast_if_small(duplicate_keys, sum(counts.values()), keys_per_row=4)
    unique_docs = docs.join(
        lookup.select(F.col("identity").alias(tmp_col)), same_key, "left_anti"
    )
    if True not in counts:
        return unique_docs
    leaders = lookup.filter("leads").select(F.col("identity").alias(tmp_col))
    copies = docs.join(leaders, same_key, "left_semi").withColumn(
        tmp_col, F.to_json(F.struct("*"))
    )
    row_num = F.row_number().over(Window.partitionBy(_row_key()).orderBy(tmp_col))
    return unique_docs.union(
        copies.withColumn(tmp_col, row_num).filter(F.col(tmp_col) == 1).drop(tmp_col)
    )


def _row_key() -> Column:
    """Build a key that sorts by id and distinguishes rows unless both id and text match."""
    return F.struct(document_id().alias("id"), F.xxhash64("text").alias("text_hash"))


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    fingerprint = apply_text_udf(
        lambda texts: {"value": compute_simhashes(texts, shingle_words)}, "value bigint"
    )
    hashed = materialize(
        docs.select(
            "doc_id",
            _row_key().alias("identity"),
            fingerprint.value.alias("fingerprint"),
        )
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("identity").alias("leader"))
    )
    components = connected_components(build_hamming_edges(distinct, radius))
    members = materialize(
        distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint",
            "leader",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    leaders = materialize(
        members.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    lookup = salted_join(members.drop("leader"), leaders, "component").drop("component")
    return salted_join(hashed, lookup, "fingerprint").withColumn(
        "component_id", F.col("leader.id")
    )
