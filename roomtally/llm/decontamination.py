"""Benchmark decontamination: detect benchmark n-grams in documents to exclude them from training.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. An item's
n-grams are its sliding windows of ``window_words`` words, or the whole item if it is shorter. The
search runs map-side, without shuffling the corpus.

The benchmark is sent to every task, so its size is checked first. A benchmark larger than
``shard_bytes`` is split into shards that are matched separately, with the same result.

Null document and item texts have no words. Items that share an id count as one. An item with a null
id marks words as matched but is omitted from ``item_ids``. Duplicate documents are preserved. Texts
are never truncated, and an empty benchmark matches nothing. Other columns pass through unless an
output column has the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.arrays import (
    to_list_array,
    range_coverage_mask,
    segment_ids,
    segment_ids_at,
    concat_ranges,
    find_run_offsets,
)
from roomtally.llm.chunks import Columns, apply_text_udf, encode_utf8
from roomtally.llm.documents import let, unique_column_name, expand_struct
from roomtally.llm.words import (
    LOWER_SPLIT_AT_PUNCTUATION,
    WordBatch,
    lookup_vocab_indices,
)
from roomtally.llm.wu_manber import PatternSet
from roomtally.operators.ordered import OrderedGroups, running_sum
from roomtally.operators.union import union_all
from roomtally.session import materialize

SHARD_BYTES = 8 << 20

_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


@dataclass(frozen=True)
class WindowIndex:
    """Inverted index of same-length n-grams. N-gram ``i`` maps to ``items[bounds[i]:bounds[i + 1]]``."""

    patterns: PatternSet
    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        word_ids: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ) -> WindowIndex:
        """Build the index, deduplicating n-grams so that a common phrase is compared only once."""
        columns = [word_ids[starts + position] for position in range(length)]
        order = np.lexsort(columns)
        offsets = find_run_offsets(*(column[order] for column in columns))
        patterns = PatternSet.of(word_ids, starts[order[offsets[:-1]]], length)
        return cls(
            patterns, item_indices[order].astype(np.int32), offsets.astype(np.int32)
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index for one benchmark shard, sent to every task."""

    vocabulary: pa.Array
    item_ids: pa.Array
    windows: list[WindowIndex]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> BenchmarkIndex:
        """Index the items by n-gram length, so that short items do not reduce all Wu-Manber shifts."""
        words = WordBatch.of(items["text"].to_pylist(), LOWER_SPLIT_AT_PUNCTUATION)
        vocabulary, word_ids = words.encode()
        item_indices = segment_ids(words.bounds)
        lengths = np.minimum(words.counts, window_words)
        window_indexes = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            has_length = lengths == length
            starts = concat_ranges(
                words.bounds[:-1][has_length], words.counts[has_length] - length + 1
            )
            window_indexes.append(
                WindowIndex.of(word_ids, starts, item_indices[starts], length)
            )
        return cls(vocabulary, items["item_id"].combine_chunks(), window_indexes)

    def search(self, texts: list[bytes]) -> Columns:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = WordBatch.of(texts, LOWER_SPLIT_AT_PUNCTUATION)
        batch_vocabulary, batch_word_ids = words.encode()
        word_ids = lookup_vocab_indices(batch_vocabulary, self.vocabulary)[
            batch_word_ids
        ]
        hit_mask = np.zeros(len(words), bool)
        doc_item_pairs = [np.empty((2, 0), np.int64)]
        for window_index in self.windows:
            starts, pattern_ids = window_index.patterns.search(word_ids)
            stops = starts + window_index.patterns.length
            doc_indices = segment_ids_at(words.bounds, starts)
            within_doc = stops <= words.bounds[doc_indices + 1]
            hit_mask |= range_coverage_mask(
                starts[within_doc], stops[within_doc], len(words)
            )
            doc_indices, pattern_ids = np.unique(
                [doc_indices[within_doc], pattern_ids[within_doc]], axis=1
            )
            item_counts = (
                window_index.bounds[pattern_ids + 1] - window_index.bounds[pattern_ids]
            )
            item_indices = window_index.items[
                concat_ranges(window_index.bounds[pattern_ids], item_counts)
            ]
            doc_item_pairs.append(
                np.stack([np.repeat(doc_indices, item_counts), item_indices])
            )

        doc_indices, item_indices = np.unique(np.hstack(doc_item_pairs), axis=1)
        hits = np.flatnonzero(hit_mask)
        positions = hits - words.bounds[segment_ids_at(words.bounds, hits)]
        return {
            "n_words": words.counts,
            "hit_words": to_list_array(positions, np.searchsorted(hits, words.bounds)),
            "item_ids": to_list_array(
                self.item_ids.take(item_indices),
                np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
            ),
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add each document's overlap with ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    ``hit_spans`` are the word ranges covered by matching n-grams, zero-based with ``end`` exclusive.
    They cover ``n_hit`` of the ``n_words``. ``item_ids`` lists the matched items as sorted strings.
    """
    searches = _iter_shard_searches(benchmark, window_words, shard_bytes)
    first_search = next(searches)
    other_shard_matches = [
        materialize(_find_matches_by_digest(docs, search)) for search in searches
    ]
    if not other_shard_matches:
        return expand_struct(docs, let(first_search, _summarize_matches))

    temp_name = unique_column_name(docs, "further")
    aggregations = [
        _collect_distinct_elements(field).alias(field)
        for field in ("hit_words", "item_ids")
    ]
    hits = materialize(
        union_all(other_shard_matches).groupBy("digest").agg(*aggregations)
    )
    other_matches = F.col(temp_name)
    joined = docs.join(
        hits.select(F.struct("*").alias(temp_name)),
        other_matches.digest == _text_digest(),
        "left",
    )

    def merge_matches(matches: Column) -> Column:
        merged_fields = [
            F.coalesce(
                F.array_union(matches[field], other_matches[field]), matches[field]
            ).alias(field)
            for field in ("hit_words", "item_ids")
        ]
        return let(
            F.struct(matches.n_words.alias("n_words"), *merged_fields),
            _summarize_matches,
        )

    return expand_struct(joined, let(first_search, merge_matches)).drop(temp_name)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram, leaving the other rows unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    return (
        find_contamination(wrapped, benchmark, window_words)
        .filter("n_hit = 0")
        .select("row.*")
    )


def _iter_shard_searches(
    benchmark: DataFrame, window_words: int, shard_bytes: int
) -> Iterator[Column]:
    """Yield a search expression per shard. A shard exceeds ``shard_bytes`` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8().alias("text")
    ).distinct()
    item_size = (
        F.length("text").cast("bigint") + F.length(F.concat_ws("", "item_id")) + 1
    )
    shards = [items]
    if (items.agg(F.sum(item_size)).first()[0] or 0) > shard_bytes:
        with_offsets = (
            OrderedGroups.of(items, [], ["item_id", "text"])
            .scan(end=running_sum(item_size))
            .rows()
        )
        sharded = materialize(
            with_offsets.withColumn("shard", F.floor((F.col("end") - 1) / shard_bytes))
        )
        shard_ids = sharded.select("shard").distinct().collect()
        shards = [
            sharded.filter(F.col("shard") == shard_id) for (shard_id,) in shard_ids
        ]
    for shard in shards:
        yield apply_text_udf(
            BenchmarkIndex.of(shard.toArrow(), window_words).search, _MATCH_SCHEMA
        )


def _text_digest() -> Column:
    return F.sha2(encode_utf8(), 256)


def _find_matches_by_digest(docs: DataFrame, search: Column) -> DataFrame:
    matches = docs.select(_text_digest().alias("digest"), search.alias("found"))
    return matches.select("digest", "found.*").filter("size(hit_words) > 0").distinct()


def _collect_distinct_elements(array_column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(array_column)))


def _summarize_matches(found: Column) -> Column:
    return F.struct(
        found.n_words.alias("n_words"),
        F.size(found.hit_words).cast("bigint").alias("n_hit"),
        let(F.sort_array(found.hit_words), _positions_to_spans).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.array_compact(found.item_ids))).alias(
            "item_ids"
        ),
    )


def _positions_to_spans(hits: Column) -> Column:
    def find_boundaries(step: int) -> Column:
        return F.filter(
            hits, lambda position, i: ~F.get(hits, i + step).eqNullSafe(position + step)
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
