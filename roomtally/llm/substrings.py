"""Exact substring deduplication using seed-and-extend matching.

A window is a sequence of ``window_words`` consecutive words. It is a repeat if the same words start
earlier, in a document with a smaller id or in the same document. All repeats are found as follows:

1. Winnowing assigns each window an anchor, and only the anchors are shuffled. Anchors whose words
   already occurred in the same document are marked as repeats immediately.
2. Each occurrence of an anchor is joined to the earliest one to form a seed. This gives one seed
   per occurrence rather than per pair, no matter how many documents share a passage.
3. Seeds that are consecutive in both documents are merged into a chain.
4. Seeds are extended in both directions by comparing the documents' words, giving maximal matches.
   A text repeated by very many others is salted across several tasks for this step.
5. A window that differs from its anchor's earliest occurrence can only match other such windows.
   These few are matched against each other by a 128-bit digest.

Words are delimited by ASCII whitespace and compared exactly. A null text has no words. Rows with
the same id and text are treated as one document and get the same result. Rows that share only an id
are ordered by text hash, and null ids sort last. Texts are never truncated, and empty input
produces no rows. Other columns pass through unless an output column has the same name.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.llm.arrays import range_coverage_mask, segment_sums
from roomtally.llm.chunks import Columns, flat_map_texts, apply_text_udf, encode_utf8
from roomtally.llm.documents import document_id, unique_column_name, expand_struct
from roomtally.llm.winnowing import extend, winnow
from roomtally.llm.words import SPLIT_AT_SPACE, WordBatch
from roomtally.operators.skew import HotKeys, split_hot_groups
from roomtally.operators.union import union_all
from roomtally.session import materialize

_DOC_KEYS = ["doc_id", "variant"]
_SOURCE_KEYS = ["source_id", "source_variant"]
_DIAGONAL_KEYS = [*_DOC_KEYS, *_SOURCE_KEYS, "shift"]
_DIAGONAL_DDL = (
    "doc_id bigint, variant int, source_id bigint, source_variant int, shift int"
)


def find_repeats(
    docs: DataFrame, window_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Return one row per maximal repeat: the zero-based word span ``start:end`` of ``doc_id``.

    The same words occur earlier in ``source_id`` at ``source_start``. Repeats of different sources
    may overlap. ``anchor_words`` affects the cost and the sources, but not which words are covered.
    """
    repeats = _find_repeat_spans(
        docs, _has_duplicate_ids(docs), window_words, anchor_words
    )
    return _merge_overlapping_spans(repeats, overlap=0).selectExpr(
        "doc_id", "start", "end", "source_id", "start + shift AS source_start"
    )


def remove_repeats(
    docs: DataFrame, window_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words, joined by spaces)."""

    def remove_spans(texts: list[bytes], spans: pa.ListArray) -> Columns:
        words = WordBatch.of(texts, SPLIT_AT_SPACE)
        doc_offsets = words.bounds[spans.value_parent_indices().to_numpy()]
        starts, ends = (
            doc_offsets + field.to_numpy() for field in spans.flatten().flatten()
        )
        removed = range_coverage_mask(starts, ends, len(words))
        return {
            "n_words": words.counts,
            "n_removed": segment_sums(removed, words.bounds),
            "kept_text": words.texts_of(~removed),
        }

    has_dup_ids = _has_duplicate_ids(docs)
    repeats = _find_repeat_spans(docs, has_dup_ids, window_words, anchor_words)
    per_doc = repeats.groupBy(*_DOC_KEYS).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    tmp_col = unique_column_name(docs, "repeats")
    match = F.col(tmp_col)
    same_doc = (match.doc_id == document_id()) & (
        match.variant == _text_variant_id(has_dup_ids)
    )
    joined = docs.join(
        materialize(per_doc).select(F.struct("*").alias(tmp_col)), same_doc, "left"
    )
    deduped = apply_text_udf(
        remove_spans, "n_words bigint, n_removed bigint, kept_text binary", match.spans
    )
    decoded_text = F.col("kept_text").cast("string")
    return (
        expand_struct(joined, deduped)
        .withColumn("kept_text", decoded_text)
        .drop(tmp_col)
    )


def _find_repeat_spans(
    docs: DataFrame, has_dup_ids: bool, window_words: int, anchor_words: int
) -> DataFrame:
    """Find word spans ``start:end`` that occur earlier in a source, at ``start + shift``."""
    if not 0 < anchor_words <= window_words:
        raise ValueError("anchor_words must lie between 1 and window_words")
    texts = docs.select(document_id(), _text_variant_id(has_dup_ids), "text").toDF(
        *_DOC_KEYS, "text"
    )
    if has_dup_ids:
        texts = materialize(texts.distinct())
    anchors = _extract_anchors(texts, window_words, anchor_words)
    within_doc = anchors.filter("shift IS NOT NULL").selectExpr(
        *_DOC_KEYS, *_DOC_KEYS, "shift", "at - lead", "at - lead + size"
    )
    chains = materialize(
        _build_seed_chains(anchors.filter("shift IS NULL").drop("shift"), window_words)
    )
    extended = materialize(_extend_seed_chains(chains, texts, window_words))

    unmatched = extended.filter("digest IS NOT NULL").select(
        "digest", *_DOC_KEYS, "start", "end"
    )
    duplicates = _join_first_occurrence(unmatched, "digest", ["start"])
    digest_matches = duplicates.select(*_diagonal_columns("start"), "start", "end")
    matched = extended.filter("digest IS NULL").drop("digest")
    return union_all(
        [matched, digest_matches, within_doc.toDF(*_DIAGONAL_KEYS, "start", "end")]
    )


def _extract_anchors(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    def winnow_chunk(chunk: list[bytes], *keys: pa.Array) -> Columns:
        anchors = winnow(chunk, window_words, anchor_words)
        return {
            **anchors,
            **{name: key.take(anchors["row"]) for name, key in zip(_DOC_KEYS, keys)},
        }

    span_ddl = "lead int, size int, byte_start int, byte_size int, shift int"
    ddl = f"anchor bigint, doc_id bigint, variant int, at int, {span_ddl}"
    return materialize(flat_map_texts(texts, winnow_chunk, ddl, *_DOC_KEYS))


def _build_seed_chains(anchors: DataFrame, window_words: int) -> DataFrame:
    """Merge seeds into chains, with the byte ranges their windows cover in both documents."""
    seeds = _join_first_occurrence(
        anchors, "anchor", ["at", "lead", "byte_start", "byte_size"]
    ).select(
        *_diagonal_columns("at"),
        F.expr("at - lead AS start"),
        F.expr("at - lead + size AS end"),
        "byte_start",
        F.expr("byte_start + byte_size AS byte_end"),
        F.expr("earliest.at - earliest.lead AS source_start"),
        F.expr("earliest.byte_start AS source_byte_start"),
        F.expr("earliest.byte_start + earliest.byte_size AS source_byte_end"),
    )
    span_aggs = [
        F.min(name).alias(name) for name in seeds.columns if name.endswith("_start")
    ]
    span_aggs += [
        F.max(name).alias(name) for name in seeds.columns if name.endswith("_end")
    ]
    return _merge_overlapping_spans(seeds, window_words - 1, *span_aggs)


def _extend_seed_chains(
    chains: DataFrame, texts: DataFrame, window_words: int
) -> DataFrame:
    """Fetch each seed chain's words from both documents and compare them."""

    def extend_chunk(
        chunk: list[bytes], source, lag, start, *diagonal: pa.Array
    ) -> Columns:
        spans = extend(chunk, source.to_pylist(), lag.to_numpy(), window_words)
        chain_offsets = start.to_numpy()[spans["row"]]
        return {
            **{
                name: column.take(spans["row"])
                for name, column in zip(_DIAGONAL_KEYS, diagonal)
            },
            "start": chain_offsets + spans["start"],
            "end": chain_offsets + spans["end"],
            "digest": spans["digest"],
        }

    def join_span_text(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        hot_keys = HotKeys.of(chains, keys, chain_count)
        docs = texts.select(*_DOC_KEYS, encode_utf8()).toDF(*keys, "whole")
        # On the left of a sort-merge join, a text is deserialized once for all its matching chains.
        docs = docs.withColumn("salt", hot_keys.every_salt()).hint("merge")
        joined = docs.join(
            df.withColumn("salt", hot_keys.salt(*_DIAGONAL_KEYS)), [*keys, "salt"]
        )
        start = F.col(f"{prefix}byte_start")
        end = F.col(f"{prefix}byte_end")
        span_text = F.col("whole").substr(start + 1, end - start)
        return joined.withColumn(f"{prefix}text", span_text).drop("whole", "salt")

    chain_count = chains.count()
    pairs = join_span_text(
        join_span_text(chains, _SOURCE_KEYS, "source_"), _DOC_KEYS, ""
    )
    pairs = pairs.withColumn("text", F.col("text").cast("string"))
    ddl = f"{_DIAGONAL_DDL}, start int, end int, digest binary"
    lag = F.expr("start + shift - source_start AS lag")
    return flat_map_texts(
        pairs, extend_chunk, ddl, "source_text", lag, "start", *_DIAGONAL_KEYS
    )


def _join_first_occurrence(
    occurrences: DataFrame, key: str, fields: list[str]
) -> DataFrame:
    """Return all but the first occurrence of each key, with the first attached as ``earliest``.

    ``earliest`` holds the document keys and ``fields``, whose first entry is the position in the
    document. Hot keys too frequent for one task are aggregated instead of sorted; their count is
    less than twice the number of shuffle partitions.
    """
    location = F.struct(*_DOC_KEYS, *fields)
    regular_rows, hot_rows = split_hot_groups(occurrences, [key])
    paired = regular_rows.withColumn(
        "earliest", F.min(location).over(Window.partitionBy(key))
    )
    if hot_rows is not None:
        first_occurrences = hot_rows.groupBy(key).agg(F.min(location).alias("earliest"))
        paired = paired.unionByName(hot_rows.join(F.broadcast(first_occurrences), key))
    return paired.filter(location != F.col("earliest"))


def _diagonal_columns(position_col: str) -> list[Column | str]:
    return [
        *_DOC_KEYS,
        F.col("earliest.doc_id").alias("source_id"),
        F.col("earliest.variant").alias("source_variant"),
        (F.col("earliest")[position_col] - F.col(position_col)).alias("shift"),
    ]


def _merge_overlapping_spans(
    spans: DataFrame, overlap: int, *aggregates: Column
) -> DataFrame:
    """Merge spans on the same diagonal that overlap by at least ``overlap`` words."""
    window = Window.partitionBy(*_DIAGONAL_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_chain = F.when(prev_max_end - F.col("start") >= overlap, 0).otherwise(1)
    frame = window.rowsBetween(Window.unboundedPreceding, 0)
    chains = spans.withColumn("opens", starts_chain).withColumn(
        "chain", F.sum("opens").over(frame)
    )
    span_aggs = [F.min("start").alias("start"), F.max("end").alias("end")]
    return (
        chains.groupBy(*_DIAGONAL_KEYS, "chain")
        .agg(*span_aggs, *aggregates)
        .drop("chain")
    )


def _has_duplicate_ids(docs: DataFrame) -> bool:
    return (
        not docs.groupBy("doc_id")
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


def _text_variant_id(has_dup_ids: bool) -> Column:
    """Hash the text to disambiguate duplicate ids, or use a constant that adds no shuffle data."""
    return F.hash("text") if has_dup_ids else F.lit(0)
