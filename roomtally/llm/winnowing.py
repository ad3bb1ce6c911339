"""Word-level steps of substring deduplication: anchor selection and match extension."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from roomtally.llm.arrays import (
    lengths_to_offsets,
    combined_hash,
    segment_ids,
    segment_ids_at,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from roomtally.llm.chunks import Columns
from roomtally.llm.words import SPLIT_AT_SPACE, WordBatch, hash_words


def winnow(texts: list[bytes], window_words: int, anchor_words: int) -> Columns:
    """Select anchors from the texts by winnowing (Schleimer, Wilkerson and Aiken, 2003).

    A window's anchor is its leftmost n-gram of ``anchor_words`` words with the minimum hash. This
    depends only on the window's words, so identical windows have the same anchor at the same
    offset. Adjacent windows usually share an anchor.

    The anchor at word ``at`` of text ``row`` covers the windows in a span of ``size`` words that
    starts ``lead`` words before it. The span occupies ``byte_size`` bytes from ``byte_start``. If
    an earlier anchor in the same text covers identical words, ``shift`` is the offset back to it.
    """
    words = WordBatch.of(texts, SPLIT_AT_SPACE)
    vocab, word_ids = words.encode()
    hashes = np.pad(hash_words(vocab)[word_ids], (0, window_words))
    num_ngrams = len(hashes) - anchor_words + 1
    ngram_hashes = combined_hash(
        *(hashes[i : i + num_ngrams] for i in range(anchor_words))
    )

    windows = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window_words + 1, 0)
    )
    minimizers = (
        windows
        + _sliding_argmin(ngram_hashes, window_words - anchor_words + 1)[windows]
    )
    runs = find_run_offsets(minimizers)
    anchors = minimizers[runs[:-1]]
    starts = windows[runs[:-1]]
    sizes = np.diff(runs) + window_words - 1
    rows = segment_ids_at(words.bounds, anchors)
    shifts = _offsets_to_duplicates(
        word_ids, rows, ngram_hashes[anchors], starts, sizes
    )
    return {
        "row": rows,
        "anchor": ngram_hashes[anchors].view(np.int64),
        "at": anchors - words.bounds[rows],
        "lead": anchors - starts,
        "size": sizes,
        "byte_start": words.offsets[starts],
        "byte_size": words.end_offsets(starts + sizes - 1) - words.offsets[starts],
        "shift": pa.array(shifts, mask=shifts == 0),
    }


def extend(
    chains: list[bytes], sources: list[bytes], lags: np.ndarray, window_words: int
) -> Columns:
    """Compare each seed chain with its source, aligned at the source word offset in ``lags``.

    Matches extend left and right from their seeds until the words differ. Matches at least one
    window long are returned as word spans ``start:end`` of chain ``row``, with a null ``digest``.
    Windows not contained in any match are also returned, with a digest of their words, because they
    may still duplicate a text other than this source.
    """
    words = WordBatch.of(chains + sources, SPLIT_AT_SPACE)
    word_ids = words.encode()[1]
    bounds = words.bounds[: len(chains) + 1]
    source_bounds = words.bounds[len(chains) :]
    rows = segment_ids(bounds)
    source_pos = np.arange(bounds[-1]) + (source_bounds[:-1] + lags - bounds[:-1])[rows]
    in_bounds = (source_bounds[rows] <= source_pos) & (
        source_pos < source_bounds[rows + 1]
    )
    is_equal = in_bounds & (
        word_ids[: bounds[-1]] == word_ids.take(source_pos, mode="clip")
    )

    runs = find_run_offsets(is_equal, rows)
    is_match = is_equal[runs[:-1]] & (np.diff(runs) >= window_words)
    starts = runs[:-1][is_match]
    ends = runs[1:][is_match]
    is_unmatched = np.arange(bounds[-1]) + window_words <= bounds[rows + 1]
    is_unmatched[concat_ranges(starts, ends - starts - window_words + 1)] = False
    unmatched = np.flatnonzero(is_unmatched)
    digests = map(
        xxhash.xxh3_128_digest, words.phrases(unmatched, unmatched + window_words)
    )

    all_starts = np.append(starts, unmatched)
    all_ends = np.append(ends, unmatched + window_words)
    span_rows = rows[all_starts]
    return {
        "row": span_rows,
        "start": all_starts - bounds[span_rows],
        "end": all_ends - bounds[span_rows],
        "digest": pa.array([None] * len(starts) + list(digests), pa.binary()),
    }


def _offsets_to_duplicates(
    word_ids: np.ndarray,
    rows: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return the word offset from each anchor's span to an earlier duplicate in its text, or 0."""
    order = np.argsort(combined_hash(keys, rows, sizes), kind="stable")
    prev, curr = order[:-1], order[1:]
    is_candidate = np.all(
        [field[prev] == field[curr] for field in (keys, rows, sizes)], axis=0
    )
    prev, curr = prev[is_candidate], curr[is_candidate]
    left, right = (
        word_ids[concat_ranges(starts[side], sizes[side])] for side in (prev, curr)
    )
    is_duplicate = segment_sums(left != right, lengths_to_offsets(sizes[curr])) == 0
    shifts = np.zeros(len(keys), np.int64)
    shifts[curr[is_duplicate]] = (starts[prev] - starts[curr])[is_duplicate]
    return shifts


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the leftmost minimum in each sliding window, computed by doubling."""
    offsets = np.zeros(len(values), np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        right_is_smaller = values[step:] < values[:-step]
        offsets = np.where(right_is_smaller, offsets[step:] + step, offsets[:-step])
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return offsets
