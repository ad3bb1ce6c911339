"""Exact Hamming-distance matching of 64-bit fingerprints.

The bits are split into ``radius + 2`` bands. Two fingerprints within the radius agree on at least
two whole bands, so they share a bucket for some pair of bands. Oversized buckets are split
recursively on their remaining bits, which bounds the bucket size without missing any pair.

Within buckets the comparison is bit-sliced. Fingerprints are transposed into blocks of 64, with
one machine word per bit plane. One XOR then compares a bit of 64 fingerprints, carry-save adders
accumulate their 64 distances, and a block is pruned once all of them exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.llm.arrays import concat_ranges, find_run_offsets
from roomtally.operators.joins import broadcast_if_small
from roomtally.operators.union import union_all
from roomtally.session import checkpoint, create_small_dataframe

BITS = LANES = 64
_ALL_LANES = ~np.uint64(0)
_BUCKET_KEYS = ["mask", "bucket"]

# Number of bit planes to compare before pruning blocks with no active lanes.
_PLANES_PER_SWEEP = 8


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int = 1024
) -> DataFrame:
    """Return ``(left, right)`` edges connecting all distinct ``fingerprint`` values within the radius.

    Each bucket emits a spanning forest of its matching pairs, so there are fewer edges than bucket
    entries regardless of how many pairs match. No bucket has more than ``bucket_rows`` entries.
    """
    if radius < 0 or bucket_rows < 2 ** (radius + 1):
        raise ValueError(
            "radius must not be negative, nor bucket_rows below 2 ** (radius + 1)"
        )

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes, offsets in _iter_complete_buckets(batches):
            stops = np.repeat(offsets[1:], np.diff(offsets))
            roots = _find_component_roots(
                len(hashes),
                *find_pairs_within_radius(hashes.view(np.uint64), stops, radius),
            )
            non_roots = np.flatnonzero(roots != np.arange(len(hashes)))
            yield pa.record_batch(
                {"left": hashes[non_roots], "right": hashes[roots[non_roots]]}
            )

    entries = _assign_buckets(fingerprints, radius, bucket_rows).select(
        *_BUCKET_KEYS, "fingerprint"
    )
    sorted_entries = entries.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *entries.columns
    )
    return sorted_entries.mapInArrow(build_partition_edges, "left bigint, right bigint")


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return all index pairs ``i < j < stops[i]`` whose fingerprints are within the radius."""
    planes = _to_bit_planes(fingerprints)
    query = np.flatnonzero(stops > np.arange(len(fingerprints)) + 1)
    first_block = (query + 1) // LANES
    block_count = (stops[query] - 1) // LANES - first_block + 1
    query, block = np.repeat(query, block_count), concat_ranges(
        first_block, block_count
    )
    active_lanes = _lane_mask_from(query + 1 - LANES * block) & ~_lane_mask_from(
        stops[query] - LANES * block
    )

    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    counters = np.zeros((width, len(query)), np.uint64)
    counters[[digit for digit in range(width) if not radius >> digit & 1]] = _ALL_LANES
    for first_plane in range(0, BITS, _PLANES_PER_SWEEP):
        query_fingerprints = fingerprints[query]
        for plane in range(first_plane, first_plane + _PLANES_PER_SWEEP, 2):
            diff_a, diff_b = (
                planes[bit][block] ^ (query_fingerprints >> bit & 1) * _ALL_LANES
                for bit in (plane, plane + 1)
            )
            carry = diff_a & diff_b | (diff_a ^ diff_b) & counters[0]
            counters[0] ^= diff_a ^ diff_b
            for digit in counters[1:]:
                digit[:], carry = digit ^ carry, digit & carry
            active_lanes &= ~carry
        active = np.flatnonzero(active_lanes)
        query, block, active_lanes, counters = (
            query[active],
            block[active],
            active_lanes[active],
            counters[:, active],
        )

    pair, lane = np.nonzero(_unpack_bits(active_lanes))
    return query[pair], LANES * block[pair] + lane


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return one row per fingerprint and bucket. Members of a bucket agree on the bits in ``mask``."""
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    masks, assigned = [0], []
    while True:
        mask_pairs = [
            (mask, refined_mask)
            for mask in masks
            for refined_mask in _refine_mask(mask, radius)
        ]
        refinements = create_small_dataframe(
            pending.sparkSession, mask_pairs, "mask bigint, finer bigint"
        )
        entries = pending.join(
            broadcast_if_small(refinements, len(mask_pairs), 2), "mask"
        ).selectExpr("fingerprint", "finer AS mask", "fingerprint & finer AS bucket")
        if assigned:
            entries = checkpoint(entries.distinct())
        bucket_sizes = entries.groupBy(*_BUCKET_KEYS).count()
        oversized = checkpoint(
            bucket_sizes.filter(F.col("count") > bucket_rows).select(*_BUCKET_KEYS)
        )
        oversized_per_mask = dict(oversized.groupBy("mask").count().collect())
        if not oversized_per_mask:
            return union_all([*assigned, entries])
        oversized = broadcast_if_small(oversized, sum(oversized_per_mask.values()), 2)
        assigned.append(entries.join(oversized, _BUCKET_KEYS, "left_anti"))
        pending, masks = entries.join(oversized, _BUCKET_KEYS, "left_semi"), sorted(
            oversized_per_mask
        )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits into ``radius + 2`` bands and return ``mask`` extended by each pair."""
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-1 << BITS - 1]
    unset_bits = [value for value in bit_values if not mask & value]
    bands = [sum(unset_bits[band :: radius + 2]) for band in range(radius + 2)]
    return [mask + band_a + band_b for band_a, band_b in combinations(bands, 2)]


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket offsets, carrying each batch's last bucket over to the next."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        offsets = find_run_offsets(rows[0], rows[1])[:-1]
        buffered = rows[:, offsets[-1] :]
        yield rows[2, : offsets[-1]], offsets
    yield buffered[2], np.array([0, buffered.shape[1]])


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    octets = words.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little")


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so ``planes[bit][block]`` holds that bit of the block's fingerprints, one per lane."""
    transposed = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    ).T.copy()
    return np.packbits(transposed, axis=1, bitorder="little").view("<u8")


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES << np.clip(first_lane, 0, LANES - 1).astype(np.uint64)
    return np.where(first_lane < LANES, shifted, np.uint64(0))


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
