"""Wu-Manber multi-pattern search for equal-length patterns over sequences of word IDs.

A cursor points to the end of a potential match and hashes the block of its last two words. The
shift table gives the distance it can advance before that block could be part of any pattern. When
the shift is 0, the block hash selects a bucket of patterns, which are filtered by prefix hash and
verified word by word. The text is split among many cursors that advance together, so each step is
one vectorised NumPy operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from roomtally.llm.arrays import combined_hash

BLOCK_WORDS = 2

_WORDS_PER_CURSOR = 256
_SLOTS_PER_PATTERN = 16
_MIN_SLOTS = 1 << 16


@dataclass(frozen=True)
class PatternSet:
    """A search index of the patterns ``words[start : start + length]`` for each of ``starts``.

    ``keys`` is sorted. ``keys[i]`` belongs to pattern ``order[i]`` and packs the slot of its last
    block into the upper 32 bits and a hash of its first block into the lower 32 bits.
    """

    words: np.ndarray
    starts: np.ndarray
    length: int
    shifts: np.ndarray
    keys: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, starts: np.ndarray, length: int) -> PatternSet:
        """Build the shift table and bucket keys for the given patterns."""
        max_shift = length - min(BLOCK_WORDS, length) + 1
        num_slots = _MIN_SLOTS + _SLOTS_PER_PATTERN * len(starts)
        shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        ends = starts + length - 1
        for shift in reversed(range(max_shift)):
            shifts[_block_hashes(words, ends - shift, length) % num_slots] = shift
        keys = _bucket_keys(words, ends, length, num_slots)
        order = np.argsort(keys, kind="stable")
        return cls(words, starts.astype(np.int32), length, shifts, keys[order], order)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        ends = self.candidate_ends(text)
        keys = _bucket_keys(text, ends, self.length, len(self.shifts))
        entries, stops = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        positions = ends - self.length + 1
        matches = [np.empty((2, 0), np.int64)]
        while (pending := entries < stops).any():
            positions = positions[pending]
            entries = entries[pending]
            stops = stops[pending]
            pattern_ids = self.order[entries]
            is_match = np.ones(len(positions), bool)
            for i in range(self.length):
                is_match &= (
                    text[positions + i] == self.words[self.starts[pattern_ids] + i]
                )
            matches.append(np.stack([positions[is_match], pattern_ids[is_match]]))
            entries += 1
        return tuple(np.hstack(matches))

    def candidate_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the positions that the shift table cannot rule out as the end of a match."""
        cursors = np.arange(self.length - 1, len(text), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(text))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _block_hashes(text, cursors, self.length) % len(self.shifts)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)


def _block_hashes(text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    return combined_hash(
        *(text[ends - offset] for offset in range(min(BLOCK_WORDS, length)))
    )


def _bucket_keys(
    text: np.ndarray, ends: np.ndarray, length: int, num_slots: int
) -> np.ndarray:
    prefix_ends = ends - length + min(BLOCK_WORDS, length)
    suffix_slots = _block_hashes(text, ends, length) % num_slots
    return suffix_slots << 32 | _block_hashes(text, prefix_ends, length) >> 32
