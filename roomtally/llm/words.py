"""Vectorised tokenisation of UTF-8 text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roomtally.llm.arrays import lengths_to_offsets

_SPACE = ord(" ")

# Translation tables for ``bytes.translate`` that map every separator to a space.
SPLIT_AT_SPACE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWER_SPLIT_AT_SPACE = SPLIT_AT_SPACE.lower()
LOWER_SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenised texts, stored as one flat sequence of words.

    Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``. ``spaced`` holds all words, each
    followed by one space. Word ``j`` starts at byte ``edges[j]`` in ``spaced`` and at byte
    ``offsets[j]`` in its source text.
    """

    spaced: bytes
    edges: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], translation_table: bytes) -> WordBatch:
        """Tokenise texts with one of this module's tables. Separators and casing are ASCII-only."""
        data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        is_word_byte = data != _SPACE
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = transitions[0::2]
        stops = transitions[1::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_starts)
        return cls(
            spaced=data[1:][is_word_byte[1:] | is_word_byte[:-1]].tobytes(),
            edges=lengths_to_offsets(stops - starts + 1),
            bounds=bounds,
            offsets=starts - np.repeat(text_starts[:-1], np.diff(bounds)),
        )

    def __len__(self) -> int:
        return len(self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def encode(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        buffers = [
            None,
            pa.py_buffer(self.edges.astype(np.int32)),
            pa.py_buffer(self.spaced),
        ]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(self), buffers
        ).dictionary_encode()
        return (
            pc.replace_substring(encoded.dictionary, " ", ""),
            encoded.indices.to_numpy(),
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined words of each ``start:stop`` range. Ranges must not be empty."""
        slices = map(
            slice, self.edges[starts].tolist(), (self.edges[stops] - 1).tolist()
        )
        return map(self.spaced.__getitem__, slices)

    def end_offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the exclusive end byte offset of each given word in its source text."""
        return self.offsets[indices] + self.edges[indices + 1] - self.edges[indices] - 1

    def texts_of(self, keep_mask: np.ndarray) -> list[bytes]:
        """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
        sizes = np.diff(self.edges)
        data = np.frombuffer(self.spaced, np.uint8)[
            np.repeat(keep_mask, sizes)
        ].tobytes()
        offsets = lengths_to_offsets(sizes * keep_mask)[self.bounds].tolist()
        return [
            data[start : max(start, stop - 1)]
            for start, stop in zip(offsets, offsets[1:])
        ]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(False)), np.uint64, len(words)
    )


def lookup_vocab_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` if it is absent."""
    return pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
