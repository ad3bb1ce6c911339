"""Interpolated Kneser-Ney character n-gram models, with counting in Spark and scoring in NumPy.

Texts are lower-cased, and each run of characters other than letters and marks becomes one space.
Each character is hashed to 16 bits, without collisions in the Basic Multilingual Plane, and an
n-gram's hash concatenates its character hashes. A bit shift then gives its context and a bit mask
its lower-order suffix, so all orders can be derived from the highest-order counts.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    find_run_offsets,
    segment_sums,
)
from roomtally.operators.union import union_all
from roomtally.session import materialize

ORDER = 4
CHAR_BITS = 16

_START, _SPACE = 1, ord(" ")


@dataclass(frozen=True)
class CharNgrams:
    """Hashes of the length-``ORDER`` n-grams ending at each character in a batch of texts."""

    hashes: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> CharNgrams:
        """Normalise and hash the texts. A text without letters has no n-grams."""
        padded = [
            " " * (ORDER - 1) + text.decode(errors="replace") + " " for text in texts
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_table, is_letter = _build_char_tables(code_points)
        has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])

        codes = code_table[code_points]
        for pad in range(ORDER - 2):
            codes[offsets[:-1] + pad] = _START
        keep_mask = np.repeat(has_letter, np.diff(offsets))
        keep_mask[1:] &= (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
        codes = codes[keep_mask]
        lengths = segment_sums(keep_mask, offsets)

        hashes = codes.astype(np.uint64)
        for _ in range(ORDER - 1):
            hashes[1:] = hashes[:-1] << CHAR_BITS | codes[1:]
        padding = lengths_to_offsets(lengths)[:-1][has_letter, None] + np.arange(
            ORDER - 1
        )
        counts = np.maximum(lengths - (ORDER - 1), 0)
        return cls(
            np.delete(hashes, padding.ravel()), lengths_to_offsets(counts), has_letter
        )


@dataclass(frozen=True)
class NgramTable:
    """Lookup table for one n-gram order, stored as two sorted hash arrays and their values.

    N-grams map to discounted probabilities, and contexts to backoff weights for the next lower
    order. The last element of each value array is the default for missing hashes.
    """

    grams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, probabilities: np.ndarray) -> NgramTable:
        """Build the table, using each context's remaining probability mass as its backoff weight."""
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        probabilities = probabilities[sort_indices]
        offsets = find_run_offsets(ngrams >> CHAR_BITS)
        backoffs = 1 - segment_sums(probabilities, offsets, float)
        contexts = ngrams[offsets[:-1]] >> CHAR_BITS
        return cls(
            ngrams, np.append(probabilities, 0), contexts, np.append(backoffs, 1)
        )


@dataclass(frozen=True)
class CharacterModel:
    """Character model for one language, with a table per n-gram order, starting at unigrams."""

    levels: list[NgramTable]

    def surprise(self, hashes: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = np.full(len(hashes), 0.5**CHAR_BITS)
        for order, table in enumerate(self.levels, 1):
            ngrams, inverse = np.unique(
                hashes & np.uint64(_ngram_mask(order)), return_inverse=True
            )
            discounted = table.probabilities[find_sorted(table.grams, ngrams)]
            backoff = table.backoffs[find_sorted(table.contexts, ngrams >> CHAR_BITS)]
            probability = discounted[inverse] + backoff[inverse] * probability
        return -np.log2(probability)


def estimate_models(counts: DataFrame, max_entries: int) -> dict[str, CharacterModel]:
    """Estimate a model per ``lang`` from the count ``n`` of each highest-order ``gram``.

    Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    To bound model size, each language and order gets an equal quota of ``max_entries``, and n-grams
    with a relative frequency below ``1 / quota`` are pruned. Pruned n-grams still count towards
    their context's total, and their probability mass goes to the lower order.
    """
    order_counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts_by_order = []
    for order in range(ORDER, 0, -1):
        counts_by_order.append(order_counts.withColumn("order", F.lit(order)))
        suffix = F.col("gram").bitwiseAND(_ngram_mask(order - 1)).alias("gram")
        order_counts = order_counts.groupBy("lang", suffix).agg(F.count("*").alias("n"))
    ngrams = materialize(union_all(counts_by_order))
    languages = sorted(row.lang for row in ngrams.select("lang").distinct().collect())
    quota = max_entries / (ORDER * max(len(languages), 1))

    singletons, doubletons = (F.count_if(F.col("n") == n) + 1 for n in (1, 2))
    totals = ngrams.groupBy("lang", "order").agg(
        F.sum("n").alias("total"),
        (singletons / (singletons + 2 * doubletons)).alias("discount"),
    )
    # A context has one row per following character, so the window partitions are bounded in size.
    context_window = Window.partitionBy(
        "lang", "order", F.shiftrightunsigned("gram", CHAR_BITS)
    )
    entries = (
        ngrams.withColumn("in_context", F.sum("n").over(context_window))
        .join(materialize(totals), ["lang", "order"])
        .filter(F.col("n") * quota >= F.col("total"))
        .selectExpr(
            "lang", "order", "gram", "(n - discount) / in_context AS probability"
        )
        .toArrow()
    )
    return {
        lang: CharacterModel(
            [_build_ngram_table(entries, lang, order) for order in range(1, ORDER + 1)]
        )
        for lang in languages
    }


def _build_ngram_table(entries: pa.Table, lang: str, order: int) -> NgramTable:
    filtered = entries.filter((pc.field("lang") == lang) & (pc.field("order") == order))
    return NgramTable.of(
        filtered["gram"].to_numpy().view(np.uint64), filtered["probability"].to_numpy()
    )


def _ngram_mask(order: int) -> int:
    return (1 << CHAR_BITS * order) - 1


def _build_char_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each input code point to its hash and whether it is a letter."""
    in_use = np.zeros(code_points.max() + 1, bool)
    in_use[code_points] = True
    code_table = np.full(len(in_use), _SPACE, np.uint16)
    is_letter = np.zeros(len(in_use), bool)
    for code_point in np.flatnonzero(in_use).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lower = ord(chr(code_point).lower()[0])
            # Hash supplementary planes into the surrogate range, which no character uses.
            code_table[code_point] = (
                lower if lower <= 0xFFFF else 0xD800 + lower % 0x800
            )
            is_letter[code_point] = category == "L"
    return code_table, is_letter
