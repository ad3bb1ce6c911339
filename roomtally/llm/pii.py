"""Detect and redact personally identifiable information (PII).

Regular expressions find candidate spans, checksums and range checks validate them, and context
words adjust their scores. Matches of each kind are leftmost and non-overlapping; a match that fails
validation is dropped and not retried. Offsets are in code points, and ``end`` is exclusive.

Rows are processed independently, without a shuffle. Null and empty texts have no spans. Texts are
never truncated, duplicate rows get the same spans, and empty input returns no rows. Other columns
pass through unless an output column has the same name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.llm.chunks import Columns, apply_text_udf
from roomtally.llm.pii_kinds import STANDARD_KINDS, Kind

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3


class Span(NamedTuple):
    """A PII match within a text."""

    kind: str
    start: int
    end: int
    score: float


def find_pii(
    docs: DataFrame, kinds: Sequence[Kind] = STANDARD_KINDS, threshold: float = 0.5
) -> DataFrame:
    """Add ``pii_spans``, sorted by start offset and then in the order of ``kinds``.

    Unless its kind is marked ``certain``, a span must score at least ``threshold`` and must not be
    fully covered by spans of earlier kinds.
    """

    def detect_batch(texts: list[bytes]) -> Columns:
        return {"spans": [spans for _, spans in _scan_texts(texts, kinds, threshold)]}

    schema = "spans array<struct<kind string, start int, end int, score double>>"
    return docs.withColumn("pii_spans", apply_text_udf(detect_batch, schema).spans)


def redact_pii(
    docs: DataFrame, kinds: Sequence[Kind] = STANDARD_KINDS, threshold: float = 0.5
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows.

    Overlapping spans share the first span's placeholder. Nulls and texts without PII are unchanged.
    """

    def redact_batch(texts: list[bytes]) -> Columns:
        results = _scan_texts(texts, kinds, threshold)
        return {
            "text": [
                _redact_spans(text, spans) if spans else None for text, spans in results
            ]
        }

    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(redact_batch, "text string").text, "text")
    )


def _scan_texts(
    texts: list[bytes], kinds: Sequence[Kind], threshold: float
) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its spans. Texts that match no prefilter are not decoded."""
    column = pa.array(texts, pa.binary())
    prefilter_masks = {
        prefilter: pc.match_substring_regex(column, prefilter).to_numpy(False)
        for prefilter in {kind.clue for kind in kinds}
    }
    patterns = [(kind, regex.compile(kind.pattern)) for kind in kinds]
    for i, raw in enumerate(texts):
        candidates = [
            (kind, pattern)
            for kind, pattern in patterns
            if prefilter_masks[kind.clue][i]
        ]
        text = raw.decode(errors="replace") if candidates else ""
        yield text, _find_spans(text, candidates, threshold)


def _find_spans(
    text: str, patterns: list[tuple[Kind, regex.Pattern]], threshold: float
) -> list[Span]:
    spans, covered = [], np.zeros(len(text), bool)
    for kind, pattern in patterns:
        for match in pattern.finditer(text):
            start, end = match.span()
            if (kind.certain or not covered[start:end].all()) and kind.confirms(
                match[0]
            ):
                score = _score_match(kind, text, start, end)
                if kind.certain or score >= threshold:
                    spans.append(Span(kind.name, start, end, score))
                    covered[start:end] = True
    return sorted(spans, key=lambda span: span.start)


def _score_match(kind: Kind, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    context_words = set(regex.findall(r"\w+", context.lower()))
    has_supporting, has_opposing = (
        not context_words.isdisjoint(words.split("|"))
        for words in (kind.supporting, kind.opposing)
    )
    return round(
        min(
            max(kind.score + CONTEXT_WEIGHT * (has_supporting - has_opposing), 0.0), 1.0
        ),
        6,
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
