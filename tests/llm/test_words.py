from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from roomtally.llm import chunks as chunking
from roomtally.llm.words import LOWER_SPLIT_AT_PUNCTUATION, SPLIT_AT_SPACE, WordBatch
from tests.llm.corpus import bare_words, documents, split_on_whitespace
from tests.support import assert_rows

TEXTS = st.lists(
    st.text(st.sampled_from("aZ9 \t\n\x0c\x00._É 🙂"), max_size=20), max_size=5
)


def decode_words(texts: list[str], translation_table: bytes) -> list[list[str]]:
    batch = WordBatch.of([text.encode() for text in texts], translation_table)
    vocabulary, word_ids = batch.encode()
    words = [word.decode() for word in vocabulary.take(word_ids).to_pylist()]
    return [words[start:stop] for start, stop in zip(batch.bounds, batch.bounds[1:])]


@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    assert decode_words(texts, SPLIT_AT_SPACE) == [
        split_on_whitespace(text) for text in texts
    ]
    assert decode_words(texts, LOWER_SPLIT_AT_PUNCTUATION) == [
        bare_words(text) for text in texts
    ]


@given(TEXTS)
def test_joins_selected_words_with_single_spaces(texts):
    batch = WordBatch.of([text.encode() for text in texts], SPLIT_AT_SPACE)
    expected = [" ".join(split_on_whitespace(text)).encode() for text in texts]
    assert batch.texts_of(np.ones(len(batch), bool)) == expected
    assert batch.texts_of(np.zeros(len(batch), bool)) == [b""] * len(texts)


def test_limits_chunk_size_without_splitting_texts():
    texts = [b"x" * 700_000] * 9 + [b"y" * 5_000_000, b""]
    text_chunks = [
        chunk
        for (chunk,) in chunking.iter_text_chunks([pa.record_batch({"text": texts})])
    ]
    assert [text for chunk in text_chunks for text in chunk] == texts
    assert all(
        sum(map(len, chunk[1:])) <= chunking.CHUNK_BYTES for chunk in text_chunks
    )


def test_counts_are_correct_when_tasks_flush_partial_aggregates(spark, monkeypatch):
    monkeypatch.setattr(chunking, "CHUNK_BYTES", 4)
    monkeypatch.setattr(chunking, "_TALLY_ROWS", 3)
    docs = documents(spark, [str(i % 7) for i in range(140)]).coalesce(2)
    counts_df = chunking.aggregate_text_counts(
        docs, lambda texts: {"word": texts, "n": [1] * len(texts)}, "word binary"
    )
    assert_rows(counts_df, [(str(digit).encode(), 20) for digit in range(7)])
