"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Edge cases: texts with no words, unusual separators and non-ASCII case mappings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two",
    "12345 !!! ---",
    "nul\x00inside and no-break space\x1c\x85here",
    "ÉCOLE İstanbul Kelvin ẞ 𝒜𝒷 🙂🙂 漢字",
    "\n\nline\r\nline\r\nline\n \n \n",
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def bare_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstuvw"
) -> str:
    """Generate ``num_words`` space-separated random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential document IDs starting at 0."""
    return create_dataframe(spark, "doc_id bigint, text string", *enumerate(texts))


def document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "en", f"source{doc_id % 3}", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]


# Column names that could collide with those the operators use internally.
CONFLICTING_COLUMNS = """
    score n_words n_tokens kept labels matches fingerprint component_id identity fields plan epoch
    weight position key n count row own token draw toxic confirmed set_aside language repeats spans
    variant start end item_id digest pii_spans salt surplus _fields dotted.name
""".split()

EDGE_CASE_ROWS = document_rows(
    [*EDGE_CASE_TEXTS, random_text(0, 40), random_text(0, 40), random_text(1, 40)]
)
EDGE_CASE_ROWS += [
    EDGE_CASE_ROWS[-1],
    (None, random_text(2, 30), None, None, None),
    (None, None, None, None, None),
]


def write_corpus(
    spark: SparkSession,
    data_dir: Path,
    docs: Sequence[tuple] = (),
    benchmark: Sequence[tuple] = (),
    labels: Sequence[tuple] = (),
) -> str:
    """Write the documents, benchmark and labels tables as Parquet and return the directory."""
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
        "labels": LABELS_SCHEMA,
    }
    for (name, ddl), rows in zip(schemas.items(), (docs, benchmark, labels)):
        pq.write_table(
            create_dataframe(spark, ddl, *rows).toArrow(), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def texts_by_id(data_dir: str, table: str = "documents") -> dict[int, str | None]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        sorted(zip(arrow_table.column(0).to_pylist(), arrow_table["text"].to_pylist()))
    )
