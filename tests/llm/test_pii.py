"""All addresses and numbers in these tests are synthetic or are published examples."""

from __future__ import annotations

import random
import re

from roomtally.llm.pii import find_pii, redact_pii
from roomtally.llm.queries import personal_data
from tests.llm.corpus import document_rows, documents, sha256, texts_by_id, write_corpus
from tests.support import assert_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

MASKING_CASES = {
    "é🙂 write to ann.lee@mail.example.org.": "é🙂 write to [EMAIL].",
    "host 10.0.0.255 but not 10.0.0.256": "host [IP] but not 10.0.0.256",
    "4111 1111 1111 1111 or 4111-1111-1111-1112": "[CARD] or 4111-1111-1111-1112",
    "ring +1 (212) 555-0142 now": "ring [PHONE] now",
    "+1 (212) 555-0142 4111111111111111": "[NANP] [PAN]",
    "GB82 WEST 1234 5698 7654 32": "[IBAN]",
    "GB83 WEST 1234 5698 7654 32": "GB83 WEST 1234 5698 7654 32",
    "from 2001:db8::8a2e:370:7334 at 12:30:45": "from [IPV6] at 12:30:45",
    "12345678Z, 12345678A": "[DNI], 12345678A",
    "NIR 1 84 12 76 451 089 46": "NIR [NIR]",
    "SSN 219-09-9999": "SSN [SSN]",
    "part 219-09-9999": "part 219-09-9999",
    "NHS 943 476 5919": "NHS [NHS]",
    "SIN 046 454 286": "SIN [SIN]",
    "Tel. 030 9018 2000": "Tel. [TEL]",
    "in 2023 we sold 1 234 567 890 rooms": "in 2023 we sold 1 234 567 890 rooms",
    "a@1.2.3.4": "[EMAIL]",
    "": "",
    None: None,
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
        return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def assert_matches_reference_patterns(spark, data_dir: str) -> None:
    result = personal_data(spark, data_dir).toArrow()
    spans_by_id = dict(zip(result["doc_id"].to_pylist(), result["spans"].to_pylist()))
    expected = []
    for doc_id, text in texts_by_id(data_dir).items():
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern) in enumerate(PATTERNS.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(kind, match[0])
        )
        serialized_spans = [span[2] for span in spans]
        counts = [sum(span[1] == rank for span in spans) for rank in range(4)]
        expected.append((doc_id, *counts, sha256(",".join(serialized_spans))))
        assert set(serialized_spans) <= set(spans_by_id[doc_id].split(","))
    assert_rows(result.drop_columns("spans"), expected)


def test_matches_reference_patterns_on_sample_corpus(spark, corpus_dir):
    assert_matches_reference_patterns(spark, corpus_dir)


def test_matches_reference_patterns_on_fuzzed_input(spark, tmp_path):
    fragments = [
        *"@..-_+ ()é🙂a10",
        "x.y",
        "@b.c",
        "1.2",
        "255.",
        "0256",
        "4" + "1" * 15,
        "55501",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(4000)]
    assert_matches_reference_patterns(
        spark, write_corpus(spark, tmp_path, document_rows(texts))
    )


def test_redacts_only_validated_spans(spark):
    assert_rows(
        redact_pii(documents(spark, MASKING_CASES)), enumerate(MASKING_CASES.values())
    )


def test_context_words_adjust_score(spark):
    texts = [
        "client 1.2.3.4",
        "1.2.3.4",
        "Version 1.2.3.4",
        f"client {'x' * 50} 1.2.3.4",
    ]
    scores_df = find_pii(documents(spark, texts)).selectExpr(
        "doc_id", "pii_spans[0].score"
    )
    assert_rows(scores_df, enumerate([0.9, 0.6, 0.3, 0.6]))


def test_detects_pii_after_long_character_runs(spark):
    texts = [f"{fragment * 500_000} @ 1.2.3.4, a@b.co" for fragment in ("a", "7", "+1")]
    kinds_df = find_pii(documents(spark, texts)).select("pii_spans.kind")
    assert_rows(kinds_df, [(["ip", "email"],)] * 3)
