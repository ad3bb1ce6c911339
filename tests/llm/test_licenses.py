from __future__ import annotations

import random
import re

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from roomtally.llm.licenses import (
    NEGATION_MARKER,
    parse_signatures,
    scan_licenses,
    load_default_signatures,
)
from roomtally.llm.queries import license_labels
from tests.llm.corpus import (
    bare_words,
    document_rows,
    documents,
    random_text,
    texts_by_id,
    write_corpus,
)
from tests.support import assert_rows

REFERENCE_LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

NOTICES = {
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "GNU General Public License v3.0": ["gpl", "gpl-3.0"],
    "GPLv2 or the 3-Clause BSD": ["bsd-3-clause", "gpl-2.0"],
    "CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "This photo is in the public domain.": ["public-domain"],
    "It is not licensed under the AGPL.": [],
    "Tous droits réservés.": ["all-rights-reserved"],
    "summit licenses, MİT License, mit license": [],
    None: [],
}


def reference_detections(text: str, signatures) -> list[tuple]:
    normalized = " " + " ".join(bare_words(text)) + " "
    matches = sorted(
        (
            normalized.count(" ", 0, m.start()),
            -rule.priority,
            -normalized.count(" ", 0, m.end()),
            i,
            rule.label,
        )
        for i, rule in enumerate(signatures)
        for m in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    )
    best_by_start = {
        start: (-priority, -end, label)
        for start, priority, end, _, label in reversed(matches)
    }
    return [
        (start, end, label)
        for start, (priority, end, label) in sorted(best_by_start.items())
        if label != NEGATION_MARKER
        and not any(
            (p > priority and s < end and start < e)
            or (p == priority and s < start and end <= e)
            for s, (p, e, _) in best_by_start.items()
        )
    ]


def test_base_labels_match_reference_search(spark, corpus_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *REFERENCE_LICENSE_NAMES,
        "CC",
        "By",
        "MIT_",
        "license2",
        "é",
        "not under",
        " ",
        " ",
        "-",
        "\n",
    ]
    texts = [*texts_by_id(corpus_dir).values(), *NOTICES]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    expected = []
    for doc_id, words in enumerate(map(bare_words, texts)):
        matches = [
            (pos, label)
            for pos, word in enumerate(words)
            for name, label in REFERENCE_LICENSE_NAMES.items()
            if name.startswith(word)
            and words[pos : pos + name.count(" ") + 1] == name.split()
        ]
        first_pos, last_pos = (matches[i][0] if matches else None for i in (0, -1))
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, len(words), len(matches), first_pos, last_pos, labels))
    result = license_labels(
        spark, write_corpus(spark, tmp_path, document_rows(texts))
    ).toArrow()
    assert_rows(result.drop_columns(["labels", "score"]), expected)
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (0 < row["score"] < 1) if row["labels"] else row["score"] == 0


def test_assigns_most_specific_label(spark):
    labels_df = scan_licenses(documents(spark, NOTICES)).select("doc_id", "labels")
    assert_rows(labels_df, enumerate(NOTICES.values()))


def test_prefiltered_scan_matches_exhaustive_scan(spark):
    signatures = load_default_signatures()
    rng = random.Random(0)
    generate_only = settings(phases=[Phase.generate], database=None)
    patterns = [rule.pattern.replace(r"[^\s@]+", "any") for rule in signatures]
    examples = [
        find(st.from_regex(pattern, fullmatch=True), bool, settings=generate_only)
        for pattern in patterns
    ]
    texts = examples + [" ".join(rng.choices(examples, k=4)) for _ in range(200)]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(signatures) > 200
    for rule, row in zip(signatures, rows):
        assert rule.label in [match.label for match in row.matches], rule
    for row in rows:
        assert [detection[:3] for detection in row.detections] == reference_detections(
            row.text, signatures
        )


def test_resolves_overlaps_by_priority_then_containment(spark):
    signature_spec = "[1]\nouter a a b c\ninner b b\nshifted c c d\n[2]\nurgent x x\n[1]\nwide x w x y"
    docs = documents(spark, ["a b c d", "w x y", "b"])
    labels_df = scan_licenses(docs, parse_signatures(signature_spec)).select(
        "doc_id", "labels"
    )
    assert_rows(labels_df, enumerate([["outer", "shifted"], ["urgent"], ["inner"]]))


def test_handles_long_texts_and_many_matches(spark):
    texts = [f"{random_text(0, 200_000)} ISC License", "MIT License. " * 50_000]
    scanned_df = scan_licenses(documents(spark, texts))
    summary_df = scanned_df.selectExpr(
        "size(detections)", "element_at(detections, -1).start"
    )
    assert_rows(summary_df, [(1, 200_000), (50_000, 99_998)])
