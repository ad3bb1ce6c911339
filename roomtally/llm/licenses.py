"""License detection with ordered signature rules, using only built-in Spark expressions.

Each rule is a regular expression over a text's words: runs of letters, digits and non-ASCII
characters, with A to Z lower-cased. A single-pass keyword prefilter selects the rules to run on
each text. Most texts contain no keywords and only incur the cost of that pass.

Overlapping matches are resolved in two steps. First, one match is selected per start position: by
highest priority, then greatest length, then earliest rule. It is then suppressed if another
selected match overlaps it with a higher priority, or contains it with the same priority.

Rows are scanned independently, without a shuffle. Null and empty texts have no detections. Texts
are never truncated, duplicate rows get the same result, and empty input gives empty output. Other
columns pass through unless an output column has the same name.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.documents import let, expand_struct

# The label of a rule that only suppresses others.
NEGATION_MARKER = "-"

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PATTERN_MACROS = {"_": r"[^\s@]+", "<v>": "(v ?|ver |version )?", "<l>": "licen[cs]e"}
_RULE_TYPE = (
    "struct<rule int, label string, pattern string, priority int, base boolean>"
)


@dataclass(frozen=True)
class Signature:
    """A license detection rule. ``pattern`` matches whole words separated by single spaces.

    Each match must contain one of ``keywords`` as a whole run of the letters a to z. The label of a
    ``base`` rule is reported even if its match is suppressed.
    """

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    base: bool = False


def parse_signatures(text: str) -> list[Signature]:
    """Parse rules from a table in the format documented in ``license_signatures.txt``."""
    signatures, priority, base = [], 1, False
    for line in text.splitlines():
        if heading := re.match(r"\[(\d+)( base)?]", line):
            priority, base = int(heading[1]), bool(heading[2])
        elif line.strip() and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            signatures.append(
                Signature(label, tuple(keywords.split("/")), pattern, priority, base)
            )
    return signatures


def load_default_signatures() -> list[Signature]:
    """Load the rules bundled with the package."""
    resource = files(__package__) / "license_signatures.txt"
    return parse_signatures(resource.read_text(encoding="utf-8"))


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Add ``n_words`` and the license detection columns.

    ``matches`` lists all matches by position, each with its label and zero-based word range
    ``start:end``. ``detections`` are the matches left after suppression. ``labels`` holds the sorted
    labels of detections and base matches. ``score`` is ``1 - 0.5 ** priority`` for the highest
    priority among those, or 0 if there are none.
    """
    signatures = load_default_signatures() if signatures is None else signatures
    text = F.coalesce("text", F.lit(""))

    def build_result(matches: Column, detections: Column) -> Column:
        reported = F.concat(detections, F.filter(matches, lambda match: match.base))
        return F.struct(
            F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("bigint").alias("n_words"),
            matches.alias("matches"),
            detections.alias("detections"),
            F.sort_array(F.array_distinct(reported.label)).alias("labels"),
            (
                1 - F.pow(0.5, F.coalesce(F.array_max(reported.priority), F.lit(0)))
            ).alias("score"),
        )

    def resolve_matches(matches: Column) -> Column:
        return let(
            _filter_suppressed_matches(matches),
            lambda detections: build_result(matches, detections),
        )

    return expand_struct(docs, let(_find_matches(text, signatures), resolve_matches))


def _prefilter_rules(text: Column, signatures: Sequence[Signature]) -> Column:
    """Select rules with a keyword in the text. Rules are data, so adding more adds no plan nodes."""
    rules_by_keyword: dict[str, list[dict]] = {}
    for rule_id, signature in enumerate(signatures):
        tagged_pattern = signature.pattern.replace(" ", r"(?:@\d+ )")
        rule = asdict(signature) | {
            "rule": rule_id,
            "pattern": rf" (?:{tagged_pattern})@\d+",
        }
        for keyword in signature.keywords:
            rules_by_keyword.setdefault(keyword, []).append(rule)
    rules = F.from_json(
        F.lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_TYPE}>>"
    )
    matched_keywords = F.array_intersect(
        F.split(F.lower(text), "[^a-z]+"), F.map_keys(rules)
    )
    return F.array_distinct(
        F.flatten(F.transform(matched_keywords, lambda keyword: rules[keyword]))
    )


def _tag_word_positions(text: Column) -> Column:
    """Format the words as `` word@0 word@1``, so that a match includes its start and end positions."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lower, F.lit(_WORD_PATTERN), 0)
    tagged_words = F.transform(
        words, lambda word, i: F.concat(F.lit(" "), word, F.lit("@"), i)
    )
    return F.array_join(tagged_words, "")


def _find_matches(text: Column, signatures: Sequence[Signature]) -> Column:
    """Return all matches, sorted by start, descending priority, descending length and rule order."""

    def apply_rule(words: Column, rule: Column) -> Column:
        def parse_match(match: Column) -> Column:
            start = F.regexp_extract(match, r"@(\d+)", 1).cast("bigint")
            end = F.substring_index(match, "@", -1).cast("bigint") + 1
            fields = [rule[name].alias(name) for name in ("label", "priority", "base")]
            match_struct = F.struct(
                start.alias("start"), end.alias("end"), *fields
            ).alias("found")
            return F.struct(
                F.array(start, -rule.priority, -end, rule.rule).alias("order"),
                match_struct,
            )

        return F.transform(F.regexp_extract_all(words, rule.pattern, 0), parse_match)

    def apply_rules(rules: Column) -> Column:
        words = F.when(F.size(rules) > 0, _tag_word_positions(text))
        return let(
            words,
            lambda words: F.flatten(F.transform(rules, lambda r: apply_rule(words, r))),
        )

    return F.sort_array(let(_prefilter_rules(text, signatures), apply_rules)).found


def _filter_suppressed_matches(matches: Column) -> Column:
    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other.start < match.end) & (match.start < other.end)
        contains = (other.start < match.start) & (match.end <= other.end)
        priority_diff = other.priority - match.priority
        return (overlaps & (priority_diff > 0)) | (contains & (priority_diff == 0))

    def filter_candidates(candidates: Column, max_length: Column) -> Column:
        def is_detection(match: Column, i: Column) -> Column:
            # Candidates have distinct start positions, so overlapping ones are close in the array.
            neighbours = F.slice(
                candidates, F.greatest(i + 1 - max_length, F.lit(1)), 2 * max_length + 1
            )
            return (match.label != NEGATION_MARKER) & ~F.exists(
                neighbours, lambda other: suppresses(other, match)
            )

        return F.filter(candidates, is_detection)

    first_per_start = F.filter(
        matches, lambda match, i: ~F.get(matches, i - 1).start.eqNullSafe(match.start)
    )
    max_length = F.array_max(
        F.transform(matches, lambda match: match.end - match.start)
    ).cast("int")
    return let(
        first_per_start,
        lambda candidates: let(max_length, lambda n: filter_candidates(candidates, n)),
    )
