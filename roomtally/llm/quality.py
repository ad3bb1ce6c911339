"""Quality filtering with a short-circuit rule cascade, using only native Spark expressions.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Rule order
affects cost but not which documents are kept, so each rule is profiled on a sample and the rules
with the most rejections per second run first. Only splitting the text into words and lines, which
most rules need, is done once up front.

Words are delimited by ASCII whitespace. Null and empty texts have no words, so all their metrics
are 0 and the standard rules reject them. Rows are evaluated independently without a shuffle, and
duplicate rows get the same result. Texts are never truncated, empty input produces no rows, and
other columns pass through unless an output column has the same name.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.documents import let, expand_struct

REPEAT_WINDOW = 8

_SAMPLE_TASKS = 8

# Timing differences below this are indistinguishable from job scheduling overhead.
_MIN_COST_SECONDS = 0.005

MetricGetter = Callable[[str], Column]


def _parse_text() -> Column:
    """Parse the text into the metric inputs: words, non-blank lines and ``residue``.

    ``residue`` is the text with whitespace and the letters a to z removed. It is short, so the
    regexes that count capitals, symbols and similar characters have little to scan.
    """
    text = F.coalesce("text", F.lit(""))
    return F.struct(
        F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_replace(text, r"[a-z\s]+", "").alias("residue"),
    )


def _pattern_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda parts: F.regexp_count(parts.residue, F.lit(pattern))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words by repeatedly doubling the hashed length."""

    def combine_hashes(hashes: Column, offset: int) -> Column:
        count = F.size(hashes) - offset
        halves = (F.slice(hashes, start, count) for start in (1, 1 + offset))
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    hashes, length = words, 1
    while length < REPEAT_WINDOW:
        step = min(length, REPEAT_WINDOW - length)
        hashes, length = (
            let(hashes, partial(combine_hashes, offset=step)),
            length + step,
        )
    return hashes


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Window strings are only built and compared for texts that have duplicate window hashes.
    """

    def window_at(start: Column) -> Column:
        window = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    def find_repeated_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(ordered, i - 1).window, F.get(ordered, i + 1).window
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1)), window_at
    )
    may_repeat = (F.size(words) > REPEAT_WINDOW) & (
        let(_window_hashes(words), _count_duplicates) > 0
    )
    starts = let(F.sort_array(windows), find_repeated_starts)
    return F.when(may_repeat, let(starts, count_covered_words)).otherwise(0)


def _is_bullet(line: Column) -> Column:
    return F.regexp_like(F.substring(F.ltrim(line), 1, 2), F.lit(r"[-*•‣◦]\s"))


METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda parts: F.size(parts.words),
    "n_distinct_words": lambda parts: F.size(F.array_distinct(parts.words)),
    "n_repeat_words": lambda parts: _count_words_in_repeated_windows(parts.words),
    "word_chars": lambda parts: F.length(F.array_join(parts.words, "")),
    "n_non_letters": _pattern_counter(r"[^\p{L}\p{M}]"),
    "n_capitals": _pattern_counter(r"\p{Lu}"),
    "n_symbols": _pattern_counter("[#*$%&|<>]"),
    "n_undecodable": _pattern_counter(r"\uFFFD"),
    "n_lines": lambda parts: F.size(parts.lines),
    "n_dup_lines": lambda parts: _count_duplicates(parts.lines),
    "n_bullet_lines": lambda parts: F.size(F.filter(parts.lines, _is_bullet)),
}


@dataclass(frozen=True)
class Rule:
    """A document rejection rule. ``rejects`` takes a function that looks up ``METRICS`` by name.

    ``rejected_share`` and ``seconds`` are the rejection rate and cost estimated by ``plan_cascade``.
    """

    name: str
    rejects: Callable[[MetricGetter], Column]
    rejected_share: float | None = None
    seconds: float | None = None


BASE_RULES = (
    Rule("too_short", lambda m: m("n_words") < 20),
    Rule("repeated_passages", lambda m: 100 * m("n_repeat_words") > 30 * m("n_words")),
)


def _ratio_exceeds(
    metric: str, max_ratio: float, total: str, at_least: int = 1
) -> Callable:
    """Build ``metric > max_ratio * total``, short-circuiting to false if ``metric < at_least``."""
    return lambda m: (m(metric) >= at_least) & (m(metric) > max_ratio * m(total))


STANDARD_RULES = (
    *BASE_RULES,
    Rule("symbols", _ratio_exceeds("n_symbols", 0.1, "n_words")),
    Rule("shouting", _ratio_exceeds("n_capitals", 0.4, "word_chars", at_least=40)),
    Rule("repeated_lines", _ratio_exceeds("n_dup_lines", 0.5, "n_lines")),
    Rule("bullet_list", _ratio_exceeds("n_bullet_lines", 0.9, "n_lines", at_least=5)),
    Rule("broken_encoding", _ratio_exceeds("n_undecodable", 0.01, "word_chars")),
    Rule("few_letters", _ratio_exceeds("n_non_letters", 0.5, "word_chars")),
    Rule("word_length", lambda m: _mean_word_length_outside(m, 2, 15)),
    Rule("small_vocabulary", lambda m: m("n_distinct_words") < F.sqrt(m("n_words"))),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, sample_rows: int = 1000
) -> list[Rule]:
    """Return the rules with their estimates, sorted by rejections per second, descending.

    Each rule is profiled separately on a random sample of about ``sample_rows`` documents. Its cost
    is its runtime minus that of a baseline job with no rule. Rules that reject nothing (all of
    them, for empty input) are ordered cheapest first.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    num_tasks = docs.sparkSession.sparkContext.defaultParallelism
    texts = (
        docs.select("text")
        .sample(fraction, seed=0)
        .repartition(min(num_tasks, _SAMPLE_TASKS))
    )
    sample = texts.select(_parse_text().alias("parts")).cache()

    def profile(predicate: Column) -> tuple[float, float]:
        query = sample.agg(F.avg(F.when(predicate, 1).otherwise(0)))
        start_time = time.perf_counter()
        return query.first()[0] or 0.0, time.perf_counter() - start_time

    try:
        baseline = min(profile(F.isnull("parts.words"))[1] for _ in range(2))
        profiles = [
            profile(rule.rejects(partial(_measure, sample.parts))) for rule in rules
        ]
    finally:
        sample.unpersist()
    estimated = [
        replace(
            rule,
            rejected_share=rate,
            seconds=max(seconds - baseline, _MIN_COST_SECONDS),
        )
        for rule, (rate, seconds) in zip(rules, profiles)
    ]
    return sorted(
        estimated, key=lambda rule: (-rule.rejected_share / rule.seconds, rule.seconds)
    )


def first_failed_rule(cascade: Sequence[Rule], get_metric: MetricGetter) -> Column:
    """Return the name of the first rule that fails for the given metrics, or null if all pass."""
    failures = [F.when(rule.rejects(get_metric), rule.name) for rule in cascade]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[Rule], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the requested metrics, computed even for rejected rows."""
    evaluated = expand_struct(docs, _evaluate_cascade(cascade, metric_names))
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    return docs.filter(
        _evaluate_cascade(plan_cascade(docs, rules), ()).rejected_by.isNull()
    )


def _evaluate_cascade(cascade: Sequence[Rule], metric_names: Sequence[str]) -> Column:
    """Build a struct of the requested metrics and ``rejected_by``.

    ``let`` prevents Spark from hoisting common subexpressions ahead of the whole cascade.
    """

    def apply_rules(parts: Column, metrics: Column) -> Column:
        def get_metric(name: str) -> Column:
            return metrics[name] if name in metric_names else _measure(parts, name)

        return metrics.withField("rejected_by", first_failed_rule(cascade, get_metric))

    def evaluate(parts: Column) -> Column:
        metrics = F.struct(
            *(_measure(parts, name).alias(name) for name in metric_names)
        )
        return let(metrics, partial(apply_rules, parts))

    return let(_parse_text(), evaluate)


def _measure(parts: Column, name: str) -> Column:
    return METRICS[name](parts).cast("bigint")


def _mean_word_length_outside(
    m: MetricGetter, min_length: float, max_length: float
) -> Column:
    mean = F.try_divide(m("word_chars"), m("n_words"))
    return let(mean, lambda length: ~length.between(min_length, max_length))
