"""Jobs that run each corpus operator over the full ``documents`` table in a data directory.

The jobs return one row per document and no raw text. Texts and lists are reported as SHA-256
digests so that results are cheap to store and compare. The operators themselves return full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm.decontamination import find_contamination
from roomtally.llm.documents import in_fold, read_documents
from roomtally.llm.language_id import fit_language_identifier, identify_languages
from roomtally.llm.licenses import scan_licenses
from roomtally.llm.lm_scoring import fit_language_model, score_documents
from roomtally.llm.mixing import mix_sources
from roomtally.llm.pii import find_pii
from roomtally.llm.pii_kinds import STANDARD_KINDS
from roomtally.llm.quality import (
    BASE_RULES,
    first_failed_rule,
    evaluate_quality,
    plan_cascade,
)
from roomtally.llm.simhash import near_duplicate_groups
from roomtally.llm.substrings import remove_repeats
from roomtally.llm.toxicity import fit_toxicity, score_toxicity
from roomtally.sources.inputs import read_with_file_schema


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on ``labels`` with one of five folds held out.

    Documents labelled toxic are the positives. Other labels only inform the class prior.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    labels = read_with_file_schema(spark, data_dir, "labels").filter(~held_out)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit_toxicity(docs.filter(~held_out), labels.filter("toxic = 1"), prior)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at its original size to rebalance sources, with one row per draw."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "position", "rank_in_block"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, ``base_failed`` (short or repetitive) and ``kept``."""
    docs = read_documents(spark, data_dir)
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = first_failed_rule(BASE_RULES, F.col).isNotNull().alias("base_failed")
    evaluated = evaluate_quality(docs, plan_cascade(docs), metric_names)
    return evaluated.select("doc_id", *metric_names, base_failed, "kept")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document mentions and locate the four most common plain names."""
    base_matches = F.filter("matches", lambda match: match.base)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _size_as_bigint(base_matches).alias("n_base"),
        F.array_min(base_matches.start).alias("first_word"),
        F.array_max(base_matches.start).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ``benchmark`` 10-grams and report the matched items."""
    benchmark = read_with_file_schema(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_bigint(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts for the kinds detectable without context."""
    spans = F.col("pii_spans")
    certain_kinds = [kind.name for kind in STANDARD_KINDS if kind.certain]

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(selected: Column) -> Column:
        formatted = F.transform(
            selected, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _size_as_bigint(filter_spans(kind)).alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log-probability, training with one of seven folds held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word passages that occur earlier in the corpus."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag rejections, with one of five folds held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    return identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "cross_entropy",
        (F.col("language") != F.col("closest_language")).alias("rejected"),
    )


def _size_as_bigint(values: Column) -> Column:
    return F.size(values).cast("bigint")
