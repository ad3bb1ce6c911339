"""Test all operators against edge-case rows, empty tables and column name collisions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from roomtally.llm import queries
from roomtally.llm.decontamination import find_contamination
from roomtally.llm.language_id import fit_language_identifier, identify_languages
from roomtally.llm.licenses import scan_licenses
from roomtally.llm.lm_scoring import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from roomtally.llm.mixing import mix_sources
from roomtally.llm.pii import find_pii
from roomtally.llm.quality import STANDARD_RULES, evaluate_quality
from roomtally.llm.simhash import near_duplicate_groups
from roomtally.llm.substrings import remove_repeats
from roomtally.llm.toxicity import fit_toxicity, score_toxicity
from roomtally.session import run_concurrently
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    write_corpus,
)
from tests.support import assert_rows, create_dataframe, collect_sorted_rows

JOBS = [
    queries.toxicity_scores,
    queries.source_mix,
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.license_labels,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.document_languages,
]

OPERATORS = {
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs[docs.doc_id > 8], 0.2)
    ),
    "mixing": mix_sources,
    "simhash": near_duplicate_groups,
    "quality": lambda docs: evaluate_quality(docs, STANDARD_RULES, ["n_words"]),
    "licenses": scan_licenses,
    "benchmark": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
    "pii": find_pii,
    "lm": lambda docs: score_documents(
        docs, fit_language_model(docs, LanguageModelConfig(classes=4, phases=1))
    ),
    "substrings": remove_repeats,
    "languages": lambda docs: identify_languages(docs, fit_language_identifier(docs)),
}


def row_counts(spark, data_dir: str) -> dict:
    """Return each job's row count. Jobs run concurrently because each leaves most cores idle."""
    actions = [lambda job=job: len(job(spark, data_dir).collect()) for job in JOBS]
    return dict(zip(JOBS, run_concurrently(spark, actions)))


def test_empty_tables_produce_no_rows(spark, tmp_path):
    assert row_counts(spark, write_corpus(spark, tmp_path)) == dict.fromkeys(JOBS, 0)


def test_all_null_tables_produce_one_row_per_document(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [(None,) * 5] * 2, [(None,) * 2], [(None,) * 3]
    )
    assert row_counts(spark, data_dir) == dict.fromkeys(JOBS, 2) | {
        queries.source_mix: 0
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(spark, name):
    docs = create_dataframe(spark, DOCUMENTS_SCHEMA, *EDGE_CASE_ROWS).coalesce(2)
    extended_docs = docs.withColumns(
        {column: F.lit("extra") for column in CONFLICTING_COLUMNS}
    )
    actions = [
        lambda df=df: OPERATORS[name](df).toArrow() for df in (docs, extended_docs)
    ]
    baseline, extended_result = run_concurrently(spark, actions)
    assert_rows(
        extended_result.select(baseline.column_names), collect_sorted_rows(baseline)
    )
    assert name == "mixing" or len(baseline) == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("job", [queries.quality_verdicts, queries.license_labels])
def test_rule_based_scans_use_no_python_udfs_or_joins(spark, corpus_dir, capsys, job):
    job(spark, corpus_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Join", capsys.readouterr().out
    )
