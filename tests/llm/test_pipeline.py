from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    document_rows,
    random_text,
    write_corpus,
)
from tests.support import assert_rows, create_dataframe, collect_sorted_rows

BENCHMARK_ITEM = random_text("item", 15)

# The email address is synthetic.
TEXTS = [
    random_text(0, 3000),
    f"{random_text(0, 3000)} postscript",
    random_text(2, 50).upper(),
    f"{random_text(3, 40)} {BENCHMARK_ITEM}",
    f"{random_text(4, 40)} ann@mail.example.org",
    random_text(5, 60),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_corpus(spark, tmp_path, document_rows(TEXTS), [(1, BENCHMARK_ITEM)])


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [[0, 1, 3, 4, 5], [0, 3, 4, 5], [0, 4, 5], [0, 4, 5]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = stage(spark, docs, data_dir)
        assert docs.dtypes == input_docs.dtypes
        assert_rows(docs.select("doc_id"), zip(expected_ids))
    redacted_text = f"{random_text(4, 40)} [EMAIL]"
    assert_rows(
        docs.filter("doc_id = 4").select("text", "n_chars"),
        [(redacted_text, len(redacted_text))],
    )


def test_final_mix_upsamples_small_sources(spark, data_dir):
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert_rows(mixed_df.groupBy("doc_id").count(), [(0, 1), (4, 4), (5, 4)])


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, data_dir, name, stage
):
    docs = create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        *EDGE_CASE_ROWS,
        (99, random_text(9, 100_000), "en", "long", 0),
    )
    extra_columns = {column: F.lit("extra") for column in CONFLICTING_COLUMNS}
    expected = collect_sorted_rows(
        stage(spark, docs, data_dir).withColumns(extra_columns)
    )
    assert expected[-1][:2] == (99, random_text(9, 100_000))
    assert_rows(stage(spark, docs.withColumns(extra_columns), data_dir), expected)
