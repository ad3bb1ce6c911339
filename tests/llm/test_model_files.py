from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from roomtally.llm import model_files
from roomtally.llm.language_id import fit_language_identifier, identify_languages
from roomtally.llm.lm_scoring import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from roomtally.llm.toxicity import fit_toxicity, score_toxicity
from roomtally.sources.inputs import read_with_file_schema
from tests.support import assert_rows, collect_sorted_rows

SMALL_DESIGN = LanguageModelConfig(classes=4, phases=1, listed_tokens=50)

MODELS = {
    "toxicity": (
        lambda docs, labels_df: fit_toxicity(docs, labels_df.filter("toxic = 1"), 0.1),
        model_files.save_toxicity,
        model_files.load_toxicity,
        score_toxicity,
    ),
    "languages": (
        lambda docs, labels_df: fit_language_identifier(docs, calibration_share=0.2),
        model_files.save_languages,
        model_files.load_languages,
        identify_languages,
    ),
    "language_model": (
        lambda docs, labels_df: fit_language_model(docs, SMALL_DESIGN),
        model_files.save_language_model,
        model_files.load_language_model,
        score_documents,
    ),
}


@pytest.mark.parametrize(
    "training", ["doc_id % 2 = 0", "false"], ids=["fitted", "empty"]
)
@pytest.mark.parametrize("name", MODELS)
def test_save_load_round_trip_preserves_scores(
    spark, corpus_dir, tmp_path, name, training
):
    fit, save, load, score = MODELS[name]
    docs, labels_df = (
        read_with_file_schema(spark, corpus_dir, table)
        for table in ("documents", "labels")
    )
    model = fit(docs.filter(training), labels_df)
    path = str(tmp_path / "model")
    save(spark, model, path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save(spark, model, path)
    assert_rows(score(docs, load(spark, path)), collect_sorted_rows(score(docs, model)))
