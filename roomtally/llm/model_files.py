"""Save and load fitted models so that later batches are scored consistently.

Each model is saved to a new directory on any Spark-accessible storage; saving to an existing one
fails. The directory holds only Parquet tables of plain arrays, so loading never executes code.
"""

from __future__ import annotations

import io
from collections.abc import Mapping
from dataclasses import fields

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from roomtally.llm.kneser_ney import ORDER, CharacterModel, NgramTable
from roomtally.llm.language_id import LanguageIdentifier
from roomtally.llm.lm_scoring import (
    LanguageModelConfig,
    LanguageModel,
    build_vocabulary,
)
from roomtally.llm.log_bilinear import LogBilinear
from roomtally.llm.toxicity import ToxicityModel
from roomtally.session import create_small_dataframe

_WEIGHT_NAMES = ("inputs", "mixing", "outputs")


def save_toxicity(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a toxicity classifier."""
    _save_arrays(spark, vars(model), path)


def load_toxicity(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a classifier saved by ``save_toxicity``."""
    arrays = _load_arrays(spark, path)
    return ToxicityModel(arrays["features"], arrays["weights"], arrays["bias"].item())


def save_languages(
    spark: SparkSession, identifier: LanguageIdentifier, path: str
) -> None:
    """Save a language identifier and its calibration data."""
    arrays = {"languages": np.array(list(identifier.models), str)}
    for lang, model in identifier.models.items():
        for level, table in enumerate(model.levels):
            arrays |= {
                f"{name}/{level}/{lang}": array for name, array in vars(table).items()
            }
    arrays |= {
        f"reaching/{lang}": calibration
        for lang, calibration in identifier.reaching.items()
    }
    _save_arrays(spark, arrays, path)


def load_languages(spark: SparkSession, path: str) -> LanguageIdentifier:
    """Load a language identifier saved by ``save_languages``."""
    arrays = _load_arrays(spark, path)

    def load_table(lang: str, level: int) -> NgramTable:
        return NgramTable(
            *(arrays[f"{field.name}/{level}/{lang}"] for field in fields(NgramTable))
        )

    languages = arrays["languages"].tolist()
    return LanguageIdentifier(
        {
            lang: CharacterModel([load_table(lang, i) for i in range(ORDER)])
            for lang in languages
        },
        {
            lang: arrays[f"reaching/{lang}"]
            for lang in languages
            if f"reaching/{lang}" in arrays
        },
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a language model. Token counts grow with the corpus, so they get their own table."""
    model.counts.write.parquet(f"{path}/counts")
    arrays = {
        "log_priors": model.network.log_priors,
        **dict(zip(_WEIGHT_NAMES, model.network.weights, strict=True)),
        "listed_tokens": len(model.vocabulary.listed),
        "totals": [model.total, model.types, model.rare_total],
    }
    _save_arrays(spark, arrays, path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``."""
    arrays = _load_arrays(spark, path)
    counts = spark.read.parquet(f"{path}/counts")
    network = LogBilinear(
        arrays["log_priors"], [arrays[name] for name in _WEIGHT_NAMES]
    )
    config = LanguageModelConfig(
        classes=network.side, listed_tokens=arrays["listed_tokens"].item()
    )
    vocabulary = build_vocabulary(counts, config)
    return LanguageModel(network, vocabulary, counts, *arrays["totals"].tolist())


def _save_arrays(
    spark: SparkSession, arrays: Mapping[str, ArrayLike], path: str
) -> None:
    rows = []
    for name, array in arrays.items():
        buffer = io.BytesIO()
        np.save(buffer, array, allow_pickle=False)
        rows.append((name, buffer.getvalue()))
    create_small_dataframe(spark, rows, "name string, npy binary").write.parquet(
        f"{path}/arrays"
    )


def _load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    rows = spark.read.parquet(f"{path}/arrays").collect()
    return {
        name: np.load(io.BytesIO(content), allow_pickle=False) for name, content in rows
    }
