"""Document language identification with one character model per language.

A text is assigned the language whose model has the lowest cross-entropy, in bits per character.
This always selects a language, even for text in an unknown one, so the cross-entropy is also
compared with those of held-out training documents and the prediction is rejected if it is
unusually high.

The models are trained on all labelled documents, and predictions depend only on the text. Null
texts and texts without letters are undetermined, as is every text if there was no training data.
Ties between languages are broken alphabetically. Texts are never truncated, duplicate rows each
count, and empty input gives empty output. Other columns pass through unless an output column has
the same name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.arrays import segment_sums
from roomtally.llm.chunks import Columns, aggregate_text_counts, apply_text_udf
from roomtally.llm.documents import expand_struct
from roomtally.llm.kneser_ney import CharacterModel, CharNgrams, estimate_models
from roomtally.session import materialize

UNDETERMINED = "und"

# Cross-entropies are calibrated in steps of 1/64 bit, up to 32 bits.
_BINS_PER_BIT, _BINS = 64, 2048

_PREDICTION_SCHEMA = "closest_language string, confidence double, cross_entropy double, typicality double"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and the fraction of held-out texts at or above each cross-entropy bin."""

    models: dict[str, CharacterModel]
    reaching: dict[str, np.ndarray] = field(default_factory=dict)

    def identify(self, texts: list[bytes]) -> Columns:
        """Return the prediction fields described in ``identify_languages`` for each text."""
        ngrams = CharNgrams.of(texts)
        lengths = np.maximum(np.diff(ngrams.bounds), 1)
        encoded = pa.array(ngrams.hashes).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        entropies = np.zeros((max(len(self.models), 1), len(texts)))
        for row, model in zip(entropies, self.models.values()):
            row[:] = (
                segment_sums(
                    model.surprise(unique_hashes)[indices], ngrams.bounds, float
                )
                / lengths
            )

        is_scorable = ngrams.has_letter & bool(self.models)
        languages = np.array([*self.models, UNDETERMINED])[
            np.where(is_scorable, entropies.argmin(0), -1)
        ]
        min_entropy = entropies.min(0)
        # Characters are highly correlated, so scale the evidence by the square root of text length.
        confidence = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(0)
        bins = np.minimum(min_entropy * _BINS_PER_BIT, _BINS - 1).astype(int)
        typicality = [
            self.reaching[lang][bin_index] if lang in self.reaching else 1.0
            for lang, bin_index in zip(languages, bins)
        ]
        return {
            "closest_language": languages,
            "confidence": confidence * is_scorable,
            "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
            "typicality": typicality * is_scorable,
        }


def fit_language_identifier(
    docs: DataFrame, calibration_share: float = 0.05, max_entries: int = 4_000_000
) -> LanguageIdentifier:
    """Train on all documents with a non-null ``lang``, keeping at most ``max_entries`` n-grams.

    For calibration, a held-out fraction of the texts is scored by models trained on the rest.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select("text", "lang")
    is_holdout = F.xxhash64("text") / 2.0**64 + 0.5 < calibration_share
    key_schema = "lang string, set_aside boolean, gram bigint"
    counts = aggregate_text_counts(
        labelled, _count_ngrams, key_schema, "lang", is_holdout.alias("set_aside")
    )
    counts = materialize(counts)

    calibration_identifier = LanguageIdentifier(
        estimate_models(counts.filter("NOT set_aside"), max_entries)
    )
    predictions = expand_struct(
        labelled.filter(is_holdout), _predict_language(calibration_identifier)
    )
    entropy_bin = F.least(
        F.floor(F.col("cross_entropy") * _BINS_PER_BIT), F.lit(_BINS - 1)
    )
    histograms: dict[str, np.ndarray] = {}
    correct_predictions = predictions.filter(
        "closest_language = lang AND cross_entropy IS NOT NULL"
    )
    for lang, bin_index, count in (
        correct_predictions.groupBy("lang", entropy_bin).count().collect()
    ):
        histograms.setdefault(lang, np.zeros(_BINS))[bin_index] = count
    tail_probabilities = {
        lang: (1 + histogram[::-1].cumsum()[::-1]) / (1 + histogram.sum())
        for lang, histogram in histograms.items()
    }
    return LanguageIdentifier(estimate_models(counts, max_entries), tail_probabilities)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, false_rejections: float = 0.01
) -> DataFrame:
    """Add a ``language`` column: ``closest_language``, or ``und`` if that prediction is rejected.

    ``confidence``, from 0 to 1, scores the closest language relative to the others.
    ``cross_entropy`` is in bits per character, and ``typicality`` is a conformal p-value: the
    fraction of the language's held-out documents with a cross-entropy at least as high. Rejecting
    p-values below ``false_rejections`` caps the false rejection rate at that value. Nothing is
    rejected if the calibration set is too small for that threshold.
    """
    accepted = F.when(
        F.col("typicality") >= false_rejections, F.col("closest_language")
    )
    predictions = expand_struct(docs, _predict_language(identifier))
    return predictions.withColumn("language", accepted.otherwise(UNDETERMINED))


def _predict_language(identifier: LanguageIdentifier) -> Column:
    return apply_text_udf(identifier.identify, _PREDICTION_SCHEMA)


def _count_ngrams(texts: list[bytes], langs: pa.Array, set_aside: pa.Array) -> Columns:
    groups: dict[tuple[str, bool], list[bytes]] = {}
    for text, *key in zip(texts, langs.to_pylist(), set_aside.to_pylist()):
        groups.setdefault(tuple(key), []).append(text)
    group_counts = [
        pc.value_counts(CharNgrams.of(group).hashes.view(np.int64))
        for group in groups.values()
    ]
    group_ids = np.repeat(
        np.arange(len(groups)), [len(counts) for counts in group_counts]
    )
    lang, is_holdout = (pa.array(key).take(group_ids) for key in zip(*groups))
    ngram, n = pa.concat_arrays(group_counts).flatten()
    return {"lang": lang, "set_aside": is_holdout, "gram": ngram, "n": n}
