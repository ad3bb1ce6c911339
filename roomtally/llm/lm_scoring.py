"""Score documents by their probability under a neural language model trained on a corpus.

Texts are lowercased and split on whitespace, and an end token is appended. Null and empty texts
contain only the end token. The most frequent tokens get their own IDs in a log-bilinear model. All
others share one rare-token ID, whose probability is divided among them and a single unseen token in
proportion to their add-one smoothed counts, so probabilities sum to 1 over the full vocabulary.

Every training token is counted and trained on. Each task trains a model replica on its partition,
and the replicas are averaged. Task retries are deterministic, but repartitioning the input gives a
slightly different model. Token counts stay in a DataFrame: tasks receive the counts for a bounded
number of frequent tokens, and the rest are looked up with a join. Texts are never truncated, empty
input returns no rows, and other columns are ignored regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.llm.arrays import to_list_array, segment_sums
from roomtally.llm.chunks import (
    Columns,
    iter_text_chunks,
    aggregate_text_counts,
    apply_text_udf,
    encode_utf8,
)
from roomtally.llm.documents import expand_struct
from roomtally.llm.log_bilinear import LogBilinear, train
from roomtally.llm.words import LOWER_SPLIT_AT_SPACE, WordBatch
from roomtally.operators.skew import HotKeys
from roomtally.session import materialize

# Words are never empty, so the end token cannot collide with one.
END = b""
RARE_TOKEN_ID = 0

_MAX_VOCAB_TOKEN_BYTES = 48

# Replica weights are split into this many slices so they can be summed in parallel.
_NUM_SLICES = 1024
_SLICE_SCHEMA = "slice bigint, numbers binary"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters.

    The model has ``classes ** 2`` token IDs, with embeddings of size ``dimensions`` including the
    bias. Training makes one pass over the corpus in ``phases`` disjoint splits and averages the
    replicas after each. Tasks receive the counts of the top ``listed_tokens`` tokens.
    """

    classes: int = 128
    context: int = 3
    dimensions: int = 16
    phases: int = 3
    learning_rate: float = 0.2
    listed_tokens: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class TokenBatch:
    """The tokens of a batch of texts, dictionary-encoded as indices into ``distinct``."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> TokenBatch:
        """Tokenize each text and append the end token."""
        words = WordBatch.of(texts, LOWER_SPLIT_AT_SPACE)
        distinct, indices = words.encode()
        return cls(
            pa.concat_arrays([distinct, pa.array([END])]),
            np.insert(indices, words.bounds[1:], len(distinct)),
            words.bounds + np.arange(len(words.bounds)),
        )


@dataclass(frozen=True)
class Vocabulary:
    """Frequent tokens ranked by descending count. The top ``size - 1`` have their own token ID."""

    listed: dict[bytes, int]
    counts: np.ndarray
    size: int

    def ranks(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's frequency rank, or ``len(listed)`` for unlisted tokens."""
        ranks = map(
            self.listed.get, tokens.distinct.to_numpy(False), repeat(len(self.listed))
        )
        return np.fromiter(ranks, np.int32, len(tokens.distinct)).take(tokens.numbers)

    def symbols(self, ranks: np.ndarray) -> np.ndarray:
        """Map frequency ranks to token IDs."""
        return np.where(
            ranks < min(self.size - 1, len(self.listed)), ranks + 1, RARE_TOKEN_ID
        )

    def of_symbols_only(self) -> Vocabulary:
        """Return the vocabulary truncated to the tokens that have their own ID."""
        limit = self.size - 1
        return Vocabulary(
            dict(islice(self.listed.items(), limit)), self.counts[:limit], self.size
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds ``n`` for ``types`` distinct tokens, summing to ``total``."""

    network: LogBilinear
    vocabulary: Vocabulary
    counts: DataFrame
    total: int
    types: int
    rare_total: int


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count tokens and train on all documents. With no documents, every token scores as unseen."""
    counts = materialize(aggregate_text_counts(docs, _count_tokens, "token binary"))
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = build_vocabulary(counts, config)
    frequencies = np.zeros(vocabulary.size)
    smoothed_counts = vocabulary.counts[: vocabulary.size - 1] + 1
    frequencies[1 : len(smoothed_counts) + 1] = smoothed_counts
    frequencies[RARE_TOKEN_ID] = rare_total = (
        total + types + 1 - int(smoothed_counts.sum())
    )

    count_matrix = frequencies.reshape(config.classes, -1)
    network = LogBilinear.untrained(
        count_matrix, config.context, config.dimensions, config.seed
    )
    for phase in range(config.phases):
        phase_docs = docs.filter(
            F.pmod(F.xxhash64("text"), F.lit(config.phases)) == phase
        )
        network = _train_and_average(
            network, vocabulary.of_symbols_only(), phase_docs, config, phase
        )
    return LanguageModel(network, vocabulary, counts, total, types, rare_total)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the scores for every input row, including duplicates.

    ``score`` is the log10 probability of the text, and ``perplexity`` is derived from it and
    ``n_tokens``. ``n_known`` counts the tokens that were seen in training. ``base_score`` is a
    baseline from a unigram model with add-one smoothing.
    """
    network = model.network
    vocabulary = model.vocabulary

    def score_batch(texts: list[bytes]) -> Columns:
        tokens = TokenBatch.of(texts)
        ranks = vocabulary.ranks(tokens)
        token_ids = vocabulary.symbols(ranks)
        log_probs = network.log_probabilities(
            token_ids, network.contexts(token_ids, tokens.bounds)
        )
        log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)[ranks]
        rare_log_probs = (token_ids == RARE_TOKEN_ID) * (log_counts - log_rare_total)
        unlisted_indices = np.flatnonzero(ranks == len(vocabulary.listed))
        return {
            "n_tokens": np.diff(tokens.bounds),
            "log_counts": segment_sums(log_counts, tokens.bounds, float),
            "score": segment_sums(
                log_probs / np.log(10) + rare_log_probs, tokens.bounds, float
            ),
            "unlisted": to_list_array(
                tokens.distinct.take(tokens.numbers[unlisted_indices]),
                np.searchsorted(unlisted_indices, tokens.bounds),
            ),
        }

    log_rare_total = np.log10(model.rare_total)
    schema = "n_tokens bigint, log_counts double, score double, unlisted array<binary>"
    scored = expand_struct(
        docs.select("doc_id", "text"), apply_text_udf(score_batch, schema)
    ).drop("text")
    # Row IDs can change on task retry, so materialize them before using them as a join key.
    extra_columns = {
        "row": F.monotonically_increasing_id(),
        "n_unlisted": F.size("unlisted"),
    }
    scored = materialize(scored.withColumns(extra_columns))

    # Unlisted tokens were scored as unseen, so correct them with their true counts. The join can be
    # skewed: a token that was rare in training, or is too long to list, may be in every document.
    unlisted = scored.select("row", F.explode("unlisted").alias("token"))
    hot_keys = HotKeys.of(
        unlisted, ["token"], scored.agg(F.sum("n_unlisted")).first()[0] or 0
    )
    counts_by_row = hot_keys.join(unlisted, model.counts).groupBy("row")
    corrections = counts_by_row.agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("n") + 1)).alias("correction"),
    )
    correction = F.coalesce("correction", F.lit(0.0))
    n_tokens = F.col("n_tokens")
    log_base_total = float(np.log10(model.total + model.types + 1))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (n_tokens - F.col("n_unlisted") + F.coalesce("n_found", F.lit(0))).alias(
            "n_known"
        ),
        (F.col("log_counts") + correction - n_tokens * log_base_total).alias(
            "base_score"
        ),
        (F.col("score") + correction).alias("score"),
        F.pow(10.0, -(F.col("score") + correction) / n_tokens).alias("perplexity"),
    )


def build_vocabulary(counts: DataFrame, config: LanguageModelConfig) -> Vocabulary:
    """Build a vocabulary of the most frequent tokens, breaking ties by ascending token."""
    candidates = counts.filter(F.length("token") <= _MAX_VOCAB_TOKEN_BYTES)
    # Find the cutoff from the small count histogram, so tasks can filter tokens before the top-k.
    histogram = candidates.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    cutoff_index = np.searchsorted(np.cumsum(histogram["count"]), config.listed_tokens)
    min_count = (
        histogram["n"][cutoff_index].as_py() if cutoff_index < len(histogram) else 0
    )
    frequent = candidates.filter(F.col("n") >= min_count).orderBy(F.desc("n"), "token")
    top_tokens = frequent.limit(config.listed_tokens).toArrow()
    ranks = {token: rank for rank, token in enumerate(top_tokens["token"].to_pylist())}
    return Vocabulary(ranks, top_tokens["n"].to_numpy(), config.classes**2)


def _count_tokens(texts: list[bytes]) -> Columns:
    tokens = TokenBatch.of(texts)
    return {"token": tokens.distinct, "n": np.bincount(tokens.numbers)}


def _train_and_average(
    network: LogBilinear,
    vocabulary: Vocabulary,
    docs: DataFrame,
    config: LanguageModelConfig,
    phase: int,
) -> LogBilinear:
    """Train one replica per partition of ``docs`` and average them, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(
            [config.seed, phase, TaskContext.get().partitionId()]
        )
        token_batches = (TokenBatch.of(texts) for (texts,) in iter_text_chunks(batches))
        chunks = (
            (vocabulary.symbols(vocabulary.ranks(batch)), batch.bounds)
            for batch in token_batches
        )
        tokens_seen, weights = train(network, chunks, config.learning_rate, rng)
        if tokens_seen:
            weighted = (
                np.concatenate([[1], *(param.ravel() for param in weights)])
                * tokens_seen
            )
            yield _slices_to_batch(enumerate(np.array_split(weighted, _NUM_SLICES)))

    replicas = docs.select(encode_utf8().alias("text")).mapInArrow(
        train_partition, _SLICE_SCHEMA
    )
    slices = sorted(
        replicas.repartition("slice").mapInArrow(_sum_slices, _SLICE_SCHEMA).collect()
    )
    if not slices:
        return network
    total = np.frombuffer(b"".join(row.numbers for row in slices), np.float32)
    means = np.split(
        total[1:] / total[0], np.cumsum([param.size for param in network.weights])
    )
    averaged_weights = [
        mean.reshape(param.shape) for mean, param in zip(means, network.weights)
    ]
    return replace(network, weights=averaged_weights)


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, buffer in zip(*batch.to_pydict().values()):
            totals[slice_id] = totals.get(slice_id, np.float64()) + np.frombuffer(
                buffer, np.float32
            )
    if totals:
        yield _slices_to_batch(totals.items())


def _slices_to_batch(slices: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    slice_ids, arrays = zip(*slices)
    buffers = [array.astype(np.float32).tobytes() for array in arrays]
    return pa.record_batch({"slice": slice_ids, "numbers": buffers})
