"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are multiplied by position-specific matrices and summed into a predicted
embedding. A candidate's score is the dot product of that prediction with its output embedding, plus
its log frequency, so an untrained model is equivalent to the unigram model.

To make exact normalisation cheap, the ``side * side`` token IDs are grouped into ``side`` classes
of similar frequency. This forms a two-level hierarchical softmax with ``side`` children per node:
the root predicts the class, and the class node predicts the token within it. Training does not
normalise. Each node learns to distinguish the target from noise sampled by frequency.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from roomtally.llm.arrays import lengths_to_offsets, concat_ranges

NUM_NOISE_SAMPLES = 8

# Groups of same-class tokens share noise samples, so scoring the noise is a matrix product.
_NOISE_GROUP_SIZE = 32

# Block sizes are chosen to fit in the CPU cache.
_ROWS_PER_PRODUCT = 1024
_GROUPS_PER_PRODUCT = 64

_BATCH_TOKENS = (1024, 32_768)

Weights = list[np.ndarray]


class _RowAccumulator:
    """Scatter-adds vectors into a matrix by row index.

    ``np.add.at`` has per-element overhead, so adjacent floats are added as one complex number.
    """

    def __init__(self, like: np.ndarray) -> None:
        self.matrix = np.zeros(like.shape, like.dtype)
        self._pairs = self.matrix.view(f"c{2 * like.itemsize}").ravel()
        self._cells = np.arange(len(self._pairs)).reshape(len(like), -1)

    def add(self, rows: np.ndarray, vectors: np.ndarray) -> None:
        flat_indices = self._cells.take(rows, axis=0).ravel()
        np.add.at(self._pairs, flat_indices, vectors.view(self._pairs.dtype).ravel())


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model over the token IDs ``0 <= id < side * side``.

    ``log_priors[node, child]`` holds the log frequencies; the last node is the root. ``weights``
    holds the input embeddings, with a final row for start of text; the stacked position matrices;
    and the output embeddings, each ending with a bias.
    """

    log_priors: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialize a unigram model from ``counts``, a square matrix with one row per class."""
        if dimensions % 2:
            raise ValueError("dimensions must be even")
        side = len(counts)
        rng = np.random.default_rng(seed)
        node_counts = np.vstack([counts, counts.sum(1)]) + 1e-30
        weights = [
            rng.normal(0, 0.1, (side * side + 1, dimensions)),
            np.tile(np.eye(dimensions, dimensions - 1), (context, 1)),
            np.zeros((node_counts.size, dimensions)),
        ]
        log_priors = np.log(node_counts / node_counts.sum(1, keepdims=True))
        return cls(
            log_priors.astype(np.float32),
            [param.astype(np.float32) for param in weights],
        )

    @property
    def side(self) -> int:
        """The number of classes, which is also the number of token IDs per class."""
        return self.log_priors.shape[1]

    def contexts(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's context window within its text, most recent token first."""
        inputs, projection, _ = self.weights
        windows = np.empty(
            (len(token_ids), len(projection) // inputs.shape[1]), np.intp
        )
        for column, prev_column in zip(windows.T, [token_ids, *windows.T]):
            column[1:] = prev_column[:-1]
            column[offsets[:-1]] = len(inputs) - 1
        return windows

    def log_probabilities(
        self, token_ids: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log probability, normalised over all token IDs."""
        outputs = self.weights[2].reshape(*self.log_priors.shape, -1).copy()
        outputs[:, :, -1] += self.log_priors
        outputs /= np.log(2)
        order, offsets = self._by_class(token_ids)
        log2_probs = np.empty(len(token_ids))
        for node in range(self.side):
            for start in range(offsets[node], offsets[node + 1], _ROWS_PER_PRODUCT):
                indices = order[
                    start : min(start + _ROWS_PER_PRODUCT, offsets[node + 1])
                ]
                predictions = self._predictions(contexts.take(indices, axis=0))[
                    1
                ].T.copy()
                class_logp = _log2_softmax_at(outputs[-1], predictions, node)
                token_logp = _log2_softmax_at(
                    outputs[node], predictions, token_ids[indices] % self.side
                )
                log2_probs[indices] = class_logp + token_logp
        return log2_probs * np.log(2)

    def gradients(
        self, token_ids: np.ndarray, contexts: np.ndarray, rng: np.random.Generator
    ) -> Weights:
        """Return the gradient of the noise-contrastive log-likelihood for each weight matrix."""
        inputs, projection, outputs = self.weights
        grad_input = _RowAccumulator(inputs)
        grad_projection = np.zeros_like(projection)
        grad_output = _RowAccumulator(outputs)
        groups, classes = self._groups(token_ids)
        all_shared_ids = self._shared_outputs(classes, rng)
        for start in range(0, len(groups), _GROUPS_PER_PRODUCT):
            block = slice(start, start + _GROUPS_PER_PRODUCT)
            indices = groups[block]
            shared_ids = all_shared_ids[block]
            target_ids = token_ids.take(indices)
            context_ids = contexts.take(indices.ravel(), axis=0)
            context_vectors, predictions = self._predictions(context_ids)
            queries = predictions.reshape(*indices.shape, -1)
            target_vectors = outputs.take(target_ids, axis=0)
            shared_vectors = outputs.take(shared_ids, axis=0)

            # A score's gradient is its label (1 for data, 0 for noise) minus the predicted P(data).
            grad_target = 1 - _nce_probability(
                np.einsum("gsd,gsd->gs", queries, target_vectors)
            )
            grad_shared = -_nce_probability(
                queries @ shared_vectors.transpose(0, 2, 1).copy()
            )
            grad_shared[:, :, 0] += 1
            grad_target[indices < 0] = grad_shared[indices < 0] = 0
            grad_target = np.repeat(grad_target, outputs.shape[1]).reshape(
                queries.shape
            )

            grad_prediction = (
                grad_target * target_vectors + grad_shared @ shared_vectors
            )
            grad_prediction = grad_prediction.reshape(predictions.shape)[:, :-1]
            grad_input.add(context_ids, grad_prediction @ projection.T.copy())
            grad_projection += context_vectors.T @ grad_prediction
            grad_output.add(target_ids, grad_target * queries)
            grad_output.add(shared_ids, grad_shared.transpose(0, 2, 1) @ queries)
        return [grad_input.matrix, grad_projection, grad_output.matrix]

    def _predictions(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and predictions ending in 1 for the bias."""
        inputs, projection, _ = self.weights
        context_vectors = inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predictions = np.ones((len(contexts), inputs.shape[1]), inputs.dtype)
        np.matmul(context_vectors, projection, out=predictions[:, :-1])
        return context_vectors, predictions

    def _by_class(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort tokens by class, and the class offsets."""
        classes = (token_ids // self.side).astype(np.uint16)
        sizes = np.bincount(classes, minlength=self.side)
        return np.argsort(classes, kind="stable"), lengths_to_offsets(sizes)

    def _groups(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return groups of same-class token indices, padded with -1, and each group's class."""
        order, offsets = self._by_class(token_ids)
        group_counts = -(-np.diff(offsets) // _NOISE_GROUP_SIZE)
        indices = np.full(group_counts.sum() * _NOISE_GROUP_SIZE, -1)
        indices[
            concat_ranges(
                lengths_to_offsets(group_counts)[:-1] * _NOISE_GROUP_SIZE,
                np.diff(offsets),
            )
        ] = order
        return indices.reshape(-1, _NOISE_GROUP_SIZE), np.repeat(
            np.arange(self.side), group_counts
        )

    def _shared_outputs(
        self, classes: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return output IDs per group: its class at the root, root noise, then class-node noise."""
        cdf = np.exp(self.log_priors, dtype=float).cumsum(1)
        stacked_cdf = cdf / cdf[:, -1:] + np.arange(len(cdf))[:, None]
        nodes = np.column_stack([np.full(len(classes), self.side), classes])
        nodes = np.repeat(nodes, NUM_NOISE_SAMPLES, axis=1)
        samples = nodes + rng.random(nodes.shape, np.float32).astype(float)
        noise_ids = np.searchsorted(stacked_cdf.ravel(), samples, side="right")
        return np.column_stack([self.side**2 + classes, noise_ids])


def train(
    model: LogBilinear,
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[int, Weights]:
    """Run one Adagrad epoch on (token IDs, offsets) chunks; return token count and new weights."""
    model = LogBilinear(model.log_priors, [param.copy() for param in model.weights])
    accumulators = [np.ones_like(param) for param in model.weights]
    # Every token updates the position matrices, so they use a lower learning rate.
    rates = [learning_rate, learning_rate / 10, learning_rate]
    tokens_seen = 0
    for token_ids, offsets in chunks:
        contexts = model.contexts(token_ids, offsets)
        for batch in _iter_minibatches(rng.permutation(len(token_ids)), tokens_seen):
            gradients = model.gradients(
                token_ids[batch], contexts.take(batch, axis=0), rng
            )
            for param, gradient, accumulator, rate in zip(
                model.weights, gradients, accumulators, rates
            ):
                accumulator += gradient * gradient
                gradient /= np.sqrt(accumulator)
                gradient *= rate
                param += gradient
        tokens_seen += len(token_ids)
    return tokens_seen, model.weights


def _iter_minibatches(indices: np.ndarray, tokens_seen: int) -> Iterator[np.ndarray]:
    """Yield growing minibatches, for frequent updates early and cheap, low-variance ones later."""
    while len(indices):
        size = int(np.clip(tokens_seen // 16, *_BATCH_TOKENS))
        yield indices[:size]
        indices = indices[size:]
        tokens_seen = tokens_seen + size


def _nce_probability(scores: np.ndarray) -> np.ndarray:
    """Return P(data). The log prior cancels against the noise distribution, so both are omitted."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - float(np.log(NUM_NOISE_SAMPLES))))


def _log2_softmax_at(
    vectors: np.ndarray, predictions: np.ndarray, targets: ArrayLike
) -> np.ndarray:
    """Return the base-2 log-softmax at ``targets``.

    Training keeps the normalisers near 1, so the slower, overflow-safe fallback is rarely needed.
    """
    scores = vectors @ predictions
    target_scores = scores[targets, np.arange(scores.shape[1])]
    with np.errstate(over="ignore", divide="ignore"):
        log_normalisers = np.log2(np.exp2(scores, out=scores).sum(0))
    if not np.isfinite(log_normalisers).all():
        log_normalisers = np.logaddexp2.reduce(vectors @ predictions)
    return target_scores - log_normalisers
