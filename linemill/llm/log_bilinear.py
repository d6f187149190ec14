"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the preceding symbols are combined linearly into a predicted embedding. Its dot product with
a symbol's target embedding scores how much more likely that symbol is in this context than under the unigram
distribution. The output layer is a two-level hierarchical softmax: first the class, then the symbol within it.
The number of classes equals the class size, so exact normalisation over ``n`` symbols takes ``2 * sqrt(n)``
dot products.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

from linemill.llm.arrays import lengths_to_bounds, concat_ranges
from linemill.llm.gru import sigmoid

CONTEXT_LENGTH = 3
# Beginning-of-sequence symbol that pads contexts at the start of a text. It indexes the last context embedding.
BOS_SYMBOL = -1

_EMBEDDING_DIM = 16
# Each group of _GROUP tokens from the same class shares _NOISE noise samples.
_GROUP, _NOISE = 16, 8
_LOG_NOISE = math.log(_NOISE)
_LEARNING_RATE = 0.15
_LEAST_STEPS, _LARGEST_BATCH = 200, 4096
_SCORING_BATCH_SIZE = 1024


def build_contexts(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the context of each symbol in a ragged array: the preceding symbols in its row, most recent first."""
    contexts = np.column_stack(
        [np.roll(symbols, lag) for lag in range(1, CONTEXT_LENGTH + 1)]
    )
    for lag in range(CONTEXT_LENGTH):
        contexts[
            concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), lag + 1)), lag
        ] = BOS_SYMBOL
    return contexts


def padded_vocab_size(num_symbols: int) -> int:
    """Round ``num_symbols`` up to a valid vocabulary size, which must be a perfect square."""
    return (math.isqrt(num_symbols - 1) + 1) ** 2


def _rows(vocab_size: int) -> np.ndarray:
    """Return the row bounds of the context embeddings, the mixing matrix, and the symbol and class target embeddings."""
    return lengths_to_bounds(
        [
            vocab_size + 1,
            CONTEXT_LENGTH * _EMBEDDING_DIM,
            vocab_size + math.isqrt(vocab_size),
        ]
    )


def initial_state(vocab_size: int, seed: int) -> np.ndarray:
    """Return an initial model state that predicts the unigram distribution.

    Each row holds a parameter vector followed by its accumulated squared gradients. States can be averaged.
    """
    bounds = _rows(vocab_size)
    state = np.zeros((bounds[-1], _EMBEDDING_DIM + 1), np.float32)
    state[: bounds[1], :-1] = np.random.default_rng(seed).normal(
        0, 0.1, (bounds[1], _EMBEDDING_DIM)
    )
    state[bounds[1] : bounds[2], :-1] = (
        np.tile(np.eye(_EMBEDDING_DIM), (CONTEXT_LENGTH, 1)) / CONTEXT_LENGTH
    )
    state[:, -1] = 0.1
    return state


class LogBilinear:
    """A log-bilinear model loaded from ``state``. Symbol ``masses`` must be positive and in descending order."""

    def __init__(self, masses: np.ndarray, state: np.ndarray):
        # An unpickled array has its own dtype instance, which would prevent np.add.at from using its fast path.
        state = state.view(np.float32)
        self._vectors = state[:, :-1].copy()
        self._squares = state[:, -1].copy()
        self._context, self._mixing, self._targets = np.split(
            self._vectors, _rows(len(masses))[1:-1]
        )
        self._count = len(masses)
        self._side = math.isqrt(len(masses))
        probs_by_class = masses.reshape(self._side, self._side) / masses.sum()
        self._class_shares = probs_by_class.sum(axis=1)
        self._shares_in_class = probs_by_class / self._class_shares[:, None]
        self._cumulative = np.cumulative_sum(
            probs_by_class.ravel(), include_initial=True
        )

    @property
    def state(self) -> np.ndarray:
        """The current parameters and AdaGrad accumulators, in the same layout as :func:`initial_state`."""
        return np.column_stack([self._vectors, self._squares])

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its context, normalised over the vocabulary."""
        order = np.argsort(symbols, kind="stable")
        log_probs = np.empty(len(symbols))
        contexts = contexts.take(order, axis=0)
        symbols = symbols.take(order)
        vocab_size, class_size = self._count, self._side
        for class_id, (start, stop) in enumerate(
            pairwise(np.searchsorted(symbols, range(0, vocab_size + 1, class_size)))
        ):
            member_embeddings = self._targets[class_id * class_size :][:class_size]
            priors = self._shares_in_class[class_id]
            for batch_start in range(start, stop, _SCORING_BATCH_SIZE):
                batch = slice(batch_start, min(stop, batch_start + _SCORING_BATCH_SIZE))
                predicted = self._predict(self._context.take(contexts[batch], axis=0)).T
                class_log_probs = _log_softmax(
                    self._targets[vocab_size:] @ predicted, self._class_shares, class_id
                )
                log_probs[order[batch]] = class_log_probs + _log_softmax(
                    member_embeddings @ predicted, priors, symbols[batch] % class_size
                )
        return log_probs

    def train(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch with AdaGrad on shuffled mini-batches."""
        num_steps = max(
            min(_LEAST_STEPS, len(symbols) // 64), -(-len(symbols) // _LARGEST_BATCH)
        )
        examples = np.column_stack([contexts, symbols])
        for batch_indices in np.array_split(rng.permutation(len(symbols)), num_steps):
            batch = examples.take(batch_indices, axis=0)
            gradient = self._gradient(batch[:, :-1], batch[:, -1], rng)
            self._squares += np.einsum("ij,ij->i", gradient, gradient) / _EMBEDDING_DIM
            gradient *= (_LEARNING_RATE / np.sqrt(self._squares))[:, None]
            self._vectors += gradient

    def _predict(self, context_embeddings: np.ndarray) -> np.ndarray:
        """Predict target embeddings. The last component is fixed at 1, so a target's last component acts as its bias."""
        predicted = (
            context_embeddings.reshape(-1, CONTEXT_LENGTH * _EMBEDDING_DIM)
            @ self._mixing
        )
        predicted[:, -1] = 1
        return predicted

    def _gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive objective for classes and symbols, using unigram noise."""
        vocab_size, class_size = self._count, self._side
        token_indices, is_valid, group_classes = _group_by_class(symbols // class_size)
        contexts = contexts.take(token_indices, axis=0)
        symbols = symbols.take(token_indices)
        targets = self._targets
        context_embeddings = self._context.take(contexts, axis=0)
        predicted = self._predict(context_embeddings).reshape(
            *token_indices.shape, _EMBEDDING_DIM
        )
        gradient = np.zeros_like(self._vectors)
        d_predicted = np.zeros_like(predicted)
        d_context, d_mixing, d_targets = np.split(gradient, _rows(vocab_size)[1:-1])

        noise_classes = vocab_size + self._draw(
            np.zeros_like(group_classes), vocab_size, rng, step=class_size
        )
        noise_symbols = self._draw(group_classes * class_size, class_size, rng)
        for true_ids, noise_ids in (
            vocab_size + symbols // class_size,
            noise_classes,
        ), (symbols, noise_symbols):
            true_embeddings = targets.take(true_ids, axis=0)
            noise_embeddings = targets.take(noise_ids, axis=0)
            true_weights = (
                is_valid
                * sigmoid(
                    _LOG_NOISE - np.einsum("gtw,gtw->gt", predicted, true_embeddings)
                )
            )[..., None]
            noise_weights = is_valid[..., None] * sigmoid(
                predicted @ noise_embeddings.mT - _LOG_NOISE
            )
            d_predicted += (
                true_weights * true_embeddings - noise_weights @ noise_embeddings
            )
            _add_rows(d_targets, true_ids, true_weights * predicted)
            _add_rows(d_targets, noise_ids, -noise_weights.mT @ predicted)

        d_predicted = d_predicted.reshape(-1, _EMBEDDING_DIM)
        d_predicted[:, -1] = 0
        d_mixing += context_embeddings.reshape(len(d_predicted), -1).T @ d_predicted
        _add_rows(d_context, contexts, d_predicted @ self._mixing.T)
        return gradient

    def _draw(
        self,
        starts: np.ndarray,
        range_size: int,
        rng: np.random.Generator,
        step: int = 1,
    ) -> np.ndarray:
        """Sample noise symbols by frequency from each ``[start, start + range_size)``, floor-divided by ``step``."""
        low = self._cumulative[starts, None]
        high = self._cumulative[starts + range_size, None]
        uniform_samples = low + (high - low) * rng.random((len(starts), _NOISE))
        return np.searchsorted(
            self._cumulative[step:-1:step], uniform_samples, side="right"
        )


def _group_by_class(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split tokens into padded single-class groups. Return the token indices, a validity mask and each group's class."""
    counts = np.bincount(classes)
    groups_per_class = -(-counts // _GROUP)
    token_indices = np.full((groups_per_class.sum(), _GROUP), -1)
    token_indices.ravel()[
        concat_ranges(lengths_to_bounds(groups_per_class)[:-1] * _GROUP, counts)
    ] = np.argsort(np.uint16(classes), kind="stable")
    return (
        token_indices,
        token_indices >= 0,
        np.repeat(np.arange(len(groups_per_class)), groups_per_class),
    )


def _add_rows(table: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add vectors into rows, allowing duplicate indices. A complex view adds two components at a time."""
    flat_indices = row_indices.reshape(-1, 1).astype(np.intp) * (
        _EMBEDDING_DIM // 2
    ) + np.arange(_EMBEDDING_DIM // 2)
    np.add.at(
        table.view(np.complex64).ravel(),
        flat_indices.ravel(),
        values.ravel().view(np.complex64),
    )


def _log_softmax(
    logits: np.ndarray, priors: np.ndarray, target_rows: np.ndarray | int
) -> np.ndarray:
    """Return the log probability of the target row in each column, weighting rows by ``prior * exp(logit)``."""
    logits -= logits.max(axis=0)
    target_logits = (
        logits[target_rows, np.arange(logits.shape[1])] + np.log(priors)[target_rows]
    )
    return target_logits - np.log(
        priors.astype(np.float32) @ np.exp(logits, out=logits)
    )
