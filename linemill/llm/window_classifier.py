"""A recurrent classifier that scores a text by its highest-scoring window of words.

The network's only inputs are learned embeddings: each word's embedding, and the sum of its character n-gram
embeddings, which generalise to out-of-vocabulary words.

Labels apply to whole texts rather than individual windows, so training has two phases. First, the embeddings alone
are pretrained on the labels, using text-level pooling that is cheap to optimise. They then select the initial
windows, and the embeddings and network are trained jointly on the highest-scoring window of each text.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from linemill.llm import gru
from linemill.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    reduce_rows,
    lengths_to_row_indices,
    text_slices,
)
from linemill.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words, read_bytes

WINDOW, STRIDE = 32, 24

# Short n-grams are extracted at every position in a word; longer ones only as prefixes.
_GRAM_LENGTHS, _PREFIX_LENGTHS = (4, 5), (6, 7, 8)
_VECTOR, _HIDDEN = 4, 10
_WINDOWS_AT_ONCE = 1024

_POOLED_STEPS, _SCALE = 20, 4.0
# Weight of a negative text during pretraining. Every feature is also smoothed with one extra negative text.
_NEGATIVE_WEIGHT = 4
# Label noise: the approximate fraction of texts with a positive label that their words do not explain.
_UNEXPLAINED_PROBABILITY = 0.01
_DECAY_THRESHOLD = 1e-9
_ROUNDS, _STEPS_PER_ROUND, _BATCH = 2, 150, 64
_RATE, _VECTOR_RATE = 0.01, 0.05
# Batches are class-balanced, but scores are calibrated to these prior odds of a positive text.
_PRIOR_ODDS = 1 / 3
# Minimum document frequency for a word or n-gram to get an embedding.
_MIN_TEXTS = 2


@dataclass
class TokenizedTexts:
    """Texts encoded as word ids, plus the features of each distinct word: its hash, then its n-grams."""

    tokens: np.ndarray
    token_bounds: np.ndarray
    features: np.ndarray
    feature_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        words = Words(texts, WHITE_SPACE_AND_PUNCTUATION)
        tokens, hashes = pd.factorize(words.hashes)
        occurrences = np.empty(len(hashes), np.int64)
        occurrences[tokens] = np.arange(len(tokens))
        lengths = (words.ends - words.starts)[occurrences]
        # Pad each distinct word with a space on either side so that n-grams capture word boundaries.
        starts = lengths_to_bounds(lengths + 1)
        padded = np.full(starts[-1] + 9, ord(" "), np.uint8)
        padded[concat_ranges(starts[:-1] + 1, lengths)] = words.data[
            concat_ranges(words.starts[occurrences], lengths)
        ]

        ngram_counts = [np.maximum(lengths + 3 - length, 0) for length in _GRAM_LENGTHS]
        ngram_counts += [
            np.clip(lengths + 3 - length, 0, 1) for length in _PREFIX_LENGTHS
        ]
        bounds = lengths_to_bounds(1 + sum(ngram_counts))
        features = np.empty(bounds[-1], np.uint64)
        offsets = bounds[:-1] + 1
        features[bounds[:-1]] = hashes
        for length, counts in zip(_GRAM_LENGTHS + _PREFIX_LENGTHS, ngram_counts):
            features[concat_ranges(offsets, counts)] = read_bytes(
                padded, concat_ranges(starts[:-1], counts), length
            )
            offsets = offsets + counts
        return cls(tokens.astype(np.int32), words.bounds, features, bounds)

    @classmethod
    def of_many(cls, texts: pa.Array) -> TokenizedTexts:
        """Run :meth:`of` in batches to limit memory use on a full training set."""
        combined = cls.of(texts[:0])
        for batch_slice in text_slices(texts):
            combined = combined._followed_by(cls.of(texts[batch_slice]))
        return combined

    def _followed_by(self, other: TokenizedTexts) -> TokenizedTexts:
        own_hashes, other_hashes = (
            part.features[part.feature_bounds[:-1]] for part in (self, other)
        )
        word_ids = pd.Index(own_hashes).get_indexer(other_hashes)
        new_words = np.flatnonzero(word_ids < 0)
        word_ids[new_words] = len(self.feature_bounds) - 1 + np.arange(len(new_words))
        indices, bounds = other.feature_places(new_words)
        return TokenizedTexts(
            np.concatenate([self.tokens, word_ids.astype(np.int32)[other.tokens]]),
            np.concatenate(
                [self.token_bounds, len(self.tokens) + other.token_bounds[1:]]
            ),
            np.concatenate([self.features, other.features[indices]]),
            np.concatenate([self.feature_bounds, len(self.features) + bounds[1:]]),
        )

    def feature_places(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``features`` for the given word ids, as a ragged array."""
        counts = self.feature_bounds[word_ids + 1] - self.feature_bounds[word_ids]
        return concat_ranges(self.feature_bounds[word_ids], counts), lengths_to_bounds(
            counts
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding token windows that cover all texts, padded with -1, and each text's window bounds."""
        lengths = np.diff(self.token_bounds)
        counts = np.maximum(-(-(lengths - WINDOW) // STRIDE) + 1, lengths > 0)
        text_ids = lengths_to_row_indices(counts)
        starts = self.token_bounds[text_ids] + STRIDE * concat_ranges(0, counts)
        windows = sliding_window_view(np.pad(self.tokens, (0, WINDOW)), WINDOW)[starts]
        windows[
            np.arange(WINDOW) >= (self.token_bounds[text_ids + 1] - starts)[:, None]
        ] = -1
        return windows, lengths_to_bounds(counts)


def _build_word_inputs(vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Concatenate each word's embedding with the sum of its n-gram embeddings."""
    word_vectors = vectors[bounds[:-1]]
    return np.column_stack(
        [word_vectors, reduce_rows(np.add, vectors, bounds) - word_vectors]
    )


def _compute_window_logits(
    weights: gru.Weights, inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    logits = np.empty(len(windows), np.float32)
    for start in range(0, len(windows), _WINDOWS_AT_ONCE):
        tokens = windows[start : start + _WINDOWS_AT_ONCE].T
        logits[start : start + _WINDOWS_AT_ONCE] = gru.forward(
            weights, inputs.take(tokens, axis=0).mT, tokens >= 0
        )[0]
    return logits


@dataclass
class WindowClassifier:
    """``vectors`` has one embedding per ``known`` feature, plus a final zero row for out-of-vocabulary features."""

    known: pd.Index
    vectors: np.ndarray
    weights: gru.Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, seed: int = 0
    ) -> WindowClassifier:
        """Train on text-level 0/1 labels. Every text must contain words, and both classes must be present."""
        return _Trainer(
            TokenizedTexts.of_many(texts), labels, np.random.default_rng(seed)
        ).run()

    def saved(self) -> bytes:
        """Serialise the model as a NumPy archive."""
        archive = io.BytesIO()
        np.savez(archive, known=self.known, vectors=self.vectors, **self.weights)
        return archive.getvalue()

    @classmethod
    def loaded(cls, archive: bytes) -> WindowClassifier:
        arrays = dict(np.load(io.BytesIO(archive)))
        return cls(pd.Index(arrays.pop("known")), arrays.pop("vectors"), arrays)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum positive-class probability over its windows, or 0 if it has no words."""
        tokenized = TokenizedTexts.of(texts)
        rows = self.known.get_indexer(tokenized.features)
        inputs = _build_word_inputs(
            self.vectors.take(rows, axis=0), tokenized.feature_bounds
        )
        windows, bounds = tokenized.windows()
        logits = _compute_window_logits(self.weights, inputs, windows)
        return reduce_rows(np.maximum, gru.sigmoid(logits.astype(np.float64)), bounds)


class _Trainer:
    def __init__(
        self, tokenized: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
    ):
        self._lexed = tokenized
        self._labels = labels
        self._random = rng
        feature_ids, features = pd.factorize(tokenized.features)
        feature_ids = feature_ids.astype(np.int32)
        self._windows, self._window_bounds = tokenized.windows()
        self._words = [
            pd.unique(tokens)
            for tokens in np.split(tokenized.tokens, tokenized.token_bounds[1:-1])
        ]
        doc_freq = np.zeros(len(features), np.int32)
        for words in self._words:
            doc_freq[feature_ids[tokenized.feature_places(words)[0]]] += 1
        is_known = doc_freq >= _MIN_TEXTS
        self._rows = np.where(is_known, np.cumsum(is_known) - 1, is_known.sum()).astype(
            np.int32
        )[feature_ids]
        vectors = np.zeros((is_known.sum() + 1, _VECTOR), np.float32)
        weights = gru.initial_weights(2 * _VECTOR, _HIDDEN, rng)
        self._model = WindowClassifier(pd.Index(features[is_known]), vectors, weights)

    def _fit_pooled(self) -> None:
        """Pretrain embeddings along one direction, by expectation maximisation of a noisy-OR over each text's words.

        A text is negative with probability ``exp(-z)``, where ``z`` is the sum of the embedding norms of its distinct
        words. Features compete to explain a positive text, so those that merely co-occur with a predictive one decay.
        """
        tokenized = self._lexed
        row_count = len(self._model.vectors)
        positives = [words for words, label in zip(self._words, self._labels) if label]
        text_ids = lengths_to_row_indices(np.array(list(map(len, positives))))
        word_ids, unique_words = pd.factorize(np.concatenate(positives))
        indices, bounds = tokenized.feature_places(unique_words)
        rows = self._rows[indices]
        feature_word_ids = lengths_to_row_indices(np.diff(bounds))
        weighted_doc_freq = np.zeros(len(tokenized.feature_bounds) - 1, np.float32)
        for words, label in zip(self._words, self._labels):
            weighted_doc_freq[words] += 1 if label else _NEGATIVE_WEIGHT
        feature_freq = np.bincount(
            self._rows,
            np.repeat(weighted_doc_freq, np.diff(tokenized.feature_bounds)),
            row_count,
        )

        norms = np.append(np.full(row_count - 1, 1e-3), 0)
        for _ in range(_POOLED_STEPS):
            word_norms = np.bincount(feature_word_ids, norms[rows], len(unique_words))
            inv_probs = -1 / np.expm1(
                -np.bincount(text_ids, word_norms[word_ids]) - _UNEXPLAINED_PROBABILITY
            )
            expected_counts = norms * np.bincount(
                rows,
                np.bincount(word_ids, inv_probs[text_ids])[feature_word_ids],
                row_count,
            )
            norms = expected_counts / (feature_freq + _NEGATIVE_WEIGHT)
            is_active = norms[rows] > _DECAY_THRESHOLD
            rows = rows[is_active]
            feature_word_ids = feature_word_ids[is_active]
        self._model.vectors[:] = _SCALE * (norms * (norms > _DECAY_THRESHOLD))[:, None]

    def run(self) -> WindowClassifier:
        self._fit_pooled()
        optimiser = gru.Adam(self._model.weights)
        ids_by_label = [np.flatnonzero(self._labels == label) for label in (0, 1)]
        lr_schedule = np.linspace(1, 0.1, _ROUNDS * _STEPS_PER_ROUND).reshape(
            _ROUNDS, -1
        )
        for round_index, lr_scales in enumerate(lr_schedule):
            top_windows = self._worst_windows(by_network=round_index > 0)
            for lr_scale in lr_scales:
                batch = np.concatenate(
                    [
                        self._random.choice(text_ids, _BATCH // 2)
                        for text_ids in ids_by_label
                    ]
                )
                optimiser.step(
                    self._step(
                        self._turned(top_windows[batch]), self._labels[batch], lr_scale
                    ),
                    _RATE * lr_scale,
                )
        self._model.weights["output_bias"] += np.log(_PRIOR_ODDS)
        return self._model

    def _turned(self, window_ids: np.ndarray) -> np.ndarray:
        """Apply a random circular shift to each window so that the network cannot memorise word positions."""
        windows = self._windows[window_ids]
        lengths = (windows >= 0).sum(axis=1, keepdims=True)
        indices = (np.arange(WINDOW) + self._random.integers(lengths)) % lengths
        return np.where(windows < 0, -1, np.take_along_axis(windows, indices, axis=1))

    def _inputs(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the distinct words' inputs, the windows as indices into them, and their feature rows and bounds."""
        word_ids, unique_words = pd.factorize(np.maximum(windows, 0).ravel())
        indices, bounds = self._lexed.feature_places(unique_words)
        rows = self._rows[indices]
        inputs = _build_word_inputs(self._model.vectors.take(rows, axis=0), bounds)
        return (
            inputs,
            np.where(windows < 0, -1, word_ids.reshape(windows.shape)),
            rows,
            bounds,
        )

    def _worst_windows(self, by_network: bool) -> np.ndarray:
        """Return the index of each text's top window, ranked by logit if ``by_network``, otherwise by embedding sum."""
        text_ids = lengths_to_row_indices(np.diff(self._window_bounds))
        scores = []
        for batch in np.array_split(
            self._windows, -(-len(text_ids) // (8 * _WINDOWS_AT_ONCE))
        ):
            inputs, windows, _, _ = self._inputs(batch)
            if by_network:
                scores.append(
                    _compute_window_logits(self._model.weights, inputs, windows)
                )
            else:
                scores.append(
                    np.where(windows < 0, 0, inputs.sum(axis=1)[windows]).sum(axis=1)
                )
        return np.lexsort((np.concatenate(scores), text_ids))[
            self._window_bounds[1:] - 1
        ]

    def _step(
        self, windows: np.ndarray, labels: np.ndarray, lr_scale: float
    ) -> gru.Weights:
        """Update a batch's embeddings with one SGD step on the cross-entropy, and return the network's gradients."""
        inputs, windows, rows, bounds = self._inputs(windows)
        logits, backward = gru.forward(
            self._model.weights, inputs[windows.T].mT, windows.T >= 0
        )
        gradients, d_inputs = backward(
            (gru.sigmoid(logits) - labels.astype(np.float32)) / len(labels)
        )
        d_words = np.zeros_like(inputs)
        np.add.at(d_words, windows.T, d_inputs.mT)
        counts = np.diff(bounds)
        d_vectors = np.repeat(d_words[:, _VECTOR:] / counts[:, None], counts, axis=0)
        d_vectors[bounds[:-1]] = d_words[:, :_VECTOR]
        np.subtract.at(
            self._model.vectors,
            rows,
            (_VECTOR_RATE * lr_scale * d_vectors).astype(np.float32),
        )
        self._model.vectors[-1] = 0
        return gradients
