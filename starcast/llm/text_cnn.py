"""A small convolutional text classifier (Kim, 2014), with training and inference in NumPy.

The network consists of hashed word embeddings, convolutions of several widths, global max pooling
and a linear output layer. Because of max pooling, an offending phrase has the same effect on the
score regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import bounded_slices, expand_runs, find_in_sorted
from starcast.llm.tasks import CACHE_BYTES
from starcast.llm.units import (
    TokenizedTexts,
    split_terms,
    hash_word_prefixes,
    hash_words,
)

_WORD_BATCH_SIZE = 65_536
_ATTRIBUTION_ROUNDS = 30
# Additive smoothing: a pseudocount of negative examples per feature, to downweight rare features.
_ATTRIBUTION_PRIOR = 3.0


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        table_bits: The embedding table has ``2 ** table_bits`` rows. Each feature sums two rows
            to reduce the impact of hash collisions.
        stems: Lengths in bytes of the prefixes used as features alongside the full word. Prefixes
            let the model generalize to unseen forms of a word.
        dimensions: Embedding size.
        widths: Filter widths, in words.
        filters: Number of filters per width.
        steps: Number of gradient steps, each on ``batch_size`` untruncated texts.
    """

    table_bits: int = 20
    stems: tuple[int, ...] = (4, 6)
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    steps: int = 300
    batch_size: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.01
    seed: int = 0


class _ForwardPass(NamedTuple):
    """Forward pass outputs and the intermediate values needed for backpropagation."""

    words: TokenizedTexts
    table_rows: np.ndarray
    vectors: np.ndarray
    word_at: np.ndarray
    strongest: np.ndarray
    hidden: np.ndarray
    scores: np.ndarray


class TextCnn:
    """Binary CNN text classifier. An untrained model scores every text near zero."""

    def __init__(self, settings: CnnSettings) -> None:
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters)
        input_indices = np.arange(widths.max() * settings.dimensions)
        self.settings = settings
        self._within_width = input_indices < settings.dimensions * widths[:, None]
        self.table = np.zeros((2**settings.table_bits, settings.dimensions), np.float32)
        self.filters = rng.normal(0, 0.3, self._within_width.shape) * self._within_width
        # Initialize every filter to respond to embedding dimension 0, which training seeds first.
        self.filters[:, 0] = 2
        self.filter_bias = np.zeros(len(widths))
        self.output = np.full(len(widths), 6 / len(widths))
        self.output_bias = np.array([-5.0])

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, settings: CnnSettings
    ) -> TextCnn:
        """Train on 0/1 labels with logistic loss (Adam for dense weights, SGD for embeddings)."""
        model = cls(settings)
        if not labels.any():
            return model
        model._seed_embeddings(texts, labels)
        rng = np.random.default_rng(settings.seed)
        dense_params = model.filters, model.filter_bias, model.output, model.output_bias
        moments = [np.zeros((2, *param.shape)) for param in dense_params]
        for step in range(1, settings.steps + 1):
            batch_idx = rng.integers(len(texts), size=settings.batch_size)
            grads, rows, row_grads = model.gradients(
                texts.take(batch_idx), labels[batch_idx]
            )
            decay = 1 - (step - 1) / settings.steps
            np.subtract.at(
                model.table, rows, settings.embedding_rate * decay * row_grads
            )
            for param, grad, (exp_avg, exp_avg_sq) in zip(
                dense_params, grads, moments, strict=True
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                denom = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8
                param -= settings.rate * decay * exp_avg / (1 - 0.9**step) / denom
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        return self._forward(texts).scores

    def gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return mean-loss gradients as (dense gradients, embedding row indices, row gradients)."""
        forward = self._forward(texts)
        logit_grads = (forward.scores - labels) / len(labels)
        pooled_grads = logit_grads[:, None] * self.output * (forward.hidden > 0)
        text_idx, filter_idx = np.nonzero(
            (forward.strongest >= 0) & (pooled_grads != 0)
        )
        active_grads = pooled_grads[text_idx, filter_idx, None]
        word_idx = forward.word_at[forward.strongest[text_idx, filter_idx]]

        filter_grads = np.zeros_like(self.filters)
        windows = forward.vectors[word_idx].reshape(-1, filter_grads.shape[1])
        np.add.at(filter_grads, filter_idx, active_grads * windows)
        embedding_grads = (active_grads * self.filters[filter_idx]).reshape(
            *word_idx.shape, self.table.shape[1]
        )
        is_word = word_idx < len(forward.table_rows)
        dense_grads = [
            filter_grads * self._within_width,
            pooled_grads.sum(axis=0),
            logit_grads @ forward.hidden,
            logit_grads.sum(keepdims=True),
        ]
        return (
            dense_grads,
            forward.table_rows[word_idx[is_word]],
            embedding_grads[is_word][:, None],
        )

    def _forward(self, texts: pa.Array) -> _ForwardPass:
        words = split_terms(texts)
        table_rows = self._table_rows(self._features(words))
        # The last row is a zero vector that pads windows extending past the end of a text.
        embeddings = np.zeros((len(words) + 1, self.settings.dimensions), np.float32)
        for rows in table_rows.T:
            embeddings[:-1] += self.table.take(rows, axis=0)
        positions = np.arange(len(words))
        shifts = range(max(self.settings.widths))
        window_indices = np.stack(
            [np.where(words.fits(i + 1), positions + i, len(words)) for i in shifts], 1
        )

        pooled, max_indices = self._pool(embeddings, window_indices, words.offsets)
        hidden = np.maximum(pooled + self.filter_bias, 0)
        scores = (1 + np.tanh((hidden @ self.output + self.output_bias) / 2)) / 2
        return _ForwardPass(
            words, table_rows, embeddings, window_indices, max_indices, hidden, scores
        )

    def _pool(
        self, embeddings: np.ndarray, window_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max activation and its index per text and filter (0 and -1 if empty)."""
        filters = self.filters.astype(np.float32)
        pooled = np.zeros((len(offsets) - 1, len(filters)))
        max_indices = np.full(pooled.shape, -1)
        for text_idx, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
            for start in range(text_start, text_end, _WORD_BATCH_SIZE):
                windows = window_indices[
                    start : min(start + _WORD_BATCH_SIZE, text_end)
                ]
                activations = (
                    filters
                    @ embeddings.take(windows, axis=0).reshape(len(windows), -1).T
                )
                batch_max = activations.max(axis=1)
                is_new_max = (batch_max > pooled[text_idx]) | (start == text_start)
                pooled[text_idx, is_new_max] = batch_max[is_new_max]
                max_indices[text_idx, is_new_max] = (
                    start + activations.argmax(axis=1)[is_new_max]
                )
        return pooled, max_indices

    def _features(self, words: TokenizedTexts) -> np.ndarray:
        prefix_hashes = (
            hash_word_prefixes(words, length) for length in self.settings.stems
        )
        return np.column_stack([hash_words(words), *prefix_hashes])

    def _table_rows(self, features: np.ndarray) -> np.ndarray:
        return (np.hstack([features, features >> 32]) & (len(self.table) - 1)).view(
            np.int64
        )

    def _features_by_text(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for batch_slice in bounded_slices(
            pc.binary_length(texts).to_numpy(), CACHE_BYTES
        ):
            words = split_terms(texts[batch_slice])
            features = self._features(words)
            yield from (
                np.unique(features[start:end]) for start, end in pairwise(words.offsets)
            )

    def _seed_embeddings(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Initialize dimension 0 with each feature's probability of causing a positive label.

        Max pooling routes the gradient to a single position per text, so zero-initialized
        embeddings would need many epochs to find the few informative words. The probabilities come
        from a noisy-OR model, which favors the features that explain the most positive examples.
        """
        positive_features = list(self._features_by_text(texts.filter(labels == 1)))
        features, feature_idx, doc_freq = np.unique(
            np.concatenate(positive_features), return_inverse=True, return_counts=True
        )
        text_idx, _ = expand_runs(
            [len(text_features) for text_features in positive_features]
        )
        probs = doc_freq.astype(float)
        for text_features in self._features_by_text(texts.filter(labels == 0)):
            doc_freq[find_in_sorted(features, text_features)[1]] += 1
        probs /= doc_freq + _ATTRIBUTION_PRIOR
        for _ in range(_ATTRIBUTION_ROUNDS):
            attributions = (
                probs[feature_idx] / np.bincount(text_idx, probs[feature_idx])[text_idx]
            )
            probs = np.bincount(feature_idx, attributions) / (
                doc_freq + _ATTRIBUTION_PRIOR
            )
        np.add.at(
            self.table[:, 0], self._table_rows(features[:, None]), probs[:, None] / 2
        )
