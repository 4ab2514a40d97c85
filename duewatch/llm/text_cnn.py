"""A small convolutional text classifier in NumPy (Kim, "Convolutional neural networks for sentence classification").

Each word vector is the sum of hashed embeddings for the word and its prefixes, so inflected forms of a
word share parameters. Convolutional filters of several widths are applied to the vectors, followed by
global max pooling and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from io import BytesIO
from string import punctuation
from typing import NamedTuple

import numpy as np
import pandas as pd

from duewatch.llm.hashing import WHITESPACE, Words

_STEM_BYTES = (4, 5, 7)
BUCKETS_PER_WORD = 1 + len(_STEM_BYTES)

_POSITIONS_PER_PASS = 1 << 15
_BATCH_SIZE = 32


class TrainingConfig(NamedTuple):
    """Architecture and training hyperparameters. Small samples are repeated until `min_steps` is reached."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 2
    min_steps: int = 200
    learning_rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0


def hash_words(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return one array per text, with a row per word holding the 32-bit hash buckets of the word and its stems."""
    words = Words(texts, WHITESPACE + punctuation.encode())
    buckets = np.column_stack(
        (words.hashes(), *map(words.stem_hashes, _STEM_BYTES))
    ).astype(np.int32)
    return np.split(buckets, words.offsets[1:-1])


class TextCnn:
    """Binary CNN text classifier. `weights` holds plain arrays, so it can be broadcast.

    Only hash buckets in the training vocabulary have their own embedding. All others share the last one, which
    stays zero and is also used to pad the end of a text.
    """

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights
        self._buckets = pd.Index(weights["buckets"])
        self._width = len(weights["filters"])

    @classmethod
    def from_bytes(cls, data: bytes) -> TextCnn:
        """Load a model serialized by `to_bytes`."""
        return cls(dict(np.load(BytesIO(data))))

    def to_bytes(self) -> bytes:
        """Serialize the weights as a NumPy archive."""
        archive = BytesIO()
        np.savez(archive, **self.weights)
        return archive.getvalue()

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text. A text without words is scored as one unknown word."""
        pooled = np.array(
            [self._pool(self._rows(words))[0] for words in hash_words(texts)]
        )
        return self._output(pooled)[1]

    @classmethod
    def fit(
        cls,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        training: TrainingConfig,
    ) -> TextCnn:
        """Train on the output of `hash_words`, using class-balanced mini-batches.

        If there are no positive examples, all scores are 0. If there are only positive examples, all scores are 0.5.
        """
        rng = np.random.default_rng(training.seed)
        model = cls(_initialize_weights(examples, labels, training, rng))
        if len(np.unique(labels)) < 2:
            model.weights["output"][:], model.weights["offset"][:] = 0, (
                0 if labels.any() else -np.inf
            )
            return model
        filter_mask = model.weights["filters"] != 0
        optimizer = _Adam(training.learning_rate)
        n_steps = max(training.epochs * len(labels) // _BATCH_SIZE, training.min_steps)
        class_indices = [
            rng.permutation(np.flatnonzero(labels == label)) for label in (0, 1)
        ]
        for batch in np.hstack(
            [
                np.resize(indices, (n_steps, _BATCH_SIZE // 2))
                for indices in class_indices
            ]
        ):
            texts = [model._rows(examples[i]) for i in batch]
            gradients, rows, row_gradients = model._gradients(texts, labels[batch])
            gradients["filters"] *= filter_mask
            optimizer.step(model.weights, gradients)
            # Use plain SGD for the embeddings: an adaptive optimizer would overfit rare words to their documents.
            np.subtract.at(
                model.weights["embeddings"],
                rows,
                training.embedding_rate * row_gradients,
            )
            model.weights["embeddings"][-1] = 0
        return model

    def _rows(self, words: np.ndarray) -> np.ndarray:
        """Return the embedding row indices of a text's words, padded so that a window starts at every word."""
        rows = np.full((max(len(words), 1) + self._width - 1, BUCKETS_PER_WORD), -1)
        rows[: len(words)] = self._buckets.get_indexer(words.ravel()).reshape(
            words.shape
        )
        return rows

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            self.weights["embeddings"].take(rows[..., i], axis=0)
            for i in range(BUCKETS_PER_WORD)
        )

    def _pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and max-pool a text, returning each filter's maximum activation and its window's start index."""
        filters = self.weights["filters"]
        filter_ids = np.arange(filters.shape[-1])
        pooled = np.full(len(filter_ids), -np.inf, np.float32)
        starts = np.zeros_like(filter_ids)
        for offset in range(0, len(rows) - self._width + 1, _POSITIONS_PER_PASS):
            vectors = self._vectors(
                rows[offset : offset + _POSITIONS_PER_PASS + self._width - 1]
            )
            n_windows = len(vectors) - self._width + 1
            activations = sum(
                vectors[tap : tap + n_windows] @ filters[tap]
                for tap in range(self._width)
            )
            max_indices = activations.argmax(axis=0)
            starts = np.where(
                activations[max_indices, filter_ids] > pooled,
                offset + max_indices,
                starts,
            )
            pooled = np.maximum(pooled, activations[max_indices, filter_ids])
        return pooled, starts

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["biases"], 0)
        logits = (features * self.weights["output"]).sum(
            axis=1, dtype=np.float64
        ) + self.weights["offset"]
        return features, np.exp(-np.logaddexp(0, -logits))

    def _gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        """Compute gradients of the mean log loss, by name for the dense weights and by row for the embeddings.

        Max pooling routes the gradient to one window per filter, so backpropagation only visits those windows.
        """
        pooled, starts = zip(*map(self._pool, texts))
        windows = np.array(
            [
                rows[start[:, None] + np.arange(self._width)]
                for rows, start in zip(texts, starts)
            ]
        )
        features, scores = self._output(np.array(pooled))
        logit_gradients = (scores - labels) / len(labels)
        pooled_gradients = (
            logit_gradients[:, None] * self.weights["output"] * (features > 0)
        )
        gradients = {
            "offset": logit_gradients.sum(keepdims=True),
            "output": logit_gradients @ features,
            "biases": pooled_gradients.sum(axis=0),
            "filters": np.einsum(
                "ef,eftd->tdf", pooled_gradients, self._vectors(windows)
            ),
        }
        word_gradients = np.einsum(
            "ef,tdf->eftd", pooled_gradients, self.weights["filters"]
        )
        return gradients, windows, word_gradients[..., None, :].astype(np.float32)


class _Adam:
    def __init__(self, learning_rate: float) -> None:
        self._rate = learning_rate
        self._steps = 0
        self._moments = {}

    def step(
        self, weights: dict[str, np.ndarray], gradients: dict[str, np.ndarray]
    ) -> None:
        self._steps += 1
        step_size = (
            self._rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0, 0))
            mean, mean_sq = self._moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.999 * mean_sq + 0.001 * gradient**2,
            )
            weights[name] -= step_size * mean / (np.sqrt(mean_sq) + 1e-3)


def _initialize_weights(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> dict[str, np.ndarray]:
    """Initialize weights randomly, except for one embedding dimension set to each bucket's association with label 1.

    With purely random initialization, max pooling would rarely select the one discriminative word in a long text.
    """
    buckets, label_scores = _compute_bucket_label_scores(examples, labels)
    embeddings = rng.standard_normal(
        (len(buckets) + 1, training.dimensions), np.float32
    ) * np.float32(0.02)
    embeddings[:-1, 0], embeddings[-1] = 4 * label_scores, 0
    widths = np.repeat(training.widths, training.filters_per_width)
    filters = rng.normal(0, 0.2, (widths.max(), training.dimensions, len(widths)))
    filters[:, 0] += 1 / widths
    filters *= np.arange(widths.max())[:, None, None] < widths
    dense = {
        "filters": filters,
        "biases": np.zeros(len(widths)),
        "output": np.full(len(widths), 0.1),
        "offset": [-2],
    }
    return {
        "buckets": buckets,
        "embeddings": embeddings,
        **{k: np.array(v, np.float32) for k, v in dense.items()},
    }


def _compute_bucket_label_scores(
    examples: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that occur in multiple examples and their association with label 1, from 0 to 1.

    The score measures how far the Wilson lower bound of a bucket's positive rate exceeds the rate across all buckets.
    """
    doc_buckets = [np.unique(words) for words in examples]
    empty = np.empty(0, np.int32)
    buckets, totals = np.unique(
        np.concatenate([empty, *doc_buckets]), return_counts=True
    )
    buckets = buckets[totals > 1]
    totals = totals[totals > 1]
    positive_buckets = np.sort(
        np.concatenate(
            [empty, *(ids for ids, label in zip(doc_buckets, labels) if label)]
        )
    )
    positives = np.searchsorted(positive_buckets, buckets, "right") - np.searchsorted(
        positive_buckets, buckets
    )
    lower_bound = (
        positives + 2 - 2 * np.sqrt(positives * (totals - positives) / totals + 1)
    ) / (totals + 4)
    base_rate = len(positive_buckets) / (sum(map(len, doc_buckets)) + 1)
    return buckets, (lower_bound - base_rate).clip(min=0) / (1 - base_rate)
