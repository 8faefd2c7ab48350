"""A bag-of-subwords text classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each word and its character n-grams are hashed to rows of an embedding matrix. A text is represented
by the mean of those rows, which a linear softmax layer maps to class probabilities. A misspelled
word still shares most of its n-grams, and therefore embeddings, with the word seen in training.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carbonframe.llm.batches import slice_by_bytes

BUCKET_BITS = 22
NGRAM_SIZES = range(3, 7)

# A softmax over two classes depends only on the difference of their logits.
_CLASS_SIGNS = np.array([-1, 1], dtype=np.float32)
_SLICE_BYTES = 2**20
_WORD_BATCH_SIZE = 2**14
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    dimensions: int = 8
    steps: int = 60
    learning_rate: float = 0.6
    weight_decay: float = 2e-8
    # Embedding scale for a subword that is not predictive on its own. The maximum scale is 1.
    min_scale: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class BagOfWords:
    """Tokenized texts in sparse form: text ``texts[i]`` contains the word ``spellings[words[i]]``."""

    n_texts: int
    spellings: pa.Array
    texts: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> BagOfWords:
        """Split on whitespace, lowercase, and strip leading and trailing punctuation."""
        tokens = pc.utf8_split_whitespace(texts)
        raw_tokens = tokens.flatten().dictionary_encode()
        normalized = pc.ascii_trim(
            pc.utf8_lower(raw_tokens.dictionary), string.punctuation
        )
        encoded = normalized.dictionary_encode()
        word_ids = encoded.indices.take(raw_tokens.indices).to_numpy()
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), tokens.value_lengths().to_numpy()
        )
        return cls(len(texts), encoded.dictionary, text_ids, word_ids)

    def subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word ids and the hash buckets of their subwords."""
        for offset in range(0, len(self.spellings), _WORD_BATCH_SIZE):
            words = self.spellings.slice(offset, _WORD_BATCH_SIZE).to_pylist()
            word_ids, buckets = map(np.concatenate, zip(*_subwords_by_size(words)))
            yield offset + word_ids, buckets

    def sum_per_text(self, per_word: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, per_word[self.words], self.n_texts)


@dataclass(frozen=True)
class SubwordClassifier:
    """Row i of ``embeddings`` corresponds to the sorted ``buckets[i]``; unseen buckets are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def collapsed(self) -> SubwordClassifier:
        """Return an equivalent classifier with one scalar per subword.

        This is possible because mean pooling commutes with the linear layer.
        """
        direction = self.weights @ _CLASS_SIGNS
        subword_logits = (self.embeddings @ direction[:, None]).astype(np.float32)
        return SubwordClassifier(
            self.buckets, subword_logits, np.array([[0.0, 1.0]]), self.bias
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of class 1. Texts without words use the bias alone."""
        subword_logits = np.zeros(2**BUCKET_BITS, dtype=np.float32)
        subword_logits[self.buckets] = self.collapsed().embeddings[:, 0]
        margins = np.full(len(texts), self.bias[1] - self.bias[0])
        for rows in slice_by_bytes(texts, _SLICE_BYTES):
            bags = BagOfWords.of(texts[rows])
            totals, counts = np.zeros((2, len(bags.spellings)))
            for word_ids, buckets in bags.subwords():
                totals += np.bincount(word_ids, subword_logits[buckets], len(totals))
                counts += np.bincount(word_ids, minlength=len(counts))
            margins[rows] += bags.sum_per_text(totals) / np.maximum(
                bags.sum_per_text(counts), 1
            )
        pa.default_memory_pool().release_unused()
        return _sigmoid(margins)


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    weights: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train the embeddings and output layer jointly, using Adam on the weighted cross-entropy.

    Every subword in the texts gets an embedding. With fewer than two classes, training is skipped
    and every text scores the smoothed prior of class 1, which is below 0.5 for empty input.
    """
    prior = (weights @ labels + 1) / (weights.sum() + 3)
    bias = np.log([1 - prior, prior])
    output_weights = np.random.default_rng(config.seed).normal(
        size=(config.dimensions, 2)
    )
    if len(np.unique(labels)) < 2:
        empty_embeddings = np.zeros((0, config.dimensions), dtype=np.float32)
        return SubwordClassifier(
            np.zeros(0, dtype=np.int32), empty_embeddings, output_weights, bias
        )

    loss = Loss(BagOfWords.of(texts), labels, weights, config)
    pa.default_memory_pool().release_unused()
    vectors = np.zeros((len(loss.buckets), config.dimensions), dtype=np.float32)
    optimizer = _Adam([vectors, output_weights, bias])
    for step in range(config.steps):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        optimizer.step(loss.gradients(vectors, output_weights, bias), learning_rate)
    return SubwordClassifier(
        loss.buckets, vectors * loss.scales[:, None], output_weights, bias
    )


class Loss:
    """Weighted mean cross-entropy, plus weight decay on the vectors and the output layer.

    The embedding of ``buckets[i]`` is its vector times ``scales[i]``. A subword that is only weakly
    predictive on its own has a small scale, so weight decay stops it from overfitting single texts.
    """

    # Pseudocount that shrinks a subword's positive rate towards the overall positive rate.
    _SMOOTHING = 10

    def __init__(
        self,
        bags: BagOfWords,
        labels: np.ndarray,
        weights: np.ndarray,
        config: TrainingConfig,
    ) -> None:
        self._labels = labels
        self._weights = weights / weights.sum()
        self._decay = config.weight_decay
        self._n_words = len(bags.spellings)
        self._links = list(bags.subwords())
        seen = np.zeros(2**BUCKET_BITS, dtype=bool)
        for _, buckets in self._links:
            seen[buckets] = True
        self.buckets = np.flatnonzero(seen).astype(np.int32)
        bucket_to_row = np.cumsum(seen, dtype=np.int32) - 1
        for _, buckets in self._links:
            buckets[:] = bucket_to_row[buckets]

        occurrences = bags.texts.astype(np.int64) << 32 | bags.words
        pairs, counts = np.unique(occurrences, return_counts=True)
        self._texts = pairs >> 32
        self._words = pairs.astype(np.int32)
        subword_counts = bags.sum_per_text(self._to_words(np.ones(len(self.buckets))))
        self._shares = counts / np.maximum(subword_counts, 1)[self._texts]
        self.scales = np.maximum(self._relevance(), config.min_scale).astype(np.float32)

    def gradients(
        self, vectors: np.ndarray, output_weights: np.ndarray, bias: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients with respect to ``vectors``, ``output_weights`` and ``bias``."""
        direction = (output_weights @ _CLASS_SIGNS).astype(vectors.dtype)
        per_pair = (
            self._to_words(vectors @ direction * self.scales)[self._words]
            * self._shares
        )
        margins = (
            np.bincount(self._texts, per_pair, len(self._labels)) + bias @ _CLASS_SIGNS
        )
        errors = (_sigmoid(margins) - self._labels) * self._weights
        subword_grads = (
            self._to_subwords(errors[self._texts] * self._shares) * self.scales
        )
        subword_grads = subword_grads.astype(vectors.dtype)
        return [
            np.outer(subword_grads, direction) + self._decay * vectors,
            np.outer(subword_grads @ vectors, _CLASS_SIGNS)
            + self._decay * output_weights,
            errors.sum() * _CLASS_SIGNS,
        ]

    def _relevance(self) -> np.ndarray:
        """Return each subword's KL divergence from the overall positive rate, scaled to [0, 1]."""
        positive = self._to_subwords(self._labels[self._texts])
        total = self._to_subwords(np.ones(len(self._texts)))
        base_rate = (positive.sum() + 1) / (total.sum() + 2)
        rate = (positive + self._SMOOTHING * base_rate) / (total + self._SMOOTHING)
        divergence = rate * np.log(rate / base_rate) + (1 - rate) * np.log(
            (1 - rate) / (1 - base_rate)
        )
        return divergence / divergence.max(initial=1e-12)

    def _to_words(self, per_subword: np.ndarray) -> np.ndarray:
        sums = np.zeros(self._n_words, per_subword.dtype)
        for word_ids, rows in self._links:
            np.add.at(sums, word_ids, per_subword.take(rows))
        return sums

    def _to_subwords(self, per_pair: np.ndarray) -> np.ndarray:
        """Sum values given per distinct (text, word) pair by the subwords of each word."""
        per_word = np.bincount(self._words, per_pair, self._n_words)
        sums = np.zeros(len(self.buckets))
        for word_ids, rows in self._links:
            np.add.at(sums, rows, per_word.take(word_ids))
        return sums


class _Adam:
    """The Adam optimizer (Kingma and Ba). Updates the parameter arrays in place."""

    _MEAN_KEPT, _SQUARE_KEPT = 0.9, 0.99

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - self._SQUARE_KEPT**self._steps) / (
            1 - self._MEAN_KEPT**self._steps
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients
        ):
            first_moment += (1 - self._MEAN_KEPT) * (gradient - first_moment)
            second_moment += (1 - self._SQUARE_KEPT) * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-12)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _subwords_by_size(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and buckets for whole words, then for n-grams with word boundary markers."""
    lengths = np.array([len(word) for word in words], dtype=np.int64)
    nonempty_ids = np.flatnonzero(lengths).astype(np.int32)
    word_hashes = np.array(
        [zlib.crc32(word.encode()) for word in words], dtype=np.uint64
    )
    yield nonempty_ids, _hash_to_bucket(word_hashes[nonempty_ids])
    delimited = "".join(f"<{word}>" for word in words)
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4")
    word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 2)
    hashes = code_points.astype(np.uint64)
    for size in range(2, NGRAM_SIZES.stop):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + code_points[size - 1 :]
        if size in NGRAM_SIZES:
            within_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
            yield word_ids[size - 1 :][within_word], _hash_to_bucket(
                hashes[within_word]
            )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
