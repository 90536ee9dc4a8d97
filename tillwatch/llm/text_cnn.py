"""A convolutional text classifier in NumPy (Kim, EMNLP 2014) over hashed word embeddings.

A word vector concatenates the embeddings of the word's hash and its stem hashes, so the model generalizes to unseen
forms of a known word. Filters of several widths are convolved over the whole text, and each keeps its top
activations (k-max pooling), which distinguishes an isolated match from repeated ones. A logistic layer combines
these with the text length, since the maximum over more words is higher by chance alone.

Max pooling propagates gradients to only a few words per text, so with random initialization it would take very long
to find a predictive word among thousands. The first dimension of each embedding is therefore fixed to the word's
count-based association with the label, and training learns the remaining dimensions and all filters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np

from tillwatch.llm.labels import logistic
from tillwatch.llm.words import FOLD_CASE_AND_PUNCTUATION, WordSpans, mix64

STEM_BYTES = (5, 7)
_HASHES_PER_WORD = 1 + len(STEM_BYTES)
# Minimum document frequency for an association score, and the pseudo-count that smooths it towards the label mean.
MIN_TEXTS, PRIOR_TEXTS = 2, 4.0
_ASSOCIATION_SCALE = 4.0
_TYPICAL_WORDS = 256


@dataclass(frozen=True)
class CnnSettings:
    """Hyperparameters: ``2^slot_bits`` embeddings, ``filters`` per width, and ``maxima`` pooled values per filter.

    ``word_dropout`` is the fraction of examples that use only stems, so that stems become predictive on their own.
    """

    slot_bits: int = 18
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 6
    maxima: int = 3
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 1.0
    word_dropout: float = 0.1
    weight_decay: float = 1e-3
    seed: int = 42


def extract_word_features(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Yield one array per text, with a row per word holding the word's hash and its stem hashes."""
    for batch in batched(texts, 128):
        words = WordSpans.of(batch, FOLD_CASE_AND_PUNCTUATION)
        features = np.column_stack(
            [words.hashes(), *(mix64(words.hashes(size) + size) for size in STEM_BYTES)]
        )
        yield from (features[start:end] for start, end in pairwise(words.bounds))


class TextCnn:
    """The model weights. Each embedding slot stores one hash; out-of-vocabulary hashes map to the last, zero row."""

    def __init__(self, settings: CnnSettings):
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters)
        self.settings = settings
        self.owners = np.zeros(1 << settings.slot_bits, np.uint64)
        self.embeddings = np.zeros(
            (len(self.owners) + 1, settings.dimensions), np.float32
        )
        # All filters are stored at the maximum width, with offsets beyond their own width masked to zero.
        self.reach = (np.arange(widths.max())[:, None] < widths)[:, :, None]
        kernels = rng.normal(
            0, 0.1, (widths.max(), len(widths), _HASHES_PER_WORD * settings.dimensions)
        )
        kernels[:, :, :: settings.dimensions] += 0.3 / widths[:, None]
        self.kernels = (kernels * self.reach).astype(np.float32)
        self.biases = -rng.uniform(0, 1, len(widths))
        self.head = np.zeros(settings.maxima * len(widths) + 1)
        self.intercept = np.zeros(1)
        # The length feature is capped at the longest training text to avoid extrapolating.
        self.longest = _TYPICAL_WORDS

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: Sequence[int],
        base_rate: float,
        settings: CnnSettings = CnnSettings(),
    ) -> TextCnn:
        """Train on a sample whose positive rate may differ from the true ``base_rate``.

        Unless both classes are present, training is skipped and every text scores ``base_rate``.
        """
        model = cls(settings)
        model.intercept += np.log(base_rate / (1 - base_rate))
        if len(set(labels)) == 2:
            _Trainer(model, texts, labels, base_rate).train()
        return model

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        pooled = (
            self.pool(self.embed(self.slots(features)))[0]
            for features in extract_word_features(texts)
        )
        return logistic(
            np.array([activations @ self.head for activations in pooled])
            + self.intercept
        )

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(64 - self.settings.slot_bits)).astype(np.int32)
        return np.where(self.owners[slots] == hashes, slots, len(self.owners))

    def embed(self, slots: np.ndarray) -> np.ndarray:
        """Return word vectors, zero-padded on both sides so that every filter offset is applied to every word."""
        padding = len(self.kernels)
        vectors = np.zeros(
            (len(slots) + 2 * padding, _HASHES_PER_WORD, self.settings.dimensions),
            np.float32,
        )
        self.embeddings.take(slots, axis=0, out=vectors[padding:-padding], mode="clip")
        return vectors

    def pool(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the logistic layer's inputs and the start rows in ``vectors`` of each filter's top-k windows."""
        flat = vectors.reshape(len(vectors), -1)
        num_windows = len(flat) - len(self.kernels) + 1
        activations = self.kernels[0] @ flat[:num_windows].T
        for offset in range(1, len(self.kernels)):
            activations += self.kernels[offset] @ flat[offset : offset + num_windows].T
        filter_indices = np.arange(len(activations))
        positions = []
        maxima = []
        for _ in range(self.settings.maxima):
            positions.append(activations.argmax(axis=1))
            maxima.append(
                np.maximum(activations[filter_indices, positions[-1]] + self.biases, 0)
            )
            activations[filter_indices, positions[-1]] = -np.inf
        return np.append(
            maxima, np.log(min(num_windows, self.longest) / _TYPICAL_WORDS)
        ), np.array(positions)


class _Trainer:
    """Trains the filters and logistic layer with Adam, and the embeddings selected by pooling with plain SGD."""

    def __init__(
        self,
        model: TextCnn,
        texts: Sequence[bytes],
        labels: Sequence[int],
        base_rate: float,
    ):
        texts, labels = zip(*dict.fromkeys(zip(texts, labels)))
        self._network = model
        self._labels = np.array(labels)
        self._base_rate = base_rate
        hashes_per_text = [
            np.unique(features, return_counts=True)[0]
            for features in extract_word_features(texts)
        ]
        hashes, totals = np.unique(np.concatenate(hashes_per_text), return_counts=True)
        positive_hashes = np.concatenate(
            [
                text_hashes
                for text_hashes, label in zip(hashes_per_text, labels)
                if label
            ]
        )
        positives = np.bincount(
            hashes.searchsorted(np.sort(positive_hashes)), minlength=len(hashes)
        )

        # Resolve slot collisions in favour of the hash with the stronger label association.
        ranking = np.argsort(
            -np.abs(self._association(positives, totals)), kind="stable"
        )
        ranking = ranking[totals[ranking] >= MIN_TEXTS]
        slots, first_indices = np.unique(
            hashes[ranking] >> np.uint64(64 - model.settings.slot_bits),
            return_index=True,
        )
        self._counts = np.zeros((2, len(model.embeddings)), np.float32)
        self._counts[:, slots] = (
            positives[ranking[first_indices]],
            totals[ranking[first_indices]],
        )
        model.owners[slots] = hashes[ranking[first_indices]]
        model.embeddings[:, 0] = self._association(*self._counts)
        self._slots = [
            model.slots(features) for features in extract_word_features(texts)
        ]
        model.longest = max(map(len, self._slots)) + 1

    def _association(self, positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
        positive_rate = self._labels.mean()
        lift = (
            (positives - positive_rate * totals)
            / (totals + PRIOR_TEXTS)
            / (1 - positive_rate)
        )
        return np.where(totals >= MIN_TEXTS, _ASSOCIATION_SCALE * lift, 0)

    def train(self) -> None:
        model = self._network
        settings = self._network.settings
        rng = np.random.default_rng(settings.seed)
        weights = [model.kernels, model.head, model.biases, model.intercept]
        decays = [settings.weight_decay, settings.weight_decay, 0, 0]
        moments = [np.zeros((2, *weight.shape)) for weight in weights]
        # Use leave-one-out counts to avoid target leakage, which would make the model over-rely on the associations.
        loo_associations = [
            self._association(self._counts[0] - label, self._counts[1] - 1)
            for label in (0, 1)
        ]
        samples_per_label = max(settings.batch_size // 2, 1)

        for step in range(1, settings.steps + 1):
            gradients = [decay * weight for decay, weight in zip(decays, weights)]
            for label, class_prior in enumerate((1 - self._base_rate, self._base_rate)):
                for text_index in rng.choice(
                    np.flatnonzero(self._labels == label), samples_per_label
                ):
                    slots = self._slots[text_index].copy()
                    if rng.random() < settings.word_dropout:
                        slots[:, 0] = len(model.owners)
                    sample_gradients = self._learn(
                        slots,
                        loo_associations[label],
                        label,
                        class_prior / samples_per_label,
                    )
                    for total, gradient in zip(gradients, sample_gradients):
                        total += gradient
            learning_rate = settings.learning_rate * min(
                1, 2 * (1 - step / settings.steps)
            )
            for weight, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weight -= (
                    learning_rate
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )
            # Keep the length weight non-positive: length may offset the maxima, but must not raise the score by itself.
            model.head[-1] = min(model.head[-1], 0)

    def _learn(
        self,
        slots: np.ndarray,
        associations: np.ndarray,
        label: int,
        sample_weight: float,
    ) -> list[np.ndarray]:
        """Apply an SGD update to one text's embeddings, and return its gradients for the other weights."""
        model = self._network
        padding = len(self._network.kernels)
        vectors = model.embed(slots)
        vectors[padding:-padding, :, 0] = associations[slots]
        pooled, positions = model.pool(vectors)
        error = sample_weight * (
            logistic(pooled @ model.head + model.intercept) - label
        )
        activation_grads = (error * model.head * (pooled > 0))[:-1].reshape(
            len(positions), 1, -1, 1
        )
        window_rows = positions[:, None] + np.arange(padding)[:, None]

        oov_slot = len(model.owners)
        window_slots = np.pad(
            slots, ((padding, padding), (0, 0)), constant_values=oov_slot
        )[window_rows]
        embedding_grads = (model.kernels * activation_grads).reshape(
            *window_slots.shape, -1
        )
        in_vocab = window_slots != oov_slot
        np.subtract.at(
            model.embeddings[:, 1:],
            window_slots[in_vocab],
            model.settings.embedding_rate * embedding_grads[in_vocab, 1:],
        )
        inputs = vectors[window_rows].reshape(len(positions), *model.kernels.shape)
        return [
            (inputs * activation_grads).sum(axis=0) * model.reach,
            error * pooled,
            activation_grads.sum(axis=0).ravel(),
            error,
        ]
