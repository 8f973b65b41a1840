"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks that cover all of it. Every chunk goes through a 1D
convolution and max pooling, a hidden layer maps the pooled features and the text length to one
logit per chunk, and the sigmoid of the mean logit is the text's probability. Max pooling cannot
capture repetition, so the layer also gets the fraction of filters that reach the same maximum in
both halves of the chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from caseloom.llm.buffers import expand_counts, sizes_to_offsets

CHUNK_BYTES, CHUNK_STRIDE = 256, 240
_PADDING = 256
_FILTER_BYTES, _FILTERS, _HIDDEN = 5, 24, 32
_CHUNK_BATCH_SIZE = 16
_TEXTS_PER_STEP, _CHUNKS_PER_STEP = 32, 2
_LEARNING_RATE, _FILTER_DECAY = 0.01, 2.0


def split_into_chunks(
    texts: list[bytes | None], max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per chunk, and the number of chunks per text.

    The last chunk is aligned to the end of its text, so only texts shorter than one chunk are
    padded. If `max_chunks` is set, longer texts are capped at that many evenly spaced chunks.
    """
    non_null_texts = [text or b"" for text in texts]
    sizes = np.array([len(text) for text in non_null_texts], np.int64)
    max_offsets = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = np.clip(1 - -max_offsets // CHUNK_STRIDE, 1, max_chunks)
    text_indices, chunk_indices = expand_counts(counts)
    chunk_offsets = (
        chunk_indices
        * max_offsets[text_indices]
        // np.maximum(counts[text_indices] - 1, 1)
    )
    data = np.frombuffer(b"".join([*non_null_texts, bytes(CHUNK_BYTES)]), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, CHUNK_BYTES)
    chunks = windows[sizes_to_offsets(sizes)[text_indices] + chunk_offsets].astype(
        np.int16
    )
    chunks[np.arange(CHUNK_BYTES) >= sizes[text_indices, None]] = _PADDING
    return chunks, counts


@dataclass(frozen=True)
class ByteNetwork:
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize random weights and a zero output layer, which predicts 0.5 for every text."""
        return cls(
            0.1
            * rng.standard_normal((_FILTER_BYTES, _PADDING + 1, _FILTERS), np.float32),
            0.3 * rng.standard_normal((_FILTERS + 2, _HIDDEN), np.float32),
            *(np.zeros(size, np.float32) for size in (_HIDDEN, _HIDDEN, 1)),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, texts: list[bytes | None]) -> np.ndarray:
        chunks, counts = split_into_chunks(texts)
        pooled = np.empty((len(chunks), _FILTERS + 1))
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch_slice = slice(start, start + _CHUNK_BATCH_SIZE)
            pooled[batch_slice] = _pool(self._responses(chunks[batch_slice]))
        sizes = np.array([len(text or b"") for text in texts])
        return self._combine(pooled, counts, sizes)[-1]

    def gradients(
        self,
        chunks: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of `parameters`."""
        feature_maps = self._responses(chunks)
        inputs, activations, predictions = self._combine(
            _pool(feature_maps), counts, sizes
        )
        grad_logits = np.repeat((predictions - labels) / counts / len(labels), counts)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden[:_FILTERS].T

        grad_filters = np.zeros_like(self.filters)
        max_positions = feature_maps.argmax(axis=0)
        for offset, grad_table in enumerate(grad_filters):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                grad_table,
                (input_bytes, np.arange(_FILTERS)),
                grad_pooled.astype(grad_table.dtype),
            )
        return [
            grad_filters,
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve one-hot bytes as a sum of lookups; the shape is (position, chunk, filter)."""
        columns = chunks.T.astype(np.intp, order="C")
        n_positions = CHUNK_BYTES - _FILTER_BYTES + 1
        feature_maps = self.filters[0].take(columns[:n_positions], axis=0)
        for offset in range(1, _FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                columns[offset : offset + n_positions], axis=0
            )
        return feature_maps

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden layer's inputs and activations per chunk, and probabilities per text."""
        length_feature = 4 * np.sqrt(CHUNK_BYTES / (CHUNK_BYTES + 8.0 * sizes))
        inputs = np.column_stack([pooled, np.repeat(length_feature, counts)])
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        logits = (
            np.add.reduceat(activations @ self.output, sizes_to_offsets(counts)[:-1])
            / counts
        )
        return inputs, activations, (1 + np.tanh((logits + self.output_bias) / 2)) / 2


def _pool(feature_maps: np.ndarray) -> np.ndarray:
    left_max, right_max = (half.max(axis=0) for half in np.array_split(feature_maps, 2))
    return np.column_stack(
        [np.maximum(left_max, right_max), 8 * (left_max == right_max).mean(axis=1)]
    )


def _splice_chunks(
    chunks: np.ndarray, replacements: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Replace a prefix or suffix, up to half of each unpadded chunk, from `replacements`."""
    cuts = rng.integers(-CHUNK_BYTES // 2, CHUNK_BYTES // 2, (len(chunks), 1))
    positions = np.arange(CHUNK_BYTES)
    replace_mask = (positions < cuts) | (positions >= CHUNK_BYTES + cuts)
    return np.where(replace_mask & (chunks[:, -1:] != _PADDING), replacements, chunks)


def fit_network(
    chunks: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train with Adam and weight decay on mini-batches of random chunks from random texts.

    Low-quality texts often begin or end with well-formed boilerplate. To stop a little prose from
    flipping the prediction, examples are augmented with part of a positive example and keep their
    original label.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    offsets = sizes_to_offsets(counts)
    moments = [np.zeros((2, *param.shape), np.float32) for param in network.parameters]
    batch_counts = np.full(_TEXTS_PER_STEP, _CHUNKS_PER_STEP)
    positive_indices = np.flatnonzero(labels.repeat(counts))
    for step in range(1, steps + 1 if len(labels) else 0):
        text_indices = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        chunk_to_text = np.repeat(text_indices, batch_counts)
        batch = chunks[offsets[chunk_to_text] + rng.integers(counts[chunk_to_text])]
        if len(positive_indices):
            batch = _splice_chunks(
                batch, chunks[rng.choice(positive_indices, len(batch))], rng
            )
        gradients = network.gradients(
            batch, batch_counts, sizes[text_indices], labels[text_indices]
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (steps + 1 - step) / steps)
        for param, gradient, (first_moment, second_moment) in zip(
            network.parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            param -= learning_rate * direction
        network.filters[:] *= 1 - learning_rate * _FILTER_DECAY
    return network
