"""The classifier's forward pass, backpropagation and optimizer, run on batches of texts inside Spark tasks.

Each text is a fixed-length sequence of word ids. Their mean embedding feeds one ReLU layer and a softmax.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from marketmood.operators.lookup import flatten_tokens
from marketmood.operators.splits import SEED
from marketmood.operators.vocabulary import (
    FIRST_WORD_ID,
    PADDING,
    PADDING_ID,
    SEQUENCE_LENGTH,
    UNKNOWN,
    UNKNOWN_ID,
)
from marketmood.schemas import LABELS

# Standard Adam decay rates for the two moment estimates, and the epsilon that prevents division by zero.
_ADAM_BETAS, _ADAM_EPSILON = (0.9, 0.999), 1e-7
_POOLING_BATCH_SIZE = 256


@dataclass(frozen=True)
class TrainingSettings:
    """Network architecture and training hyperparameters.

    Each shard of about ``shard_texts`` texts trains at ``learning_rate`` for one epoch, then the weights are averaged.
    A larger corpus only adds shards. Larger shards take more steps between averaging rounds but diverge further.
    At most ``fan_in`` model replicas are averaged at a time, which bounds task memory and affects only rounding.
    """

    embedding_width: int = 100
    hidden_units: int = 64
    dropout: float = 0.5
    max_epochs: int = 20
    patience: int = 5
    batch_size: int = 32
    learning_rate: float = 0.02
    shard_texts: int = 3_000
    fan_in: int = 32
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("Averaging needs a fan_in of at least 2.")


class Weights(NamedTuple):
    """Weight matrices with one row per word or unit. A unit's row holds its input weights followed by its bias."""

    embeddings: np.ndarray
    hidden: np.ndarray
    output: np.ndarray


def initial_weights(tokens: Sequence[str], settings: TrainingSettings) -> Weights:
    """Initialize the weights, with zero embeddings for the two reserved tokens followed by embeddings for ``tokens``.

    Each embedding is derived from a hash of its token, so all shards initialize it identically without communicating.
    """
    rng = np.random.default_rng(settings.seed)

    def init_glorot_layer(n_units: int, n_inputs: int) -> np.ndarray:
        limit = math.sqrt(6 / (n_units + n_inputs))
        return np.column_stack(
            [rng.uniform(-limit, limit, (n_units, n_inputs)), np.zeros(n_units)]
        ).astype(np.float32)

    embeddings = np.zeros(
        (FIRST_WORD_ID + len(tokens), settings.embedding_width), np.float32
    )
    token_hashes = pd.util.hash_array(np.array(tokens, object), categorize=False)
    for dimension, salt in enumerate(
        rng.integers(2**64, size=settings.embedding_width, dtype=np.uint64)
    ):
        embeddings[FIRST_WORD_ID:, dimension] = (
            pd.util.hash_array(token_hashes ^ salt) / 2.0**64 - 0.5
        ) / 10
    hidden = init_glorot_layer(settings.hidden_units, settings.embedding_width)
    return Weights(
        embeddings, hidden, init_glorot_layer(len(LABELS), settings.hidden_units)
    )


def index_words(
    tokens: Sequence[str], embeddings: np.ndarray
) -> tuple[dict[str, int], np.ndarray]:
    """Assign each token an id, starting with padding and unknown, and order the embeddings by id."""
    reserved = [tokens.index(PADDING), tokens.index(UNKNOWN)]
    order = reserved + [row for row in range(len(tokens)) if row not in reserved]
    return {tokens[row]: word_id for word_id, row in enumerate(order)}, embeddings[
        order
    ]


def to_padded_ids(token_lists: pa.Array, word_ids: Mapping[str, int]) -> np.ndarray:
    """Encode lists of at most ``SEQUENCE_LENGTH`` tokens as a right-padded matrix of ids."""
    distinct_tokens, token_idx, offsets = flatten_tokens(token_lists)
    ids = np.full((len(token_lists), SEQUENCE_LENGTH), PADDING_ID, np.int32)
    token_mask = np.arange(SEQUENCE_LENGTH) < np.diff(offsets)[:, None]
    ids[token_mask] = np.array(
        [word_ids.get(token, UNKNOWN_ID) for token in distinct_tokens], np.int32
    )[token_idx]
    return ids


def mean_embedding(embeddings: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Mean-pool each text's embeddings over all positions, including padding, in double precision."""
    is_word = ids != PADDING_ID
    lengths = is_word.sum(axis=1)
    sums = np.outer(ids.shape[1] - lengths, embeddings[PADDING_ID].astype(np.float64))
    # Process small batches of similar-length texts so the running sums stay in the CPU cache.
    for batch in np.array_split(
        np.argsort(-lengths), len(ids) // _POOLING_BATCH_SIZE + 1
    ):
        batch_sums = sums[batch]
        batch_ids = ids[batch].T
        token_mask = is_word[batch].T
        counts = token_mask.sum(axis=1)
        is_prefix = (token_mask[:, :-1] >= token_mask[:, 1:]).all(axis=1)
        for position in np.flatnonzero(counts):
            rows = (
                slice(counts[position]) if is_prefix[position] else token_mask[position]
            )
            batch_sums[rows] += embeddings.take(batch_ids[position, rows], axis=0)
        sums[batch] = batch_sums
    return sums / ids.shape[1]


def _dense(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Unlike a BLAS matmul, einsum gives bit-identical results regardless of a text's position in the batch.
    return np.einsum("ti,ui->tu", inputs, weights[:, :-1]) + weights[:, -1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def classify(pooled: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> np.ndarray:
    """Compute class probabilities from mean-pooled embeddings."""
    return _softmax(_dense(np.maximum(_dense(pooled, hidden), 0), output))


def compute_gradients(
    weights: Weights, ids: np.ndarray, labels: np.ndarray, kept: np.ndarray
) -> tuple[np.ndarray, Weights]:
    """Return the batch's unique word ids and the mean cross-entropy gradients for their embeddings and both dense layers.

    ``kept`` is the dropout mask that multiplies the hidden activations.
    """
    batch_size, seq_len = ids.shape
    dtype = weights.embeddings.dtype
    text_idx, position = np.nonzero(ids != PADDING_ID)
    unique_ids, columns = np.unique(
        np.r_[PADDING_ID, ids[text_idx, position]], return_inverse=True
    )
    counts = np.bincount(
        text_idx * len(unique_ids) + columns[1:], minlength=batch_size * len(unique_ids)
    ).reshape(batch_size, -1)
    counts[:, columns[0]] = seq_len - counts.sum(axis=1)
    term_freqs = counts.astype(dtype) / seq_len
    ones = np.ones((batch_size, 1), dtype)

    pooled = np.hstack([term_freqs @ weights.embeddings[unique_ids], ones])
    hidden = np.hstack([np.maximum(pooled @ weights.hidden.T, 0) * kept, ones])
    output_error = (
        _softmax(hidden @ weights.output.T) - np.eye(len(LABELS), dtype=dtype)[labels]
    ) / batch_size
    hidden_error = output_error @ weights.output[:, :-1] * kept * (hidden[:, :-1] > 0)
    embedding_grads = term_freqs.T @ (hidden_error @ weights.hidden[:, :-1])
    return unique_ids, Weights(
        embedding_grads, hidden_error.T @ pooled, output_error.T @ hidden
    )


def run_adam_epoch(
    weights: Weights,
    ids: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> None:
    """Update ``weights`` in place with one shuffled epoch of Adam.

    Embedding updates are sparse: each step only updates the words in its batch.
    """
    beta1, beta2 = _ADAM_BETAS
    batch_starts = range(0, len(labels), settings.batch_size)
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    shuffled_idx = rng.permutation(len(labels))
    for step, start in enumerate(batch_starts, start=1):
        batch = shuffled_idx[start : start + settings.batch_size]
        dropout_mask = (
            rng.random((len(batch), len(weights.hidden))) >= settings.dropout
        ) / np.float32(1 - settings.dropout)
        unique_ids, grads = compute_gradients(
            weights, ids[batch], labels[batch], dropout_mask
        )
        step_size = (
            settings.learning_rate * math.sqrt(1 - beta2**step) / (1 - beta1**step)
        )
        rows_to_update = (unique_ids, slice(None), slice(None))
        for param, m, v, rows, grad in zip(
            weights, first_moments, second_moments, rows_to_update, grads, strict=True
        ):
            m[rows] = new_m = beta1 * m[rows] + (1 - beta1) * grad
            v[rows] = new_v = beta2 * v[rows] + (1 - beta2) * grad**2
            param[rows] -= step_size * new_m / (np.sqrt(new_v) + _ADAM_EPSILON)
