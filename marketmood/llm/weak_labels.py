"""Weak supervision: fit a label model to heuristic votes with EM, then a hashed linear scorer to its posteriors."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from marketmood.llm.frames import lengths_to_offsets, concat_ranges

SOUND, FAULTY, ABSTAIN = 0, 1, 2

# Prior pseudo-counts for a labelling function's votes on SOUND and FAULTY documents. They also break the symmetry
# between classes in EM. A function that votes alone cannot be corroborated, so the prior strongly favours a low
# false positive rate.
_PRIOR_VOTES = np.array([[40.0, 0.05], [1.0, 3.0]])
_PRIOR_DOCUMENTS = np.array([4.0, 1.0])
_MAX_EM_STEPS = 500
_EM_TOLERANCE = 1e-7

TRAINING_PASSES = 2
MIN_TRAINING_SAMPLES_SEEN = 38_400
_BATCH_ROWS = 64
_LEARNING_RATE = 1.0
_SPARSITY = 1.0


class LabelModel(NamedTuple):
    """Class priors (``shares``) and a confusion matrix per labelling function (``habits[function, class, vote]``).

    Abstentions are ignored: they are correlated on short texts and would otherwise count as evidence for ``FAULTY``.
    """

    shares: np.ndarray
    habits: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, known_labels: np.ndarray, frequencies: np.ndarray
    ) -> LabelModel:
        """Estimate confusion matrices from the agreement between labelling functions (Dawid and Skene 1979).

        Each row of ``votes`` is a vote pattern, with its document count in ``frequencies`` and its class in
        ``known_labels`` (``ABSTAIN`` if unknown).
        """
        model = cls(
            _normalize_counts(_PRIOR_DOCUMENTS),
            _normalize_counts(np.tile(_PRIOR_VOTES, (votes.shape[1], 1, 1))),
        )
        one_hot_votes = np.eye(3, 2)[votes]
        for _ in range(_MAX_EM_STEPS):
            p_faulty = model.posterior(votes, known_labels)
            expected_counts = np.stack([1 - p_faulty, p_faulty]) * frequencies
            confusion_matrices = _normalize_counts(
                np.einsum("cp,plv->lcv", expected_counts, one_hot_votes) + _PRIOR_VOTES
            )
            max_delta = np.abs(confusion_matrices - model.habits).max()
            model = cls(
                _normalize_counts(expected_counts.sum(axis=1) + _PRIOR_DOCUMENTS),
                confusion_matrices,
            )
            if max_delta < _EM_TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray, known_labels: np.ndarray) -> np.ndarray:
        """Return the posterior probability of ``FAULTY`` for each row of votes."""
        log_likelihood_ratios = np.log(self.habits[:, FAULTY] / self.habits[:, SOUND])
        logits = np.log(self.shares[FAULTY] / self.shares[SOUND]) + (
            np.eye(3, 2)[votes] * log_likelihood_ratios
        ).sum(axis=(1, 2))
        return np.where(
            known_labels == ABSTAIN, _sigmoid(logits), known_labels == FAULTY
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labelling function, excluding abstentions."""
        return self.habits.diagonal(axis1=1, axis2=2) @ self.shares


class Features(NamedTuple):
    """A CSR matrix: row ``r`` spans ``bounds[r]:bounds[r + 1]`` of ``slots`` (feature indices) and ``values``."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> Features:
        """Select rows by index."""
        row_lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], row_lengths)
        return Features(
            self.slots[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(row_lengths),
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the logistic model's predicted probability for each row. Rows must be non-empty."""
        return _sigmoid(
            np.add.reduceat(
                weights[self.slots] * self.values, self.bounds[:-1], dtype=np.float64
            )
        )


def fit_scorer(
    features: Features,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    dropout: np.ndarray,
    passes: int = TRAINING_PASSES,
    least_visits: int = MIN_TRAINING_SAMPLES_SEEN,
) -> np.ndarray:
    """Fit sparse logistic regression weights to soft ``targets`` with FTRL-Proximal (McMahan et al. 2013).

    Training runs for at least ``passes`` shuffled epochs and until at least ``least_visits`` samples have been seen.
    Rows are weighted by ``sample_weights``.
    L1 regularization keeps a weight at 0 unless several rows support it, so the many rare words in a long text do not
    affect its score. ``dropout`` holds per-feature dropout probabilities (Wager, Wang and Liang 2013), so a rare
    feature is learned even if it always co-occurs with a common one.
    """
    linear_acc = np.zeros(len(dropout))
    squared_grad_acc = np.zeros(len(dropout))
    if len(targets) == 0:
        return linear_acc.astype(np.float32)
    sample_probs = sample_weights / sample_weights.sum()
    rng = np.random.default_rng(0)
    # Repeat heavily weighted rows within each epoch and split their weight across the repeats to avoid large updates.
    relative_weights = sample_weights / sample_weights.mean()
    repeats = np.ceil(relative_weights).astype(np.int64)
    passes = max(passes, math.ceil(least_visits / len(targets)))
    sample_order = rng.permuted(
        np.tile(np.repeat(np.arange(len(targets)), repeats), (passes, 1)), axis=1
    ).ravel()

    def compute_weights(
        feature_indices: np.ndarray | slice, samples_seen: float
    ) -> np.ndarray:
        thresholded = np.maximum(
            np.abs(linear_acc[feature_indices])
            - _SPARSITY * (1 + samples_seen * sample_probs.max()),
            0,
        )
        return (
            -np.sign(linear_acc[feature_indices])
            * thresholded
            * _LEARNING_RATE
            / (1 + np.sqrt(squared_grad_acc[feature_indices]))
        )

    samples_seen = 0.0
    for row_indices in np.split(
        sample_order, range(_BATCH_ROWS, len(sample_order), _BATCH_ROWS)
    ):
        batch = features.take(row_indices)
        batch = batch._replace(
            values=batch.values * (rng.random(len(batch.slots)) >= dropout[batch.slots])
        )
        feature_indices, inverse_indices = np.unique(batch.slots, return_inverse=True)
        weights = compute_weights(feature_indices, samples_seen)
        row_weights = relative_weights[row_indices] / repeats[row_indices]
        errors = row_weights * (
            batch._replace(slots=inverse_indices).probabilities(weights)
            - targets[row_indices]
        )
        gradient = np.bincount(
            inverse_indices, np.repeat(errors, np.diff(batch.bounds)) * batch.values
        )
        new_squared_grad_acc = squared_grad_acc[feature_indices] + gradient**2
        linear_acc[feature_indices] += (
            gradient
            - weights
            * (
                np.sqrt(new_squared_grad_acc)
                - np.sqrt(squared_grad_acc[feature_indices])
            )
            / _LEARNING_RATE
        )
        squared_grad_acc[feature_indices] = new_squared_grad_acc
        samples_seen += row_weights.sum()
    return compute_weights(slice(None), samples_seen).astype(np.float32)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
