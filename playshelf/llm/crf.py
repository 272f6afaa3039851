"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Clip each word's label scores to within this gap of the maximum, so that products of emissions don't underflow.
_MAX_SCORE_GAP = 50


class Chains(NamedTuple):
    """A batch of concatenated word sequences.

    `words` holds vocabulary indices, and `is_first` marks the start of each sequence. The features
    of vocabulary word w are `features[offsets[w]:offsets[w + 1]]`; every word has at least one.
    """

    words: np.ndarray
    is_first: np.ndarray
    features: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with emission weights by (label, feature) and transition scores by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: Chains,
        labels: np.ndarray,
        n_labels: int,
        n_features: int,
        n_steps: int = 30,
        l2: float = 1.0,
    ) -> ChainCrf:
        """Maximise the L2-regularised log-likelihood with AdaGrad. The gradient is observed minus expected counts."""
        active_features, features = np.unique(chains.features, return_inverse=True)
        chains, feature_counts = chains._replace(features=features), np.diff(
            chains.offsets
        )
        crf = cls(
            np.zeros((n_labels, len(active_features))), np.zeros((n_labels, n_labels))
        )
        sum_sq_grads = cls(np.ones_like(crf.weights), np.ones_like(crf.transitions))
        one_hot = np.eye(n_labels)[labels]
        non_first = np.flatnonzero(~chains.is_first)
        for _ in range(n_steps):
            forward, emissions, backward = crf._forward_backward(chains)
            errors = (one_hot - _normalize_rows(forward * emissions * backward)).T
            word_errors = (
                np.bincount(chains.words, error, len(feature_counts))
                for error in errors
            )
            weight_grad = np.array(
                [
                    np.bincount(features, np.repeat(error, feature_counts))
                    for error in word_errors
                ]
            )

            exp_trans = np.exp(crf.transitions)
            left = (forward * emissions)[non_first - 1]
            right = (emissions * backward)[non_first]
            expected_counts = exp_trans * (
                left.T @ (right / (left @ exp_trans * right).sum(axis=1, keepdims=True))
            )
            transition_grad = (
                one_hot[non_first - 1].T @ one_hot[non_first] - expected_counts
            )
            _adagrad_step(
                crf.weights,
                weight_grad - l2 * crf.weights,
                sum_sq_grads.weights,
                rate=0.15,
            )
            _adagrad_step(
                crf.transitions,
                transition_grad - l2 * crf.transitions,
                sum_sq_grads.transitions,
                rate=1.5,
            )
        weights = np.zeros((n_labels, n_features), np.float32)
        weights[:, active_features] = crf.weights
        return cls(weights, crf.transitions)

    def posteriors(self, chains: Chains) -> np.ndarray:
        """Return each word's marginal label probabilities given its whole sequence."""
        forward, emissions, backward = self._forward_backward(chains)
        return _normalize_rows(forward * emissions * backward)

    def _forward_backward(
        self, chains: Chains
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the forward messages, emission potentials and backward messages for each word."""
        scores = np.array(
            [
                np.add.reduceat(row.take(chains.features), chains.offsets[:-1])
                for row in self.weights
            ]
        )
        emissions = np.exp(
            np.maximum(scores - scores.max(axis=0), -_MAX_SCORE_GAP), dtype=np.float64
        )
        emissions = emissions.T.take(chains.words, axis=0)
        exp_trans = np.exp(self.transitions)
        forward = _forward_messages(
            emissions, exp_trans, np.append(chains.is_first[1:], True)
        )
        return (
            forward,
            emissions,
            _forward_messages(emissions[::-1], exp_trans.T, chains.is_first[::-1])[
                ::-1
            ],
        )


def _forward_messages(
    emissions: np.ndarray, exp_trans: np.ndarray, is_last: np.ndarray
) -> np.ndarray:
    """Compute exact forward messages for n words in about 3 * sqrt(n) vectorised steps, for any sequence lengths.

    The words are split into blocks that are processed in parallel. A first pass computes the transfer
    matrix that each block applies to its incoming message. Chaining these gives each block's initial
    state, and a second pass records the messages.
    """
    n_words, n_labels = emissions.shape
    n_steps = math.isqrt(n_words) // 2 + 1
    padding = -n_words % n_steps
    emissions = np.pad(emissions, ((0, padding), (0, 0)), constant_values=1).reshape(
        -1, n_steps, n_labels
    )
    emissions = np.ascontiguousarray(emissions.transpose(1, 2, 0))
    is_last = np.pad(is_last, (0, padding)).reshape(-1, n_steps).T
    n_blocks = emissions.shape[2]

    def advance(state: np.ndarray, step: int) -> np.ndarray:
        state = exp_trans.T @ (state * emissions[step])
        state[:, :, is_last[step]] = 1
        return state / state.sum(axis=(0, 1))

    transfer_matrices = np.eye(n_labels)[:, :, None]
    for step in range(n_steps):
        transfer_matrices = advance(transfer_matrices, step)
    state = np.ones((1, n_labels, n_blocks))
    for block in range(n_blocks - 1):
        state[:, :, block + 1] = _normalize_rows(
            state[:, :, block] @ transfer_matrices[:, :, block]
        )
    messages = np.empty_like(emissions)
    for step in range(n_steps):
        messages[step], state = state[0], advance(state, step)
    return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_words]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))


def _adagrad_step(
    params: np.ndarray, gradient: np.ndarray, sum_sq_grads: np.ndarray, rate: float
) -> None:
    sum_sq_grads += gradient**2
    params += rate * gradient / np.sqrt(sum_sq_grads)
