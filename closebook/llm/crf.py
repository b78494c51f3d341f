"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_BLOCK_POSITIONS = 128
_CONVERGENCE_TOLERANCE = 1e-10


class Features(NamedTuple):
    """Sparse binary features of `size` distinct words: word `owners[i]` has feature `ids[i]`."""

    owners: np.ndarray
    ids: np.ndarray
    size: int


def emission_scores(weights: np.ndarray, features: Features) -> np.ndarray:
    """Return each word's emission score for each label. `weights` has one row per label."""
    return np.stack(
        [
            np.bincount(features.owners, row[features.ids], features.size)
            for row in weights
        ],
        axis=1,
    )


def forward_backward(
    emissions: np.ndarray,
    words: np.ndarray,
    bounds: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal label probabilities at each position and the expected transition counts.

    `words` holds row indices into `emissions`, and `bounds` holds the offsets that split it into sequences.
    """
    is_boundary = np.zeros(len(words) + 1, bool)
    is_boundary[bounds] = True
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))[words]
    transition_potentials = np.exp(transitions)
    forward = _forward_messages(potentials, is_boundary[:-1], transition_potentials)
    backward = _forward_messages(
        potentials[::-1], is_boundary[:0:-1], transition_potentials.T
    )[::-1]
    weighted_beta = potentials * backward
    ones = np.ones(len(transition_potentials))
    weighted_beta /= ((forward * weighted_beta) @ ones)[:, None]
    alpha = forward * potentials
    alpha *= (~is_boundary[1:] / (alpha @ ones))[:, None]
    return forward * weighted_beta, transition_potentials * (
        alpha[:-1].T @ weighted_beta[1:]
    )


def likelihood_gradient(
    features: Features,
    words: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    parameters: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gradient for labelled sequences. Gradients are additive across batches of sequences.

    `parameters` has one row per label: its transition scores to each label, followed by its feature weights.
    """
    transitions, weights = np.hsplit(parameters, [len(parameters)])
    one_hot = np.eye(len(weights))[labels]
    non_start_positions = np.delete(np.arange(len(words) + 1), bounds)
    marginals, expected_transitions = forward_backward(
        emission_scores(weights, features), words, bounds, transitions
    )
    word_errors = (
        np.bincount(words, errors, features.size) for errors in (one_hot - marginals).T
    )
    weight_gradients = [
        np.bincount(features.ids, errors[features.owners], weights.shape[1])
        for errors in word_errors
    ]
    return np.hstack(
        [
            one_hot[non_start_positions - 1].T @ one_hot[non_start_positions]
            - expected_transitions,
            weight_gradients,
        ]
    )


def fit_crf(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    labels: int,
    num_features: int,
    passes: int,
) -> list:
    """Fit transition scores and feature weights using AdaGrad on the log-likelihood with a Gaussian prior."""
    parameters = np.zeros((labels, labels + num_features))
    squared_gradient_sum = np.ones_like(parameters)
    learning_rates = np.repeat([0.5, 0.1], [labels, num_features])
    for _ in range(passes):
        gradient = gradient_fn(parameters) - parameters
        squared_gradient_sum += gradient**2
        parameters = parameters + learning_rates * gradient / np.sqrt(
            squared_gradient_sum
        )
    return np.hsplit(parameters, [labels])


def _forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from all earlier positions in its sequence.

    Positions are split into blocks processed in lockstep, so one long text costs no more than many short ones. A block
    is recomputed whenever its incoming message changes. This converges quickly because the influence of earlier
    positions decays along the chain.
    """
    num_positions, num_labels = potentials.shape
    padding = -num_positions % _BLOCK_POSITIONS
    blocks = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1).reshape(
        -1, _BLOCK_POSITIONS, num_labels
    )
    reset_masks = np.pad(is_start, (0, padding)).reshape(-1, _BLOCK_POSITIONS)
    messages = np.empty_like(blocks)
    incoming = np.ones((len(blocks) + 1, num_labels))
    stale_blocks = np.arange(len(blocks))
    while len(stale_blocks):
        steps = np.ascontiguousarray(blocks[stale_blocks].transpose(1, 2, 0))
        message = incoming[stale_blocks].T
        for step, reset_mask in zip(steps, reset_masks[stale_blocks].T):
            message[:, reset_mask] = 1
            belief = message * step
            step[:] = message
            message = transition_potentials.T @ (belief / belief.sum(axis=0))
        messages[stale_blocks] = steps.transpose(2, 0, 1)
        changed = (
            np.abs(incoming[stale_blocks + 1] / message.T - 1) > _CONVERGENCE_TOLERANCE
        ).any(axis=1)
        incoming[stale_blocks + 1] = message.T
        stale_blocks = stale_blocks[changed & (stale_blocks + 1 < len(blocks))] + 1
    return messages.reshape(-1, num_labels)[:num_positions]
