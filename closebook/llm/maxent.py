"""A hashed maximum-entropy model with a class-factored softmax (Goodman, 2001; Mikolov et al., ASRU 2011).

The outputs are the leaves of a class tree, and an output's probability is the product of one softmax per class on its
path from the root. Every active feature selects one hashed slot of the weight table for each of those softmaxes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from closebook.llm.arrays import concat_ranges, mix64

# Backward token offsets for each feature template: a bigram, a trigram and two skip-grams.
TEMPLATES = ((1,), (1, 2), (2,), (3,))
_BATCH_TOKENS = 2048


class ClassLayout(NamedTuple):
    """A class tree with `depth` levels and `width` children per class.

    The root's first child is output 0, shared by all rare words. The second holds the most frequent words, the third
    holds the next `width` times as many one level deeper, and so on, so frequent words need fewer softmax evaluations.
    """

    width: int = 8
    depth: int = 4

    @property
    def outputs(self) -> int:
        """The number of leaves, including unused ones."""
        return self.width**self.depth

    def outputs_by_rank(self) -> np.ndarray:
        """Return the output indices dedicated to individual words, in descending order of word frequency."""
        span = self.outputs // self.width
        strides = (max(span // self.width**child, 1) for child in range(1, self.width))
        return np.concatenate(
            [
                child * span + np.arange(0, span, stride)
                for child, stride in enumerate(strides, 1)
            ]
        )

    def unigram_biases(self, masses: np.ndarray) -> list[np.ndarray]:
        """Return fixed logits per level and class, such that zero weights predict outputs in proportion to `masses`."""
        level_masses = (
            masses.reshape(self.width**level, self.width, -1).sum(axis=2)
            for level in range(self.depth)
        )
        clipped = (np.maximum(mass, 1e-20) for mass in level_masses)
        return [
            np.log(mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)
            for mass in clipped
        ]


def context_features(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash 32-bit word codes into one feature per template and position. Contexts never cross text boundaries."""
    positions = concat_ranges(np.zeros(len(bounds) - 1, np.int64), np.diff(bounds))
    features = np.empty((len(TEMPLATES), len(codes)), np.int64)
    for index, offsets in enumerate(TEMPLATES):
        features[index] = index << 32
        for offset in offsets:
            features[index] = mix64(
                features[index]
                ^ np.where(positions >= offset, np.roll(codes, offset), 0)
            )
    return features


def log10_probabilities(
    weights: np.ndarray, biases: list, outputs: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return each output's log10 probability given its context. `weights` has a row per slot and a column per child."""
    log_probs = np.zeros(len(outputs))
    for token_indices, _, probs, target_indices in _softmaxes(
        weights, biases, outputs, features
    ):
        log_probs[token_indices] += np.log10(probs.take(target_indices))
    return log_probs


def add_gradient(
    gradient: np.ndarray,
    slot_counts: np.ndarray,
    weights: np.ndarray,
    biases: list,
    outputs: np.ndarray,
    features: np.ndarray,
) -> None:
    """Accumulate the log-likelihood gradient into `gradient` and slot usage counts into `slot_counts`, in place."""
    # `ufunc.at` is fast only on flat arrays, and twice as fast when pairs of floats are viewed as complex numbers.
    view_dtype = np.float32 if weights.shape[1] % 2 else np.complex64
    grad_view = gradient.view(view_dtype)
    col_offsets = np.tile(np.arange(grad_view.shape[1]), _BATCH_TOKENS)
    for _, slots, probs, target_indices in _softmaxes(
        weights, biases, outputs, features
    ):
        probs.ravel()[target_indices] -= 1
        np.add.at(slot_counts, slots.ravel(), slot_counts.dtype.type(1))
        for template_slots in slots:
            row_starts = np.repeat(
                template_slots * grad_view.shape[1], grad_view.shape[1]
            )
            np.subtract.at(
                grad_view.ravel(),
                row_starts + col_offsets[: len(row_starts)],
                probs.view(view_dtype).ravel(),
            )


def _softmaxes(
    weights: np.ndarray, biases: list, outputs: np.ndarray, features: np.ndarray
) -> Iterator[tuple]:
    """Yield token indices, slots, child probabilities and flat target indices for each batch at each tree level."""
    n_slots, width = weights.shape
    for level, class_biases in enumerate(biases):
        nodes = outputs // width ** (len(biases) - 1 - level)
        # Skip outputs that are alone in their class, since their conditional probability is 1.
        active_indices = np.flatnonzero(class_biases.take(nodes) < 0)
        for start in range(0, len(active_indices), _BATCH_TOKENS):
            token_indices = active_indices[start : start + _BATCH_TOKENS]
            classes = nodes[token_indices] // width
            slots = (
                features.take(token_indices, axis=1) + (classes + width**level)
            ) & (n_slots - 1)
            logits = class_biases.take(classes, axis=0)
            for template_slots in slots:
                logits += weights.take(template_slots, axis=0)
            probs = np.exp(np.clip(logits, -60, 20, out=logits), out=logits)
            probs /= probs @ np.ones((width, width), np.float32)
            yield token_indices, slots, probs, (
                np.arange(len(token_indices)) - classes
            ) * width + nodes[token_indices]
