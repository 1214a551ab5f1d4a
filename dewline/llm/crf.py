"""A linear-chain conditional random field over hashed features, vectorised across sequences."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from dewline.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_SEQUENCES_PER_STEP = 128


@dataclass(frozen=True)
class Features:
    """Sparse features: ``numbers`` holds the flattened feature IDs and ``counts`` the number per item (at least one)."""

    numbers: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with feature-by-label emission ``weights`` and label-to-label ``transitions`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        shape: tuple[int, int],
        features: Features,
        labels: np.ndarray,
        lengths: np.ndarray,
        max_steps: int = 400,
    ) -> Self:
        """Maximise the likelihood of ``labels`` with mini-batch AdaGrad, sampling sequences with a fixed seed."""
        model = cls(np.zeros(shape), np.zeros((shape[1], shape[1])))
        sum_sq_grads = cls(np.ones_like(model.weights), np.ones_like(model.transitions))
        item_offsets = lengths_to_offsets(lengths)
        feature_offsets = lengths_to_offsets(features.counts)
        rng = np.random.default_rng(0)
        for _ in range(min(max_steps, 10 * len(lengths))):
            sampled_indices = rng.choice(
                len(lengths), min(len(lengths), _SEQUENCES_PER_STEP), replace=False
            )
            item_indices = concat_ranges(
                item_offsets[sampled_indices], lengths[sampled_indices]
            )
            counts = features.counts[item_indices]
            batch = Features(
                features.numbers[concat_ranges(feature_offsets[item_indices], counts)],
                counts,
            )
            active_features, weight_grad, transition_grad = model.gradient(
                batch, labels[item_indices], lengths[sampled_indices]
            )
            sum_sq_grads.weights[active_features] += weight_grad**2
            sum_sq_grads.transitions[:] += transition_grad**2
            model.weights[active_features] += (
                0.2 * weight_grad / np.sqrt(sum_sq_grads.weights[active_features])
            )
            model.transitions[:] += (
                0.5 * transition_grad / np.sqrt(sum_sq_grads.transitions)
            )
        return model

    def emissions(self, features: Features) -> np.ndarray:
        """Compute the emission potential of each item and label, scaled to a maximum of 1 per item."""
        scores = np.add.reduceat(
            self.weights.take(features.numbers, axis=0),
            lengths_to_offsets(features.counts)[:-1],
        )
        return np.exp(scores - scores.max(axis=1, keepdims=True))

    def marginals(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-item label marginals and expected transition counts with the forward-backward algorithm.

        Items are packed in time-major order, longest sequence first, so that each step advances all sequences.
        """
        transition_potentials = np.exp(self.transitions)
        ones = np.ones_like(self.transitions)
        timesteps = concat_ranges(0, lengths)
        step_offsets = lengths_to_offsets(np.bincount(timesteps))
        packed_indices = step_offsets[timesteps] + np.repeat(
            np.argsort(np.argsort(-lengths, kind="stable")), lengths
        )
        forward = np.empty_like(emissions)
        forward[packed_indices] = emissions
        backward, step_offsets = forward.copy(), step_offsets.tolist()
        step_slices = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(step_offsets, step_offsets[1:], step_offsets[2:])
        ]
        # ``incoming`` is the message from the previous item. ``forward`` and ``backward`` include the item's own emission.
        incoming = np.ones_like(forward)
        prev_forward = np.zeros_like(forward)
        for prev, curr in step_slices:
            prev_forward[curr] = forward[prev] / (forward[prev] @ ones)
            incoming[curr] = prev_forward[curr] @ transition_potentials
            forward[curr] *= incoming[curr]
        for prev, curr in reversed(step_slices):
            backward[prev] *= (
                backward[curr] @ transition_potentials.T / (backward[curr] @ ones)
            )
        backward /= (incoming * backward) @ ones
        return (incoming * backward).take(
            packed_indices, axis=0
        ), transition_potentials * (prev_forward.T @ backward)

    def gradient(
        self, features: Features, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradient as observed minus expected counts.

        Return the active feature IDs, the gradient of their weights, and the gradient of the transitions.
        """
        marginals, expected = self.marginals(self.emissions(features), lengths)
        residuals = (np.eye(len(expected))[labels] - marginals)[
            parent_indices(features.counts)
        ]
        active_features, inverse = np.unique(features.numbers, return_inverse=True)
        successor_indices = np.flatnonzero(concat_ranges(0, lengths))
        observed = np.zeros_like(expected)
        np.add.at(
            observed, (labels[successor_indices - 1], labels[successor_indices]), 1
        )
        return (
            active_features,
            np.stack([np.bincount(inverse, column) for column in residuals.T], axis=1),
            observed - expected,
        )
