"""Batched forward and backward algorithms for a hidden Markov model.

Both rescale at every step to avoid underflow on long sequences (Rabiner, 1989). Sequences are
sorted by descending length and processed in lockstep, so each step is one matrix product.
"""

from typing import NamedTuple

import numpy as np

from carbonloom.llm.tasks import sizes_to_offsets


class Markov(NamedTuple):
    """Initial, transition and emission tables of an HMM, as probabilities or expected counts."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def view(cls, flat: np.ndarray, num_states: int) -> "Markov":
        """Return the three tables as views into one flat array."""
        initial, transitions, emissions = np.split(
            flat, [num_states, num_states + num_states**2]
        )
        return cls(
            initial,
            transitions.reshape(num_states, num_states),
            emissions.reshape(num_states, -1),
        )


def _schedule_sequences(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the longest-first order, start offsets and number of active sequences per step."""
    order = np.argsort(-sizes, kind="stable")
    batch_sizes = len(sizes) - np.bincount(sizes).cumsum()[:-1]
    return order, sizes_to_offsets(sizes)[order], batch_sizes.tolist()


def log10_likelihoods(
    model: Markov, symbols: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
    order, starts, batch_sizes = _schedule_sequences(sizes)
    log_probs = np.zeros(len(sizes))
    predicted = np.repeat(model.initial[:, None], len(sizes), axis=1)
    for step, count in enumerate(batch_sizes):
        joint = (
            model.emissions.take(symbols[starts[:count] + step], axis=1)
            * predicted[:, :count]
        )
        scale = joint.sum(axis=0)
        log_probs[:count] += np.log10(scale)
        predicted = model.transitions.T @ (joint / scale)
    return log_probs[np.argsort(order)]


def add_expected_counts(
    model: Markov, symbols: np.ndarray, sizes: np.ndarray, counts: Markov
) -> None:
    """Add the expected initial, transition and emission counts to ``counts`` in place (E-step)."""
    _, starts, batch_sizes = _schedule_sequences(sizes)
    observations = []
    forward = []
    scaled_emissions = []
    predicted = np.repeat(model.initial[:, None], len(sizes), axis=1)
    for step, count in enumerate(batch_sizes):
        observations.append(symbols[starts[:count] + step].astype(np.intp))
        emission = model.emissions.take(observations[-1], axis=1)
        emission /= np.einsum("ij,ij->j", emission, predicted[:, :count])
        scaled_emissions.append(emission)
        forward.append(emission * predicted[:, :count])
        predicted = model.transitions.T @ forward[-1]

    # The backward pass updates ``forward`` in place to hold the posterior state probabilities.
    transition_weights = np.zeros_like(counts.transitions)
    next_message = scaled_emissions[-1]
    for alpha, emission in zip(forward[-2::-1], scaled_emissions[-2::-1]):
        count = next_message.shape[1]
        transition_weights += alpha[:, :count] @ next_message.T
        backward = model.transitions @ next_message
        alpha[:, :count] *= backward
        emission[:, :count] *= backward
        next_message = emission

    counts.initial[:] += forward[0].sum(axis=1)
    counts.transitions[:] += transition_weights * model.transitions
    observations = np.concatenate(observations)
    for state_counts, posteriors in zip(
        counts.emissions, np.concatenate(forward, axis=1)
    ):
        state_counts += np.bincount(observations, posteriors, len(state_counts))
