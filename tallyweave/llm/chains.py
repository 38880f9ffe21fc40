"""Batched forward-backward inference for linear-chain conditional random fields (Lafferty et al., 2001).

Chains are concatenated. Score arrays have one row per label and one column per word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_LANE_WORDS = 64
_CONVERGENCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Beliefs:
    """Forward-backward result. ``from_left`` and ``from_right`` are the forward and backward messages to each word."""

    potentials: np.ndarray
    transitions: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray
    opens_chain: np.ndarray

    def labels(self) -> np.ndarray:
        """Return the marginal probability of each label at each word, given its entire chain."""
        joint = self.from_left * self.potentials * self.from_right
        return joint / joint.sum(axis=0)

    def label_pairs(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_indices = np.flatnonzero(~self.opens_chain)
        forward = (self.from_left * self.potentials)[:, next_indices - 1]
        backward = (self.potentials * self.from_right)[:, next_indices]
        normalizer = (forward * (self.transitions @ backward)).sum(axis=0)
        return self.transitions * ((forward / normalizer) @ backward.T)


def forward_backward(
    word_scores: np.ndarray, transition_scores: np.ndarray, offsets: np.ndarray
) -> Beliefs:
    """Run forward-backward on chains delimited by ``offsets``. ``transition_scores[a, b]`` scores ``b`` after ``a``."""
    potentials = np.exp(word_scores - word_scores.max(axis=0))
    transitions = np.exp(transition_scores - transition_scores.max())
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = True
    forward_messages = _compute_messages(potentials, transitions.T, is_boundary[:-1])
    backward_messages = _compute_messages(
        potentials[:, ::-1], transitions, is_boundary[:0:-1]
    )[:, ::-1]
    return Beliefs(
        potentials, transitions, forward_messages, backward_messages, is_boundary[:-1]
    )


def decode_labels_in_chunks(
    score_fn: Callable[[int, int], np.ndarray],
    transition_scores: np.ndarray,
    offsets: np.ndarray,
    chunk_size: int,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield :meth:`Beliefs.labels` for each chunk of words, holding only one chunk in memory at a time.

    ``score_fn(start, stop)`` returns the scores for that range of words. The result is exact: where a chain crosses
    a chunk boundary, a message is passed in each direction and added to the scores of the receiving word.
    """
    forward_messages, backward_messages = {}, {}

    def compute_beliefs(start: int, stop: int) -> Beliefs:
        scores = score_fn(start, stop)
        scores[:, 0] += np.log(forward_messages.pop(start, 1.0))
        scores[:, -1] += np.log(backward_messages.get(stop, 1.0))
        return forward_backward(
            scores, transition_scores, offsets.clip(start, stop) - start
        )

    chunk_starts = range(0, offsets[-1], chunk_size)
    for start in reversed(chunk_starts):
        if (chain_end := offsets[np.searchsorted(offsets, start)]) > start:
            beliefs = compute_beliefs(start, min(start + chunk_size, chain_end))
            backward_messages[start] = beliefs.transitions @ (
                beliefs.potentials[:, 0] * beliefs.from_right[:, 0]
            )
            del beliefs
    for start in chunk_starts:
        stop = min(start + chunk_size, offsets[-1])
        marginals = compute_beliefs(start, stop).labels()
        if stop in backward_messages:
            forward_messages[stop] = (
                marginals[:, -1] / backward_messages[stop]
            ) @ np.exp(transition_scores - transition_scores.max())
        yield slice(start, stop), marginals


def _compute_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_chain_start: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized message to each word from the preceding words.

    Words are split into short lanes processed in lockstep, so a long text needs no more NumPy calls than a short
    one. Each lane starts from an initial guess and is recomputed until the message from the previous lane converges.
    """
    n_labels, n_words = potentials.shape
    n_lanes = -(-n_words // _LANE_WORDS)
    n_padding = n_lanes * _LANE_WORDS - n_words
    padded = np.pad(potentials, ((0, 0), (0, n_padding)), constant_values=1)
    step_potentials = np.ascontiguousarray(
        padded.reshape(n_labels, n_lanes, _LANE_WORDS).transpose(2, 0, 1)
    )
    reset_mask = np.pad(is_chain_start, (0, n_padding)).reshape(n_lanes, _LANE_WORDS).T

    messages = np.empty_like(step_potentials)
    lane_inputs = np.ones((n_labels, n_lanes + 1))
    active_lanes = np.arange(n_lanes)
    while len(active_lanes):
        message = lane_inputs.take(active_lanes, axis=1)
        step_messages = []
        for potential, reset in zip(
            step_potentials.take(active_lanes, axis=2),
            reset_mask.take(active_lanes, axis=1),
        ):
            step_messages.append(np.where(reset, 1.0, message))
            belief = step_messages[-1] * potential
            message = transitions @ (belief / belief.sum(axis=0))
        messages[:, :, active_lanes] = step_messages
        changed = (
            np.abs(message - lane_inputs[:, active_lanes + 1]).max(axis=0)
            > _CONVERGENCE_TOLERANCE
        )
        lane_inputs[:, active_lanes + 1] = message
        active_lanes = active_lanes[changed & (active_lanes + 1 < n_lanes)] + 1
    return messages.transpose(1, 2, 0).reshape(n_labels, n_lanes * _LANE_WORDS)[
        :, :n_words
    ]
