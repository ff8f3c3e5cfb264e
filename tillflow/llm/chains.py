"""The scaled forward-backward algorithm, vectorized over a batch of sequences."""

from itertools import pairwise

import numpy as np

from tillflow.llm.arrays import lengths_to_offsets, concat_ranges


class TimeMajorLayout:
    """Packs variable-length sequences in time-major order: all items at step 0, then step 1, etc.

    Within a time step, sequences are sorted by descending length, so each recursion step is one
    matrix product over contiguous rows. `slots[i]` is the time-major index of the item at
    sequence-major index `i`.
    """

    def __init__(self, lengths: np.ndarray):
        self.widths = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        offsets = lengths_to_offsets(self.widths)
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        self.slots = offsets[concat_ranges(0, lengths)] + np.repeat(rank, lengths)
        self.steps = list(pairwise(offsets.tolist()))

    def lay_out(self, items: np.ndarray) -> np.ndarray:
        """Reorder items from sequence-major to time-major order."""
        time_major = np.empty_like(items)
        time_major[self.slots] = items
        return time_major

    def forward(
        self, initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return each item's filtered state probabilities and scale.

        `emissions` holds one weight per item and state, in time-major order. The product of a
        sequence's scale factors is its total weight over all paths.
        """
        alpha = emissions.copy()
        scales = np.empty((len(emissions), 1), emissions.dtype)
        ones = np.ones((len(initial), 1), emissions.dtype)
        predicted = initial[None, :]
        for start, end in self.steps:
            step = alpha[start:end]
            step *= predicted[: end - start]
            step /= np.dot(step, ones, out=scales[start:end])
            predicted = np.dot(step, transitions)
        return alpha, scales

    def marginals(
        self, initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's posterior state probabilities and the expected transition counts."""
        state_probs, scales = self.forward(initial, transitions, emissions)
        messages = emissions / scales
        beta = np.ones_like(emissions)
        transitions_t = transitions.T.copy()
        for (start, end), (prev_start, _) in pairwise(reversed(self.steps)):
            step = messages[start:end]
            step *= beta[start:end]
            np.dot(step, transitions_t, out=beta[prev_start : prev_start + end - start])
        batch_size = self.widths[0]
        prev_indices = np.arange(batch_size, len(emissions)) - np.repeat(
            self.widths[:-1], self.widths[1:]
        )
        transition_counts = transitions * (
            state_probs.take(prev_indices, axis=0).T @ messages[batch_size:]
        )
        state_probs *= beta
        return state_probs, transition_counts
