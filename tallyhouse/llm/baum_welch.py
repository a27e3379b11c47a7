"""Hidden Markov model over integer symbols, using Rabiner's scaled forward-backward algorithm on batched sequences."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhouse.llm.ragged import Ragged, slice_by_size

# Batch size in symbols. Sequences of similar length are batched together; a longer sequence gets its own batch.
SYMBOLS_AT_ONCE = 400_000


@dataclass(frozen=True)
class HiddenMarkov:
    start: np.ndarray
    # One row per source state.
    transitions: np.ndarray
    # One row per symbol and one column per state.
    emissions: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, emission_prior: np.ndarray
    ) -> "HiddenMarkov":
        """Run the M-step, adding ``emission_prior`` pseudo-counts to every state to avoid zero probabilities."""
        n_states = counts.shape[1]
        state_probs = counts[: 1 + n_states] + 0.1
        emissions = counts[1 + n_states :] + emission_prior[:, None]
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        return cls(state_probs[0], state_probs[1:], emissions / emissions.sum(axis=0))

    @property
    def counts_shape(self) -> tuple[int, int]:
        """Shape of the vertically stacked start, transition and emission counts."""
        n_symbols, n_states = self.emissions.shape
        return 1 + n_states + n_symbols, n_states

    def log10_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        result = np.zeros(len(sequences))
        for indices, steps in _iter_time_major_batches(sequences):
            _, scales = self._forward(steps)
            result[indices] = np.bincount(steps.places, np.log10(scales), len(indices))
        return result

    def expected_counts(self, sequences: Ragged) -> np.ndarray:
        """Run the E-step. The returned counts are additive across sequences."""
        counts = np.zeros(self.counts_shape)
        n_states = len(self.start)
        for _, steps in _iter_time_major_batches(sequences):
            posterior, scales = self._forward(steps)
            counts[1 : 1 + n_states] += self._backward(steps, posterior, scales)
            counts[0] += posterior[: steps.bounds[1]].sum(axis=0)
            for state in range(n_states):
                counts[1 + n_states :, state] += np.bincount(
                    steps.values, posterior[:, state], len(self.emissions)
                )
        return counts

    def _forward(self, steps: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's filtered state distribution and its probability given the preceding symbols."""
        alpha = self.emissions[steps.values]
        scales = np.empty((len(steps.values), 1))
        predicted = self.start[None]
        ones = np.ones((len(self.start), 1))
        for start, end in pairwise(steps.bounds.tolist()):
            alpha_t = alpha[start:end]
            alpha_t *= predicted[: end - start]
            alpha_t /= np.dot(alpha_t, ones, out=scales[start:end])
            predicted = alpha_t.dot(self.transitions)
        return alpha, scales[:, 0]

    def _backward(
        self, steps: Ragged, posterior: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        """Condition ``posterior`` on the full sequences in place and return the expected transition counts."""
        transition_sums = np.zeros_like(self.transitions)
        transposed = self.transitions.T.copy()
        evidence, scales = posterior[:0], scales[:, None]
        for end, start in pairwise(reversed(steps.bounds.tolist())):
            active_posterior = posterior[start : start + len(evidence)]
            beta = evidence.dot(transposed)
            transition_sums += active_posterior.T.dot(evidence)
            active_posterior *= beta
            evidence = self.emissions.take(steps.values[start:end], axis=0)
            evidence /= scales[start:end]
            evidence[: len(beta)] *= beta
        return transition_sums * self.transitions


def _iter_time_major_batches(sequences: Ragged) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield ``(indices, batch)`` for non-empty sequences, longest first. Row ``t`` holds symbol ``t`` of each."""
    longest_first = np.argsort(-sequences.sizes, kind="stable")[
        : np.count_nonzero(sequences.sizes)
    ]
    for batch_slice in slice_by_size(sequences.sizes[longest_first], SYMBOLS_AT_ONCE):
        batch = sequences.take(longest_first[batch_slice])
        steps = Ragged.of_sizes(
            np.empty(len(batch.values), np.int64), np.bincount(batch.places)
        )
        steps.values[steps.bounds[batch.places] + batch.owners] = batch.values
        yield longest_first[batch_slice], steps
