"""Scaled forward-backward algorithm for a hidden Markov model, vectorized over a batch of sequences.

Sequences are processed in parallel, one position per time step. When the batch is too narrow, long sequences are
split into chunks, which are batched like short sequences. Each chunk starts from the exact state distribution
computed from the transfer matrices of its neighbors, so chunking does not affect the results.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from roadrisk.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

CHUNK_LENGTH = 1024
# Transfer matrices cost more than they save once the average batch width without chunking reaches this value.
_MIN_BATCH_WIDTH = 32

# Time steps between rescalings. Even emission probabilities of 1e-30 do not underflow within this interval.
_RESCALE_INTERVAL = 8
_SUM_BATCH_SIZE = 1 << 12


class Parameters(NamedTuple):
    """Initial state, transition and emission parameters, as probabilities or expected counts."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def normalized(self) -> "Parameters":
        """Normalize counts to probabilities."""
        return Parameters(
            *(counts / counts.sum(axis=-1, keepdims=True) for counts in self)
        )


def log10_likelihoods(
    model: Parameters,
    symbols: np.ndarray,
    offsets: np.ndarray,
    chunk_length: int | None = None,
) -> np.ndarray:
    """Return the log10 likelihood of each sequence, summed over all state paths. Sequences must be non-empty."""
    chunks = _SequenceChunks(model, symbols, offsets, chunk_length, both_ways=False)
    alpha, log10_scales = chunks.forward()
    return np.bincount(
        chunks.sequence,
        log10_scales + np.log10(alpha[chunks.last].sum(axis=1)),
        len(offsets) - 1,
    )


def expected_counts(
    model: Parameters,
    symbols: np.ndarray,
    offsets: np.ndarray,
    chunk_length: int | None = None,
) -> Parameters:
    """Compute the expected initial state, transition and emission counts (the Baum-Welch E-step)."""
    chunks = _SequenceChunks(model, symbols, offsets, chunk_length, both_ways=True)
    # Each step's forward probabilities are overwritten in place with its posteriors after use.
    posterior, _ = chunks.forward()
    transitions_t = model.transitions.T.copy()
    final_alpha = posterior[chunks.last]
    # Both passes share scale factors, so normalizing posteriors at the end of a chunk normalizes every step.
    beta = chunks.after @ transitions_t
    scale = 1 / (final_alpha * beta).sum(axis=1, keepdims=True)
    beta *= scale
    transition_sums = (final_alpha * scale)[chunks.continued].T @ chunks.after[
        chunks.continued
    ]
    weighted_beta = beta[:0]
    for alpha, emission_probs in zip(
        reversed(chunks.by_step(posterior)), reversed(chunks.steps)
    ):
        transition_sums += alpha[: len(weighted_beta)].T.dot(weighted_beta)
        weighted_beta.dot(transitions_t, out=beta[: len(weighted_beta)])
        active_beta = beta[: len(alpha)]
        alpha *= active_beta
        weighted_beta = emission_probs * active_beta
    return Parameters(
        posterior[np.flatnonzero(chunks.number == 0)].sum(axis=0),
        transition_sums * model.transitions,
        _sum_rows_by_group(posterior, chunks.symbols, model.emissions.shape[1]).T,
    )


def _sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows in each of ``num_groups`` groups."""
    # View pairs of floats as complex numbers to update two sums per operation.
    rows = rows if rows.shape[1] % 2 else rows.view(complex)
    width = rows.shape[1]
    totals = np.zeros(num_groups * width, rows.dtype)
    columns = np.tile(np.arange(width), _SUM_BATCH_SIZE)
    for start in range(0, len(rows), _SUM_BATCH_SIZE):
        flat_indices = (group_ids[start : start + _SUM_BATCH_SIZE] * width).repeat(
            width
        )
        flat_indices += columns[: len(flat_indices)]
        np.add.at(totals, flat_indices, rows[start : start + _SUM_BATCH_SIZE].ravel())
    return totals.reshape(num_groups, width).view(float)


class _SequenceChunks:
    """A batch of sequence chunks, sorted by descending length so the active chunks at any step form a prefix.

    ``before`` holds each chunk's initial state distribution given all preceding symbols. With ``both_ways``,
    ``after`` is proportional to the probability of all subsequent symbols given the state following the chunk.
    ``symbols`` is in time-major order, ``last`` indexes each chunk's final symbol, and ``steps`` holds the emission
    probabilities. Probability arrays have one column per state, so each symbol's and step's values are contiguous.
    """

    def __init__(
        self,
        model: Parameters,
        symbols: np.ndarray,
        offsets: np.ndarray,
        chunk_length: int | None,
        both_ways: bool,
    ):
        max_length = np.diff(offsets).max()
        chunk_length = chunk_length or (
            max_length
            if max_length * _MIN_BATCH_WIDTH <= len(symbols)
            else CHUNK_LENGTH
        )
        self._transitions = np.ascontiguousarray(model.transitions)
        counts = -(-np.diff(offsets) // chunk_length)
        sequence_idx = parent_indices(counts)
        chunk_idx = concat_ranges(0, counts)
        starts = offsets[sequence_idx] + chunk_idx * chunk_length
        lengths = np.minimum(offsets[sequence_idx + 1] - starts, chunk_length)
        order = np.argsort(-lengths, kind="stable")
        self.sequence = sequence_idx[order]
        self.number = chunk_idx[order]
        starts = starts[order]
        self.continued = self.number + 1 < counts[self.sequence]
        batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        self._step_bounds = lengths_to_offsets(batch_sizes)
        self.last = self._step_bounds[lengths[order] - 1] + np.arange(len(order))
        self.symbols = symbols[
            starts[concat_ranges(0, batch_sizes)] + parent_indices(batch_sizes)
        ].astype(np.intp)
        self.steps = self.by_step(model.emissions.T.take(self.symbols, axis=0))

        self.before = np.tile(model.initial, (len(order), 1))
        self.after = np.ones_like(self.before)
        transfer = self._transfer_matrices(
            np.flatnonzero(counts[self.sequence] > 1 if both_ways else self.continued)
        )
        inverse_order = np.argsort(order)
        neighbors = [
            (inverse_order[chunk - 1], inverse_order[chunk])
            for chunk in np.flatnonzero(chunk_idx)
        ]
        for prev_chunk, next_chunk in neighbors:
            forward_probs = self.before[prev_chunk] @ transfer[prev_chunk]
            self.before[next_chunk] = forward_probs / forward_probs.sum()
        for prev_chunk, next_chunk in reversed(neighbors) if both_ways else ():
            backward_probs = transfer[next_chunk] @ self.after[next_chunk]
            self.after[prev_chunk] = backward_probs / backward_probs.sum()

    def by_step(self, rows: np.ndarray) -> list[np.ndarray]:
        """Split an array with one row per symbol into one view per time step."""
        return [rows[start:end] for start, end in pairwise(self._step_bounds.tolist())]

    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the scaled forward probabilities and the log10 of each chunk's cumulative scale factor.

        Also divides ``steps`` in place by the same scale factors.
        """
        alphas = np.empty((len(self.symbols), len(self._transitions)))
        predicted = self.before
        log10_scales = np.zeros(len(self.before))
        for t, (alpha, emission_probs) in enumerate(
            zip(self.by_step(alphas), self.steps)
        ):
            np.multiply(emission_probs, predicted[: len(emission_probs)], out=alpha)
            if t % _RESCALE_INTERVAL == 0:
                scale = alpha.sum(axis=1, keepdims=True)
                alpha /= scale
                emission_probs /= scale
                log10_scales[: len(emission_probs)] += np.log10(scale[:, 0])
            predicted = alpha.dot(self._transitions)
        return alphas, log10_scales

    def _transfer_matrices(self, chunk_ids: np.ndarray) -> dict[int, np.ndarray]:
        """Compute P(chunk symbols, next state | first state) for each chunk, up to a scale factor."""
        num_states = len(self._transitions)
        transitions_t = self._transitions.T.copy()
        # Axes are (next state, first state, chunk), so one matrix product advances all chunks.
        active = matrices = np.repeat(
            np.eye(num_states)[:, :, None], len(chunk_ids), axis=2
        )
        for t, emission_probs in enumerate(self.steps if len(chunk_ids) else ()):
            num_active = chunk_ids.searchsorted(len(emission_probs))
            if num_active < active.shape[2]:
                matrices[:, :, num_active : active.shape[2]] = active[:, :, num_active:]
                active = active[:, :, :num_active].copy()
            active_emissions = emission_probs.take(
                chunk_ids[:num_active], axis=0
            ).T.copy()
            if t % _RESCALE_INTERVAL == 0:
                active_emissions /= active.sum(axis=(0, 1))
            active *= active_emissions[:, None]
            active = transitions_t.dot(active.reshape(num_states, -1)).reshape(
                active.shape
            )
        matrices[:, :, : active.shape[2]] = active
        return dict(zip(chunk_ids, matrices.T))
