"""Viterbi decoding of sequences with a constant penalty for switching labels.

The recurrence is sequential. To vectorize one long sequence as efficiently as many short ones, parallel
*lanes* start from a guessed state every few hundred items and advance in lockstep. Each lane continues
into the next lane's range and overwrites it until the two converge, which takes only a few items wherever
the scores favour some label (Maleki et al., "Parallelizing Dynamic Programming through Rank
Convergence", 2014). Scores are integers, so both the convergence check and the result are exact.
"""

import numpy as np

LANE_LENGTH = 256


def decode_spans(
    scores: np.ndarray,
    offsets: np.ndarray,
    penalty: int,
    lane_length: int = LANE_LENGTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and labels of the spans that maximize the sum of ``scores`` minus switch penalties.

    ``scores`` has one row per item and one column per label, and sequence ``i`` starts at ``offsets[i]``.
    Spans never cross sequence boundaries. Ties are broken by the longer last span, then the lower label.
    """
    n_items = len(scores)
    is_sequence_start = np.zeros(n_items, bool)
    is_sequence_start[offsets[offsets < n_items]] = True
    margins = _compute_margins(
        scores,
        np.where(is_sequence_start, 0, -penalty).astype(scores.dtype),
        lane_length,
    )

    best_labels = margins.argmax(axis=1)
    positions = np.arange(n_items)
    span_starts = np.zeros(n_items, np.int64)
    for label in np.flatnonzero(np.bincount(best_labels)):
        is_span_start = is_sequence_start | (np.roll(margins[:, label], 1) < -penalty)
        np.copyto(
            span_starts,
            np.maximum.accumulate(positions * is_span_start),
            where=best_labels == label,
        )
    span_offsets = [n_items]
    while span_offsets[-1]:
        span_offsets.append(span_starts[span_offsets[-1] - 1])
    span_offsets = np.array(span_offsets[::-1])
    return span_offsets, best_labels[span_offsets[1:] - 1]


def _compute_margins(
    scores: np.ndarray, min_margins: np.ndarray, lane_length: int
) -> np.ndarray:
    """Return the score of the best path ending at each item and label, relative to that item's best label."""
    margins = np.ones_like(scores)
    positions = np.arange(0, len(scores), lane_length)
    states = np.zeros((len(positions), scores.shape[1]), scores.dtype)
    while len(positions):
        states = np.maximum(states, min_margins[positions, None]) + scores.take(
            positions, axis=0
        )
        states -= states.max(axis=1, keepdims=True)
        is_active = (states != margins.take(positions, axis=0)).any(axis=1) & (
            positions + 1 < len(scores)
        )
        margins[positions] = states
        positions = positions[is_active] + 1
        states = states.compress(is_active, axis=0)
    return margins
