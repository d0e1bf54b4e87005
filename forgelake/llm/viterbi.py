"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

_LANE_STEPS = 128


def viterbi_decode(
    scores: np.ndarray, is_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the label per step that maximises each sequence's total score, minus ``penalty`` per label switch.

    ``scores`` is an integer array of shape (labels, steps). ``is_start`` marks the first step of each sequence. Ties
    are broken by keeping the current label, then by choosing the lowest label.
    """
    steps = np.arange(len(is_start), dtype=np.int32)
    relative_scores = _forward_pass(
        scores, np.where(is_start, 0, -penalty).astype(scores.dtype)
    )
    # The step at which the best path to each label started or last switched labels.
    backpointers = np.maximum.accumulate(
        (is_start | np.roll(relative_scores < -penalty, 1, axis=1)) * steps, axis=1
    )

    run_labels = np.full(len(is_start), -1)
    run_ends = np.flatnonzero(np.roll(is_start, -1))
    while len(run_ends):
        best_labels = relative_scores[:, run_ends].argmax(axis=0)
        run_starts = backpointers[best_labels, run_ends]
        run_labels[run_starts] = best_labels
        run_ends = run_starts[~is_start[run_starts]] - 1
    run_offsets = np.flatnonzero(run_labels >= 0)
    return np.repeat(
        run_labels[run_offsets], np.diff(run_offsets, append=len(is_start))
    )


def _forward_pass(scores: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Compute the best path score for each label and step, relative to the best score at that step.

    Steps are split into fixed-size lanes that are vectorised together, so a long sequence needs no more iterations than
    a short one. Each lane starts from an estimated state and is recomputed until that equals the previous lane's final
    state. A path never trails by more than the penalty, so the initial state soon stops mattering and lanes typically
    converge in two or three passes.
    """
    num_labels, num_steps = scores.shape
    padding = -num_steps % _LANE_STEPS
    emissions = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(num_labels, -1, _LANE_STEPS)
        .transpose(2, 0, 1)
        .copy()
    )
    floors = np.pad(floors, (0, padding)).reshape(-1, _LANE_STEPS).T.copy()

    relative_scores = np.empty_like(emissions)
    initial_states = np.zeros_like(emissions[0])
    stale_lanes = np.arange(emissions.shape[2])
    while len(stale_lanes):
        lane_scores = emissions.take(stale_lanes, axis=2)
        state = initial_states[:, stale_lanes]
        for step_scores, floor in zip(lane_scores, floors.take(stale_lanes, axis=1)):
            step_scores += np.maximum(state, floor)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        relative_scores[:, :, stale_lanes] = lane_scores
        updated_states = np.pad(relative_scores[-1, :, :-1], ((0, 0), (1, 0)))
        stale_lanes = np.flatnonzero((updated_states != initial_states).any(axis=0))
        initial_states = updated_states
    return relative_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_steps]
