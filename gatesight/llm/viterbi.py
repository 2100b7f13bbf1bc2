"""Exact batched Viterbi decoding with a constant switching penalty.

Sequences are concatenated and split into fixed-length lanes for vectorized processing, so one long
sequence costs no more than many short ones. Each lane starts from guessed initial scores and is
recomputed until they match the final scores of the previous lane. The penalty bounds the score gap
to the best path, so a lane converges within a few steps of a wrong guess.
"""

import numpy as np

LANE_STEPS = 128


def decode_best_runs(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's best path, run-length encoded as (start steps, states).

    `scores` has shape (steps, states). `is_sequence_start` flags the first step of each sequence.
    """
    num_steps = len(scores)
    if not num_steps:
        return np.zeros(0, np.intp), np.zeros(0, np.intp)
    score_gaps = _compute_score_gaps(scores, is_sequence_start, penalty)
    best_states = score_gaps.argmax(0)

    # After these steps, a state's optimal predecessor is the best-scoring state rather than itself.
    is_switch = (score_gaps <= -penalty) | np.append(is_sequence_start[1:], True)
    switch_steps = np.where(is_switch, np.arange(num_steps, dtype=np.int32), -1)
    last_switch = np.maximum.accumulate(switch_steps, axis=1)
    run_ends, step = [], num_steps - 1
    while step >= 0:
        run_ends.append(step)
        step = last_switch[best_states[step], step - 1] if step else -1
    run_ends = np.array(run_ends[::-1], np.intp)
    return np.append(0, run_ends[:-1] + 1), best_states[run_ends]


def _compute_score_gaps(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each state's path score relative to the best at each step, clipped at `-penalty`."""
    num_steps, num_states = scores.shape
    padding = -num_steps % LANE_STEPS
    lane_scores = np.pad(scores, [(0, padding), (0, 0)]).reshape(
        -1, LANE_STEPS, num_states
    )
    lane_scores = np.ascontiguousarray(lane_scores.transpose(1, 2, 0))
    is_continuation = np.pad(~is_sequence_start, (0, padding)).reshape(-1, LANE_STEPS).T
    score_gaps = np.empty_like(lane_scores)
    initial_gaps = np.zeros_like(lane_scores[0])
    stale_indices = np.arange(lane_scores.shape[2])
    while len(stale_indices):
        gaps = initial_gaps[:, stale_indices]
        lanes = lane_scores.take(stale_indices, 2)
        for step_scores, carry_mask in zip(
            lanes, is_continuation.take(stale_indices, 1)
        ):
            step_scores += gaps * carry_mask
            gaps = np.maximum(
                step_scores - step_scores.max(0), -penalty, out=step_scores
            )
        score_gaps[:, :, stale_indices] = lanes
        prev_lane_gaps = np.roll(score_gaps[-1], 1, axis=1) * is_continuation[0]
        stale_indices = np.flatnonzero((prev_lane_gaps != initial_gaps).any(0))
        initial_gaps = prev_lane_gaps
    return score_gaps.transpose(1, 2, 0).reshape(num_states, -1)[:, :num_steps]
