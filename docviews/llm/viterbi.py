"""Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np


def best_spans(
    scores: np.ndarray, penalty: int, window_size: int = 1024, last: int | None = None
) -> tuple[list[int], list[int]]:
    """Return the start step and label of each span on the Viterbi path through integer ``scores[label, step]``.

    If ``last`` is given, the path is constrained to end in that label.
    """
    totals, gain = _forward_pass(scores, penalty, window_size)
    starts, labels, step = [], [], scores.shape[1] - 1
    while step >= 0:
        labels.append(
            int((totals[:, step] + gain[:, step]).argmax())
            if labels or last is None
            else last
        )
        starts.append(int(gain[labels[-1]].searchsorted(gain[labels[-1], step])))
        step = starts[-1] - 1
    return starts[::-1], labels[::-1]


def final_scores(
    scores: np.ndarray, penalty: int, window_size: int = 1024
) -> np.ndarray:
    """Return the best path score ending in each label. Pass these as the first step to continue a sequence."""
    totals, gain = _forward_pass(scores, penalty, window_size)
    return totals[:, -1] + gain[:, -1]


def _forward_pass(
    scores: np.ndarray, penalty: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the Viterbi forward pass and return the cumulative scores and gains.

    The score of the best path ending in a label is the label's cumulative score plus its *gain*: the
    largest improvement from switching over from the best path at any earlier step. The recurrence is
    therefore a running maximum, vectorised over a window of steps with one pass per label switch.
    """
    totals = np.cumsum(scores, axis=1)
    gain = np.zeros_like(totals)
    best_scores = totals.max(axis=0)
    for start in range(1, len(best_scores), window_size):
        steps = slice(start, min(start + window_size, len(best_scores)))
        prev_steps = slice(steps.start - 1, steps.stop - 1)
        initial_gain = gain[:, start - 1, None]
        best_scores[steps] = (totals[:, steps] + initial_gain).max(axis=0)
        while True:
            candidate_gain = np.maximum(
                best_scores[prev_steps] - penalty - totals[:, prev_steps], initial_gain
            )
            gain[:, steps] = np.maximum.accumulate(candidate_gain, axis=1)
            updated_scores = (totals[:, steps] + gain[:, steps]).max(axis=0)
            if (updated_scores == best_scores[steps]).all():
                break
            best_scores[steps] = updated_scores
    return totals, gain
