"""Vectorised byte-pair encoding (BPE) merges for many words stored in one flat symbol array.

The output is aligned with the input: each token is stored at the position of its first character,
and its remaining positions are set to ``ABSORBED``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

import numpy as np

from docviews.llm.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    slice_by_size,
    ranges,
)

ABSORBED = -1

# A word needs one round per merge, so long words are processed in overlapping windows.
STRIDE, OVERLAP = 48, 16

# Number of symbols per batch, chosen to keep the working arrays in the CPU cache.
PORTION = 1 << 16


class BpeMerger:
    """Repeatedly merges the highest-scoring pair, taking the leftmost on ties, until no merge applies.

    ``merges`` maps each symbol pair to its merged symbol, and ``scores`` holds each merged symbol's score.
    """

    def __init__(self, merges: Mapping[tuple[int, int], int], scores: Sequence[float]):
        pairs = sorted(merges)
        self.no_join = len(scores)
        self.keys = np.array(
            [left << 32 | right for left, right in pairs] + [np.iinfo(np.int64).max]
        )
        self.joined = np.array([*map(merges.get, pairs), self.no_join], np.int32)
        # Store ranks in the upper 32 bits, so the minimum of rank + position selects the leftmost best pair.
        self.ranks = (
            np.unique([*np.negative(scores), np.inf], return_inverse=True)[1] << 32
        )

    def __call__(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokenize non-empty words of the given sizes. Runs in linear time, even for very long words."""
        n_windows = np.maximum(-((OVERLAP - sizes) // STRIDE), 1)
        word_indices = list_parent_indices(n_windows)
        offsets = STRIDE * ranges(np.zeros_like(n_windows), n_windows)
        word_starts = sizes_to_offsets(sizes)[word_indices]
        lengths = np.minimum(sizes[word_indices] - offsets, STRIDE + OVERLAP)

        @lru_cache(1024)
        def merge_window(window: bytes) -> np.ndarray:
            window_symbols = np.frombuffer(window, symbols.dtype)
            return self._rounds(window_symbols, np.array([len(window_symbols)]))

        tokens = np.empty_like(symbols)
        for batch in slice_by_size(lengths, PORTION):
            positions = ranges(word_starts[batch] + offsets[batch], lengths[batch])
            bounds = sizes_to_offsets(lengths[batch])
            merged = self._rounds(symbols[positions], lengths[batch])
            is_first_window = offsets[batch] == 0
            in_first_window = np.repeat(is_first_window, lengths[batch])
            tokens[positions[in_first_window]] = merged[in_first_window]
            for i in np.flatnonzero(~is_first_window):
                word_slice, window = (
                    slice(word_starts[batch][i], None),
                    merged[bounds[i] : bounds[i + 1]],
                )
                _splice_window(
                    symbols[word_slice],
                    tokens[word_slice],
                    offsets[batch][i],
                    window,
                    merge_window,
                )
        return tokens

    def _rounds(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merge each word's best pair per round, dropping absorbed symbols and finished words from the working arrays."""
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        candidates = self._join(symbols, np.roll(symbols, -1))
        candidates[np.cumsum(sizes) - 1] = self.no_join
        while len(sizes):
            bounds = sizes_to_offsets(sizes)
            best = np.minimum.reduceat(
                self.ranks[candidates] + np.arange(len(candidates)), bounds[:-1]
            )
            is_active = best < self.ranks[self.no_join]
            indices = best[is_active] & 0xFFFFFFFF
            (
                tokens[positions[indices]],
                tokens[positions[indices + 1]],
                candidates[indices],
            ) = (candidates[indices], ABSORBED, self.no_join)

            with_left = indices[indices > bounds[:-1][is_active]]
            with_right = indices[indices + 2 < bounds[1:][is_active]]
            candidates[with_left - 1] = self._join(
                tokens[positions[with_left - 1]], tokens[positions[with_left]]
            )
            candidates[with_right] = self._join(
                tokens[positions[with_right]], tokens[positions[with_right + 2]]
            )

            keep_mask = np.repeat(is_active, sizes)
            keep_mask[indices + 1] = False
            candidates = candidates[keep_mask]
            positions = positions[keep_mask]
            sizes = sizes[is_active] - 1
        return tokens

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = self.keys.searchsorted(keys)
        return np.where(self.keys[indices] == keys, self.joined[indices], self.no_join)


def _splice_window(
    symbols: np.ndarray,
    tokens: np.ndarray,
    start: int,
    window: np.ndarray,
    merge: Callable[[bytes], np.ndarray],
) -> None:
    """Splice the merged window at ``start`` into a word's tokens, which are exact up to ``start + OVERLAP``.

    A token sequence is a valid BPE result if and only if every adjacent pair is, so two results can be
    spliced at any shared token. If they share none, as when the window is misaligned within a run of
    one repeated letter, the window is merged again starting from the previous token.
    """
    overlap_stop = start + OVERLAP
    stop = start + len(window)
    while True:
        overlap = window[: overlap_stop - start]
        matches = np.flatnonzero(
            (overlap == tokens[start:overlap_stop]) & (overlap != ABSORBED)
        )
        if len(matches) or start == 0:
            splice_offset = matches[0] if len(matches) else 0
            tokens[start + splice_offset : stop] = window[splice_offset:]
            return
        start = next(
            position
            for position in range(start - 1, -1, -1)
            if tokens[position] != ABSORBED
        )
        window = merge(symbols[start:stop].tobytes())
