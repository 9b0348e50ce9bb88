"""Vectorised XXH64 hashing of words, computed from text bytes without allocating a string per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from docviews.llm.arrays import runs
from docviews.llm.texts import flatten_to_bytes

# XXH64 processes inputs of at least this size in stripes. Such words are rare, so they fall back to xxhash.
STRIPE_BYTES = 32

P1 = 0x9E3779B185EBCA87
P2 = 0xC2B2AE3D27D4EB4F
P3 = 0x165667B19E3779F9
P4 = 0x85EBCA77C2B2AE63
P5 = 0x27D4EB2F165667C5


def split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of unsigned word hashes and the word count per text."""
    data, text_offsets = flatten_to_bytes(texts)
    starts, ends = _word_spans(data, text_offsets)
    lengths = np.minimum(ends - starts, STRIPE_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    hashes = np.empty(len(starts), np.uint64)
    for indices in map(order.__getitem__, runs(lengths[order])):
        if (length := int(lengths[indices[0]])) < STRIPE_BYTES:
            hashes[indices] = _hash_short_words(data, starts[indices], length)
        else:
            spans = map(slice, starts[indices].tolist(), ends[indices].tolist())
            hashes[indices] = np.fromiter(
                map(xxhash.xxh64_intdigest, map(data.data.__getitem__, spans)),
                np.uint64,
            )
    return hashes, np.diff(starts.searchsorted(text_offsets))


def _word_spans(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_short_words(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash words of equal length together, consuming 8-byte lanes, then a 4-byte lane, then single bytes."""

    def read_lane(offset: int, width: int) -> np.ndarray:
        strided_view = np.ndarray(
            len(data) - offset - width + 1, f"<u{width}", data, offset, (1,)
        )
        return strided_view[starts].astype(np.uint64, copy=False)

    hashes = np.full(len(starts), P5 + length, np.uint64)
    for offset in range(0, length - 7, 8):
        hashes = (
            _rotate_left(hashes ^ _rotate_left(read_lane(offset, 8) * P2, 31) * P1, 27)
            * P1
            + P4
        )
    if length & 4:
        hashes = _rotate_left(hashes ^ read_lane(length & ~7, 4) * P1, 23) * P2 + P3
    for offset in range(length & ~3, length):
        hashes = _rotate_left(hashes ^ read_lane(offset, 1) * P5, 11) * P1
    hashes = (hashes ^ hashes >> 33) * P2
    hashes = (hashes ^ hashes >> 29) * P3
    return hashes ^ hashes >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
