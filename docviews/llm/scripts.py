"""Word segmentation based on Unicode scripts."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from docviews.llm.arrays import sizes_to_offsets, find_run_starts, runs

# Unicode scripts that get their own code. Letters from any other script map to OTHER_SCRIPT.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul Hebrew Hiragana "
    "Kannada Katakana Khmer Lao Latin Malayalam Mongolian Myanmar Oriya Sinhala Tamil Telugu Thaana Thai Tibetan"
).split()

NO_LETTER, MARK, OTHER_SCRIPT = 0, 1, 2
N_SCRIPT_CODES = OTHER_SCRIPT + 1 + len(SCRIPTS)


@dataclass(frozen=True)
class WordBatch:
    """The words in a block of texts. The words of text ``n`` are the slice ``bounds[n]:bounds[n + 1]``."""

    spellings: pa.DictionaryArray
    scripts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def script_ranges() -> list[tuple[int, int, int]]:
    """Return ``(start, end, code)`` code point ranges. Later ranges override earlier ones."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    patterns = [
        r"\p{M}+",
        r"\p{L}+",
        *(rf"(?V1)[\p{{Script={script}}}&&\p{{L}}]+" for script in SCRIPTS),
    ]
    return [
        (*m.span(), code)
        for code, pattern in enumerate(patterns, MARK)
        for m in regex.finditer(pattern, all_chars)
    ]


def split_into_windows(
    texts: pa.Array, window_size: int
) -> Iterator[list[tuple[int, pa.Array]]]:
    """Group short texts into shared windows, and split long texts into windows of about ``window_size`` characters.

    Each window is paired with its offset in the text. Words are never split across windows.
    """
    lengths = pc.binary_length(texts).to_numpy()
    for group in runs(
        sizes_to_offsets(lengths)[:-1] // window_size, np.cumsum(lengths > window_size)
    ):
        if lengths[group.start] <= window_size:
            yield [(0, texts[group])]
            continue
        text, offsets = str(texts[group.start].as_buffer(), "utf-8", "replace"), [0]
        while separator := regex.search(
            r"[^\p{L}\p{M}]", text, pos=offsets[-1] + window_size
        ):
            offsets.append(separator.start())
        yield [
            (start, pa.array([text[start:stop]]))
            for start, stop in itertools.pairwise([*offsets, len(text)])
        ]


class WordSplitter:
    """Splits texts into runs of same-script letters and their combining marks. Spellings are lower-case UTF-32."""

    def __init__(self, ranges: list[tuple[int, int, int]]):
        self.codes = np.zeros(sys.maxunicode + 1, np.uint8)
        for start, end, code in ranges:
            self.codes[start:end] = code

    def __call__(self, texts: pa.Array) -> WordBatch:
        strings = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        text_starts = sizes_to_offsets([len(text) + 1 for text in strings])
        # Replace the dotted capital I first: it would lower-case to two code points and shift the offsets.
        joined = " ".join(strings).replace("İ", "i").lower()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        codes = self.codes.take(code_points)
        if (codes == MARK).any():
            codes = codes[
                np.maximum.accumulate(np.where(codes == MARK, 0, np.arange(len(codes))))
            ]

        starts = find_run_starts(codes)
        is_word = codes[starts] > MARK
        starts, sizes = starts[is_word], np.diff(starts, append=len(codes))[is_word]
        buffers = [
            None,
            pa.py_buffer(code_points.itemsize * sizes_to_offsets(sizes)),
            pa.py_buffer(code_points[codes > MARK]),
        ]
        spellings = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_starts)
        return WordBatch(
            spellings,
            codes[starts],
            starts - np.repeat(text_starts[:-1], np.diff(bounds)),
            sizes,
            bounds,
        )
