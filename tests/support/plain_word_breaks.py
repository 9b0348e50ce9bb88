"""Reference word segmentation that applies the UAX #29 rules at each position, using ``regex`` Unicode properties."""

from __future__ import annotations

import itertools
from functools import cache

import regex

LETTERS = {"ALetter", "Hebrew_Letter"}
QUOTES = {"MidNumLet", "Single_Quote"}
LINE_ENDS = {"CR", "LF", "Newline"}
ALPHANUMERIC = LETTERS | {"Numeric"}
IGNORED = {"Extend", "Format", "ZWJ"}
OTHER_WORD_BREAK_CLASSES = "Double_Quote ExtendNumLet Katakana MidLetter MidNum Other Regional_Indicator WSegSpace".split()

_is_pictograph = regex.compile(r"\p{Extended_Pictographic}").match
_is_unspaced_script = regex.compile(
    r"(?=[\p{L}\p{M}])[\p{sc=Thai}\p{sc=Lao}\p{sc=Khmer}\p{sc=Myanmar}]"
).match
_has_word_character = regex.compile(
    r"[\p{L}\p{Nd}\p{Extended_Pictographic}\p{WB=Regional_Indicator}]"
).search


@cache
def kind_of(character: str) -> str:
    break_classes = [
        *ALPHANUMERIC,
        *QUOTES,
        *LINE_ENDS,
        *IGNORED,
        *OTHER_WORD_BREAK_CLASSES,
    ]
    return next(
        break_class
        for break_class in break_classes
        if regex.match(rf"\p{{WB={break_class}}}", character)
    )


def _is_boundary(text: str, pos: int) -> bool:
    left, right = text[pos - 1], text[pos]
    if {kind_of(left), kind_of(right)} & LINE_ENDS:
        return True
    if kind_of(right) in IGNORED or kind_of(left) == kind_of(right) == "WSegSpace":
        return False
    if (kind_of(left) == "ZWJ" and _is_pictograph(right)) or (
        _is_unspaced_script(left) and _is_unspaced_script(right)
    ):
        return False

    def skip_ignored(indices: range):
        return (text[i] for i in indices if kind_of(text[i]) not in IGNORED)

    preceding = skip_ignored(range(pos - 1, -1, -1))
    following = skip_ignored(range(pos + 1, len(text)))
    left = next(preceding, "\n")
    a, b, c, d = map(
        kind_of, (next(preceding, "\n"), left, right, next(following, "\n"))
    )
    if b == c == "Regional_Indicator":
        return (
            len(
                list(
                    itertools.takewhile(
                        lambda char: kind_of(char) == c,
                        skip_ignored(range(pos - 1, -1, -1)),
                    )
                )
            )
            % 2
            == 0
        )
    for before, middle, after in ((a, b, c), (b, c, d)):
        if (
            ({before, after} <= LETTERS and middle in QUOTES | {"MidLetter"})
            or (before == after == "Numeric" and middle in QUOTES | {"MidNum"})
            or (before == after == "Hebrew_Letter" and middle == "Double_Quote")
        ):
            return False
    return not (
        {b, c} <= ALPHANUMERIC | {"ExtendNumLet"}
        or {b, c} <= {"Katakana", "ExtendNumLet"}
        or (b, c) == ("Hebrew_Letter", "Single_Quote")
        or (_is_unspaced_script(left) and _is_unspaced_script(right))
    )


def words(text: str | None) -> list[str]:
    text = text or ""
    boundaries = [
        0,
        *(pos for pos in range(1, len(text)) if _is_boundary(text, pos)),
        len(text),
    ]
    segments = filter(
        _has_word_character,
        (text[start:end] for start, end in itertools.pairwise(boundaries)),
    )
    return [
        segment[start : start + 255]
        for segment in segments
        for start in range(0, len(segment), 255)
    ]
