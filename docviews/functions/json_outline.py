"""Preprocess JSON text to fit within the limits of Spark's parser.

The parser fails on nesting over 1,000 levels, numbers over 1,000 digits, keys over 50,000
characters and very large inputs. Each step here handles one limit and runs only if the input may
exceed it. No step makes valid JSON invalid or vice versa, or changes the type of a value within
``LAYER_DEPTH`` levels of the root.
"""

from __future__ import annotations

from docviews.functions.arrays import let
from docviews.functions.literals import quoted

# Any JSON text up to this many bytes fits the size limits of a VARIANT and its strings.
MAX_SAFE_VARIANT_SIZE = 16_000_000

# Inputs up to this many bytes cannot exceed the nesting depth or number length limits.
SURE_TO_PARSE = 900

# Approximate truncation lengths, in characters, for strings in oversized inputs and for all keys.
MAX_STRING_LENGTH = 4096
KEY_CHARACTERS = 20_000

LAYER_DEPTH = 64

_WHITESPACE = r"[ \t\r\n]*+"
_PLAIN = r'[^"\\\x00-\x1f]'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING_CONTENT = f"(?:{_PLAIN}++|{_ESCAPE})*+"
_NUMBER = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?\z"

# Also matches malformed and unterminated strings, so patterns built on it never skip characters.
_ANY_STRING = r'"(?:[^"\\]++|\\(?s:.)?)*+"?'


def is_oversized(text: str) -> str:
    """Check whether the text may be too large for a VARIANT."""
    return f"octet_length({text}) > {MAX_SAFE_VARIANT_SIZE}"


def outline(text: str) -> str:
    """Return a struct of JSON strings, ``top`` and ``below``, both valid if and only if the input is.

    ``top`` is the input with overly nested arrays and objects replaced by empty ones. ``below`` is
    an array of the extracted values, each split in the same way.
    """
    truncated = f"""CASE WHEN {is_oversized(text)} THEN {_truncate_strings(text)}
        WHEN octet_length({text}) > {KEY_CHARACTERS} THEN {_truncate_keys(text)} ELSE {text} END"""
    has_long_number = rf"octet_length(short) > {SURE_TO_PARSE} AND short RLIKE r'\d{{{SURE_TO_PARSE // 3}}}'"
    rounded = let(
        truncated,
        "short",
        f"IF({has_long_number}, {_round_long_numbers('short')}, short)",
    )
    may_exceed_depth = rf"octet_length(plain) > {SURE_TO_PARSE} AND regexp_count(plain, r'[\[{{]') > {SURE_TO_PARSE}"
    return let(
        rounded,
        "plain",
        f"IF({may_exceed_depth}, {_split_by_depth('plain')}, named_struct('top', plain, 'below', '[]'))",
    )


def _truncate_strings(text: str) -> str:
    """Truncate long strings and keep at most three consecutive strings in an array."""
    next_string = f'{_WHITESPACE},{_WHITESPACE}"{_STRING_CONTENT}"'
    sequence_pattern = (
        f'("{_STRING_CONTENT}"(?:{next_string}){{0,2}}+)(?:{next_string})*+'
    )
    string_pattern = (
        f'("(?:{_PLAIN}|{_ESCAPE}){{0,{MAX_STRING_LENGTH}}}+){_STRING_CONTENT}"'
    )
    return f"""regexp_replace(regexp_replace({text}, {quoted(sequence_pattern)}, '$1'), {quoted(string_pattern)}, '$1"')"""


def _truncate_keys(text: str) -> str:
    key_pattern = f'("(?:{_PLAIN}|{_ESCAPE}){{0,{KEY_CHARACTERS}}}+){_STRING_CONTENT}(?="{_WHITESPACE}:)'
    return f"""regexp_replace({text}, {quoted(f'(?:{key_pattern}|("{_STRING_CONTENT}))"')}, '$1$2"')"""


def _round_long_numbers(text: str) -> str:
    """Round long numbers to the nearest double, since parsing would keep no more precision anyway."""
    token_pattern = quoted(rf'{_ANY_STRING}|[-+.\deE]++|[^-+.\deE"]++')
    is_long_number = (
        f"length(piece) >= {SURE_TO_PARSE // 3} AND piece RLIKE {quoted(_NUMBER)}"
    )
    rounded = f"IF({is_long_number}, replace(string(double(piece)), 'Infinity', '1e999'), piece)"
    return f"array_join(transform(regexp_extract_all({text}, {token_pattern}, 0), piece -> {rounded}), '')"


def _split_by_depth(text: str) -> str:
    """Split the text before each bracket and sort the segments into layers of ``LAYER_DEPTH`` levels.

    No stack is needed: if the ``n``-th opening bracket has index ``place`` among all brackets, then
    ``place - n`` closing brackets precede it, which gives its depth. Closing brackets work the same way.
    """
    segment_pattern = quoted(rf'[\[\]{{}}](?:{_ANY_STRING}|[^\[\]{{}}"]++)*+')
    index_lambda = "(text, place) -> named_struct('place', place, 'bracket', left(text, 1), 'text', text)"

    def build_parts(
        brackets: str, outer_depth: str, inner_text: str, outer_text: str
    ) -> str:
        template = f"named_struct('layer', greatest(depth, 0) DIV {LAYER_DEPTH} - {{}}, 'place', s.place, 'text', {{}})"
        split = (
            f"array({template.format(0, inner_text)}, {template.format(1, outer_text)})"
        )
        unsplit = f"array({template.format(0, 's.text')})"
        segment_parts = let(
            outer_depth,
            "depth",
            f"IF(depth > 0 AND depth % {LAYER_DEPTH} = 0, {split}, {unsplit})",
        )
        return f"flatten(transform(filter(stretches, s -> contains('{brackets}', s.bracket)), (s, n) -> {segment_parts}))"

    opening = build_parts(
        "[{",
        "2 * n - s.place",
        "concat(',', s.text)",
        "IF(s.bracket = '[', '[]', '{}')",
    )
    closing = build_parts("]}", "s.place - 2 * n - 1", "s.bracket", "substr(s.text, 2)")
    top, below = (
        f"array_join(filter(parts, p -> p.layer {op} 0).text, '')" for op in "=>"
    )
    prefix = rf"regexp_extract({text}, r'\A[^\[\]{{}}]*+', 0)"
    layers = f"named_struct('top', concat({prefix}, {top}), 'below', concat('[0', {below}, ']'))"
    sorted_layers = let(f"sort_array(concat({opening}, {closing}))", "parts", layers)
    return let(
        f"transform(regexp_extract_all({text}, {segment_pattern}, 0), {index_lambda})",
        "stretches",
        sorted_layers,
    )
