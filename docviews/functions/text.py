"""Text analysis chain that converts English and Russian text into search terms.

Tokenize, lowercase, drop English stop words, stem English, strip possessives, drop Russian
stop words, stem Russian. The chain is a single SQL expression, so it needs no shuffle or Python UDF,
frequent words cannot cause skew, and documents and queries are always analyzed the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from docviews.functions import english, russian, word_breaks
from docviews.functions.literals import quoted, quoted_list

# Letters, numbers and underscores, with single apostrophes or dots between them.
TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:['’.][\p{L}\p{N}_]++)*+"


def pattern_words(text: str) -> str:
    """Extract all substrings that match ``TOKEN_PATTERN``."""
    return f"regexp_extract_all({text}, {quoted(TOKEN_PATTERN)}, 0)"


# Available tokenizers. Only "unicode" segments text written without spaces or preserves emoji.
TOKENIZERS = {"pattern": pattern_words, "unicode": word_breaks.words}
DEFAULT_TOKENIZER = "pattern"


def tokens(text: str, tokenizer: str = DEFAULT_TOKENIZER) -> str:
    """Split text into lowercase tokens, preserving order.

    Tokenization runs first because lowercasing can add combining marks, which would split tokens.
    """
    return f"transform({TOKENIZERS[tokenizer](text)}, t -> lower(t))"


def is_stop_word(token: str) -> str:
    """Check whether a token is an English or Russian stop word."""
    return f"{token} IN ({quoted_list(english.STOP_WORDS + russian.STOP_WORDS)})"


def tokens_to_terms(token_array: str) -> str:
    """Convert an array of tokens to search terms. Stop words become null to preserve positions."""
    stages = [
        f"""CASE WHEN t IN ({quoted_list(english.STOP_WORDS)}) THEN NULL
            WHEN length(t) < 3 THEN t ELSE {_apply_english_pass("t", *english.INFLECTION_PASS)} END""",
        _apply_english_pass("t", *english.DERIVATION_PASS),
        _apply_english_pass("t", *english.FINAL_PASS),
        f"""CASE WHEN substring(t, -1) < 'а' THEN t
            WHEN t NOT IN ({quoted_list(russian.STOP_WORDS)})
            THEN reverse(regexp_extract(reverse(t), {quoted(russian.REVERSED_ENDINGS + "(.*)")})) END""",
    ]
    for stage in stages:
        token_array = f"transform({token_array}, t -> {stage})"
    return token_array


def terms(text: str, tokenizer: str = DEFAULT_TOKENIZER) -> str:
    """Return the search terms in token order, with nulls in place of stop words."""
    return tokens_to_terms(tokens(text, tokenizer))


def distinct_terms(text: str, tokenizer: str = DEFAULT_TOKENIZER) -> str:
    """Return the distinct non-null search terms in the text."""
    return f"array_distinct(array_compact({terms(text, tokenizer)}))"


def _apply_english_pass(
    word: str, endings: Sequence[str], rules: Iterable[tuple[str, str]]
) -> str:
    has_ending = f"substring({word}, -{len(endings[0])}) IN ({quoted_list(endings)})"
    return f"IF({has_ending}, {_apply_rewrites(word, rules)}, {word})"


def _apply_rewrites(word: str, rules: Iterable[tuple[str, str]]) -> str:
    for pattern, replacement in rules:
        word = f"regexp_replace({word}, {quoted(pattern)}, {quoted(replacement)})"
    return word
