"""Spark SQL expressions that generate surrogates preserving an entity's kind, gender, script and format.

The expressions read the entity from the ``kind``, ``canonical`` and ``style`` columns, and its mention from ``value``.
"""

from __future__ import annotations

import hmac
import itertools
import string
from collections.abc import Callable, Mapping

from docviews.functions.literals import quoted, quoted_list
from docviews.llm.entities import (
    BIRTH_DATE,
    DATE_FORMATS,
    NAME,
    STREET_PARTICLES,
    STREET_WORDS,
    luhn_sum,
)
from docviews.llm.expressions import let
from docviews.llm.name_words import HAN_GIVEN, HAN_SURNAMES, NamePools

# Consonants and vowels used to generate words in each script.
LETTERS_BY_SCRIPT = {
    "Armenian": ("բգդզլկհմնպսվտր", "աեիո"),
    "Cyrillic": ("бвгдзклмнпрстфхш", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αειου"),
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
}

# Gendered surname suffixes in Russian, Polish, Czech, Icelandic and Greek, which surrogates preserve.
GENDERED_ENDINGS = (
    "ов ова ев ева ин ина ский ская ski ska ová son dóttir ος ου ης".split()
)

# (female, male) suffixes for generated given names, by script.
GIVEN_ENDINGS = {
    "Armenian": ("ուհի", "են"),
    "Cyrillic": ("ина", "имир"),
    "Greek": ("ίνα", "ος"),
    "Latin": ("ina", "ert"),
}

# After this many collisions, numbers fall back to their reserved surrogate and variable-length values are lengthened.
FORMAT_PRESERVING_ATTEMPTS = 8

# Lower bound and size of the range of numbers formatted like the octet or digit ``part``, including any leading zero.
_OCTET_LOW = "IF(part RLIKE '^(0|.$)', 0, IF(length(part) = 2, 10, 100))"
_OCTET_VALUES = "IF(part RLIKE '^(0|.$)', IF(length(part) = 3, 100, 10), IF(length(part) = 2, 90, 156))"


def build_name_mapping(given_names: NamePools, key: bytes) -> dict[str, str]:
    """Map each given name to the next in a keyed cycle of its pool. The mapping is one-to-one with no fixed points."""
    name_mapping = {}
    for pool in given_names.values():
        if not all(name.isalpha() and name.islower() for name in pool):
            raise ValueError("Given names must be single words in lower case.")
        cycle = sorted(
            set(pool) - name_mapping.keys(),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        if len(cycle) < 2:
            raise ValueError(
                "Each script and gender needs at least two given names of its own."
            )
        name_mapping.update(zip(cycle, [*cycle[1:], cycle[0]]))
    return name_mapping


def generate_surrogate(attempt: int, key: str) -> str:
    """Generate an entity's candidate surrogate for the given attempt, in canonical form."""
    tld = "concat('.', substring_index(canonical, '.', -1))"
    email_prefix = f"concat(spare, left(canonical, length(canonical) - length({tld})))"
    exprs_by_kind = {
        "email": f"concat({_scramble_characters(email_prefix)}, {tld})",
        "ipv4": _random_octets(
            "canonical", keep_lengths=2 * attempt < FORMAT_PRESERVING_ATTEMPTS
        ),
        "card": _with_luhn_digit(
            f"concat(left(canonical, 1), {_scramble_characters('substr(canonical, 3)')})"
        ),
        "iban": _with_iban_digits(
            "left(canonical, 2)", _scramble_characters("substr(canonical, 5)")
        ),
        "street": _street_surrogate("canonical"),
        NAME: f"IF(canonical RLIKE {quoted(r'\p{IsHan}')}, {_han_name_surrogate('canonical')}, {_name_surrogate('canonical')})",
    }
    cases = " ".join(
        f"WHEN '{kind}' THEN {expr}" for kind, expr in exprs_by_kind.items()
    )
    return let(
        f"CASE kind {cases} ELSE {_scramble_characters('canonical || spare')} END",
        seed=f"sha2(concat({key}, sha2(concat_ws(' ', {key}, kind, {attempt}, canonical), 256)), 256)",
        spare=quoted("0" * (attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)),
    )


def reserve(key: str, name_mapping: Mapping[str, str]) -> str:
    """Return an entity's reserved surrogate, or null, using a keyed format-preserving permutation with no fixed points."""
    return f"""CASE WHEN kind IN ('ipv4', 'ipv6', 'mac', 'phone', 'social_security') THEN {_rotate_address("canonical", key)}
        WHEN kind = '{BIRTH_DATE}' THEN {_shift_date("canonical", key)}
        WHEN kind = '{NAME}' THEN map({quoted_list(itertools.chain.from_iterable(name_mapping.items()))})[canonical] END"""


def format_like_mention(surrogate: str) -> str:
    """Apply a mention's separators, case and date format to a canonical surrogate."""
    with_separators = f"zip_with(split(value, '[0-9A-Z]'), split({surrogate}, ''), (gap, c) -> concat_ws('', gap, c))"
    with_case = f"zip_with(split(value, ''), split({surrogate}, ''), (old, c) -> IF(old != lower(old), upper(c), c))"
    date_cases = " ".join(
        f"WHEN try_to_date(value, '{fmt}') IS NOT NULL THEN date_format(date({surrogate}), '{fmt}')"
        for fmt in DATE_FORMATS
    )
    return f"""CASE WHEN value = canonical THEN {surrogate}
        WHEN kind = '{BIRTH_DATE}' THEN CASE {date_cases} END
        WHEN kind IN ('card', 'iban', 'phone', 'social_security') THEN array_join({with_separators}, '')
        WHEN value = upper(value) THEN upper({surrogate}) ELSE array_join({with_case}, '') END"""


def _random_int(position: str, n_values: str | int) -> str:
    return f"int(pmod(xxhash64(seed, {position}), {n_values}))"


def _random_char(characters: str, position: str) -> str:
    return let(
        f"substr(choices, {_random_int(position, 'greatest(length(choices), 1)')} + 1, 1)",
        choices=characters,
    )


def _script_letters(text: str, select_letters: Callable[[str, str], str]) -> str:
    """Return letters in the text's script. Unlisted scripts use the Unicode neighbours of the text's first letter."""
    code_points = f"transform(sequence(0, 15), column -> ascii(lower({text})) DIV 16 * 16 + column)"
    characters = f"array_join(transform({code_points}, point -> decode(unhex(lpad(hex(point), 8, '0')), 'UTF-32')), '')"
    fallback = f"regexp_replace({characters}, {quoted(r'[^\p{Ll}\p{Lo}\p{Lm}]')}, '')"
    return _case_by_script(
        text,
        {
            script: select_letters(*letters)
            for script, letters in LETTERS_BY_SCRIPT.items()
        },
        fallback,
    )


def _case_by_script(
    text: str, values_by_script: Mapping[str, str], otherwise: str
) -> str:
    cases = (
        f"WHEN {text} RLIKE {quoted(rf'\p{{Is{script}}}')} THEN '{value}'"
        for script, value in values_by_script.items()
    )
    return f"CASE {' '.join(cases)} ELSE {otherwise} END"


def _scramble_characters(value: str) -> str:
    """Randomise digits and letters, preserving character class, case and script. Hexadecimal stays hexadecimal."""
    letters = f"IF(is_hex, 'abcdef', {_script_letters('c', str.__add__)})"
    choices = (
        f"CASE WHEN c BETWEEN '0' AND '9' THEN '{string.digits}' WHEN c != lower(c) THEN upper({letters}) "
        f"WHEN c RLIKE {quoted(r'\p{L}')} THEN {letters} ELSE c END"
    )
    return let(
        f"array_join(transform(split({value}, ''), (c, place) -> {_random_char(choices, 'place')}), '')",
        is_hex=f"({value}) RLIKE '^[0-9A-Fa-f:-]*$'",
    )


def _random_octets(value: str, keep_lengths: bool) -> str:
    """Generate four valid IPv4 octets, preserving each octet's digit count if ``keep_lengths`` is set."""
    sampled = (
        f"{_OCTET_LOW} + {_random_int('place', _OCTET_VALUES)}"
        if keep_lengths
        else _random_int("place", 256)
    )
    octet = (
        f"lpad(string({sampled}), length(part), '0')"
        if keep_lengths
        else f"string({sampled})"
    )
    return (
        f"array_join(transform(split({value}, '[.]'), (part, place) -> {octet}), '.')"
    )


def _rotate_address(value: str, key: str) -> str:
    """Rotate each octet, digit or hex letter within its range, by a keyed offset derived from the preceding parts."""

    def rotate(number: str, low: str | int, n_values: str | int) -> str:
        offset = f"1 + pmod(xxhash64(sha2(concat_ws('', {key}, slice(parts, 1, place)), 256)), {n_values} - 1)"
        return f"{low} + ({number} - {low} + {offset}) % {n_values}"

    number = f"lpad(string({rotate('int(part)', _OCTET_LOW, _OCTET_VALUES)}), length(part), '0')"
    letter = f"char({rotate('ascii(part)', ord('a'), 6)})"
    part = f"CASE WHEN part RLIKE '[0-9]' THEN {number} WHEN part RLIKE '[a-f]' THEN {letter} ELSE part END"
    parts = f"regexp_extract_all({value}, IF(kind = 'ipv4', '[0-9]+|.', '.'), 0)"
    return let(
        f"array_join(transform(parts, (part, place) -> {part}), '')", parts=parts
    )


def _with_luhn_digit(digits: str) -> str:
    return let(f"concat(body, pmod(-{luhn_sum("concat(body, '0')")}, 10))", body=digits)


def _with_iban_digits(country: str, account: str) -> str:
    step = "(rest * IF(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97"
    remainder = f"aggregate(split(concat(account, {country}, '00'), ''), 0, (rest, c) -> {step})"
    return let(
        f"concat({country}, lpad(string(98 - {remainder}), 2, '0'), account)",
        account=account,
    )


def _shift_date(value: str, key: str) -> str:
    """Rotate a date within its year by a keyed per-year offset. The mapping is one-to-one with no fixed points."""
    offset = f"1 + pmod(xxhash64(sha2(concat({key}, year(birth)), 256)), n_days - 1)"
    return let(
        f"string(date_add(new_year, int((datediff(birth, new_year) + {offset}) % n_days)))",
        birth=f"date({value})",
        new_year="trunc(birth, 'year')",
        n_days="datediff(add_months(new_year, 12), new_year)",
    )


def _street_surrogate(value: str) -> str:
    """Generate a house number and a pronounceable street name of the original length, preserving the street type."""
    preserved_words = quoted_list(
        word.lower()
        for word in itertools.chain(STREET_PARTICLES, *STREET_WORDS.values())
    )
    token_pattern = quoted(
        rf"\d+|\p{{L}}+?(?=(?:{'|'.join(STREET_WORDS['de'])}) )|\p{{L}}+|."
    )
    choices = (
        f"CASE WHEN piece < ':' THEN IF(place = 0, '{string.digits[1:]}', '{string.digits}') "
        f"WHEN length(piece) = 1 THEN 'abcd' ELSE {_syllable_letters('piece')} END"
    )
    last_index = "length(piece) - 1 + IF(piece < ':', length(spare), 0)"
    replacement = f"array_join(transform(sequence(0, {last_index}), place -> {_random_char(choices, 'piece_no, place')}), '')"
    return (
        f"array_join(transform(regexp_extract_all({value}, {token_pattern}, 0), (piece, piece_no) -> "
        f"IF(piece IN ({preserved_words}) OR piece RLIKE '^[ ,.-]', piece, {replacement})), '')"
    )


def _syllable_letters(word: str) -> str:
    """Return the consonants of the word's script when ``place`` is even, and its vowels when odd."""
    consonants = _script_letters(word, lambda first, _: first)
    vowels = _script_letters(word, lambda _, second: second)
    return f"IF(place % 2 = 0, {consonants}, {vowels})"


def _name_surrogate(value: str) -> str:
    """Generate a pronounceable name of similar length in the same script, with a suffix of the same gender.

    If no title indicates a given name's gender, its final vowel is preserved as the best available signal.
    """
    female_suffix, male_suffix = (
        _case_by_script(
            value,
            {script: suffixes[i] for script, suffixes in GIVEN_ENDINGS.items()},
            "''",
        )
        for i in (0, 1)
    )
    letter = _random_char(_syllable_letters(value), "place")
    last_index = (
        f"2 * (greatest((length({value}) - length(ending)) DIV 2, 2) + length(spare))"
    )
    return let(
        f"concat(array_join(transform(sequence(0, {last_index}), place -> {letter}), ''), ending)",
        ending=f"""CASE style WHEN 'female' THEN {female_suffix} WHEN 'male' THEN {male_suffix}
            WHEN 'given' THEN regexp_extract({value}, '[aeoаяαη]$', 0)
            ELSE regexp_extract({value}, '.({"|".join(GENDERED_ENDINGS)})$', 1) END""",
    )


def _han_name_surrogate(value: str) -> str:
    """Generate a Chinese surname followed by a given name of the original length and gender."""
    given_chars = (
        f"IF(style = 'female', '{HAN_GIVEN['female']}', '{HAN_GIVEN['male']}')"
    )
    character = _random_char(f"IF(place = 0, '{HAN_SURNAMES}', {given_chars})", "place")
    return f"array_join(transform(sequence(0, length({value}) + length(spare) - 1), place -> {character}), '')"
