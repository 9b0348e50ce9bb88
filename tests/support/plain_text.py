"""Reference text analyzer that follows the published algorithms directly, without reusing the library's patterns."""

from __future__ import annotations

from functools import cache

import regex

from docviews.functions import english, russian


def tokens(text: str | None) -> list[str]:
    return [
        token.lower()
        for token in regex.findall(
            r"[\p{L}\p{N}_]+(?:['’.][\p{L}\p{N}_]+)*", text or ""
        )
    ]


@cache
def term(token: str) -> str | None:
    if token in english.STOP_WORDS:
        return None
    word = stem_porter(token) if len(token) > 2 else token
    if word.endswith(("'s", "’s")):
        word = word[:-2]
    return None if word in russian.STOP_WORDS else stem_snowball_russian(word)


def terms(text: str | None) -> list[str]:
    return [stem for stem in map(term, tokens(text)) if stem is not None]


def _consonant_vowel_pattern(word: str) -> str:
    """Return a string with a "v" for each vowel and a "c" for each consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_longest_suffix(word: str, rules: str, min_measure: int) -> str:
    replacements = dict(rule.partition(">")[::2] for rule in rules.split())
    suffix = max(
        (candidate for candidate in replacements if word.endswith(candidate)),
        key=len,
        default=None,
    )
    if suffix is None:
        return word
    stem = word.removesuffix(suffix)
    if _measure(stem) < min_measure or (
        suffix == "ion" and not stem.endswith(("s", "t"))
    ):
        return word
    return stem + replacements[suffix]


PORTER_RULES = [
    """ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous ization>ize
    ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble""",
    "icate>ic ative alize>al iciti>ic ical>ic ful ness",
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize",
]


def stem_porter(word: str) -> str:
    word = _replace_longest_suffix(word, "sses>ss ies>i ss>ss s", 0)
    if word.endswith("eed"):
        word = _replace_longest_suffix(word, "eed>ee", 1)
    elif (
        stem := _replace_longest_suffix(word, "ed ing", 0)
    ) != word and "v" in _consonant_vowel_pattern(stem):
        word = stem
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif (
            _consonant_vowel_pattern(word).endswith("cc")
            and word[-1] == word[-2]
            and word[-1] not in "lsz"
        ):
            word = word[:-1]
        elif _measure(word) == 1 and _ends_with_cvc(word):
            word += "e"
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in zip(PORTER_RULES, (1, 1, 2)):
        word = _replace_longest_suffix(word, rules, min_measure)
    if word.endswith("e") and _measure(word[:-1]) > (
        1 if _ends_with_cvc(word[:-1]) else 0
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


# Maps each ending class to (endings that must follow а or я, unconditional endings).
RUSSIAN_ENDINGS = {
    "gerund": ("в вши вшись", "ив ивши ившись ыв ывши ывшись"),
    "reflexive": ("", "ся сь"),
    "adjective": (
        "",
        "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею",
    ),
    "participle": ("ем нн вш ющ щ", "ивш ывш ующ"),
    "verb": (
        "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
        "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю",
    ),
    "noun": (
        "",
        "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я",
    ),
    "superlative": ("", "ейш ейше"),
    "derivational": ("", "ост ость"),
}


def _strip_ending(region: str, ending_class: str) -> str | None:
    conditional, unconditional = (
        endings.split() for endings in RUSSIAN_ENDINGS[ending_class]
    )
    ending = max(
        (suffix for suffix in conditional + unconditional if region.endswith(suffix)),
        key=len,
        default=None,
    )
    if ending is None:
        return None
    stem = region.removesuffix(ending)
    return stem if ending in unconditional or stem.endswith(("а", "я")) else None


def _first(*choices: str | None) -> str:
    return next(choice for choice in choices if choice is not None)


def stem_snowball_russian(word: str) -> str:
    pattern = "".join("v" if letter in "аеиоуыэюя" else "c" for letter in word)
    if "v" not in pattern:
        return word
    prefix = word[: pattern.index("v") + 1]
    region = word[pattern.index("v") + 1 :]
    region_starts = [
        pos + 2 for pos in range(len(pattern)) if pattern.startswith("vc", pos)
    ]

    non_reflexive = _first(_strip_ending(region, "reflexive"), region)
    adjective = _strip_ending(non_reflexive, "adjective")
    participle = None if adjective is None else _strip_ending(adjective, "participle")
    verb = _strip_ending(non_reflexive, "verb")
    noun = _strip_ending(non_reflexive, "noun")
    region = _first(
        _strip_ending(region, "gerund"),
        participle,
        adjective,
        verb,
        noun,
        non_reflexive,
    ).removesuffix("и")
    derivational = _strip_ending(region, "derivational")
    if (
        derivational is not None
        and len(region_starts) > 1
        and len(prefix + derivational) >= region_starts[1]
    ):
        region = derivational
    if region.endswith("ь"):
        return prefix + region[:-1]
    region = _first(_strip_ending(region, "superlative"), region)
    return prefix + (region[:-1] if region.endswith("нн") else region)
