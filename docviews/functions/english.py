"""English stop words and the Porter stemmer ("An algorithm for suffix stripping", 1980).

Each stemming step is a regex replacement that references its input only once, so the steps can
be nested into a single Spark expression of modest size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from os.path import commonprefix

# English stop words used by the search indexes.
STOP_WORDS = """
    a an and are as at be but by for if in into is it no not of on or such that the their then
    there these they this to was will with
""".split()

# The suffix tables of steps 2, 3 and 4 in the paper.
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent (?<=[st])ion ou ism ate iti ous ive ize".split(),
    "",
)

# Maximal consonant and vowel sequences. "y" is a vowel if and only if it follows a consonant.
_CONSONANTS = "(?:[^aeiou][^aeiouy]*+)"
_VOWELS = "[aeiouy][aeiou]*+"

# Stem conditions from the paper: *v*, m > 0, m > 1, and m = 1 combined with *o.
_HAS_VOWEL = f"{_CONSONANTS}?+[aeiouy].*"
_MEASURE_1 = f"{_CONSONANTS}?+{_VOWELS}[^aeiou].*"
_MEASURE_2 = f"{_CONSONANTS}?+{_VOWELS}{_CONSONANTS}{_VOWELS}[^aeiou].*"
_SHORT_SYLLABLE = f"{_CONSONANTS}[aeiouy][^aeiouwxy]"


def _build_suffix_rules(
    stem_pattern: str, suffix_map: Mapping[str, str]
) -> list[tuple[str, str]]:
    """Build regex rules that replace a word's longest matching suffix if its stem matches ``stem_pattern``.

    A replacement keeps a prefix of its suffix and may append letters. Rules that append the same
    letters share a pattern. Rules that append nothing run last, since only their output can end in
    another suffix from ``suffix_map``.
    """
    by_addition = defaultdict(list)
    for suffix, replacement in suffix_map.items():
        prefix = commonprefix([suffix, replacement])
        excluded_prefixes = [
            other.removesuffix(suffix)
            for other in suffix_map
            if other != suffix and other.endswith(suffix)
        ]
        lookbehinds = "".join(f"(?<!{excluded})" for excluded in excluded_prefixes)
        by_addition[replacement.removeprefix(prefix)].append(
            f"{lookbehinds}{prefix}(?={suffix.removeprefix(prefix)}$)"
        )
    return [
        (f"^({stem_pattern}(?:{'|'.join(by_addition[addition])})).*", f"$1{addition}")
        for addition in sorted(by_addition, reverse=True)
    ]


# The stemmer runs in three passes. Each holds the word endings it applies to, used as a prefilter
# so most words skip the regexes, and the (pattern, replacement) rules to apply in order.

# Step 1. "#" marks where -ed or -ing was removed.
INFLECTION_PASS = (
    ["s", "d", "g", "y"],
    [
        ("(ss|i)es$|s$(?<!ss)", "$1"),
        (f"^({_HAS_VOWEL})(?:(?<!e)ed|ing)$", "$1#"),
        (f"^({_MEASURE_1}ee)d$", "$1"),
        (f"^(.*(?:at|bl|iz)|{_SHORT_SYLLABLE})#", "$1e"),
        (r"([^aeiouylsz])\1#|#", "$1"),
        (f"^({_HAS_VOWEL})y$", "$1i"),
    ],
)

# Steps 2 to 4.
DERIVATION_PASS = (
    sorted({suffix[-2:] for suffix in [*_STEP_2, *_STEP_3, *_STEP_4]}),
    [
        *_build_suffix_rules(_MEASURE_1, _STEP_2),
        *_build_suffix_rules(_MEASURE_1, _STEP_3),
        *_build_suffix_rules(_MEASURE_2, _STEP_4),
    ],
)

# Step 5, then possessive removal, which the indexes apply only after stemming.
FINAL_PASS = (
    ["e", "l", "s"],
    [
        (f"^(?!{_SHORT_SYLLABLE}e$)({_MEASURE_1})e$", "$1"),
        (f"^(?={_MEASURE_2})(.*l)l$", "$1"),
        ("['’]s$", ""),
    ],
)
