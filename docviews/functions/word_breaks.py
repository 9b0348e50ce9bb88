"""Word segmentation using the default boundaries of Unicode Standard Annex 29 (UAX #29), as one JVM regex.

Thai, Lao, Khmer and Myanmar sequences, for which UAX #29 defers to a dictionary, are not split. The
character classes follow its property-based definitions, so they depend on the JVM's Unicode version.
"""

from __future__ import annotations

from docviews.functions.literals import quoted

MAX_WORD_LENGTH = 255

# Code points with the Unicode Extended_Pictographic property.
PICTOGRAPHS = """
    A9 AE 203C 2049 2122 2139 2194-2199 21A9-21AA 231A-231B 2328 2388 23CF 23E9-23F3 23F8-23FA 24C2 25AA-25AB 25B6
    25C0 25FB-25FE 2600-2605 2607-2612 2614-2685 2690-2705 2708-2712 2714 2716 271D 2721 2728 2733-2734 2744 2747
    274C 274E 2753-2755 2757 2763-2767 2795-2797 27A1 27B0 27BF 2934-2935 2B05-2B07 2B1B-2B1C 2B50 2B55 3030 303D
    3297 3299 1F000-1F0FF 1F10D-1F10F 1F12F 1F16C-1F171 1F17E-1F17F 1F18E 1F191-1F19A 1F1AD-1F1E5 1F201-1F20F 1F21A
    1F22F 1F232-1F23A 1F23C-1F23F 1F249-1F3FA 1F400-1F53D 1F546-1F64F 1F680-1F6FF 1F774-1F77F 1F7D5-1F7FF
    1F80C-1F80F 1F848-1F84F 1F85A-1F85F 1F888-1F88F 1F8AE-1F8FF 1F90C-1F93A 1F93C-1F945 1F947-1FAFF 1FC00-1FFFD
"""

# Modifier symbols and signs that UAX #29 treats as letters.
EXTRA_LETTER_CODE_POINTS = """
    2C2-2C5 2D2-2D7 2DE-2DF 2E5-2EB 2ED 2EF-2FF 55A-55C 55E 58A 5F3 A708-A716 A720-A721 A789-A78A AB5B
"""

# Punctuation allowed inside a word: between two letters, between two digits, or either.
MID_LETTER = "3A B7 387 55F 5F4 2027 FE13 FE55 FF1A"
MID_NUM = "2C 3B 37E 589 60C 60D 66C 7F8 2044 FE10 FE14 FE50 FE54 FF0C FF1B"
MID_NUM_LET = "27 2E 2018 2019 2024 FE52 FF07 FF0E"

# Scripts that require dictionary-based segmentation. Sequences in the first four are not split.
UNSPACED_SCRIPTS = (
    "Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Ahom".split()
)


def _escape_code_points(code_points: str) -> str:
    return "".join(
        "-".join(rf"\x{{{point}}}" for point in code_range.split("-"))
        for code_range in code_points.split()
    )


def _script_classes(*scripts: str) -> str:
    return "".join(rf"\p{{Is{script}}}" for script in scripts)


NEWLINE = f"[{_escape_code_points('A-D 85 2028 2029')}]"
SPACE = rf"[\p{{Zs}}&&[^{_escape_code_points('A0 2007 202F')}]]"
EXTEND_OR_FORMAT = (
    rf"[\p{{M}}\p{{Cf}}{_escape_code_points('FF9E FF9F 1F3FB-1F3FF')}&&[^\x{{200B}}]]"
)
KATAKANA = f"[{_script_classes('Katakana')}{_escape_code_points('3031-3035 309B 309C 30A0 30FC FF70')}]"
HEBREW = rf"[\p{{Lo}}&&{_script_classes('Hebrew')}]"
UNSPACED = rf"[\p{{L}}\p{{M}}&&[{_script_classes(*UNSPACED_SCRIPTS[:4])}]]"
_OTHER_ALPHABETIC = rf"\p{{IsIdeographic}}{_script_classes('Hiragana', *UNSPACED_SCRIPTS)}{KATAKANA}{EXTEND_OR_FORMAT}"
LETTER = rf"[\p{{LC}}[\p{{IsAlphabetic}}{_escape_code_points(EXTRA_LETTER_CODE_POINTS)}&&[^{_OTHER_ALPHABETIC}]]]"
DIGIT = r"[\p{Nd}\x{66B}]"
CONNECTOR = r"[\p{Pc}\x{202F}]"
REGIONAL_INDICATOR = f"[{_escape_code_points('1F1E6-1F1FF')}]"
PICTOGRAPH = rf"[\P{{ASCII}}&&[{_escape_code_points(PICTOGRAPHS)}]]"

_MARKS = f"{EXTEND_OR_FORMAT}*+"
_UNIT = f"(?>{REGIONAL_INDICATOR}{_MARKS}{REGIONAL_INDICATOR}|{SPACE}++|[^{NEWLINE}]){_MARKS}"

# Each rule matches a sequence that is not followed by a word boundary.
_NO_BREAK_RULES = [
    f"{LETTER}{_MARKS}[{_escape_code_points(f'{MID_LETTER} {MID_NUM_LET}')}]{_MARKS}(?={LETTER})",
    f"{DIGIT}{_MARKS}[{_escape_code_points(f'{MID_NUM} {MID_NUM_LET}')}]{_MARKS}(?={DIGIT})",
    f"[{LETTER}{DIGIT}{CONNECTOR}]{_MARKS}(?=[{LETTER}{DIGIT}{CONNECTOR}])",
    f"[{KATAKANA}{CONNECTOR}]{_MARKS}(?=[{KATAKANA}{CONNECTOR}])",
    f"""{HEBREW}{_MARKS}(?:"{_MARKS}(?={HEBREW})|(?='))""",
    rf"(?=\p{{L}}){UNSPACED}{_MARKS}(?={UNSPACED})",
    rf"{_UNIT}(?:(?<=\x{{200D}})(?={PICTOGRAPH})|(?={UNSPACED})(?<={UNSPACED}))",
]

# Simple words and their leading spaces, commas and periods use a fast path that yields the same boundaries.
_SIMPLE_ALPHANUMERIC = r"[\p{LC}0-9]"
SEGMENT_PATTERN = rf"(?:[ ,.]{{1,4}}+(?={_SIMPLE_ALPHANUMERIC}))?+({_SIMPLE_ALPHANUMERIC}++(?=[,.]?(?:[ \n]|\z))|(?:{'|'.join(_NO_BREAK_RULES)})*+{_UNIT})"

_WORD_CHARACTER = rf"[\p{{L}}\p{{Nd}}{REGIONAL_INDICATOR}{PICTOGRAPH}]"


def words(text: str) -> str:
    """Extract word segments containing a letter, digit or emoji, splitting any longer than ``MAX_WORD_LENGTH``."""
    segments = f"filter(regexp_extract_all({text}, {quoted(SEGMENT_PATTERN)}, 1), piece -> piece RLIKE {quoted(_WORD_CHARACTER)})"
    chunks = f"regexp_extract_all(piece, '.{{1,{MAX_WORD_LENGTH}}}', 0)"
    return f"flatten(transform({segments}, piece -> IF(length(piece) > {MAX_WORD_LENGTH}, {chunks}, array(piece))))"
