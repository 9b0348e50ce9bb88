"""Spark SQL expressions that detect PII and secrets in text.

A mention consists of a prefix (``lead``) that is left unchanged, such as ``password=`` or a country code, and a
*value*. Values that differ only in case or separators are one *entity*, identified by kind and canonical form.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from docviews.functions.literals import quoted
from docviews.llm import persons
from docviews.llm.expressions import let, prefix_sums
from docviews.llm.name_words import HAN_SURNAMES, HAN_TITLES

# Street types: after the name in English, joined to it in German, before it in French, Spanish and Russian.
STREET_WORDS = {
    "en": "Street St Road Rd Avenue Ave Lane Boulevard Blvd Terrace".split(),
    "de": "straße strasse gasse allee".split(),
    "fr": "rue avenue boulevard impasse".split(),
    "es": "Calle Avenida Paseo".split(),
    "ru": "ул улица проспект переулок".split(),
}
STREET_PARTICLES = "de del des du la las los".split()

# Keywords that precede a secret.
SECRET_WORDS = "password passwd pwd secret token apikey api_key api-key accesskey access_key access-key".split()

# Keywords that precede a payment card number. Numbers matched this way are not validated.
CARD_WORDS = [
    "card number",
    "card no.",
    "credit card",
    "debit card",
    "visa",
    "mastercard",
    "amex",
]

# Keywords that precede an unhyphenated social security number or an ID document number.
SOCIAL_SECURITY_WORDS = ["social security", "ssn"]
ID_DOCUMENT_WORDS = ["passport", "driver's license", "driving licence", "id card"]

# Keywords after which a dotted quad is a version or section number, not an IP address.
NUMBERING_WORDS = "version release build section chapter clause версия пункт".split()

# Access token prefixes used by common services.
TOKEN_PREFIXES = "AIza gh[pousr]_ github_pat_ glpat- hf_(?=[A-Za-z0-9]{30}) sk- [rs]k_(?:live|test)_ xox[abp]-".split()

# Keywords that precede a date of birth, in English, German, French, Spanish and Russian.
BIRTH_WORDS = [
    *("born on", "born", "date of birth", "birth date", "dob"),
    *("geboren am", "geburtsdatum"),
    *("né le", "née le"),
    *("nacido el", "nacida el"),
    *("дата рождения", "родился", "родилась"),
]

# Formats are tried in order, so ambiguous slash-separated dates are parsed month first.
DATE_FORMATS = [
    *("yyyy-MM-dd", "dd.MM.yyyy", "d.M.yyyy"),
    *("MM/dd/yyyy", "M/d/yyyy", "dd/MM/yyyy", "d/M/yyyy"),
    *("d MMMM yyyy", "MMMM d, yyyy", "d MMM yyyy", "MMM d, yyyy"),
]

NAME, BIRTH_DATE = "name", "birth_date"

# Caseless scripts are also written without spaces, so their letters may be adjacent to a mention.
START, END = r"(?<![\p{LC}\d])", r"(?![\p{LC}\d])"
NAME_WORD = r"\p{Lu}\p{LC}{1,39}+"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"[0-9A-Fa-f]{1,4}+"
_LOOPBACK_OR_MASK = (
    r"(?:127\.0\.0\.1|255\.(?:255\.(?:255\.(?:255|0)|0\.0)|0\.0\.0))(?!\d)"
)
_NUMBER_LABEL_SUFFIX = r"(?i: number| no\.?)?(?: is|:)? #?"
_PLAIN_WORD = r"[a-zA-Z\p{LC}]++[.,]?\s"
_LOWER = "lower({})"
_BARE = "regexp_replace({}, '[^0-9A-Z]', '')"
_STREET = {lang: f"(?:{'|'.join(words)})" for lang, words in STREET_WORDS.items()}
_STREET_NAME = rf"(?:(?:{'|'.join(STREET_PARTICLES)}) ){{0,2}}{NAME_WORD}(?:[ -]{NAME_WORD}){{0,2}}"
_HOUSE_NUMBER = r"[1-9]\d{0,4}+[A-Da-d]?"
_CARD_NUMBER = r"\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})"
_DATE_PARSE_EXPRS = ", ".join(
    f"try_to_date({{0}}, '{date_format}')" for date_format in DATE_FORMATS
)


@dataclass(frozen=True)
class EntityRule:
    """A detection rule for one format of an entity kind.

    ``canonical`` is a SQL template that normalises the value; a null result rejects the match. Only rules marked
    ``in_prose`` are tried at a plain prose word. ``tail`` is a lookahead applied after the value.
    """

    kind: str
    value: str
    lead: str = ""
    canonical: str = "{}"
    in_prose: bool = False
    tail: str = ""


def luhn_sum(digits: str) -> str:
    """Build SQL for the Luhn checksum, which is a multiple of 10 for a valid card number."""
    term = "IF(place % 2 = 1, 2 * int(digit) % 10 + int(digit) DIV 5, int(digit))"
    return f"aggregate(transform(split(reverse({digits}), ''), (digit, place) -> {term}), 0L, (a, b) -> a + b)"


def _case_insensitive_pattern(words: Sequence[str]) -> str:
    """Build a case-insensitive regex for ``words``, with a two-letter lookahead that rejects most others early."""
    first_chars, second_chars = (
        "".join(sorted({word[i] for word in words})) for i in range(2)
    )
    return f"(?=[{first_chars}{first_chars.upper()}][{second_chars}{second_chars.upper()}])(?iu:{'|'.join(words).replace('.', '[.]')})"


# If several rules match at the same position, the first takes precedence.
RULES = [
    EntityRule(
        "email",
        r"[\p{LC}\d][\p{LC}\d._%+-]{0,127}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}+",
        canonical=_LOWER,
    ),
    EntityRule(
        "secret",
        r"""[^\s"',;]{5,}[\p{LC}\d]""",
        lead=rf"""{_case_insensitive_pattern(SECRET_WORDS)}["']? {{0,3}}(?:=|:(?= {{0,3}}(?:["']|\S{{0,64}}\d))) {{0,3}}["']?""",
        in_prose=True,
    ),
    EntityRule("secret", r"[A-Z0-9]{16}", lead="AKIA", in_prose=True),
    EntityRule(
        "secret", r"[A-Za-z0-9_-]{20,}+", lead=f"(?:{'|'.join(TOKEN_PREFIXES)})"
    ),
    # Password embedded in a URL.
    EntityRule(
        "secret",
        r"""[^\s/@"',]{1,128}+""",
        lead=r"[a-z][a-z\d+]{1,23}+://[\w.%-]{0,64}+:",
        tail="(?=@)",
    ),
    EntityRule("secret", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", lead="eyJ"),
    EntityRule(
        "secret",
        r"(?=[\w.~+/-]{0,64}\d)[\w.~+/-]{15,}\w",
        lead="(?:Bearer|Basic) ",
        in_prose=True,
    ),
    EntityRule(
        "secret",
        r"[A-Za-z0-9+/=\r\n]{32,}+",
        lead=r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----",
        in_prose=True,
    ),
    EntityRule(
        BIRTH_DATE,
        r"\d{4}-\d\d-\d\d|(?:\d\d?[./]\d\d?[./]|\d\d? [A-Z][a-z]{2,8} |[A-Z][a-z]{2,8} \d\d?, )\d{4}",
        lead=f"{_case_insensitive_pattern(BIRTH_WORDS)}:? ",
        canonical=f"string(coalesce({_DATE_PARSE_EXPRS}))",
        in_prose=True,
    ),
    EntityRule(
        "mac", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?!:\p{XDigit})", canonical=_LOWER
    ),
    EntityRule(
        "ipv4",
        rf"(?!{_LOOPBACK_OR_MASK}){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        lead=rf"(?=\d{{1,3}}\.\d)(?<!\d\.|{START}(?iu:{'|'.join(NUMBERING_WORDS)}) )",
    ),
    EntityRule(
        "ipv6",
        rf"{_HEX}(?:(?::{_HEX}){{7}}|(?::{_HEX}){{1,5}}:(?::{_HEX}){{1,5}})",
        canonical=_LOWER,
    ),
    EntityRule(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: ?\d{1,3})?",
        canonical=_BARE,
    ),
    EntityRule(
        "card",
        _CARD_NUMBER,
        lead=f"{_case_insensitive_pattern(CARD_WORDS)}(?: is|:)? ",
        canonical=_BARE,
        in_prose=True,
    ),
    # Treat 16 consecutive digits as an account number, unless they are part of a decimal number.
    EntityRule("card", r"(?<!\d[.,])\d{16}(?![.,]\d)"),
    # Other formats could be a list of years or amounts, so require an issuer prefix and a valid Luhn checksum.
    EntityRule(
        "card",
        rf"(?<!\d\.)(?=[3-6]|2[2-7]){_CARD_NUMBER}",
        canonical=let(f"IF({luhn_sum('digits')} % 10 = 0, digits, NULL)", digits=_BARE),
    ),
    EntityRule("social_security", r"\d{3}-\d\d-\d{4}", canonical=_BARE),
    EntityRule(
        "social_security",
        r"\d{9}",
        lead=_case_insensitive_pattern(SOCIAL_SECURITY_WORDS) + _NUMBER_LABEL_SUFFIX,
        in_prose=True,
    ),
    EntityRule(
        "paper",
        r"(?=[A-Z]{0,5}\d)[A-Z\d]{6,16}+",
        lead=_case_insensitive_pattern(ID_DOCUMENT_WORDS) + _NUMBER_LABEL_SUFFIX,
        in_prose=True,
    ),
    # Numbers separated only by spaces must start with a plausible area code.
    EntityRule(
        "phone",
        r"(?![01]\d\d \d{3} )(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        lead=r"(?:\+\d{1,3}[ .-]?)?",
        canonical=_BARE,
    ),
    EntityRule(
        "phone",
        r"(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,12}",
        lead=r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        canonical=_BARE,
    ),
    # National numbers of ten or eleven digits, with their trunk prefix and the usual grouping.
    EntityRule(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[ -])\d{3}-\d\d-\d\d",
        lead="8[ -]?",
        canonical=_BARE,
    ),
    EntityRule(
        "phone",
        r"[1-9](?:\d \d{4} \d{4}|\d\d \d{3} \d{4}|\d{3} \d{6}|(?: \d\d){4})(?! \d)",
        lead=r"(?<!\d[ .,])0",
        canonical=_BARE,
    ),
    EntityRule(
        "street",
        rf"{_HOUSE_NUMBER},? (?:(?:{NAME_WORD} ){{1,3}}{_STREET['en']}|{_STREET['fr']} {_STREET_NAME})",
        canonical=_LOWER,
    ),
    EntityRule(
        "street",
        rf"(?=[\p{{Lu}}уп])(?:{NAME_WORD}(?= \d)(?<=\p{{L}}{{3}}{_STREET['de']})"
        rf"|(?:{_STREET['es']}|{_STREET['ru']}\.?) {_STREET_NAME},?) {_HOUSE_NUMBER}",
        canonical=_LOWER,
        in_prose=True,
    ),
]

_HAN_NAME = (
    rf"[{HAN_SURNAMES}]\p{{IsHan}}{{0,2}}?(?={'|'.join(sum(HAN_TITLES.values(), []))})"
)


def scan(text: str) -> str:
    """Build SQL that scans ``text`` in one regex pass and returns a struct of matches with byte offsets.

    ``coded`` lists ``(start, value, kind, canonical, style)`` for the mentions detected by pattern alone.
    ``words`` lists the ``persons.WordExpressions.features`` of all capitalised words, if any may be a name.
    """
    non_prose_pattern, prose_pattern = (
        "|".join(
            f"{rule.lead}(?:{rule.value}){rule.tail}"
            for rule in RULES
            if rule.in_prose == in_prose
        )
        for in_prose in (False, True)
    )
    pattern = rf"{START}(?:((?!\s|{_PLAIN_WORD})(?:{non_prose_pattern}|{_HAN_NAME})|{prose_pattern})|({NAME_WORD})){END}"
    # Split the text into (gap, rule match, word) triples, where either the match or the word is empty.
    delimited_text = f"regexp_replace(replace({text}, '\x01', '\x02'), {quoted(pattern)}, '\x01$1\x01$2\x01')"
    non_empty_indices = "filter(sequence(0, size(pieces) - 1, 3), n -> get(pieces, n + {}) != '')".format
    gap = "IF(get(pieces, n - 1) != '' AND sizes[n] <= 16, pieces[n], NULL)"
    word = persons.WordExpressions("pieces[n + 2]", "stops[n]", gap, "bytes")
    word_features = f"IF(exists(word_nos, n -> {word.may_be_name()}), transform(word_nos, n -> {word.features()}), array())"
    return let(
        f"named_struct('coded', filter(found, mention -> mention.canonical IS NOT NULL), 'words', {word_features})",
        bytes=f"binary({text})",
        pieces=f"split({delimited_text}, '\x01')",
        sizes="transform(pieces, piece -> octet_length(piece))",
        stops=prefix_sums("sizes"),
        found=f"transform({non_empty_indices(1)}, n -> {_mention_expr('pieces[n + 1]', 'stops[n]', 'pieces[n + 3]')})",
        word_nos=non_empty_indices(2),
    )


def _mention_expr(match: str, start: str, following_text: str) -> str:
    """Build a mention struct using the first matching rule. A Chinese name's gender comes from the title after it."""

    def build_mention_struct(
        kind: str, value: str, canonical: str, style: str = "''"
    ) -> str:
        span_fields = f"'start', {start} + octet_length({match}) - octet_length(value), 'value', value"
        entity_fields = f"'kind', '{kind}', 'canonical', {canonical.format('value')}, 'style', {style}"
        return let(f"named_struct({span_fields}, {entity_fields})", value=value)

    cases = []
    for rule in RULES:
        anchored_pattern = quoted(rf"\A{rule.lead}({rule.value})\z")
        value = f"regexp_extract({match}, {anchored_pattern})"
        cases.append(
            f"WHEN {match} RLIKE {anchored_pattern} THEN {build_mention_struct(rule.kind, value, rule.canonical)}"
        )
    gender = f"IF({following_text} RLIKE '^(?:{'|'.join(HAN_TITLES['female'])})', 'female', 'male')"
    cases.append(
        f"WHEN {match} RLIKE '^[{HAN_SURNAMES}]' THEN {build_mention_struct(NAME, match, '{}', gender)}"
    )
    return f"CASE {' '.join(cases)} END"
