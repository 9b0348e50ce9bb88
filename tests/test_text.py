"""Tests for text analysis: tokenization, stop word removal, stemming and term frequencies."""

import itertools
import random

from docviews.functions import text
from docviews.functions.arrays import value_counts
from tests.support import plain_text
from tests.support.compare import assert_same_rows
from tests.support.folders import make_df

# Expected word>stem pairs according to the published stemming algorithms.
KNOWN_STEMS = """
    caresses>caress ponies>poni ties>ti cats>cat feed>feed agreed>agre plastered>plaster bled>bled motoring>motor
    sing>sing conflated>conflat troubled>troubl sized>size hopping>hop tanned>tan falling>fall hissing>hiss
    fizzed>fizz failing>fail filing>file happy>happi sky>sky relational>relat conditional>condit rational>ration
    generalizations>gener oscillators>oscil replacement>replac adoption>adopt probate>probat rate>rate cease>ceas
    controlling>control roll>roll agreement>agreement us>us
    книги>книг вагонов>вагон важнейшими>важн важности>важност валялась>валя павловна>павловн падающего>пада
    прочитавши>прочита длинный>длин ёлки>ёлки
"""


def analyse_texts(spark, texts, analyzer=text.terms):
    texts_df = make_df(spark, "text string", [(value,) for value in texts]).repartition(
        4
    )
    return dict(texts_df.selectExpr("text", analyzer("text")).collect())


def test_stems_match_published_algorithms(spark):
    expected = {
        word: [stem] for word, stem in (pair.split(">") for pair in KNOWN_STEMS.split())
    }
    assert analyse_texts(spark, expected) == expected


def test_analyzer_stages_run_in_declared_order(spark):
    expected = {
        "The Star Wars": [None, "star", "war"],
        "you and me": ["you", None, "me"],
        "star's its": ["star'", "it"],
        "Фильмы и книги": ["фильм", None, "книг"],
        "книгиs": ["книг"],
        "": [],
        None: None,
    }
    assert analyse_texts(spark, expected) == expected


def test_tokenizer_preserves_inner_apostrophes_and_dots_at_any_token_length(spark):
    long_token = "a." * 50_000 + "a"
    expected = {
        "Co-pilot's No.9...": ["co", "pilot's", "no.9"],
        "İx a..b": ["i̇x", "a", "b"],
        long_token: [long_token],
    }
    assert analyse_texts(spark, expected, text.tokens) == expected


def test_regex_stemmer_matches_reference_implementation(spark):
    rng = random.Random(1)
    en_suffixes = [
        rule.partition(">")[0]
        for rules in plain_text.PORTER_RULES
        for rule in rules.split()
    ]
    en_suffixes += "s es ss ies ed eed ing y ly e ll 's ’s at bl iz".split() * 3
    ru_suffixes = [
        suffix
        for groups in plain_text.RUSSIAN_ENDINGS.values()
        for suffix in " ".join(groups).split()
    ]
    words = {
        "".join(letters)
        for length in range(1, 6)
        for letters in itertools.product("aeysdl", repeat=length)
    }
    for letters, suffixes in (
        ("aeiouyybcdlstwzé1", en_suffixes),
        ("аяиоёуйнстбвш", ru_suffixes),
        ("аeтs", en_suffixes + ru_suffixes),
    ):
        for _ in range(25_000):
            stem = rng.choices(letters, k=rng.randint(1, 6))
            words.add("".join(stem + rng.choices(suffixes, k=rng.randint(0, 3))))
    assert_same_rows(
        analyse_texts(spark, words).items(),
        [(word, [plain_text.term(word)]) for word in words],
    )


def test_value_counts_are_computed_per_row(spark):
    words_df = make_df(
        spark, "words array<string>", [(["b", None, "a", "b"],), ([],), (None,)]
    )
    counts_df = words_df.selectExpr(f"{value_counts('words', 'term', 'tf')} AS counts")
    assert_same_rows(counts_df, [([("a", 1), ("b", 2)],), ([],), (None,)])
