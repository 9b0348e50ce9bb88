"""Tests for JSON exceeding Spark's parser limits, checked against Python's parser. All payloads are synthetic."""

import json
import math
import random

from docviews.catalog.schemas import DOCUMENT_SCHEMAS, FOLDER_TABLES
from docviews.operators.payloads import validate_writes, parse_payloads
from tests.support.compare import assert_same_rows
from tests.support.folders import make_df


def make_raw_record_df(spark, payloads):
    return make_df(
        spark,
        FOLDER_TABLES["raw_record"],
        [(n, "movies", text) for n, text in enumerate(payloads)],
    )


def nested(depth, leaf="1"):
    return '[{"a]": ' * depth + leaf + "}]" * depth


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_validates_deep_nesting_long_numbers_and_long_keys(spark):
    cases = {
        f'"imdb_rating": 7.{"5" * 1100}': ("ok", [], 7 + 5 / 9),
        f'"imdb_rating": -{"9" * 1100}': ("ok", [], -math.inf),
        f'"imdb_rating": 25{"0" * 1100}e-1101': ("ok", [], 2.5),
        f'"imdb_rating": 0{"1" * 1100}': ("bad_json", [], None),
        f'"title": {"1" * 1100}': ("bad_type", [], None),
        f'"title": {nested(550)}': ("bad_type", [], None),
        f'"title": {nested(100_000)}': ("bad_type", [], None),
        f'"title": {nested(550, "1,")}': ("bad_json", [], None),
        f'"title": {nested(550, "[}")}': ("bad_json", [], None),
        f'"title": {nested(550)[:-1]}': ("bad_json", [], None),
        f'"x": {nested(550, "9" * 1100)}, "actors": [{{"y": 1}}]': (
            "unknown_field",
            ["actors.y", "x"],
            None,
        ),
        f'"{"k" * 60_000}": 1': ("unknown_field", ["k" * 20_000], None),
    }
    validated_df = validate_writes(
        make_raw_record_df(spark, [f'{{"id": "a", {fragment}}}' for fragment in cases]),
        DOCUMENT_SCHEMAS,
    )
    result_df = validated_df.select(
        "record_id", "verdict", "unknown_fields", "movies.imdb_rating"
    )
    assert_same_rows(
        result_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_preserves_strings_containing_json_syntax(spark):
    movie = {
        "id": "a",
        "title": '[{"\\' * 20_000,
        "description": "7" * 1100,
        "actors": [{"id": "]"}] * 1000,
    }
    validated_df = validate_writes(
        make_raw_record_df(spark, [json.dumps(movie)]), DOCUMENT_SCHEMAS
    )
    result_df = validated_df.selectExpr(
        "movies.title", "movies.description", "size(movies.actors)"
    )
    assert_same_rows(result_df, [(movie["title"], movie["description"], 1000)])


def test_fuzzed_payload_validity_matches_python_parser(spark, monkeypatch):
    monkeypatch.setattr("docviews.functions.json_outline.SURE_TO_PARSE", 3)
    monkeypatch.setattr("docviews.functions.json_outline.KEY_CHARACTERS", 2)
    monkeypatch.setattr("docviews.functions.json_outline.LAYER_DEPTH", 2)
    rng = random.Random(0)

    def generate_value(depth):
        items = (
            [generate_value(depth - 1) for _ in range(rng.randint(0, 2))]
            if depth
            else []
        )
        scalar = rng.choice([-12.5e-7, 300, None, True, 'a"[\\', "}"])
        return rng.choice(
            [items, items, {f"ke{{y{n}": item for n, item in enumerate(items)}, scalar]
        )

    def mutate(text):
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", "", *'[]{}",:\\0 '])
            + text[position + rng.randint(0, 1) :]
        )

    payloads = [mutate(json.dumps({"k": [generate_value(6)]})) for _ in range(6000)]
    result_df = parse_payloads(
        make_raw_record_df(spark, payloads), ["movies"]
    ).selectExpr("payload", "body IS NOT NULL")
    assert 1000 < sum(map(is_object, payloads)) < 5000
    assert_same_rows(result_df, [(text, is_object(text)) for text in payloads])
