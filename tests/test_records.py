"""Tests for raw JSON record processing against hand-computed values. All payloads are synthetic."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from docviews import Index
from docviews.catalog import records
from docviews.catalog.folder import DataFolder
from docviews.catalog.ingest import ingest_records
from docviews.catalog.schemas import DOCUMENT_SCHEMAS, FOLDER_TABLES
from docviews.catalog.views import MOVIES
from docviews.functions.json_outline import MAX_SAFE_VARIANT_SIZE
from docviews.operators.payloads import (
    get_accepted_writes,
    parse_records_with_defaults,
    validate_writes,
    get_rejected_writes,
)
from docviews.operators.rows import upsert
from docviews.operators.validation import RejectedRecordError
from docviews.storage import stage
from tests.support.compare import assert_same_rows
from tests.support.folders import make_df, write_folder

ID = "0a1b2c3d-0000-4000-8000-00000000000f"


def make_raw_record_df(spark, kind, *payloads):
    texts = [
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    ]
    return make_df(
        spark,
        FOLDER_TABLES["raw_record"],
        [(record_id, kind, text) for record_id, text in enumerate(texts)],
    )


def test_parses_timestamps_and_reports_unparseable_fields(spark):
    raw_df = make_raw_record_df(
        spark,
        "film_work",
        {"created": "2020-05-04 03:02:01.000007+03", "modified": "March 5 2024"},
        {"created": "February 30 2024", "modified": None},
    )
    expected_timestamps = datetime(2020, 5, 4, 0, 2, 1, 7, timezone.utc), datetime(
        2024, 3, 5, tzinfo=timezone.utc
    )
    assert_same_rows(
        records.parse_film_timestamps(raw_df),
        [(0, *expected_timestamps, []), (1, None, None, ["created"])],
    )


def test_missing_timestamps_default_to_current_time_and_explicit_nulls_are_preserved(
    spark,
):
    parsed_df = parse_records_with_defaults(
        make_raw_record_df(spark, "film_work", {"modified": None}), records.RECORD_TYPES
    )
    film = parsed_df.toArrow()["film_work"].to_pylist()[0]
    assert (film["rating"], film["modified"]) == (0.0, None)
    assert abs(film["created"] - datetime.now(timezone.utc)) < timedelta(minutes=10)


def test_writes_typed_valid_records_and_quarantines_invalid_payloads_unchanged(
    spark, tmp_path
):
    raw_df = make_raw_record_df(
        spark,
        "person",
        {"id": ID.upper(), "full_name": "", "role": ["x"]},
        '{"role": null}',
    )
    records.write_checked_records(raw_df, f"{tmp_path}/out")
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/out/status={status}")
        for status in ("valid", "quarantined")
    )
    assert_same_rows(valid_df.select("record.*"), [(ID, "", None, ["x"], None)])
    expected_errors = ["bad_id", "bad_list", "bad_name"]
    assert_same_rows(
        quarantined_df.select("payload", "errors"),
        [('{"role": null}', expected_errors)],
    )


def test_strict_mode_fails_on_an_invalid_record_and_writes_nothing(spark, tmp_path):
    with pytest.raises(RejectedRecordError, match="bad_json"):
        records.write_checked_records(
            make_raw_record_df(spark, "genre", '{"id": '),
            f"{tmp_path}/out",
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_validate_writes_reports_first_failing_check(spark):
    rejected = [
        ('{"id": "a"} trailing', "bad_json", []),
        ('{"id": 1, "budget": 2}', "bad_id", ["budget"]),
        (
            '{"id": "a", "title": 1, "actors": [{"age": null}]}',
            "unknown_field",
            ["actors.age"],
        ),
        ('{"id": "a", "actors": [{"name": 1}]}', "bad_type", []),
    ]
    raw_df = make_raw_record_df(
        spark,
        "movies",
        *(case[0] for case in rejected),
        '{"id": "a", "imdb_rating": "7.5", "id": "a"}',
    )
    validated_df = validate_writes(raw_df, DOCUMENT_SCHEMAS)
    assert_same_rows(
        get_rejected_writes(validated_df).select(
            "payload", "verdict", "unknown_fields"
        ),
        rejected,
    )
    assert_same_rows(
        get_accepted_writes(validated_df, "movies").select(
            "id", "imdb_rating", "actors"
        ),
        [("a", 7.5, None)],
    )


def test_write_with_millions_of_ids_is_accepted_and_upserted(spark):
    ids_expr = f"""repeat('"{ID}",', 3700000 - 1 + int(id))"""
    payload_expr = f"""concat('{{"id": "g", "film_ids": [', {ids_expr}, '"last"]}}')"""
    raw_df = spark.range(1).selectExpr(
        "id AS record_id", "'genres' AS kind", f"{payload_expr} AS payload"
    )
    accepted_df = get_accepted_writes(
        stage(validate_writes(raw_df, DOCUMENT_SCHEMAS)), "genres"
    )
    merged_df = upsert(
        make_df(spark, DOCUMENT_SCHEMAS["genres"], [("g", "Old", None, [])]),
        accepted_df,
        ["id"],
        "record_id",
    )
    assert_same_rows(
        merged_df.selectExpr("name", "size(film_ids)", "film_ids[3699999]"),
        [(None, 3_700_000, "last")],
    )


def test_string_exceeding_parser_limit_is_preserved_and_validated(spark):
    long_text = "é" * 21_000_000
    raw_df = make_raw_record_df(
        spark,
        "genres",
        f'{{"id": "g", "name": "{long_text}"}}',
        f'{{"id": "g", "film_ids": "{long_text}"}}',
    )
    validated_df = validate_writes(raw_df, DOCUMENT_SCHEMAS).selectExpr(
        "verdict", "length(genres.name)"
    )
    assert_same_rows(validated_df, [("ok", len(long_text)), ("bad_type", None)])


def test_oversized_payloads_are_validated_and_parsed_like_regular_payloads(spark):
    padding = (
        '{"film_ids": [' + f'"{"x" * 4000}",' * (MAX_SAFE_VARIANT_SIZE // 4000) + '""],'
    )
    bodies = [
        '"id": "a", "film_ids": ["x", "y", "z", "\\"w", null, "v"], "name": "\\u00e9"}',
        '"id": "a", "film_ids": ["x", "y", "z", "w", 1, "v"]}',
        '"id": "a", "extra": "x", "name": "y"}',
        '"id": "a", "x", "y", "z", "name": "b"}',
        '"id": "a", "film_ids": ["x", "y", "z", "bad \\escape"]}',
    ]
    validated_df = validate_writes(
        make_raw_record_df(spark, "genres", *(padding + body for body in bodies)),
        DOCUMENT_SCHEMAS,
    )
    accepted = ("ok", ("a", "é", None, ["x", "y", "z", '"w', None, "v"]))
    rejected = [
        (verdict, None)
        for verdict in ("bad_type", "unknown_field", "bad_json", "bad_json")
    ]
    assert_same_rows(validated_df.select("verdict", "genres"), [accepted, *rejected])


def test_object_too_large_to_validate_raises_instead_of_being_marked_invalid(spark):
    payload_expr = """concat('{"id": "g", "film_ids": [', repeat('1e0,', 11000000 + int(id)), '1]}') AS payload"""
    raw_df = spark.range(1).selectExpr(
        "id AS record_id", "'genres' AS kind", payload_expr
    )
    with pytest.raises(Exception, match="too many values to check"):
        validate_writes(raw_df, DOCUMENT_SCHEMAS).select("verdict").collect()


def test_ingest_generates_missing_film_id_and_strict_mode_writes_nothing_on_error(
    spark, tmp_path
):
    film = {"title": "New", "description": None, "type": None}
    raw_df = make_raw_record_df(
        spark,
        "film_work",
        film,
        {**film, "id": ID.upper(), "rating": "7.5"},
        {"title": "Bare"},
    )
    tables = DataFolder(spark, write_folder(tmp_path).path).tables
    movies_index = Index(spark, MOVIES, f"{tmp_path}/indexes")
    with pytest.raises(RejectedRecordError, match="missing_key"):
        ingest_records(
            raw_df, tables, [movies_index], f"{tmp_path}/refused", strict=True
        )
    assert movies_index.documents.version() == 0

    ingest_records(raw_df, tables, [movies_index], f"{tmp_path}/refused")
    assert_same_rows(
        movies_index.documents.read().selectExpr("length(id)", "imdb_rating"),
        [(36, 0.0), (36, 7.5)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/refused").select("payload"),
        [('{"title": "Bare"}',)],
    )
