"""Schemas, defaults and validation for source records that arrive as JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docviews.catalog.schemas import INSTANT, SOURCE_TABLES, TEXT, TEXTS, struct_of
from docviews.functions import json
from docviews.functions.arrays import true_condition_names
from docviews.functions.ids import canonical_uuid
from docviews.operators.payloads import (
    RecordType,
    body_field_expr,
    body_value_expr,
    case_by_kind,
    parse_payloads,
)
from docviews.operators.validation import fail_on_rejects

_EMPTY_LIST = "CAST(array() AS ARRAY<STRING>)"

# The schema of each record kind, with defaults for missing fields.
RECORD_TYPES = {
    "film_work": RecordType(
        SOURCE_TABLES["film_work"],
        {
            "id": "uuid()",
            "rating": "0D",
            "created": "current_timestamp()",
            "modified": "current_timestamp()",
        },
    ),
    "genre": RecordType(
        struct_of(id=TEXT, name=TEXT, description=TEXT, film_ids=TEXTS),
        {"description": "''", "film_ids": _EMPTY_LIST},
    ),
    "person": RecordType(
        struct_of(id=TEXT, full_name=TEXT, role=TEXTS, film_ids=TEXTS),
        {"role": _EMPTY_LIST, "film_ids": _EMPTY_LIST},
    ),
}

# The record kinds that are validated, mapped to their required name field.
NAME_FIELDS = {"genre": "name", "person": "full_name"}

RAW_ID = json.typed_member("body", "id", TEXT)


def canonicalize_ids(log: DataFrame) -> DataFrame:
    """Return each genre and person record's ``raw_id`` and canonical ``id``, which is null for an invalid UUID."""
    return (
        parse_payloads(log, NAME_FIELDS)
        .filter("body IS NOT NULL")
        .selectExpr("record_id", "kind", f"{RAW_ID} AS raw_id")
        .selectExpr("*", f"{canonical_uuid('raw_id')} AS id")
    )


def parse_film_timestamps(log: DataFrame) -> DataFrame:
    """Parse each film record's timestamp fields; ``failed`` lists those that are set but cannot be parsed."""
    fields = [
        field for field in RECORD_TYPES["film_work"].schema if field.dataType == INSTANT
    ]
    failure_conditions = {
        f.name: f"{f.name} IS NULL AND {json.is_given(json.member('body', f.name))}"
        for f in fields
    }
    return (
        parse_payloads(log, ["film_work"])
        .filter("body IS NOT NULL")
        .selectExpr(
            "record_id",
            "body",
            *[f"{body_field_expr(field)} AS {field.name}" for field in fields],
        )
        .selectExpr(
            "* EXCEPT (body)", f"{true_condition_names(failure_conditions)} AS failed"
        )
    )


def check_records(log: DataFrame) -> DataFrame:
    """Validate genre and person records, adding all their ``errors`` and an ``is_valid`` flag.

    Valid rows get a typed ``record`` struct with a canonical id. Invalid rows keep their raw ``payload``.
    """
    name_checks = {
        kind: f"NOT {json.is_scalar(json.member('body', name))}"
        for kind, name in NAME_FIELDS.items()
    }
    list_checks = {
        kind: " OR ".join(
            _is_invalid_list(field.name)
            for field in RECORD_TYPES[kind].schema
            if field.dataType == TEXTS
        )
        for kind in NAME_FIELDS
    }
    errors_expr = true_condition_names(
        {
            "bad_id": "id IS NULL",
            "bad_name": case_by_kind(name_checks),
            "bad_list": case_by_kind(list_checks),
        }
    )
    record_expr = f"""struct(
        id,
        {case_by_kind({kind: body_value_expr(name, TEXT) for kind, name in NAME_FIELDS.items()})} AS name,
        {case_by_kind({"genre": body_value_expr("description", TEXT)})} AS description,
        {case_by_kind({"person": body_value_expr("role", TEXTS)})} AS role,
        {body_value_expr("film_ids", TEXTS)} AS film_ids)"""
    return (
        parse_payloads(log, NAME_FIELDS)
        .selectExpr("*", f"{canonical_uuid(RAW_ID)} AS id")
        .selectExpr(
            "*",
            f"IF(body IS NULL, array('bad_json'), {errors_expr}) AS errors",
            "size(errors) = 0 AS is_valid",
        )
        .selectExpr(
            "* EXCEPT (payload, body, id)",
            f"IF(is_valid, {record_expr}, NULL) AS record",
            "IF(is_valid, NULL, payload) AS payload",
        )
    )


def write_checked_records(
    log: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Validate records and write them in one pass to the ``status=valid`` and ``status=quarantined`` partitions.

    In ``strict`` mode an invalid record fails the job before anything is written.
    """
    validated = check_records(log).selectExpr(
        "*", "IF(is_valid, 'valid', 'quarantined') AS status"
    )
    if strict:
        fail_on_rejects(validated, "raw records", "record_id")
    validated.write.partitionBy("status").parquet(output_path)
    return log.sparkSession.read.schema(validated.schema).parquet(output_path)


def _is_invalid_list(field_name: str) -> str:
    """Return a SQL predicate that is true if the field is present but is not an array of scalars."""
    value = json.member("body", field_name)
    return f"({value} IS NOT NULL AND NOT coalesce(forall({json.elements(value)}, v -> {json.is_scalar('v')}), false))"
