"""Parsing and validation for a log of JSON messages with columns ``(record_id, kind, payload)``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from docviews.functions import json
from docviews.functions.arrays import let, true_condition_names, evaluate_once
from docviews.functions.literals import quoted, quoted_list
from docviews.functions.times import parse_timestamp
from docviews.session import DUPLICATE_KEYS_SETTING

REJECTED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("kind", StringType()),
        StructField("verdict", StringType()),
        StructField("unknown_fields", ArrayType(StringType())),
        StructField("payload", StringType()),
    ]
)


@dataclass(frozen=True)
class RecordType:
    """The schema of one record kind, with SQL expressions that provide defaults for missing fields."""

    schema: StructType
    defaults: Mapping[str, str]


def parse_payloads(messages: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Filter to the given kinds and add a VARIANT ``body``, which is null unless the payload is a single JSON object.

    JSON allows duplicate keys, but Spark's parser accepts them only through a session setting.
    """
    if messages.sparkSession.conf.get(DUPLICATE_KEYS_SETTING).lower() != "true":
        raise ValueError(
            f"Set {DUPLICATE_KEYS_SETTING} to true, or objects that repeat a key would count as invalid."
        )
    body_expr = f"{evaluate_once(json.parse_object('payload'))} AS body"
    return messages.filter(f"kind IN ({quoted_list(kinds)})").selectExpr("*", body_expr)


def body_value_expr(field_name: str, data_type: DataType) -> str:
    """Return SQL that extracts a field from a message of any size and converts it to ``data_type``."""
    return json.whole_member("payload", "body", field_name, data_type)


def body_field_expr(field: StructField) -> str:
    """Return SQL that extracts a typed field from ``body``, or null if it is missing, null or the wrong JSON type."""
    if field.dataType == TimestampType():
        return let(
            json.typed_member("body", field.name, StringType()),
            "text",
            parse_timestamp("text"),
        )
    type_mismatch_expr = json.is_mistyped(
        json.member("body", field.name), field.dataType
    )
    return f"CASE WHEN NOT {type_mismatch_expr} THEN {body_value_expr(field.name, field.dataType)} END"


def case_by_kind(exprs_by_kind: Mapping[str, str]) -> str:
    """Return a SQL ``CASE`` that selects an expression by the message's ``kind``."""
    return f"CASE kind {' '.join(f'WHEN {quoted(kind)} THEN {sql}' for kind, sql in exprs_by_kind.items())} END"


def parse_records_with_defaults(
    messages: DataFrame, record_types: Mapping[str, RecordType]
) -> DataFrame:
    """Parse messages into one struct column per kind, listing the fields filled with defaults in ``defaulted``.

    Defaults apply only to missing fields; explicit nulls are preserved. Defaults may be nondeterministic
    (random or time-dependent), so materialize the result before reusing it.
    """
    record_exprs, defaulted_exprs = [], {}
    for kind, record_type in record_types.items():
        is_missing = {
            name: f"{json.member('body', name)} IS NULL"
            for name in record_type.defaults
        }
        values = {field.name: body_field_expr(field) for field in record_type.schema}
        values |= {
            name: f"IF({is_missing[name]}, {sql}, {values[name]})"
            for name, sql in record_type.defaults.items()
        }
        fields = ", ".join(f"{quoted(name)}, {value}" for name, value in values.items())
        record_exprs.append(
            f"{case_by_kind({kind: f'named_struct({fields})'})} AS {kind}"
        )
        defaulted_exprs[kind] = true_condition_names(is_missing)
    parsed = parse_payloads(messages, record_types).filter("body IS NOT NULL")
    return parsed.selectExpr(
        "record_id",
        "kind",
        f"{case_by_kind(defaulted_exprs)} AS defaulted",
        *record_exprs,
    )


def validate_writes(
    messages: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Validate full-document writes against the strict schema of the index named by ``kind``.

    ``verdict`` is the first match among bad_json, bad_id, unknown_field, bad_type and ok. Rejected
    writes keep their ``payload``; accepted writes have their typed document in the column named
    after the index. Stage the result to derive multiple outputs from a single pass.
    """
    document_exprs = [
        f"CASE WHEN kind = {quoted(kind)} AND verdict = 'ok' THEN {_document_struct_expr(schema)} END AS {kind}"
        for kind, schema in schemas.items()
    ]
    return _with_verdicts(messages, schemas).selectExpr(
        "record_id",
        "kind",
        "verdict",
        "unknown_fields",
        "IF(verdict = 'ok', NULL, payload) AS payload",
        *document_exprs,
    )


def route_writes(messages: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Return ``(record_id, index_name, id, verdict, payload)`` per write; ``id`` is null if missing or invalid."""
    id_expr = f"CASE WHEN verdict NOT IN ('bad_json', 'bad_id') THEN {body_value_expr('id', StringType())} END AS id"
    return _with_verdicts(messages, schemas).selectExpr(
        "record_id", "kind AS index_name", id_expr, "verdict", "payload"
    )


def get_accepted_writes(validated: DataFrame, kind: str) -> DataFrame:
    """Return the accepted writes for one index, as the document's columns followed by ``record_id``."""
    return validated.filter(f"kind = {quoted(kind)} AND verdict = 'ok'").selectExpr(
        f"{kind}.*", "record_id"
    )


def get_rejected_writes(validated: DataFrame) -> DataFrame:
    """Return the rejected writes with their verdicts and original payloads."""
    return validated.filter("verdict != 'ok'").selectExpr(*REJECTED_SCHEMA.names)


def _with_verdicts(messages: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    unknown_fields_expr = case_by_kind(
        {kind: json.unknown_paths("body", schema) for kind, schema in schemas.items()}
    )
    type_mismatch_expr = case_by_kind(
        {
            kind: json.is_mistyped("body", schema, numbers_as_text=True)
            for kind, schema in schemas.items()
        }
    )
    verdict_expr = f"""CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN coalesce({json.typed_member("body", "id", StringType())}, '') = '' THEN 'bad_id'
        WHEN size(unknown_fields) > 0 THEN 'unknown_field'
        WHEN {type_mismatch_expr} THEN 'bad_type'
        ELSE 'ok' END"""
    parsed = parse_payloads(messages, schemas)
    return parsed.selectExpr(
        "*", f"{unknown_fields_expr} AS unknown_fields"
    ).selectExpr("*", f"{verdict_expr} AS verdict")


def _document_struct_expr(schema: StructType) -> str:
    fields = ", ".join(
        f"{quoted(field.name)}, {body_value_expr(field.name, field.dataType)}"
        for field in schema
    )
    return f"named_struct({fields})"
