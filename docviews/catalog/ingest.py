"""Ingestion of raw film, genre and person records into the indexes, with a per-record outcome report."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from docviews.catalog.records import NAME_FIELDS, RAW_ID, RECORD_TYPES
from docviews.catalog.schemas import INSTANT, TEXT, TEXTS, WHOLE_NUMBER, struct_of
from docviews.catalog.views import ENTITY_TABLES, MOVIES, digest
from docviews.functions import json
from docviews.functions.arrays import true_condition_names
from docviews.functions.ids import canonical_uuid
from docviews.functions.literals import quoted
from docviews.operators.payloads import body_field_expr, body_value_expr, parse_payloads
from docviews.operators.rows import latest_per_key, union_all
from docviews.operators.sizing import measured, spread
from docviews.operators.skew import lookup
from docviews.operators.validation import (
    get_valid_rows,
    fail_on_rejects,
    rejected,
    validate,
)
from docviews.plans.index import Index
from docviews.session import run_actions_concurrently, side_by_side
from docviews.sinks.table import KeyedTable
from docviews.sources import Tables
from docviews.storage import stage

QUARANTINE_SCHEMA = struct_of(
    record_id=WHOLE_NUMBER, kind=TEXT, errors=TEXTS, payload=TEXT
)

# Keys required in every film record; their values may be null.
FILM_KEYS = ("title", "description", "type")


def ingest_records(
    log: DataFrame,
    tables: Tables,
    indexes: Sequence[Index],
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Validate, normalise and enrich records, then upsert the latest valid one per id as a document.

    Films are enriched with the genres and persons linked to their id in ``tables``. Rejected payloads
    are written unchanged to the table at ``quarantine_path``; in ``strict`` mode any rejected record
    fails the job before anything is written.
    Returns ``(record_id, kind, outcome, id, label, n_links)``. The last three columns are populated
    only for written documents, and ``id`` is null if it was auto-generated.
    """
    spark = log.sparkSession
    prepared = side_by_side(
        spark, partial(_prepare_index_records, log, tables), indexes
    )
    report = union_all(index_report for index_report, _ in prepared)
    if strict:
        fail_on_rejects(report, "raw records", "record_id")
    quarantine_table = KeyedTable(
        spark, quarantine_path, QUARANTINE_SCHEMA, ["record_id"]
    )
    run_actions_concurrently(
        spark,
        partial(
            quarantine_table.upsert, rejected(report).select(*QUARANTINE_SCHEMA.names)
        ),
        *[
            partial(index.put, documents)
            for index, (_, documents) in zip(indexes, prepared)
        ],
    )
    return report.select("record_id", "kind", "outcome", "id", "label", "n_links")


def _prepare_index_records(
    log: DataFrame, tables: Tables, index: Index
) -> tuple[DataFrame, DataFrame]:
    """Return the per-record outcome report and the documents to write for one index."""
    view = index.view
    kind = ENTITY_TABLES[view.name]
    records = stage(_parse_records(spread(log), kind))
    candidates = get_valid_rows(records).select("record.*", "record_id", "is_new_id")
    latest = stage(latest_per_key(candidates, ["id"], "record_id"))
    if view is MOVIES:
        related_tables = {
            name: tables[name] for name in view.shape.reads if name != kind
        }
        validated = stage(
            view.validated_records(
                {**related_tables, kind: latest}, latest.select("id")
            )
        )
    else:
        validated = validate(latest, view.validator)

    existing_ids = index.documents.read(among=latest.select("id")).selectExpr(
        "id", "true AS was_stored"
    )
    upserts = (
        get_valid_rows(validated)
        .selectExpr("record_id", "is_new_id", *view.shape.columns())
        .join(existing_ids, "id", "left")
        .selectExpr(
            "record_id",
            "IF(was_stored, 'replaced', 'inserted') AS effect",
            "IF(is_new_id, NULL, id) AS id",
            *digest(view.name),
        )
    )
    # A link validation error rejects every record with that id, not just the latest.
    link_errors = measured(
        rejected(validated).selectExpr("id", "errors AS link_errors")
    )
    parse_results = records.selectExpr(
        "record_id", "kind", "payload", "errors", "record.id"
    )
    report = (
        lookup(parse_results, link_errors, "id", "left")
        .selectExpr(
            "record_id",
            "kind",
            "payload",
            "coalesce(concat(errors, link_errors), errors) AS errors",
        )
        .join(upserts, "record_id", "left")
        .selectExpr(
            "*",
            "IF(size(errors) > 0, 'rejected', coalesce(effect, 'superseded')) AS outcome",
        )
    )
    return report, view.to_documents(validated)


def _parse_records(log: DataFrame, kind: str) -> DataFrame:
    """Parse messages of one kind into validation ``errors`` and a ``record`` with defaults and a canonical id."""
    record_type = RECORD_TYPES[kind]
    member = partial(json.member, "body")
    timestamp_fields = [
        field for field in record_type.schema if field.dataType == INSTANT
    ]
    value_fields = [
        field
        for field in record_type.schema
        if field not in timestamp_fields and field.name != "id"
    ]

    exprs = {"id": canonical_uuid(RAW_ID)} | {
        field.name: body_field_expr(field) for field in timestamp_fields
    }
    exprs |= {
        field.name: body_value_expr(field.name, field.dataType)
        for field in value_fields
    }
    exprs |= {
        name: f"IF({member(name)} IS NULL, {sql}, {exprs[name]})"
        for name, sql in record_type.defaults.items()
    }

    indexed_fields = [field for field in value_fields if field.name != "type"]
    checks = {
        "bad_type": [
            json.is_mistyped(member(f.name), f.dataType, numbers_as_text=True)
            for f in indexed_fields
        ]
    }
    checks["bad_id"] = ["record.id IS NULL"]
    if kind in NAME_FIELDS:
        checks["bad_name"] = [f"NOT {json.is_given(member(NAME_FIELDS[kind]))}"]
        array_cols = [
            f"record.{field.name}" for field in value_fields if field.dataType == TEXTS
        ]
        checks["bad_list"] = [
            f"coalesce(exists({column}, item -> item IS NULL), true)"
            for column in array_cols
        ]
    else:
        checks["missing_key"] = [f"{member(name)} IS NULL" for name in FILM_KEYS]
        checks["bad_time"] = [
            f"{json.is_given(member(f.name))} AND record.{f.name} IS NULL"
            for f in timestamp_fields
        ]

    errors_expr = true_condition_names(
        {name: " OR ".join(conditions) for name, conditions in checks.items()}
    )
    record_expr = f"named_struct({', '.join(f'{quoted(name)}, {exprs[name]}' for name in record_type.schema.names)})"
    return (
        parse_payloads(log, [kind])
        .selectExpr(
            "*", f"{record_expr} AS record", f"{member('id')} IS NULL AS is_new_id"
        )
        .selectExpr(
            "* EXCEPT (body)",
            f"IF(body IS NULL, array('bad_json'), {errors_expr}) AS errors",
        )
    )
