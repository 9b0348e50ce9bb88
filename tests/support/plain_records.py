"""Pure-Python reference implementations of the raw record jobs, parsing each message with the ``json`` module."""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from datetime import datetime, timezone

from pyspark.sql.types import ArrayType, DoubleType, StructType

from docviews.catalog.schemas import DOCUMENT_SCHEMAS
from tests.support.folders import Dataset


def _reject_json_constant(name: str):
    raise ValueError(name)


def parse_messages(dataset: Dataset, *kinds: str):
    """Yield (record_id, kind, parsed JSON object or None) for messages of the given kinds, oldest first."""
    for row in sorted(dataset.rows("raw_record"), key=lambda row: row["record_id"]):
        if row["kind"] in kinds:
            try:
                body = json.loads(row["payload"], parse_constant=_reject_json_constant)
            except (TypeError, ValueError):
                body = None
            yield row["record_id"], row["kind"], (
                body if isinstance(body, dict) else None
            )


def _string_or_none(value) -> str | None:
    return value if isinstance(value, str) else None


def _normalize_uuid(value) -> str | None:
    digits = (
        (_string_or_none(value) or "")
        .removeprefix("urn:uuid:")
        .strip("{}")
        .replace("-", "")
    )
    return str(uuid.UUID(digits)) if re.fullmatch("[0-9a-fA-F]{32}", digits) else None


def normalize_ids(dataset: Dataset):
    for record_id, kind, body in parse_messages(dataset, "genre", "person"):
        if body is not None:
            yield record_id, kind, _string_or_none(body.get("id")), _normalize_uuid(
                body.get("id")
            )


def _parse_timestamp(value) -> datetime | None:
    text = _string_or_none(value) or ""
    try:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:[0-5]\d)?)?)?",
            text,
            re.ASCII,
        ):
            timestamp = datetime.fromisoformat(text)
        elif re.fullmatch(r"[A-Z][a-z]+ \d\d? \d{4}", text, re.ASCII):
            timestamp = datetime.strptime(text, "%B %d %Y")
        else:
            return None
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def coerce_timestamps(dataset: Dataset):
    for record_id, _, body in parse_messages(dataset, "film_work"):
        if body is not None:
            parsed = {
                name: _parse_timestamp(body.get(name))
                for name in ("created", "modified")
            }
            yield record_id, *parsed.values(), [
                name
                for name in parsed
                if not parsed[name] and body.get(name) is not None
            ]


def validate_records(dataset: Dataset):
    def is_scalar(value) -> bool:
        return value is not None and not isinstance(value, (list, dict))

    for record_id, kind, body in parse_messages(dataset, "genre", "person"):
        errors = ["bad_json"]
        if body is not None:
            arrays = [
                body.get(name, [])
                for name in (["film_ids"] if kind == "genre" else ["film_ids", "role"])
            ]
            checks = {
                "bad_id": _normalize_uuid(body.get("id")),
                "bad_list": all(
                    isinstance(array, list) and all(map(is_scalar, array))
                    for array in arrays
                ),
                "bad_name": is_scalar(
                    body.get("name" if kind == "genre" else "full_name")
                ),
            }
            errors = [name for name, passed in checks.items() if not passed]
        yield record_id, kind, not errors, errors


def records_with_defaults(dataset: Dataset):
    """Yield the expected rows of ``apply_defaults``, excluding the random ``new_id`` column."""
    defaults = {
        "film_work": {"created": "now", "id": "new", "modified": "now", "rating": 0.0},
        "genre": {"description": "", "film_ids": []},
        "person": {"film_ids": [], "role": []},
    }

    def string_list_or_none(value):
        return (
            value
            if isinstance(value, list)
            and all(item == _string_or_none(item) for item in value)
            else None
        )

    for record_id, kind, body in parse_messages(dataset, *defaults):
        if body is not None:
            record = defaults[kind] | body
            yield (
                record_id,
                kind,
                (
                    float(record["rating"])
                    if kind == "film_work" and type(record["rating"]) in (int, float)
                    else None
                ),
                (
                    None
                    if kind == "person"
                    else _string_or_none(record.get("description"))
                ),
                string_list_or_none(record["role"]) if kind == "person" else None,
                (
                    None
                    if kind == "film_work"
                    else string_list_or_none(record["film_ids"])
                ),
                [name for name in defaults[kind] if name not in body],
            )


def _coerce_value(value, data_type):
    """Coerce a JSON value to the given Spark type; raise TypeError if the types are incompatible."""
    if value is None:
        return None
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: _coerce_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [_coerce_value(item, data_type.elementType) for item in value]
    is_number = type(value) in (int, float) or re.fullmatch(
        r"[0-9]+(\.[0-9]+)?", _string_or_none(value) or ""
    )
    if data_type == DoubleType() and is_number:
        return float(value)
    if data_type.typeName() == "string" and isinstance(value, str):
        return value
    raise TypeError(value)


def validate_writes(dataset: Dataset, *kinds: str):
    """Validate each write against its schema and yield (record_id, kind, status, unknown fields, document or None)."""
    for record_id, kind, body in parse_messages(dataset, *kinds):
        unknown_fields = {
            key for key in body or {} if key not in DOCUMENT_SCHEMAS[kind].names
        }
        for name in (
            ("genres", "actors", "writers") if kind == "movies" and body else ()
        ):
            for element in body[name] if isinstance(body.get(name), list) else []:
                if isinstance(element, dict):
                    unknown_fields |= {
                        f"{name}.{key}" for key in element if key not in ("id", "name")
                    }
        document = None
        if body is None:
            status = "bad_json"
        elif not _string_or_none(body.get("id")):
            status = "bad_id"
        elif unknown_fields:
            status = "unknown_field"
        else:
            try:
                status, document = "ok", _coerce_value(body, DOCUMENT_SCHEMAS[kind])
            except TypeError:
                status = "bad_type"
        yield record_id, kind, status, sorted(unknown_fields), document


def get_accepted_writes(dataset: Dataset, kind: str) -> list[tuple[int, dict]]:
    return [
        (record_id, document)
        for record_id, *_, document in validate_writes(dataset, kind)
        if document
    ]


def enforce_strict_schema(dataset: Dataset):
    return [write[:4] for write in validate_writes(dataset, *DOCUMENT_SCHEMAS)]


def relay_writes(dataset: Dataset):
    doc_ids = {
        record_id: body and body.get("id")
        for record_id, _, body in parse_messages(dataset, *DOCUMENT_SCHEMAS)
    }
    writes = [
        (*write[:3], doc_ids[write[0]])
        for write in validate_writes(dataset, *DOCUMENT_SCHEMAS)
    ]
    latest_ids = {
        (kind, id_): record_id
        for record_id, kind, status, id_ in writes
        if status == "ok"
    }
    for record_id, kind, status, id_ in writes:
        n_responses = 1 if record_id % 7 else 2
        if status in ("bad_json", "bad_id"):
            yield record_id, kind, None, "unsent", status, 0
        elif status != "ok":
            yield record_id, kind, id_, "refused", status, n_responses
        else:
            yield record_id, kind, id_, (
                "current" if latest_ids[kind, id_] == record_id else "superseded"
            ), None, n_responses


def upsert_documents(dataset: Dataset):
    index = {
        movie["id"]: movie | {"record_id": None}
        for movie in dataset.rows("stored_movies")
    }
    index |= {
        movie["id"]: movie | {"record_id": record_id}
        for record_id, movie in get_accepted_writes(dataset, "movies")
    }
    return index.values()


def document_versions(dataset: Dataset):
    history = defaultdict(list)
    for record_id, movie in get_accepted_writes(dataset, "movies"):
        versions = history[movie["id"]]
        changed_fields = (
            sorted(name for name in movie if movie[name] != versions[-1][name])
            if versions
            else None
        )
        versions.append(movie)
        yield record_id, movie["id"], len(versions), changed_fields


def stream_upsert_documents(dataset: Dataset):
    for kind in DOCUMENT_SCHEMAS:
        for record_id, document in {
            write[1]["id"]: write for write in get_accepted_writes(dataset, kind)
        }.values():
            link_arrays = [
                document.get(name)
                for name in ("genres", "director", "actors", "writers", "film_ids")
            ]
            n_links = sum(len(links or []) for links in link_arrays)
            yield kind, document["id"], record_id, document.get(
                "title", document.get("name")
            ), n_links


def _summarize_document(kind: str, body: dict | None, get_links) -> tuple | None:
    """Return the document's (ID, label, link count), or None if rejected. The ID is None if it must be generated."""
    if body is None or not (
        _normalize_uuid(body.get("id")) or (kind == "film_work" and "id" not in body)
    ):
        return None
    id_ = _normalize_uuid(body.get("id"))
    if kind == "film_work":
        credits, genres = get_links(id_)
        is_valid = (
            {"title", "description", "type"} <= body.keys()
            and all(
                body.get(name) is None or _parse_timestamp(body[name])
                for name in ("created", "modified")
            )
            and all(role in ("actor", "writer", "director") for _, role in credits)
        )
        fields = {
            "title": body.get("title"),
            "description": body.get("description"),
            "imdb_rating": body.get("rating"),
        }
        index_name = "movies"
        label = fields["title"]
        n_links = len(credits) + len(genres)
    else:
        is_valid = True
        index_name = f"{kind}s"
        label = body["name" if kind == "genre" else "full_name"]
        fields = body | {"name": label}
        n_links = len(body.get("film_ids", []))
    try:
        _coerce_value(fields, DOCUMENT_SCHEMAS[index_name])
    except TypeError:
        return None
    return (id_, label, n_links) if is_valid else None


def ingest_raw_records(dataset: Dataset):
    links = {"person": defaultdict(set), "genre": defaultdict(set)}
    for entity, links_by_film in links.items():
        existing_ids = {row["id"] for row in dataset.rows(entity)}
        for link in dataset.rows(f"{entity}_film_work"):
            if (
                link["film_work_id"] is not None
                and link[f"{entity}_id"] in existing_ids
            ):
                links_by_film[link["film_work_id"]].add(
                    (link[f"{entity}_id"], link.get("role"))
                )
    invalid_record_ids = {
        record_id
        for record_id, _, is_valid, _ in validate_records(dataset)
        if not is_valid
    }

    for kind, index_name in (
        ("film_work", "movies"),
        ("genre", "genres"),
        ("person", "persons"),
    ):
        stored_ids = {row["id"] for row in dataset.rows(f"stored_{index_name}")}
        written_ids = set()
        for record_id, _, body in reversed(list(parse_messages(dataset, kind))):
            body = None if record_id in invalid_record_ids else body
            summary = _summarize_document(
                kind, body, lambda id_: (links["person"][id_], links["genre"][id_])
            )
            if summary is None or summary[0] in written_ids:
                yield record_id, kind, (
                    "superseded" if summary else "rejected"
                ), None, None, None
            else:
                written_ids |= {summary[0]} - {None}
                yield record_id, kind, (
                    "replaced" if summary[0] in stored_ids else "inserted"
                ), *summary
